"""Paid clicks by visitors who click too often to be people, and the ad spend they used up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.functions import exact_ratio, is_paid

_CAMPAIGN_DAY = ["click_date", "utm_source", "utm_medium", "utm_campaign"]


def visitor_daily_clicks(sessions_full: DataFrame) -> DataFrame:
    """Paid clicks per visitor, day and campaign, beside the visitor's clicks of that day over all campaigns.

    Repeated rows count once.  Clicks are counted per campaign first, so the window sees a few
    rows for a visitor's day, however many clicks it has.
    """
    day = Window.partitionBy("visitor_id", "click_date")
    return sessions_full.where(is_paid("medium")).distinct().groupBy(
        "visitor_id", F.to_date("visit_date").alias("click_date"), F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign")) \
        .agg(F.count("*").alias("clicks")).withColumn("day_clicks", F.sum("clicks").over(day))


def excessive_visitors(clicks: DataFrame, daily_limit: int = 20) -> DataFrame:
    """Visitors and days with more than ``daily_limit`` paid clicks; visits without an id are never among them."""
    return clicks.where(F.col("visitor_id").isNotNull() & (F.col("day_clicks") > daily_limit)) \
        .select("visitor_id", "click_date", F.col("day_clicks").alias("paid_clicks")).distinct()


def invalid_click_costs(clicks: DataFrame, ads: DataFrame, daily_limit: int = 20) -> DataFrame:
    """Clicks, invalid clicks, spend and the invalid clicks' part of it, per campaign and day.

    Spend adds up over both feeds, repeated rows included.  It is NULL where no ad row has the
    same date and tags; NULL tags match nothing.
    """
    invalid = F.col("visitor_id").isNotNull() & (F.col("day_clicks") > daily_limit)
    days = clicks.groupBy(*_CAMPAIGN_DAY).agg(
        F.sum("clicks").alias("paid_clicks"), F.sum(F.when(invalid, F.col("clicks")).otherwise(0)).alias("invalid_clicks"))
    cost = ads.groupBy(F.col("campaign_date").alias("click_date"), *_CAMPAIGN_DAY[1:]).agg(F.sum("daily_spent").alias("total_cost"))
    share = F.col("total_cost").cast("decimal(38,0)") * F.col("invalid_clicks")
    return days.join(cost, _CAMPAIGN_DAY, "left").withColumn("invalid_cost", exact_ratio(share, "paid_clicks"))
