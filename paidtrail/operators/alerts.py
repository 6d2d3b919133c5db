"""Days on which a campaign's spend or paid visits broke from its own recent pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.operators.quality import visits_without_texts

_CAMPAIGN = ["utm_source", "utm_medium", "utm_campaign"]
#: Days before a date that its pattern is taken from.
HISTORY = 28


def _median(values: Column) -> Column:
    """Median of an array of ``HISTORY`` numbers, the mean of the middle two; NULL for shorter ones."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit(HISTORY // 2 - 1)) + F.get(ordered, F.lit(HISTORY // 2))) / F.lit(2.0)


def campaign_anomaly_alerts(sessions_full: DataFrame, ads_full: DataFrame, limit: float = 4) -> DataFrame:
    """Campaign days whose cost or visits differ from the usual value by over ``limit`` usual deviations.

    The usual value is the median of the 28 days before, and the usual deviation the median distance from it, at
    least 1.  Days without rows count as 0.  Repeated rows count once.  Campaigns with a NULL tag drop out.

    Plan: both tables shrink to a row per campaign and day first; the window then sees one row for each day of a campaign.
    """
    spend = ads_full.where(" and ".join(f"{tag} is not null" for tag in _CAMPAIGN)).distinct() \
        .groupBy(*_CAMPAIGN, F.col("campaign_date").alias("alert_date")).agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).alias("cost"))
    visits = visits_without_texts(sessions_full).where("source is not null and medium is not null and campaign is not null").distinct().groupBy(
        *[F.col(tag[4:]).alias(tag) for tag in _CAMPAIGN], F.to_date("visit_date").alias("alert_date")).agg(F.count("*").alias("visits"))
    days = spend.groupBy(*_CAMPAIGN).agg(F.min("alert_date").alias("first"), F.max("alert_date").alias("last")) \
        .select(*_CAMPAIGN, F.explode(F.sequence("first", "last")).alias("alert_date"))
    key = [*_CAMPAIGN, "alert_date"]
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(m, F.lit(0)).alias("value")) for m in ("cost", "visits")])
    before = Window.partitionBy(*_CAMPAIGN, "metric").orderBy("alert_date").rowsBetween(-HISTORY, -1)
    return days.join(spend, key, "left").join(visits, key, "left").select(*key, F.inline(metrics)) \
        .withColumn("history", F.collect_list("value").over(before)).where(F.size("history") == HISTORY) \
        .withColumn("usual_value", _median(F.col("history"))) \
        .withColumn("usual_deviation", _median(F.transform("history", lambda v: F.abs(v - F.col("usual_value"))))) \
        .where(F.abs(F.col("value") - F.col("usual_value")) > limit * F.greatest("usual_deviation", F.lit(1.0))) \
        .select("alert_date", *_CAMPAIGN, "metric", "value", "usual_value", "usual_deviation")
