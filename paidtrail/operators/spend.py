"""Ad spend: per-feed sums, calendar breakdowns and feed reconciliation.

Spend arrives from several platforms (one table per platform, stacked by
:func:`paidtrail.sources.scan_ads` with a ``feed`` column).  Unless a report says
otherwise, feeds are summed separately and stacked, never merged: a key present
in two feeds gives two rows, which then duplicate whatever joins to them.  This
matches how the campaign reports have always been computed; grouping on ``feed``
keeps it that way for any number of platforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import day_of_month_text, iso_weekday, week_monday, weekday_label

UTM = ["utm_source", "utm_medium", "utm_campaign"]
SPEND_KEY = ["campaign_date", *UTM]


def spend_by_feed_key(ads: DataFrame) -> DataFrame:
    """Per feed, date and UTM: total_cost = sum of daily_spent (NULL when all NULL)."""
    return ads.groupBy("feed", *SPEND_KEY).agg(F.sum("daily_spent").alias("total_cost"))


def campaign_daily_spend(ads: DataFrame) -> DataFrame:
    """Spend per date and campaign within each feed, the feeds stacked unmerged.

    Columns: utm_source, utm_medium, utm_campaign, campaign_date, total_cost.
    """
    return spend_by_feed_key(ads).select(*UTM, "campaign_date", "total_cost")


def spend_by_channel_day(ads: DataFrame) -> DataFrame:
    """Spend per feed, source, medium and day of month ('01'..'31'), in day order."""
    return ads.groupBy("feed", "utm_source", "utm_medium",
                       day_of_month_text("campaign_date").alias("campaign_date")) \
        .agg(F.sum("daily_spent").alias("total_cost")) \
        .orderBy(F.asc_nulls_last("campaign_date")) \
        .select("utm_source", "utm_medium", "campaign_date", "total_cost")


def spend_by_source_day(ads: DataFrame) -> DataFrame:
    """Spend per feed, source and day of month, in day order."""
    return ads.groupBy("feed", "utm_source", day_of_month_text("campaign_date").alias("campaign_date")) \
        .agg(F.sum("daily_spent").alias("total_cost")) \
        .orderBy(F.asc_nulls_last("campaign_date")) \
        .select("utm_source", "campaign_date", "total_cost")


def spend_by_channel_weekday(ads: DataFrame) -> DataFrame:
    """Spend per source, medium and weekday, Monday first.

    Summed within each feed; rows of different feeds that are equal in all four
    output columns then collapse to one without being added.
    """
    per_feed = ads.groupBy("feed", "utm_source", "utm_medium",
                           weekday_label("campaign_date").alias("day_of_week"),
                           iso_weekday("campaign_date").alias("_iso_dow")) \
        .agg(F.sum("daily_spent").alias("total_cost"))
    return per_feed.select("day_of_week", "total_cost", "utm_source", "utm_medium", "_iso_dow") \
        .distinct() \
        .orderBy("_iso_dow") \
        .select("day_of_week", "total_cost", "utm_source", "utm_medium")


def feed_overlap_keys(ads: DataFrame, first: str = "vk_ads", second: str = "ya_ads") -> DataFrame:
    """Date and campaign keys present in both feeds (which double-count in joins).

    Keys with a NULL part are left out.  vk_cost / ya_cost are the per-feed sums.
    """
    complete = ads.where(F.col("feed").isin(first, second)).dropna(subset=SPEND_KEY)
    per_key = complete.groupBy(*SPEND_KEY).agg(
        F.sum(F.when(F.col("feed") == first, F.col("daily_spent"))).alias("vk_cost"),
        F.sum(F.when(F.col("feed") == second, F.col("daily_spent"))).alias("ya_cost"),
        F.max((F.col("feed") == first).cast("int")).alias("_in_first"),
        F.max((F.col("feed") == second).cast("int")).alias("_in_second"))
    return per_key.where((F.col("_in_first") == 1) & (F.col("_in_second") == 1)) \
        .select(*SPEND_KEY, "vk_cost", "ya_cost")


def unmatched_spend(ads: DataFrame, mart: DataFrame) -> DataFrame:
    """Per-feed spend rows on campaign-days that drew no attributed visitor.

    A spend key matches when some mart row has the same click date, source,
    medium and campaign; a NULL in any key never matches, so such rows are kept.
    """
    keys = mart.select(F.to_date("visit_date").alias("campaign_date"),
                       F.col("utm_source"), F.col("utm_medium"), F.col("utm_campaign")) \
        .dropna().distinct()
    spend = spend_by_feed_key(ads)
    return spend.join(keys, SPEND_KEY, "left_anti") \
        .select("feed", "campaign_date", *UTM, "total_cost")


def spend_by_ad_creative(ads_full: DataFrame) -> DataFrame:
    """Spend per feed, campaign, ad and creative tag, for each day and each week (its Monday).

    Spend is summed per day first, so that weeks add up a few days instead of reading every row twice.
    """
    creative = ["feed", "campaign_id", "ad_id", "utm_content"]
    days = ads_full.groupBy(*creative, "campaign_date").agg(F.sum("daily_spent").alias("spent"))
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start"))
                        for name, start in (("day", F.col("campaign_date")), ("week", week_monday("campaign_date")))])
    return days.select(*creative, F.inline(periods), "spent") \
        .groupBy(*creative, "period", "period_start").agg(F.sum("spent").alias("total_cost"))
