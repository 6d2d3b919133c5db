"""Advertising audiences: every visitor sorted by what they did and bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import descending_time_key, is_paid, is_purchase
from paidtrail.functions.calendar import duration, elapsed

#: CRM status of a lead that was closed without a sale.
LOST_STATUS = 143
_DAY = 86_400_000_000


def ad_audiences(sessions: DataFrame, leads: DataFrame, recent_days: int = 30) -> DataFrame:
    """One row per visitor id of either table: audience, source of the latest paid visit, and latest visit.

    The audience is the first that applies of buyer, open_lead, lost_lead (any other lead), recent (last visit less than
    ``recent_days`` times 24 hours before the newest visit of the log) and past.

    Plan: visits and leads are stacked, so that one aggregation, combined before its shuffle, sees all of a visitor.
    """
    paid = F.when(is_paid("medium"), F.struct(descending_time_key("visit_date").alias("newest"), "source"))
    visits = sessions.select("visitor_id", "visit_date", paid.alias("paid"))
    rows = visits.unionByName(leads.select("visitor_id", "status_id", F.lit(True).alias("is_lead")), allowMissingColumns=True)
    visitors = rows.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(
        F.max("visit_date").alias("last_visit"), F.min("paid")["source"].alias("utm_source"),
        F.max(is_purchase()).alias("bought"), F.max(~is_purchase() & (F.col("status_id") != LOST_STATUS)).alias("open"),
        F.max("is_lead").alias("is_lead"))
    newest = sessions.agg(F.max("visit_date").alias("newest"))
    audience = F.when(F.col("bought"), "buyer").when(F.col("open"), "open_lead").when(F.col("is_lead"), "lost_lead") \
        .when(elapsed("last_visit", "newest") < duration(recent_days * _DAY), "recent").otherwise("past")
    # The newest visit is a single row.
    return visitors.join(F.broadcast(newest)).select("visitor_id", audience.alias("audience"), "utm_source", "last_visit")


def export_lists(audiences: DataFrame, path: str) -> None:
    """Write the visitor ids of each audience as text files in a folder of their own, replacing earlier lists."""
    audiences.select("audience", "visitor_id").hint("rebalance", "audience") \
        .write.mode("overwrite").partitionBy("audience").text(path)
