"""Any-touch revenue and the cost-versus-revenue reports built on it.

Any-touch credit does not use the mart: every lead credits its full amount to
every vk or yandex visit row of the same visitor, with no time order, paid
filter or deduplication, on the lead's day of month.  A lead therefore counts
once per matching visit, and totals need not agree with the mart's.

Plan shape.  Joining leads to raw visits would materialise one row per (lead,
visit) pair, and a crawler cookie makes that fan-out explode.  Visits are first
reduced to a count per (visitor, source, medium) -- combined map-side -- and the
lead amount is multiplied by that count, which gives the same sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import day_of_month_text
from paidtrail.functions.predicates import AD_PLATFORM_SOURCES


def any_touch_revenue(sessions: DataFrame, leads: DataFrame, sources=AD_PLATFORM_SOURCES,
                      by=("utm_source", "utm_medium"), visits: str | None = None) -> DataFrame:
    """Lead amounts credited to every matching visit, per ``by`` and lead day of month.

    ``by`` is ('utm_source', 'utm_medium') or ('utm_source',).  ``visits`` names the
    column with the number of visits that a row of ``sessions`` stands for, if not one.  Columns: ``by``,
    campaign_date (two-digit day of month of created_at), total_revenue (NULL
    when every credited amount is NULL).  Only groups with a pair appear.
    """
    by = list(by)
    names = {"utm_source": "source", "utm_medium": "medium"}
    touches = sessions.where(F.col("visitor_id").isNotNull() & F.col("source").isin(*sources)) \
        .groupBy("visitor_id", *[F.col(names[b]).alias(b) for b in by]) \
        .agg((F.sum(visits) if visits else F.count("*")).alias("_touches"))
    credited = leads.where(F.col("visitor_id").isNotNull()) \
        .select("visitor_id", "amount", day_of_month_text("created_at").alias("campaign_date")) \
        .join(touches, "visitor_id", "inner")
    return credited.groupBy(*by, "campaign_date") \
        .agg(F.sum(F.col("amount") * F.col("_touches")).alias("total_revenue"))


def cost_revenue_by_source(sessions: DataFrame, leads: DataFrame, ads: DataFrame,
                           sources=AD_PLATFORM_SOURCES, visits: str | None = None) -> DataFrame:
    """Spend against any-touch revenue per source.

    Cost rows are per feed, source and day of month; each takes the revenue of the
    same source and day of month, so revenue on days without spend is lost and a
    source present in two feeds counts its revenue twice.
    """
    cost = ads.groupBy("feed", "utm_source", day_of_month_text("campaign_date").alias("campaign_date")) \
        .agg(F.sum("daily_spent").alias("total_cost"))
    revenue = any_touch_revenue(sessions, leads, sources, by=("utm_source",), visits=visits)
    return cost.join(revenue, ["utm_source", "campaign_date"], "left") \
        .groupBy("utm_source") \
        .agg(F.sum("total_cost").alias("total_cost"), F.sum("total_revenue").alias("total_revenue"))


def cost_revenue_by_channel_day(sessions: DataFrame, leads: DataFrame, ads: DataFrame,
                                sources=AD_PLATFORM_SOURCES, visits: str | None = None) -> DataFrame:
    """Spend against any-touch revenue per day of month, source and medium."""
    cost = ads.groupBy("feed", "utm_source", "utm_medium",
                       day_of_month_text("campaign_date").alias("campaign_date")) \
        .agg(F.sum("daily_spent").alias("total_cost"))
    revenue = any_touch_revenue(sessions, leads, sources, by=("utm_source", "utm_medium"), visits=visits)
    return cost.join(revenue, ["utm_source", "utm_medium", "campaign_date"], "left") \
        .groupBy("campaign_date", "utm_source", "utm_medium") \
        .agg(F.sum("total_cost").alias("total_cost"), F.sum("total_revenue").alias("total_revenue"))
