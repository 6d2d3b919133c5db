"""Conversion funnel and time-to-lead statistics over the attribution mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import elapsed_days, is_buyer, percent
from paidtrail.operators.traffic import APPROX_RSD

# Accuracy of percentile_approx: the rank error is at most n / accuracy.
APPROX_PERCENTILE_ACCURACY = 10_000


def funnel_counts(mart: DataFrame) -> DataFrame:
    """One row: distinct visitors, distinct leads and distinct buyers of the mart.

    A buyer is a lead with a non-NULL, non-zero amount (refunds count; status is
    ignored).  One row even for an empty mart.
    """
    return mart.agg(
        F.count_distinct("visitor_id").alias("count_visitors"),
        F.count_distinct("lead_id").alias("count_leads"),
        F.count_distinct(F.when(is_buyer("amount"), F.col("lead_id"))).alias("count_buyers"))


def funnel_rates(mart: DataFrame) -> DataFrame:
    """The funnel with per_leads = 100 * leads / visitors and
    per_buyers = 100 * buyers / leads (exact, two places, NULL for a 0 divisor)."""
    counts = funnel_counts(mart)
    return counts.select("count_visitors", "count_leads", "count_buyers",
                         percent("count_leads", "count_visitors").alias("per_leads"),
                         percent("count_buyers", "count_leads").alias("per_buyers"))


def approx_funnel_counts(mart: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimates of the funnel counts (0 exactly for an empty set)."""
    return mart.agg(
        F.approx_count_distinct("visitor_id", rsd).alias("count_visitors"),
        F.approx_count_distinct("lead_id", rsd).alias("count_leads"),
        F.approx_count_distinct(F.when(is_buyer("amount"), F.col("lead_id")), rsd).alias("count_buyers"))


def with_lead_lag(mart: DataFrame, name: str = "lag_days") -> DataFrame:
    """Add whole 24-hour periods from click to lead creation (NULL without a lead)."""
    return mart.withColumn(name, elapsed_days("visit_date", "created_at"))


def _percentile_disc(column: str, p: float):
    return F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY {column})")


def days_to_lead_percentile(mart: DataFrame, p: float = 0.9) -> DataFrame:
    """Discrete ``p`` percentile of click-to-lead days per source and medium.

    The value at position ceil(p * n) of the n ascending lags; NULL when the group
    has no lead.  Ordered by days_to_lead descending, NULLs last.  Spark keeps a
    value -> count map per group, so state grows with distinct day counts only.
    """
    lagged = with_lead_lag(mart)
    return lagged.groupBy("utm_source", "utm_medium") \
        .agg(_percentile_disc("lag_days", p).cast("double").alias("days_to_lead")) \
        .orderBy(F.desc_nulls_last("days_to_lead"))


def days_to_lead_histogram(mart: DataFrame) -> DataFrame:
    """Number of attributed leads per source, medium and whole days to lead."""
    lagged = with_lead_lag(mart).where(F.col("lead_id").isNotNull())
    return lagged.groupBy("utm_source", "utm_medium", F.col("lag_days").cast("long").alias("lag_days")) \
        .agg(F.count(F.lit(1)).alias("leads_count"))


def days_to_lead_percentiles_by_campaign(mart: DataFrame) -> DataFrame:
    """Median, 75th and 90th discrete percentiles of days to lead per campaign."""
    lagged = with_lead_lag(mart)
    return lagged.groupBy("utm_source", "utm_medium", "utm_campaign").agg(
        F.count("lead_id").alias("leads_count"),
        _percentile_disc("lag_days", 0.5).cast("long").alias("p50"),
        _percentile_disc("lag_days", 0.75).cast("long").alias("p75"),
        _percentile_disc("lag_days", 0.9).cast("long").alias("p90"))


def approx_days_to_lead_percentile(mart: DataFrame, p: float = 0.9,
                                   accuracy: int = APPROX_PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate ``p`` percentile of days to lead per source and medium.

    ``percentile_approx`` returns one of the observed lags whose rank is within
    n / accuracy of the exact position, from a bounded-size summary per group.
    """
    lagged = with_lead_lag(mart)
    return lagged.groupBy("utm_source", "utm_medium").agg(
        F.percentile_approx("lag_days", p, accuracy).cast("double").alias("days_to_lead"))
