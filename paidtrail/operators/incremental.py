"""Merging a batch of new visits and leads into a stored last-paid-click mart.

The mart over all rows seen so far can be updated from a batch without the
earlier visits:

* A visitor's chosen visit is the best of their stored mart visit and the new
  batch's paid visits (the choice is a minimum, so it composes).
* The attached lead is the earliest lead at or after that visit among *all*
  leads seen so far, which is why a deduplicated lead store is kept beside the
  mart: a new later click can move the attachment to a lead that arrived in an
  earlier batch.

Only visitors touched by the batch are recomputed; every other mart row is
carried over unchanged.  Re-applying a batch changes nothing (minimum and
deduplication are idempotent), so redelivered batches are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import is_purchase
from paidtrail.functions.predicates import ORGANIC_MEDIUM
from paidtrail.operators.attribution import (
    MART_COLUMNS,
    VISIT_OUT,
    attach_first_lead,
    paid_visits,
    pick_visit_per_visitor,
)
from paidtrail.sources import schemas

LEAD_STORE_COLUMNS = [f.name for f in schemas.LEADS_CORE.fields]
FUNNEL_KEYS = ["visit_date", "utm_source", "utm_medium", "utm_campaign"]
FUNNEL_STATE = ["rows", "visitors_count", "leads_count", "purchases_count", "revenue_sum", "revenue_n"]


def empty_mart(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.MART)


def empty_lead_store(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.LEADS_CORE)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _as_visits(mart_rows: DataFrame) -> DataFrame:
    """The visits of mart rows, as columns of the visit log."""
    return mart_rows.select(
        "visitor_id", "visit_date", F.col("utm_source").alias("source"),
        F.col("utm_medium").alias("medium"), F.col("utm_campaign").alias("campaign"))


def best_visits(visits: DataFrame, organic: str = ORGANIC_MEDIUM) -> DataFrame:
    """The one visit per visitor that can enter the mart.  Merging these rows equals merging ``visits``."""
    return _as_visits(pick_visit_per_visitor(paid_visits(visits, organic), latest=True))


def merge_batch(mart: DataFrame, lead_store: DataFrame, visits: DataFrame, leads: DataFrame,
                organic: str = ORGANIC_MEDIUM) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Apply one batch of visit rows and lead rows (core columns) to the stored state.

    Returns (new_mart, new_lead_store, old_rows, new_rows), where old_rows and
    new_rows are the mart rows of the touched visitors before and after the
    batch, for callers that maintain roll-ups of the mart incrementally.
    """
    batch_best = best_visits(visits, organic)
    lead_rows = leads.select(*LEAD_STORE_COLUMNS)
    new_store = lead_store.unionByName(lead_rows).dropDuplicates(["lead_id"])

    touched = batch_best.select("visitor_id").unionByName(
        lead_rows.where(F.col("visitor_id").isNotNull()).select("visitor_id")).distinct()
    old_rows = mart.join(touched, _null_safe_keys(mart, touched, ["visitor_id"]), "left_semi")
    candidates = _as_visits(old_rows).unionByName(batch_best)
    chosen = pick_visit_per_visitor(candidates, latest=True).select(*VISIT_OUT)
    their_leads = new_store.join(touched, "visitor_id", "left_semi")
    new_rows = attach_first_lead(chosen, their_leads).select(*MART_COLUMNS)

    kept = mart.join(touched, _null_safe_keys(mart, touched, ["visitor_id"]), "left_anti")
    return kept.unionByName(new_rows), new_store, old_rows, new_rows


def funnel_contributions(rows: DataFrame, sign: int, purchase_status: int = 142) -> DataFrame:
    """Signed per-campaign-day contributions of mart rows to the funnel state."""
    s = F.lit(sign).cast("long")
    return rows.groupBy(F.to_date("visit_date").alias("visit_date"), "utm_source", "utm_medium", "utm_campaign") \
        .agg((s * F.count(F.lit(1))).alias("rows"),
             (s * F.count("visitor_id")).alias("visitors_count"),
             (s * F.count("lead_id")).alias("leads_count"),
             (s * F.count_if(F.coalesce(is_purchase("status_id", purchase_status), F.lit(False)))).alias(
                 "purchases_count"),
             (s * F.coalesce(F.sum("amount"), F.lit(0))).alias("revenue_sum"),
             (s * F.count("amount")).alias("revenue_n"))


def apply_funnel_delta(state: DataFrame, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Funnel state after retracting ``old_rows`` and adding ``new_rows``.

    The state keeps, per campaign-day, the number of mart rows and of non-NULL
    amounts beside the counts, so a group that loses its last row disappears and
    revenue becomes NULL when no amount is left.  Keys are compared NULL-safe.
    """
    delta = funnel_contributions(old_rows, -1).unionByName(funnel_contributions(new_rows, 1))
    combined = state.select(*FUNNEL_KEYS, *FUNNEL_STATE).unionByName(delta)
    merged = combined.groupBy(*FUNNEL_KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in FUNNEL_STATE])
    return merged.where(F.col("rows") > 0)


def empty_funnel_state(spark) -> DataFrame:
    schema = ("visit_date date, utm_source string, utm_medium string, utm_campaign string, "
              + ", ".join(f"{c} bigint" for c in FUNNEL_STATE))
    return spark.createDataFrame([], schema)


def funnel_from_state(state: DataFrame) -> DataFrame:
    """The campaign-day funnel (campaign_daily_funnel's columns) from the kept state."""
    return state.select(*FUNNEL_KEYS, "visitors_count", "leads_count", "purchases_count",
                        F.when(F.col("revenue_n") > 0, F.col("revenue_sum")).alias("revenue"))
