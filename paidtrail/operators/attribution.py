"""Attribution marts: who gets credit for a visitor and their lead.

The central object is the **last-paid-click mart**: one row per visitor that has
a paid visit, holding the visitor's latest paid visit and at most one lead, the
earliest one created at or after that visit.

Semantics kept on purpose:

* Paid means a non-NULL medium other than exactly 'organic'.  The filter runs
  before ranking, so a later organic visit never displaces a paid one.
* Ranking ignores leads.  If a visitor clicks, becomes a lead and clicks again,
  the second click wins and the lead is not attached (it is "lost").
* All NULL visitor ids form one visitor; its row never has a lead.
* Ties are broken deterministically: visits on equal ``visit_date`` go to the
  smallest (source, medium, campaign), leads on equal ``created_at`` to the
  smallest (lead_id, amount, status_id, closing_reason), NULLs last.

Plan shape.  Instead of joining every paid visit to every later lead and ranking
the pairs (work per visitor = visits x leads), the mart picks the visit first and
joins second.  Both picks are ``min`` aggregates over ordered structs, so Spark
combines them map-side before the shuffle: a crawler cookie with a tenth of all
visits collapses to one row per map task instead of landing in one task.  The
join and the second aggregate reuse the ``visitor_id`` hash partitioning of the
first, so the mart costs one shuffle of the (pre-aggregated) visits and one of
the leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import descending_time_key, is_paid, null_last_key
from paidtrail.functions.predicates import ORGANIC_MEDIUM
from paidtrail.operators.sequence import ordered_scan

VISIT_OUT = ["visitor_id", "visit_date", "utm_source", "utm_medium", "utm_campaign"]
LEAD_OUT = ["lead_id", "created_at", "amount", "closing_reason", "status_id"]
MART_COLUMNS = VISIT_OUT + LEAD_OUT


def paid_visits(sessions: DataFrame, organic: str = ORGANIC_MEDIUM) -> DataFrame:
    """Visits whose medium is not NULL and not exactly ``organic``."""
    return sessions.where(is_paid("medium", organic))


def visits_with_leads(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visits of visitors that left a lead: a small part of the log, and all that
    lead-by-lead reports need to put in order."""
    return sessions.join(leads.select("visitor_id"), "visitor_id", "left_semi")


def pick_visit_per_visitor(visits: DataFrame, latest: bool = True) -> DataFrame:
    """One visit per visitor_id: the latest (or earliest) by ``visit_date``.

    Ties go to the smallest (source, medium, campaign), NULLs last.  Output
    columns: visitor_id, visit_date, utm_source, utm_medium, utm_campaign.
    """
    time_key = [descending_time_key("visit_date")] if latest else null_last_key("visit_date")
    best = F.min(F.struct(
        *[k.alias(f"k{i}") for i, k in enumerate(time_key + null_last_key("source", "medium", "campaign"))],
        F.col("visit_date").alias("visit_date"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )).alias("_v")
    return visits.groupBy("visitor_id").agg(best) \
        .select("visitor_id", *[F.col(f"_v.{c}").alias(c) for c in VISIT_OUT[1:]])


def attach_first_lead(chosen: DataFrame, leads: DataFrame) -> DataFrame:
    """Attach to each chosen visit the visitor's earliest lead created at or after it.

    Ties on ``created_at`` go to the smallest (lead_id, amount, status_id,
    closing_reason), NULLs last.  Visits without such a lead keep NULL lead
    columns.  A NULL visitor_id never matches.
    """
    lead_side = leads.where(F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("_lead_visitor"), *LEAD_OUT)
    joined = chosen.join(
        lead_side,
        (chosen["visitor_id"] == lead_side["_lead_visitor"]) & (lead_side["created_at"] >= chosen["visit_date"]),
        "left")
    key = null_last_key("created_at", "lead_id", "amount", "status_id", "closing_reason")
    lead = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)], *[F.col(c).alias(c) for c in LEAD_OUT])
    best = F.min(F.when(F.col("_lead_visitor").isNotNull(), lead)).alias("_l")
    return joined.groupBy(*chosen.columns).agg(best) \
        .select(*chosen.columns, *[F.col(f"_l.{c}").alias(c) for c in LEAD_OUT])


def last_paid_click(sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC_MEDIUM) -> DataFrame:
    """The last-paid-click attribution mart (see the module docstring).

    Columns: visitor_id, visit_date, utm_source, utm_medium, utm_campaign,
    lead_id, created_at, amount, closing_reason, status_id.  Key: visitor_id.
    Law: ``created_at >= visit_date`` whenever a lead is attached.
    """
    chosen = pick_visit_per_visitor(paid_visits(sessions, organic), latest=True)
    return attach_first_lead(chosen, leads)


def first_paid_click_mart(sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC_MEDIUM) -> DataFrame:
    """First-paid-click attribution: each visitor's earliest paid visit with the
    first lead created at or after it.  Same columns and tie rules as the
    last-paid-click mart."""
    chosen = pick_visit_per_visitor(paid_visits(sessions, organic), latest=False)
    return attach_first_lead(chosen, leads)


def ranked_paid_clicks(sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC_MEDIUM) -> DataFrame:
    """Every paid visit paired with each of the visitor's leads created at or after
    it, numbered per visitor newest visit first.

    One row per (paid visit row, matching lead row); a visit without a match gives
    one row with NULL lead columns, and repeated input rows multiply rows.  ``rn``
    orders by visit_date descending, then utm_source, utm_medium, utm_campaign,
    created_at, lead_id, amount, status_id, closing_reason ascending, NULLs last.
    NULL visitor ids form one group.

    This is the full pre-ranking relation; the mart equals its ``rn = 1`` rows but
    is built without it.  Numbering runs through :func:`ordered_scan`, so a
    visitor with millions of pairs is spread over many tasks.
    """
    visits = paid_visits(sessions, organic).select(
        "visitor_id", "visit_date",
        F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"))
    lead_side = leads.where(F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("_lead_visitor"), *LEAD_OUT)
    pairs = visits.join(
        lead_side,
        (visits["visitor_id"] == lead_side["_lead_visitor"]) & (lead_side["created_at"] >= visits["visit_date"]),
        "left").drop("_lead_visitor")
    pairs = pairs.withColumn("_newest_first", descending_time_key("visit_date"))
    order = ["_newest_first", "utm_source", "utm_medium", "utm_campaign",
             "created_at", "lead_id", "amount", "status_id", "closing_reason"]
    ranked = ordered_scan(pairs, ["visitor_id"], order, row_number="rn")
    return ranked.select(*MART_COLUMNS, "rn")


def lead_level_last_paid_click(sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC_MEDIUM) -> DataFrame:
    """Credit every lead to its visitor's latest paid visit at or before the lead.

    One row per distinct lead_id.  The chosen visit has the greatest visit_date
    <= created_at among the visitor's paid visits; ties go to the smallest
    (source, medium, campaign), NULLs last.  Visit columns are NULL when there is
    none.  Unlike the mart, later clicks never remove a lead.

    Plan: an as-of lookup without pairing leads with all earlier visits.  Visits
    and leads of a visitor are merged into one timeline; a running maximum of the
    visit time gives each lead its as-of visit time (:func:`ordered_scan`).  The
    visit itself is then an equi-join on (visitor_id, visit_date) against visits
    reduced to one row per visitor and instant.
    """
    lead_rows = leads.dropDuplicates(["lead_id"]).select(
        "lead_id", "visitor_id", "created_at", "amount", "status_id")
    paid = visits_with_leads(paid_visits(sessions, organic), leads)
    per_instant = paid.groupBy("visitor_id", "visit_date").agg(
        F.min(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(null_last_key("source", "medium", "campaign"))],
                       F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
                       F.col("campaign").alias("utm_campaign"))).alias("_v"))
    timeline = per_instant.select(
        "visitor_id", F.col("visit_date").alias("_t"), F.lit(0).alias("_kind"),
        F.col("visit_date").alias("_visit_time"), F.lit(None).cast("string").alias("_lead")
    ).unionByName(
        lead_rows.where(F.col("visitor_id").isNotNull()).select(
            "visitor_id", F.col("created_at").alias("_t"), F.lit(1).alias("_kind"),
            F.lit(None).cast("timestamp_ntz").alias("_visit_time"), F.col("lead_id").alias("_lead")))
    scanned = ordered_scan(timeline, ["visitor_id"], ["_t", "_kind"], maxes={"_as_of": F.col("_visit_time")})
    as_of = scanned.where(F.col("_kind") == 1).select(F.col("_lead").alias("lead_id"), "_as_of")
    visit = per_instant.select(F.col("visitor_id").alias("_pv"), F.col("visit_date").alias("_pv_time"),
                               "_v.utm_source", "_v.utm_medium", "_v.utm_campaign")
    out = lead_rows.join(as_of, "lead_id", "left")
    out = out.join(visit, (out["visitor_id"] == visit["_pv"]) & (out["_as_of"] == visit["_pv_time"]), "left")
    return out.select("lead_id", "visitor_id", "created_at", "amount", "status_id",
                      F.col("_as_of").alias("visit_date"), "utm_source", "utm_medium", "utm_campaign")


def top_last_paid_clicks(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` mart rows with the largest amount.

    Order: amount descending NULLs last, then visit_date, utm_source, utm_medium,
    utm_campaign and visitor_id ascending NULLs last.  Spark plans the sort and
    limit as a per-partition top-k merged in one place.
    """
    return mart.orderBy(F.desc_nulls_last("amount"),
                        *[F.asc_nulls_last(c) for c in VISIT_OUT[1:]],
                        F.asc_nulls_last("visitor_id")).limit(n)
