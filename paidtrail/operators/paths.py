"""Visitor paths: browsing sessions, touches before a lead, and multi-touch credit.

These reports order each visitor's visits in time.  A visitor can hold a large
share of all rows (a crawler cookie does), so nothing here puts all visits of a
visitor in one window: sessions are made day by day, other ordered work runs through
:func:`paidtrail.operators.sequence.ordered_scan`, which spreads one visitor
over many tasks, and per-lead work joins leads to per-visitor summaries whose
size is bounded by the visitor's distinct channels, never by its visits.
"""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidtrail.functions import is_paid, is_purchase
from paidtrail.functions.calendar import duration, elapsed
from paidtrail.operators.attribution import visits_with_leads
from paidtrail.operators.quality import visits_without_texts
from paidtrail.operators.sequence import ordered_scan

# The chain solver runs in Python workers; ship this module's code with the task
# so workers need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])



def _utm_from_visit():
    return [F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign")]


def _lead_rows(leads: DataFrame) -> DataFrame:
    """One row per lead_id with a visitor (repeated export rows are equal)."""
    return leads.where(F.col("visitor_id").isNotNull()).dropDuplicates(["lead_id"])


def visit_sessionization(sessions: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Browsing sessions: a visitor's visits split where the pause exceeds ``gap``.

    Visits with a NULL visitor_id are left out.  A visit at most ``gap`` after
    the previous one continues the session.  One row per session: visitor_id,
    session_start, session_end, visit_count (rows, repeats included) and
    paid_visits (rows with a paid medium).

    Plan: each visitor's day is split on its own, so a crawler's visits are spread over many tasks.  Parts that a
    pause of at most ``gap`` joins across midnight are then put together.  A day has few parts, as each but the
    last is followed by a pause, so all parts of one visitor fit one task.
    """
    pause = duration(int(gap / dt.timedelta(microseconds=1)))

    def numbered(rows: DataFrame, group: list[str]) -> DataFrame:
        """Rows from ``start`` to ``end`` with the number of their session within ``group``."""
        in_order = Window.partitionBy(*group).orderBy("start")
        before = F.lag("end").over(in_order)
        return rows.withColumn("opens", F.when(before.isNull() | (elapsed(before, "start") > pause), 1).otherwise(0)) \
            .withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    visits = sessions.where(F.col("visitor_id").isNotNull()).select(
        "visitor_id", F.to_date("visit_date").alias("day"), F.col("visit_date").alias("start"),
        F.col("visit_date").alias("end"), is_paid("medium").alias("paid"))
    parts = numbered(visits, ["visitor_id", "day"]).groupBy("visitor_id", "day", "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("visits"), F.count_if("paid").alias("paid"))
    return numbered(parts.drop("session"), ["visitor_id"]).groupBy("visitor_id", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("visits").alias("visit_count"), F.sum("paid").alias("paid_visits")).drop("session")


def paid_touches_before_lead(sessions_full: DataFrame, leads: DataFrame) -> DataFrame:
    """Number and span of the paid visits each lead had before it was created.

    One row per distinct lead_id with a visitor.  A touch is a distinct paid visit
    row (all seven columns, repeats once) of the same visitor at or before
    created_at.  paid_touches counts them (0 if none), first_touch / last_touch are
    their least and greatest visit_date, touched_sources counts distinct sources.

    Plan: an as-of scan instead of pairing each lead with all earlier visits.
    Touches, "first visit from this source" events and leads are merged into one
    timeline per visitor; running counts, minimum and maximum give every lead its
    totals at its creation time.
    """
    touches = visits_with_leads(sessions_full.where(is_paid("medium")), leads).distinct()
    touch_events = touches.select(
        "visitor_id", F.col("visit_date").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(1).alias("_w"), F.lit(0).alias("_w_src"), F.col("visit_date").alias("_vt"),
        F.lit(None).cast("string").alias("lead_id"), F.lit(None).cast("timestamp_ntz").alias("created_at"))
    source_events = touches.groupBy("visitor_id", "source").agg(F.min("visit_date").alias("_t")).select(
        "visitor_id", "_t", F.lit(0).alias("_kind"), F.lit(0).alias("_w"), F.lit(1).alias("_w_src"),
        F.lit(None).cast("timestamp_ntz").alias("_vt"),
        F.lit(None).cast("string").alias("lead_id"), F.lit(None).cast("timestamp_ntz").alias("created_at"))
    lead_events = _lead_rows(leads).select(
        "visitor_id", F.col("created_at").alias("_t"), F.lit(1).alias("_kind"), F.lit(0).alias("_w"),
        F.lit(0).alias("_w_src"), F.lit(None).cast("timestamp_ntz").alias("_vt"), "lead_id", "created_at")
    timeline = touch_events.unionByName(source_events).unionByName(lead_events)
    scanned = ordered_scan(timeline, ["visitor_id"], ["_t", "_kind"],
                           sums={"_touches": F.col("_w"), "_sources": F.col("_w_src")},
                           mins={"first_touch": F.col("_vt")}, maxes={"last_touch": F.col("_vt")})
    return scanned.where(F.col("_kind") == 1).select(
        "lead_id", "visitor_id", "created_at",
        F.coalesce("_touches", F.lit(0)).cast("long").alias("paid_touches"),
        "first_touch", "last_touch",
        F.coalesce("_sources", F.lit(0)).cast("long").alias("touched_sources"))


def linear_touch_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Each lead and its amount split equally over the paid visits before it.

    A lead's touches are the distinct paid visit rows (visit_date, source, medium,
    campaign) of its visitor at or before created_at; each gets 1/m of the lead and
    of its amount (NULL as 0).  Leads without touches drop out.  One row per
    campaign: credited_leads and credited_revenue.

    Plan: a lead is joined to its visitor's distinct campaigns (few per visitor),
    not to its visits.  Per (visitor, campaign) an ordered scan counts touches up
    to each lead's creation; m is the sum of those counts over the lead's
    campaigns.
    """
    touches = visits_with_leads(sessions.where(is_paid("medium")), leads) \
        .select("visitor_id", "visit_date", *_utm_from_visit()).distinct()
    utm = ["utm_source", "utm_medium", "utm_campaign"]
    per_campaign = touches.select("visitor_id", *utm).distinct()
    lead_campaigns = _lead_rows(leads).select("visitor_id", "lead_id", "created_at", "amount") \
        .join(per_campaign, "visitor_id")
    timeline = touches.select("visitor_id", *utm, F.col("visit_date").alias("_t"), F.lit(0).alias("_kind"),
                              F.lit(1).alias("_w"), F.lit(None).cast("string").alias("lead_id"),
                              F.lit(None).cast("long").alias("amount")) \
        .unionByName(lead_campaigns.select("visitor_id", *utm, F.col("created_at").alias("_t"),
                                           F.lit(1).alias("_kind"), F.lit(0).alias("_w"), "lead_id", "amount"))
    counted = ordered_scan(timeline, ["visitor_id", *utm], ["_t", "_kind"], sums={"_before": F.col("_w")})
    credit = counted.where((F.col("_kind") == 1) & (F.col("_before") > 0)) \
        .select("lead_id", *utm, "amount", F.col("_before").cast("double").alias("_before"))
    m = credit.groupBy("lead_id").agg(F.sum("_before").alias("_m"))
    shares = credit.join(m, "lead_id").withColumn("_share", F.col("_before") / F.col("_m"))
    return shares.groupBy(*utm).agg(
        F.sum("_share").alias("credited_leads"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0)).cast("double") * F.col("_share")).alias("credited_revenue"))


_MARKOV_OUT = T.StructType([
    T.StructField("utm_source", T.StringType()), T.StructField("utm_medium", T.StringType()),
    T.StructField("removal_effect", T.DoubleType()), T.StructField("share", T.DoubleType()),
    T.StructField("credited_conversions", T.DoubleType()),
])


def _removal_effects(counts: pd.DataFrame) -> pd.DataFrame:
    """Absorption probabilities of the first-order chain and each channel's removal effect.

    ``counts`` holds every transition count of the chain (its size is bounded by
    the square of the number of channels).  Kinds: 'start', 'channel', 'conversion',
    'null'.
    """
    import numpy as np

    channels = sorted({(s, m) for k, s, m in zip(counts.to_kind, counts.to_source, counts.to_medium)
                       if k == "channel"})
    index = {c: i for i, c in enumerate(channels)}
    n = len(channels)
    q = np.zeros((n, n))
    conv = np.zeros(n)
    start = np.zeros(n)
    out_of = np.zeros(n)
    start_total = 0.0
    for row in counts.itertuples(index=False):
        target = index.get((row.to_source, row.to_medium)) if row.to_kind == "channel" else None
        if row.from_kind == "start":
            start_total += row.n
            if target is not None:
                start[target] += row.n
            continue
        i = index[(row.from_source, row.from_medium)]
        out_of[i] += row.n
        if target is not None:
            q[i, target] += row.n
        elif row.to_kind == "conversion":
            conv[i] += row.n
    converting = float(counts.loc[counts.to_kind == "conversion", "n"].sum())
    if n == 0 or start_total == 0:
        return pd.DataFrame(columns=[f.name for f in _MARKOV_OUT.fields])
    q = q / np.where(out_of > 0, out_of, 1)[:, None]
    conv = conv / np.where(out_of > 0, out_of, 1)
    start = start / start_total

    def reach(qm, st):
        x = np.linalg.lstsq(np.eye(n) - qm, conv, rcond=None)[0]
        return float(st @ x)

    p = reach(q, start)
    effects = []
    for c in range(n):
        qc, sc = q.copy(), start.copy()
        qc[:, c] = 0.0
        sc[c] = 0.0
        effects.append(None if p <= 0 else 1.0 - reach(qc, sc) / p)
    total = sum(e for e in effects if e is not None)
    rows = []
    for (source, medium), effect in zip(channels, effects):
        share = None if effect is None or total == 0 else effect / total
        rows.append((source, medium, effect, share, None if share is None else share * converting))
    return pd.DataFrame(rows, columns=[f.name for f in _MARKOV_OUT.fields])


def markov_transitions(sessions_full: DataFrame, leads: DataFrame, purchase_status: int = 142) -> DataFrame:
    """Transition counts of the paid-visit paths of all visitors.

    Channel = (source, medium) of a paid visit.  A visitor with a purchase lead
    converts, and its path keeps only visits at or before its earliest purchase.
    Each path is start -> channels in visit order (ties by source, medium) ->
    conversion or null; distinct visit rows count once, self-transitions stay.
    Columns: from_kind, from_source, from_medium, to_kind, to_source, to_medium, n.
    """
    conv = leads.where(F.col("visitor_id").isNotNull() & F.coalesce(is_purchase("status_id", purchase_status),
                                                                      F.lit(False))) \
        .groupBy("visitor_id").agg(F.min("created_at").alias("_conv_at"))
    visits = visits_without_texts(sessions_full.where(is_paid("medium") & F.col("visitor_id").isNotNull())).distinct() \
        .select("visitor_id", "visit_date", "source", "medium") \
        .join(conv, "visitor_id", "left") \
        .where(F.col("_conv_at").isNull() | (F.col("visit_date") <= F.col("_conv_at")))
    seq = ordered_scan(visits, ["visitor_id"], ["visit_date", "source", "medium"],
                       row_number="_pos", lags={"_prev_source": "source", "_prev_medium": "medium"})
    first = F.col("_pos") == 1
    steps = seq.select(
        F.when(first, F.lit("start")).otherwise(F.lit("channel")).alias("from_kind"),
        F.when(first, F.lit(None)).otherwise(F.col("_prev_source")).alias("from_source"),
        F.when(first, F.lit(None)).otherwise(F.col("_prev_medium")).alias("from_medium"),
        F.lit("channel").alias("to_kind"), F.col("source").alias("to_source"), F.col("medium").alias("to_medium"))
    last = seq.groupBy("visitor_id").agg(
        F.max(F.struct("visit_date", "source", "medium")).alias("_last"),
        F.max(F.col("_conv_at").isNotNull()).alias("_converted"))
    ends = last.select(
        F.lit("channel").alias("from_kind"), F.col("_last.source").alias("from_source"),
        F.col("_last.medium").alias("from_medium"),
        F.when(F.col("_converted"), F.lit("conversion")).otherwise(F.lit("null")).alias("to_kind"),
        F.lit(None).cast("string").alias("to_source"), F.lit(None).cast("string").alias("to_medium"))
    return steps.unionByName(ends).groupBy("from_kind", "from_source", "from_medium",
                                           "to_kind", "to_source", "to_medium") \
        .agg(F.count(F.lit(1)).alias("n"))


def markov_chain_attribution(sessions_full: DataFrame, leads: DataFrame, purchase_status: int = 142) -> DataFrame:
    """Channel credit from a first-order Markov model and channel removal effects.

    P is the probability of reaching conversion from start under the observed
    transition probabilities; P_c the same with every transition into channel c
    sent to null.  removal_effect = 1 - P_c / P, share = removal_effect / sum of
    removal effects, credited_conversions = share x converting visitors.

    The paths and their transition counts are Spark work over all visits; the
    solve runs on the counted chain, whose size is bounded by the square of the
    number of channels and not by the data, in one grouped pandas task.
    """
    counts = markov_transitions(sessions_full, leads, purchase_status)
    return counts.withColumn("_chain", F.lit(0)).groupBy("_chain").applyInPandas(
        lambda pdf: _removal_effects(pdf.drop(columns=["_chain"])), _MARKOV_OUT)
