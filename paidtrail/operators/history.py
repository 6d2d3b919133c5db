"""Attribution history: how the mart looked at the end of every day.

Rebuilding the last-paid-click mart once per calendar date would cost one full
pass per day.  Instead each visitor's timeline is cut into epochs: from the last
paid visit of a day to the next day with one the chosen visit stays the same, and within an
epoch the attached lead, once it exists, is always the first lead created at or
after the epoch's visit (a later-known lead can never be earlier).  Each epoch
therefore adds a visitor to its source from one day until the day the next
one replaces it, and its lead from the lead's creation day within that span.
Those are +1 / -1 events per (source, day); a running sum per source over the
days gives every day's mart totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.functions import descending_time_key, is_paid, null_last_key


def _epochs(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """The last paid visit of each visitor's day, the day of the next one, and the first lead from the visit on.

    A visit that another follows on the same day is in no mart, so one visit and two leads a day are all that
    has to be put in order.  That bounds the rows of one visitor by the days of the log.
    """
    best = F.min(F.struct(descending_time_key("visit_date").alias("newest"), *[
        k.alias(name) for k, name in zip(null_last_key("source", "medium", "campaign"), ("a", "source", "b", "medium", "c", "campaign"))]))
    visits = sessions.where(is_paid("medium")).groupBy("visitor_id", F.to_date("visit_date").alias("day")) \
        .agg(F.max("visit_date").alias("visit_date"), best["source"].alias("utm_source"))

    key = null_last_key("created_at", "lead_id", "amount", "status_id", "closing_reason")
    lead = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)], "created_at", "amount")
    first_leads = leads.where(F.col("visitor_id").isNotNull()).withColumn("day", F.to_date("created_at")) \
        .join(visits.drop("utm_source"), ["visitor_id", "day"], "left").groupBy("visitor_id", "day").agg(
            F.min(lead).alias("first"), F.min(F.when(F.col("created_at") >= F.col("visit_date"), lead)).alias("first_after"))

    days = visits.withColumn("is_visit", F.lit(True)).join(first_leads, ["visitor_id", "day"], "full")
    later = Window.partitionBy("visitor_id").orderBy(F.desc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "visitor_id", "visit_date", "utm_source", "is_visit", F.min(F.when(F.col("is_visit"), F.col("day"))).over(later).alias("_next"),
        F.when(F.col("day").isNotNull(), F.least("first_after", F.min("first").over(later))).alias("_first_lead")).where("is_visit")


def attributed_revenue_as_of_day(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per as-of date D and utm_source: the mart built from visits and leads known by
    the end of D (visit_date and created_at before D + 1 day).

    D runs over every calendar date from the least to the greatest visit date.
    visitors_count counts mart rows with a visitor_id, leads_count rows with a
    lead, revenue sums their amount (NULL when none).  A row exists when the
    mart of D has a row with that source.
    """
    epochs = _epochs(sessions, leads)
    start = F.to_date("visit_date")
    end = F.col("_next")
    lead_day = F.greatest(start, F.to_date("_first_lead.created_at"))
    has_lead = F.col("_first_lead").isNotNull() & (end.isNull() | (lead_day < end))
    amount = F.col("_first_lead.amount")
    zero = F.lit(0).cast("long")
    person = F.col("visitor_id").isNotNull().cast("long")

    def event(day, sign, lead_part: bool):
        s = F.lit(sign).cast("long")
        if lead_part:
            return F.struct(day.alias("day"), zero.alias("rows"), zero.alias("visitors"), s.alias("leads"),
                            (s * amount).alias("revenue"), (s * amount.isNotNull().cast("long")).alias("amounts"))
        return F.struct(day.alias("day"), s.alias("rows"), (s * person).alias("visitors"), zero.alias("leads"),
                        zero.alias("revenue"), zero.alias("amounts"))

    events = F.array_compact(F.array(
        event(start, 1, False),
        F.when(end.isNotNull(), event(end, -1, False)),
        F.when(has_lead, event(lead_day, 1, True)),
        F.when(has_lead & end.isNotNull(), event(end, -1, True))))
    deltas = epochs.select("utm_source", F.explode(events).alias("e")) \
        .groupBy("utm_source", F.col("e.day").alias("day")) \
        .agg(*[F.sum(f"e.{c}").alias(c) for c in ("rows", "visitors", "leads", "revenue", "amounts")])

    lo = sessions.select(F.to_date(F.min("visit_date"))).scalar()
    hi = sessions.select(F.to_date(F.max("visit_date"))).scalar()
    running = Window.partitionBy("utm_source").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy("utm_source").orderBy("day")
    levels = deltas.select(
        "utm_source", "day",
        *[F.sum(c).over(running).alias(c) for c in ("rows", "visitors", "leads", "revenue", "amounts")],
        F.lead("day").over(nxt).alias("_next_day"))
    # Each level holds from its day until the day before the source's next change,
    # clipped to the visit date range (lo and hi are scalar subqueries).
    first = F.greatest(F.col("day"), lo)
    last = F.least(F.coalesce(F.date_sub("_next_day", 1), hi), hi)
    days = levels.where(F.col("rows") > 0) \
        .select("*", F.explode(F.when(first <= last, F.sequence(first, last))).alias("as_of_date"))
    return days.select(
        "as_of_date", "utm_source",
        F.col("visitors").cast("long").alias("visitors_count"),
        F.col("leads").cast("long").alias("leads_count"),
        F.when(F.col("amounts") > 0, F.col("revenue")).cast("long").alias("revenue"))
