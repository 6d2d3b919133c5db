"""What leads went through before they were created: paths, credit under several models, and lengths.

A visitor with a large share of all visits, such as a crawler, may also have many leads.  So leads are never
paired with single visits: ordered scans give each lead its running totals, and what is built from a whole path
is built once for all leads that share it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.functions import elapsed_days, is_paid, is_purchase
from paidtrail.functions.calendar import fractional_days
from paidtrail.operators.attribution import lead_level_last_paid_click, visits_with_leads
from paidtrail.operators.paths import paid_touches_before_lead
from paidtrail.operators.quality import first_visit_per_visitor
from paidtrail.operators.sequence import ordered_scan

UTM = ["utm_source", "utm_medium", "utm_campaign"]
#: Decaying weights are added up relative to the start of spans of so many half-lives, which keeps them
#: within the range of a double however long the log is.
_SPAN = 512


def _distinct_leads(leads: DataFrame) -> DataFrame:
    return leads.where(F.col("visitor_id").isNotNull()).dropDuplicates(["lead_id"])


def conversion_paths(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Sequences of channels before a lead, with leads, purchases and revenue of each.

    A step is ``source/medium`` of a paid visit at or before the lead's creation; steps equal to the one before
    are dropped, and the rest are joined with `` > ``.  Leads without such a visit drop out.

    Plan: one ordered scan finds the visits where the channel changes, a second gives each lead the number of
    changes before it.  A visitor's steps are gathered once, and each of its prefixes that some lead has is built once.
    """
    visits = visits_with_leads(sessions.where(is_paid("medium")), leads) \
        .select("visitor_id", "visit_date", F.coalesce("source", F.lit("")).alias("source"), "medium").distinct() \
        .withColumn("step", F.concat_ws("/", "source", "medium"))
    changes = ordered_scan(visits, ["visitor_id"], ["visit_date", "source", "medium"], lags={"before": "step"}) \
        .where(~F.col("step").eqNullSafe(F.col("before")))
    timeline = changes.select("visitor_id", F.col("visit_date").alias("at"), F.lit(0).alias("is_lead"), "source", "medium", "step") \
        .unionByName(_distinct_leads(leads).select(
            "visitor_id", F.col("created_at").alias("at"), F.lit(1).alias("is_lead"), "amount", "status_id"), allowMissingColumns=True)
    placed = ordered_scan(timeline, ["visitor_id"], ["at", "is_lead", "source", "medium"], sums={"n_steps": 1 - F.col("is_lead")})
    ends = placed.where("is_lead = 1 and n_steps > 0").groupBy("visitor_id", "n_steps").agg(
        F.count("*").alias("leads_count"), F.count_if(is_purchase()).alias("purchases_count"), F.sum("amount").alias("revenue"))
    steps = placed.where("is_lead = 0").groupBy("visitor_id").agg(
        F.array_sort(F.collect_list(F.struct("n_steps", "step")))["step"].alias("steps"))
    return ends.join(steps, "visitor_id") \
        .groupBy(F.array_join(F.slice("steps", F.lit(1), F.col("n_steps").cast("int")), " > ").alias("path")) \
        .agg(*[F.sum(c).alias(c) for c in ("leads_count", "purchases_count", "revenue")])


def attribution_model_comparison(sessions: DataFrame, leads: DataFrame,
                                 half_life: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Leads and revenue credited to each campaign by the last, first, linear and decay models.

    Touches are the distinct paid visits (visit_date, source, medium, campaign) at or before a lead's creation.  The
    latest or earliest takes all, each an equal part, or parts that halve with every ``half_life`` of age.
    Ties go to the smallest source, medium and campaign, NULLs last.  Leads without touches drop out.

    Plan: a lead is joined to its visitor's campaigns, and an ordered scan per campaign gives the number of touches,
    their decayed weight and the outermost dates.  One window over the few campaigns of a lead makes these into parts.
    """
    start = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
    age = fractional_days(start, "at") / F.lit(half_life / dt.timedelta(days=1))
    touches = visits_with_leads(sessions.where(is_paid("medium")), leads).select(
        "visitor_id", F.col("visit_date").alias("at"), *[F.col(c[4:]).alias(c) for c in UTM]).distinct() \
        .withColumn("span", F.floor(age / _SPAN)) \
        .withColumns({"weight": F.pow(F.lit(2.0), age - F.col("span") * _SPAN), "touch": F.col("at"), "is_lead": F.lit(0)})
    group = ["visitor_id", *UTM, "span"]
    reached = touches.groupBy(group).agg(F.min("at").alias("since"))
    rows = _distinct_leads(leads).select("visitor_id", F.col("created_at").alias("at"), "lead_id", "amount", F.lit(1).alias("is_lead")) \
        .join(reached, "visitor_id").where("since <= at").drop("since")
    counted = ordered_scan(
        touches.unionByName(rows, allowMissingColumns=True), group, ["at", "is_lead"],
        sums={"n": 1 - F.col("is_lead"), "decayed": F.coalesce("weight", F.lit(0.0))},
        maxes={"latest": F.col("touch")}, mins={"earliest": F.col("touch")}).where("is_lead = 1")

    lead = Window.partitionBy("lead_id")
    ties = [F.asc_nulls_last(c) for c in UTM]
    counted = counted.withColumn("decayed", F.col("decayed") * F.pow(F.lit(2.0), (F.col("span") - F.max("span").over(lead)) * _SPAN))
    parts = {
        "last": (F.row_number().over(lead.orderBy(F.desc("latest"), *ties)) == 1).cast("double"),
        "first": (F.row_number().over(lead.orderBy("earliest", *ties)) == 1).cast("double"),
        "linear": F.col("n") / F.sum("n").over(lead),
        "decay": F.col("decayed") / F.sum("decayed").over(lead),
    }
    amount = F.coalesce("amount", F.lit(0)).cast("double")
    return counted.withColumns(parts).groupBy(*UTM).agg(
        *[F.sum(model).alias(f"{model}_leads") for model in parts],
        *[F.sum(F.col(model) * amount).alias(f"{model}_revenue") for model in parts])


def visitor_journey_lengths(sessions_full: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads by source of the last paid click, number of paid touches, and days since the first visit.

    Days are whole periods of 24 hours from the visitor's first visit of any medium; NULL without one
    before the lead.  The source is NULL without a paid visit.
    """
    touches = paid_touches_before_lead(sessions_full, leads)
    source = lead_level_last_paid_click(sessions_full, leads).select("lead_id", "utm_source")
    since = F.when(F.col("first_visit") <= F.col("created_at"), elapsed_days("first_visit", "created_at"))
    return touches.join(source, "lead_id").join(first_visit_per_visitor(sessions_full, "first_visit"), "visitor_id", "left") \
        .groupBy("utm_source", "paid_touches", since.cast("bigint").alias("days_to_lead")).agg(F.count("*").alias("leads_count"))
