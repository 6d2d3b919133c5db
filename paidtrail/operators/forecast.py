"""Revenue that recent clicks will still bring, learned from how earlier clicks turned into sales.

Leads arrive up to weeks after the click, so a campaign's latest days always look worse than they are.  The
revenue per visitor at each delay is estimated from all days old enough to show that delay, unfinished days
included.  Added up, these give the part that a day of any age has yet to earn.  Each campaign's own level is
how its revenue so far compares with this curve, drawn towards 1 where it has few sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import is_paid
from paidtrail.operators.attribution import lead_level_last_paid_click

UTM = ["utm_source", "utm_medium", "utm_campaign"]


def campaign_revenue_forecast(sessions: DataFrame, leads: DataFrame, ads: DataFrame, as_of: dt.date | None = None,
                              horizon: int = 45, prior_leads: float = 20.0) -> DataFrame:
    """One row per campaign with paid visits in the ``horizon`` days up to ``as_of`` (by default the last visit's day).

    visitors counts a visitor once a day; total_cost and revenue are those of these days so far; revenue_to_come is what
    their visitors are still expected to bring within ``horizon`` days of the click.  Leads count for their last
    paid click.  Nothing after ``as_of`` is used.  ``prior_leads`` average leads weigh as much as the campaign's own record.
    """
    if as_of is None:
        as_of = sessions.agg(F.to_date(F.max("visit_date"))).first()[0]
        if as_of is None:
            as_of = dt.date(1970, 1, 1)
    today = F.lit(as_of)
    seen = sessions.where(F.to_date("visit_date") <= today)
    visits = seen.where(is_paid("medium")).groupBy(
        *[F.col(c[4:]).alias(c) for c in UTM], F.to_date("visit_date").alias("click_date")).agg(F.count_distinct("visitor_id").alias("visitors"))
    won = lead_level_last_paid_click(seen, leads.where(F.to_date("created_at") <= today)).where("visit_date is not null") \
        .withColumns({"click_date": F.to_date("visit_date"), "delay": F.datediff("created_at", "visit_date")}) \
        .where(F.col("delay") <= horizon) \
        .groupBy(*UTM, "click_date", "delay").agg(F.sum("amount").alias("revenue"), F.count("*").alias("leads"))
    spent = ads.dropna(subset=UTM).where(F.col("campaign_date") <= today) \
        .groupBy(*UTM, F.col("campaign_date").alias("click_date")).agg(F.sum("daily_spent").alias("cost"))
    days = visits.unionByName(won.drop("delay"), allowMissingColumns=True).unionByName(spent, allowMissingColumns=True) \
        .groupBy(*UTM, "click_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("visitors", "revenue", "leads", "cost")]) \
        .withColumn("age", F.least(F.datediff(today, "click_date"), F.lit(horizon)))

    # Per delay: revenue, over the visitors of all days that are old enough to show it.
    shown = days.groupBy("age").agg(F.sum("visitors").alias("visitors")) \
        .select(F.explode(F.sequence(F.lit(0), "age")).alias("delay"), "visitors").groupBy("delay").agg(F.sum("visitors").alias("visitors"))
    brought = won.groupBy("delay").agg(F.sum("revenue").alias("revenue"))
    per_visitor = {r.delay: float(r.revenue or 0) / r.visitors for r in shown.join(brought, "delay", "left").collect() if r.visitors}
    total, upto = 0.0, []
    for delay in range(horizon + 1):
        total += per_visitor.get(delay, 0.0)
        upto.append(total)
    all_revenue, all_leads = won.agg(F.sum("revenue"), F.sum("leads")).first()
    prior = prior_leads * max(float(all_revenue or 0), 0.0) / max(all_leads or 0, 1)

    earned = F.element_at(F.array(*map(F.lit, upto)), F.col("age") + 1)
    recent = F.col("age") < horizon
    sums = days.groupBy(*UTM).agg(
        *[F.sum(F.when(recent, F.col(c))).alias(c) for c in ("visitors", "cost", "revenue")],
        F.sum("revenue").alias("so_far"), F.sum(F.col("visitors") * earned).alias("expected"),
        F.sum(F.col("visitors") * (total - earned)).alias("open"))
    level = F.coalesce(F.try_divide(F.greatest(F.col("so_far"), F.lit(0)) + prior, F.col("expected") + prior), F.lit(1.0))
    return sums.where("visitors > 0").select(
        *UTM, "visitors", F.col("cost").alias("total_cost"), "revenue", (level * F.col("open")).alias("revenue_to_come"))
