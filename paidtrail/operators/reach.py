"""How many visitors the sources reached: any period from daily sketches, and every level of a drill-down."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidtrail.functions.calendar import week_monday
from paidtrail.operators.quality import visits_without_texts

#: Sketches of 2^14 registers: a standard error of 0.8 %, so that 5 % is six of them.
SKETCH_BITS = 14


def daily_visitor_sketches(sessions: DataFrame) -> DataFrame:
    """One mergeable sketch of the visitor ids per source and day; visits without an id add nothing to it."""
    return sessions.groupBy("source", F.to_date("visit_date").alias("day")) \
        .agg(F.hll_sketch_agg("visitor_id", F.lit(SKETCH_BITS)).alias("sketch"))


def add_late_visits(spark: SparkSession, path: str, visits: DataFrame) -> None:
    """Merge late visits into the sketches stored by day at ``path``, writing only the days that they fall on.

    A visitor counts once however often a sketch takes in the id, so a batch may be repeated after a failure.
    """
    late = daily_visitor_sketches(visits)
    stored = spark.read.schema(late.schema).parquet(path)
    touched = stored.join(F.broadcast(late.select("day").distinct()), "day", "left_semi")
    touched.unionByName(late).groupBy("source", "day").agg(F.hll_union_agg("sketch").alias("sketch")) \
        .hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def visitors_any_period(sketches: DataFrame) -> DataFrame:
    """Estimated visitors of every source from any of its days to any later one.

    Plan: the periods that start in one month are worked out together, from one copy of the source's later days.
    Each start runs over these days once and notes the estimate after each of them, so no sketch is
    shuffled per period.
    """
    days = sketches.select("source", F.struct("day", "sketch").alias("summary"))
    months = sketches.select("source", F.trunc("day", "month").alias("month")).distinct()
    runs = months.join(days, "source").where("summary.day >= month").groupBy("source", "month") \
        .agg(F.array_sort(F.collect_list("summary")).alias("days"))

    def periods_from(start):
        later = F.filter("days", lambda d: d["day"] >= start["day"])
        nothing = F.struct(start["sketch"].alias("sketch"), F.expr("cast(array() as array<struct<last_day: date, visitors: bigint>>)").alias("found"))

        def extend(run, day):
            merged = F.hll_union(run["sketch"], day["sketch"])
            period = F.struct(day["day"].alias("last_day"), F.hll_sketch_estimate(merged).alias("visitors"))
            return F.struct(merged.alias("sketch"), F.concat(run["found"], F.array(period)).alias("found"))

        return F.struct(start["day"].alias("first_day"), F.aggregate(later, nothing, extend, lambda run: run["found"]).alias("periods"))

    starts = F.transform(F.filter("days", lambda d: F.trunc(d["day"], "month") == F.col("month")), periods_from)
    return runs.select("source", F.explode(starts).alias("start")) \
        .select("source", "start.first_day", F.inline("start.periods"))


def spend_and_traffic_cube(sessions_full: DataFrame, ads: DataFrame) -> DataFrame:
    """Visits, visitors and spend at each pair of a time level and a channel level.

    Time levels are all, month, week and day; channel levels are all, source, medium and campaign.  Repeated visit
    rows count once, spend rows all count.  NULL tags are groups of their own; tags finer than the level are NULL.

    Plan: a visitor is counted at the first of their days and campaigns in each group, so that visitors add up like
    visits do.  With a visitor's rows together, one ordering per time level finds these.  All levels then come from one row
    per day and campaign. 
    """
    tags = ["utm_source", "utm_medium", "utm_campaign"]
    periods, channels = ["month", "week", "day"], ["all", "source", "medium", "campaign"]
    visits = visits_without_texts(sessions_full).withColumn("day", F.to_date("visit_date")) \
        .withColumnsRenamed({tag[4:]: tag for tag in tags}) \
        .repartition("visitor_id", "day", *tags).distinct() \
        .groupBy("visitor_id", "day", *tags).agg(F.count("*").alias("visits")) \
        .withColumns({"month": F.trunc("day", "month"), "week": week_monday("day")})
    firsts = {}
    for period in ["all", *periods]:
        order = [*[p for p in periods if p == period], *tags]
        visits = visits.withColumn("before", F.lag(F.struct(*order)).over(Window.partitionBy("visitor_id").orderBy(*order)))
        for n, channel in enumerate(channels):
            group = order[:len(order) - len(tags) + n]
            again = reduce(Column.__and__, [F.col("before")[c].eqNullSafe(F.col(c)) for c in group], F.col("before").isNotNull())
            firsts[f"{period}_{channel}"] = F.count_if(F.col("visitor_id").isNotNull() & ~F.col(f"{period}_{channel}"))
            visits = visits.withColumn(f"{period}_{channel}", again)
        visits = visits.drop("before")
    visits = visits.groupBy("day", *tags).agg(F.sum("visits").alias("visits"), *[n.alias(name) for name, n in firsts.items()])
    spend = ads.groupBy(F.col("campaign_date").alias("day"), *tags).agg(F.sum("daily_spent").alias("cost"))
    rows = visits.unionByName(spend, allowMissingColumns=True) \
        .withColumns({"month": F.trunc("day", "month"), "week": week_monday("day")})

    sets = [[F.col(c) for c in [*period, *tags[:n]]] for period in ([], *[[p] for p in periods]) for n in range(4)]

    def level(names: dict[str, str]):
        """Name of the first column that the row's grouping set holds."""
        return F.coalesce(*[F.when(F.grouping(c) == 0, F.lit(name)) for c, name in names.items()], F.lit("all"))

    of_level = F.coalesce(*[F.when(F.concat_ws("_", "time_level", "channel_level") == name, F.col(name)) for name in firsts], F.lit(0))
    return rows.groupingSets(sets, *periods, *tags).agg(
        level({p: p for p in periods}).alias("time_level"),
        level({"utm_campaign": "campaign", "utm_medium": "medium", "utm_source": "source"}).alias("channel_level"),
        F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"),
        F.sum("cost").alias("total_cost"),
        *[F.sum(name).alias(name) for name in firsts],
    ).select("time_level", F.coalesce(*periods).alias("period_start"), "channel_level", *tags, "visits", of_level.alias("visitors"), "total_cost")
