"""Ordered scans agree with plain windows and spread one hot group over many slices."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from paidtrail.llm.storage import stored as store
from paidtrail.operators import sequence
from paidtrail.operators.sequence import ordered_scan


def test_hot_group_matches_window_and_spans_slices(spark):
    rng = random.Random(11)
    # Made-up rows for the test: one key holds most rows, plus a NULL key and ties.
    rows = [("hot", rng.randint(0, 500), rng.randint(-5, 5)) for _ in range(3000)]
    rows += [(f"k{rng.randint(0, 40)}", rng.randint(0, 500), rng.randint(-5, 5)) for _ in range(600)]
    rows += [(None, rng.randint(0, 50), 1) for _ in range(30)]
    df = spark.createDataFrame(rows, "key string, t int, v int").withColumn("id", F.monotonically_increasing_id())
    scanned = ordered_scan(df, ["key"], ["t", "id"], row_number="rn", sums={"cum": F.col("v")},
                           maxes={"hi": F.col("v")}, mins={"lo": F.col("v")}, lags={"prev": "v"}, chunks=8)
    w = Window.partitionBy("key").orderBy("t", "id")
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("id", F.row_number().over(w).cast("long").alias("rn"),
                         F.sum("v").over(frame).alias("cum"), F.max("v").over(frame).alias("hi"),
                         F.min("v").over(frame).alias("lo"), F.lag("v").over(w).alias("prev"))
    got = {r.id: (r.rn, r.cum, r.hi, r.lo, r.prev) for r in scanned.collect()}
    want = {r.id: (r.rn, r.cum, r.hi, r.lo, r.prev) for r in expected.collect()}
    assert got == want

    slices = df.repartitionByRange(8, F.struct("key"), F.struct(F.col("t").isNull(), "t", "id")) \
        .where(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert slices > 1


def test_only_the_given_columns_are_stored(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(sequence, "stored", lambda rows: kept.append(rows.columns) or store(rows))
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "key string, t int")
    found = ordered_scan(rows, ["key"], ["t"], sums={"total": F.col("t")}, lags={"before": "t"})
    assert {tuple(r) for r in found.collect()} == {("a", 1, 1, None), ("a", 2, 3, 1), ("b", 3, 3, None)}
    assert [len(columns) for columns in kept] == [3]  # The slice number is the third.
