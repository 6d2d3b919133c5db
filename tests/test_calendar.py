"""Calendar helpers: interval literals and elapsed-day counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paidtrail.functions.calendar import duration, elapsed_days

DAY_US = 86_400_000_000


def test_long_durations_are_exact(spark):
    row = spark.range(1).select(
        duration(30 * DAY_US).alias("month"),
        duration(400 * DAY_US + 3_723_000_001).alias("odd"),
        duration(0).alias("zero")).first()
    assert row.month == dt.timedelta(days=30)
    assert row.odd == dt.timedelta(days=400, hours=1, minutes=2, seconds=3, microseconds=1)
    assert row.zero == dt.timedelta(0)


def test_elapsed_days_counts_whole_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 6, 1, 10, 0), dt.datetime(2023, 6, 2, 10, 40)),
         (dt.datetime(2023, 6, 1, 23, 59), dt.datetime(2023, 6, 2, 0, 1))],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(elapsed_days("a", "b").alias("d")).collect()]
    assert got == [1, 0]
    assert df.select(F.max(F.col("b") - F.col("a") < duration(30 * DAY_US))).first()[0]
