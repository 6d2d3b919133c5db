"""Sinks: stored tables and CSV exports.

Tables are written with ``mode('overwrite')`` so that a rerun after a failure
replaces the previous version instead of appending duplicates.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_POSITION = "_export_position"

# CSV export conventions: UTF-8 with a header line, an empty field for NULL,
# timestamps to the millisecond, text written exactly (no padding stripped).
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing any previous version,
    and return the stored table read back (which also cuts the lineage)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(frames: dict[str, DataFrame], folder: str, concurrent_jobs: int = 4) -> dict[str, str]:
    """Write each frame as its own Parquet table under ``folder``; return name -> path.

    The writes are independent Spark jobs.  Many are small (a report over a stored
    reduction), and one at a time they would leave most executor slots idle, so up
    to ``concurrent_jobs`` are submitted at once from driver threads and the task
    scheduler runs their tasks side by side.  Any failed write is raised.
    """
    paths = {name: os.path.join(folder, name) for name in frames}

    def write(name: str) -> None:
        frames[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        for done in [pool.submit(write, name) for name in frames]:
            done.result()
    return paths


def export_csv(df: DataFrame, path: str) -> None:
    """Write a small, already ordered result as one CSV file in result order.

    Meant for top-k reports: the rows are gathered into one partition, so the
    input must be bounded (it is, after ``limit``)."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export written by :func:`export_csv` back with its schema."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace")}
    return spark.read.options(**opts).schema(schema).csv(path)


def export_ordered_csv(top: DataFrame, path: str) -> DataFrame:
    """Export a bounded, ordered result (a top-k report) as one CSV file and
    return the exported rows in the same order.

    The rows are numbered in result order and stored once as Parquet beside the
    CSV, so the report is computed a single time; the CSV and the returned rows
    both come from that stored copy.  ``top`` must end in ``orderBy(...).limit(k)``,
    whose single output partition carries the rows in order, so an increasing id
    numbers them without another sort.
    """
    numbered = top.withColumn(_POSITION, F.monotonically_increasing_id())
    stored = write_table(numbered.coalesce(1), path + ".parquet")
    ordered = stored.orderBy(_POSITION).drop(_POSITION)
    export_csv(ordered, path)
    return ordered


def table_listing(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per published table: name, path and row count of the stored table.

    The counts are Spark jobs over the stored tables, unioned into one frame."""
    frames = [spark.read.parquet(path).groupBy().count()
              .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"),
                      F.col("count").alias("row_count"))
              for name, path in paths.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
