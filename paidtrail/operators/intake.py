"""Raw exports made ready for attribution: stored by day, free of repeats, with unusable rows set aside.

A row that lacks what it is linked by (a visitor for visits and leads, campaign tags for ads) can match nothing
and goes to a quarantine table.  Of rows that are equal in all columns one is kept.  Values stay as they are.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.operators.quality import distinct_rows

#: The column that dates a row, and those that link it to other tables.
TABLES = {
    "sessions": ("visit_date", ["visitor_id"]),
    "leads": ("created_at", ["visitor_id"]),
    "vk_ads": ("campaign_date", ["utm_source", "utm_medium", "utm_campaign"]),
    "ya_ads": ("campaign_date", ["utm_source", "utm_medium", "utm_campaign"]),
}


def _store_by_day(rows: DataFrame, path: str, since: dt.date | None) -> DataFrame:
    """Replace the table at ``path``, or its days from ``since`` on, with ``rows``.

    Rebalancing gives each day files of a useful size: large days are split, small ones share a task.
    """
    writer = rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
    if since is not None:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def prepare_inputs(tables: dict[str, DataFrame], folder: str, since: dt.date | None = None) -> DataFrame:
    """Write clean and quarantined rows of each table below ``folder`` and account for every input row.

    Returns table_name, day, row_count, clean_rows, repeated_rows and unlinked_rows.  Clean rows are counted in
    the stored tables, so the report says what is there.  A rerun replaces its outputs.  With ``since``, only
    days from then on are read and replaced, which takes in late rows without writing the whole history anew; it expects
    exports that only grow, as a day without any rows left would keep its old ones.
    """
    reports = []
    for name, rows in tables.items():
        dated, links = TABLES[name]
        rows = rows.withColumn("day", F.to_date(dated))
        if since is not None:
            rows = rows.where(F.col("day") >= F.lit(since))
        unlinked = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in links])
        clean = _store_by_day(distinct_rows(rows.where(~unlinked)), os.path.join(folder, "clean", name), since)
        _store_by_day(rows.where(unlinked), os.path.join(folder, "quarantine", name), since)
        if since is not None:
            clean = clean.where(F.col("day") >= F.lit(since))
        counts = rows.groupBy("day").agg(F.count("*").alias("row_count"), F.count_if(unlinked).alias("unlinked_rows"))
        kept = clean.groupBy("day").agg(F.count("*").alias("clean_rows"))
        reports.append(counts.join(kept, counts["day"].eqNullSafe(kept["day"]), "left").select(
            F.lit(name).alias("table_name"), counts["day"], "row_count", F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"), "unlinked_rows"))
    return reduce(DataFrame.unionAll, reports).select(
        "table_name", "day", "row_count", "clean_rows",
        (F.col("row_count") - F.col("clean_rows") - F.col("unlinked_rows")).alias("repeated_rows"), "unlinked_rows")
