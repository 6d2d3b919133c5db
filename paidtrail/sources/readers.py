"""Validated readers for the visit log, the lead export and the spend feeds.

A reader accepts a path (any format Spark reads, Parquet by default), a table
name, or an existing DataFrame.  It checks that every declared column exists
with the declared type and fails otherwise, then projects exactly the declared
columns so Catalyst prunes the rest at the scan.  Nothing is filtered, trimmed
or case-folded: dirty values reach the operators as stored.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidtrail.sources import schemas


class SchemaMismatch(ValueError):
    """A declared input column is missing or has another type."""


def load(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Resolve ``source`` (DataFrame, path or catalog table name) to a DataFrame."""
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, str) and ("/" in source or source.endswith(f".{fmt}")):
        return spark.read.format(fmt).load(source)
    return spark.table(source)


def conform(df: DataFrame, declared: T.StructType, name: str = "input") -> DataFrame:
    """Check ``df`` against ``declared`` and project the declared columns in order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def table_path(base_dir: str, table: str) -> str:
    """Location of a stored table inside a folder of Parquet tables."""
    return os.path.join(base_dir, f"{table}.parquet")


def scan_sessions(spark: SparkSession, source, full: bool = False) -> DataFrame:
    """Visit rows: visitor_id, visit_date, source, medium, campaign (or all seven columns)."""
    declared = schemas.SESSIONS_FULL if full else schemas.SESSIONS_CORE
    return conform(load(spark, source), declared, "sessions")


def scan_leads(spark: SparkSession, source, full: bool = False) -> DataFrame:
    """Lead rows: visitor_id, lead_id, created_at, amount, closing_reason, status_id."""
    declared = schemas.LEADS_FULL if full else schemas.LEADS_CORE
    return conform(load(spark, source), declared, "leads")


def scan_ad_feed(spark: SparkSession, source, feed: str, full: bool = False) -> DataFrame:
    """One spend feed with its table name in a leading ``feed`` column."""
    declared = schemas.ADS_FULL if full else schemas.ADS_CORE
    df = conform(load(spark, source), declared, feed)
    return df.select(F.lit(feed).alias("feed"), *df.columns)


def scan_ads(spark: SparkSession, feeds: Mapping[str, object], full: bool = False) -> DataFrame:
    """All spend feeds stacked (bag union), each row tagged with the feed it came from.

    ``feeds`` maps a feed name (e.g. 'vk_ads') to its source.  Any number of
    platforms can be stacked; rows are never merged across feeds.
    """
    frames = [scan_ad_feed(spark, src, feed, full) for feed, src in feeds.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def marketing_tables(spark: SparkSession, base_dir: str, full: bool = False) -> dict[str, DataFrame]:
    """Read sessions, leads and the stacked spend feeds from a folder of Parquet tables."""
    return {
        "sessions": scan_sessions(spark, table_path(base_dir, "sessions"), full),
        "leads": scan_leads(spark, table_path(base_dir, "leads"), full),
        "ads": scan_ads(spark, {f: table_path(base_dir, f) for f in schemas.AD_FEEDS}, full),
    }
