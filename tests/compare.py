"""Folder of test tables, and comparison of Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

TABLES = ("sessions", "leads", "vk_ads", "ya_ads")


def tables_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1; tests that need it are skipped without one."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


def _norm(value):
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        for table in TABLES:
            con.execute(f"create view {table} as select * from read_parquet('{tables_dir}/{table}.parquet')")
        return normalise(con.execute(sql).fetchall())
    finally:
        con.close()


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def assert_same(actual: list[tuple], expected: list[tuple], ordered: bool = False, label: str = ""):
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"{label}: row {i} differs:\n  got      {a}\n  expected {e}"
