"""Readers enforce the declared schemas; the CSV export round-trips its values."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fixture import frames
from paidtrail.operators import attribution
from paidtrail.sources import readers, schemas, sinks


def test_reader_rejects_a_missing_column(spark):
    df = spark.createDataFrame([("v", dt.datetime(2025, 1, 1), "vk", "cpc")],
                               "visitor_id string, visit_date timestamp_ntz, source string, medium string")
    with pytest.raises(readers.SchemaMismatch, match="missing column campaign"):
        readers.scan_sessions(spark, df)


def test_reader_rejects_a_wrong_type(spark):
    df = spark.createDataFrame([("v", "1", dt.datetime(2025, 1, 1), "7", "r", 142)],
                               "visitor_id string, lead_id string, created_at timestamp_ntz, amount string, "
                               "closing_reason string, status_id int")
    with pytest.raises(readers.SchemaMismatch, match="amount is string"):
        readers.scan_leads(spark, df)


def test_scans_keep_every_row(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    ads = readers.scan_ads(spark, {f: readers.table_path(tables, f) for f in schemas.AD_FEEDS})
    raw = sum(spark.read.parquet(readers.table_path(tables, f)).count() for f in schemas.AD_FEEDS)
    assert ads.count() == raw
    assert {r.feed for r in ads.select("feed").distinct().collect()} == set(schemas.AD_FEEDS)


def test_csv_export_round_trip(spark, tmp_path):
    sessions, leads, _ = frames(spark)
    mart = attribution.last_paid_click(sessions, leads)
    top = attribution.top_last_paid_clicks(mart)
    exported = sinks.export_ordered_csv(top, str(tmp_path / "top.csv"))
    back = sinks.read_csv_export(spark, str(tmp_path / "top.csv"), schemas.MART)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in exported.collect()]
    text = open(next(p for p in (tmp_path / "top.csv").iterdir() if p.name.endswith(".csv")),
                encoding="utf-8").read()
    assert text.splitlines()[0].startswith("visitor_id,visit_date,utm_source")
    assert "Оплачено" in text and "2023-06-02 23:30:00.000" in text
    assert "b,2023-06-05 10:00:00.000,vk,cpc,x,,,,," in text


def test_output_folder_is_stable_across_sessions(spark):
    from paidtrail.session import output_dir

    configured = spark.conf.get("paidtrail.output.dir")
    assert output_dir(spark) == configured
    spark.conf.unset("paidtrail.output.dir")
    try:
        assert output_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
        assert output_dir(spark) == output_dir(spark)
    finally:
        spark.conf.set("paidtrail.output.dir", configured)


def test_write_tables_writes_every_frame_and_reports_failures(spark, tmp_path):
    frames_by_name = {f"t{i}": spark.range(i * 10) for i in range(6)}
    written = sinks.write_tables(frames_by_name, str(tmp_path / "tables"), concurrent_jobs=3)
    assert list(written) == list(frames_by_name)
    assert [spark.read.parquet(written[name]).count() for name in written] == [i * 10 for i in range(6)]
    broken = {"ok": spark.range(3), "bad": spark.range(3).selectExpr("assert_true(id < 0) AS x")}
    with pytest.raises(Exception):
        sinks.write_tables(broken, str(tmp_path / "broken"))
