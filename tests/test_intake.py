"""Stored inputs: every row accounted for, reruns replace, late rows change their own days."""

from __future__ import annotations

import datetime as dt

from paidtrail.operators import intake, quality
from paidtrail.operators.intake import prepare_inputs
from paidtrail.sources import readers, schemas


def read(spark, data_dir, name):
    declared = {"sessions": schemas.SESSIONS_FULL, "leads": schemas.LEADS_FULL}.get(name, schemas.ADS_FULL)
    return readers.conform(readers.load(spark, f"{data_dir}/odd/{name}.parquet"), declared, name)


def test_clean_tables_account_for_every_row_and_stay_clean(spark, data_dir, tmp_path):
    tables = {name: read(spark, data_dir, name) for name in ("sessions", "leads", "vk_ads", "ya_ads")}
    first = sorted(prepare_inputs(tables, str(tmp_path / "a")).collect())
    assert sorted(prepare_inputs(tables, str(tmp_path / "a")).collect()) == first
    for name, rows in tables.items():
        clean = spark.read.parquet(str(tmp_path / "a" / "clean" / name))
        away = spark.read.parquet(str(tmp_path / "a" / "quarantine" / name))
        report = [r for r in first if r.table_name == name]
        assert rows.count() == sum(r.row_count for r in report)
        assert (clean.count(), away.count()) == (sum(r.clean_rows for r in report), sum(r.unlinked_rows for r in report))
        assert rows.distinct().exceptAll(clean.select(rows.columns).unionAll(away.select(rows.columns).distinct())).isEmpty()
    again = {name: spark.read.parquet(str(tmp_path / "a" / "clean" / name)).select(rows.columns) for name, rows in tables.items()}
    second = prepare_inputs(again, str(tmp_path / "b")).collect()
    assert all(r.row_count == r.clean_rows and not r.repeated_rows + r.unlinked_rows for r in second)


def test_late_rows_change_only_days_from_the_given_one(spark, tmp_path):
    columns = "visitor_id string, visit_date timestamp_ntz"
    days = [dt.datetime(2025, 12, d) for d in (1, 2, 3)]
    prepare_inputs({"sessions": spark.createDataFrame([("a", d) for d in days], columns)}, str(tmp_path))
    before = {f.name for f in (tmp_path / "clean/sessions/day=2025-12-01").iterdir()}
    grown = spark.createDataFrame([("a", d) for d in days] + [("late", days[1]), (None, days[2])], columns)
    report = prepare_inputs({"sessions": grown}, str(tmp_path), since=days[1].date()).collect()
    assert sorted(tuple(r)[1:] for r in report) == [(days[1].date(), 2, 2, 0, 0), (days[2].date(), 2, 1, 0, 1)]
    assert {f.name for f in (tmp_path / "clean/sessions/day=2025-12-01").iterdir()} == before
    assert spark.read.parquet(str(tmp_path / "clean/sessions")).count() == 4


def test_clean_rows_are_told_apart_by_codes(spark, tmp_path, monkeypatch):
    """Whole rows are shuffled once, to their days, and not to find repeats as well."""
    seen = []
    monkeypatch.setattr(intake, "distinct_rows", lambda rows: seen.append(rows.count()) or quality.distinct_rows(rows))
    day = dt.datetime(2025, 12, 1)
    rows = spark.createDataFrame([("a", day), ("a", day), ("b", day), (None, day)], "visitor_id string, visit_date timestamp_ntz")
    assert [tuple(r) for r in intake.prepare_inputs({"sessions": rows}, str(tmp_path)).collect()] == [("sessions", day.date(), 4, 2, 1, 1)]
    assert seen == [3]
