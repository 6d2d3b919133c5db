"""The published dashboard tables equal the reports computed one by one."""

from __future__ import annotations

import os

from compare import assert_same, spark_rows
from paidtrail.plans import jobs
from paidtrail.sources import sinks


def test_dashboard_tables_equal_single_reports(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    listing = {r.table_name: r.path for r in jobs.dashboard_refresh(spark, tables).collect()}
    assert set(listing) == set(jobs.DASHBOARD_REPORTS)
    for name, path in listing.items():
        stored = spark.read.parquet(path)
        assert_same(spark_rows(stored), spark_rows(getattr(jobs, name)(spark, tables)), label=name)


def _reports_that_shuffle_visitors(spark, data_dir, monkeypatch, job, names) -> list[str]:
    plans, write = {}, sinks.write_tables
    monkeypatch.setattr(sinks, "write_tables", lambda frames, folder: plans.update(
        {name: frames[name]._jdf.queryExecution().executedPlan().toString() for name in names}) or write(frames, folder))
    job(spark, os.path.join(data_dir, "sf0.001")).collect()
    after_reading = {name: plan.partition("InMemoryTableScan") for name, plan in plans.items()}
    return [name for name, (steps, kept, _) in after_reading.items()
            if not kept or any("Exchange" in step and "visitor_id" in step for step in steps.splitlines())]


def test_traffic_reports_share_one_shuffle_of_visitors(spark, data_dir, monkeypatch):
    names = [name for name in jobs.DASHBOARD_REPORTS if name.startswith("visitors_by_")]
    assert len(names) == 7 and not _reports_that_shuffle_visitors(spark, data_dir, monkeypatch, jobs.dashboard_refresh, names)


def test_revenue_reports_join_leads_to_visitors_where_they_are(spark, data_dir, monkeypatch):
    names = ["cost_revenue_by_source", "cost_revenue_by_channel_day"]
    assert not _reports_that_shuffle_visitors(spark, data_dir, monkeypatch, jobs.nightly_marketing_report, names)
