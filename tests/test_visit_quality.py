"""Repeated visits are told apart without shuffling their texts."""

from __future__ import annotations

import datetime as dt

from paidtrail.operators import alerts, quality
from paidtrail.sources import schemas

AT = dt.datetime(2026, 1, 1, 12)
ROWS = [("a", AT, "/1", "vk", "cpc", "x", None), ("a", AT, "/1", "vk", "cpc", "x", None), ("a", AT, None, "vk", "cpc", "x", "/1"),
        ("a", AT, "/2", "vk", "organic", None, None), (None, AT, "/1", "vk", None, None, None), (None, AT, "/1", "vk", None, None, None)]


def test_daily_profile(spark):
    report = quality.sessions_quality_report(spark.createDataFrame(ROWS, schemas.SESSIONS_FULL))
    assert report.columns == ["visit_date", "row_count", "distinct_visitors", "null_visitor_rows", "null_medium_rows", "paid_rows", "repeated_rows"]
    assert [tuple(r) for r in report.collect()] == [(AT.date(), 6, 1, 2, 2, 3, 2)]
    assert "xxhash64(landing_page" in report._jdf.queryExecution().optimizedPlan().toString()


def test_alerts_count_visits_by_codes_of_their_texts(spark, monkeypatch):
    seen = []
    codes = quality.visits_without_texts
    monkeypatch.setattr(alerts, "visits_without_texts", lambda rows: seen.append(codes(rows)) or seen[-1])
    ads = spark.createDataFrame([(1, 1, "n", "vk", "cpc", "x", None, dt.date(2026, 1, 1) - dt.timedelta(days=n), 0) for n in range(29)], schemas.ADS_FULL)
    rows = [(f"v{n}", *ROWS[0][1:]) for n in range(9)]
    found = alerts.campaign_anomaly_alerts(spark.createDataFrame(rows * 2, schemas.SESSIONS_FULL), ads).collect()
    assert [(r.alert_date, r.metric, r.value) for r in found] == [(AT.date(), "visits", 9)]
    assert dict(seen[0].dtypes)["landing_page"] == "bigint"


def test_only_rows_with_an_equal_are_shuffled_whole(spark):
    rows = ROWS + [("a", AT, None, "vk", None, None, "/1"), ("a", AT, "/1", "vk", None, None, None)]
    found = quality.sessions_deduplicated(spark.createDataFrame(rows, schemas.SESSIONS_FULL))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, spark.createDataFrame(list(set(rows)), schemas.SESSIONS_FULL).collect()))
    assert "_marks" in found._jdf.queryExecution().optimizedPlan().toString()
