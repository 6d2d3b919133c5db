"""Browsing sessions are made day by day and joined across midnight."""

from __future__ import annotations

import datetime as dt

from paidtrail.operators import paths, sequence
from paidtrail.sources import schemas


def test_sessions_across_midnight_need_no_stored_visits(spark, monkeypatch):
    monkeypatch.setattr(sequence, "stored", None)
    start = dt.datetime(2026, 1, 1, 23, 50)
    minutes = [0, 0, 30, 61, 1440 + 60, 1440 + 61]  # The second visit repeats the first; 31 minutes are a pause.

    def at(m):
        return start + dt.timedelta(minutes=m)

    visits = [("a", at(m), "vk", "cpc" if m else "organic", None) for m in minutes] + [(None, start, "vk", "cpc", None)]
    found = paths.visit_sessionization(spark.createDataFrame(visits, schemas.SESSIONS_CORE)).collect()
    assert sorted(map(tuple, found)) == [("a", at(0), at(30), 3, 1), ("a", at(61), at(61), 1, 1), ("a", at(1500), at(1501), 2, 2)]
