"""Reports made to be read day by day come in that order; rows of one day may stand in any."""

from __future__ import annotations

import os

import pytest

from compare import tables_root
from paidtrail.plans import jobs

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


@pytest.mark.parametrize("name, column", [
    ("spend_by_channel_day", "campaign_date"),
    ("spend_by_source_day", "campaign_date"),
    ("approx_visitors_by_day", "visit_day"),
])
def test_days_ascend(spark, name, column):
    days = [row[column] for row in getattr(jobs, name)(spark, os.path.join(tables_root(), "sf0.001")).collect()]
    assert len(set(days)) > 1
    assert days == sorted(days)


@pytest.mark.parametrize("name", ["spend_by_channel_weekday", "visitors_by_medium_weekday"])
def test_weeks_start_on_monday(spark, name):
    rows = getattr(jobs, name)(spark, os.path.join(tables_root(), "sf0.001")).collect()
    days = [WEEKDAYS.index(row["day_of_week"].strip()) for row in rows]
    assert len(set(days)) == 7
    assert days == sorted(days)
