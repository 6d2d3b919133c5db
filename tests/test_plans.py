"""Plan shape: no Cartesian products, nested-loop joins or Python UDFs; filters
reach the Parquet scan and only needed columns are read."""

from __future__ import annotations

import os

import pytest

from paidtrail.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
LAZY_JOBS = [
    "ranked_paid_clicks", "first_paid_click_mart", "campaign_daily_funnel", "unit_economics_by_source",
    "weekly_campaign_performance", "cumulative_cost_revenue_by_source", "rolling_7day_cost_per_lead",
    "visitors_by_weekday", "visitors_and_leads_by_day", "channel_overlap_visitors", "funnel_rates",
    "days_to_lead_percentile", "spend_by_channel_weekday", "feed_overlap_keys", "unmatched_spend",
    "any_touch_revenue", "cost_revenue_by_source", "leads_quality_report", "lost_leads",
    "visit_sessionization", "linear_touch_attribution", "paid_touches_before_lead",
    "landing_page_performance", "visitor_cohort_conversion", "attributed_revenue_as_of_day",
    "normalised_source_traffic", "lead_level_last_paid_click",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_forbidden_operators(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_mart_pushes_the_paid_filter_and_prunes_columns(spark, data_dir):
    from paidtrail.operators import attribution
    from paidtrail.sources import readers
    tables = os.path.join(data_dir, "sf0.001")
    sessions = readers.scan_sessions(spark, readers.table_path(tables, "sessions"))
    leads = readers.scan_leads(spark, readers.table_path(tables, "leads"))
    plan = _plan(attribution.last_paid_click(sessions, leads))
    assert "PushedFilters: [IsNotNull(medium), Not(EqualTo(medium,organic))]" in plan
    assert "landing_page" not in plan and "learning_format" not in plan


def test_mart_has_no_window_over_visits(spark, data_dir):
    plan = _plan(jobs.campaign_daily_funnel(spark, os.path.join(data_dir, "sf0.001")))
    assert "Window" not in plan
