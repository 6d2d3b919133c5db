"""The revenue forecast, judged by what clicks brought in the month after it was made."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from paidtrail.operators.forecast import campaign_revenue_forecast

SESSIONS = "visitor_id string, visit_date timestamp_ntz, source string, medium string, campaign string"
LEADS = "visitor_id string, lead_id string, created_at timestamp_ntz, amount bigint, closing_reason string, status_id int"
ADS = "campaign_date date, utm_source string, utm_medium string, utm_campaign string, daily_spent bigint"
TODAY = dt.date(2026, 1, 10)


@pytest.fixture(scope="module")
def made_up():
    """Campaigns that differ in how many visitors buy and in how recent their clicks are; sales come days or weeks later."""
    pick = random.Random(11)
    visits, leads = [], []
    for name, buyers, first, last in (("steady", 0.30, 0, 70), ("new", 0.30, 60, 70), ("old", 0.30, 0, 45), ("poor", 0.05, 0, 70)):
        for i in range(2500):
            at = dt.datetime(2025, 11, 1) + dt.timedelta(days=pick.uniform(first, last))
            visits.append((f"{name}{i}", at, "vk", "cpc", name))
            if pick.random() < buyers:
                leads.append((f"{name}{i}", f"{name}{i}", at + dt.timedelta(days=min(pick.expovariate(1 / 9), 44)), 1000, None, 142))
    return visits, leads


def test_forecast_beats_a_flat_average(spark, made_up):
    visits, leads = made_up
    clicked = {v[0]: v[1] for v in visits}
    later, visitors, earned = ({c: 0 for c in ("steady", "new", "old", "poor")} for _ in range(3))
    for lead in leads:
        past = lead[2].date() <= TODAY
        (earned if past else later)[lead[0].rstrip("0123456789")] += lead[3]
    for visitor, at in clicked.items():
        visitors[visitor.rstrip("0123456789")] += at.date() > TODAY - dt.timedelta(days=45)
    average = sum(earned.values()) / len(clicked)
    ads = spark.createDataFrame([(TODAY, "vk", "cpc", "new", 70), (TODAY + dt.timedelta(days=1), "vk", "cpc", "new", 5)], ADS)
    rows = {r.utm_campaign: r for r in campaign_revenue_forecast(
        spark.createDataFrame(visits, SESSIONS), spark.createDataFrame(leads, LEADS), ads, TODAY).collect()}
    wrong = sum(abs(rows[c].revenue_to_come - later[c]) if c in rows else later[c] for c in later)
    flat = sum(abs(max(average * visitors[c] - earned[c], 0) - later[c]) for c in later)
    assert wrong < 0.25 * sum(later.values()) and wrong < 0.5 * flat
    assert rows["new"].total_cost == 70 and rows["steady"].visitors == visitors["steady"]


def test_forecast_without_leads_or_visits(spark, made_up):
    visits, _ = made_up
    none, ads = spark.createDataFrame([], LEADS), spark.createDataFrame([], ADS)
    rows = campaign_revenue_forecast(spark.createDataFrame(visits[:5], SESSIONS), none, ads).collect()
    assert [r.revenue_to_come for r in rows] == [0.0]
    assert campaign_revenue_forecast(spark.createDataFrame([], SESSIONS), none, ads).count() == 0
