"""Hand-computed answers on the edge fixture (later clicks losing leads, ties,
organic and NULL mediums, simultaneous visits, months merging, unmatched spend)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixture import frames
from paidtrail.operators import attribution, campaigns, funnel, revenue, traffic


@pytest.fixture(scope="module")
def inputs(spark):
    sessions, leads, ads = frames(spark)
    return sessions, leads, ads, attribution.last_paid_click(sessions, leads)


def test_top_last_paid_clicks(inputs):
    *_, mart = inputs
    rows = [(r.visitor_id, r.utm_source, r.lead_id, r.amount)
            for r in attribution.top_last_paid_clicks(mart).collect()]
    assert rows == [("a", "yandex", "1", 1000), ("f", "vk", "6", 50), ("c", "vk", "3", 0),
                    ("b", "vk", None, None), ("g", "telegram", None, None)]


def test_top_campaign_performance(inputs):
    _, _, ads, mart = inputs
    rows = [tuple(r) for r in campaigns.top_campaign_performance(mart, ads).collect()]
    d = dt.date
    assert rows == [
        (d(2023, 6, 2), 1, "yandex", "cpc", "x", 160, 1, 1, 1000),
        (d(2023, 6, 1), 2, "vk", "cpc", "x", 100, 2, 0, 50),
        (d(2023, 6, 5), 1, "vk", "cpc", "x", None, 0, 0, None),
        (d(2023, 7, 1), 1, "telegram", "cpp", None, None, 0, 0, None),
    ]


def test_visitors_and_leads_by_day(inputs):
    sessions, leads, *_ = inputs
    rows = [tuple(r) for r in traffic.visitors_and_leads_by_day(sessions, leads).collect()]
    assert rows == [("01", 7, 1), ("02", 1, 3), ("03", 1, None), ("05", 1, None)]


def test_funnel_rates(inputs):
    *_, mart = inputs
    assert [tuple(r) for r in funnel.funnel_rates(mart).collect()] == [
        (5, 3, 2, Decimal("60.00"), Decimal("66.67"))]


def test_unit_economics_by_source(inputs):
    _, _, ads, mart = inputs
    rows = sorted(tuple(r) for r in campaigns.unit_economics_by_source(mart, ads).collect())
    assert rows == [
        ("vk", Decimal("50.00"), Decimal("50.00"), None, Decimal("-50.00")),
        ("yandex", Decimal("160.00"), Decimal("160.00"), Decimal("160.00"), Decimal("525.00")),
    ]


def test_cost_revenue_by_source(inputs):
    sessions, leads, ads, _ = inputs
    rows = sorted(tuple(r) for r in revenue.cost_revenue_by_source(sessions, leads, ads).collect())
    assert rows == [("vk", 130, 1000), ("yandex", 160, 300)]


def test_cost_revenue_by_channel_day(inputs):
    sessions, leads, ads, _ = inputs
    rows = sorted(tuple(r) for r in revenue.cost_revenue_by_channel_day(sessions, leads, ads).collect())
    assert rows == [("01", "vk", "cpc", 100, 0), ("02", "vk", "cpc", 30, 1000), ("02", "yandex", "cpc", 160, None)]


def test_days_to_lead_percentile(inputs):
    *_, mart = inputs
    rows = [tuple(r) for r in funnel.days_to_lead_percentile(mart).collect()]
    assert rows == [("vk", "cpc", 10.0), ("yandex", "cpc", 1.0), ("telegram", "cpp", None)]


def test_later_click_loses_the_lead(inputs):
    *_, mart = inputs
    b = mart.where("visitor_id = 'b'").collect()
    assert len(b) == 1 and b[0].lead_id is None and b[0].visit_date == dt.datetime(2023, 6, 5, 10, 0)


def test_null_and_organic_mediums_are_not_paid(inputs):
    *_, mart = inputs
    assert {r.visitor_id for r in mart.collect()} == {"a", "b", "c", "f", "g"}
