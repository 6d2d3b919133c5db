"""Paths and credit of leads with a hot visitor and long gaps, and the cost of invalid clicks, on small rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from paidtrail.operators import invalid_clicks, journeys

SESSIONS = "visitor_id string, visit_date timestamp_ntz, source string, medium string, campaign string"
LEADS = "visitor_id string, lead_id string, created_at timestamp_ntz, amount bigint, closing_reason string, status_id int"
START = dt.datetime(2025, 11, 3)


@pytest.fixture(scope="module")
def made_up(spark):
    """One visitor with most visits and leads, others with few, and gaps of years."""
    pick = random.Random(7)
    visits, leads = [], []
    for i in range(1200):
        visitor = "crawler" if i % 3 else f"v{pick.randrange(150)}"
        at = START + dt.timedelta(minutes=pick.randrange(3000) if i % 50 else pick.randrange(2_000_000))
        visits.append((visitor, at, pick.choice(["vk", "yandex"]), pick.choice(["cpc", "cpm", "organic", None]), pick.choice(["a", "b", None])))
    for i in range(300):
        visitor = "crawler" if i % 2 else f"v{pick.randrange(170)}"
        leads.append((visitor, str(i), START + dt.timedelta(minutes=pick.randrange(2_500_000 if i % 5 == 0 else 3000)),
                      pick.choice([None, 0, 100, 2500]), None, pick.choice([142, 143])))
    return visits, leads, spark.createDataFrame(visits + visits[:40], SESSIONS), spark.createDataFrame(leads + leads[:10], LEADS)


def touches_of(visits, lead):
    return {v[1:] for v in visits if v[0] == lead[0] and v[1] <= lead[2] and v[3] not in (None, "organic")}


def test_paths_with_a_hot_visitor(made_up):
    visits, leads, sessions, lead_rows = made_up
    expected = {}
    for lead in leads:
        steps = [f"{s}/{m}" for _, s, m in sorted({t[:3] for t in touches_of(visits, lead)})]
        path = " > ".join(step for i, step in enumerate(steps) if not i or steps[i - 1] != step)
        if path:
            n, bought, revenue = expected.get(path, (0, 0, None))
            revenue = revenue if lead[3] is None else (revenue or 0) + lead[3]
            expected[path] = (n + 1, bought + (lead[5] == 142), revenue)
    rows = journeys.conversion_paths(sessions, lead_rows).collect()
    assert {r.path: (r.leads_count, r.purchases_count, r.revenue) for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("half_life", [dt.timedelta(days=7), dt.timedelta(minutes=10)])
def test_decayed_credit_over_long_gaps(made_up, half_life):
    """Ten minutes are a two-hundred-thousandth of the log: weights far below the smallest double."""
    visits, leads, sessions, lead_rows = made_up
    decay, with_touches = Counter(), 0
    for lead in leads:
        touches = touches_of(visits, lead)
        if touches:
            with_touches += 1
            latest = max(t[0] for t in touches)
            weights = {t: 0.5 ** ((latest - t[0]) / half_life) for t in touches}
            for t, weight in weights.items():
                decay[t[1:]] += weight / sum(weights.values())
    rows = journeys.attribution_model_comparison(sessions, lead_rows, half_life).collect()
    assert {(r.utm_source, r.utm_medium, r.utm_campaign): r.decay_leads for r in rows} == pytest.approx(dict(decay), abs=1e-9)
    for model in ("last", "first", "linear", "decay"):
        assert sum(r[f"{model}_leads"] for r in rows) == pytest.approx(with_touches)
        assert sum(r[f"{model}_revenue"] for r in rows) == pytest.approx(sum(r.last_revenue for r in rows))


def test_invalid_clicks_use_up_their_share_of_spend(spark):
    day = dt.datetime(2025, 12, 1, 10)
    rows = [("bot", day + dt.timedelta(seconds=i), "/", "vk", "cpc", "a" if i < 2 else "b", None) for i in range(4)]
    rows += [("one", day, "/", "vk", "cpc", "a", None), (None, day, "/", "vk", "cpc", "a", None)]
    rows += [(None, day + dt.timedelta(seconds=i), "/", "vk", "cpc", None, None) for i in range(9)] + rows[:3]
    sessions = spark.createDataFrame(rows, "visitor_id string, visit_date timestamp_ntz, landing_page string, source string, "
                                           "medium string, campaign string, content string")
    ads = spark.createDataFrame([(day.date(), "vk", "cpc", "a", 75), (day.date(), "vk", "cpc", "a", 26), (day.date(), "vk", "cpc", None, 9)],
                                "campaign_date date, utm_source string, utm_medium string, utm_campaign string, daily_spent bigint")
    clicks = invalid_clicks.visitor_daily_clicks(sessions)
    found = {r.utm_campaign: tuple(r)[4:] for r in invalid_clicks.invalid_click_costs(clicks, ads, daily_limit=3).collect()}
    assert found == {"a": (4, 2, 101, Decimal("50.50")), "b": (2, 2, None, None), None: (9, 0, None, None)}
    assert [tuple(r) for r in invalid_clicks.excessive_visitors(clicks, 3).collect()] == [("bot", day.date(), 4)]
    assert invalid_clicks.excessive_visitors(clicks, 4).count() == 0
