"""Visitors of any period from daily sketches, the cube's levels, audience lists, search terms and alerts, on small rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from paidtrail.operators import alerts, audiences, reach, search_phrases
from paidtrail.operators.sequence import ordered_scan as scan
from paidtrail.sources import sinks

START = dt.datetime(2025, 11, 28)
FULL = ("visitor_id string, visit_date timestamp_ntz, landing_page string, source string, medium string, campaign string, "
        "content string")
ADS = "campaign_date date, utm_source string, utm_medium string, utm_campaign string, daily_spent bigint"


def visit(visitor, at, source="vk", medium="cpc", campaign="a", page="/"):
    return visitor, at, page, source, medium, campaign, None


def test_late_visits_change_only_their_days(spark, tmp_path):
    pick = random.Random(5)
    rows = [visit(None if i % 40 == 0 else f"v{pick.randrange(4000)}", START + dt.timedelta(days=pick.randrange(9)), pick.choice(["vk", "VK"]))
            for i in range(12_000)]
    rows += [visit(None, START + dt.timedelta(days=20), "none")]
    path = str(tmp_path / "sketches")
    late_day = START + dt.timedelta(days=3)
    late = [r for r in rows if r[1] == late_day][::2]
    first = [r for r in rows if r not in set(late)]
    sinks.write_table(reach.daily_visitor_sketches(spark.createDataFrame(first, FULL)), path, ["day"])

    def files():
        return {day: sorted(os.listdir(os.path.join(path, day))) for day in os.listdir(path) if day.startswith("day=")}

    before = files()
    for _ in range(2):  # A batch delivered twice counts once.
        reach.add_late_visits(spark, path, spark.createDataFrame(late, FULL))
    after = files()
    assert {day for day in after if after[day] != before[day]} == {f"day={late_day.date()}"}

    found = {tuple(r)[:3]: r.visitors for r in reach.visitors_any_period(spark.read.parquet(path)).collect()}
    days = {(r[3], r[1].date()) for r in rows}
    assert set(found) == {(s, a, b) for s, a in days for t, b in days if s == t and a <= b}
    for (source, start, end), visitors in found.items():
        exact = len({r[0] for r in rows if r[0] and r[3] == source and start <= r[1].date() <= end})
        assert visitors == pytest.approx(exact, rel=0.05)
    assert found["none", rows[-1][1].date(), rows[-1][1].date()] == 0


def test_every_level_of_the_cube_adds_up(spark):
    pick = random.Random(6)
    rows = [visit(f"v{pick.randrange(30)}", START + dt.timedelta(days=pick.randrange(40)), pick.choice(["vk", "ya"]),
                  pick.choice(["cpc", None]), pick.choice(["a", None])) for _ in range(300)]
    spend = [(START.date(), "vk", None, "a", 7), (START.date(), "vk", None, "a", 7), (START.date(), "tv", "ad", None, None)]
    cube = reach.spend_and_traffic_cube(spark.createDataFrame(rows + rows[:20], FULL), spark.createDataFrame(spend, ADS))
    levels = cube.groupBy("time_level", "channel_level").agg(F.sum("visits"), F.sum("total_cost")).collect()
    assert len(levels) == 16 and {tuple(r)[2:] for r in levels} == {(len(set(rows)), 14)}
    top = cube.where("time_level = 'all' and channel_level = 'all'").collect()
    assert [tuple(r) for r in top] == [("all", None, "all", None, None, None, len(set(rows)), len({r[0] for r in rows}), 14)]


def test_audience_lists_are_replaced(spark, tmp_path):
    sessions = spark.createDataFrame(
        [visit("old", START), visit("new", START + dt.timedelta(days=30, seconds=1)), visit("buyer", START), visit("organic", START, medium="organic"),
         visit(None, START)], FULL)
    leads = spark.createDataFrame([("buyer", 143), ("buyer", 142), ("open", 1), ("lost", 143), (None, 142)], "visitor_id string, status_id int")
    found = audiences.ad_audiences(sessions, leads)
    assert {r.visitor_id: (r.audience, r.utm_source) for r in found.collect()} == {
        "old": ("past", "vk"), "new": ("recent", "vk"), "buyer": ("buyer", "vk"), "organic": ("past", None),
        "open": ("open_lead", None), "lost": ("lost_lead", None)}
    path = str(tmp_path / "lists")
    audiences.export_lists(found, path)
    audiences.export_lists(found.where("audience <> 'past'"), path)
    assert {tuple(r) for r in spark.read.text(path).collect()} == {
        ("new", "recent"), ("buyer", "buyer"), ("open", "open_lead"), ("lost", "lost_lead")}


@pytest.mark.parametrize(("url", "term"), [
    ("/?utm_term=Kurs+Python", "Kurs Python"), ("/?a=1&utm_term=%D0%BA%D1%83%D1%80%D1%81#utm_term=x", "курс"),
    ("/?utm_term=one&utm_term=two", "one"), ("/?utm_term&utm_term=two", ""), ("/?UTM_TERM=x&xutm_term=y", ""), ("/#utm_term=x", ""),
    ("/?utm_term=%D0", None), ("/?utm_term=100%", None), ("/?utm_term=%+1", None), ("/?utm_term=%EF%BF%BD", "\ufffd"),
    ("/?utm_term=%E2%EF%BF%BD%82", None), ("/?b=?utm_term=x", ""), (None, None),
])
def test_search_terms(spark, url, term):
    rows = spark.createDataFrame([(url,)], "url string")
    assert rows.select(search_phrases.search_term(F.col("url"))).first()[0] == term


def test_phrases_of_a_term(spark):
    rows = spark.createDataFrame([("Kurs--python  kurs python",), ("- ",), ("",), (None,)], "term string")
    found = [r[0] for r in rows.select(search_phrases.phrases(F.col("term"))).collect()]
    assert sorted(found[0]) == ["kurs", "kurs python", "kurs python kurs", "python", "python kurs", "python kurs python"]
    assert found[1:] == [[], [], None]


def test_alerts_need_a_full_history(spark):
    days = [START.date() + dt.timedelta(days=i) for i in range(30)]
    ads = spark.createDataFrame([(d, "vk", "cpc", "a", 100 if i < 28 else 104 + i - 28) for i, d in enumerate(days)] +
                                [(d, "vk", "cpc", None, 10 ** i) for i, d in enumerate(days[:9])], ADS)
    sessions = spark.createDataFrame([visit(str(i), dt.datetime.combine(days[28], dt.time(9))) for i in range(5)], FULL)
    found = {tuple(r) for r in alerts.campaign_anomaly_alerts(sessions, ads).collect()}
    assert found == {(days[29], "vk", "cpc", "a", "cost", 105, 100.0, 0.0), (days[28], "vk", "cpc", "a", "visits", 5, 0.0, 0.0)}


def test_every_level_of_the_cube_counts_each_visitor_once(spark):
    pick = random.Random(7)
    rows = [visit(pick.choice([None, *"abcdefgh"]), START + dt.timedelta(days=pick.randrange(40)), pick.choice(["vk", None]),
                  pick.choice(["cpc", None]), pick.choice(["a", "b"])) for _ in range(400)]
    cube = reach.spend_and_traffic_cube(spark.createDataFrame(rows, FULL), spark.createDataFrame([], ADS))
    starts = {"all": lambda d: None, "month": lambda d: d.replace(day=1), "week": lambda d: d - dt.timedelta(days=d.weekday()), "day": lambda d: d}
    expected = {}
    for visitor, at, _, *tags, _ in rows:
        for time_level, start in starts.items():
            for n, channel_level in enumerate(["all", "source", "medium", "campaign"]):
                key = (time_level, start(at.date()), channel_level, *tags[:n], *[None] * (3 - n))
                expected.setdefault(key, set()).add(visitor)
    assert {tuple(r)[:6]: r.visitors for r in cube.collect()} == {key: len(found - {None}) for key, found in expected.items()}
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Expand" in line and "visitor_id" in line]


def test_only_visitors_with_leads_are_put_in_order(spark, monkeypatch):
    ordered = []
    monkeypatch.setattr(search_phrases, "ordered_scan", lambda rows, *args, **sums: ordered.append(rows) or scan(rows, *args, **sums))
    sessions = spark.createDataFrame([visit(v, START, page="/?utm_term=Learn-python") for v in ("a", "b", "c")], FULL)
    leads = spark.createDataFrame([("1", "b", START, None, 142)], "lead_id string, visitor_id string, created_at timestamp_ntz, amount bigint, status_id int")
    found = search_phrases.search_phrase_performance(sessions, leads).collect()
    assert {tuple(r) for r in found} == {(phrase, 3, 1, 1, None) for phrase in ("learn", "python", "learn python")}
    assert {r.visitor_id for r in ordered[0].collect()} == {"b"}
