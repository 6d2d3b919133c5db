"""Reports without an SQL statement: checked against brute force, planted signals or
their exact counterparts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from paidtrail.operators import attribution, funnel, paths, propensity, traffic
from paidtrail.sources import readers, schemas

T0 = dt.datetime(2025, 11, 3)


def _brute_markov(visits, leads):
    """Paths, transition probabilities and removal effects by plain Python, solved by
    value iteration rather than a linear solve."""
    conv_at = {}
    for v, _lead, created, *_rest, status in leads:
        if v is not None and status == 142:
            conv_at[v] = min(created, conv_at.get(v, created))
    per = {}
    for row in sorted(set(visits), key=lambda r: (r[1], r[3], r[4])):
        v, t, _page, source, medium = row[:5]
        if v is None or medium is None or medium == "organic":
            continue
        if v in conv_at and t > conv_at[v]:
            continue
        per.setdefault(v, []).append((source, medium))
    counts = {}
    for v, chans in per.items():
        states = ["start", *chans, "conv" if v in conv_at else "null"]
        for a, b in zip(states, states[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    out = {}
    for (a, b), n in counts.items():
        out.setdefault(a, {})[b] = out.get(a, {}).get(b, 0) + n

    def reach(removed):
        value = {s: 0.0 for s in out}
        for _ in range(2000):
            for s, nexts in out.items():
                total = sum(nexts.values())
                value[s] = sum(n / total * (1.0 if b == "conv" else 0.0 if b in ("null", removed)
                                           else value.get(b, 0.0)) for b, n in nexts.items())
        return value["start"]

    p = reach(None)
    channels = sorted({c for chans in per.values() for c in chans})
    effects = {c: 1 - reach(c) / p for c in channels}
    total = sum(effects.values())
    converting = sum(1 for v in per if v in conv_at)
    return {c: (effects[c], effects[c] / total, effects[c] / total * converting) for c in channels}


def test_markov_matches_brute_force(spark):
    rng = random.Random(3)
    channels = [("vk", "cpc"), ("yandex", "cpc"), ("vk", "social"), ("google", "organic"), ("tg", None)]
    visits, leads = [], []
    for i in range(40):  # made-up visitors for the test
        v = f"v{i}"
        for _ in range(rng.randint(1, 5)):
            source, medium = rng.choice(channels)
            visits.append((v, T0 + dt.timedelta(hours=rng.randint(0, 200)), "/p", source, medium, "c", None))
        if rng.random() < 0.5:
            leads.append((v, str(i), T0 + dt.timedelta(hours=rng.randint(50, 250)), 100, "r",
                          rng.choice([142, 143]), "online"))
    visits += visits[:5]
    s = spark.createDataFrame(visits, schemas.SESSIONS_FULL)
    ld = spark.createDataFrame([(v, i, c, a, r, st) for v, i, c, a, r, st, _ in leads], schemas.LEADS_CORE)
    got = {(r.utm_source, r.utm_medium): (r.removal_effect, r.share, r.credited_conversions)
           for r in paths.markov_chain_attribution(s, ld).collect()}
    expected = _brute_markov(visits, [(v, i, c, a, r, st) for v, i, c, a, r, st, _ in leads])
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-6, abs=1e-9)


def test_propensity_learns_a_planted_signal(spark):
    rng = random.Random(5)
    sessions, leads = [], []
    for i in range(600):  # made-up leads: purchases follow the learning format
        v = f"v{i}"
        fmt = rng.choice(["group", "solo"])
        sessions.append((v, T0 + dt.timedelta(hours=i), "/p", rng.choice(["vk", "yandex"]), "cpc", "c", None))
        bought = rng.random() < (0.85 if fmt == "group" else 0.15)
        status = rng.choice([142, 143]) if i % 5 == 0 else (142 if bought else 143)
        status = 99999999 if i % 7 == 0 else status
        leads.append((str(i), v, T0 + dt.timedelta(hours=i + 5), 100, "r", status, fmt))
    s = spark.createDataFrame(sessions, schemas.SESSIONS_FULL)
    ld = spark.createDataFrame(leads, schemas.LEADS_FULL)
    features = propensity.lead_features(s, ld)
    assert propensity.held_out_auc(features) > 0.7
    scored = propensity.purchase_propensity_model(s, ld).collect()
    assert len(scored) == sum(1 for r in leads if r[5] == 99999999)
    assert all(0.0 <= r.purchase_probability <= 1.0 for r in scored)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd table set")
    return (readers.scan_sessions(spark, readers.table_path(folder, "sessions")),
            readers.scan_leads(spark, readers.table_path(folder, "leads")))


def _within(approx_rows, exact_rows, rel):
    exact = {tuple(r[:-1]): r[-1] for r in exact_rows}
    assert {tuple(r[:-1]) for r in approx_rows} == set(exact)
    for r in approx_rows:
        e = exact[tuple(r[:-1])]
        assert abs(r[-1] - e) <= rel * e, (r, e)
        assert (r[-1] == 0) == (e == 0)


def test_approx_visitor_counts_within_budget(odd):
    sessions, _ = odd
    _within(traffic.approx_visitors_by_day(sessions).collect(), traffic.visitors_by_day(sessions).collect(), 0.10)
    _within(traffic.approx_visitors_by_medium_week(sessions).collect(),
            traffic.visitors_by_medium_week(sessions).collect(), 0.10)


def test_approx_funnel_and_percentile_within_budget(odd):
    sessions, leads = odd
    mart = attribution.last_paid_click(sessions, leads)
    approx = funnel.approx_funnel_counts(mart).collect()[0]
    exact = funnel.funnel_counts(mart).collect()[0]
    for a, e in zip(approx, exact):
        assert abs(a - e) <= 0.05 * e and (a == 0) == (e == 0)
    lags = funnel.with_lead_lag(mart).where(F.col("lead_id").isNotNull()) \
        .groupBy("utm_source", "utm_medium").agg(F.sort_array(F.collect_list("lag_days")).alias("lags"))
    by_key = {(r.utm_source, r.utm_medium): r.lags for r in lags.collect()}
    for r in funnel.approx_days_to_lead_percentile(mart).collect():
        values = by_key.get((r.utm_source, r.utm_medium), [])
        if not values:
            assert r.days_to_lead is None
            continue
        n = len(values)
        target = -(-9 * n // 10)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.days_to_lead]
        assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_path_ends_come_from_the_ordered_visits(spark):
    """The visit log is read and freed of repeats only once."""
    sessions = spark.createDataFrame([("a", T0, "/", "vk", "cpc", "x", None)], schemas.SESSIONS_FULL)
    steps = paths.markov_transitions(sessions, spark.createDataFrame([], schemas.LEADS_CORE))
    assert {(r.from_kind, r.to_kind, r.n) for r in steps.collect()} == {("start", "channel", 1), ("channel", "null", 1)}
    assert "landing_page" not in steps._jdf.queryExecution().optimizedPlan().toString()
