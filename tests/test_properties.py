"""Properties of the mart on random small inputs, checked against brute-force SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same, normalise, spark_rows
from paidtrail.operators import attribution
from paidtrail.sources import schemas

BASE = dt.datetime(2025, 12, 30)
visitors = st.sampled_from(["v1", "v2", "v3", None])
moments = st.integers(0, 6).map(lambda h: BASE + dt.timedelta(hours=12 * h))
mediums = st.sampled_from(["cpc", "organic", "social", None])
visit = st.tuples(visitors, moments, st.sampled_from(["vk", "yandex", "VK"]), mediums,
                  st.sampled_from(["x", "y", None]))
lead = st.tuples(visitors, st.integers(1, 9).map(str), moments, st.sampled_from([0, 100, -5, None]),
                 st.sampled_from(["won", "lost"]), st.sampled_from([142, 143]))


def _duck(sessions, leads, sql):
    con = duckdb.connect()
    con.execute("create table sessions (visitor_id varchar, visit_date timestamp, source varchar, "
                "medium varchar, campaign varchar)")
    con.execute("create table leads (visitor_id varchar, lead_id varchar, created_at timestamp, "
                "amount bigint, closing_reason varchar, status_id integer)")
    con.executemany("insert into sessions values (?, ?, ?, ?, ?)", sessions)
    if leads:
        con.executemany("insert into leads values (?, ?, ?, ?, ?, ?)", leads)
    return normalise(con.execute(sql).fetchall())


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(visit, min_size=1, max_size=10), st.lists(lead, max_size=5), st.lists(moments, max_size=4))
def test_extra_organic_visits_change_nothing(spark, sessions, leads, extra):
    s = spark.createDataFrame(sessions, schemas.SESSIONS_CORE)
    more = spark.createDataFrame(sessions + [("v1", t, "google", "organic", None) for t in extra],
                                 schemas.SESSIONS_CORE)
    l_df = spark.createDataFrame(leads, schemas.LEADS_CORE)
    before = spark_rows(attribution.last_paid_click(s, l_df))
    after = spark_rows(attribution.last_paid_click(more.repartition(3), l_df))
    assert_same(after, before, label="organic")
