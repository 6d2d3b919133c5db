"""Incremental and streaming jobs end equal to the batch results, survive a restart
from their checkpoint, and ignore redelivered batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from paidtrail.operators import attribution, campaigns, incremental, spend, traffic
from paidtrail.sources import readers, schemas
from paidtrail.streaming import jobs as stream_jobs
from paidtrail.streaming.store import SnapshotStore


@pytest.fixture(scope="module")
def odd_tables(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd table set")
    return folder


def _split(spark, source: str, schema, folder: str, parts: int = 3) -> list[str]:
    """Write ``source`` as ``parts`` Parquet files cut by row hash, in arrival order,
    so a stream sees late rows in later files."""
    df = spark.read.schema(schema).parquet(source)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        df.where(F.pmod(F.xxhash64(*[F.col(f.name) for f in schema.fields]), F.lit(parts)) == i) \
            .coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths: list[str], target: str) -> None:
    """Move the given part folders' files into the watched folder, one file each."""
    os.makedirs(target, exist_ok=True)
    for n, path in enumerate(paths):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path, name), os.path.join(target, f"{os.path.basename(path)}-{n}.parquet"))


def test_streaming_mart_restarts_from_its_checkpoint(spark, odd_tables, tmp_path):
    sessions_src = readers.table_path(odd_tables, "sessions")
    leads_src = readers.table_path(odd_tables, "leads")
    s_parts = _split(spark, sessions_src, schemas.SESSIONS_CORE, str(tmp_path / "s_parts"))
    l_parts = _split(spark, leads_src, schemas.LEADS_CORE, str(tmp_path / "l_parts"))
    s_dir, l_dir, root = str(tmp_path / "sessions"), str(tmp_path / "leads"), str(tmp_path / "job")

    _stage(spark, s_parts[:1], s_dir)
    _stage(spark, l_parts[:1], l_dir)
    stream_jobs.streaming_campaign_daily_funnel(spark, s_dir, l_dir, root)
    first = SnapshotStore(spark, os.path.join(root, "state")).versions()

    _stage(spark, s_parts[1:], s_dir)
    _stage(spark, l_parts[1:], l_dir)
    funnel = stream_jobs.streaming_campaign_daily_funnel(spark, s_dir, l_dir, root)
    store = SnapshotStore(spark, os.path.join(root, "state"))
    assert len(store.versions()) > len(first) >= 1

    sessions = readers.scan_sessions(spark, sessions_src)
    leads = readers.scan_leads(spark, leads_src)
    mart = attribution.last_paid_click(sessions, leads)
    assert_same(spark_rows(store.read("mart")), spark_rows(mart), label="mart")
    assert_same(spark_rows(funnel), spark_rows(campaigns.campaign_daily_funnel(mart)), label="funnel")

    # A rerun with no new files changes nothing.
    again = stream_jobs.streaming_campaign_daily_funnel(spark, s_dir, l_dir, root)
    assert store.versions() == SnapshotStore(spark, os.path.join(root, "state")).versions()
    assert_same(spark_rows(again), spark_rows(funnel), label="rerun")


def test_redelivered_batches_change_nothing(spark, odd_tables):
    sessions = readers.scan_sessions(spark, readers.table_path(odd_tables, "sessions"))
    leads = readers.scan_leads(spark, readers.table_path(odd_tables, "leads"))
    half = F.pmod(F.xxhash64("visitor_id", "visit_date"), F.lit(2)) == 0
    mart, store = incremental.empty_mart(spark), incremental.empty_lead_store(spark)
    for visits, lead_rows in [(sessions.where(half), leads.where(F.col("created_at") < "2026-01-01")),
                              (sessions.where(~half), leads),
                              (sessions.where(half), leads.where(F.col("created_at") < "2026-01-01"))]:
        mart, store, _, _ = incremental.merge_batch(mart, store, visits, lead_rows)
        mart, store = mart.checkpoint(), store.checkpoint()
    assert_same(spark_rows(mart), spark_rows(attribution.last_paid_click(sessions, leads)), label="merged")


def test_streaming_aggregates_match_batch(spark, odd_tables, tmp_path):
    s_dir = str(tmp_path / "s")
    _stage(spark, _split(spark, readers.table_path(odd_tables, "sessions"), schemas.SESSIONS_CORE,
                         str(tmp_path / "parts")), s_dir)
    got = stream_jobs.streaming_visitors_by_date(spark, s_dir, str(tmp_path / "v"))
    sessions = readers.scan_sessions(spark, readers.table_path(odd_tables, "sessions"))
    assert_same(spark_rows(got), spark_rows(traffic.visitors_by_date(sessions)), label="visitors")

    feeds = stream_jobs.feed_paths(odd_tables)
    got = stream_jobs.streaming_campaign_daily_spend(spark, feeds, str(tmp_path / "spend"))
    ads = readers.scan_ads(spark, feeds)
    expected = spend.spend_by_feed_key(ads).select("feed", "utm_source", "utm_medium", "utm_campaign",
                                                   "campaign_date", "total_cost")
    assert_same(spark_rows(got), spark_rows(expected), label="spend")


def test_spend_merge_is_idempotent(spark, odd_tables, tmp_path):
    feeds = {f: readers.scan_ad_feed(spark, readers.table_path(odd_tables, f), f, full=True).drop("feed")
             for f in schemas.AD_FEEDS}
    root = str(tmp_path / "spend")
    table = stream_jobs.spend_feed_merge(spark, feeds, root)
    rows = spark_rows(table)
    keys = {(r[0], r[1], r[6]) for r in rows}
    assert len(keys) == len(rows)
    again = stream_jobs.merge_spend_delivery(spark, root, feeds["vk_ads"].select(F.lit("vk_ads").alias("feed"), "*"))
    assert_same(spark_rows(again), rows, label="redelivery")


def test_stores_take_in_grown_and_late_inputs(spark, odd_tables, tmp_path):
    """Each job runs on part of the tables, then on all of them, rows for old months included."""
    from paidtrail.plans import jobs

    tables = str(tmp_path / "tables")
    for part in ("hash(*) % 3 > 0", "true"):
        for name in ("sessions", "leads", "vk_ads", "ya_ads"):
            spark.read.parquet(f"{odd_tables}/{name}.parquet").where(part).write.mode("overwrite") \
                .parquet(f"{tables}/{name}.parquet")
        spark.catalog.clearCache()
        merged = spark_rows(jobs.spend_feed_merge(spark, tables))
        ads = {(feed, r.ad_id, r.campaign_date) for feed in ("vk_ads", "ya_ads")
               for r in spark.read.parquet(f"{tables}/{feed}.parquet").collect()}
        assert len(merged) == len(ads) and {(r[0], r[1], r[6]) for r in merged} == ads
        assert_same(spark_rows(jobs.attribution_mart_incremental_refresh(spark, tables)),
                    spark_rows(jobs.last_paid_click(spark, tables)), label="mart")


def _files(spark, folder, rows: list[tuple], schema) -> str:
    """Each row in a file of its own."""
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder)


VISITS = [(visitor, dt.datetime(2026, 1, day), "vk", "cpc", "a") for visitor, day in (("a", 2), ("b", 2), ("a", 1))]
LEADS = [("a", "1", dt.datetime(2026, 1, 3), 5, None, 142)]


def test_waiting_files_make_one_batch_of_the_funnel(spark, tmp_path):
    """A batch per file would write the growing state once for each file."""
    visits, leads = _files(spark, tmp_path / "s", VISITS, schemas.SESSIONS_CORE), _files(spark, tmp_path / "l", LEADS, schemas.LEADS_CORE)
    funnel = stream_jobs.streaming_campaign_daily_funnel(spark, visits, leads, str(tmp_path / "job"))
    assert [tuple(r) for r in funnel.collect()] == [(dt.date(2026, 1, 2), "vk", "cpc", "a", 2, 1, 1, 5)]
    assert SnapshotStore(spark, str(tmp_path / "job/state")).versions() == [0]


def test_waiting_files_make_one_batch_of_visitors(spark, tmp_path):
    visits = _files(spark, tmp_path / "s", VISITS, schemas.SESSIONS_CORE)
    found = stream_jobs.streaming_visitors_by_date(spark, visits, str(tmp_path / "job"))
    assert {tuple(r) for r in found.collect()} == {(dt.date(2026, 1, 1), 1), (dt.date(2026, 1, 2), 2)}
    assert SnapshotStore(spark, str(tmp_path / "job/state")).versions() == [0]


def test_a_batch_is_merged_by_each_visitors_best_visit(spark, tmp_path, monkeypatch):
    merged = []
    merge = incremental.merge_batch
    monkeypatch.setattr(incremental, "merge_batch", lambda *given: merged.append(given[2].collect()) or merge(*given))
    visits, leads = _files(spark, tmp_path / "s", VISITS, schemas.SESSIONS_CORE), _files(spark, tmp_path / "l", LEADS, schemas.LEADS_CORE)
    mart = stream_jobs.streaming_last_paid_click(spark, visits, leads, str(tmp_path / "job"))
    assert {(r.visitor_id, r.visit_date.day, r.lead_id) for r in mart.collect()} == {("a", 2, "1"), ("b", 2, None)}
    assert [sorted(map(tuple, rows)) for rows in merged] == [VISITS[:2]]


def test_waiting_files_make_one_batch_of_spend(spark, tmp_path):
    spend_rows = [(dt.date(2026, 1, 1), "vk", "cpc", "a", cost) for cost in (1, 2, 3)]
    feeds = {feed: _files(spark, tmp_path / feed, spend_rows, schemas.ADS_CORE) for feed in schemas.AD_FEEDS}
    found = stream_jobs.streaming_campaign_daily_spend(spark, feeds, str(tmp_path / "job"))
    assert {(r.feed, r.total_cost) for r in found.collect()} == {("vk_ads", 6), ("ya_ads", 6)}
    assert SnapshotStore(spark, str(tmp_path / "job/state")).versions() == [0]


def test_repeated_and_late_visits_count_once_without_stream_state(spark, tmp_path):
    """Sets of visitors kept in the stream's own state grew in memory with every visit."""
    seen = dt.datetime(2026, 1, 1)
    for day in (1, 2):  # The second batch repeats a visit, with and without a visitor, and brings a late one.
        rows = [("a", seen, "vk", "cpc", "a"), (None, seen, "vk", "cpc", "a"), (f"late {day}", seen, "vk", "cpc", "a")]
        found = stream_jobs.streaming_visitors_by_date(spark, _files(spark, tmp_path / "s", rows, schemas.SESSIONS_CORE), str(tmp_path / "job"))
        assert [tuple(r) for r in found.collect()] == [(seen.date(), 1 + day)]
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_late_spend_is_added_without_stream_state(spark, tmp_path):
    for cost, total in ((None, None), (2, 2), (3, 5)):
        row = (dt.date(2026, 1, 1), "vk", "cpc", None, cost)
        feeds = {"vk_ads": _files(spark, tmp_path / "vk", [row], schemas.ADS_CORE)}
        found = stream_jobs.streaming_campaign_daily_spend(spark, feeds, str(tmp_path / "job"))
        assert [r.total_cost for r in found.collect()] == [total]
    assert not (tmp_path / "job/checkpoint/state").exists()
