"""Incremental and streaming jobs that keep stored tables current as data arrives.

Each job keeps its state in a :class:`~paidtrail.streaming.store.SnapshotStore`
and, for Structured Streaming, its source progress in a checkpoint folder.
Micro-batches are applied with ``foreachBatch``: a batch whose id is already
committed in the store is skipped, and a batch interrupted before its commit is
re-run by Spark with the same id and the same rows.  Together this makes a
restart lose nothing and apply nothing twice.

No watermark is used: visits and leads can arrive days after their timestamps
and must still count, so the state is kept rather than aged out.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.operators import incremental
from paidtrail.sources import readers, schemas
from paidtrail.streaming.store import SnapshotStore

SPEND_KEYS = ["feed", "campaign_date", "utm_source", "utm_medium", "utm_campaign"]


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _or(df: DataFrame | None, default: DataFrame) -> DataFrame:
    return default if df is None else df


def upsert(current: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with every row whose key appears in ``changed`` replaced (NULL-safe keys)."""
    return current.join(changed, _null_safe(current, changed, keys), "left_anti").unionByName(changed)


def _stream_path(spark: SparkSession, path: str) -> str:
    """File streams watch folders; a single file is given as a glob matching only itself."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet folder (or file) read as an unbounded stream in file order.

    All files that have arrived since the last run make one batch.  Each batch writes the
    stored tables anew, so a batch per file would cost the square of the number of files."""
    return spark.readStream.schema(schema).parquet(_stream_path(spark, path))


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- attribution mart -----------------------------------------------------------------

def _tagged(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Visit and lead rows as one stream: kind 0 = visit, 1 = lead."""
    none = {f.name: F.lit(None).cast(f.dataType) for f in schemas.LEADS_CORE.fields if f.name != "visitor_id"}
    none_v = {f.name: F.lit(None).cast(f.dataType) for f in schemas.SESSIONS_CORE.fields if f.name != "visitor_id"}
    v = visits.select(F.lit(0).alias("_kind"), "visitor_id", "visit_date", "source", "medium", "campaign",
                      *[c.alias(n) for n, c in none.items()])
    ld = leads.select(F.lit(1).alias("_kind"), "visitor_id", *[c.alias(n) for n, c in none_v.items()],
                      "lead_id", "created_at", "amount", "closing_reason", "status_id")
    return v.unionByName(ld)


def _mart_state(store: SnapshotStore, spark: SparkSession, with_funnel: bool):
    mart = _or(store.read("mart"), incremental.empty_mart(spark))
    leads = _or(store.read("leads"), incremental.empty_lead_store(spark))
    funnel = (_or(store.read("funnel"), incremental.empty_funnel_state(spark)) if with_funnel else None)
    return mart, leads, funnel


def apply_attribution_batch(store: SnapshotStore, batch_id: int, visits: DataFrame, leads: DataFrame,
                            with_funnel: bool = False) -> None:
    """Merge one batch into the stored mart (and funnel state) and commit it as ``batch_id``.

    The merge reads its inputs several times, so they are kept: of the visits only each visitor's best one."""
    if store.is_committed(batch_id):
        return
    spark = visits.sparkSession
    visits, leads = incremental.best_visits(visits).persist(), leads.persist()
    mart, lead_store, funnel = _mart_state(store, spark, with_funnel)
    new_mart, new_leads, old_rows, new_rows = incremental.merge_batch(mart, lead_store, visits, leads)
    new_rows.persist()
    tables = {"mart": new_mart, "leads": new_leads}
    if with_funnel:
        tables["funnel"] = incremental.apply_funnel_delta(funnel, old_rows, new_rows)
    store.commit(batch_id, tables)
    for kept in (visits, leads, new_rows):
        kept.unpersist()


def attribution_mart_incremental_refresh(spark: SparkSession, sessions: DataFrame, leads: DataFrame,
                                         batch_key_visits, batch_key_leads, root: str) -> DataFrame:
    """Deliver the inputs in batches (one per value of the batch keys, ascending) and
    merge each into the stored mart.  Merging a row again changes nothing, so every run
    takes in all rows, late ones in old batches included.  Returns the stored mart."""
    store = SnapshotStore(spark, root)
    keyed_v = sessions.withColumn("_batch", batch_key_visits)
    keyed_l = leads.withColumn("_batch", batch_key_leads)
    keys = sorted(r[0] for r in keyed_v.select("_batch").unionByName(keyed_l.select("_batch"))
                  .distinct().collect())
    for key in keys:
        apply_attribution_batch(store, store.next_version(),
                                keyed_v.where(F.col("_batch").eqNullSafe(key)).drop("_batch"),
                                keyed_l.where(F.col("_batch").eqNullSafe(key)).drop("_batch"))
    return _or(store.read("mart"), incremental.empty_mart(spark))


def streaming_attribution(spark: SparkSession, sessions_path: str, leads_path: str, root: str,
                          with_funnel: bool = False) -> SnapshotStore:
    """Run the visit and lead streams to the end of the available input, keeping the
    mart (and optionally the campaign-day funnel) current after every micro-batch."""
    store = SnapshotStore(spark, os.path.join(root, "state"))
    stream = _tagged(read_stream(spark, sessions_path, schemas.SESSIONS_CORE),
                     read_stream(spark, leads_path, schemas.LEADS_CORE))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        visits = batch.where(F.col("_kind") == 0).select(*[f.name for f in schemas.SESSIONS_CORE.fields])
        leads = batch.where(F.col("_kind") == 1).select(*[f.name for f in schemas.LEADS_CORE.fields])
        apply_attribution_batch(store, batch_id, visits, leads, with_funnel)

    _run(stream.writeStream.foreachBatch(each_batch), os.path.join(root, "checkpoint"))
    return store


def streaming_last_paid_click(spark: SparkSession, sessions_path: str, leads_path: str, root: str) -> DataFrame:
    store = streaming_attribution(spark, sessions_path, leads_path, root)
    return _or(store.read("mart"), incremental.empty_mart(spark))


def streaming_campaign_daily_funnel(spark: SparkSession, sessions_path: str, leads_path: str,
                                    root: str) -> DataFrame:
    store = streaming_attribution(spark, sessions_path, leads_path, root, with_funnel=True)
    state = _or(store.read("funnel"), incremental.empty_funnel_state(spark))
    return incremental.funnel_from_state(state)


# --- keyed aggregates -------------------------------------------------------------------

def _merge_stream(spark: SparkSession, stream: DataFrame, merge, root: str) -> DataFrame:
    """Merge each batch of ``stream`` into the stored tables; returns the stored ``table``.

    ``merge(store, batch)`` gives the tables to store.  What earlier batches brought is read from the store, so
    the stream itself keeps no state: nothing grows in the executors' memory, whatever state store the session has."""
    store = SnapshotStore(spark, os.path.join(root, "state"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not store.is_committed(batch_id):
            store.commit(batch_id, merge(store, batch))

    _run(stream.writeStream.foreachBatch(each_batch), os.path.join(root, "checkpoint"))
    return store.read("table")


def streaming_visitors_by_date(spark: SparkSession, sessions_path: str, root: str) -> DataFrame:
    """Distinct visitors per calendar date from the visit stream.

    Each batch stores the (date, visitor) pairs that are new with it, so a late visit still updates its own
    date and a repeated one changes nothing."""
    visits = read_stream(spark, sessions_path, schemas.SESSIONS_CORE) \
        .select(F.to_date("visit_date").alias("visit_date"), "visitor_id")
    kept = []

    def merge(store: SnapshotStore, batch: DataFrame) -> dict[str, DataFrame]:
        pairs, seen, table = batch.distinct(), store.read_all("visitors"), store.read("table")
        if seen is not None:
            pairs = pairs.join(seen, _null_safe(pairs, seen, ["visit_date", "visitor_id"]), "left_anti")
        kept.append(pairs.persist())
        counts = pairs.groupBy("visit_date").agg(F.count("visitor_id").alias("count_visitors"))
        if table is not None:
            counts = counts.unionByName(table).groupBy("visit_date").agg(F.sum("count_visitors").alias("count_visitors"))
        return {"visitors": pairs, "table": counts}

    table = _merge_stream(spark, visits, merge, root)
    for pairs in kept:
        pairs.unpersist()
    return _or(table, spark.createDataFrame([], "visit_date date, count_visitors bigint"))


def streaming_campaign_daily_spend(spark: SparkSession, feed_paths: dict[str, str], root: str) -> DataFrame:
    """Spend per feed, date and campaign from the spend feeds read as streams."""
    frames = [read_stream(spark, path, schemas.ADS_CORE).select(F.lit(feed).alias("feed"), "*")
              for feed, path in feed_paths.items()]
    stream = reduce(DataFrame.unionByName, frames).withColumnRenamed("daily_spent", "total_cost")

    def merge(store: SnapshotStore, batch: DataFrame) -> dict[str, DataFrame]:
        table = store.read("table")
        costs = batch if table is None else batch.unionByName(table)
        return {"table": costs.groupBy(*SPEND_KEYS).agg(F.sum("total_cost").alias("total_cost"))}

    table = _or(_merge_stream(spark, stream, merge, root), spark.createDataFrame(
        [], "feed string, campaign_date date, utm_source string, utm_medium string, utm_campaign string, total_cost bigint"))
    return table.select("feed", "utm_source", "utm_medium", "utm_campaign", "campaign_date", "total_cost")


# --- spend store ------------------------------------------------------------------------

SPEND_STORE_COLUMNS = ["feed", "ad_id", "campaign_id", "utm_source", "utm_medium", "utm_campaign",
                       "campaign_date", "daily_spent"]


def merge_spend_delivery(spark: SparkSession, root: str, delivery: DataFrame) -> DataFrame:
    """Upsert one delivery of spend rows (with a ``feed`` column) into the stored
    spend table, keyed on (feed, ad_id, campaign_date).

    Copies of a key are equal in all columns, so one is kept; a redelivered key
    replaces the stored row with an equal one, so deliveries may overlap, repeat and
    come in any order.  Returns the stored table."""
    store = SnapshotStore(spark, root)
    rows = delivery.select(*SPEND_STORE_COLUMNS).dropDuplicates(["feed", "ad_id", "campaign_date"])
    current = store.read("spend")
    merged = rows if current is None else upsert(current, rows, ["feed", "ad_id", "campaign_date"])
    store.commit(store.next_version(), {"spend": merged})
    return store.read("spend")


def spend_feed_merge(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Deliver each feed (full ad schema) as one batch into the stored spend table."""
    store = SnapshotStore(spark, root)
    table = None
    for feed, df in feeds.items():
        table = merge_spend_delivery(spark, root, df.select(F.lit(feed).alias("feed"), "*"))
    return table if table is not None else store.read("spend")


def feed_paths(tables_dir: str) -> dict[str, str]:
    return {feed: readers.table_path(tables_dir, feed) for feed in schemas.AD_FEEDS}
