"""Spark session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: zoneless timestamps are compared in UTC, AQE may
# re-plan joins and coalesce shuffle partitions, and skewed join partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # The jobs' own streams keep no state; RocksDB keeps that of others on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "paidtrail", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session (``spark.checkpoint.dir`` or the folder set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one gets
    a fresh private folder; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="paidtrail-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Root folder for the tables and exports the jobs write.

    An explicit ``out_dir`` wins; then the ``paidtrail.output.dir`` setting; else a
    ``paidtrail-output`` folder inside the configured ``spark.checkpoint.dir``.  The
    configured folder is used rather than the per-application subfolder Spark makes
    inside it, so a later session finds the stores and stream checkpoints of an
    earlier one and resumes them.
    """
    if out_dir:
        return out_dir
    configured = spark.conf.get("paidtrail.output.dir", None)
    if configured:
        return configured
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return os.path.join(base, "paidtrail-output")
    return os.path.join(checkpoint_dir(spark), "paidtrail-output")
