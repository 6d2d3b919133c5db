"""Versioned table snapshots with commit markers, for jobs that update state in batches.

A ``SnapshotStore`` keeps one or more named tables.  Committing batch ``n``
writes every table as ``<root>/<table>/version=<n>`` (overwrite, so a retried
batch rewrites the same folder) and then creates ``<root>/_commits/<n>``.  Only
versions with a marker are ever read, so a stop in the middle of a batch leaves
the last committed state intact, and a restart re-runs that batch from scratch.
Committed versions are never modified.

Files are handled through Hadoop's FileSystem API, so the root may be on any
storage the cluster mounts (HDFS, object stores, a shared POSIX folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(conf)

    def _marker(self, version: int):
        return self._path(f"{self.root}/_commits/{version:012d}")

    def versions(self) -> list[int]:
        """Committed batch numbers, ascending."""
        folder = self._path(f"{self.root}/_commits")
        if not self._fs.exists(folder):
            return []
        return sorted(int(status.getPath().getName()) for status in self._fs.listStatus(folder))

    def last(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def next_version(self) -> int:
        """The number after the last committed batch, for batches without one of their own."""
        last = self.last()
        return 0 if last is None else last + 1

    def is_committed(self, version: int) -> bool:
        return self._fs.exists(self._marker(version))

    def table_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/version={version:012d}"

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        """The table as of ``version`` (default: the last committed batch)."""
        version = self.last() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.table_path(table, version))

    def read_all(self, table: str) -> DataFrame | None:
        """The rows of all committed batches, for a table that each batch only adds to."""
        paths = [self.table_path(table, version) for version in self.versions()]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write every table of batch ``version``, then mark the batch committed."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.table_path(name, version))
        self._fs.create(self._marker(version), True).close()
