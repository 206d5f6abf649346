"""Atomic, versioned Parquet tables.

Parquet folders cannot be updated in place, and overwriting a table from a plan
that reads it can lose the table if the job stops part-way. Every publish
therefore writes a complete new version folder and, once Spark's job commit has
returned, adds a commit marker; readers take the newest version that carries
it. A stopped job leaves an unmarked folder that no reader sees, and a rerun
simply publishes a newer version. The marker is the store's own, so it does not
depend on the cluster writing ``_SUCCESS`` files.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class TableStore:
    """Named tables under one shared root folder, each a series of committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed version folders of ``name``, oldest first."""
        fs, base = _hadoop_fs(self.spark, self._table_dir(name))
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v="):
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, _MARKER)):
                    found.append(f"{self._table_dir(name)}/{child.getName()}")
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and make it current; returns its path."""
        path = f"{self._table_dir(name)}/v={time.time_ns():020d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        fs, folder = _hadoop_fs(self.spark, path)
        jvm = self.spark.sparkContext._jvm
        fs.create(jvm.org.apache.hadoop.fs.Path(folder, _MARKER), False).close()
        return path

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None
