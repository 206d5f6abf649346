"""Tables that grow by parts: what is stored is never rewritten.

Each batch adds one part, a folder of its own that readers see once it is committed. A part may
also replace whole groups of rows; readers then leave out what earlier parts hold of these
groups. A batch that stopped half-way has no committed part, so running it again is all it takes;
a batch that is committed is not written again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook.sources.store import TableStore, _hadoop_fs

BATCH = "batch"
VERSION = "v"  # the folders that TableStore.publish makes


class PartedTable:
    """A table of committed parts in a store, numbered by batch.

    ``partition_by`` names a column by which each part's files are split. ``group_by`` are the
    columns that tell the groups a part can replace; the table must have them.
    """

    def __init__(self, store: TableStore, name: str, partition_by: str | None = None,
                 group_by: Iterable[str] = ()):
        self.store, self.name, self.partition_by = store, name, partition_by
        self.group_by = list(group_by)
        self._schemas: dict[str, StructType] = {}  # all parts of a kind have the same

    def _committed(self, kind: str) -> dict[int, str]:
        root = f"{self.store.root}/{self.name}/{kind}"
        fs, folder = _hadoop_fs(self.store.spark, root)
        if not fs.exists(folder):
            return {}
        batches = [status.getPath().getName() for status in fs.listStatus(folder)]
        paths = {int(batch.split("=")[1]): self.store.current_path(f"{self.name}/{kind}/{batch}")
                 for batch in batches}
        return {batch: paths[batch] for batch in sorted(paths) if paths[batch]}

    def batches(self) -> dict[int, str]:
        """Committed batches in order, with the folder of each one's rows."""
        return self._committed("rows")

    def write(self, batch: int, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Add the part of a batch, unless it is committed already.

        ``replaced`` holds the groups (``group_by`` and any other columns) whose earlier rows no
        longer count. It is written first and counts only once the rows are committed.
        """
        if batch in self.batches():
            return
        if replaced is not None:
            self.store.publish(replaced, f"{self.name}/groups/{BATCH}={batch}")
        self.store.publish(rows, f"{self.name}/rows/{BATCH}={batch}",
                           [self.partition_by] if self.partition_by else None)

    def _read(self, kind: str, paths: Iterable[str]) -> DataFrame | None:
        paths = list(paths)
        if not paths:
            return None
        reader = self.store.spark.read.option("basePath", f"{self.store.root}/{self.name}/{kind}")
        if kind in self._schemas:
            reader = reader.schema(self._schemas[kind])
        found = reader.parquet(*paths)
        self._schemas[kind] = found.schema
        return found.drop(VERSION)

    def replaced_groups(self, before: int | None = None) -> DataFrame | None:
        """The groups that committed batches replaced, with the batch; None without any."""
        rows = self.batches()
        return self._read("groups", [path for batch, path in self._committed("groups").items()
                                     if batch in rows and (before is None or batch < before)])

    def read(self, before: int | None = None,
             partitions: Iterable[object] | None = None) -> DataFrame | None:
        """Current rows, with the batch that wrote them; None if nothing is committed.

        ``before`` leaves out that batch and later ones; ``partitions`` lists the values of the
        ``partition_by`` column to read, and no other files are opened.
        """
        rows = self._read("rows", [path for batch, path in self.batches().items()
                                   if before is None or batch < before])
        if rows is None:
            return None
        if partitions is not None:
            rows = rows.where(F.col(self.partition_by).isin(list(partitions)))
        replaced = self.replaced_groups(before)
        if replaced is None:
            return rows
        latest = replaced.groupBy(*self.group_by).agg(F.max(BATCH).alias("_latest"))
        return rows.join(latest, self.group_by, "left").where(
            F.col("_latest").isNull() | (F.col(BATCH) >= F.col("_latest"))).drop("_latest")
