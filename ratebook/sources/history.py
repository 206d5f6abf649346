"""The history of a table that arrives as one full export after another.

Each export adds a part that holds only what changed since the one before: new and changed rows,
and the keys of rows that are gone. Stored parts are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.sources.parts import BATCH, PartedTable
from ratebook.sources.store import TableStore


class ExportHistory:
    """What each row of an export looked like, from which export to which."""

    def __init__(self, store: TableStore, name: str, key: str):
        self.changes, self.key = PartedTable(store, name), key

    def load(self, export: DataFrame, exported_on: dt.date) -> None:
        """Add an export, whose keys are unique and not null, to the history.

        One that is loaded already changes nothing, and one that stopped half-way is loaded anew.
        Raises ``ValueError`` for an export older than the latest one loaded.
        """
        batch, loaded = exported_on.toordinal(), self.changes.batches()
        if batch in loaded:
            return
        if loaded and batch < max(loaded):
            raise ValueError(f"an export later than {exported_on} is loaded already")
        columns = export.columns
        rows = export.select(self.key, F.struct(*columns).alias("row"))
        if loaded:
            latest = self.changes.read().groupBy(self.key).agg(
                F.max_by("row", BATCH).alias("stored"))
            rows = rows.join(latest, self.key, "full").where(
                ~F.col("row").eqNullSafe(F.col("stored"))).drop("stored")
        self.changes.write(batch, rows.withColumn("valid_from", F.lit(exported_on)))

    def read(self) -> DataFrame | None:
        """Every version of every row, with ``valid_from`` and ``valid_to``, the dates of its first
        export and of the first one without it (NULL while it is current)."""
        changes = self.changes.read()
        if changes is None:
            return None
        versions = Window.partitionBy(self.key).orderBy("valid_from")
        return changes.withColumn("valid_to", F.lead("valid_from").over(versions)).where(
            "row is not null").select("row.*", "valid_from", "valid_to")
