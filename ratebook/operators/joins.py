"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task by explicit hint.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    ``df`` is counted, so pass a scan or a checkpointed result. A larger side is
    returned unhinted, so the join falls back to a shuffle join (or to adaptive
    execution's own measured broadcast decision).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


# Rows of each side that one cell of a busy key holds: a task pairs at most their product at once.
CELL_ROWS = 2000


def all_pairs(left: DataFrame, right: DataFrame, key: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Inner join on ``key`` for keys with many rows on both sides.

    The pairs of a busy key form a grid. Its rows are dealt into stripes of about ``cell_rows``
    on either side, and each crossing of two stripes is joined on its own, so many tasks share
    one key. Other keys have one cell. Both sides must come from deterministic narrow pipelines.
    """
    def stripes(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / cell_rows).cast("int").alias(name)).where(
            F.col(name) > 1)

    # A key is listed for at least cell_rows rows, so the list is short.
    grid = F.broadcast(stripes(left, "_rows").join(stripes(right, "_columns"), key, "full"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        count, others = (F.coalesce(name, F.lit(1)) for name in (own, other))
        return df.withColumn("_n", F.monotonically_increasing_id()).join(grid, key, "left").select(
            *df.columns, (F.col("_n") % count).cast("int").alias(f"{own}_at"),
            F.explode(F.sequence(F.lit(0), others - 1)).alias(f"{other}_at"))

    return dealt(left, "_rows", "_columns").join(
        dealt(right, "_columns", "_rows"), [key, "_rows_at", "_columns_at"]).drop(
        "_rows_at", "_columns_at")
