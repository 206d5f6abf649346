"""Ordering helpers that stay safe when one group holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_ID = "_row_id"


def nulls_last_key(*cols: Column | str) -> Column:
    """A struct that sorts ascending by ``cols`` with NULLs last in every column."""
    parts = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        parts += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*parts)


def with_row_id(df: DataFrame) -> DataFrame:
    """Attach a unique row id.

    The id derives from the partition index and position, so ``df`` must come
    from a deterministic narrow pipeline (a scan, filters, projections): a
    recomputed task then reproduces the same ids.
    """
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def mark_first(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
               flag: str = "is_first") -> DataFrame:
    """Flag exactly one row per group: the first by ``order_cols`` (NULLs last).

    Equivalent to ``row_number() over (partition by group order by ...) = 1``
    with identical rows each taking their own number, but computed as a grouped
    ``min`` with partial aggregation plus a join on a unique row id, so a group
    holding a third of all rows never lands in a single task.

    The partial ``min`` sorts the rows of its task. They are dealt out by row id
    first, so a task sorts one shuffle partition, however many rows an input
    split holds. The join needs the rows dealt the same way and reads them again.
    """
    rows = (df if ROW_ID in df.columns else with_row_id(df)).repartition(ROW_ID)
    key = nulls_last_key(*order_cols, F.col(ROW_ID))
    firsts = (rows.groupBy(*group_cols)
              .agg(F.min(key).alias("_k"))
              .select(F.col(f"_k.v{len(order_cols)}").alias(ROW_ID), F.lit(True).alias(flag)))
    marked = rows.join(firsts, ROW_ID, "left")
    return marked.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
