"""Sizes of many candidate equi-joins without building any of them.

An inner equi-join's row count is the sum over keys of (left rows with the key)
x (right rows with the key). Every column, or pair of columns, that serves as a
key is read by tasks of its own, keys with a NULL part are dropped (NULL never
matches), and rows are counted per key. Keys are dealt to as many tasks as their
number needs, so a task's memory stays the same on larger tables. The few keys
with very many rows are counted apart, with map-side partial aggregation, so each
collapses to one row per partition before the shuffle. One row per key then holds
the counts of all sides; no many-to-many pair is ever produced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Candidate:
    """``left.left_cols == right.right_cols`` position by position."""

    number: int
    left: str
    left_cols: tuple[str, ...]
    right: str
    right_cols: tuple[str, ...]

    def canonical(self) -> "Candidate":
        pairs = sorted(zip(self.left_cols, self.right_cols))
        return Candidate(self.number, self.left, tuple(p[0] for p in pairs),
                         self.right, tuple(p[1] for p in pairs))

    @property
    def label(self) -> str:
        lhs = ", ".join(f"{self.left}.{c}" for c in self.left_cols)
        rhs = ", ".join(f"{self.right}.{c}" for c in self.right_cols)
        if len(self.left_cols) > 1:
            return f"({lhs}) = ({rhs})"
        return f"{lhs} = {rhs}"


Side = tuple[str, tuple[str, ...]]  # a table and its key columns

# Rows whose keys one task counts. A value with more rows in one column is counted apart.
ROWS_PER_TASK = 1_000_000
# Most such values looked for in one column.
BUSY_VALUES = 1000


def _count_name(side: Side) -> str:
    return "_".join([side[0], *side[1]])


def _rows_and_busy_values(df: DataFrame, cols: list[str], rows_per_task: int) -> tuple[int, set[int]]:
    """Rows of a table, and values that about ``rows_per_task`` rows or more have in a column.

    The values are estimated. They decide only where a key is counted, not its count.
    """
    found = df.agg(F.count(F.lit(1)), *[
        F.call_function("approx_top_k", F.col(c).cast("long"), F.lit(BUSY_VALUES),
                        F.lit(10 * BUSY_VALUES)) for c in cols]).first()
    return found[0], {value.item for values in found[1:] for value in values or []
                      if value.item is not None and value["count"] >= rows_per_task}


def key_counts(tables: dict[str, DataFrame], sides: set[Side],
               rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Per key ``(k1, k2)`` its rows on every side, 0 where it has none.

    Keys of one column have a NULL ``k2``, so they never meet keys of two.
    """
    ordered = sorted(sides)
    keys, rows, busy = [], 0, set()
    for table in sorted({table for table, _ in ordered}):
        own = [cols for name, cols in ordered if name == table]
        n, values = _rows_and_busy_values(tables[table], sorted({c for cols in own for c in cols}),
                                          rows_per_task)
        rows, busy = rows + n * len(own), busy | values
    for number, (table, cols) in enumerate(ordered):
        k1, k2 = [F.col(c).cast("long") for c in cols] + [F.lit(None).cast("long")] * (2 - len(cols))
        keys.append(tables[table].dropna(subset=list(cols)).select(
            F.lit(number).alias("side"), k1.alias("k1"), k2.alias("k2")))
    keys = reduce(DataFrame.unionByName, keys)

    def counted(df: DataFrame) -> DataFrame:
        return df.groupBy("k1", "k2").agg(*[
            F.count_if(F.col("side") == number).alias(_count_name(side))
            for number, side in enumerate(ordered)])

    tasks = rows // rows_per_task + 1
    if not busy:
        return counted(keys.repartition(tasks, "k1", "k2"))
    # A pair of values has many rows only if each of them has.
    is_busy = F.col("k1").isin(busy) & (F.col("k2").isNull() | F.col("k2").isin(busy))
    return counted(keys.where(~is_busy).repartition(tasks, "k1", "k2")).unionByName(
        counted(keys.where(is_busy)))


def _left(c: Candidate) -> Side:
    return c.left, c.left_cols


def _right(c: Candidate) -> Side:
    return c.right, c.right_cols


def _sizes(spark: SparkSession, tables: dict[str, DataFrame], candidates: list[Candidate],
           counts: DataFrame, left: str = "", right: str = "") -> DataFrame:
    """Add up the products of counts, whose names have the prefixes ``left`` and ``right``."""
    def matches(c: Candidate) -> Column:
        one_column = F.col("k2").isNull()
        product = F.col(left + _count_name(_left(c))) * F.col(right + _count_name(_right(c)))
        return F.sum(F.when(one_column if len(c.left_cols) == 1 else ~one_column, product))

    cands = [c.canonical() for c in candidates]
    sizes = counts.agg(*[matches(c).alias(f"_{c.number}") for c in cands]).select(F.inline(F.array(*[
        F.struct(F.lit(c.number).alias("candidate"), F.col(f"_{c.number}").alias("matching_count"))
        for c in cands])))
    left_rows = reduce(DataFrame.unionByName, [
        tables[t].agg(F.count(F.lit(1)).alias("left_rows")).select(F.lit(t).alias("left"), "left_rows")
        for t in sorted({c.left for c in cands})])
    labels = spark.createDataFrame([(c.number, c.label, c.left) for c in candidates],
                                   "candidate int, relation string, left string")
    matched = F.coalesce(F.col("matching_count"), F.lit(0))
    return (labels.join(sizes, "candidate", "left").join(left_rows, "left", "left")
            .select("candidate", "relation", matched.cast("long").alias("matching_count"),
                    F.when(F.coalesce(F.col("left_rows"), F.lit(0)) > 0,
                           matched.cast("double") / F.col("left_rows") * F.lit(100.0))
                    .alias("percentage"))
            .orderBy("candidate"))


def join_sizes(spark: SparkSession, tables: dict[str, DataFrame],
               candidates: list[Candidate]) -> DataFrame:
    """One row per candidate: ``candidate``, ``relation``, ``matching_count``, ``percentage``.

    ``percentage`` is matching_count / left-table rows x 100 (NULL-keyed rows
    stay in the denominator), NULL when the left table is empty. Candidates
    without a match still appear with a zero count.
    """
    cands = [c.canonical() for c in candidates]
    counts = key_counts(tables, {side(c) for c in cands for side in (_left, _right)})
    return _sizes(spark, tables, candidates, counts)


def join_sizes_by_probe(spark: SparkSession, tables: dict[str, DataFrame],
                        candidates: list[Candidate]) -> DataFrame:
    """Same result as :func:`join_sizes`, by looking up the left keys among the right ones.

    Both are counted per key first, so a key is looked up once for all its rows and candidates.
    """
    cands = [c.canonical() for c in candidates]

    def counted(side: Callable[[Candidate], Side], prefix: str) -> DataFrame:
        counts = key_counts(tables, {side(c) for c in cands})
        return counts.select(*[F.col(c).alias(prefix + c) for c in counts.columns])

    left, right = counted(_left, "left_"), counted(_right, "right_")
    found = left.join(right, (left["left_k1"] == right["right_k1"])
                      & left["left_k2"].eqNullSafe(right["right_k2"]))
    return _sizes(spark, tables, candidates, found.withColumnRenamed("left_k2", "k2"),
                  "left_", "right_")
