"""Table constraints as jobs that return the violating rows.

Parquet tables accept any row, so NOT NULL, primary-key, foreign-key and
length rules become checks that a load runs before it publishes a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.text import over_length, stored_length


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, null_count) for each column, from one aggregation pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
        for c in cols])))


def repeated_keys(df: DataFrame, key: list[str], null_key: list[str] | None = None,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Keys carried by more than one row: ``key``, ``row_count``, ``distinct_rows``.

    ``distinct_rows`` counts different whole rows (NULL equal to NULL), so 1
    means the key repeats only through exact copies. Copies are collapsed with
    a partial aggregation first, so a key with millions of copies stays cheap.
    A key with a NULL in any ``null_key`` column is reported whatever its count.
    ``extra`` adds aggregates over the distinct rows of each key.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(*key).agg(
        F.sum("_copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        *[agg.cast("long").alias(name) for name, agg in (extra or {}).items()])
    keep = F.col("row_count") > 1
    if null_key:
        keep = keep | any_null(null_key)
    return per_key.where(keep)


def reference_flags(df: DataFrame, fk_cols: dict[str, str], dim: DataFrame,
                    dim_key: str) -> DataFrame:
    """Add a boolean ``<name>_missing`` per foreign key: non-null and absent from ``dim``.

    ``fk_cols`` maps a flag name to the referencing column. The dimension keys
    are reduced to distinct values; the join runs on the referencing column.
    """
    keys = dim.select(F.col(dim_key).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    out = df
    for name, col in fk_cols.items():
        found = keys.select(F.col("_dim_key").alias(col), F.lit(True).alias(f"_{name}_found"))
        out = (out.join(found, col, "left")
               .withColumn(f"{name}_missing",
                           F.col(col).isNotNull() & F.col(f"_{name}_found").isNull())
               .drop(f"_{name}_found"))
    return out


def length_violations(df: DataFrame, limits: dict[str, int], carry: list[Column]) -> DataFrame:
    """One row per (row, column over its limit): ``column_name``, ``length`` and ``carry``."""
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.when(over_length(F.col(c), n), stored_length(F.col(c))).alias("length"))
               for c, n in limits.items()]
    return (df.select(*carry, F.inline(F.array(*entries)))
            .where(F.col("length").isNotNull()))
