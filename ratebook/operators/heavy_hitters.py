"""Approximate frequent values (Misra-Gries summaries, merged across partitions).

Each partition keeps at most ``k`` counters: batch counts are added and, when
more than ``k`` values are held, the (k+1)-th largest counter is subtracted from
all and non-positive ones dropped. Every estimate is a lower bound, short of the
exact count by at most (partition rows) / (k + 1). Summing the per-partition
summaries with a distributed aggregation keeps the total shortfall within
N / (k + 1), while only ``k`` rows per partition are shuffled instead of every
distinct value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, col: str, k: int = 1000) -> DataFrame:
    """``(col, estimate)`` for values that may be frequent; estimate <= exact count.

    ``col`` must be a non-null integral column; NULLs are skipped. The
    shortfall of any estimate is at most (rows of ``df``) / (k + 1).
    """
    # Everything the tasks run is defined here, so it ships with the closure and
    # executors do not need this package installed.
    def prune(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        reduced = counts - cut
        return reduced[reduced > 0]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            batch_counts = batch[col].dropna().astype("int64").value_counts()
            counters = counters.add(batch_counts, fill_value=0).astype("int64")
            counters = prune(counters)
        yield pd.DataFrame({col: counters.index.astype("int64"),
                            "estimate": counters.values.astype("int64")})

    summaries = df.select(col).mapInPandas(summarize, f"{col} long, estimate long")
    return summaries.groupBy(col).agg(F.sum("estimate").alias("estimate"))
