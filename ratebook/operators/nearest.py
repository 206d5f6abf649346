"""Nearest-date ("as-of", both directions) lookup.

Ranking every quote of a pair for every request costs requests x quotes. Instead
the requests are first reduced to their distinct (key, date) values - bounded by
the calendar, so even the busiest pair cannot swamp a task - and unioned with
the quotes. Two running ``last(..., ignorenulls)`` windows over the same
partitioning (one shuffle, two sorts) find the closest quote at or before and
at or after each date; quotes sort ahead of probes on equal dates so an
exact-date quote is seen by the probe. Unbounded-following frames are avoided
because Spark re-evaluates them per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_dates(probes: DataFrame, quotes: DataFrame, by: list[str], date_col: str,
                  value_cols: list[str], prefer: str = "earlier") -> DataFrame:
    """For each distinct non-null ``(by, date_col)`` of ``probes``, the nearest quote.

    ``quotes`` holds ``by``, ``date_col`` and ``value_cols``, at most one row per
    ``(by, date_col)``. The result has one row per distinct probe key with
    ``match_date`` (NULL when the key has no quote at all) and the matched
    ``value_cols``. A tie in distance goes to the earlier quote unless
    ``prefer='later'``. There is no distance limit.
    """
    not_null = F.lit(True)
    for c in [*by, date_col]:
        not_null = not_null & F.col(c).isNotNull()
    probe_keys = (probes.select(*by, date_col).where(not_null).distinct()
                  .withColumn("_kind", F.lit(1))
                  .withColumn("_quote", F.lit(None).cast(
                      quotes.select(F.struct(F.col(date_col).alias("match_date"),
                                             *value_cols).alias("q")).schema["q"].dataType)))
    quote_rows = quotes.select(
        *by, date_col, F.lit(0).alias("_kind"),
        F.struct(F.col(date_col).alias("match_date"), *value_cols).alias("_quote"))
    events = quote_rows.unionByName(probe_keys)

    running = (Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*by).orderBy(F.col(date_col).asc(), F.col("_kind").asc()) \
        .rowsBetween(*running)
    after = Window.partitionBy(*by).orderBy(F.col(date_col).desc(), F.col("_kind").asc()) \
        .rowsBetween(*running)
    located = (events
               .withColumn("_before", F.last("_quote", ignorenulls=True).over(before))
               .withColumn("_after", F.last("_quote", ignorenulls=True).over(after))
               .where(F.col("_kind") == 1))

    gap_before = F.datediff(F.col(date_col), F.col("_before.match_date"))
    gap_after = F.datediff(F.col("_after.match_date"), F.col(date_col))
    take_before = gap_before <= gap_after if prefer == "earlier" else gap_before < gap_after
    chosen = (F.when(F.col("_after").isNull(), F.col("_before"))
              .when(F.col("_before").isNull(), F.col("_after"))
              .when(take_before, F.col("_before"))
              .otherwise(F.col("_after")))
    return located.select(*by, date_col, chosen.alias("_m")).select(
        *by, date_col, "_m.match_date", *[F.col(f"_m.{c}").alias(c) for c in value_cols])
