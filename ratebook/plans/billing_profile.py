"""Profiling of the billing exports: which columns can be keys, and which
candidate relationships between the tables hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators.join_size import Candidate, join_sizes, join_sizes_by_probe


def _column_values(name: str, df: DataFrame) -> list[DataFrame]:
    # One entry per (row, column); values compared exactly as stored text. Each column is read
    # by tasks of its own, which hold the distinct values of that column only.
    return [df.select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                      F.col(c).cast("string").alias("value")) for c in df.columns]


def key_profile(tables: dict[str, DataFrame], approximate: bool = False,
                rsd: float = 0.01) -> DataFrame:
    """Per column of every table: row, non-null and distinct non-null counts.

    The columns are put below each other as (column, value) and counted in one
    aggregation. With ``approximate`` the distinct count is a HyperLogLog++
    estimate (relative standard deviation ``rsd``), which avoids shuffling
    every distinct value.
    """
    values = reduce(DataFrame.unionByName, [
        column for name, df in tables.items() for column in _column_values(name, df)])
    distinct = (F.approx_count_distinct("value", rsd) if approximate
                else F.count_distinct("value"))
    return values.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("value").alias("non_null_count"),
        distinct.cast("long").alias("distinct_count"))


# The candidate relationships between invoice items (i), hosting plans (h) and
# domains (d), in the order they are reported: left columns = right columns.
CANDIDATES = [
    Candidate(1, "i", ("relid",), "h", ("id",)),
    Candidate(2, "i", ("relid",), "h", ("userid",)),
    Candidate(3, "i", ("relid",), "h", ("packageid",)),
    Candidate(4, "i", ("invoiceid",), "h", ("id",)),
    Candidate(5, "i", ("invoiceid",), "h", ("userid",)),
    Candidate(6, "i", ("invoiceid",), "h", ("packageid",)),
    Candidate(7, "i", ("userid",), "h", ("id",)),
    Candidate(8, "i", ("userid",), "h", ("userid",)),
    Candidate(9, "i", ("userid",), "h", ("packageid",)),
    Candidate(10, "i", ("relid",), "d", ("id",)),
    Candidate(11, "i", ("relid",), "d", ("userid",)),
    Candidate(12, "i", ("invoiceid",), "d", ("id",)),
    Candidate(13, "i", ("invoiceid",), "d", ("userid",)),
    Candidate(14, "i", ("userid",), "d", ("id",)),
    Candidate(15, "i", ("userid",), "d", ("userid",)),
    Candidate(16, "i", ("relid", "userid"), "h", ("id", "userid")),
    Candidate(17, "i", ("invoiceid", "userid"), "h", ("id", "userid")),
    Candidate(18, "i", ("userid", "relid"), "d", ("userid", "id")),
    Candidate(19, "i", ("userid", "relid"), "d", ("id", "userid")),
    Candidate(20, "i", ("invoiceid", "relid"), "d", ("id", "userid")),
    Candidate(21, "i", ("invoiceid", "userid"), "d", ("userid", "id")),
    Candidate(22, "i", ("userid", "invoiceid"), "d", ("userid", "id")),
    Candidate(23, "h", ("id",), "d", ("id",)),
    Candidate(24, "h", ("id",), "d", ("userid",)),
    Candidate(25, "h", ("userid",), "d", ("id",)),
    Candidate(26, "h", ("userid",), "d", ("userid",)),
    Candidate(27, "h", ("packageid",), "d", ("id",)),
    Candidate(28, "h", ("packageid",), "d", ("userid",)),
]


def relationship_scores(spark: SparkSession, invoice: DataFrame, hosting: DataFrame,
                        domain: DataFrame) -> DataFrame:
    """Joined-row count and percentage of the left table for each candidate.

    The count is the number of rows an inner equi-join would return (repeats
    multiply, NULL never matches); it can exceed 100% of the left table.
    Computed from per-key row counts, so no candidate join is materialised.
    """
    tables = {"i": invoice.select("invoiceid", "userid", "relid"),
              "h": hosting.select("id", "userid", "packageid"),
              "d": domain.select("id", "userid")}
    return join_sizes(spark, tables, CANDIDATES)


def relationship_scores_by_probe(spark: SparkSession, invoice: DataFrame, hosting: DataFrame,
                                 domain: DataFrame) -> DataFrame:
    """Relationship scores by looking up each table's distinct keys in those of the others.

    The counts are exact, well within the error an estimate of these scores is allowed.
    """
    tables = {"i": invoice.select("invoiceid", "userid", "relid"),
              "h": hosting.select("id", "userid", "packageid"),
              "d": domain.select("id", "userid")}
    return join_sizes_by_probe(spark, tables, CANDIDATES)


ID_COLUMNS = {"stg_domain": ["id", "userid"], "stg_hosting": ["id", "userid", "packageid"],
              "stg_invoice": ["invoiceid", "userid", "relid"]}


def foreign_keys(tables: dict[str, DataFrame], id_columns: dict[str, list[str]],
                 typed: str) -> DataFrame:
    """How well each id column could refer to each id column of the other tables.

    Every table has a column ``userid``. A row counts in ``matched`` if its value occurs in the
    parent column, and in ``matched_same_user`` if it does in a row of the same user. The table
    named ``typed`` is also counted per value of its column ``type``. Values are gathered once for
    all candidates: each is marked with the set of columns that hold it, one bit a column.
    """
    columns = [(table, name) for table, names in id_columns.items() for name in names]
    bit = {column: 1 << i for i, column in enumerate(columns)}

    def values_of(table: str) -> DataFrame:
        kind = F.col("type") if table == typed else F.lit(None).cast("string")
        values = [F.struct(F.lit(bit[table, name]).alias("held_in"), F.col(name).alias("value"))
                  for name in id_columns[table]]
        return tables[table].select("userid", kind.alias("item_type"), F.inline(F.array(*values)))

    held = reduce(DataFrame.unionByName, map(values_of, tables)).where("value is not null").groupBy(
        "value", "userid", "held_in", "item_type").agg(F.count("*").alias("n"))
    by_user = held.where("userid is not null").groupBy("value", "userid").agg(
        F.bit_or("held_in").alias("user_bits"))
    by_value = held.groupBy("value").agg(F.bit_or("held_in").alias("value_bits"))
    marked = held.join(by_user, ["value", "userid"], "left").join(by_value, "value").groupBy(
        "held_in", "item_type", "value_bits", F.coalesce("user_bits", F.lit(0)).alias("user_bits")
    ).agg(F.sum("n").alias("n"))

    session = tables[typed].sparkSession
    candidates = session.createDataFrame(
        [(*child, *parent, bit[child], bit[parent]) for child in columns for parent in columns
         if child[0] != parent[0]],
        "child_table string, child_column string, parent_table string, parent_column string, "
        "held_in int, parent_bit int")
    kinds = tables[typed].select("type").distinct().select(
        F.lit(typed).alias("child_table"), F.lit("type").alias("scope"), F.col("type").alias("item_type"))
    rows = candidates.withColumns({
        "scope": F.lit("all"), "item_type": F.lit(None).cast("string")}).unionByName(
        candidates.join(kinds, "child_table"))

    def total(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias(name)

    same_scope = (rows["scope"] == "all") | rows["item_type"].eqNullSafe(marked["item_type"])
    found = rows.join(marked, (rows["held_in"] == marked["held_in"]) & same_scope, "left")
    parent = F.col("parent_bit")
    return found.groupBy("child_table", "child_column", "parent_table", "parent_column", "scope",
                         rows["item_type"]).agg(
        total("with_value", F.lit(True)),
        total("matched", F.col("value_bits").bitwiseAND(parent) != 0),
        total("matched_same_user", F.col("user_bits").bitwiseAND(parent) != 0))
