"""Constraint checks of the billing exports against the typed tables they load into."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.dates import day_first_violation
from ratebook.operators.constraints import length_violations, null_counts, repeated_keys
from ratebook.sources.schemas import (DOMAIN_DATE_COLUMNS, DOMAIN_LIMITS, HOSTING_DATE_COLUMNS,
                                      HOSTING_LIMITS, INVOICE_DATE_COLUMNS, INVOICE_LIMITS)


def domain_key_violations(stg_domain: DataFrame) -> DataFrame:
    """Domain ids that are NULL or on several rows: row_count, distinct whole rows
    (1 = exact copies only) and distinct non-null statuses."""
    return repeated_keys(stg_domain, ["id"], null_key=["id"],
                         extra={"distinct_statuses": F.count_distinct("status")})


def hosting_key_violations(stg_hosting: DataFrame) -> DataFrame:
    """Hosting keys (id, userid) with a NULL id or on several rows."""
    return repeated_keys(stg_hosting, ["id", "userid"], null_key=["id"])


def billing_length_violations(stg_domain: DataFrame, stg_hosting: DataFrame,
                              stg_invoice: DataFrame) -> DataFrame:
    """Text values over the typed tables' limits, one row per (row, column)."""
    def per_table(name: str, df: DataFrame, id_col: str, limits: dict) -> DataFrame:
        carry = [F.lit(name).alias("table_name"), F.col(id_col).alias("row_id"), F.col("userid")]
        return length_violations(df, limits, carry).select(
            "table_name", "column_name", "row_id", "userid", F.col("length").cast("int"))

    return reduce(DataFrame.unionByName, [
        per_table("stg_domain", stg_domain, "id", DOMAIN_LIMITS),
        per_table("stg_hosting", stg_hosting, "id", HOSTING_LIMITS),
        per_table("stg_invoice", stg_invoice, "invoiceid", INVOICE_LIMITS)])


def billing_date_violations(stg_domain: DataFrame, stg_hosting: DataFrame,
                            stg_invoice: DataFrame) -> DataFrame:
    """Distinct date texts that are not real day-first dates, with their row counts."""
    def per_table(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("column_name"),
                            F.when(day_first_violation(F.col(c)), F.col(c)).alias("value"))
                   for c in cols]
        return df.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))

    bad = reduce(DataFrame.unionByName, [
        per_table("stg_domain", stg_domain, DOMAIN_DATE_COLUMNS),
        per_table("stg_hosting", stg_hosting, HOSTING_DATE_COLUMNS),
        per_table("stg_invoice", stg_invoice, INVOICE_DATE_COLUMNS)])
    return (bad.where(F.col("value").isNotNull())
            .groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def billing_null_violations(stg_domain: DataFrame, stg_hosting: DataFrame,
                            stg_invoice: DataFrame) -> DataFrame:
    """NULL counts of the required columns (five rows, zeros included)."""
    def per_table(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
        return null_counts(df, cols).select(F.lit(name).alias("table_name"), "column_name",
                                            "null_count")

    return reduce(DataFrame.unionByName, [
        per_table("stg_domain", stg_domain, ["id", "userid"]),
        per_table("stg_hosting", stg_hosting, ["id", "userid"]),
        per_table("stg_invoice", stg_invoice, ["userid"])])
