"""Staging load of the billing exports into typed, checked tables, and the
whole billing batch (load, relationship scores, revenue report).

Every row of an export is checked: required columns, keys, text lengths and
day-first dates. Rows that pass are written to the typed tables (exact copies
of a domain or hosting row count once; invoice items are a bag and keep their
repeats), the rest go to a quarantine table with the table, column and reason
of each failure. Purchase labels are assigned over exactly the written items.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.dates import parse_day_first
from ratebook.functions.text import over_length
from ratebook.plans import billing
from ratebook.plans.billing_profile import relationship_scores
from ratebook.sources.schemas import (DOMAIN_DATE_COLUMNS, DOMAIN_LIMITS, HOSTING_DATE_COLUMNS,
                                      HOSTING_LIMITS, INVOICE_DATE_COLUMNS, INVOICE_LIMITS)
from ratebook.sources.store import TableStore


@dataclass
class StagedBilling:
    """Typed tables ready to write, and the quarantined rows."""

    domain: DataFrame
    hosting: DataFrame
    invoice: DataFrame
    quarantine: DataFrame


def _problems(checks: list[tuple[str, str, Column]]) -> Column:
    """Array of (column_name, reason) structs for the checks that fail on a row."""
    found = [F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(reason).alias("reason")))
             for col, reason, cond in checks]
    return F.filter(F.array(*found), lambda p: p.isNotNull())


def _parsed(c: str) -> str:
    return f"_parsed_{c}"


def _with_parsed_dates(df: DataFrame, dates: list[str]) -> DataFrame:
    """Parse each date column once; checks and typed output both reuse the result."""
    return df.select("*", *[parse_day_first(F.col(c)).alias(_parsed(c)) for c in dates])


def _row_checks(dates: list[str], limits: dict[str, int], required: list[str]) -> list:
    checks = [(c, "not_null", F.col(c).isNull()) for c in required]
    checks += [(c, "bad_date", F.col(c).isNotNull() & F.col(_parsed(c)).isNull()) for c in dates]
    checks += [(c, "too_long", over_length(F.col(c), n)) for c, n in limits.items()]
    return checks


def _keyed_checks(df: DataFrame, key: list[str]) -> DataFrame:
    """Collapse exact copies, then flag keys still carried by several distinct rows."""
    distinct_rows = df.distinct()
    carried = (distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_carriers"))
               .where(F.col("_carriers") > 1).select(*key, F.lit(True).alias("_repeated")))
    return distinct_rows.join(carried, key, "left")


def _split(name: str, df: DataFrame, checks: list, dates: list[str]) -> tuple[DataFrame, DataFrame]:
    failed = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, _, cond in checks])
    raw_cols = [c for c in df.columns if not c.startswith("_")]
    good = df.where(~failed).select(
        *[F.col(_parsed(c)).alias(c) if c in dates else F.col(c) for c in raw_cols])
    # The per-problem array is only built for the (few) failing rows.
    bad = (df.where(failed)
           .select(F.lit(name).alias("table_name"),
                   F.to_json(F.struct(*raw_cols)).alias("row"),
                   F.explode(_problems(checks)).alias("_p"))
           .select("table_name", "_p.column_name", "_p.reason", "row"))
    return good, bad


def stage_billing(stg_domain: DataFrame, stg_hosting: DataFrame,
                  stg_invoice: DataFrame) -> StagedBilling:
    """Check the three exports and build the typed tables and the quarantine."""
    domain = _with_parsed_dates(_keyed_checks(stg_domain, ["id"]), DOMAIN_DATE_COLUMNS)
    domain_checks = _row_checks(DOMAIN_DATE_COLUMNS, DOMAIN_LIMITS, ["id", "userid"]) + [
        ("id", "duplicate_key", F.coalesce(F.col("_repeated"), F.lit(False)))]
    domain_ok, domain_bad = _split("domain", domain, domain_checks, DOMAIN_DATE_COLUMNS)

    hosting = _with_parsed_dates(_keyed_checks(stg_hosting, ["id", "userid"]),
                                 HOSTING_DATE_COLUMNS)
    hosting_checks = _row_checks(HOSTING_DATE_COLUMNS, HOSTING_LIMITS, ["id", "userid"]) + [
        ("id", "duplicate_key", F.coalesce(F.col("_repeated"), F.lit(False)))]
    hosting_ok, hosting_bad = _split("hosting", hosting, hosting_checks, HOSTING_DATE_COLUMNS)

    invoice_checks = _row_checks(INVOICE_DATE_COLUMNS, INVOICE_LIMITS, ["userid"])
    invoice = _with_parsed_dates(stg_invoice, INVOICE_DATE_COLUMNS)
    invoice_ok, invoice_bad = _split("invoice", invoice, invoice_checks, INVOICE_DATE_COLUMNS)
    labelled = billing.label_purchases(invoice_ok)

    quarantine = reduce(DataFrame.unionByName, [domain_bad, hosting_bad, invoice_bad])
    return StagedBilling(domain_ok, hosting_ok, labelled, quarantine)


def run_stage_load(store: TableStore, stg_domain: DataFrame, stg_hosting: DataFrame,
                   stg_invoice: DataFrame) -> dict[str, str]:
    """Write the typed tables and the quarantine as new committed versions.

    Each output becomes visible only once completely written; a rerun
    publishes newer versions that replace the earlier ones.
    """
    staged = stage_billing(stg_domain, stg_hosting, stg_invoice)
    return {
        "domain": store.publish(staged.domain, "domain"),
        "hosting": store.publish(staged.hosting, "hosting"),
        "invoice": store.publish(staged.invoice, "invoice"),
        "billing_quarantine": store.publish(staged.quarantine, "billing_quarantine"),
    }


def revenue_report(invoice: DataFrame, domain: DataFrame,
                   due_date: dt.date = dt.date(2019, 10, 1), status: str = "Active",
                   n: int = 10) -> DataFrame:
    """Active-domain revenue report over typed tables (see ``billing.active_revenue``)."""
    items = invoice.where(F.col("duedate") == F.lit(due_date))
    return billing.revenue_per_type(items, domain, status) \
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_type").asc_nulls_first()) \
        .limit(n)


def batch_report(spark: SparkSession, stg_domain: DataFrame, stg_hosting: DataFrame,
                 stg_invoice: DataFrame) -> tuple[StagedBilling, DataFrame, DataFrame]:
    """Staged tables, relationship scores and revenue report of one batch, unwritten."""
    staged = stage_billing(stg_domain, stg_hosting, stg_invoice)
    scores = relationship_scores(spark, staged.invoice, staged.hosting, staged.domain)
    return staged, scores, revenue_report(staged.invoice, staged.domain)


def run_batch(spark: SparkSession, store: TableStore, stg_domain: DataFrame,
              stg_hosting: DataFrame, stg_invoice: DataFrame) -> DataFrame:
    """Run the whole billing batch and return the published revenue report.

    The scores and report are computed from the tables just written, so they
    describe exactly what was published. A rerun after a stop republishes
    everything from the same inputs and gives the same outputs.
    """
    run_stage_load(store, stg_domain, stg_hosting, stg_invoice)
    domain, hosting, invoice = store.read("domain"), store.read("hosting"), store.read("invoice")
    store.publish(relationship_scores(spark, invoice, hosting, domain), "relationship_scores")
    store.publish(revenue_report(invoice, domain), "revenue_report")
    return store.read("revenue_report")
