"""Checks, validated load and final build of the currency dimension and rate feed."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.decimals import exact_product
from ratebook.functions.text import over_length
from ratebook.operators.constraints import reference_flags, repeated_keys
from ratebook.operators.joins import broadcast_if_small
from ratebook.plans.fx import DS, SD, mirror_row, update_averages
from ratebook.sources.schemas import (CURRENCY_LIMITS, PAIR, RATE_KEY, RATE_SOURCE_LIMIT,
                                      RATE_TABLE_COLUMNS)
from ratebook.session import checkpoint_root
from ratebook.sources.store import TableStore


def rates_key_violations(rates: DataFrame) -> DataFrame:
    """Rate keys (date, directed pair) on more than one row, with the number of
    distinct whole rows and distinct non-null direct rates among them."""
    return repeated_keys(rates.select(*RATE_TABLE_COLUMNS), RATE_KEY,
                         extra={"distinct_rates": F.count_distinct(SD)})


def _currency_keys(currencies: DataFrame) -> DataFrame:
    return broadcast_if_small(currencies.select("currency_key").where(
        F.col("currency_key").isNotNull()).distinct())


def rates_currency_fk_violations(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Rate rows whose source or destination key is missing from the dimension."""
    flagged = reference_flags(rates.select("conversion_date", *PAIR, SD),
                              {"src": "source_currency_key", "dst": "destination_currency_key"},
                              _currency_keys(currencies), "currency_key")
    side = (F.when(F.col("src_missing") & F.col("dst_missing"), F.lit("both"))
            .when(F.col("src_missing"), F.lit("source"))
            .when(F.col("dst_missing"), F.lit("destination")))
    return flagged.select("conversion_date", *PAIR, SD, side.alias("missing_side")) \
        .where(F.col("missing_side").isNotNull())


def rates_reverse_conflicts(rates: DataFrame) -> DataFrame:
    """Dates on which a pair is stored both ways, or from a currency to itself.

    Rows are folded onto the unordered pair (a <= b) and counted in one
    aggregation.
    """
    s, d = F.col("source_currency_key"), F.col("destination_currency_key")
    folded = rates.select("conversion_date", F.least(s, d).alias("a"), F.greatest(s, d).alias("b"),
                          (s < d).alias("_fwd"), (s > d).alias("_bwd"))
    groups = folded.groupBy("conversion_date", "a", "b").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or("_fwd").alias("_fwd"),
        F.bool_or("_bwd").alias("_bwd"))
    kind = (F.when(F.col("a") == F.col("b"), F.lit("same_currency"))
            .when(F.col("_fwd") & F.col("_bwd"), F.lit("both_directions")))
    return groups.select("conversion_date", "a", "b", kind.alias("kind"), "rows") \
        .where(F.col("kind").isNotNull())


def currency_violations(currencies: DataFrame) -> DataFrame:
    """Key, code and reason of each currency row and failed check."""
    return currency_problems(currencies).select("currency_key", "currency_code", "reason")


def currency_problems(currencies: DataFrame) -> DataFrame:
    """One row per currency row and failed check (key, code and length rules).

    The dimension is small and does not grow, so the repeat counts use windows.
    """
    counted = (currencies
               .withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy("currency_key")))
               .withColumn("_code_rows", F.count(F.lit(1)).over(Window.partitionBy("currency_code"))))
    key_rows, code_rows = F.col("_key_rows"), F.col("_code_rows")
    checks = [
        ("null_key", F.col("currency_key").isNull()),
        ("repeated_key", F.col("currency_key").isNotNull() & (key_rows > 1)),
        ("null_code", F.col("currency_code").isNull()),
        ("code_too_long", over_length(F.col("currency_code"), CURRENCY_LIMITS["currency_code"])),
        ("repeated_code", F.col("currency_code").isNotNull() & (code_rows > 1)),
        ("name_too_long", over_length(F.col("currency_name"), CURRENCY_LIMITS["currency_name"])),
        ("symbol_too_long", over_length(F.col("currency_symbol"),
                                        CURRENCY_LIMITS["currency_symbol"])),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks]), lambda x: x.isNotNull())
    return counted.select(*currencies.columns, F.explode(reasons).alias("reason"))


def rates_inverse_mismatch(rates: DataFrame, tolerance: str = "0.000001") -> DataFrame:
    """Rows whose stored inverse is not the reciprocal of the direct rate:
    |direct x inverse - 1| above ``tolerance`` (at most 18 places), with the product.

    The exact product is compared; the one shown is rounded half up to 18 places."""
    one, allowed = Decimal(10) ** 18, Decimal(tolerance).scaleb(18)
    units, rest = exact_product(F.abs(SD), F.abs(DS))
    negative = F.signum(SD) * F.signum(DS) < 0
    measured = rates.where(F.col(SD).isNotNull() & F.col(DS).isNotNull()).select(
        "conversion_date", *PAIR, SD, DS, units.alias("_units"), rest.alias("_rest"),
        negative.alias("_negative"))
    above = (F.col("_units") > F.lit(one + allowed)) | (
        (F.col("_units") == F.lit(one + allowed)) & (F.col("_rest") > 0))
    rounded = F.col("_units") + F.when(F.col("_rest") * 2 >= F.lit(one), 1).otherwise(0)
    fraction = (rounded % F.lit(one)).cast("decimal(18,0)")
    whole = ((rounded - fraction) / F.lit(one)).cast("decimal(19,0)")
    shown = whole + (fraction * F.lit(Decimal("1E-18"))).cast("decimal(18,18)")
    return (measured.where(F.col("_negative") | above | (F.col("_units") < F.lit(one - allowed)))
            .select("conversion_date", *PAIR, SD, DS,
                    F.when(F.col("_negative"), -shown).otherwise(shown)
                    .cast("decimal(38,18)").alias("product")))


@dataclass
class RatesLoad:
    """Outcome of the validated rate load."""

    checked: DataFrame      # every distinct feed row with its reason (NULL when accepted)
    accepted: DataFrame     # the rate table
    rejected: DataFrame     # quarantine: rejected rows with their reason
    currency_problems: DataFrame


def load_rates(currencies: DataFrame, rates: DataFrame) -> RatesLoad:
    """Validate the feed against its key, reference and length rules.

    Exact repeated rows count once. The first failing reason, in order:
    'not_null' (date or a key missing), 'duplicate_key' (different rows share a
    key; all of them fail), 'unknown_currency', 'too_long' (source label over
    255 characters, trailing blanks ignored).
    """
    distinct_rows = rates.select(*RATE_TABLE_COLUMNS).distinct()
    shared = (distinct_rows.groupBy(*RATE_KEY).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select(*RATE_KEY, F.lit(True).alias("_shared")))
    flagged = reference_flags(distinct_rows.join(shared, RATE_KEY, "left"),
                              {"src": "source_currency_key", "dst": "destination_currency_key"},
                              _currency_keys(currencies), "currency_key")
    missing = F.col("conversion_date").isNull() | F.col("source_currency_key").isNull() \
        | F.col("destination_currency_key").isNull()
    reason = (F.when(missing, F.lit("not_null"))
              .when(F.col("_shared").isNotNull(), F.lit("duplicate_key"))
              .when(F.col("src_missing") | F.col("dst_missing"), F.lit("unknown_currency"))
              .when(over_length(F.col("exchgrates_source"), RATE_SOURCE_LIMIT), F.lit("too_long")))
    checked = flagged.select(*RATE_TABLE_COLUMNS, reason.alias("reason"))
    return RatesLoad(checked,
                     checked.where(F.col("reason").isNull()).select(*RATE_TABLE_COLUMNS),
                     checked.where(F.col("reason").isNotNull()),
                     currency_violations(currencies))


def load_quarantine(currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Everything the load rejects: feed rows with their reason, and each problem of the currency
    dimension. The columns of the other table are NULL."""
    feed = load_rates(currencies, rates).rejected.withColumn(
        "table_name", F.lit("currency_conversion_f"))
    dimension = currency_problems(currencies).withColumn("table_name", F.lit("currency_d"))
    return feed.unionByName(dimension, allowMissingColumns=True).select(
        "table_name", "reason", *RATE_TABLE_COLUMNS, *currencies.columns)


def run_load_quarantine(store: TableStore, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Publish what the load rejects beside the rate table, in place of the earlier quarantine."""
    store.publish(load_quarantine(currencies, rates), "load_quarantine")
    return store.read("load_quarantine")


def run_rates_load(store: TableStore, currencies: DataFrame, rates: DataFrame) -> dict[str, str]:
    """Write the rate table and the quarantine tables as new committed versions."""
    loaded = load_rates(currencies, rates)
    return {
        "currency_conversion_f": store.publish(loaded.accepted, "currency_conversion_f"),
        "rate_quarantine": store.publish(loaded.rejected, "rate_quarantine"),
        "currency_quarantine": store.publish(loaded.currency_problems, "currency_quarantine"),
    }


def build_rates(currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """The final rate table: accepted feed rows, their mirrors and all four means.

    Same-currency rows get no mirror, and a mirror whose key is already an
    accepted row is dropped in favour of that row, so the key stays unique.
    The accepted rows feed five branches of the plan, so they are validated
    once and checkpointed to the shared checkpoint folder.
    """
    checkpoint_root(rates.sparkSession)
    accepted = load_rates(currencies, rates).accepted.checkpoint(eager=True)
    mirrors = (accepted.where(F.col("source_currency_key") != F.col("destination_currency_key"))
               .select(*mirror_row(accepted))
               .join(accepted.select(*RATE_KEY), RATE_KEY, "left_anti"))
    return update_averages(accepted.unionByName(mirrors))


def run_rates_build(store: TableStore, currencies: DataFrame, rates: DataFrame) -> str:
    """Validate, mirror, average and publish the final rate table; returns its path.

    The quarantine is published alongside. The table becomes current only once
    fully written, and a rerun from the same inputs publishes the same rows.
    """
    loaded = load_rates(currencies, rates)
    store.publish(loaded.rejected, "rate_quarantine")
    store.publish(loaded.currency_problems, "currency_quarantine")
    return store.publish(build_rates(currencies, rates), "rates_final")
