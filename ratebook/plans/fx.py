"""Exchange-rate jobs: mirrored pairs, inverse filling, external quotes,
nearest-date conversion, stored period means and their audits.

Every function maps DataFrames to a DataFrame and triggers no action, so jobs
compose with ``DataFrame.transform`` and Catalyst sees the whole plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.decimals import RATE_TYPE, exact_mean, mean_over, quotient, reciprocal
from ratebook.operators.constraints import any_null
from ratebook.operators.joins import broadcast_if_small
from ratebook.operators.nearest import nearest_dates
from ratebook.session import checkpoint_root
from ratebook.sources.schemas import PAIR, RATE_COLUMNS, RATE_KEY, RATE_TABLE_COLUMNS

SD = "source_destination_exchrate"
DS = "destination_source_exchrate"
PERIODS = ("month", "year")
DIRECTIONS = ("source_destination", "destination_source")
# Source label of quotes added from outside the daily feed.
EXTERNAL_QUOTE_SOURCE = "EXTERNAL_APP"


def _rate_of(direction: str) -> str:
    return f"{direction}_exchrate"


def _avg_col(direction: str, period: str) -> str:
    return f"{direction}_{period}_avg"


def mirror_row(rates: DataFrame) -> list[Column]:
    """Columns of the mirrored row: pair swapped, each rate its own reciprocal,
    means and source copied unchanged."""
    return [
        F.col("conversion_date"),
        F.col("destination_currency_key").alias("source_currency_key"),
        F.col("source_currency_key").alias("destination_currency_key"),
        reciprocal(F.col(SD)).alias(SD),
        reciprocal(F.col(DS)).alias(DS),
        *[F.col(c) for c in RATE_COLUMNS[2:]],
        F.col("exchgrates_source"),
    ]


def with_reverse_rates(rates: DataFrame) -> DataFrame:
    """Every row unchanged (``mirrored`` false) plus its mirror (``mirrored`` true).

    One scan emits both rows; nothing is deduplicated, so a mirror is added even
    where the reversed key exists. A zero rate fails the job.
    """
    original = F.struct(*[F.col(c) for c in RATE_TABLE_COLUMNS], F.lit(False).alias("mirrored"))
    mirror = F.struct(*mirror_row(rates), F.lit(True).alias("mirrored"))
    return rates.select(F.inline(F.array(original, mirror)))


def fill_inverse(rates: DataFrame) -> DataFrame:
    """Set a NULL inverse rate to 1 / direct rate (rounded half up to 18 places).

    A present inverse is kept even when it is not the reciprocal; idempotent.
    """
    filled = F.when(F.col(DS).isNull(), reciprocal(F.col(SD))).otherwise(F.col(DS))
    return rates.withColumn(DS, filled.cast(RATE_TYPE)).select(*RATE_TABLE_COLUMNS)


def latest_quotes(rates: DataFrame) -> DataFrame:
    """External-style quotes derived from the feed: (quote_date, source, destination, rate).

    One per directed pair: the greatest direct rate of its latest date, nulls and
    zeros left out; dated the day after the feed's latest date.
    """
    next_day = F.date_add(rates.agg(F.max("conversion_date")).scalar(), 1)
    usable = F.when(F.col(SD) != 0, F.struct("conversion_date", SD))
    latest = rates.groupBy(*PAIR).agg(F.max("conversion_date").alias("_latest"),
                                      F.max(usable).alias("_quote"))
    return latest.where(F.col("_quote.conversion_date") == F.col("_latest")).select(
        next_day.alias("quote_date"), *PAIR, F.col(f"_quote.{SD}").alias("rate"))


def add_quotes(rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Feed rows (``added`` false) plus each quote stored both ways (``added`` true).

    A quote (d, a, b, r) becomes (d, a, b, r, 1/r) and (d, b, a, 1/r, r) with
    NULL means and the external source label.
    """
    no_means = [F.lit(None).cast(RATE_TYPE).alias(c) for c in RATE_COLUMNS[2:]]
    label = F.lit(EXTERNAL_QUOTE_SOURCE).alias("exchgrates_source")
    inverse = reciprocal(F.col("rate"))
    forward = F.struct(F.col("quote_date").alias("conversion_date"),
                       F.col("source_currency_key"), F.col("destination_currency_key"),
                       F.col("rate").cast(RATE_TYPE).alias(SD), inverse.alias(DS),
                       *no_means, label, F.lit(True).alias("added"))
    backward = F.struct(F.col("quote_date").alias("conversion_date"),
                        F.col("destination_currency_key").alias("source_currency_key"),
                        F.col("source_currency_key").alias("destination_currency_key"),
                        inverse.alias(SD), F.col("rate").cast(RATE_TYPE).alias(DS),
                        *no_means, label, F.lit(True).alias("added"))
    added = quotes.select(F.inline(F.array(forward, backward)))
    return rates.select(*RATE_TABLE_COLUMNS, F.lit(False).alias("added")).unionByName(added)


def quote_table(rates: DataFrame) -> DataFrame:
    """Quotable rates: the feed plus mirrors, one row per (pair, date) with the
    greatest direct rate (NULL when every rate on that date is NULL)."""
    both = rates.select(F.inline(F.array(
        F.struct(*[F.col(c) for c in PAIR], F.col("conversion_date"), F.col(SD).alias("rate")),
        F.struct(F.col("destination_currency_key").alias("source_currency_key"),
                 F.col("source_currency_key").alias("destination_currency_key"),
                 F.col("conversion_date"), reciprocal(F.col(SD)).alias("rate")))))
    return both.groupBy(*PAIR, "conversion_date").agg(F.max("rate").alias("rate"))


REQUEST_PAIR = ["source_currency", "destination_currency"]
# Largest number of per-(pair, date) answers broadcast to the request scan (~100 MB).
ANSWER_BROADCAST_ROWS = 2_000_000


def nearest_quotes(requests: DataFrame, rates: DataFrame,
                   quotes: DataFrame | None = None) -> DataFrame:
    """Per distinct (source_currency, destination_currency, date) of the requests:
    ``match_date`` and ``rate`` of the nearest quote (earlier on a tie).

    ``quotes`` may pass a precomputed :func:`quote_table` of ``rates``.
    """
    quotes = (quote_table(rates) if quotes is None else quotes).select(
        F.col("source_currency_key").alias("source_currency"),
        F.col("destination_currency_key").alias("destination_currency"),
        F.col("conversion_date").alias("date"), "rate")
    return nearest_dates(requests, quotes, REQUEST_PAIR, "date", ["rate"])


def convert(requests: DataFrame, rates: DataFrame, quotes: DataFrame | None = None) -> DataFrame:
    """Convert each request at the nearest-dated direct rate of its exact pair.

    ``converted_amount`` = amount x rate, exact ``decimal(38,18)``; ``quote_date``
    is the date used. Both are NULL when an input is NULL or the pair has no
    quote (no triangulation, no identity rate). A NULL rate on the nearest date
    gives a NULL amount; it is not skipped for another date. ``quotes`` may pass
    a precomputed :func:`quote_table` of ``rates`` (streams reuse one per run).
    """
    # One answer per distinct (pair, date): materialise them once and, when their
    # row count is within the broadcast limit, ship them to every task so the
    # requests are joined where they are read instead of being shuffled.
    checkpoint_root(requests.sparkSession)
    matches = broadcast_if_small(nearest_quotes(requests, rates, quotes).checkpoint(eager=True),
                                 ANSWER_BROADCAST_ROWS)
    joined = requests.select("request_id", "amount", *REQUEST_PAIR, "date") \
        .join(matches, [*REQUEST_PAIR, "date"], "left")
    has_amount = F.col("amount").isNotNull()
    return joined.select(
        "request_id",
        F.when(has_amount, F.col("match_date")).alias("quote_date"),
        (F.col("amount") * F.col("rate")).cast("decimal(38,18)").alias("converted_amount"))


def convert_cross(requests: DataFrame, rates: DataFrame, hub_quotes: DataFrame) -> DataFrame:
    """Convert each request directly where :func:`convert` can, else through the hub currency.

    The cross rate is that of the nearest day on which both currencies have a positive hub quote,
    the earlier one on a tie. Quotes of a day are only brought together for pairs that requests
    ask for, and an unquoted pair has at most one row for each day, however many requests it has.
    """
    direct = convert(requests, rates).where("converted_amount is not null").select(
        "request_id", F.struct(F.lit("direct").alias("method"), "quote_date",
                               "converted_amount").alias("direct"))
    found = requests.select("request_id", "amount", "date", *REQUEST_PAIR).join(
        direct, "request_id", "left")
    asked = found.where("direct is null and amount is not null").select(
        *REQUEST_PAIR, "date").distinct()
    hub = hub_quotes.where("units_per_hub > 0").groupBy("currency_key", "quote_date").agg(
        F.max("units_per_hub").alias("units"))
    common = asked.select(*REQUEST_PAIR).distinct()
    for currency in REQUEST_PAIR:
        quotes = hub.select(F.col("currency_key").alias(currency), F.col("quote_date").alias("date"),
                            F.col("units").alias(f"{currency}_units"))
        on = [currency] if currency == REQUEST_PAIR[0] else [currency, "date"]
        common = common.join(quotes, on)
    units = [f"{currency}_units" for currency in REQUEST_PAIR]
    nearest = nearest_dates(asked, common, REQUEST_PAIR, "date", units).where(
        "match_date is not null").select(
        *REQUEST_PAIR, "date", "match_date", quotient(F.col(units[1]), F.col(units[0])).alias("rate"))
    crossed = found.join(nearest, [*REQUEST_PAIR, "date"], "left")
    by_hub = F.when(F.col("amount").isNotNull() & F.col("rate").isNotNull(), F.struct(
        F.lit("cross").alias("method"), F.col("match_date").alias("quote_date"),
        (F.col("amount") * F.col("rate")).cast("decimal(38,18)").alias("converted_amount")))
    result = crossed.select("request_id", F.coalesce("direct", by_hub).alias("result"))
    return result.select("request_id", F.coalesce("result.method", F.lit("none")).alias("method"),
                         "result.quote_date", "result.converted_amount")


def busiest_pair(rates: DataFrame) -> tuple[int, int]:
    """The directed pair with the most rows, on a tie the least currency keys."""
    row = rates.groupBy(*PAIR).count().orderBy(F.desc("count"), *PAIR).first()
    return (row[PAIR[0]], row[PAIR[1]]) if row else (0, 0)


def conversion_staleness(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Per requested pair: requests, converted, exact-day hits and quote distance.

    Requests with a NULL amount still count; their distance uses the quote the
    conversion would choose. Requests are pre-counted per (pair, date) so the
    busiest pair collapses to at most one row per calendar day.
    """
    counted = (requests.where(F.col("date").isNotNull() & F.col("source_currency").isNotNull()
                              & F.col("destination_currency").isNotNull())
               .groupBy(*REQUEST_PAIR, "date").agg(F.count(F.lit(1)).alias("n")))
    matches = nearest_quotes(counted, rates)
    dist = F.abs(F.datediff(F.col("date"), F.col("match_date")))
    converted = F.col("match_date").isNotNull()
    joined = counted.join(matches, [*REQUEST_PAIR, "date"], "left")
    return joined.groupBy(*REQUEST_PAIR).agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum(F.when(converted, F.col("n")).otherwise(0)).cast("long").alias("converted"),
        F.sum(F.when(F.col("match_date") == F.col("date"), F.col("n")).otherwise(0))
        .cast("long").alias("exact_day"),
        (F.sum(F.when(converted, dist * F.col("n"))).cast("double")
         / F.sum(F.when(converted, F.col("n"))).cast("double")).alias("mean_distance_days"),
        F.max(F.when(converted, dist)).cast("int").alias("max_distance_days"))


def _period_keys(date: Column) -> list[Column]:
    return [F.year(date).alias("_y"), F.month(date).alias("_m")]


def check_average_choice(periods: Iterable[str], directions: Iterable[str]) -> tuple[list, list]:
    """Validate period and direction names (periods first); raises ``ValueError``."""
    periods, directions = list(periods), list(directions)
    for p in periods:
        if p not in PERIODS:
            raise ValueError(f"unknown period {p!r}; expected one of {PERIODS}")
    for d in directions:
        if d not in DIRECTIONS:
            raise ValueError(f"unknown direction {d!r}; expected one of {DIRECTIONS}")
    return periods, directions


def update_averages(rates: DataFrame, periods: Iterable[str] = PERIODS,
                    directions: Iterable[str] = DIRECTIONS, keep: Iterable[str] = ()) -> DataFrame:
    """Recompute the chosen stored means on every row; other columns unchanged.

    Each mean is the exact average of that direction's rate over the row's
    directed pair and calendar month or year, repeated rows counted, NULLs
    skipped, rounded half up to 18 places. Sums and counts are aggregated per
    (pair, year, month) with map-side partial aggregation and rolled up per
    (pair, year), carrying that year's (at most twelve) monthly means as a
    map. One join on (pair, year) then attaches every mean, so the rate rows
    are exchanged at most once - not at all when adaptive execution measures
    the per-year table small enough to broadcast. Idempotent. Columns named in
    ``keep`` are carried through unchanged.
    """
    periods, directions = check_average_choice(periods, directions)
    keep = list(keep)
    if not periods or not directions:
        return rates.select(*RATE_TABLE_COLUMNS, *keep)
    keyed = rates.select(*RATE_TABLE_COLUMNS, *keep, *_period_keys(F.col("conversion_date")))
    sums = []
    for d in directions:
        total, count = mean_over(F.col(_rate_of(d)))
        sums += [total.alias(f"_s_{d}"), count.alias(f"_n_{d}")]
    monthly = keyed.groupBy(*PAIR, "_y", "_m").agg(*sums)
    # Means are computed on the aggregated rows (one per pair and month), never per rate row.
    month_means = F.struct(*[exact_mean(F.col(f"_s_{d}"), F.col(f"_n_{d}")).alias(d)
                             for d in directions])
    yearly = monthly.groupBy(*PAIR, "_y").agg(
        *[a for d in directions
          for a in (F.sum(f"_s_{d}").alias(f"_s_{d}"), F.sum(f"_n_{d}").alias(f"_n_{d}"))],
        F.map_from_entries(F.collect_list(F.struct(F.col("_m"), month_means))).alias("_months"))
    yearly = yearly.select(*PAIR, "_y", "_months", *[
        exact_mean(F.col(f"_s_{d}"), F.col(f"_n_{d}")).alias(f"_year_{d}") for d in directions])
    out = keyed.join(yearly, [*PAIR, "_y"], "left")
    month = F.element_at(F.col("_months"), F.col("_m"))
    means = {}
    for d in directions:
        if "year" in periods:
            means[_avg_col(d, "year")] = F.col(f"_year_{d}")
        if "month" in periods:
            means[_avg_col(d, "month")] = month[d]
    return out.select(*[means[c].cast(RATE_TYPE).alias(c) if c in means else F.col(c)
                        for c in RATE_TABLE_COLUMNS], *keep)


def with_period_avg(rates: DataFrame, period: str) -> DataFrame:
    """Both directions' means for one period ('month' or 'year')."""
    return update_averages(rates, [period], DIRECTIONS)


def refresh_averages(base: DataFrame, change: DataFrame,
                     removed: DataFrame | None = None) -> DataFrame:
    """Apply row changes to an averaged rate table and bring its means up to date.

    ``change`` holds appended rows; ``removed`` (optional) holds the keys
    (conversion_date, source and destination) of deleted rows. An update is a
    removal of the old key plus an appended new row. Only the (pair, year)
    groups touched by a change or removal are recomputed; every other base row
    passes through untouched. The result equals ``update_averages`` over the
    changed table when ``base`` is current.
    """
    year = F.year("conversion_date").alias("_y")
    touched = change.select(*PAIR, year)
    if removed is not None:
        touched = touched.unionByName(removed.select(*PAIR, year))
    touched = touched.distinct()
    base_k = base.select(*RATE_TABLE_COLUMNS, F.year("conversion_date").alias("_y"))
    untouched = base_k.join(touched, [*PAIR, "_y"], "left_anti").select(*RATE_TABLE_COLUMNS)
    kept = base_k.join(touched, [*PAIR, "_y"], "left_semi").select(*RATE_TABLE_COLUMNS)
    if removed is not None:
        kept = kept.join(removed.select(*RATE_KEY).distinct(), RATE_KEY, "left_anti")
    affected = kept.unionByName(change.select(*RATE_TABLE_COLUMNS))
    return untouched.unionByName(update_averages(affected))


def audit_conversion(rates: DataFrame, amount: int = 100) -> DataFrame:
    """For each stored quote: the conversion of ``amount`` on its own date beside
    ``amount`` x the stored rate, and whether they agree (NULLs equal).

    The quote of a row's own date is the greatest rate of its pair on that day, so rows and
    mirrors are brought together once, a day's few rows at a time.
    """
    key = [*PAIR, "conversion_date"]
    both = rates.select(F.inline(F.array(
        F.struct(*key, F.col(SD).alias("stored_rate"), F.lit(True).alias("_stored")),
        F.struct(F.col(PAIR[1]).alias(PAIR[0]), F.col(PAIR[0]).alias(PAIR[1]), key[2],
                 reciprocal(F.col(SD)).alias("stored_rate"), F.lit(False).alias("_stored")))))
    quoted = F.when(~any_null(key), F.max("stored_rate").over(Window.partitionBy(*key)))
    joined = both.select("*", quoted.alias("_quoted")).where("_stored")
    amt = F.lit(amount).cast("int")
    converted = (amt * F.col("_quoted")).cast("decimal(38,18)")
    expected = (amt * F.col("stored_rate")).cast("decimal(38,18)")
    return joined.select("conversion_date", *PAIR, "stored_rate",
                         converted.alias("converted"), expected.alias("expected"),
                         converted.eqNullSafe(expected).alias("matches"))


def audit_averages(rates: DataFrame) -> DataFrame:
    """Recomputed means per pair, period and direction beside the stored ones.

    ``consistent`` holds when the least and greatest stored value both equal
    the recomputed mean, three NULLs counting as equal.
    """
    keyed = rates.select("*", *_period_keys(F.col("conversion_date")))
    aggs = []
    for d in DIRECTIONS:
        total, count = mean_over(F.col(_rate_of(d)))
        aggs += [total.alias(f"_s_{d}"), count.alias(f"_n_{d}")]
        for p in PERIODS:
            aggs += [F.min(_avg_col(d, p)).alias(f"_lo_{d}_{p}"),
                     F.max(_avg_col(d, p)).alias(f"_hi_{d}_{p}")]
    monthly = keyed.groupBy(*PAIR, "_y", "_m").agg(*aggs)
    yearly = monthly.groupBy(*PAIR, "_y").agg(*[
        a for d in DIRECTIONS for a in (
            F.sum(f"_s_{d}").alias(f"_s_{d}"), F.sum(f"_n_{d}").alias(f"_n_{d}"),
            F.min(f"_lo_{d}_year").alias(f"_lo_{d}_year"),
            F.max(f"_hi_{d}_year").alias(f"_hi_{d}_year"))])

    def rows(df: DataFrame, period: str, month: Column) -> DataFrame:
        entries = []
        for d in DIRECTIONS:
            mean = exact_mean(F.col(f"_s_{d}"), F.col(f"_n_{d}"))
            lo, hi = F.col(f"_lo_{d}_{period}"), F.col(f"_hi_{d}_{period}")
            entries.append(F.struct(
                F.lit(d).alias("direction"), mean.alias("recomputed_mean"),
                lo.cast(RATE_TYPE).alias("stored_min"), hi.cast(RATE_TYPE).alias("stored_max"),
                (lo.eqNullSafe(mean) & hi.eqNullSafe(mean)).alias("consistent")))
        return df.select(*PAIR, F.lit(period).alias("period"), F.col("_y").alias("year"),
                         month.alias("month"), F.inline(F.array(*entries)))

    out = rows(monthly, "month", F.col("_m")).unionByName(
        rows(yearly, "year", F.lit(None).cast("int")))
    return out.select(*PAIR, "period", "year", "month", "direction", "recomputed_mean",
                      "stored_min", "stored_max", "consistent")


def period_means(rates: DataFrame) -> DataFrame:
    """One row per pair and calendar month: row count and exact mean of each direction."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for d, name in ((SD, "direct_mean"), (DS, "inverse_mean")):
        total, count = mean_over(F.col(d))
        aggs += [total.alias(f"_s_{name}"), count.alias(f"_n_{name}")]
    monthly = rates.groupBy(*PAIR, F.trunc("conversion_date", "month").alias("month")).agg(*aggs)
    return monthly.select(*PAIR, "month", "rows", *[
        exact_mean(F.col(f"_s_{n}"), F.col(f"_n_{n}")).alias(n)
        for n in ("direct_mean", "inverse_mean")])


def pair_coverage(rates: DataFrame) -> DataFrame:
    """Time-series profile per stored pair: first and last date, quoted days,
    rows, NULL rates and the longest gap between consecutive quoted days."""
    daily = rates.groupBy(*PAIR, "conversion_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(SD).isNull()).alias("_nulls"))
    prev = F.lag("conversion_date").over(Window.partitionBy(*PAIR).orderBy("conversion_date"))
    gaps = daily.withColumn("_gap", F.datediff(F.col("conversion_date"), prev))
    return gaps.groupBy(*PAIR).agg(
        F.min("conversion_date").alias("first_date"),
        F.max("conversion_date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("quoted_days"),
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_nulls").cast("long").alias("null_rates"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"))


def rates_with_currencies(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Each rate row with the code and name of both currencies (NULL when unknown)."""
    dim = broadcast_if_small(currencies.select("currency_key", "currency_code", "currency_name"))
    src = dim.select(F.col("currency_key").alias("source_currency_key"),
                     F.col("currency_code").alias("source_code"),
                     F.col("currency_name").alias("source_name"))
    dst = dim.select(F.col("currency_key").alias("destination_currency_key"),
                     F.col("currency_code").alias("destination_code"),
                     F.col("currency_name").alias("destination_name"))
    return (rates.select("conversion_date", *PAIR, SD)
            .join(src, "source_currency_key", "left")
            .join(dst, "destination_currency_key", "left")
            .select("conversion_date", *PAIR, SD, "source_code", "source_name",
                    "destination_code", "destination_name"))
