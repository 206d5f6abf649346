"""Rate submissions and exact rate lookups, processed as tables.

The rate service accepts one JSON rate at a time and answers one lookup at a
time; here both are batch jobs over tables of requests, returning one status
row per request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook.functions.dates import parse_iso_date
from ratebook.functions.decimals import RATE_TYPE, exact_mean, reciprocal
from ratebook.functions.text import over_length
from ratebook.operators.joins import broadcast_if_small
from ratebook.sources.schemas import RATE_COLUMNS, RATE_KEY, RATE_SOURCE_LIMIT, RATE_TABLE_COLUMNS

# Source label of rates that arrive through the rate service without one.
DEFAULT_SUBMISSION_SOURCE = "EXTERNAL_API"

SD, DS = RATE_COLUMNS[0], RATE_COLUMNS[1]
# Every field read as text, so "4" and 4 both parse.
_AS_MAPS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
# Text takes a number through a double, so rates are read as decimals too.
_AS_RATES = ", ".join(f"{name} decimal(38,18)" for name in RATE_COLUMNS)
_INT_TEXT = r"^[+-]?[0-9]+$"
_END_MARK = "end of submission"


@dataclass
class IngestResult:
    decided: DataFrame    # every submission with its status and all values sent

    @property
    def log(self) -> DataFrame:
        """One status row per submission."""
        return self.log_with_means({})

    def log_with_means(self, names: dict[str, str]) -> DataFrame:
        """The log with the means that accepted submissions sent, under the given names."""
        ok, filled = F.col("status") == "accepted", F.col("status") != "invalid"
        return self.decided.select(
            "submission_id", "status", *[F.when(filled, F.col(c)).alias(c) for c in RATE_KEY],
            *[F.when(ok, F.col(c)).alias(c) for c in (SD, DS, "exchgrates_source")],
            *[F.when(ok, F.col(mean)).alias(name) for mean, name in names.items()])

    @property
    def accepted(self) -> DataFrame:
        """Accepted rows in the rate table's layout, sent means included."""
        return self.decided.where("status = 'accepted'").select(*RATE_TABLE_COLUMNS)

    @property
    def corrections(self) -> DataFrame:
        """Accepted rows and those refused only because their key is taken, in the rate table's
        layout, with ``submission_id``."""
        return self.decided.where("status in ('accepted', 'duplicate')").withColumn(
            DS, F.col("_inverse")).select("submission_id", *RATE_TABLE_COLUMNS)


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Parse payloads and validate each field; adds ``_valid`` and typed columns.

    Each payload is parsed into a text map, whose keys tell an omitted field
    from an explicit NULL, and its rates into exact decimals. A body that is not
    one JSON object gives no map: it is read as the first of two list elements,
    and any text after the object keeps the second from being the end mark.
    """
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit(f',{{"{_END_MARK}":""}}]')),
                         _AS_MAPS, {"allowSingleQuotes": "false"})
    p = submissions.select("submission_id", F.from_json("payload", _AS_RATES).alias("_rates"),
                           listed.alias("_listed")).select(
        "submission_id", "_rates",
        F.when((F.size("_listed") == 2) & F.map_contains_key(F.col("_listed")[1], _END_MARK),
               F.col("_listed")[0]).alias("_o"))

    def sent(f: str) -> Column:
        return F.col("_o")[f]

    def present(f: str) -> Column:
        return F.map_contains_key(F.col("_o"), F.lit(f))

    def explicit_null(f: str) -> Column:
        return present(f) & sent(f).isNull()

    def as_int(f: str) -> Column:
        return F.when(sent(f).rlike(_INT_TEXT), sent(f).try_cast("int"))

    def number_ok(f: str) -> Column:
        as_double = sent(f).try_cast("double")
        finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))
        fits = sent(f).try_cast(RATE_TYPE).isNotNull()
        return sent(f).isNull() | (finite & fits)

    def fault(f: str, reason: str, condition: Column) -> Column:
        return F.when(condition, F.struct(F.lit(f).alias("field"), F.lit(reason).alias("reason")))

    date = parse_iso_date(sent("conversion_date"))
    src, dst = as_int("source_currency_key"), as_int("destination_currency_key")
    valid = (F.col("_o").isNotNull() & date.isNotNull() & src.isNotNull() & dst.isNotNull()
             & ~explicit_null(DS) & ~explicit_null("exchgrates_source")
             & ~over_length(sent("exchgrates_source"), RATE_SOURCE_LIMIT))
    for f in RATE_COLUMNS:
        valid = valid & number_ok(f)
    valid = F.coalesce(valid, F.lit(False))
    faults = []
    for f, value in zip(RATE_KEY, (date, src, dst)):
        faults += [fault(f, "missing", ~present(f)), fault(f, "null", explicit_null(f)),
                   fault(f, "bad_value", sent(f).isNotNull() & value.isNull())]
    faults += [fault(f, "null", explicit_null(f)) for f in (DS, "exchgrates_source")]
    faults += [fault(f, "bad_value", ~number_ok(f)) for f in RATE_COLUMNS]
    faults.append(fault("exchgrates_source", "too_long",
                        over_length(sent("exchgrates_source"), RATE_SOURCE_LIMIT)))
    faults = F.when(F.col("_o").isNull(), F.array(F.struct(
        F.lit(None).cast("string").alias("field"), F.lit("not_an_object").alias("reason")))
        ).otherwise(F.array_compact(F.array(*faults)))
    return p.select(
        "submission_id", valid.alias("_valid"), faults.alias("_faults"),
        date.alias("conversion_date"), src.alias("source_currency_key"),
        dst.alias("destination_currency_key"),
        *[F.coalesce(F.col("_rates")[f].try_cast(RATE_TYPE), sent(f).try_cast(RATE_TYPE)).alias(f)
          for f in RATE_COLUMNS],
        F.when(present("exchgrates_source"),
               sent("exchgrates_source")).otherwise(F.lit(DEFAULT_SUBMISSION_SOURCE))
        .alias("exchgrates_source"))


def ingest(submissions: DataFrame, currencies: DataFrame, rates: DataFrame) -> IngestResult:
    """Validate submissions, derive the inverse and reject conflicts.

    status: 'invalid' (not a JSON object, bad or missing date or keys,
    non-finite numbers, explicit NULL inverse or source, source over 255
    characters), else 'unknown_currency', else 'duplicate' (the feed holds the
    key, or a lower submission_id that is not rejected does), else 'accepted'.
    Accepted rows keep the direct rate as sent; the inverse becomes 1/direct
    (half up, 18 places) when the direct rate is non-null and non-zero.
    """
    parsed = parse_submissions(submissions)
    known = broadcast_if_small(currencies.select("currency_key").where(
        F.col("currency_key").isNotNull()).distinct())
    src_known = known.select(F.col("currency_key").alias("source_currency_key"),
                             F.lit(True).alias("_src_ok"))
    dst_known = known.select(F.col("currency_key").alias("destination_currency_key"),
                             F.lit(True).alias("_dst_ok"))
    # Only the submitted keys of the feed are made distinct, not the whole feed.
    stored = (rates.select(*RATE_KEY).join(parsed.select(*RATE_KEY), RATE_KEY, "left_semi")
              .distinct().withColumn("_stored", F.lit(True)))
    checked = (parsed.join(src_known, "source_currency_key", "left")
               .join(dst_known, "destination_currency_key", "left")
               .join(stored, RATE_KEY, "left"))
    pre = (F.when(~F.col("_valid"), F.lit("invalid"))
           .when(F.col("_src_ok").isNull() | F.col("_dst_ok").isNull(), F.lit("unknown_currency"))
           .when(F.col("_stored").isNotNull(), F.lit("duplicate")))
    checked = checked.withColumn("_pre", pre)
    # Among the remaining submissions the lowest id takes each key; a grouped min
    # joined back on the unique id keeps resent payloads of one key out of a single task.
    winners = (checked.where(F.col("_pre").isNull()).groupBy(*RATE_KEY)
               .agg(F.min("submission_id").alias("submission_id"))
               .select("submission_id", F.lit(True).alias("_wins")))
    decided = checked.join(winners, "submission_id", "left")
    status = F.coalesce(F.col("_pre"), F.when(F.col("_wins").isNotNull(), F.lit("accepted"))
                        .otherwise(F.lit("duplicate")))
    inverse = F.when(F.col(SD).isNotNull() & (F.col(SD) != 0), reciprocal(F.col(SD))) \
        .otherwise(F.col(DS))
    # Of other submissions the inverse isn't worked out, as their rates may have none.
    return IngestResult(decided.withColumns({
        "status": status, "_inverse": inverse.cast(RATE_TYPE)}).withColumn(
        DS, F.when(F.col("status") == "accepted", F.col("_inverse"))))


def submission_errors(submissions: DataFrame, currencies: DataFrame,
                      rates: DataFrame) -> DataFrame:
    """For each refused submission the fields at fault and why (see :func:`ingest`).

    An invalid one has a row for each bad field, or one without a field if it is no JSON object;
    an unknown currency has one for each such key, a duplicate one without a field.
    """
    def because(reason: str, field: str | None = None) -> Column:
        return F.struct(F.lit(field).cast("string").alias("field"), F.lit(reason).alias("reason"))

    unknown = F.array_compact(F.array(
        *[F.when(F.col(known).isNull(), because("unknown_currency", field))
          for known, field in zip(("_src_ok", "_dst_ok"), RATE_KEY[1:])]))
    status = F.col("status")
    errors = (F.when(status == "invalid", F.col("_faults"))
              .when(status == "unknown_currency", unknown)
              .when(status == "duplicate", F.array(because("duplicate"))))
    return ingest(submissions, currencies, rates).decided.select(
        "submission_id", F.inline(errors))


def screen_submissions(submissions: DataFrame, currencies: DataFrame, rates: DataFrame,
                       days: int = 30, tolerance_percent: int = 10) -> DataFrame:
    """Accepted rates beside the median of the pair's stored rates of the days around.

    Rates stored for the reversed pair count by their reciprocals. The verdict is 'not_positive',
    'unknown' (no stored rate within ``days``), 'far_off' (further from the median than
    ``tolerance_percent`` of it) or 'plausible'. Submissions are matched to stored rates by pair
    and block of days, so only neighbouring days of a pair meet.
    """
    asked = ingest(submissions, currencies, rates).decided.where(
        (F.col("status") == "accepted") & F.col(SD).isNotNull()).select(
        "submission_id", *RATE_KEY, F.col(SD).alias("rate"))
    source, target = RATE_KEY[1:]
    block_days = 2 * days + 1

    def block(date: Column) -> Column:
        return F.floor(F.unix_date(date) / block_days)

    stored = rates.where(F.col(SD) > 0).groupBy(*RATE_KEY, SD).agg(F.count("*").alias("n")).select(
        F.col("conversion_date").alias("date"), "n", F.inline(F.array(
            F.struct(source, target, F.col(SD).alias("near")),
            F.struct(F.col(target).alias(source), F.col(source).alias(target),
                     reciprocal(F.col(SD)).alias("near")))))
    date = F.col("conversion_date")
    near = asked.withColumn("block", F.explode(F.array_distinct(F.array(
        block(F.date_sub(date, days)), block(F.date_add(date, days)))))).join(
        stored.withColumn("block", block(F.col("date"))), [source, target, "block"]).where(
        F.abs(F.datediff("date", date)) <= days)
    # The median is found by counting up the sorted rates, without gathering them in one row.
    submission = Window.partitionBy("submission_id")
    counted = near.select(
        "submission_id", "near", F.sum("n").over(submission).alias("neighbours"),
        F.sum("n").over(submission.orderBy("near").rowsBetween(Window.unboundedPreceding, 0))
        .alias("so_far"))
    middle = [F.min(F.when(2 * F.col("so_far") >= F.col("neighbours") + above, F.col("near")))
              for above in (0, 1)]
    medians = counted.groupBy("submission_id", "neighbours").agg(
        middle[0].alias("lower"), middle[1].alias("upper"))
    expected = exact_mean(F.col("lower") + F.col("upper"), F.lit(2))
    off = F.abs(F.col("rate") - F.col("expected")) * 100 > F.col("expected") * tolerance_percent
    verdict = (F.when(F.col("rate") <= 0, "not_positive").when(F.col("neighbours") == 0, "unknown")
               .when(off, "far_off").otherwise("plausible"))
    return asked.join(medians, "submission_id", "left").select(
        "submission_id", "rate", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        expected.alias("expected")).withColumn("verdict", verdict)


def lookup(lookups: DataFrame, rates: DataFrame) -> DataFrame:
    """Exact-key rate lookups with a status.

    'invalid' when the date or a key is NULL or a key is 0; 'ok' with one row
    per matching feed row (repeats included); else 'not_found'. No nearest
    date, no mirror, no reciprocal.
    """
    s, d = F.col("source_currency_key"), F.col("destination_currency_key")
    valid = F.col("conversion_date").isNotNull() & s.isNotNull() & d.isNotNull() & (s != 0) & (d != 0)
    probes = lookups.select("lookup_id", F.coalesce(valid, F.lit(False)).alias("_valid"),
                            *[F.when(valid, F.col(c)).alias(c) for c in RATE_KEY])
    found = rates.select(*RATE_KEY, SD, DS).withColumn("_hit", F.lit(True))
    joined = probes.join(found, RATE_KEY, "left")
    status = (F.when(~F.col("_valid"), F.lit("invalid"))
              .when(F.col("_hit").isNotNull(), F.lit("ok"))
              .otherwise(F.lit("not_found")))
    return joined.select("lookup_id", status.alias("status"), SD, DS)
