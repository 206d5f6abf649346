"""Exchange-rate jobs that publish their results through a :class:`TableStore`.

Rates and their status log only grow: each run adds a part (see :mod:`ratebook.sources.parts`)
and leaves stored files as they are, so its cost follows what arrives, not what is stored. A run
that stopped half-way is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratebook.plans import fx, rate_api, rate_checks
from ratebook.session import checkpoint_root
from ratebook.sources.parts import BATCH, PartedTable
from ratebook.sources.schemas import PAIR, RATE_COLUMNS, RATE_KEY, RATE_TABLE_COLUMNS
from ratebook.sources.store import TableStore

RATE_TABLE = "currency_conversion_f"
SUBMITTED_RATES = "submitted_rates"
STATUS_LOG = "rate_submission_log"
CONVERSIONS = "conversions"
AVERAGED_RATES = "averaged_rates"
DELIVERED_RATES = "delivered_rates"
DELIVERIES = "rate_deliveries"
DELIVERY_QUARANTINE = "delivery_quarantine"
YEAR = "rate_year"  # splits the files of a table, so that readers open only the years they need
SENT_MEANS = {name: f"sent_{name}" for name in RATE_TABLE_COLUMNS[5:9]}


def with_year(rates: DataFrame) -> DataFrame:
    """Rate rows with the column that splits their files."""
    return rates.select(*RATE_TABLE_COLUMNS, F.year("conversion_date").alias(YEAR))


def years_of(rows: DataFrame) -> list[int]:
    """The calendar years that rows with a conversion date fall in, a handful of values."""
    years = rows.where("conversion_date is not null").select(F.year("conversion_date")).distinct()
    return sorted(row[0] for row in years.collect())


def next_batch(table: PartedTable) -> int:
    """The number after the last committed batch."""
    return max(table.batches(), default=-1) + 1


def submitted_rates(store: TableStore) -> PartedTable:
    return PartedTable(store, SUBMITTED_RATES, YEAR)


def current_rates(store: TableStore, feed: DataFrame) -> DataFrame:
    """The rate table: the store's last loaded one (or ``feed`` before any load) and the
    submitted rates added since."""
    base = store.read(RATE_TABLE) if store.exists(RATE_TABLE) else feed
    added = submitted_rates(store).read()
    base = base.select(*RATE_TABLE_COLUMNS)
    return base if added is None else base.unionByName(added.select(*RATE_TABLE_COLUMNS))


def run_convert(store: TableStore, requests: DataFrame, feed: DataFrame) -> str:
    """Convert every request and publish the results, one row per request_id."""
    return store.publish(fx.convert(requests, current_rates(store, feed)), CONVERSIONS)


def log_submissions(log: PartedTable, added: PartedTable, batch: int,
                    result: rate_api.IngestResult) -> None:
    """Store the status of a batch's submissions, then its accepted rates.

    The rates are taken from the stored log, so a stop between the two loses nothing:
    :func:`finish_batches` adds what is missing.
    """
    log.write(batch, result.log_with_means(SENT_MEANS))
    finish_batches(log, added)


def finish_batches(log: PartedTable, added: PartedTable) -> None:
    """Add the accepted rates of logged batches that have none stored yet."""
    missing = log.batches().keys() - added.batches().keys()
    for batch in sorted(missing):
        rows = log.read().where((F.col(BATCH) == batch) & (F.col("status") == "accepted"))
        added.write(batch, with_year(rows.withColumnsRenamed(
            {sent: name for name, sent in SENT_MEANS.items()})))


def run_ingest(store: TableStore, submissions: DataFrame, currencies: DataFrame,
               feed: DataFrame) -> DataFrame:
    """Ingest submissions against the current rate table, append the accepted rows
    (with any sent means) and log the status of every submission once.

    Submissions that are logged already keep their status. Returns the status of each of
    ``submissions``.
    """
    log, added = PartedTable(store, STATUS_LOG), submitted_rates(store)
    finish_batches(log, added)
    earlier = log.read()
    new = submissions if earlier is None else submissions.join(
        earlier.select("submission_id"), "submission_id", "left_anti")
    if earlier is None or not new.isEmpty():
        log_submissions(log, added, next_batch(log),
                        rate_api.ingest(new, currencies, current_rates(store, feed)))
    logged = log.read().drop(BATCH, *SENT_MEANS.values())
    return logged if earlier is None else logged.join(
        submissions.select("submission_id"), "submission_id", "left_semi")


def averaged_rates(store: TableStore) -> PartedTable:
    """The rate table with current means; parts replace whole pairs' years."""
    return PartedTable(store, AVERAGED_RATES, YEAR, [*PAIR, YEAR])


def refresh_groups(table: PartedTable, change: DataFrame, batch: int) -> None:
    """Add a batch of rates and bring the means up to date, rewriting only the pairs and years
    that it touches. These are recorded with the number of their rows."""
    change = with_year(change)
    touched = change.groupBy(*PAIR, YEAR).agg(F.count("*").alias("appended_rows"))
    current = table.read(batch, years_of(change)).join(touched, [*PAIR, YEAR], "left_semi")
    stored = current.groupBy(*PAIR, YEAR).agg(F.count("*").alias("base_rows"))
    record = touched.join(stored, [*PAIR, YEAR], "left").select(
        *PAIR, YEAR, F.coalesce("base_rows", F.lit(0)).alias("base_rows"), "appended_rows")
    rows = fx.update_averages(current.select(*RATE_TABLE_COLUMNS).unionByName(
        change.select(*RATE_TABLE_COLUMNS)))
    table.write(batch, with_year(rows), record)


def run_refresh(store: TableStore, submissions: DataFrame, currencies: DataFrame,
                feed: DataFrame) -> DataFrame:
    """Append accepted submissions to the averaged rate table and refresh its means.

    The first run averages the whole feed; after that only pairs and years with new rates are
    written. Returns the current table.
    """
    table = averaged_rates(store)
    if not table.batches():
        table.write(0, with_year(fx.update_averages(feed)))
    checkpoint_root(store.spark)
    base = table.read()
    change = rate_api.ingest(submissions, currencies, base).accepted.checkpoint(eager=True)
    if not change.isEmpty():
        refresh_groups(table, change, next_batch(table))
    return table.read().select(*RATE_TABLE_COLUMNS)


def changed_groups(store: TableStore) -> DataFrame:
    """The pairs and years that the refreshes rewrote, with their rows before and after."""
    found = averaged_rates(store).replaced_groups()
    if found is None:
        raise FileNotFoundError("no refresh has changed the averaged rate table yet")
    return found.select(*PAIR, F.col(YEAR).alias("year"), "base_rows", "appended_rows",
                        (F.col("base_rows") + F.col("appended_rows")).alias("rewritten_rows"))


def apply_changes(table: PartedTable, changes: DataFrame) -> None:
    """Write, correct and delete rates of an averaged table and keep its means current.

    ``changes`` has the columns of a rate table, ``deleted``, and ``change_id``, by which they
    are ordered: the last change of a key decides. Only pairs and years in which a rate really
    changes are written again, so the same changes do nothing the second time.
    """
    checkpoint_root(table.store.spark)
    values = [*RATE_COLUMNS[:2], "exchgrates_source"]
    last = changes.groupBy(*RATE_KEY).agg(F.max_by(F.struct(
        "deleted", *values), "change_id").alias("new")).select(*RATE_KEY, "new.*")
    stored = table.read(partitions=years_of(changes))
    same = F.lit(True)
    for name in values:
        same = same & F.col(name).eqNullSafe(F.col(f"stored_{name}"))
    compared = last.join(stored.select(*RATE_KEY, F.lit(True).alias("known"), *[
        F.col(name).alias(f"stored_{name}") for name in values]), RATE_KEY, "left")
    real = compared.where(F.when(F.col("deleted"), F.col("known").isNotNull()).otherwise(
        F.col("known").isNull() | ~same)).select(*last.columns).checkpoint(eager=True)
    if real.isEmpty():
        return
    touched = real.select(*PAIR, F.year("conversion_date").alias(YEAR)).distinct()
    rest = stored.join(touched, [*PAIR, YEAR], "left_semi").join(
        real.select(*RATE_KEY), RATE_KEY, "left_anti").select(*RATE_TABLE_COLUMNS)
    rows = rest.unionByName(real.where("not deleted").drop("deleted"), allowMissingColumns=True)
    table.write(next_batch(table), with_year(fx.update_averages(rows)), touched)


class RateDeliveries:
    """Deliveries of rates, checked and appended one after the other.

    Only rows whose keys are new are appended. Rejected rows go to a quarantine, each once however
    often it is delivered.
    """

    def __init__(self, store: TableStore, currencies: DataFrame):
        self.store = store
        self.currencies = currencies
        self.rates = PartedTable(store, DELIVERED_RATES, YEAR)
        self.quarantine = PartedTable(store, DELIVERY_QUARANTINE)
        self.counts = PartedTable(store, DELIVERIES)

    def append(self, delivery: DataFrame, batch: int, labels: dict[str, int]) -> None:
        """Append delivery number ``batch`` and store its counts under ``labels``.

        The counts are stored last; a delivery that has them is done and is skipped. One that
        stopped before is done again: parts it has committed stay and don't count as stored.
        """
        if batch in self.counts.batches():
            return
        checkpoint_root(self.store.spark)
        known = self.rates.read(batch, years_of(delivery))
        checked = rate_checks.load_rates(self.currencies, delivery).checked
        if known is None:
            checked = checked.withColumn("known", F.lit(False))
        else:
            checked = checked.join(known.select(*RATE_KEY, F.lit(True).alias("known")),
                                   RATE_KEY, "left").fillna(False, "known")
        counted = Observation()
        passed = F.col("reason").isNull()
        checked = checked.observe(
            counted, F.count(F.lit(1)).alias("delivered"), F.count("reason").alias("rejected"),
            F.count_if(passed & F.col("known")).alias("already_stored"),
            F.count_if(passed & ~F.col("known")).alias("appended")).checkpoint(eager=True)
        counts = counted.get
        if counts["rejected"]:
            rejected = checked.where(~passed).drop("known")
            earlier = self.quarantine.read(batch)
            self.quarantine.write(batch, rejected if earlier is None else rejected.subtract(
                earlier.select(*rejected.columns)))
        if counts["appended"]:
            self.rates.write(batch, with_year(checked.where(passed & ~F.col("known"))))
        before = self.counts.read(batch)
        stored = 0 if before is None else before.agg(F.max("stored_rows")).first()[0]
        row = {**labels, **counts, "stored_rows": stored + counts["appended"]}
        schema = ", ".join(f"{name} {'int' if name in labels else 'long'}" for name in row)
        self.counts.write(batch, self.store.spark.createDataFrame(
            [tuple(row.values())], schema).coalesce(1))

    def report(self) -> DataFrame | None:
        """A row for each delivery: what was delivered, rejected, stored before and appended."""
        counts = self.counts.read()
        return None if counts is None else counts.drop(BATCH)
