"""Continuous ingestion of rate submissions, optionally keeping stored means current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.plans import fx, rate_api, rate_jobs
from ratebook.plans.rate_jobs import SENT_MEANS, YEAR, with_year, years_of
from ratebook.sources.parts import BATCH, PartedTable
from ratebook.sources.schemas import RATE_KEY, RATE_TABLE_COLUMNS
from ratebook.sources.store import TableStore
from ratebook.streaming.common import run_until_caught_up

BEFORE_ALL = -1  # the part that is there before the first micro-batch


class RateIngestStream:
    """Submissions in, status log and accepted rows out, each exactly once.

    Keys accepted in earlier batches count as existing in later ones, so the lowest submission id
    of a key wins across batch boundaries when submissions arrive in id order. Every output of a
    batch is a part of its own (see :mod:`ratebook.sources.parts`): a batch that is replayed after
    a stop keeps what it had committed and adds the rest. A batch reads stored rates of the
    calendar years that it has rates for, no others.
    """

    def __init__(self, spark: SparkSession, workdir: str, currencies: DataFrame,
                 rates: DataFrame, refresh_means: bool = False):
        self.spark = spark
        self.workdir = workdir.rstrip("/")
        self.currencies = currencies
        self.rates = rates
        self.refresh_means = refresh_means
        store = TableStore(spark, self.workdir)
        self.log = PartedTable(store, rate_jobs.STATUS_LOG)
        self.keys = PartedTable(store, "feed_keys", YEAR)
        self.added = rate_jobs.submitted_rates(store)
        self.table = rate_jobs.averaged_rates(store)

    def prepare(self) -> None:
        """Store the feed by year, once: its keys, and its rows with their means if wanted."""
        self.keys.write(BEFORE_ALL, self.rates.select(
            *RATE_KEY, F.year("conversion_date").alias(YEAR)))
        if self.refresh_means:
            self.table.write(BEFORE_ALL, with_year(fx.update_averages(self.rates)))

    def existing(self, years: list[int], batch_id: int) -> DataFrame:
        """Stored keys of the given years, without those that the batch itself added."""
        keys = self.keys.read(partitions=years).select(*RATE_KEY)
        added = self.added.read(batch_id, years)
        return keys if added is None else keys.unionByName(added.select(*RATE_KEY))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id not in self.log.batches():
            years = years_of(rate_api.parse_submissions(batch))
            self.log.write(batch_id, rate_api.ingest(
                batch, self.currencies, self.existing(years, batch_id)).log_with_means(SENT_MEANS))
        rate_jobs.finish_batches(self.log, self.added)
        if self.refresh_means and batch_id not in self.table.batches():
            rate_jobs.refresh_groups(
                self.table, self.added.read().where(F.col(BATCH) == batch_id), batch_id)

    def run(self, submissions_stream: DataFrame) -> None:
        self.prepare()
        run_until_caught_up(submissions_stream, f"{self.workdir}/checkpoint", self.process)

    def status_log(self) -> DataFrame:
        return self.log.read().drop(BATCH, *SENT_MEANS.values())

    def rate_table(self) -> DataFrame:
        return self.table.read().select(*RATE_TABLE_COLUMNS)
