"""Continuous exact rate lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.plans import rate_api
from ratebook.plans.rate_jobs import YEAR, with_year, years_of
from ratebook.sources.parts import BATCH, PartedTable
from ratebook.sources.store import TableStore
from ratebook.streaming.common import run_until_caught_up


class LookupStream:
    """Lookups in, answers out, each lookup answered once.

    The feed is stored by calendar year once; a micro-batch reads the years it asks for. Its
    answers are one part, so a replayed batch doesn't answer again.
    """

    def __init__(self, spark: SparkSession, workdir: str, rates: DataFrame):
        self.spark = spark
        self.workdir = workdir.rstrip("/")
        self.rates = rates
        store = TableStore(spark, self.workdir)
        self.feed = PartedTable(store, "feed", YEAR)
        self.answered = PartedTable(store, "answers")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.answered.write(batch_id, rate_api.lookup(
            batch, self.feed.read(partitions=years_of(batch))))

    def run(self, lookups_stream: DataFrame) -> None:
        self.feed.write(0, with_year(self.rates))
        run_until_caught_up(lookups_stream, f"{self.workdir}/checkpoint", self.process)

    def answers(self) -> DataFrame:
        return self.answered.read().drop(BATCH)
