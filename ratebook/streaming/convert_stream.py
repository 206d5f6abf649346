"""Continuous conversion of requests at the nearest-dated rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.plans import fx
from ratebook.session import checkpoint_root
from ratebook.sources.schemas import PAIR
from ratebook.streaming.common import BATCH_COL, run_until_caught_up, write_batch


class ConvertStream:
    """Requests in, one conversion result per request out, exactly once.

    The rate feed is static; each micro-batch is converted with the batch job,
    so results equal a batch conversion of all requests. The mirrored quote
    table is built once per run (checkpointed) rather than once per batch, and a
    batch sorts only the quotes of the pairs it asks for.
    Late ``requested_at`` values change nothing: there is no watermark and no
    event-time state.
    """

    def __init__(self, spark: SparkSession, workdir: str, rates: DataFrame):
        self.spark = spark
        self.workdir = workdir.rstrip("/")
        self.rates = rates
        self.results_path = f"{self.workdir}/results"
        self._quotes: DataFrame | None = None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select(*[F.col(asked).alias(stored) for asked, stored in
                               zip(fx.REQUEST_PAIR, PAIR)]).distinct()
        quotes = self._quotes.join(pairs, PAIR, "left_semi")
        write_batch(fx.convert(batch, self.rates, quotes), self.results_path, batch_id)

    def run(self, requests_stream: DataFrame) -> None:
        checkpoint_root(self.spark)
        self._quotes = fx.quote_table(self.rates).checkpoint(eager=True)
        run_until_caught_up(requests_stream, f"{self.workdir}/checkpoint", self.process)

    def results(self) -> DataFrame:
        return self.spark.read.parquet(self.results_path).drop(BATCH_COL)
