"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import checkpointed


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among its neighbours and itself."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    return both.where("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low > least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least.select("high", "least")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """For links (high, low), high > low: each linked node (high) and the smallest node (low)
    of its component, except for the smallest nodes themselves.

    The two steps alternate until nothing changes, which takes a number of rounds logarithmic
    in the number of nodes. Every round is a grouped minimum and a join; only a row count and a
    checksum come to the driver.
    """
    before = None
    links = checkpointed(links.distinct())
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
        now = tuple(state.first())
        if now == before or not now[0]:
            return links
        before = now
        links = checkpointed(_link_smaller(_link_larger(links)))
