"""Dealing documents into shards of nearly equal bytes, tokens and rows.

Equal texts form a group that stays in one shard. Small groups are bundled by the hash of their
text, so the packing on the driver handles a bounded number of units however many documents
there are: bundles, and the few groups that are large on their own. Only a group larger than a
whole shard is split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.llm.common import checkpointed, read_documents

SHARDS = 8
BUNDLES = 8192
# Share of a shard from which a group is packed on its own, and the share that the pieces of a
# group larger than a shard keep under.
LARGE_SHARE = 1 / 256
PIECE_SHARE = 1 / 8
ROWS_PER_BLOCK = 20_000
LOADS = ("size", "tokens", "rows")
WORD = r"[^ \t\n\x0B\f\r]+"


def pack(loads: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each unit, for an array with a row of loads per unit.

    Units are taken by size, the largest first. Each goes where the dot product of its loads
    with the room left is highest, among the shards that have room for it if there are any.
    """
    shares = loads / np.maximum(loads.sum(axis=0), 1)
    room = np.full((n_shards, loads.shape[1]), 1 / n_shards)
    placed = np.empty(len(loads), np.int64)
    for unit in np.argsort(-shares.max(axis=1), kind="stable"):
        score = room @ shares[unit]
        fits = (room >= shares[unit]).all(axis=1)
        placed[unit] = shard = np.argmax(np.where(fits | ~fits.any(), score, -np.inf))
        room[shard] -= shares[unit]
    return placed


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, which counts the rows of each shard from 0 without gaps.

    Rows are numbered within hashed blocks, whose first numbers come from the blocks' counts.
    """
    n_blocks = rows.count() // ROWS_PER_BLOCK + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("id")
    numbered = rows.withColumn("place", F.row_number().over(within))
    return numbered.join(firsts, ["shard", "block"]).withColumn(
        "slot", F.col("first") + F.col("place") - 1)


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  n_shards: int = SHARDS) -> DataFrame:
    """Id, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard`` and ``slot`` per row.

    Equal texts share a shard unless they are more than one shard's part of the bytes, tokens or
    rows. Null texts have size 1, checksum 0 and form a group. Rows that repeat an id are placed like
    any others; a null id is kept.
    """
    text = F.col(text_col)
    rows = checkpointed(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1)
        .cast("long").alias("size"),
        (F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)) + 1).alias("tokens"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"), F.xxhash64(text).alias("group")))
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
            F.count("*").alias("rows")]
    totals = rows.agg(*sums).first()
    groups = rows.groupBy("group").agg(*sums)
    share = F.greatest(*[F.col(load) * n_shards / F.lit(max(totals[load] or 0, 1))
                         for load in LOADS])
    # At most n_shards / LARGE_SHARE groups for each kind of load.
    pieces = F.when(share > 1, F.least(F.ceil(share / PIECE_SHARE), "rows")).otherwise(1)
    large = groups.select("group", pieces.alias("pieces"), share.alias("share")).where(
        F.col("share") > LARGE_SHARE)
    large = rows.sparkSession.createDataFrame(
        [(row["group"], row["pieces"]) for row in large.collect()], "group long, pieces long")
    own = F.pmod(F.xxhash64("id", F.lit("piece")), F.col("pieces"))
    units = rows.join(F.broadcast(large), "group", "left").withColumn(
        "unit", F.when(F.col("pieces").isNull(), F.struct(
            F.pmod("group", F.lit(BUNDLES)).alias("key"), F.lit(-1).cast("long").alias("piece")))
        .otherwise(F.struct(F.col("group").alias("key"), own.alias("piece"))))
    loads = units.groupBy("unit").agg(*sums).orderBy("unit").collect()
    shards = pack(np.array([[row[load] for load in LOADS] for row in loads], float)
                  .reshape(-1, len(LOADS)), n_shards)
    placed = rows.sparkSession.createDataFrame(
        [(tuple(row["unit"]), int(shard)) for row, shard in zip(loads, shards)],
        "unit struct<key long, piece long>, shard int")
    return _numbered(units.join(F.broadcast(placed), "unit")).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal size."""
    return assign_shards(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
