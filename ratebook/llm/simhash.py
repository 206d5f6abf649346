"""Near-duplicate groups by SimHash fingerprints within a few bits of each other.

Two fingerprints at most ``2 h`` bits apart have a common variant at most ``h`` bits from each.
So every fingerprint emits all its variants within ``h`` bits, and fingerprints that share a
variant are linked. The variants are not shuffled one by one: they are dealt by their first
bits, a fingerprint is sent once to each leading pattern its variants can have, and the task of
that pattern forms the variants there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.common import as_bytes, checkpointed, read_documents
from ratebook.llm.components import component_roots

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Fingerprints per leading pattern that the pattern's length aims at, and variants that a task
# holds in memory at once.
FINGERPRINTS_PER_PATTERN = 1000
VARIANTS_IN_MEMORY = 2_000_000
# Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is set if over half of its shingle hashes set it.

    A-Z are lower-cased and words joined by one space. A text shorter than a shingle is one
    shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(last), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[start:end], HASH_SEED) for start, end in
                           zip(starts[at:at + HASHES_AT_ONCE].tolist(),
                               last[at:at + HASHES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(last)).tolist())


def with_fingerprint(docs: DataFrame, text_col: str = "text", into: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of each text as a signed 64-bit column; a null gives 0."""

    def hashes(texts: pa.Array) -> pa.Array:
        found = [fingerprint(text or b"", shingle_words) for text in as_bytes(texts)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn(
        into, F.arrow_udf(hashes, "long").asNondeterministic()(F.col(text_col)))


@lru_cache(maxsize=256)
def flips(bits: int, most: int) -> np.ndarray:
    """Every mask of at most ``most`` set bits among the lowest ``bits``, fewest first."""
    return np.array([sum(1 << bit for bit in chosen) for count in range(most + 1)
                     for chosen in combinations(range(bits), count)], np.uint64)


def _roots(links: np.ndarray, size: int) -> np.ndarray:
    """The smallest node of each node's component, for an array of (node, node) links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[links[:, 0]], root[links[:, 1]])
        new = root.copy()
        np.minimum.at(new, root[links[:, 0]], low)
        np.minimum.at(new, root[links[:, 1]], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _shared_variants(keys: np.ndarray, pattern: int, lead: int, reach: int) -> np.ndarray:
    """Pairs of positions in ``keys`` that share a variant starting with ``pattern``.

    For each variant only neighbours in its list of keys are paired, which links all of them.
    """
    found = np.unique(np.concatenate([np.empty(0, np.int64), *_variant_pairs(
        keys, np.arange(len(keys)), pattern, lead, reach)]))
    return np.stack([found // max(len(keys), 1), found % max(len(keys), 1)], axis=1)


def _variant_pairs(keys: np.ndarray, near: np.ndarray, pattern: int, lead: int,
                   reach: int) -> Iterator[np.ndarray]:
    """The pairs among the positions ``near``, each as one number, with repeats.

    Where there are too many variants to hold, each half of the pattern is done by itself: it has
    one more bit, and no variant belongs to both, so each is made once however many there are.
    """
    rest = BITS - lead
    spent = np.bitwise_count((keys[near] >> np.uint64(rest)) ^ np.uint64(pattern)) if lead else \
        np.zeros(len(near), np.uint8)
    near, spent = near[spent <= reach], spent[spent <= reach]
    if len(near) < 2:
        return
    counts = np.bincount(spent, minlength=reach + 1)
    sizes = [sum(comb(rest, n) for n in range(reach - used + 1)) for used in range(reach + 1)]
    if counts @ sizes > VARIANTS_IN_MEMORY and rest:
        for bit in (0, 1):
            yield from _variant_pairs(keys, near, pattern << 1 | bit, lead + 1, reach)
        return
    tails = keys[near] & np.uint64((1 << rest) - 1)
    variants, owners = [], []
    for used in range(reach + 1):
        mine, mask = np.flatnonzero(spent == used), flips(rest, reach - used)
        variants.append((tails[mine, None] ^ mask).ravel())
        owners.append(np.repeat(near[mine], len(mask)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant, kind="stable")
    variant, owner = variant[order], owner[order]
    same = variant[1:] == variant[:-1]
    yield np.unique(owner[:-1][same] * len(keys) + owner[1:][same])


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (high, low) that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per distinct fingerprint: ``fingerprint`` and a unique ``node``. Each
    pair within the distance is connected, directly or over others that are within it too.
    """
    if max_distance % 2 or not 0 < max_distance < BITS:
        raise ValueError(f"the bit distance must be even and positive, not {max_distance}")
    reach = max_distance // 2
    count = prints.count()
    lead = max(1, int(np.ceil(np.log2(max(count, 1) / FINGERPRINTS_PER_PATTERN + 1))))
    patterns = F.array(*[F.lit(int(mask)) for mask in flips(lead, reach)])
    dealt = prints.select("fingerprint", "node", F.explode(patterns).alias("mask")).select(
        F.shiftrightunsigned("fingerprint", BITS - lead).bitwiseXOR(F.col("mask"))
        .alias("pattern"), "fingerprint", "node")

    def linked(key: tuple, rows: pa.Table) -> pa.Table:
        keys = rows["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
        nodes = rows["node"].to_numpy()
        order = np.argsort(nodes)
        keys, nodes = keys[order], nodes[order]
        pairs = _shared_variants(keys, key[0].as_py(), lead, reach)
        apart = np.bitwise_count(keys[pairs[:, 0]] ^ keys[pairs[:, 1]])
        root = _roots(pairs[apart <= max_distance], len(nodes))
        moved = root != np.arange(len(nodes))
        return pa.table({"high": nodes[moved], "low": nodes[root[moved]]})

    return dealt.groupBy("pattern").applyInArrow(linked, "high long, low long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's id, ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Texts link when their fingerprints differ in at most ``max_distance`` bits; groups are the
    connected components. Texts without words and nulls share fingerprint 0. Each row of a
    repeated id follows its own text; rows with a null id have a fingerprint but no component.
    """
    printed = checkpointed(with_fingerprint(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        "text", "fingerprint", shingle_words).select("id", "fingerprint"))
    prints = checkpointed(printed.groupBy("fingerprint").agg(F.min("id").alias("node"))
                          .where("node IS NOT NULL"))
    roots = component_roots(fingerprint_links(prints, max_distance).where("high > low"))
    classes = prints.join(roots, prints["node"] == roots["high"], "left").select(
        "fingerprint", F.coalesce("low", "node").alias("component"))
    return printed.join(classes, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint",
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = SHINGLE_WORDS,
                           max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group.

    Rows with a null id are kept; rows that repeat an id with the same group are all kept.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_distance)
    dropped = groups.where(f"component_id < `{id_col}`").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
