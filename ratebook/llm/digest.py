"""Document fingerprints: a quartile digest of hashed byte triplets, and how alike two are.

Every three neighbouring bytes are hashed into one of 512 buckets. The digest says in which
quartile of all bucket counts each bucket lies, and how long the text is, so it is short, hardly
changed by small edits, and comparable without the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import as_bytes

BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
TRIPLET_WEIGHTS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
BYTES_AT_ONCE = 1 << 20
LENGTH_STEP = 1.2  # ratio of the lengths that neighbouring length codes stand for
# A bucket in the lowest quartile of one text and the highest of the other counts double; the
# mean over all buckets is 1.5 to 2 for unrelated texts, where likeness ends.
BUCKET_SCORES = np.array([0, 1, 2, 6], np.float64)
SCORE_BOUND = 2.0
LENGTH_SCORE = 0.02


def digest(text: bytes) -> str:
    """Two hexadecimal digits for the length, then one for every two buckets' quartiles."""
    data = np.frombuffer(text, np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(len(data) - 2, 0), BYTES_AT_ONCE):
        part = data[at:at + BYTES_AT_ONCE + 2].astype(np.uint32)
        mixed = (part[:-2] * TRIPLET_WEIGHTS[0] ^ part[1:-1] * TRIPLET_WEIGHTS[1]
                 ^ part[2:] * TRIPLET_WEIGHTS[2])
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quartiles @ np.array([64, 16, 4, 1], np.uint8)
    length = min(255, round(np.log(len(text) + 1) / np.log(LENGTH_STEP)))
    return bytes([length, *packed.tolist()]).hex()


def likeness_of(first: list[str], second: list[str]) -> np.ndarray:
    """The likeness, 0 to 1, of each digest in ``first`` to the one beside it in ``second``."""
    one, two = (np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(len(side), -1)
                for side in (first, second))
    score = LENGTH_SCORE * np.abs(one[:, 0].astype(np.int64) - two[:, 0])
    for shift in range(0, 8, 2):
        apart = np.abs((one[:, 1:] >> shift & 3).astype(np.int8) - (two[:, 1:] >> shift & 3)
                       .astype(np.int8))
        score += BUCKET_SCORES[apart].sum(axis=1) / BUCKETS
    return 1 - np.minimum(score, SCORE_BOUND) / SCORE_BOUND


def with_digest(docs: DataFrame, text_col: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add each text's digest; a null has the digest of an empty text, equal texts equal ones."""

    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([digest(text or b"") for text in as_bytes(texts)], pa.string())

    return docs.withColumn(
        into, F.arrow_udf(digests, "string").asNondeterministic()(F.col(text_col)))


def likeness(first: str | Column, second: str | Column) -> Column:
    """How alike the texts of two digest columns are: 1 for equal digests, 0 for unrelated
    texts, null if either digest is null."""

    def compared(one: pa.Array, two: pa.Array) -> pa.Array:
        pairs = list(zip(one.to_pylist(), two.to_pylist()))
        known = [i for i, pair in enumerate(pairs) if None not in pair]
        found = np.full(len(pairs), np.nan)
        if known:
            found[known] = likeness_of([pairs[i][0] for i in known], [pairs[i][1] for i in known])
        return pa.array(found, from_pandas=True)

    return F.arrow_udf(compared, "double")(first, second)
