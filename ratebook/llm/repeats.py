"""Removal of passages that an earlier document already holds.

Every window of consecutive words gets a Rabin-Karp hash. Windows are dealt to tasks by their
minimizer, the smallest hash of any short run of words inside the window: equal windows have
equal minimizers, and neighbouring windows mostly share theirs, so they travel together and
their positions need not be stored. Repeats within a batch of documents are settled before the
shuffle, so a passage found in a third of all documents reaches its task once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.common import as_bytes, read_documents

WINDOW_WORDS = 50
MINIMIZER_WORDS = 8
# Words whose windows are hashed at once in a task, and characters of text per minimizer bucket
# (about 400,000 windows, a few MB of hashes).
WORDS_AT_ONCE = 1_000_000
TEXT_PER_BUCKET = 2_500_000
BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
MIX = np.uint64(0xBF58476D1CE4E5B9)

RUNS = "bucket int, id long, text_key long, start int, words int, hashes binary"
SPANS = "id long, text_key long, start int, stop int"


class RollingHash:
    """Rabin-Karp hashes modulo 2**64 of all windows of an array of word hashes."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def windows(self, words: np.ndarray, size: int) -> np.ndarray:
        """One hash for each run of ``size`` words, by its first word."""
        if len(words) >= len(self.powers):
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                steps = np.full(len(words) + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[:len(words)], out=sums[1:])
        count = len(words) - size + 1
        hashes = (sums[size:] - sums[:count]) * self.inverses[:count] * MIX
        return (hashes ^ (hashes >> np.uint64(31))) * MIX


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each run of ``size`` values, by doubling the run."""
    span, least = 1, values
    while 2 * span <= size:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = size - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def runs_of(flags_or_keys: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start; a run also starts wherever ``breaks`` is set."""
    if not len(flags_or_keys):
        return np.empty(0, np.int64)
    first = breaks.copy()
    first[0] = True
    first[1:] |= flags_or_keys[1:] != flags_or_keys[:-1]
    return np.flatnonzero(first)


def seen_earlier(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether another row has the same hash and a smaller id."""
    order = np.lexsort((ids, hashes))
    sorted_hashes, sorted_ids = hashes[order], ids[order]
    starts = runs_of(sorted_hashes, np.zeros(len(order), bool))
    lengths = np.diff(np.append(starts, len(order)))
    earlier = np.empty(len(order), bool)
    earlier[order] = sorted_ids > np.repeat(sorted_ids[starts], lengths)
    return earlier


def _hashed_runs(docs: list[tuple], rolling: RollingHash, window: int,
                 n_buckets: int) -> pa.RecordBatch:
    """The windows of some documents as rows of ``RUNS``.

    Rows with hashes hold neighbouring windows of one bucket that no document here has with a
    smaller id. Rows without hashes are passages that one has: ``words`` from ``start`` on.
    """
    ids, keys, words = zip(*docs)
    lengths = np.array([len(w) for w in words])
    word = np.concatenate(words)
    doc = np.repeat(np.arange(len(docs)), lengths)
    first = np.cumsum(lengths) - lengths
    hashes = rolling.windows(word, window)
    inner = min(MINIMIZER_WORDS, window)
    bucket = sliding_min(rolling.windows(word, inner), window - inner + 1) % np.uint64(n_buckets)
    at = np.flatnonzero(doc[:len(hashes)] == doc[window - 1:])  # windows within one document
    hashes, bucket, doc = hashes[at], bucket[at].astype(np.int64), doc[at]
    doc_ids = np.array(ids, np.int64)
    known = seen_earlier(hashes, doc_ids[doc])
    apart = np.ones(len(at), bool)
    apart[1:] = (doc[1:] != doc[:-1]) | (known[1:] != known[:-1])
    starts = runs_of(np.where(known, -1, bucket), apart)
    counts = np.diff(np.append(starts, len(at)))
    repeated = known[starts]
    own = doc[starts]
    offsets = np.concatenate(([0], np.cumsum(np.where(repeated, 0, counts) * 8)))
    payload = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(hashes[~known])])
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(np.where(repeated, starts % n_buckets, bucket[starts])
                           .astype(np.int32)),
        "id": pa.array(doc_ids[own]), "text_key": pa.array(np.array(keys, np.int64)[own]),
        "start": pa.array((at[starts] - first[own]).astype(np.int32)),
        "words": pa.array((counts + window - 1).astype(np.int32)), "hashes": payload})


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Spans of words (start to stop, from 0) that a document with a smaller id also has.

    ``docs`` has the columns id, text_key and text. A span is made of whole windows of
    ``window`` words; spans of one document can overlap. Rows with null id or text have none.
    """
    docs = docs.where("id IS NOT NULL AND text IS NOT NULL")
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = max(16, size // TEXT_PER_BUCKET)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, digest, waiting, count = RollingHash(), xxhash.xxh64_intdigest, [], 0
        for batch in batches:
            for doc_id, key, text in zip(batch["id"].to_pylist(), batch["text_key"].to_pylist(),
                                         batch["text"].cast(pa.large_binary())):
                words = text.as_py().split()
                if len(words) < window:
                    continue
                waiting.append((doc_id, key, np.array([digest(w) for w in words], np.uint64)))
                count += len(words)
                if count >= WORDS_AT_ONCE:
                    yield _hashed_runs(waiting, rolling, window, n_buckets)
                    waiting, count = [], 0
        if waiting:
            yield _hashed_runs(waiting, rolling, window, n_buckets)

    def settled(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        start, words = rows["start"].to_numpy(), rows["words"].to_numpy()
        ids, keys = rows["id"].to_numpy(), rows["text_key"].to_numpy()
        payload = b"".join(rows["hashes"].to_pylist())
        hashes = np.frombuffer(payload, np.uint64)
        counts = np.array([n or 0 for n in pa.compute.binary_length(rows["hashes"]).to_pylist()],
                          np.int64) // 8
        row = np.repeat(np.arange(len(ids)), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + start[row]
        known = seen_earlier(hashes, ids[row])
        apart = np.ones(len(row), bool)
        apart[1:] = row[1:] != row[:-1]
        starts = runs_of(known, apart)
        lengths = np.diff(np.append(starts, len(row)))
        found = known[starts]
        starts, lengths = starts[found], lengths[found]
        done = counts == 0
        own = row[starts]
        return pa.table({
            "id": np.concatenate((ids[done], ids[own])),
            "text_key": np.concatenate((keys[done], keys[own])),
            "start": np.concatenate((start[done], at[starts])).astype(np.int32),
            "stop": np.concatenate((start[done] + words[done],
                                    at[starts] + lengths + window - 1)).astype(np.int32)})

    return docs.mapInArrow(hashed, RUNS).groupBy("bucket").applyInArrow(settled, SPANS)


def without_spans(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Number of words, number of removed words and the other words joined by one space."""
    words = text.split()
    if not spans:
        return len(words), 0, b" ".join(words)
    kept, stop = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        kept += words[stop:span["start"]]
        stop = max(stop, span["stop"])
    kept += words[stop:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """Id, ``n_words``, ``n_removed`` and ``kept_text`` of each row.

    A word is removed if a run of ``window`` words around it also occurs in a row with a smaller
    id. Repeats within a row, or between rows of the same id, stay. All runs are judged on the
    input texts. A null text has no words; rows with a null id lose and cause nothing.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
    spans = repeated_spans(texts, window).groupBy("id", "text_key").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))

    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [without_spans(text or b"", found)
                for text, found in zip(as_bytes(texts), spans.to_pylist())]
        n_words, n_removed, left = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(left, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept_text"])

    result = F.arrow_udf(kept, "n_words long, n_removed long, kept_text string")
    joined = texts.join(spans, ["id", "text_key"], "left")
    return joined.select(F.col("id").alias(id_col),
                         result.asNondeterministic()("text", "spans").alias("result")).select(
        id_col, "result.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document as repeats of earlier ones, and a digest of the rest."""
    kept = remove_repeats(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2("kept_text", 256).alias("kept_sha256"))
