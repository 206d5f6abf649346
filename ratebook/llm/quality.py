"""Quality rules: word counts and compression bands.

Repetitive text compresses too well and encoded or random text too badly. How well clean prose
compresses depends on its length, so each length has its own band of accepted ratios. The
whole text and fixed chunks of it are judged; chunks catch a document that is half junk.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain, repeat

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.common import WORD_SEPARATORS, as_bytes, read_documents

# (smallest size in bytes, lowest and highest accepted compressed/raw ratio). The lows lie just
# under the ratios of prose labelled good, the highs above them; under 256 bytes the frame of
# the compressed format dominates and only the base rules decide. From 64 KB on the lows lie a
# tenth under the least ratio of clean English, French, German and Spanish prose, as long texts
# that repeat themselves fall far below it.
COMPRESSION_BANDS = (
    (0, 0.0, 9.0),
    (256, 0.500, 0.95),
    (512, 0.480, 0.80),
    (1024, 0.450, 0.70),
    (2048, 0.438, 0.60),
    (4096, 0.418, 0.55),
    (8192, 0.402, 0.52),
    (16384, 0.392, 0.50),
    (32768, 0.383, 0.49),
    (65536, 0.355, 0.49),
    (131072, 0.350, 0.49),
    (262144, 0.340, 0.49),
    (1048576, 0.337, 0.49),
)
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

QUALITY = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, ratio double, bad_chunks double, base_failed boolean, "
           "kept boolean")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in a run of ``window`` words that the text holds twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered = bytearray(len(words))
    mark = b"\1" * window
    for start, run in enumerate(runs):
        if counts[run] > 1:
            covered[start:start + window] = mark
    return covered.count(1)


def in_band(size: int, compressed: int, bands: tuple) -> bool:
    """Whether a text of ``size`` bytes compresses as text of its length should."""
    low, high = next((low, high) for least, low, high in reversed(bands) if size >= least)
    return low * size <= compressed <= high * size


def judge(text: bytes, compressor: zstandard.ZstdCompressor, bands: tuple = COMPRESSION_BANDS,
          chunk_bytes: int = CHUNK_BYTES, max_bad_chunks: float = MAX_BAD_CHUNKS) -> tuple:
    """The counts and verdict of one text, in the order of ``QUALITY``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeated = repeated_words(words)
    base_failed = (len(words) < MIN_WORDS
                   or 100 * n_repeated > MAX_REPEATED_PERCENT * len(words))
    size = len(text)
    compressed = len(compressor.compress(text)) if size else 0
    chunks = [text[i:i + chunk_bytes] for i in range(0, size, chunk_bytes)]
    bad = (sum(not in_band(len(c), len(compressor.compress(c)), bands) for c in chunks)
           if len(chunks) > 1 else 0)
    bad_share = bad / len(chunks) if chunks else 0.0
    fits = in_band(size, compressed, bands) and bad_share <= max_bad_chunks
    return (len(words), len(text.translate(None, WORD_SEPARATORS).decode("utf-8", "replace")),
            size - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), n_repeated,
            compressed / size if size else 0.0, bad_share, base_failed, fits and not base_failed)


def with_quality(docs: DataFrame, text_col: str = "text", into: str = "quality",
                 bands: tuple = COMPRESSION_BANDS, chunk_bytes: int = CHUNK_BYTES,
                 max_bad_chunks: float = MAX_BAD_CHUNKS) -> DataFrame:
    """Add the struct column ``into`` with each text's counts, ratios and verdict.

    A text is kept if it has at least 50 words, at most half of them in repeated runs of three
    words, its compression ratio lies in the band of its length and at most ``max_bad_chunks``
    of its chunks lie outside theirs. A null counts as an empty text, which is not kept. An
    input column named ``into`` is replaced; all other columns and rows stay.
    """

    def scores(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=3)
        rows = [judge(text or b"", compressor, bands, chunk_bytes, max_bad_chunks)
                for text in as_bytes(texts)]
        names = [field.split()[0] for field in QUALITY.split(", ")]
        kinds = chain(repeat(pa.int64(), 5), repeat(pa.float64(), 2), repeat(pa.bool_(), 2))
        columns = zip(*rows) if rows else repeat(())
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, kinds)], names)

    # Nondeterministic: a filter on the verdict must not make Spark compute the column twice.
    score = F.arrow_udf(scores, QUALITY).asNondeterministic()
    return docs.withColumn(into, score(F.col(text_col)))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, with their columns."""
    scored = with_quality(docs, text_col, into="__quality")
    return scored.where("__quality.kept").drop("__quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, compression ratios and verdict of every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return with_quality(docs).select("doc_id", "quality.*")
