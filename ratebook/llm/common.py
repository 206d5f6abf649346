"""Reading documents and splitting their texts into words."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratebook.session import checkpoint_root

# The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
# bytes.split() without arguments splits at exactly these.
WORD_SEPARATORS = b" \t\n\v\f\r"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def as_bytes(texts: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text; None for a null."""
    return texts.cast(pa.large_binary()).to_pylist()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps reread it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
