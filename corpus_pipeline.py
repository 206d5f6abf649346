"""From raw documents to tokens: quality, near duplicates, private data, mixing, encoding.

    run(spark, "/data/tables")

Each stage works on all rows that the stage before it kept, written as Parquet in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import bpe, mixing, quality, simhash, surrogates
from ratebook.llm.common import read_documents
from ratebook.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_distance=4)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced in their texts."""
    replaced = surrogates.replace_private(docs, into="__private")
    return replaced.withColumns({"text": F.col("__private.text"),
                                 "n_chars": F.length("__private.text").cast("long")}
                                ).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that languages have their target shares; each stays at least once."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rates = mixing.mixing_rates(docs, mixing.labelled_domains(docs, labels), mixing.LANGUAGES,
                                least=1.0)
    return mixing.mixed(docs, rates)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document, packed as unsigned 32-bit integers."""
    return bpe.with_tokens(docs).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents in ``sf_dir``; each result is written and reread.

    A stage's files are removed once the next one has written its own. Null and empty texts fail
    the quality rules, so they are not in the result; neither are copies of a text, but mixing can
    repeat a document. An empty table gives an empty result.
    """
    docs = read_documents(spark, sf_dir)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = None
    for number, (_, stage) in enumerate(STAGES):
        written = folder.suffix(f"/{number}")
        stage(spark, docs, sf_dir).write.parquet(written.toString())
        if before is not None:
            files.delete(before, True)
        docs, before = spark.read.parquet(written.toString()), written
    return docs
