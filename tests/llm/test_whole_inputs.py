"""Nothing is cut, dropped or split that need not be; columns may have any names."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.llm import mixing, sharding, simhash, surrogates, toxicity


def test_equal_texts_share_a_shard_if_they_fit(spark):
    """Groups of 16 nulls, of 12 % of all bytes, and one too large for a shard."""
    rows = [(i, f"text {i} " * 20) for i in range(400)] + [(1000 + i, None) for i in range(16)]
    rows += [(2000 + i, "copied words " * 14) for i in range(60)]
    rows += [(3000 + i, "far too often " * 13) for i in range(200)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    shards = {low: {row["shard"] for row in found if low <= row["doc_id"] < low + 1000}
              for low in (1000, 2000, 3000)}
    assert len(shards[1000]) == len(shards[2000]) == 1 < len(shards[3000])
    sizes = np.bincount([row["shard"] for row in found], [row["size"] for row in found])
    assert sizes.max() < 1.1 * sizes.mean()


def test_missed_targets_are_reported(spark):
    docs = spark.createDataFrame([(i, "some words here", "en") for i in range(20)],
                                 "doc_id long, text string, lang string")
    labelled = docs.select("doc_id", F.col("lang").alias("domain"))
    with pytest.warns(UserWarning, match="from its target"):
        mixing.mixing_rates(docs, labelled, {"en": 0.5, "de": 0.5}).collect()


def test_fingerprints_of_one_template_take_time_in_proportion():
    """Fingerprints that share their first 40 bits, each within reach of others."""
    def seconds(count):
        rng = np.random.default_rng(1)
        keys = np.unique(rng.integers(0, 1 << 24, count, dtype=np.uint64))
        start = time.process_time()
        simhash._shared_variants(keys, 0, 8, 2)
        return time.process_time() - start

    seconds(1000)
    assert seconds(16000) < 8 * seconds(4000) + 0.5


def test_all_mentions_of_a_titled_name(spark):
    """Made-up people and account numbers; the columns have names that the job might use."""
    texts = ["Mrs Clara Jensen called. Then Clara left and Jensen wrote.",
             "pay to DE89 3704 0044 0532 0130 00 or GB29NWBK60161331926819, not AB12 CDEF GHIJ KLMN",
             "Nobody named Clara has a title here"]
    docs = spark.createDataFrame([(i, text, "a", "b", "c") for i, text in enumerate(texts)],
                                 "id long, text string, text_key string, retries string, row string")
    result = surrogates.replace_private(docs, key=b"test")
    assert result.columns == [*docs.columns, "private"]
    rows = {row["id"]: row["private"]["text"] for row in result.collect()}
    first, last = re.match(r"Mrs (\w+) (\w+) called\.", rows[0]).groups()
    assert rows[0] == f"Mrs {first} {last} called. Then {first} left and {last} wrote."
    assert not re.search("Clara|Jensen", rows[0]) and rows[2] == texts[2]
    german, british = re.match(r"pay to (DE\d\d(?: \d{4}){4} \d\d) or (GB\d\d[A-Z]{4}\d{14}), "
                               r"not AB12 CDEF GHIJ KLMN$", rows[1]).groups()
    for number, real in ((german, "3704 0044"), (british, "60161331")):
        number = number.replace(" ", "")
        assert real not in rows[1]
        assert int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def test_learning_from_whole_texts(spark):
    """Made-up insults that stand far behind in long texts, after many other sentences."""
    filler = "a calm sentence about the weather in the north. " * 40
    rows = [(i, f"{filler} you {('zorgle', 'blatzer')[i % 2]} fool. " if i % 4 == 0 else filler,
             int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.fit_tagger(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(docs, tagger).collect()
    assert all((row["toxicity"]["score"] > 0.5) == row["toxic"] for row in scored)
