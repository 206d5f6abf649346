"""Merkle manifests beside a tree built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ratebook.llm.manifest import folded, merkle_manifest, row_digest, with_places

SCHEMA = "doc_id long, source string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[at:at + 16])) for at in range(0, len(nodes), 16)]
    return nodes[0]


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest("doc_id", "text"))
    return merkle_manifest(docs).withColumn("verified", folded("leaf") == F.col("root"))


def expected_root(rows):
    def leaf(row):
        return sha("".join("-" if value is None else f"{len(str(value).encode())}:{value}"
                           for value in (row[0], row[2])))
    groups = {}
    for row in sorted({row for row in rows if row[0] is not None}, key=lambda row: row[0]):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    return root_of([root_of(groups[name]) for name in names])


@pytest.mark.parametrize("rows", [
    [(7, "a", "one")],
    [(i, "a", "x") for i in range(17)],
    # Negative, far apart and huge ids; a null, an empty and a long source; lone rows.
    [(i * 37 - 500, "hot", f"é{i}") for i in range(300)]
    + [(-(2 ** 63), "b", None), (2 ** 63 - 1, "b", ""), (2 ** 40, "b", "x" * 100000),
       (5, None, "n"), (6, "", "e"), (9, "é" * 300, "l")],
])
def test_root_and_proofs(spark, rows):
    result = manifest(spark, rows).collect()
    assert len(result) == len(rows)
    assert {row["root"] for row in result} == {expected_root(rows)}
    assert all(row["verified"] for row in result)


def test_repeated_and_missing_ids(spark):
    """Exact repeats count once; of different rows with one id one is in the manifest."""
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (3, "a", "p"), (3, "a", "q"),
            (None, "a", "z")]
    result = manifest(spark, rows).collect()
    found = sorted((row["doc_id"] or 0, row["text"], row["verified"]) for row in result)
    assert [row[2] for row in found if row[0] in (1, 2)] == [True] * 3
    assert sorted(row[2] for row in found if row[0] == 3) == [False, True]
    assert [row[2] for row in found if row[0] == 0] == [None]


def test_places_equal_ranks(spark):
    ids = [(group, i * step + start) for group, start, step in
           (("a", -100, 1), ("b", 2 ** 33, 65536), ("c", -(2 ** 62), 2 ** 54)) for i in range(200)]
    places = with_places(spark.createDataFrame(ids, "group string, id long")).collect()
    for name in "abc":
        own = sorted((row["id"], row["place"], row["n"]) for row in places if row["group"] == name)
        assert [row[1:] for row in own] == [(i, 200) for i in range(200)]


def test_empty_table(spark):
    assert manifest(spark, []).count() == 0
