"""Packed sequences hold every token once, without padding."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratebook.llm import packing

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_str(packing.read_vocabulary())
    found.encode_special_tokens = True
    return found


def check(df, rows, tokenizer, length):
    """Every piece lies where it says, and the pieces of equal ids are all there."""
    pieces = [row.asDict() for row in df.collect()]
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece["sequence_id"], []).append(piece)
    for found in sequences.values():
        at = 0
        for piece in sorted(found, key=lambda piece: piece["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at == found[0]["sequence_length"] and (at & (at - 1)) == 0 and at <= length
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, []).append(
            np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"))
    assert {piece["doc_id"] for piece in pieces} == set(texts)
    for doc_id, encoded in texts.items():
        own = [piece for piece in pieces if piece["doc_id"] == doc_id]
        assert sum(piece["length"] for piece in own) == sum(map(len, encoded))
        for piece in own:
            start, end = piece["start"], piece["start"] + piece["length"]
            assert any(len(ids) == piece["doc_tokens"] and
                       zlib.crc32(ids[start:end].tobytes()) == piece["ids_crc32"]
                       for ids in encoded)


def test_pieces_of_odd_documents(spark, tokenizer):
    """Null, empty and long texts, equal ids, a null id, special tokens, other columns."""
    rows = [(i, f"number {i} " * (i % 37)) for i in range(200)]
    rows += [(1000, None), (1001, ""), (1002, "word " * 5000), (1003, "<|endoftext|> é 日本 😀"),
             (1004, "same"), (1004, "same"), (None, "no id"), (1005, "a" + " " * 60000 + "b")]
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows],
                                 SCHEMA + ", start int, document string").repartition(5)
    check(packing.packed_sequences(docs, length=64, n_open=4), rows, tokenizer, 64)


def test_sequences_are_full_but_for_a_few(spark, tokenizer):
    rows = [(i, "some words of a made-up text " * (1 + i % 11)) for i in range(500)]
    packed = packing.packed_sequences(spark.createDataFrame(rows, SCHEMA).repartition(3), length=128)
    check(packed, rows, tokenizer, 128)
    short = packed.where("sequence_length < 128").select("sequence_id").distinct().count()
    assert short <= 7


def test_empty_table(spark):
    packed = packing.packed_sequences(spark.createDataFrame([], SCHEMA))
    assert packed.count() == 0 and packed.columns[:3] == ["doc_id", "start", "length"]
