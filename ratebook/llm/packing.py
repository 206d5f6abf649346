"""Fixed-length token sequences for training, filled from documents with hardly any padding.

Each task packs the documents it reads and keeps a fixed number of sequences open. What a
document has left after its full-length pieces goes where it fits best. If it fits nowhere, its
beginning fills up the fullest open sequence, which is then done. So only what is open when a
task ends is left over; those leftovers are merged in a second, much smaller step. Its last rest
is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratebook.llm.bpe import SPLIT_PATTERN
from ratebook.llm.common import checkpointed, read_documents

VOCABULARY = "byte_bpe_50k.json"
END_TOKEN = 0  # follows each document
SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 64
# Leftovers of so many tasks, each shorter than one sequence, are merged in one task.
TASKS_MERGED = 1024
# Sequence numbers: the packing task in the upper bits, its sequences in the lower ones. Merging
# tasks come after all others.
NUMBER_BITS = 33
FIRST_MERGING_TASK = 1 << 29
# The fast encoder can't read longer runs of white space.
LONG_GAP = re.compile(r"\s{50000}")

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_length int")


class TextEncoder:
    """Token ids of texts by a byte-level BPE vocabulary in the tokenizers library's JSON format.

    The tiktoken library gives the same ids as that library in a fifth of the time.
    """

    def __init__(self, vocabulary: str) -> None:
        self.vocabulary = vocabulary
        # The format writes each byte as one visible character: itself, or the next free one
        # from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in visible]
        as_byte = {chr(byte): byte for byte in visible}
        as_byte.update((chr(256 + i), byte) for i, byte in enumerate(hidden))
        loaded = json.loads(vocabulary)
        special = {token["content"] for token in loaded["added_tokens"]}
        ranks = {bytes(map(as_byte.__getitem__, token)): rank
                 for token, rank in loaded["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens in it are ordinary text."""
        if len(text) >= 50000 and LONG_GAP.search(text):
            slow = Tokenizer.from_str(self.vocabulary)
            slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of a vocabulary, built once in each Python worker."""
    return TextEncoder(vocabulary)


class Packer:
    """Places pieces of documents in sequences of one task.

    A piece is (document, start, ids, tokens of the document). Finished sequences are handed to
    ``emit`` with their number and pieces.
    """

    def __init__(self, length: int, n_open: int, emit: Callable[[int, list], None]) -> None:
        self.length, self.n_open, self.emit = length, n_open, emit
        self.free: list[tuple[int, int]] = []  # (free places, number) of open sequences, ascending
        self.pieces: dict[int, list] = {}
        self.number = 0

    def done(self, number: int, pieces: list) -> None:
        self.emit(number, pieces)

    def open_with(self, piece: tuple) -> None:
        """Start a sequence with a piece."""
        room = self.length - len(piece[2])
        if room:
            insort(self.free, (room, self.number))
            self.pieces[self.number] = [piece]
        else:
            self.done(self.number, [piece])
        self.number += 1

    def put(self, at: int, piece: tuple) -> None:
        """Add a piece to the open sequence at a place of ``free``."""
        room, number = self.free.pop(at)
        self.pieces[number].append(piece)
        if room > len(piece[2]):
            insort(self.free, (room - len(piece[2]), number))
        else:
            self.done(number, self.pieces.pop(number))

    def add(self, piece: tuple) -> None:
        """Place a piece of any length."""
        document, start, ids, total = piece
        while len(ids) >= self.length:
            self.open_with((document, start, ids[:self.length], total))
            start, ids = start + self.length, ids[self.length:]
        if not len(ids):
            return
        at = bisect_left(self.free, (len(ids), 0))
        if at < len(self.free):
            self.put(at, (document, start, ids, total))
            return
        if len(self.free) == self.n_open:
            room = self.free[0][0]
            self.put(0, (document, start, ids[:room], total))
            start, ids = start + room, ids[room:]
        self.open_with((document, start, ids, total))

    def close(self) -> list[tuple]:
        """Fill up the open sequences from the emptiest ones; what is left is shorter than one."""
        while sum(self.length - room for room, _ in self.free) >= self.length:
            _, emptiest = self.free.pop()
            for document, start, ids, total in self.pieces.pop(emptiest):
                while len(ids) and self.free:
                    room = self.free[0][0]
                    self.put(0, (document, start, ids[:room], total))
                    start, ids = start + room, ids[room:]
                if len(ids):
                    self.open_with((document, start, ids, total))
        return [piece for _, number in self.free for piece in self.pieces[number]]


def emitted_rows(rows: list, task: int) -> Callable[[int, list], None]:
    """A function that adds a row for each piece of a finished sequence to ``rows``."""
    def emit(number: int, pieces: list) -> None:
        offset, length = 0, sum(len(piece[2]) for piece in pieces)
        for document, start, ids, total in pieces:
            rows.append((document, start, len(ids), zlib.crc32(ids), total,
                         task << NUMBER_BITS | number, offset, length, None, None))
            offset += len(ids)
    return emit


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content; by default that of the folder ``TOKENIZER_DIR`` (1.5 MB)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY),
              encoding="utf-8") as file:
        return file.read()


def packed_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     length: int = SEQUENCE_TOKENS, n_open: int = OPEN_SEQUENCES,
                     vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    A document's tokens and one end token are spread over one or more pieces; ``start`` counts
    its tokens before the piece, ``offset`` the sequence's. All sequences are full but for the
    last of each merging task, whose lengths are powers of two. ``length`` must be one too.

    A null text is an empty one: its only token is the end token. Repeated and null ids are kept,
    row by row. Columns other than the id and the text are not read. Packing depends on the order
    of the rows in the files, so the pieces are checkpointed before they are used twice.
    """
    content = read_vocabulary(vocabulary)
    rows = docs.select(F.col(id_col).alias("document"), F.col(text_col).alias("text"))
    id_type = rows.schema["document"].dataType.simpleString()
    schema = f"document {id_type}, {PIECES}, ids binary, merged_by int"

    def table(found: list) -> pa.RecordBatch:
        columns = list(zip(*found)) if found else [()] * len(arrow_schema)
        return pa.record_batch([pa.array(column, field.type)
                                for column, field in zip(columns, arrow_schema)], arrow_schema)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, found = TaskContext.get().partitionId(), []
        encode = text_encoder(content).encode
        packer = Packer(length, n_open, emitted_rows(found, task))
        for batch in batches:
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END_TOKEN))
                packer.add((document, 0, ids, len(ids)))
            yield table(found)
            found.clear()
        left = packer.close()
        yield table(found + [(document, start, len(ids), None, total, None, None, None,
                              ids.tobytes(), task // TASKS_MERGED)
                             for document, start, ids, total in left])

    def merge(leftovers: pa.Table) -> pa.Table:
        task, found = FIRST_MERGING_TASK + leftovers["merged_by"][0].as_py(), []
        emit = emitted_rows(found, task)
        packer = Packer(length, 1, emit)
        names = ["document", "start", "ids", "doc_tokens"]
        for document, start, ids, total in zip(*(leftovers[name].to_pylist() for name in names)):
            packer.add((document, start, np.frombuffer(ids, "<u4"), total))
        rest, size = packer.close(), length
        number = packer.number
        while rest:
            size //= 2
            if sum(len(piece[2]) for piece in rest) >= size:
                rest, taken = split_pieces(rest, size)
                emit(number, taken)
                number += 1
        return pa.Table.from_batches([table(found)])

    arrow_schema = pa_schema(docs.sparkSession, schema)
    packed = checkpointed(rows.mapInArrow(pack, schema))
    merged = packed.where("ids is not null").groupBy("merged_by").applyInArrow(merge, schema)
    return packed.where("ids is null").union(merged).drop("ids", "merged_by").withColumnRenamed(
        "document", id_col)


def split_pieces(pieces: list[tuple], size: int) -> tuple[list[tuple], list[tuple]]:
    """What is left of the pieces without their first ``size`` tokens, and those tokens' pieces."""
    taken, left = [], []
    for document, start, ids, total in pieces:
        if size:
            taken.append((document, start, ids[:size], total))
        if len(ids) > size:
            left.append((document, start + size, ids[size:], total))
        size -= min(size, len(ids))
    return left, taken


def pa_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow schema of a Spark schema."""
    return spark.createDataFrame([], schema).toArrow().schema


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_sequences(read_documents(spark, tables_dir))
