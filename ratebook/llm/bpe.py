"""Byte-level BPE tokens of whole texts, and texts from tokens.

BPE merges look as if they needed the whole word: the best-ranked pair is merged first, wherever
it is. But two neighbouring tokens of a result are always what their joined bytes alone encode
to, and only one sequence of tokens for a word has this property throughout. So merges compile
into a transducer that reads a word byte by byte. It follows all ways the bytes read so far can go
on and emits a token once all of them share it, a few bytes later at most. Its states and
transitions are made when a text first needs them, and kept.
"""

from __future__ import annotations

import base64
import codecs
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.common import read_documents

# How the vocabularies in rank files split a text before merging: endings after an apostrophe,
# letters, digits or other signs, each with a space before them, and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Bounds of what a Python worker remembers. States beyond the first ones are made anew each time;
# texts rarely need them.
MAX_STATES = 120_000
MAX_PAIRS = 300_000
MAX_PIECES = 100_000
MAX_PIECE_CHARS = 40
TOKENS_AT_ONCE = 1 << 16
NEVER = 1 << 40  # a rank after all others
START = -1  # stands for the token before the first one


class State(dict):
    """What the transducer knows after some bytes of a piece: byte -> (next state, tokens).

    ``readings`` are the ways to go on, the longest unfinished token first: the last token, the
    place in the token trie of the bytes after it, and the packed tokens that aren't emitted yet.
    The last reading ends right here; its tokens are what is left if the piece ends, too.
    """

    __slots__ = ("machine", "readings")

    def __init__(self, machine: Transducer, readings: tuple) -> None:
        super().__init__()
        self.machine, self.readings = machine, readings

    def __missing__(self, byte: int) -> tuple[State, bytes]:
        found = self.machine.transition(self.readings, byte)
        if len(self.machine.states) < MAX_STATES:
            self[byte] = found
        return found


class Transducer:
    """Turns the bytes of a piece of text into packed tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {token: text for text, token in ranks.items()}
        # The token trie: its root is node 0.
        self.nodes: dict[int, int] = {}  # node << 8 | byte -> node
        self.token_at: dict[int, int] = {}  # node -> the token that ends there
        for text, token in ranks.items():
            node = 0
            for byte in text:
                node = self.nodes.setdefault(node << 8 | byte, len(self.nodes) + 1)
            self.token_at[node] = token
        self.inner = {step >> 8 for step in self.nodes}  # nodes with others below
        self.edges: dict[int, tuple | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}  # whether one token can follow another
        self.states: dict[tuple, State] = {}
        self.start = State(self, ((START, 0, b""),))

    def halves(self, text: bytes) -> list[bytes]:
        """The last two parts that merging the best-ranked pairs joins into a token.

        More than two parts are left if the text doesn't merge into one token.
        """
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i)
                           for i in range(len(parts) - 1))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge_parts(self, token: int) -> tuple[list, list] | None:
        """The parts at a token's left and right edge while it is merged, each with the rank of
        the merge that uses it up; None for a token that merging never makes."""
        if token not in self.edges:
            text = self.tokens[token]
            halves = self.halves(text)
            if len(halves) > 2:
                self.edges[token] = None
            else:
                left, right = [(text, NEVER)], [(text, NEVER)]
                if len(halves) == 2:
                    left += [(part, min(until, token)) for part, until in
                             self.edge_parts(self.ranks[halves[0]])[0]]
                    right += [(part, min(until, token)) for part, until in
                              self.edge_parts(self.ranks[halves[1]])[1]]
                self.edges[token] = left, right
        return self.edges[token]

    def fits(self, last: int, token: int) -> bool:
        """Whether ``token`` can follow ``last``: no merge across their border comes first.

        Of equally ranked merges the leftmost comes first.
        """
        after = self.edge_parts(token)
        if after is None or last == START:
            return after is not None
        for left, used in self.edge_parts(last)[1]:
            for right, until in after[0]:
                rank = self.ranks.get(left + right)
                if rank is not None and rank < used and rank <= until:
                    return False
        return True

    def transition(self, readings: tuple, byte: int) -> tuple[State, bytes]:
        """The state after one more byte, and the packed tokens that are certain now.

        Exactly one token that ends with this byte fits what is before it.
        """
        going_on, ended = [], None
        for last, node, waiting in readings:
            node = self.nodes.get(node << 8 | byte)
            if node is None:
                continue
            if ended is None and (token := self.token_at.get(node)) is not None:
                fits = self.pairs.get((last, token))
                if fits is None:
                    fits = self.pairs[last, token] = self.fits(last, token)
                if fits:
                    ended = token, 0, waiting + token.to_bytes(4, "little")
            if node in self.inner:
                going_on.append((last, node, waiting))
        going_on.append(ended)
        certain = b""
        if going_on[0][2]:
            common = os.path.commonprefix([waiting for _, _, waiting in going_on])
            certain = common[:len(common) // 4 * 4]
            if certain:
                going_on = [(last, node, waiting[len(certain):])
                            for last, node, waiting in going_on]
        after = tuple(going_on)
        state = self.states.get(after)
        if state is None:
            state = State(self, after)
            if len(self.states) < MAX_STATES:
                self.states[after] = state
        return state, certain

    def encode(self, piece: bytes) -> bytes:
        """The packed tokens of a piece."""
        if len(self.pairs) > MAX_PAIRS:
            self.pairs.clear()
        state, packed = self.start, b""
        for byte in piece:
            state, certain = state[byte]
            if certain:
                packed += certain
        return packed + state.readings[-1][2]


class PackedPieces(dict):
    """Pieces of text and their tokens as little-endian unsigned 32-bit integers.

    When there are too many, those not used since the last time are forgotten.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks, self.transducer, self.earlier = ranks, Transducer(ranks), {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.earlier.get(piece)
        if packed is None:
            text = piece.encode()
            token = self.ranks.get(text)
            packed = (self.transducer.encode(text) if token is None
                      else token.to_bytes(4, "little"))
        if len(piece) <= MAX_PIECE_CHARS:
            self[piece] = packed
        return packed

    def forget_some(self) -> None:
        """Keep only pieces used since the last call, if there are too many."""
        if len(self) > MAX_PIECES:
            self.earlier = dict(self)
            self.clear()


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The tokens and ranks of a file with a base64 token and its rank in each line."""
    return {base64.b64decode(text): int(rank)
            for text, rank in map(bytes.split, rank_file.splitlines())}


class Encoder:
    """Encodes texts with the tokens of a rank file."""

    def __init__(self, rank_file: bytes) -> None:
        self.pieces = PackedPieces(read_ranks(rank_file))
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> bytes:
        """The packed tokens of a text; special tokens are ordinary text."""
        self.pieces.forget_some()
        return b"".join(map(self.pieces.__getitem__, self.split(text)))


class Decoder:
    """Turns packed tokens back into texts."""

    def __init__(self, rank_file: bytes) -> None:
        self.texts = {rank: text for text, rank in read_ranks(rank_file).items()}

    def decode(self, packed: bytes) -> str:
        """The text of packed tokens.

        Tokens can end inside a character, so an incremental UTF-8 decoder carries unfinished
        characters from block to block. Bytes that are no UTF-8 give a replacement character.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        parts = []
        for at in range(0, len(packed), 4 * TOKENS_AT_ONCE):
            tokens = np.frombuffer(packed[at:at + 4 * TOKENS_AT_ONCE], "<u4").tolist()
            parts.append(decoder.decode(b"".join(map(self.texts.__getitem__, tokens))))
        parts.append(decoder.decode(b"", final=True))
        return "".join(parts)


@lru_cache(maxsize=1)
def encoder(rank_file: bytes) -> Encoder:
    """The encoder of a rank file, built once in each Python worker."""
    return Encoder(rank_file)


@lru_cache(maxsize=1)
def decoder(rank_file: bytes) -> Decoder:
    """The decoder of a rank file, built once in each Python worker."""
    return Decoder(rank_file)


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file's content; by default the multilingual one in the folder ``TOKENIZER_DIR``.

    The driver reads it and sends it along with the tasks (under 1 MB).
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def with_tokens(docs: DataFrame, text_col: str = "text", into: str = "tokens",
                vocabulary: str | None = None) -> DataFrame:
    """Add each text's tokens as packed little-endian unsigned 32-bit integers.

    A null or empty text has no tokens (an empty binary).
    """
    ranks = read_vocabulary(vocabulary)

    def encoded(texts: pa.Array) -> pa.Array:
        encode = encoder(ranks).encode
        return pa.array([encode(text.as_py() or "") for text in texts], pa.binary())

    return docs.withColumn(
        into, F.arrow_udf(encoded, "binary").asNondeterministic()(F.col(text_col)))


def with_decoded(docs: DataFrame, tokens_col: str = "tokens", into: str = "decoded",
                 vocabulary: str | None = None) -> DataFrame:
    """Add the text of packed tokens, as :func:`with_tokens` makes them; null gives null."""
    ranks = read_vocabulary(vocabulary)

    def decoded(packed: pa.Array) -> pa.Array:
        decode = decoder(ranks).decode
        return pa.array([decode(row.as_py()) if row.is_valid else None for row in packed],
                        pa.string())

    return docs.withColumn(
        into, F.arrow_udf(decoded, "string").asNondeterministic()(F.col(tokens_col)))


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the tokens and of the text decoded from them.

    Encoding and decoding take turns in one Python worker, which halves what they hold.
    """
    ranks = read_vocabulary(vocabulary)

    def there_and_back(texts: pa.Array) -> pa.Array:
        encode, decode = encoder(ranks).encode, decoder(ranks).decode
        packed = [encode(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array(packed, pa.binary()), pa.array(map(decode, packed), pa.string())],
            ["tokens", "decoded"])

    coded = docs.select(id_col, F.arrow_udf(
        there_and_back, "tokens binary, decoded string").asNondeterministic()(
        F.col(text_col)).alias("coded"))
    return coded.select(id_col, (F.octet_length("coded.tokens") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.tokens", 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and decoded text."""
    return token_digests(read_documents(spark, tables_dir))
