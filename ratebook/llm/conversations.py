"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation may begin with a system turn; then user and assistant take turns, and the
assistant has the last word. The cheapest edits that get there are a shortest path through a
lattice: its nodes are how many turns were read and who spoke last, its arcs the edits. An
auction finds it. Each node has a price, a lower bound of the cost from there on. A path grows
from a node over its cheapest arc; where the node's price is below what that arc costs, the
price rises to it and the path shrinks by a node. When the path arrives, prices and costs agree
along it. Starting from the last turns keeps each auction short. At the end every arc on a
cheapest path is tight: its cost is the difference of its prices. Among tight arcs the edit that
comes first in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.common import WORD_SEPARATORS

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
# Who spoke last in the repaired conversation; it may end where nobody or the assistant did.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOBODY, ASSISTANT)
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_PAIRS = {"su", "ua", "au"}
# A turn's code: its speaker, and whether it must go or is truncated.
MUST_GO, TRUNCATED = 4, 8
REMEMBERED_TURNS = 64  # audits of longer conversations aren't remembered

AUDITS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string")
ROWS_AT_ONCE = 1000


def arcs(code: int | None) -> list[list[tuple[str, int, int, int]]]:
    """For each last speaker the edits (name, cost, turns read, next speaker) before a turn, by
    name; after the last turn (None) only insertions are left."""
    found = []
    for last in (NOBODY, SYSTEM, USER, ASSISTANT):
        after, edits = NEXT[last], []
        edits.append(("I", INSERT_COST, 0, after))
        if code is not None:
            edits.append(("D", DELETE_COST, 1, last))
            speaker, extra = code & 3, TRUNCATED_COST if code & TRUNCATED else 0
            if not code & MUST_GO:
                if speaker == after or (speaker == SYSTEM and last == NOBODY):
                    edits.append(("K", extra, 1, speaker))
                edits.append(("R", REROLE_COST + extra, 1, after))
        found.append(sorted(edits))
    return found


ARCS = {code: arcs(code) for code in (None, *range(16))}


def settle(prices: list[int], further: array | None, edits: list, settled: set[int],
           start: int) -> None:
    """Auction from one speaker: raise ``prices`` until a path reaches a settled node.

    ``further`` are the final prices after the next turn. All nodes on the path become settled.
    """
    path = [start]
    while path[-1] not in settled:
        node = path[-1]
        cost, read, after = min((cost + (further[after] if read else prices[after]), read, after)
                                for _, cost, read, after in edits[node])
        if prices[node] < cost:
            prices[node] = cost
            if len(path) > 1:
                path.pop()
        elif read:
            break
        else:
            path.append(after)
    settled.update(path)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and names of the cheapest edits; of equally cheap ones the first by alphabet."""
    n = len(codes)
    prices, settled = [0] * 4, set(ENDS)
    for speaker in range(4):
        settle(prices, None, ARCS[None], settled, speaker)
    layers = array("q", prices)  # final prices, the last turn's first
    for code in reversed(codes):
        further = layers[-4:]
        # Every path goes on after the next turn, so nothing is cheaper than its cheapest node.
        prices, settled = [min(further)] * 4, set()
        for speaker in range(4):
            settle(prices, further, ARCS[code], settled, speaker)
        layers.extend(prices)
    names, at, last = [], 0, NOBODY
    while at < n or last not in ENDS:
        price = layers[4 * (n - at) + last]
        for name, cost, read, after in ARCS[codes[at] if at < n else None][last]:
            if price == cost + layers[4 * (n - at - read) + after]:
                names.append(name)
                at, last = at + read, after
                break
    return layers[4 * n + NOBODY], "".join(names)


remembered_edits = lru_cache(maxsize=100_000)(cheapest_edits)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches, one after the other."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches."""
    while found := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.record_batch([pa.array(column, field.type)
                               for column, field in zip(zip(*found), schema)], schema)


def audit(turns: Iterable[tuple]) -> tuple:
    """Counts, cost and edits of one conversation's turns (turn, initial, blank, seen, ended)."""
    codes, before = bytearray(), None
    first = last = None
    distinct = blanks = duplicates = truncated = illegal = 0
    for turn, initial, blank, seen, ended in turns:
        if turn is not None and turn != last:
            first = turn if first is None else first
            distinct, last = distinct + 1, turn
        cut = not (blank or seen or ended)
        blanks, duplicates, truncated = (
            blanks + blank, duplicates + (seen and not blank), truncated + cut)
        illegal += before is not None and before + initial not in LEGAL_PAIRS
        before = initial
        codes.append(INITIALS.get(initial, 0) | (blank or seen) * MUST_GO | cut * TRUNCATED)
    find = remembered_edits if len(codes) <= REMEMBERED_TURNS else cheapest_edits
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, blanks, duplicates, truncated, illegal, *find(bytes(codes))


def repaired_digest(edits: str, turns: Iterator[tuple[str, str]]) -> str:
    """SHA-256 of the repaired turns (role:text), joined by line feeds, reading turn by turn."""
    digest, last, separator = hashlib.sha256(), NOBODY, ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            last = INITIALS[role[0]]
        else:
            last = NEXT[last]
            role = ROLE_NAMES[last]
        digest.update(f"{separator}{role}:{text}".encode())
        separator = "\n"
    return digest.hexdigest()


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None,
                           conv_col: str = "conv_id", turn_col: str = "turn",
                           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of each conversation, the cheapest edits that mend it, and the result's digest.

    Turns are read by number, nulls first; those of one number by role and text. A null role or
    text is an empty one. A turn's first fault counts: ``blank``, ``duplicate`` (role and text
    seen earlier) or ``truncated`` (no full stop, exclamation or question mark at the end).
    ``gaps`` are numbers missing between the first and the last, ``illegal`` neighbours that may
    not follow each other. ``audit`` has a letter for each edit: Keep, Rerole, Delete, Insert.

    ``conversations`` may hold the ids of all conversations; those without turns get zeros. Other
    columns are not read. The audit and the digest of a conversation can only be made in order,
    so one task reads it, sorted by Spark; it holds some 40 bytes for each turn, not its text.
    """
    separators = F.lit(WORD_SEPARATORS.decode())
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    read = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    same = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    written = F.rtrim("text", separators)
    seen = F.row_number().over(Window.partitionBy("conversation", "same").orderBy("turn")) > 1
    # The window reads a conversation's turns where the sorted ones are needed.
    checked = read.repartition("conversation").withColumn("same", same).select(
        "conversation", *["turn", "role", "text"], seen.alias("seen")).sortWithinPartitions(
        "conversation", *order).select(
        "conversation", "turn", F.substring("role", 1, 1).alias("initial"),
        (written == "").alias("blank"), "seen",
        F.right(written, F.lit(1)).isin(".", "!", "?").alias("ended"))
    conversation_type = read.schema["conversation"].dataType.simpleString()
    schema = f"conversation {conversation_type}, {AUDITS}"
    arrow_schema = turns.sparkSession.createDataFrame([], schema).toArrow().schema
    digest_schema = f"{schema}, repaired_sha256 string"
    arrow_digests = arrow_schema.append(pa.field("repaired_sha256", pa.string()))

    def audited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(((name, *audit(row[1:] for row in rows)) for name, rows in
                           groupby(rows_of(batches), lambda row: row[0])), arrow_schema)

    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for name, rows in groupby(rows_of(batches), lambda row: row[0]):
                found = next(rows)[1]
                yield name, *found.values(), repaired_digest(
                    found["audit"], (row[2:] for row in rows))
        return batches_of(results(), arrow_digests)

    audits = checked.mapInArrow(audited, schema)
    if conversations is not None:
        audits = with_all(audits, conversations.select(F.col(conv_col).alias("conversation")))
    # Each conversation's audit, then its turns.
    found = F.struct(*[name for name in audits.columns if name != "conversation"])
    both = audits.select("conversation", found.alias("found")).unionByName(
        read, allowMissingColumns=True).repartition("conversation").sortWithinPartitions(
        "conversation", F.col("found").isNull(), *order)
    return both.select("conversation", "found", "role", "text").mapInArrow(
        digested, digest_schema).withColumnRenamed("conversation", conv_col)


def with_all(audits: DataFrame, conversations: DataFrame) -> DataFrame:
    """``audits`` with a row of zeros for each conversation that has none."""
    def filled(name: str) -> Column:
        return F.coalesce(name, F.lit("" if name == "audit" else 0)).alias(name)

    every = conversations.distinct().withColumnRenamed("conversation", "name")
    return every.join(audits, F.col("name").eqNullSafe(F.col("conversation")), "left").select(
        F.col("name").alias("conversation"), *map(filled, audits.columns[1:]))
