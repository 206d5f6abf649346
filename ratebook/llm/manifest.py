"""A Merkle manifest of a dataset: one root hash, and for each row a proof that it is part of it.

Rows of one group (a source) are the leaves of a tree in the order of their ids, and the groups'
roots are those of a tree above. Nobody sorts the rows for that: each group's ids are a bitmap of
64-bit words, of which only those with an id in them are kept, and a directory counts the ids
before each word. A row's place is that count plus the lower bits set in its word.

Then every 16 neighbours meet under their key, each in the slot its place gives, and become one
node, level by level. The way back down collects each row's siblings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.common import checkpointed

FANOUT = 16
WORD_BITS = 6  # a bitmap word holds the ids that differ only in their lowest 6 bits
STEP_BITS = 16  # each level of the directory joins up to 65536 entries of the one below
PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of values: each its byte count, a colon and its text, or ``-`` where it is null."""
    texts = [F.col(value).cast("string") if isinstance(value, str) else value.cast("string")
             for value in values]
    return F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def directory(entries: DataFrame, shift: int) -> DataFrame:
    """For entries (group, key, n): how many ids lie ``before`` each key, and the group's total.

    A key stands for the ids that give it when shifted by ``shift`` bits. Counts are summed within
    the next coarser key, so no task sees more than 65536 entries at once.
    """
    if shift + STEP_BITS >= 64:
        order = Window.partitionBy("group").orderBy("key")
        before = F.sum("n").over(order) - F.col("n")
        return entries.select("group", "key", before.alias("before"),
                              F.sum("n").over(Window.partitionBy("group")).alias("total"))
    entries = entries.withColumn("parent", F.shiftright("key", STEP_BITS))
    parents = directory(entries.groupBy("group", F.col("parent").alias("key")).agg(
        F.sum("n").alias("n")), shift + STEP_BITS).withColumnsRenamed(
        {"key": "parent", "before": "parent_before"})
    order = Window.partitionBy("group", "parent").orderBy("key")
    return entries.withColumn("before", F.sum("n").over(order) - F.col("n")).join(
        parents, ["group", "parent"]).select(
        "group", "key", (F.col("before") + F.col("parent_before")).alias("before"), "total")


def with_places(rows: DataFrame) -> DataFrame:
    """``rows`` (group, id, ...) with their ``place`` in the group by id, from 0, and the number of
    places ``n``. Rows of equal group and id share a place; a null id has none."""
    bit = "cast(id & 63 as int)"
    words = rows.where("id is not null").groupBy(
        "group", F.shiftright("id", WORD_BITS).alias("key")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits"))
    # Used for the counts and for the ranks.
    words = checkpointed(words)
    counted = words.join(directory(words.select(
        "group", "key", F.bit_count("bits").cast("long").alias("n")), WORD_BITS), ["group", "key"])
    lower = F.bit_count(F.expr(f"bits & ~shiftleft(-1L, {bit})"))
    return rows.withColumn("key", F.shiftright("id", WORD_BITS)).join(
        counted, ["group", "key"], "left").select(
        *rows.columns, (F.col("before") + lower).alias("place"), F.col("total").alias("n"))


def levels_of(nodes: DataFrame) -> list[DataFrame]:
    """The levels of each group's tree above ``nodes`` (group, place, n, digest), lowest first.

    A row is a run of up to 16 neighbours: the array ``slots`` of their digests, and their
    parent's place, digest and number of neighbours. A group of one node has one run, whose parent
    is that node itself. Of different digests at one place the least stays.
    """
    levels = []
    while True:
        slot = F.col("place") % FANOUT
        runs = nodes.groupBy("group", F.expr(f"place div {FANOUT}").alias("place"), "n").agg(
            F.array_compact(F.array(*[F.min(F.when(slot == i, F.col("digest")))
                                      for i in range(FANOUT)])).alias("slots"))
        runs = runs.select(
            "group", "place", F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"), "slots",
            F.when(F.col("n") == 1, F.col("slots")[0])
            .otherwise(F.sha2(F.array_join("slots", ""), 256)).alias("digest"))
        levels.append(checkpointed(runs))
        nodes = levels[-1].where("n > 1").select("group", "place", "n", "digest")
        if nodes.isEmpty():
            return levels


def tops_of(levels: list[DataFrame]) -> DataFrame:
    """The root (group, digest) of each group's tree."""
    return reduce(DataFrame.union, [level.where("n = 1").select("group", "digest")
                                    for level in levels])


def step(slots: str, place: str) -> Column:
    """The digests before and after a place's own in its run, joined."""
    slot = (F.col(place) % FANOUT).cast("int")
    return F.array(F.struct(
        F.array_join(F.slice(slots, F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice(slots, slot + 2, F.lit(FANOUT)), "").alias("after")))


def with_paths(rows: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``rows`` (group, place, n, ...) with the siblings on their way up, and the other columns
    of ``above``.

    ``above`` has a row for each group, with the ``path`` from the group's root on. It is handed
    down level by level, so the rows of a large group never meet in one task.
    """
    carried = [name for name in above.columns if name != "group"]
    upper = None
    for level in reversed(levels):
        paths = level.where("n = 1").join(above, "group").select(
            "group", "place", "slots", *carried)
        if upper is not None:
            lower = level.where("n > 1").select(
                "group", "place", "slots", F.expr(f"place div {FANOUT}").alias("parent"))
            paths = paths.unionByName(lower.join(upper, ["group", "parent"]).select(
                "group", "place", "slots", F.concat(step("parent_slots", "place"), "path").alias(
                    "path"), *[name for name in carried if name != "path"]))
        upper = paths.withColumnsRenamed({"place": "parent", "slots": "parent_slots"})
    own = F.when(F.col("n") == 1, F.col("path")).otherwise(
        F.concat(step("parent_slots", "place"), "path"))
    return rows.withColumn("parent", F.expr(f"place div {FANOUT}")).join(
        upper, ["group", "parent"], "left").select(
        *rows.columns, own.alias("path"), *[name for name in carried if name != "path"])


def in_order(groups: DataFrame) -> DataFrame:
    """``groups`` (group, digest) as nodes of one tree, in the order of their names."""
    dealt = checkpointed(groups.repartitionByRange("group").withColumn(
        "part", F.spark_partition_id()))
    # A row for each partition.
    sizes = dealt.groupBy("part").agg(F.count("*").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("earlier"),
        F.sum("size").over(Window.partitionBy()).alias("n"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("group")) - 1
    return dealt.join(F.broadcast(sizes), "part").select(
        F.lit("").alias("group"), (place + F.col("earlier")).alias("place"), "n", "digest",
        F.col("group").alias("name"))


def merkle_manifest(rows: DataFrame, leaf_col: str = "leaf", group_col: str = "source",
                    id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot`` (the group's hash), ``root`` (the dataset's) and ``path``: the
    siblings on the way from the row to the root, as :func:`folded` takes them.

    ``leaf_col`` holds each row's own hash, see :func:`row_digest`. A null group is a group, the
    first. A row without an id has no place: its three results are null. Of different rows with
    one group and id, only the one with the least hash is part of the manifest, and the others'
    paths don't lead to the root; exact repeats count once. The result has as many rows as the
    input. Input columns other than these should be few, as they are carried along.
    """
    # Names in order, null before all others.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = checkpointed(with_places(rows.select(
        group.alias("group"), F.col(id_col).cast("long").alias("id"),
        F.col(leaf_col).alias("digest"), F.struct("*").alias("row"))))
    levels = levels_of(leaves.where("place is not null"))
    groups = in_order(tops_of(levels))
    top_levels = levels_of(groups)
    root = tops_of(top_levels).select("group", F.col("digest").alias("root"),
                                      F.array().cast(PATH).alias("path"))
    above = with_paths(groups, top_levels, root).select(
        F.col("name").alias("group"), F.col("digest").alias("subroot"), "root", "path")
    return with_paths(leaves, levels, above).select("row.*", "subroot", "root", "path")


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to with the siblings of a path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, siblings: F.sha2(
        F.concat(siblings["before"], node, siblings["after"]), 256))


def proof_digest(path: Column | str = "path") -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda siblings: F.concat(
        siblings["before"], siblings["after"])), ""), 256)
