"""A Merkle manifest of a table: one hash proves every row, and each row carries its proof.

Rows are the leaves of one tree per group, in the order of their ids, and the groups' roots
are the leaves of the tree on top.  No table is sorted for this.  Each group's ids form a bitmap,
kept as its 64-bit words that are not zero; the words of all tasks merge by a bitwise or.  A
directory holds how many rows come before each word, so a row finds its place by counting bits.
The places then fill arrays of fixed size, which are reduced level by level on their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.llm.storage import settle

# Levels of the tree that one array of slots covers: 4096 nodes.
ARRAY_LEVELS = 12
# Directory entries that are added up at once: 2 ** 15.
DIGIT = 15
LEAST_ID = -(1 << 63)


def row_hash(*columns: str | Column) -> Column:
    """The sha256 of a row, in hex: each value as its length in bytes, ``:`` and the value, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _before(counts: DataFrame, bits: int) -> DataFrame:
    """``group, key, n, before``: the sum of ``n`` over all smaller keys of the group.

    Keys are added up within their upper digits first, then the sums of those likewise, so no
    task sees more than ``2 ** DIGIT`` keys of a group however many there are.
    """
    if bits <= DIGIT:
        window = Window.partitionBy("group").orderBy("key")
        return counts.withColumn("before", F.sum("n").over(window) - F.col("n"))
    counts = counts.withColumn("upper", F.shiftright("key", DIGIT))
    sums = counts.groupBy("group", F.col("upper").alias("key")).agg(F.sum("n").alias("n"))
    above = _before(sums, bits - DIGIT).select("group", F.col("key").alias("upper"), F.col("before").alias("above"))
    window = Window.partitionBy("group", "upper").orderBy("key")
    return (counts.withColumn("before", F.sum("n").over(window) - F.col("n")).join(above, ["group", "upper"])
            .select("group", "key", *[c for c in counts.columns if c not in ("group", "key", "upper")],
                    (F.col("before") + F.col("above")).alias("before")))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Add ``rank``, each leaf's place in its group, and ``size``, the leaves of the group."""
    key = F.coalesce("id", F.lit(LEAST_ID))
    leaves = leaves.withColumn("word", F.shiftright(key, 6)).withColumn("bit", (key.bitwiseAND(63)).cast("int"))
    words = leaves.groupBy("group", F.col("word").alias("key")).agg(
        F.count("*").alias("n"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    words = settle(_before(words, 58), "id-words").withColumnRenamed("key", "word")
    sizes = words.groupBy("group").agg(F.sum("n").alias("size"))
    # Places before this one in the word: its bits below the row's own.
    below = F.bit_count(F.col("bits").bitwiseAND(
        F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))))
    found = leaves.join(words, ["group", "word"])
    ranked = found.withColumn("rank", F.col("before") + below)
    repeated = F.col("n") > F.bit_count("bits")
    if not words.where(repeated).isEmpty():
        # Rows that share an id share its bit, so the rows of such words are numbered one by one.
        window = Window.partitionBy("group", "word").orderBy(F.col("id").asc_nulls_first(), "leaf")
        ranked = ranked.where(~repeated).union(
            found.where(repeated).withColumn("rank", F.col("before") + F.row_number().over(window) - 1))
    return ranked.drop("word", "bit", "n", "bits", "before").join(sizes, "group")


def _climb(nodes: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Reduce every group's nodes to one root.

    ``nodes`` holds ``group, rank, size, leaf`` and the ``carried`` columns.  Adds ``path``, the sibling on each
    level from the leaf up (empty where there is none), and the group's ``root``.
    """
    fields = [f for f in nodes.schema.fields if f.name in ("group", "rank", *carried)]
    keep = [f.name for f in fields]

    def reduce(group: pa.Table) -> pa.Table:
        first, size = group.column("rank")[0].as_py() >> ARRAY_LEVELS << ARRAY_LEVELS, group.column("size")[0].as_py()
        slots = group.column("rank").to_numpy() - first
        level = [b""] * len(slots)
        for slot, leaf in zip(slots.tolist(), group.column("leaf").to_pylist()):
            level[slot] = leaf
        levels = []
        while len(levels) < min(ARRAY_LEVELS, (size - 1).bit_length()):
            levels.append(level)
            text = [node.hex() for node in level] + [""]
            level = [sha256((text[i] + text[i + 1]).encode()).digest() for i in range(0, len(level), 2)]
        height = len(levels)
        siblings = [None] * (len(slots) * height)
        for k, nodes_here in enumerate(levels):
            nodes_here.append(b"")
            last = len(nodes_here) - 1
            siblings[k::height] = [nodes_here[i] for i in np.minimum(slots >> k ^ 1, last).tolist()]
        path = pa.ListArray.from_arrays(pa.array(np.arange(len(slots) + 1) * height, pa.int32()),
                                        pa.array(siblings, pa.binary()))
        return pa.table([*(group.column(c) for c in keep), group.column("leaf"), path,
                         pa.array([level[0]] * len(slots), pa.binary())], names=[*keep, "leaf", "path", "top"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    blocks = nodes.select(*keep, "size", "leaf", F.shiftright("rank", ARRAY_LEVELS).alias("block"))
    done = settle(blocks.groupBy("group", "block").applyInArrow(
        reduce, f"{types}, leaf binary, path array<binary>, top binary"), "tree-levels")
    per_array = 1 << ARRAY_LEVELS
    if done.where(F.col("rank") >= per_array).isEmpty():
        return done.withColumnRenamed("top", "root")
    tops = done.where(F.col("rank") % per_array == 0).select(
        "group", F.shiftright("rank", ARRAY_LEVELS).alias("rank"), F.col("top").alias("leaf"))
    sizes = tops.groupBy("group").agg(F.count("*").alias("size"))
    above = _climb(tops.join(sizes, "group")).select(
        "group", F.col("rank").alias("block"), F.col("path").alias("above"), "root")
    return (done.withColumn("block", F.shiftright("rank", ARRAY_LEVELS)).join(above, ["group", "block"])
            .select(*keep, "leaf", F.concat("path", "above").alias("path"), "root"))


def manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
             carried: Sequence[str] = ()) -> DataFrame:
    """Every row's place in the Merkle tree, with the proof that leads from it to the root.

    ``leaf_col`` holds the row's sha256 in hex, as ``row_hash`` gives it.  Returns ``group, id, leaf,
    place, path, subroot, root`` and the ``carried`` columns: ``path`` holds the sibling on each level,
    and bit k of ``place`` tells whether that of level k stands on the left.  Two neighbouring nodes
    become the hash of their hex texts; a node without a neighbour becomes the hash of its own.

    Null is a group of its own, before all others.  Null ids come first in their group, and rows that
    share an id are ordered by their hash; each row is a leaf.  An empty table gives an empty manifest.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(group.alias("group"), F.col(id_col).cast("long").alias("id"),
                         F.unhex(leaf_col).alias("leaf"), *[F.col(c).alias(f"carried_{c}") for c in carried])
    trees = _climb(_ranked(settle(leaves, "leaves")), ["id", *[f"carried_{c}" for c in carried]])
    subroots = trees.where("rank = 0").select("group", F.size("path").alias("height"), F.col("root").alias("leaf"))
    top = subroots.select(F.lit("").alias("group"), "leaf", F.struct("group", "height").alias("tree"),
                          # One row per group.
                          (F.row_number().over(Window.orderBy("group")) - 1).cast("long").alias("rank"))
    top = _climb(top.withColumn("size", F.count("*").over(Window.partitionBy())), ["tree"]).select(
        "tree.group", "tree.height", F.col("rank").alias("above"), F.col("path").alias("path_above"),
        F.col("root").alias("top"))
    place = F.col("rank") + F.call_function("shiftleft", F.col("above"), F.col("height"))
    return trees.join(top, "group").select(
        F.when(F.col("group") != "", F.substring("group", 2, 1 << 30)).alias("group"), "id",
        F.lower(F.hex("leaf")).alias("leaf"), place.alias("place"), F.concat("path", "path_above").alias("path"),
        F.lower(F.hex("root")).alias("subroot"), F.lower(F.hex("top")).alias("root"),
        *[F.col(f"carried_{c}").alias(c) for c in carried])


def folded_root(leaf: Column, place: Column, path: Column) -> Column:
    """The root that a leaf's hash and its proof lead to; any change of the row changes it."""
    steps = F.transform(path, lambda sibling, k: F.struct(
        F.lower(F.hex(sibling)).alias("hash"), (F.call_function("shiftright", place, k) % 2 == 1).alias("left")))
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(
        F.when(step["left"], F.concat(step["hash"], node)).otherwise(F.concat(node, step["hash"])), 256))
