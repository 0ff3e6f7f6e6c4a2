"""Near-duplicate texts by SimHash, found with a self-join of binary tries.

Two fingerprints within the allowed distance agree on some blocks of bits, since fewer bits
differ than there are blocks.  Each choice of blocks deals the fingerprints that agree on
them into one trie, with those blocks on top.  The trie is walked against itself: node pairs
descend together, count their differing bits, and are dropped once these exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.components import components
from tabstudy.llm.storage import settle

SEED = 42
BITS = 64


def fingerprint(text: bytes | None, words_per_shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z count as a-z, and words are parted by ASCII white space.  A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][:max(1, len(words) - words_per_shingle + 1)]
    stops = (ends - 1).tolist()[min(words_per_shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 100_000):
        some = hashes[part:part + 100_000].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, text_hash, print`` of every whole text, written to the shared folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, words_per_shingle) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["doc_id", "text_hash", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                       F.col(text_col).cast("binary").alias("text"))
    return settle(rows.mapInArrow(run, "doc_id long, text_hash long, print long"), "fingerprints")


def _blocks(distance: int) -> list[tuple[int, int]]:
    """The lowest bit and width of each block: two more blocks than bits that may differ."""
    n = distance + 2
    bounds = [BITS * i // n for i in range(n + 1)]
    return list(zip(bounds[:-1], np.diff(bounds).tolist()))


def merge_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a`` and ``b``; every entry then points at its set's smallest member."""
    while True:
        x, y = parent[a], parent[b]
        if (x == y).all():
            return parent
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def walk(keys: np.ndarray, top: np.ndarray, depth: int, budget: int, parent: np.ndarray) -> np.ndarray:
    """Join all ``keys`` of one trie that differ in at most ``budget`` bits into one set.

    ``keys`` are sorted within each trie, ``top`` holds each trie's first index, and the keys
    of one trie agree on their first ``depth`` bits.  Node pairs that already belong to one
    set are dropped, so a dense group costs little more than its size.
    """
    starts = np.append(top, len(keys))
    u = v = np.arange(len(top))
    differ = np.zeros(len(top), np.int64)
    found_a, found_b = [], []
    while len(u):
        size = np.diff(starts)
        lone = (size[u] == 1) & (size[v] == 1)
        a, b = starts[u[lone]], starts[v[lone]]
        near = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= budget)
        found_a.append(a[near])
        found_b.append(b[near])
        low, high = np.minimum.reduceat(parent, starts[:-1]), np.maximum.reduceat(parent, starts[:-1])
        open_pair = ~lone & ~((low[u] == high[u]) & (low[v] == high[v]) & (low[u] == low[v]))
        u, v, differ = u[open_pair], v[open_pair], differ[open_pair]
        if not len(u):
            break
        # The next level's nodes begin where a trie or a prefix of depth + 1 bits begins.
        prefix = keys >> np.uint64(BITS - 1 - depth)
        fresh = np.append(True, prefix[1:] != prefix[:-1])
        fresh[starts[:-1]] = True
        below = np.append(np.flatnonzero(fresh), len(keys))
        first = np.searchsorted(below, starts[:-1])
        both = np.diff(np.append(first, len(below) - 1)) == 2
        bit = (prefix[starts[:-1]] & np.uint64(1)).astype(bool)
        child = np.stack([np.where(both | ~bit, first, -1), np.where(both, first + 1, np.where(bit, first, -1))])
        pairs = [(child[i][u], child[j][v], differ + (i != j)) for i in (0, 1) for j in (0, 1)]
        # A node paired with itself meets its two children once, not twice.
        pairs[2] = tuple(np.where(u == v, -1, x) if k == 0 else x for k, x in enumerate(pairs[2]))
        u, v, differ = (np.concatenate(x) for x in zip(*pairs))
        alive = (u >= 0) & (v >= 0) & (differ <= budget)
        u, v, differ = u[alive], v[alive], differ[alive]
        starts, depth = below, depth + 1
    return merge_sets(parent, np.concatenate(found_a), np.concatenate(found_b))


def _near_links(prints: np.ndarray, choice: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints of each choice of blocks, one per fingerprint at most."""
    blocks, left, right = _blocks(distance), [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for number, chosen in enumerate(combinations(range(len(blocks)), 2)):
        own = prints[choice == number]
        if len(own) < 2:
            continue
        keys, shift = np.zeros(len(own), np.uint64), BITS
        for k in [*chosen, *(i for i in range(len(blocks)) if i not in chosen)]:
            low, width = blocks[k]
            shift -= width
            keys |= (own >> np.uint64(low) & np.uint64((1 << width) - 1)) << np.uint64(shift)
        order = np.argsort(keys)
        keys, own = keys[order], own[order]
        depth = sum(blocks[k][1] for k in chosen)
        group = keys >> np.uint64(BITS - depth)
        same = np.append(False, group[1:] == group[:-1])
        shared = same | np.append(same[1:], False)  # fingerprints alone in their trie need no walk
        keys, own, top = keys[shared], own[shared], np.flatnonzero(~same[shared])
        if not len(own):
            continue
        parent = np.arange(len(keys))
        for budget in sorted({1, 2, distance} & set(range(distance + 1))):
            parent = walk(keys, top, depth, budget, parent)
        moved = parent != np.arange(len(keys))
        left.append(own[moved])
        right.append(own[parent[moved]])
    return np.concatenate(left), np.concatenate(right)


def near_prints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``print`` differing in few bits.

    Every pair within ``distance`` bits is connected by some chain of links; the table has at
    most one link per fingerprint and choice of blocks.
    """
    blocks = _blocks(distance)

    def bits(k: int) -> F.Column:
        low, width = blocks[k]
        return F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << width) - 1))

    keys = [F.struct(F.lit(n).alias("choice"), bits(i).alias("x"), bits(j).alias("y"))
            for n, (i, j) in enumerate(combinations(range(len(blocks)), 2))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if rows:
            prints, choice = (np.concatenate(x) for x in zip(*rows))
            a, b = _near_links(prints.view(np.uint64), choice, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    dealt = prints.select("print").distinct().select("print", F.inline(F.array(*keys))).repartition("choice", "x", "y")
    return dealt.select("print", "choice").mapInArrow(run, "a long, b long")


def group_prints(rows: DataFrame, distance: int = 4) -> DataFrame:
    """For each distinct fingerprint of ``rows``: its group, and the group's first document.

    Returns ``print, cluster, first``.  ``first`` holds the smallest ``doc_id`` of the group
    (null only if it has none) and that row's ``text_hash``.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = rows.groupBy("print").agg(F.min(row).alias("own"))
    roots = components(near_prints(rows, distance))
    linked = distinct.join(roots, distinct["print"] == roots["node"])
    firsts = linked.groupBy("root").agg(F.min("own").alias("first"))
    moved = roots.join(firsts, "root").select("node", "root", "first")
    return distinct.join(moved, distinct["print"] == moved["node"], "left").select(
        "print", F.coalesce("root", "print").alias("cluster"), F.coalesce("first", "own").alias("first"))


def near_duplicates(docs: DataFrame, distance: int = 4, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is in hexadecimal; ``component_id`` is the smallest ``doc_id`` reachable
    over pairs of fingerprints that differ in at most ``distance`` bits.  Texts without words
    share fingerprint 0.  Every row is returned, repeated and null ids included.
    """
    rows = fingerprints(docs, words_per_shingle)
    groups = settle(group_prints(rows, distance), "groups")
    return rows.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, distance: int = 4, words_per_shingle: int = 4) -> DataFrame:
    """The rows of ``docs`` with one document left of each group, that of the smallest id.

    All columns are kept.  Rows that repeat both id and text also leave one row.
    """
    rows = fingerprints(docs, words_per_shingle)
    chosen = group_prints(rows, distance).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")).distinct()
    copies = rows.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n"))
    same = [F.col("doc_id").eqNullSafe(F.col("kept_id")), F.col("text_hash") == F.col("kept_hash")]
    kept = settle(chosen.join(copies, same).select("kept_id", "kept_hash", "n"), "kept")
    held = docs.select(F.struct("*").alias("row"))
    match = [F.col("row.doc_id").eqNullSafe(F.col("kept_id")), F.xxhash64("row.text") == F.col("kept_hash")]
    once = held.join(kept.where("n = 1"), match, "leftsemi")
    repeated = (held.join(kept.where("n > 1"), match)
                .groupBy("kept_id", "kept_hash").agg(F.first("row").alias("row")).select("row"))
    return once.unionByName(repeated).select("row.*")
