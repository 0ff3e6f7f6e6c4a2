"""Near-duplicate embeddings with an inverted multi-index.

Each half of a vector has its own codebook, and each pair of codewords is a cell.  A vector
lives in the cell of its nearest codewords and looks for partners in the cells nearest to it,
by the sum of both halves' distances.  How many cells it visits follows from the wanted
recall.  Partners found there are verified by their cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.components import components
from tabstudy.llm.simhash import merge_sets
from tabstudy.llm.storage import settle

ROWS_PER_BLOCK = 2048
#: Vectors of one cell compared in one task; larger cells are split into a grid of tasks.
ROWS_PER_TASK = 20_000
VECTORS_PER_CELL = 200


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def kmeans(points: np.ndarray, k: int, seed: int, rounds: int = 15) -> np.ndarray:
    """``k`` codewords for a bounded set of points."""
    centres = points[np.random.default_rng(seed).choice(len(points), k, replace=len(points) < k)]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        counts, sums = np.bincount(nearest, minlength=k), np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class MultiIndex:
    """Two codebooks, fitted on a sample of unit vectors, and the number of cells to visit.

    A pair is found if either vector visits the other's cell.  The number of visits is set so
    that this holds for the share ``recall`` of pairs at the smallest cosine allowed, measured
    on sampled vectors and partners made by turning them that far in random directions.
    """

    def __init__(self, sample: np.ndarray, codewords: int, min_cosine: float, recall: float):
        self.half, self.codewords = (sample.shape[1] + 1) // 2, codewords
        self.books = kmeans(sample[:, :self.half], codewords, 1), kmeans(sample[:, self.half:], codewords, 2)
        base = sample[:2000]
        turned = np.random.default_rng(3).normal(size=base.shape)
        turned -= (turned * base).sum(1, keepdims=True) * base
        turned /= np.maximum(np.linalg.norm(turned, axis=1, keepdims=True), 1e-12)
        partners = min_cosine * base + math.sqrt(max(0, 1 - min_cosine**2)) * turned
        nearer = np.minimum(self._nearer_cells(base, partners), self._nearer_cells(partners, base))
        self.visits = int(np.quantile(nearer, recall, method="higher")) + 1

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (squared_distances(vectors[:, :self.half], self.books[0]),
                squared_distances(vectors[:, self.half:], self.books[1]))

    def _nearer_cells(self, vectors: np.ndarray, partners: np.ndarray) -> np.ndarray:
        """How many cells lie nearer to each vector than its partner's cell."""
        left, right = self._halves(vectors)
        i, j = (d.argmin(1) for d in self._halves(partners))
        rows = np.arange(len(vectors))
        reach = left[rows, i] + right[rows, j]
        return np.array([np.searchsorted(np.sort(r), t - a).sum() for a, r, t in zip(left, right, reach)])

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cells each vector visits, nearest first; the first is its own.

        Both halves' codewords are sorted by distance.  The cell of the i-th and j-th has at
        least i * j cells that are no farther, so only pairs up to the number of visits count.
        """
        left, right = self._halves(vectors)
        a, b = np.argsort(left, axis=1, kind="stable"), np.argsort(right, axis=1, kind="stable")
        pairs = np.array([(i, j) for i in range(min(self.visits, self.codewords))
                          for j in range(min(self.visits // (i + 1), self.codewords))])
        x, y = a[:, pairs[:, 0]], b[:, pairs[:, 1]]
        total = np.take_along_axis(left, x, 1) + np.take_along_axis(right, y, 1)
        best = np.argsort(total, axis=1, kind="stable")[:, :self.visits]
        return np.take_along_axis(x * self.codewords + y, best, 1).astype(np.int32)


def _unit(lists: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, filled up with zeros to ``width``."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    # Scaled by a power of two, which is exact, so that no square overflows or vanishes.
    out = np.ldexp(out, -np.frexp(np.abs(out).max(1, keepdims=True, initial=0))[1])
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _compare(group: pa.Table, width: int, min_cosine: float) -> pa.Table:
    """Compare the visitors of one cell with the vectors that live there.

    Returns for each vector its number of partners and one link that joins it to the others.
    A pair that both sides can find is counted by each for itself, in the other's cell.  If
    the one at home doesn't visit the visitor's cell, it is counted here for both.
    """
    group = group.combine_chunks()
    ids, copies, home = (group.column(c).to_numpy() for c in ("id", "copies", "home"))
    guest = group.column("guest").to_numpy()
    vectors = _unit(group.column("vector").chunk(0), width)
    visits = np.array(group.column("visits").to_pylist())
    guests, hosts = np.flatnonzero(guest), np.flatnonzero(~guest)
    counts, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
    # A vector can be both guest and host of a cell; its two rows are one.
    order = np.argsort(ids, kind="stable")
    twins = np.flatnonzero(ids[order][1:] == ids[order][:-1])
    parent = merge_sets(parent, order[twins], order[twins + 1])
    for a in range(0, len(guests), ROWS_PER_BLOCK):
        for b in range(0, len(hosts), ROWS_PER_BLOCK):
            x, y = guests[a:a + ROWS_PER_BLOCK], hosts[b:b + ROWS_PER_BLOCK]
            i, j = np.nonzero(vectors[x] @ vectors[y].T >= min_cosine)
            i, j = x[i], y[j]
            i, j = i[ids[i] != ids[j]], j[ids[i] != ids[j]]
            both = (visits[j] == home[i][:, None]).any(1)
            np.add.at(counts, i, copies[j])
            np.add.at(counts, j[~both], copies[i[~both]])
            parent = merge_sets(parent, i, j)
    told = (counts > 0) | (ids != ids[parent])
    return pa.table({"a": ids[told], "b": ids[parent][told], "n": counts[told]})


def vector_links(vectors: DataFrame, min_cosine: float = 0.98, recall: float = 0.97, max_sample: int = 20_000,
                 per_cell: int = VECTORS_PER_CELL, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors link when their labels are equal and their cosine is at least ``min_cosine``.
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the vector of that id.  Vectors without label or
    id, null, empty or zero ones, and those with a null or non-finite component link with
    nothing.  Equal vectors are compared once.  Vectors of unequal length never link.  The
    codebooks are fitted on at most ``max_sample`` vectors, for about ``per_cell`` vectors a
    cell; every vector is indexed.
    """
    spark = vectors.sparkSession
    value = F.col("vector")
    fine = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(value) > 0)
            & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(value, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    # Only vectors of one label and one length are compared.
    usable = rows.where(fine).withColumn("label", F.struct("label", F.size("vector").alias("size")))
    distinct = settle(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                      "vectors")
    found = distinct.agg(F.count("*"), F.countDistinct("label"), F.max(F.size("vector"))).first()
    n, labels, width = found[0], found[1], found[2]
    alone = F.struct(F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not n:
        return rows.select("vec_id", alone.alias("x")).select("vec_id", "x.*", F.lit(True).alias("kept"))
    sample = distinct.orderBy(F.xxhash64("id")).limit(max_sample).select("vector").toArrow().combine_chunks()
    codewords = max(2, min(1024, round(math.sqrt(n / labels / per_cell))))
    index = spark.sparkContext.broadcast(
        MultiIndex(_unit(sample.column("vector").chunk(0), width), codewords, min_cosine, recall))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.value.nearest_cells(_unit(batch.column(batch.schema.get_field_index("vector")), width))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cells[:, 0]), pa.array(cells.tolist(), pa.list_(pa.int32()))],
                    names=[*batch.schema.names, "home", "visits"])

    label_type = distinct.schema["label"].dataType.simpleString()
    cells = settle(distinct.mapInArrow(
        visit, f"label {label_type}, vector array<double>, id long, copies long, home int, visits array<int>"), "cells")
    guests = cells.withColumn("cell", F.explode("visits")).withColumn("guest", F.lit(True))
    hosts = cells.withColumn("cell", F.col("home")).withColumn("guest", F.lit(False))
    # Crowded cells: guests and hosts are split into parts, and each pair of parts is a task.
    size = guests.groupBy("label", "cell").count().select(
        "label", "cell", F.ceil(F.col("count") / ROWS_PER_TASK).cast("int").alias("parts"))
    own, other = F.pmod(F.xxhash64("id"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (guests.join(size, ["label", "cell"]).select("*", own.alias("part"), other.alias("against"))
             .unionByName(hosts.join(size, ["label", "cell"]).select("*", own.alias("against"), other.alias("part"))))
    pairs = settle(dealt.groupBy("label", "cell", "part", "against").applyInArrow(
        lambda group: _compare(group, width, min_cosine), "a long, b long, n long"), "pairs")
    counts = pairs.groupBy("a").agg(F.sum("n").alias("n"))
    classes = (distinct.join(counts, F.col("id") == F.col("a"), "left")
               .join(components(pairs.select("a", "b")), F.col("id") == F.col("node"), "left")
               .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")))
    linked = usable.join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    single = rows.where(~F.coalesce(fine, F.lit(False))).select("vec_id", alone.alias("x")).select("vec_id", "x.*")
    return linked.unionByName(single).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
