"""Multiclass gradient-boosted trees, grown for all classes and learning rates together.

Features are binned once.  Every tree level is then one pass over the rows: tasks add up the
gradients of each node, feature and bin, the sums of all tasks meet per node, and the driver learns
only each node's best split.  One pass serves the trees of every class and every learning rate, and
the first rounds of a long fit are the shorter fits.

After each round the rows' scores are brought up to date once and cached for the next round's passes.
Every few rounds they are written to the shared folder, so a lost task repeats few rounds.  Where all
rows fit one task, starting a job per level would take longer than the level itself: each learning
rate then takes its passes inside one task, to the same trees.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.session import fresh_dir

MAX_BINS = 64  # one bit of a split's mask each
ROWS_PER_BLOCK = 100_000
# Up to this many rows (about 10 MB of bins) one task takes all passes of a learning rate.
ROWS_PER_TASK = 200_000
ROUNDS_PER_WRITE = 5
NODES_PER_GROUP = 32
L2 = 1.0
LEAST_WEIGHT = 1.0
STATE_SCHEMA = "bins binary, labels binary, scores binary"
SPLIT_SCHEMA = "tree int, node int, feature int, mask long, left double, right double"


@dataclass
class Binning:
    """The bins of each feature: cut points of numbers, or category indexes.

    Categories beyond the 63 most frequent share the last bin.
    """

    cuts: list[list[float] | None]
    levels: dict[int, int]
    classes: int

    @classmethod
    def fit(cls, rows: DataFrame, features: str, classes: int) -> Binning:
        """Cut points at equal shares of ``rows``; categories come from the vector's metadata."""
        attributes = rows.schema[features].metadata.get("ml_attr", {})
        nominal = {a["idx"]: a.get("num_vals", len(a.get("vals", ()))) for a in attributes.get("attrs", {}).get("nominal", ())}
        array = vector_to_array(features)
        width = attributes.get("num_attrs") or rows.select(F.size(array)).first()[0]
        shares = [k / MAX_BINS for k in range(1, MAX_BINS)]
        numbers = [F.percentile_approx(F.col("x")[k], shares, 1000).alias(f"c{k}") for k in range(width) if k not in nominal]
        found = rows.select(array.alias("x")).agg(F.count("*"), *numbers).first()
        return cls([None if k in nominal else sorted(set(found[f"c{k}"] or [])) for k in range(width)],
                   {k: min(n, MAX_BINS) for k, n in nominal.items()}, classes)

    def sizes(self) -> np.ndarray:
        return np.array([self.levels[k] if c is None else len(c) + 1 for k, c in enumerate(self.cuts)])

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The bin of every value, rows by features."""
        bins = np.empty(x.shape, np.uint8)
        for k, cuts in enumerate(self.cuts):
            bins[:, k] = np.clip(x[:, k], 0, self.levels[k] - 1) if cuts is None else np.searchsorted(cuts, x[:, k])
        return bins


@dataclass
class Trees:
    """The trees of one round, nodes numbered 1, then 2n and 2n + 1 below n.

    A row goes left if its bin's bit in the node's mask is set; ``feature`` is -1 at leaves.
    """

    feature: np.ndarray
    mask: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, count: int, depth: int) -> Trees:
        shape = (count, 2 << depth)
        return cls(np.full(shape, -1, np.int16), np.zeros(shape, np.uint64), np.zeros(shape, np.float32))

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row reaches in each tree."""
        out = np.ones((len(self.feature), len(bins)), np.int64)
        cells, row = bins.ravel(), np.arange(len(bins)) * bins.shape[1]
        for tree, (feature, mask) in enumerate(zip(self.feature.astype(np.int64), self.mask)):
            at = out[tree]
            while len(at) and (inner := (split := feature[at]) >= 0).any():
                right = 1 - (mask[at] >> cells[row + split] & np.uint64(1)).astype(np.int64)
                at = np.where(inner, 2 * at + right, at)
            out[tree] = at
        return out.T

    def scores(self, bins: np.ndarray) -> np.ndarray:
        return self.value[np.arange(len(self.value)), self.nodes(bins)]

    def only(self, trees: slice) -> Trees:
        return Trees(self.feature[trees], self.mask[trees], self.value[trees])


def best_splits(sums: np.ndarray, binning: Binning) -> tuple[np.ndarray, ...]:
    """Each node's best feature (-1: none), mask, and the values left and right of the split.

    ``sums`` holds gradient and weight by node and bin, all features in a row.  The bins of a category
    are ordered by their mean gradient first, so the best set of categories is found like a threshold.
    """
    sizes = binning.sizes()
    ends = np.cumsum(sizes)
    of_feature = np.repeat(np.arange(len(sizes)), sizes)
    start = (ends - sizes)[of_feature]
    order = np.tile(np.arange(len(of_feature)), (len(sums), 1))
    for k in binning.levels:
        part = slice(ends[k] - sizes[k], ends[k])
        ratio = sums[:, part, 0] / (sums[:, part, 1] + 1e-9)
        order[:, part] = np.argsort(ratio, axis=1, kind="stable") + part.start
    total = sums[:, :ends[0]].sum(axis=1)[:, None]
    left = np.cumsum(np.take_along_axis(sums, order[:, :, None], 1), axis=1)
    left -= np.concatenate([np.zeros((len(sums), 1, 2)), left], axis=1)[:, start]
    right = total - left

    def worth(x):
        return x[..., 0] ** 2 / (x[..., 1] + L2)

    gain = worth(left) + worth(right) - worth(total)
    gain[(left[..., 1] < LEAST_WEIGHT) | (right[..., 1] < LEAST_WEIGHT)] = 0
    best, node = gain.argmax(axis=1), np.arange(len(sums))
    feature = np.where(gain[node, best] > 1e-6, of_feature[best], -1)
    mask = [sum(1 << int(b) for b in order[n, start[b]:b + 1] - start[b]) for n, b in zip(node, best)]
    value = [-x[node, best, 0] / (x[node, best, 1] + L2) for x in (left, right)]
    return feature, np.array(mask, np.uint64).view(np.int64), *value


@dataclass
class BoostedModel:
    """Rounds of boosted trees over one binning: for each learning rate, one tree per class."""

    binning: Binning
    start: np.ndarray
    rates: list[float]
    rounds: list[Trees] = field(default_factory=list)

    def trial(self, learning_rate: float, rounds: int) -> BoostedModel:
        """The model of one learning rate after its first rounds."""
        at, classes = self.rates.index(learning_rate), len(self.start)
        return BoostedModel(self.binning, self.start, [learning_rate],
                            [t.only(slice(at * classes, (at + 1) * classes)) for t in self.rounds[:rounds]])

    def _predict(self, x: np.ndarray, trials: Sequence[tuple[float, int]]) -> np.ndarray:
        bins, classes = self.binning.apply(x), len(self.start)
        scores = np.tile(self.start, (len(x), len(self.rates)))
        out = np.empty((len(x), len(trials)))
        for done, trees in enumerate([None, *self.rounds]):
            if trees is not None:
                scores += trees.scores(bins)
            for k, (rate, rounds) in enumerate(trials):
                if rounds == done:
                    at = self.rates.index(rate) * classes
                    out[:, k] = scores[:, at:at + classes].argmax(axis=1)
        return out

    def predictions(self, features: str, trials: Sequence[tuple[float, int]]) -> Column:
        """The likeliest class of a row in each of the trials (learning rate and rounds)."""
        @F.pandas_udf("array<double>")
        def predict(x: pd.Series) -> pd.Series:
            return pd.Series(list(self._predict(np.stack(x), trials)) if len(x) else [], dtype=object)

        return predict(vector_to_array(features))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, the likeliest class by all rounds of the first learning rate."""
        return rows.withColumn("prediction", self.predictions("features", [(self.rates[0], len(self.rounds))])[0])

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def load(cls, path: str) -> BoostedModel:
        spark = SparkSession.active()
        about = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        trees = [Trees(np.array(r.feature, np.int16).reshape(r.trees, -1), np.array(r.mask, np.int64).view(np.uint64).reshape(r.trees, -1),
                       np.array(r.value, np.float32).reshape(r.trees, -1))
                 for r in spark.read.parquet(f"{path}/rounds").orderBy("round").toLocalIterator()]
        binning = Binning(about["cuts"], {int(k): n for k, n in about["levels"].items()}, len(about["start"]))
        return cls(binning, np.array(about["start"]), about["rates"], trees)


class _Writer(MLWriter):
    """Saves a model as one line of JSON and one row per round."""

    def __init__(self, model: BoostedModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m, spark = self.model, SparkSession.active()
        about = {"cuts": m.binning.cuts, "levels": m.binning.levels, "start": m.start.tolist(), "rates": m.rates}
        spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/metadata")
        rows = [(k, len(t.feature), t.feature.ravel().tolist(), t.mask.view(np.int64).ravel().tolist(), t.value.ravel().tolist())
                for k, t in enumerate(m.rounds)]
        spark.createDataFrame(rows, "round int, trees int, feature array<int>, mask array<long>, value array<float>").coalesce(
            1).write.parquet(f"{path}/rounds")


@dataclass
class BoostedTrees:
    """Softmax boosting with second-order splits; ``fit`` reads ``features`` and ``label``."""

    max_depth: int = 5
    rounds: int = 20
    rates: Sequence[float] = (0.2,)
    classes: int = 4

    def fit(self, rows: DataFrame) -> BoostedModel:
        spark, binning = rows.sparkSession, Binning.fit(rows, "features", self.classes)
        counts = {int(r[0]): r[1] for r in rows.groupBy("label").count().collect()}
        start = np.log(np.array([counts.get(c, 0) + 0.5 for c in range(self.classes)]) / (sum(counts.values()) + 1))
        model = BoostedModel(binning, start, list(self.rates))
        folder = fresh_dir(spark, "boosting")
        state = self._write(spark, self._blocks(rows, model), f"{folder}/0")
        if sum(counts.values()) <= ROWS_PER_TASK:
            model.rounds = self._fit_in_tasks(state, binning)
            return model
        rates = np.repeat(self.rates, self.classes)
        before = state
        try:
            for done in range(1, self.rounds + 1):
                model.rounds.append(grow(self.max_depth, rates, lambda trees, nodes: _level(
                    state, binning, trees, nodes).toArrow().to_pydict()))
                before.unpersist()
                if done < self.rounds:
                    before, state = state, self._advance(state, model.rounds[-1])
                    if done % ROUNDS_PER_WRITE:
                        state = state.persist(StorageLevel.MEMORY_AND_DISK)
                    else:
                        state = self._write(spark, state, f"{folder}/{done}")
        finally:
            before.unpersist()
            state.unpersist()
        return model

    def _fit_in_tasks(self, state: DataFrame, binning: Binning) -> list[Trees]:
        """All rounds, with one task per learning rate; each reads all of the few rows."""
        depth, classes, rounds = self.max_depth, self.classes, self.rounds

        def run(group: pa.Table) -> pa.Table:
            at = group.column("rate")[0].as_py()
            blocks = list(_read([group.select(["bins", "labels", "scores"])]))
            bins, labels, scores = (np.concatenate(x) for x in zip(*blocks))
            scores, out = scores[:, :classes], []
            for _ in range(rounds):
                def level(trees, open_nodes):
                    sums = node_sums(bins, labels, scores, binning, trees, open_nodes)
                    tree, slot = np.nonzero(open_nodes)
                    return dict(zip(("tree", "node", "feature", "mask", "left", "right"), (
                        tree, open_nodes[tree, slot], *best_splits(sums[tree, slot], binning))))

                out.append(grow(depth, np.full(classes, rates[at]), level))
                scores = scores + out[-1].scores(bins)
            return pa.table({"rate": pa.array([at] * rounds, pa.int32()), "round": pa.array(range(rounds), pa.int32()),
                             **{c: pa.array([getattr(t, c).tobytes() for t in out], pa.binary())
                                for c in ("feature", "mask", "value")}})

        rates = list(self.rates)
        each = F.explode(F.array(*[F.lit(k) for k in range(len(rates))])).alias("rate")
        found = (state.select("*", each).repartitionByRange(len(rates), "rate").groupBy("rate")
                 .applyInArrow(run, "rate int, round int, feature binary, mask binary, value binary")
                 .toArrow().sort_by([("round", "ascending"), ("rate", "ascending")]))
        parts = [np.frombuffer(b"".join(found.column(c).to_pylist()), kind).reshape(rounds, len(rates) * classes, -1)
                 for c, kind in (("feature", np.int16), ("mask", np.uint64), ("value", np.float32))]
        return [Trees(*(x[k] for x in parts)) for k in range(rounds)]

    @staticmethod
    def _write(spark: SparkSession, state: DataFrame, path: str) -> DataFrame:
        state.write.parquet(path)
        return spark.read.schema(state.schema).parquet(path)

    def _blocks(self, rows: DataFrame, model: BoostedModel) -> DataFrame:
        """Blocks of rows: their bins, labels and first scores."""
        binning, scores = model.binning, np.tile(model.start, len(model.rates)).astype(np.float32)

        def join(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            bins, labels = (np.concatenate(x) for x in zip(*parts))
            return _block(bins, labels, np.tile(scores, (len(labels), 1)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, held = [], 0
            for batch in batches:
                for k in range(0, batch.num_rows, ROWS_PER_BLOCK):
                    part = batch.slice(k, ROWS_PER_BLOCK)
                    if held + part.num_rows > ROWS_PER_BLOCK:
                        yield join(parts)
                        parts, held = [], 0
                    x = part.column(0).flatten().to_numpy().reshape(part.num_rows, -1)
                    parts.append((binning.apply(x), part.column(1).to_numpy().astype(np.uint8)))
                    held += part.num_rows
            if parts:
                yield join(parts)

        return rows.select(vector_to_array("features"), "label").mapInArrow(run, STATE_SCHEMA)

    def _advance(self, state: DataFrame, trees: Trees) -> DataFrame:
        """The blocks with the scores after one more round."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bins, labels, scores in _read(batches):
                yield _block(bins, labels, scores + trees.scores(bins))

        return state.mapInArrow(run, STATE_SCHEMA)


def grow(depth: int, rates: np.ndarray, level: Callable[[Trees, np.ndarray], dict]) -> Trees:
    """One round of trees, level by level.

    ``level`` finds the splits of the open nodes, given as one row per tree, padded with zeros.
    """
    trees, open_nodes = Trees.empty(len(rates), depth), np.ones((len(rates), 1), np.int64)
    for _ in range(depth):
        found = {name: np.asarray(x) for name, x in level(trees, open_nodes).items()}
        split = np.flatnonzero(found["feature"] >= 0)
        if not len(split):
            break
        tree, node = found["tree"][split], found["node"][split]
        trees.feature[tree, node] = found["feature"][split]
        trees.mask[tree, node] = found["mask"][split].astype(np.int64).view(np.uint64)
        for side, name in enumerate(("left", "right")):
            trees.value[tree, 2 * node + side] = found[name][split] * rates[tree]
        below = [np.sort(np.concatenate([2 * node[tree == t], 2 * node[tree == t] + 1])) for t in range(len(rates))]
        open_nodes = np.zeros((len(rates), max(map(len, below))), np.int64)
        for t, nodes in enumerate(below):
            open_nodes[t, :len(nodes)] = nodes
    return trees


def node_sums(bins: np.ndarray, labels: np.ndarray, scores: np.ndarray, binning: Binning, trees: Trees,
              open_nodes: np.ndarray) -> np.ndarray:
    """The rows' gradients and weights by tree, open node and bin, all features in a row."""
    sizes, (count, slots), classes = binning.sizes(), open_nodes.shape, binning.classes
    nodes, columns = trees.nodes(bins), np.ascontiguousarray(bins.T)
    scores = scores.reshape(len(bins), -1, classes)
    chance = np.exp(scores - scores.max(axis=2, keepdims=True))
    chance = (chance / chance.sum(axis=2, keepdims=True)).reshape(len(bins), -1)
    gradient = chance - np.tile(labels[:, None] == np.arange(classes), (1, count // classes))
    weight = chance * (1 - chance)
    place, sums = np.full(trees.feature.shape[1], -1, np.int64), np.empty((count, slots, int(sizes.sum()), 2))
    for t, open_here in enumerate(open_nodes):
        place[:] = -1
        place[open_here[open_here > 0]] = np.arange((open_here > 0).sum())
        slot = place[nodes[:, t]]
        inside = np.flatnonzero(slot >= 0)
        row_start, values = slot[inside] * MAX_BINS, [x[inside, t].astype(np.float64) for x in (gradient, weight)]
        here = columns if len(inside) == len(bins) else columns[:, inside]
        # Feature by feature, the sums being added to stay small enough for the processor's cache.
        for column, size, end in zip(here, sizes, np.cumsum(sizes)):
            at = row_start + column
            for k, value in enumerate(values):
                sums[t, :, end - size:end, k] = np.bincount(at, value, slots * MAX_BINS).reshape(slots, -1)[:, :size]
    return sums


def _block(bins: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (
        bins, labels, scores.astype(np.float32))], names=["bins", "labels", "scores"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for bins, labels, scores in zip(*(c.to_pylist() for c in batch.columns)):
            rows = len(labels)
            if rows:
                yield (np.frombuffer(bins, np.uint8).reshape(rows, -1), np.frombuffer(labels, np.uint8),
                       np.frombuffer(scores, np.float32).reshape(rows, -1))


def _level(state: DataFrame, binning: Binning, trees: Trees, open_nodes: np.ndarray) -> DataFrame:
    """The best split of every open node: each task's sums meet in groups of nodes."""
    width = int(binning.sizes().sum())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*open_nodes.shape, width, 2))
        for bins, labels, scores in _read(batches):
            sums += node_sums(bins, labels, scores, binning, trees, open_nodes)
        tree, slot = np.nonzero((open_nodes > 0) & (sums[:, :, :, 1].sum(axis=2) > 0))
        for k in range(0, len(tree), 512):
            t, at = tree[k:k + 512], slot[k:k + 512]
            yield pa.RecordBatch.from_arrays([
                pa.array(t, pa.int32()), pa.array(at // NODES_PER_GROUP, pa.int32()), pa.array(open_nodes[t, at], pa.int32()),
                pa.array([x.tobytes() for x in sums[t, at]], pa.binary())], names=["tree", "part", "node", "sums"])

    def choose(group: pa.Table) -> pa.Table:
        nodes, at = np.unique(group.column("node").to_numpy(), return_inverse=True)
        sums = np.zeros((len(nodes), width, 2))
        for k, blob in zip(at.tolist(), group.column("sums").to_pylist()):
            sums[k] += np.frombuffer(blob).reshape(width, 2)
        feature, mask, left, right = best_splits(sums, binning)
        return pa.table({"tree": pa.array([group.column("tree")[0].as_py()] * len(nodes), pa.int32()),
                         "node": pa.array(nodes, pa.int32()), "feature": pa.array(feature, pa.int32()),
                         "mask": pa.array(mask), "left": left, "right": right})

    return (state.mapInArrow(add_up, "tree int, part int, node int, sums binary")
            .groupBy("tree", "part").applyInArrow(choose, SPLIT_SCHEMA))
