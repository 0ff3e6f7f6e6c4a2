"""Saving fitted models and reading a saved tree's node records back.

The saved layout is MLlib's: ``<path>/metadata`` (JSON) and ``<path>/data`` (Parquet),
one row per node for a single tree, and ``treeID`` with a nested ``nodeData`` struct for
an ensemble.  This module is the one place that reads that layout.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

NODE_COLUMNS = ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain",
                "leftChild", "rightChild", "split"]


def save_model(model, path: str) -> str:
    """Save, replacing whatever an earlier save left at ``path``."""
    model.write().overwrite().save(path)
    return path


def scan_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """A saved tree's nodes in ascending id; an ensemble's carry ``tree_id`` first."""
    raw = spark.read.parquet(f"{path.rstrip('/')}/data")
    if "nodeData" in raw.columns:
        return raw.select(F.col("treeID").cast("int").alias("tree_id"),
                          *[F.col("nodeData")[c].alias(c) for c in NODE_COLUMNS]).orderBy("tree_id", "id")
    return raw.select(*NODE_COLUMNS).orderBy("id")


def _cut_tree(nodes: dict[int, Row], depth: int) -> list[tuple]:
    """The node records of a tree that stopped growing at ``depth``, as ``NODE_COLUMNS``.

    Like a fitted tree, it has no two sibling leaves with one prediction.
    """
    def leaf(r: Row, impurity: float) -> list[list]:
        return [[0, r.prediction, impurity, r.impurityStats, r.rawCount, -1.0, -1, -1, (-1, [], -1)]]

    def below(at: int, level: int) -> list[list]:
        r = nodes[at]
        if level == depth:
            impurity = 1.0
            for n in r.impurityStats:
                impurity -= (n / sum(r.impurityStats)) ** 2
            return leaf(r, impurity)
        if r.leftChild < 0:
            return leaf(r, r.impurity)
        left, right = below(r.leftChild, level + 1), below(r.rightChild, level + 1)
        if len(left) == len(right) == 1 and left[0][1] == right[0][1]:
            return leaf(r, r.impurity)
        for part, shift in ((left, 1), (right, 1 + len(left))):
            for n in part:
                n[0] += shift
                n[6:8] = [c + shift if c > 0 else c for c in n[6:8]]
        return [[0, r.prediction, r.impurity, r.impurityStats, r.rawCount, r.gain, 1, 1 + len(left), tuple(r.split)], *left, *right]

    return [tuple(n) for n in below(0, 0)]


class DepthModels(dict):
    """The models of one fit by depth.

    ``votes`` holds for each tree of the deepest, by leaf from left to right, depth and class, the class
    shares that a row of this leaf gets from the tree of that depth.
    """

    votes: list[np.ndarray]


def _leaf_shares(nodes: dict[int, Row], cut: list[tuple]) -> np.ndarray:
    """The class shares that ``cut``, the top of a tree, gives to the rows of each of the tree's leaves."""
    counts = []

    def walk(at: int, top: int) -> None:
        if nodes[at].leftChild < 0:
            counts.append(cut[top][3])
            return
        left, right = cut[top][6:8]
        walk(nodes[at].leftChild, left if left > 0 else top)
        walk(nodes[at].rightChild, right if right > 0 else top)

    walk(0, 0)
    found = np.array(counts, float)
    return found / np.maximum(found.sum(axis=1, keepdims=True), 1e-300)


def shallower_models(spark: SparkSession, model, depths: Sequence[int], path: str) -> DepthModels:
    """The models that the same fit finds with a smaller maximal depth, by depth.

    Trees grow level by level, and no level depends on later ones, so a shallower tree is the top of a
    deeper one.  Only nodes are read, never data rows.  ``path`` is a new folder.
    """
    deepest, found = model.getOrDefault("maxDepth"), DepthModels()
    saved = spark.read.parquet(f"{save_model(model, f'{path}/{deepest}')}/data")
    trees: dict[int, dict[int, Row]] = {}
    for r in saved.collect():
        node = r.nodeData if "nodeData" in saved.columns else r
        trees.setdefault(r.treeID if "treeID" in saved.columns else 0, {})[node.id] = node
    cuts = {depth: [_cut_tree(trees[tree], depth) for tree in sorted(trees)] for depth in depths}
    for depth in depths:
        if depth == deepest:
            found[depth] = model
            continue
        rows = [(tree, n) if "nodeData" in saved.columns else n for tree, cut in zip(sorted(trees), cuts[depth]) for n in cut]
        out = f"{path}/{depth}"
        about = model.copy({model.maxDepth: depth})
        save_model(about, out)
        spark.createDataFrame(rows, saved.schema).coalesce(1).write.mode("overwrite").parquet(f"{out}/data")
        found[depth] = type(model).load(out)
    found.votes = [np.stack([_leaf_shares(trees[tree], cuts[d][k]) for d in depths], axis=1) for k, tree in enumerate(sorted(trees))]
    return found
