"""Grid searches over classifier parameters, with resumable progress.

A search fits one model per grid point on the training rows and scores it on training
and test rows from a single grouped count of (split, label, prediction).  Fits run in a
bounded thread pool, so several Spark jobs share the cluster at once; trial numbers come
from the grid order, never from completion order.

With an output folder, every finished trial is written there, together with the model of
each trial that was the best so far when it finished.  Calling the search again with the
same folder reads the finished trials back and fits only the rest, so a stopped job
resumes without refitting or duplicating trials.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tabstudy.functions.metrics import scores_from_counts
from tabstudy.operators import models as M
from tabstudy.schema import TRIAL_SCHEMA
from tabstudy.session import fresh_dir
from tabstudy.sources.model_io import DepthModels, shallower_models

# The study's grids, in nested-loop order (first parameter outermost).
TREE_GRID = [{"max_depth": d, "min_instances_per_node": m} for d in range(6, 10) for m in range(1, 7)]
FOREST_GRID = [{"max_depth": d, "min_instances_per_node": m} for d in range(2, 10) for m in range(1, 7)]
BOOST_GRID = [{"max_depth": d, "rounds": r, "learning_rate": lr}
              for d in range(6, 10) for r in (40, 60, 80) for lr in (0.1, 0.2, 0.3)]
MLP_GRID = [{"hidden_layers": [a]} for a in (10, 20, 30)] + [
    {"hidden_layers": [a, b]} for a in (10, 20, 30) for b in (10, 20, 30)]

MARKER_SCHEMA = T.StructType(
    [f for f in TRIAL_SCHEMA.fields if f.name != "is_best"]
    + [T.StructField("model_path", T.StringType()), T.StructField("select_f1", T.DoubleType())]
)


@dataclass
class FitUnit:
    """One model fit that yields one or more trials.

    ``score(model, rows)`` returns (trial, split, label, prediction, n) rows for every
    trial the fit serves, and ``pick(model, params)`` the model of one of them.  A boosted fit
    for the most rounds serves all learning rates of its depth and all shorter round counts, and
    the deepest tree or forest may serve all smaller depths.
    """

    trials: list[tuple[int, dict]]
    fit: Callable[[DataFrame], Any]
    score: Callable[[Any, DataFrame], DataFrame]
    pick: Callable[[Any, dict], Any] = lambda model, params: model


def _single_score(trial: int):
    def score(model, rows: DataFrame) -> DataFrame:
        return model.transform(rows).select(F.lit(trial).alias("trial"), "split", "label", "prediction", F.lit(1).alias("n"))
    return score


def _winning_classes(votes: list[np.ndarray]) -> Callable[[Column], Column]:
    """A function of a row's leaf in each tree: the class that most shares go to, by depth."""
    @F.pandas_udf("array<double>")
    def winners(leaves: pd.Series) -> pd.Series:
        if not len(leaves):
            return pd.Series([], dtype=object)
        at, shares = np.stack(leaves).astype(np.int64), 0.0
        for tree, vote in enumerate(votes):
            shares = shares + vote[at[:, tree]]
        return pd.Series(list(shares.argmax(axis=2).astype(float)), dtype=object)

    return winners


def nested_units(family: str, grid: Sequence[dict], cfg: M.ModelConfig = M.ModelConfig()) -> list[FitUnit]:
    """The fits of a grid of trees or forests, one for all depths: the trials score as if fitted alone."""
    build = {"decision_tree": lambda *p: M.decision_tree(*p, cfg), "random_forest": lambda *p: M.random_forest(*p, 20, cfg)}[family]
    alike: dict[int, list[tuple[int, dict]]] = {}
    for i, p in enumerate(grid):
        alike.setdefault(p["min_instances_per_node"], []).append((i, p))

    def unit(least: int, trials: list[tuple[int, dict]]) -> FitUnit:
        depths = sorted({p["max_depth"] for _, p in trials})

        def fit(train: DataFrame) -> dict:
            spark = train.sparkSession
            return shallower_models(spark, build(depths[-1], least).fit(train), depths, fresh_dir(spark, "nested_trees"))

        def score(models: DepthModels, rows: DataFrame) -> DataFrame:
            deepest = models[depths[-1]].copy().setLeafCol("leaf").setPredictionCol("").setRawPredictionCol("").setProbabilityCol("")
            counts = deepest.transform(rows).withColumn("n", F.lit(1))
            if family == "decision_tree":  # a tree has few leaves, so rows are counted first
                counts = counts.groupBy("split", "label", "leaf").agg(F.count("*").alias("n"))
                leaves = F.array("leaf")
            else:
                leaves = vector_to_array("leaf")
            # Counted before the trials part, so that each row is passed on once.
            counts = counts.select("split", "label", "n", _winning_classes(models.votes)(leaves).alias("won")).groupBy(
                "split", "label", "won").agg(F.sum("n").alias("n"))
            each = F.array(*[F.struct(F.lit(i).alias("trial"), F.col("won")[depths.index(p["max_depth"])].alias("prediction"))
                             for i, p in trials])
            return counts.select("split", "label", "n", F.explode(each).alias("t")).select(
                "t.trial", "split", "label", "t.prediction", "n")

        return FitUnit(trials, fit, score, lambda models, p: models[p["max_depth"]])

    return [unit(*x) for x in alike.items()]


def family_units(family: str, grid: Sequence[dict], cfg: M.ModelConfig = M.ModelConfig(),
                 num_inputs: int = 25, mlp_scale: bool = False) -> list[FitUnit]:
    """The fits a family's grid needs, each with the trials it serves."""
    units: list[FitUnit] = []
    if family == "decision_tree":
        for i, p in enumerate(grid):
            est = M.decision_tree(p["max_depth"], p["min_instances_per_node"], cfg)
            units.append(FitUnit([(i, p)], est.fit, _single_score(i)))
    elif family == "random_forest":
        for i, p in enumerate(grid):
            est = M.random_forest(p["max_depth"], p["min_instances_per_node"], 20, cfg)
            units.append(FitUnit([(i, p)], est.fit, _single_score(i)))
    elif family == "mlp":
        for i, p in enumerate(grid):
            est = M.perceptron(p["hidden_layers"], num_inputs, cfg, scale=mlp_scale)
            units.append(FitUnit([(i, p)], est.fit, _single_score(i)))
    elif family == "boosted_trees":
        by_depth: dict[int, list[tuple[int, dict]]] = {}
        for i, p in enumerate(grid):
            by_depth.setdefault(p["max_depth"], []).append((i, p))
        for depth, trials in by_depth.items():
            rates = dict.fromkeys(p["learning_rate"] for _, p in trials)
            est = M.boosted_trees(depth, max(p["rounds"] for _, p in trials), *rates, cfg=cfg)
            units.append(FitUnit(trials, est.fit, _boost_score(trials),
                                 lambda model, p: model.trial(p["learning_rate"], p["rounds"])))
    else:
        raise ValueError(f"unknown family {family!r}")
    return units


def _boost_score(trials: list[tuple[int, dict]]):
    def score(model, rows: DataFrame) -> DataFrame:
        each = F.posexplode(model.predictions("features", [(p["learning_rate"], p["rounds"]) for _, p in trials]))
        numbers = F.array(*[F.lit(i) for i, _ in trials])
        return rows.select("split", "label", each.alias("at", "prediction")).select(
            numbers[F.col("at")].alias("trial"), "split", "label", "prediction", F.lit(1).alias("n"))
    return score


def best_trial(trials: DataFrame, keys: Sequence[str] = ("family", "subset")) -> DataFrame:
    """Flag the trial with the highest test F1 per key, the smallest trial on ties.

    A null F1 ranks below every number, and a table whose F1s are all 0 still gets a
    winner (its first trial).
    """
    w = Window.partitionBy(*keys).orderBy(F.col("test_f1").desc_nulls_last(), F.col("trial").asc())
    ranked = trials.withColumn("_r", F.row_number().over(w))
    return ranked.withColumn("is_best", F.col("_r") == 1).drop("_r")


@dataclass
class SearchResult:
    """A finished search: the trial table, the winning trial and its model."""

    trials: DataFrame
    best_trial: int
    best_params: dict
    family: str
    model: Any = None
    model_path: str | None = None
    rows: list[tuple] = field(default_factory=list)

    def best_model(self):
        if self.model is None and self.model_path:
            self.model = M.load_model(self.family, self.model_path)
        return self.model


def _key(row: dict) -> tuple:
    f1 = row["select_f1"]
    return (0 if f1 is None else 1, f1 if f1 is not None else 0.0, -row["trial"])


def _read_markers(spark: SparkSession, folder: str) -> list[dict]:
    try:
        return [r.asDict() for r in spark.read.schema(MARKER_SCHEMA).json(f"{folder}/trials").collect()]
    except AnalysisException:
        return []


def search(
    spark: SparkSession,
    data: DataFrame,
    family: str,
    subset: str,
    units: Sequence[FitUnit],
    out_dir: str | None = None,
    parallelism: int = 4,
    select_on: str = "test",
) -> SearchResult:
    """Fit every unit on the 'train' rows of ``data`` and score all rows.

    ``data`` has ``split``, ``label`` and ``features``.  It is cached for the search's
    duration when not cached already, and released afterwards.  The winner has the best
    F1 on the ``select_on`` split: 'test' by default, or 'validation' when ``data`` holds
    such rows, so the reported test scores do not also choose the winner.
    """
    finished: dict[int, dict] = {}
    if out_dir:
        for r in _read_markers(spark, out_dir):
            finished[r["trial"]] = r
    todo = [u for u in units if not all(i in finished for i, _ in u.trials)]

    cached_here = False
    if todo and not data.is_cached:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
        cached_here = True
    train = data.where(F.col("split") == "train")

    lock = threading.Lock()
    best: dict[str, Any] = {"row": None, "model": None}
    for r in finished.values():
        if r.get("model_path") and (best["row"] is None or _key(r) > _key(best["row"])):
            best["row"] = r

    def run(unit: FitUnit) -> list[dict]:
        model = unit.fit(train)
        counts = (unit.score(model, data)
                  .groupBy("trial", "split", "label", "prediction").agg(F.sum("n").alias("count")).collect())
        rows = []
        for i, params in unit.trials:
            s = scores_from_counts((r["split"], r["label"], r["prediction"], r["count"])
                                   for r in counts if r["trial"] == i)
            tr, te = s.get("train", {}), s.get("test", {})
            rows.append({
                "family": family, "subset": subset, "trial": i,
                "params": json.dumps(params, sort_keys=False),
                "train_f1": tr.get("f1"), "test_f1": te.get("f1"),
                "train_accuracy": tr.get("accuracy"), "test_accuracy": te.get("accuracy"),
                "n_train": int(tr.get("n", 0)), "n_test": int(te.get("n", 0)),
                "model_path": None, "select_f1": s.get(select_on, {}).get("f1"),
            })
        with lock:
            top = max(rows, key=_key)
            if best["row"] is None or _key(top) > _key(best["row"]):
                model = unit.pick(model, dict(unit.trials)[top["trial"]])
                if out_dir:
                    path = f"{out_dir}/models/trial={top['trial']:04d}"
                    model.write().overwrite().save(path)
                    top["model_path"] = path
                best["row"], best["model"] = top, model
        if out_dir:
            first = min(i for i, _ in unit.trials)
            (spark.createDataFrame([tuple(r[f.name] for f in MARKER_SCHEMA.fields) for r in rows], MARKER_SCHEMA)
             .coalesce(1).write.mode("overwrite").json(f"{out_dir}/trials/unit={first:04d}"))
        return rows

    try:
        if todo:
            with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(todo)))) as pool:
                for rows in pool.map(run, todo):
                    for r in rows:
                        finished[r["trial"]] = r
    finally:
        if cached_here:
            data.unpersist()

    ordered = [finished[i] for i in sorted(finished)]
    top = max(ordered, key=_key)
    table_rows = [tuple(r[f.name] for f in TRIAL_SCHEMA.fields if f.name != "is_best") + (r is top,)
                  for r in ordered]
    trials = spark.createDataFrame(table_rows, TRIAL_SCHEMA)
    model = best["model"] if best["row"] is not None and best["row"]["trial"] == top["trial"] else None
    path = best["row"]["model_path"] if best["row"] is not None and best["row"]["trial"] == top["trial"] else None
    return SearchResult(trials=trials, best_trial=top["trial"], best_params=json.loads(top["params"]),
                        family=family, model=model, model_path=path, rows=table_rows)


def compare_families(results: Sequence[SearchResult], majority_accuracy: float | None,
                     majority_f1: float | None, spark: SparkSession) -> DataFrame:
    """One row per family: its own best trial's number, params and test scores, beside the
    majority-class floor."""
    schema = T.StructType([
        T.StructField("family", T.StringType()), T.StructField("trial", T.IntegerType()),
        T.StructField("params", T.StringType()), T.StructField("test_accuracy", T.DoubleType()),
        T.StructField("test_f1", T.DoubleType()), T.StructField("majority_accuracy", T.DoubleType()),
        T.StructField("majority_f1", T.DoubleType()),
    ])
    names = [f.name for f in TRIAL_SCHEMA.fields]
    rows = []
    for res in results:
        best = next(dict(zip(names, r)) for r in res.rows if r[names.index("is_best")])
        rows.append((res.family, best["trial"], best["params"], best["test_accuracy"], best["test_f1"],
                     majority_accuracy, majority_f1))
    return spark.createDataFrame(rows, schema)
