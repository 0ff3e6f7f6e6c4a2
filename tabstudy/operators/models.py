"""Severity classifiers: MLlib's decision tree, random forest and perceptron, and boosted trees.

Every estimator reads a ``features`` vector and a double ``label``.  MLlib's boosted trees only
know two classes, so boosting has a module of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel, DecisionTreeClassifier, MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier, RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.operators.boosting import BoostedModel, BoostedTrees
from tabstudy.schema import NUM_CLASSES

SEED = 42


@dataclass(frozen=True)
class ModelConfig:
    """Shared settings: the vector column, label column, seed, classes and tree bins."""

    features_col: str = "features"
    label_col: str = "label"
    seed: int = SEED
    num_classes: int = NUM_CLASSES
    max_bins: int = 32
    num_features: int | None = None


def decision_tree(max_depth: int = 6, min_instances_per_node: int = 2,
                  cfg: ModelConfig = ModelConfig()) -> DecisionTreeClassifier:
    """A Gini decision tree."""
    return DecisionTreeClassifier(
        featuresCol=cfg.features_col, labelCol=cfg.label_col, maxDepth=max_depth,
        minInstancesPerNode=min_instances_per_node, maxBins=cfg.max_bins, impurity="gini",
        seed=cfg.seed, checkpointInterval=10,
    )


def random_forest(max_depth: int = 5, min_instances_per_node: int = 2, num_trees: int = 20,
                  cfg: ModelConfig = ModelConfig()) -> RandomForestClassifier:
    """A forest of bootstrapped Gini trees; the prediction averages tree probabilities."""
    return RandomForestClassifier(
        featuresCol=cfg.features_col, labelCol=cfg.label_col, maxDepth=max_depth,
        minInstancesPerNode=min_instances_per_node, numTrees=num_trees, maxBins=cfg.max_bins,
        impurity="gini", bootstrap=True, seed=cfg.seed, checkpointInterval=10,
    )


def boosted_trees(max_depth: int = 5, rounds: int = 20, *learning_rates: float,
                  cfg: ModelConfig = ModelConfig()) -> BoostedTrees:
    """Boosted trees for all classes; several learning rates are fitted side by side."""
    return BoostedTrees(max_depth, rounds, learning_rates or (0.2,), cfg.num_classes)


def perceptron(hidden_layers: Sequence[int] = (12, 4, 16, 4), num_inputs: int = 25,
               cfg: ModelConfig = ModelConfig(), max_iter: int = 100, scale: bool = False):
    """A multilayer perceptron; input width from the data, one output per class.

    With ``scale`` the inputs are standardised first (a two-stage pipeline).
    """
    layers = [int(num_inputs)] + [int(h) for h in hidden_layers] + [cfg.num_classes]
    if not scale:
        return MultilayerPerceptronClassifier(
            featuresCol=cfg.features_col, labelCol=cfg.label_col, layers=layers,
            seed=cfg.seed, maxIter=max_iter)
    scaler = StandardScaler(inputCol=cfg.features_col, outputCol="_scaled", withMean=True, withStd=True)
    mlp = MultilayerPerceptronClassifier(
        featuresCol="_scaled", labelCol=cfg.label_col, layers=layers, seed=cfg.seed, maxIter=max_iter)
    return Pipeline(stages=[scaler, mlp])


MODEL_CLASSES = {
    "decision_tree": DecisionTreeClassificationModel,
    "random_forest": RandomForestClassificationModel,
    "boosted_trees": BoostedModel,
    "mlp": MultilayerPerceptronClassificationModel,
    "pipeline": PipelineModel,
}


def load_model(family: str, path: str):
    """Load a saved model of the given family."""
    try:
        return MODEL_CLASSES[family].load(path)
    except Exception:
        if family == "mlp":
            return PipelineModel.load(path)
        raise


def predictions(model, rows: DataFrame, keep: Sequence[str] = ("ID", "label"),
                with_probability: bool = False) -> DataFrame:
    """Score rows: the kept columns, ``prediction`` and optionally class ``probability``."""
    scored = model.transform(rows)
    cols: list[Column] = [F.col(c) for c in keep] + [F.col("prediction")]
    if with_probability:
        cols.append(vector_to_array("probability").alias("probability"))
    return scored.select(*cols)
