"""The booster: both ways of taking its passes, splits by category, and odd tables."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from tabstudy.operators import boosting
from tabstudy.operators.boosting import Binning, BoostedTrees, best_splits
from tests.helpers import separable_rows


def test_passes_over_many_tasks_and_inside_one_grow_the_same_trees(spark, monkeypatch):
    data = separable_rows(spark, n=400).repartition(3)
    small = BoostedTrees(3, 7, (0.1, 0.4)).fit(data)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 0)
    large = BoostedTrees(3, 7, (0.1, 0.4)).fit(data)
    assert len(small.rounds) == len(large.rounds) == 7
    for a, b in zip(small.rounds, large.rounds):
        assert (a.feature == b.feature).all() and (a.mask == b.mask).all()
        assert np.allclose(a.value, b.value, atol=1e-5)


def test_small_batches_of_a_task_are_summed_as_one_block_and_nothing_stays_cached(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 0)
    data, held = separable_rows(spark, n=400).coalesce(1), len(spark.sparkContext._jsc.getPersistentRDDs())
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        model = BoostedTrees(2, 3).fit(data)
        assert BoostedTrees()._blocks(data, model).count() == 1
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == held


def test_more_rounds_fit_the_training_rows_better(spark):
    data = separable_rows(spark, n=400)
    model = BoostedTrees(4, 20, (0.3,)).fit(data)
    right = [m.transform(data).where("label = prediction").count() for m in (model.trial(0.3, 1), model)]
    assert right[1] >= max(right[0], 0.93 * 400)


def test_categories_split_into_sets():
    binning = Binning([None, [0.5]], {0: 4}, 2)
    # Categories 0 and 3 pull one way, 1 and 2 the other; the number tells nothing.
    sums = np.array([[[-5, 5], [5, 5], [5, 5], [-5, 5], [0, 10], [0, 10]]], float)
    feature, mask, left, right = best_splits(sums, binning)
    assert feature.tolist() == [0] and mask.tolist() == [0b1001]
    assert left[0] == pytest.approx(10 / 11) and right[0] == pytest.approx(-10 / 11)
    assert best_splits(np.zeros((1, 6, 2)), binning)[0].tolist() == [-1]


def test_one_class_and_constant_features_give_that_class(spark):
    rows = spark.createDataFrame([(2.0, 1.0, 7.0)] * 12, "label double, a double, b double")
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    model = BoostedTrees(2, 2).fit(rows)
    assert {r.prediction for r in model.transform(rows).collect()} == {2.0}
