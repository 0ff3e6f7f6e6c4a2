"""Laws the model and exploration queries must obey on the sf0.01 tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstudy.plans import queries as Q


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def floor(spark, sf):
    return {r.split: r for r in Q.majority_baseline_metrics(spark, sf).collect()}


@pytest.fixture(scope="module")
def test_ids(spark, sf):
    rows = Q.assemble_features(spark, sf).join(Q.train_test_split(spark, sf).select("ID", "split"), "ID")
    return {r.ID for r in rows.where("split = 'test'").select("ID").collect()}


def _accuracy(df):
    return df.where(F.col("label") == F.col("prediction")).count() / df.count()


def test_majority_floor_law(floor):
    for r in floor.values():
        assert r.weighted_f1 == pytest.approx(2 * r.accuracy ** 2 / (1 + r.accuracy))


@pytest.mark.parametrize("name", ["decision_tree", "random_forest", "boosted_trees", "mlp", "state_category_tree"])
def test_classifier_scores_each_test_id_once_and_beats_floor(spark, sf, floor, test_ids, name):
    out = getattr(Q, name)(spark, sf)
    ids = [r.ID for r in out.select("ID").collect()]
    assert len(ids) == len(set(ids))
    if name != "state_category_tree":
        assert set(ids) == test_ids
    assert _accuracy(out) >= floor["test"].accuracy - 0.005
    if "probability" in out.columns:
        assert out.where(F.abs(F.aggregate("probability", F.lit(0.0), lambda a, b: a + b) - 1) > 1e-9).count() == 0


def test_tuned_tree_table_and_best_model(spark, sf):
    trials = Q.tune_decision_tree(spark, sf).orderBy("trial").collect()
    assert [t.trial for t in trials] == list(range(24)) and sum(t.is_best for t in trials) == 1
    best = next(t for t in trials if t.is_best)
    assert best.test_f1 == max(t.test_f1 for t in trials)
    scored = Q.score_rows(spark, sf)
    assert scored.where("predicted_severity != cast(prediction as int) + 1").count() == 0
    again = Q.model_save_reload(spark, sf)
    assert again.where("prediction != reloaded_prediction").count() == 0


def test_tree_explanation_counts_add_up(spark, sf):
    table = Q.tree_explanation_job(spark, sf)
    leaves = table.where("is_leaf").collect()
    n_train = Q.tune_decision_tree(spark, sf).first().n_train
    assert sum(r.n_rows for r in leaves) == n_train
    assert all(r.n_rows == r.n_0 + r.n_1 + r.n_2 + r.n_3 for r in leaves)
    assert table.where("not is_leaf and leaf_order is not null").count() == 0


def test_quantiles_are_column_values_within_rank_bound(spark, sf):
    q = Q.approx_feature_quantiles(spark, sf)
    rows = Q.assemble_features(spark, sf).join(Q.train_test_split(spark, sf).select("ID", "split"), "ID")
    clean = Q.clean_table(spark, sf).join(rows.where("split = 'train'").select("ID"), "ID")
    for feature in ("Start_Lat", "Duration"):
        values = np.sort(np.array([r[0] for r in clean.select(feature).collect()]))
        n = len(values)
        for r in q.where(F.col("feature") == feature).collect():
            assert r.value in set(values)
            lo, hi = np.searchsorted(values, r.value, "left"), np.searchsorted(values, r.value, "right")
            assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
