import json

import pytest
from pyspark.sql import functions as F

from tabstudy.operators import models as M
from tabstudy.operators import tuning
from tabstudy.sources.model_io import save_model, scan_tree_nodes
from tabstudy.sources.trial_io import read_trials, write_trials
from tests.helpers import separable_rows


def _trials(spark, f1s):
    rows = [("decision_tree", "all", i, "{}", None, f, None, None, 0, 0, None) for i, f in enumerate(f1s)]
    from tabstudy.schema import TRIAL_SCHEMA
    return spark.createDataFrame(rows, TRIAL_SCHEMA).drop("is_best")


def _winner(df):
    return [r.trial for r in tuning.best_trial(df).where("is_best").collect()]


def test_best_trial_highest_f1_earliest_tie(spark):
    assert _winner(_trials(spark, [0.7, 0.8, 0.8])) == [1]
    assert _winner(_trials(spark, [0.0, 0.0, 0.0])) == [0]
    assert _winner(_trials(spark, [None, 0.1, None])) == [1]
    assert _winner(_trials(spark, [None, None])) == [0]


def test_grids_follow_nested_order():
    assert len(tuning.TREE_GRID) == 24 and tuning.TREE_GRID[1] == {"max_depth": 6, "min_instances_per_node": 2}
    assert len(tuning.FOREST_GRID) == 48 and tuning.FOREST_GRID[-1] == {"max_depth": 9, "min_instances_per_node": 6}
    assert len(tuning.BOOST_GRID) == 36
    assert tuning.BOOST_GRID[:4] == [
        {"max_depth": 6, "rounds": 40, "learning_rate": 0.1}, {"max_depth": 6, "rounds": 40, "learning_rate": 0.2},
        {"max_depth": 6, "rounds": 40, "learning_rate": 0.3}, {"max_depth": 6, "rounds": 60, "learning_rate": 0.1}]
    assert [g["hidden_layers"] for g in tuning.MLP_GRID] == [
        [10], [20], [30], [10, 10], [10, 20], [10, 30], [20, 10], [20, 20], [20, 30], [30, 10], [30, 20], [30, 30]]


def _count_fits(units, counter):
    wrapped = []
    for u in units:
        def fit(df, _f=u.fit):
            counter.append(1)
            return _f(df)
        wrapped.append(tuning.FitUnit(u.trials, fit, u.score))
    return wrapped


def test_search_is_ordered_single_winner_and_resumes(spark, scratch):
    data = separable_rows(spark)
    grid = [{"max_depth": d, "min_instances_per_node": m} for d in (2, 4) for m in (1, 3)]
    fits = []
    units = _count_fits(tuning.family_units("decision_tree", grid), fits)
    first = tuning.search(spark, data, "decision_tree", "all", units[:2], out_dir=scratch, parallelism=2)
    assert len(fits) == 2 and [r[2] for r in first.rows] == [0, 1]
    res = tuning.search(spark, data, "decision_tree", "all", units, out_dir=scratch, parallelism=3)
    assert len(fits) == 4
    rows = res.trials.orderBy("trial").collect()
    assert [r.trial for r in rows] == [0, 1, 2, 3]
    assert [json.loads(r.params) for r in rows] == grid
    assert sum(r.is_best for r in rows) == 1
    assert all(r.n_train + r.n_test == data.count() for r in rows)
    again = tuning.search(spark, data, "decision_tree", "all", units, out_dir=scratch)
    assert len(fits) == 4 and again.best_trial == res.best_trial
    assert again.best_model() is not None
    serial = tuning.search(spark, data, "decision_tree", "all", tuning.family_units("decision_tree", grid), parallelism=1)
    assert [r[:10] for r in serial.rows] == [r[:10] for r in res.rows]
    assert not data.is_cached


def test_tuned_tree_beats_majority_on_separable_rows(spark):
    data = separable_rows(spark)
    res = tuning.search(spark, data, "decision_tree", "all",
                        tuning.family_units("decision_tree", [{"max_depth": 4, "min_instances_per_node": 1}]))
    test = data.where("split = 'test'")
    majority = test.groupBy("label").count().orderBy(F.desc("count")).first()["count"] / test.count()
    assert res.rows[0][7] > majority


def test_trial_table_round_trip_is_exact(spark, scratch):
    rows = [("mlp", "all", 0, '{"hidden_layers": [10, 20]}', 0.1 + 0.2, None, 1 / 3, 2 / 3, 5, 6, True),
            ("mlp", "all", 1, "{}", None, 0.5, None, None, 0, 0, False)]
    from tabstudy.schema import TRIAL_SCHEMA
    df = spark.createDataFrame(rows, TRIAL_SCHEMA)
    write_trials(df, scratch + "/t")
    write_trials(df, scratch + "/t")
    back = read_trials(spark, scratch + "/t").orderBy("trial").collect()
    assert [tuple(r) for r in back] == rows
    text = open(next(__import__("glob").iglob(scratch + "/t/part-*"))).read().splitlines()
    assert text[0].split("|")[:3] == ["family", "subset", "trial"] and len(text) == 3


def test_boosted_search_scores_and_saves_the_model_of_each_trial(spark, scratch):
    data = separable_rows(spark, n=300)
    grid = [{"max_depth": 3, "rounds": r, "learning_rate": lr} for r in (2, 6) for lr in (0.1, 0.5)]
    res = tuning.search(spark, data, "boosted_trees", "all", tuning.family_units("boosted_trees", grid), scratch)
    test = data.where("split = 'test'")
    alone = M.boosted_trees(3, res.best_params["rounds"], res.best_params["learning_rate"]).fit(data.where("split = 'train'"))
    for model in (alone, M.load_model("boosted_trees", res.model_path)):
        right = model.transform(test).where("label = prediction").count()
        assert right / test.count() == pytest.approx(res.rows[res.best_trial][7])


@pytest.mark.parametrize("family", ["decision_tree", "random_forest"])
def test_one_fit_for_all_depths_finds_the_models_of_separate_fits(spark, scratch, family):
    data = separable_rows(spark)
    grid = [{"max_depth": d, "min_instances_per_node": m} for d in (1, 3, 6) for m in (1, 4)]
    units, alone = tuning.nested_units(family, grid), tuning.family_units(family, grid)
    assert len(units) == 2
    found = tuning.search(spark, data, family, "all", units, scratch)
    assert found.rows == tuning.search(spark, data, family, "all", alone).rows
    train = data.where("split = 'train'")
    models = units[0].fit(train)
    for k, depth in ((0, 1), (2, 3), (4, 6)):
        nodes = [scan_tree_nodes(spark, save_model(m, f"{scratch}/{depth}{name}")).collect()
                 for name, m in (("nested", models[depth]), ("alone", alone[k].fit(train)))]
        assert nodes[0] == nodes[1] and models[depth].getOrDefault("maxDepth") == depth


def test_validation_split_chooses_the_winner(spark):
    from tabstudy.functions.columns import split_side
    data = separable_rows(spark).drop("split").withColumn(
        "split", split_side(F.col("ID"), validation_threshold=3221225472 + 2 ** 29))
    sides = {r.split for r in data.select("split").distinct().collect()}
    assert sides == {"train", "validation", "test"}
    grid = [{"max_depth": 1, "min_instances_per_node": 1}, {"max_depth": 5, "min_instances_per_node": 1}]
    res = tuning.search(spark, data, "decision_tree", "all", tuning.family_units("decision_tree", grid),
                        select_on="validation")
    assert res.best_trial == 1
    assert sum(r[-1] for r in res.rows) == 1


def test_split_sides_nest_when_validation_is_added(spark):
    from tabstudy.functions.columns import split_side
    df = spark.range(3000).select(F.concat(F.lit("A-"), F.col("id").cast("string")).alias("ID"))
    both = df.select("ID", split_side(F.col("ID")).alias("a"),
                     split_side(F.col("ID"), validation_threshold=3221225472 + 2 ** 29).alias("b"))
    assert both.where("a = 'train' and b != 'train'").count() == 0
    assert both.where("a = 'test' and b = 'train'").count() == 0


def test_fits_of_large_tables_take_larger_tasks_before_more():
    from tabstudy.plans.study import fit_tasks
    rows = (0, 100_000, 100_001, 4_800_000, 9_000_000, 52_000_000, 10**9)
    assert [fit_tasks(n) for n in rows] == [1, 1, 2, 48, 48, 52, 1000]


def test_one_walk_through_the_deepest_forest_gives_the_classes_of_all_depths(spark):
    data, depths = separable_rows(spark), (1, 3, 5)
    unit, = tuning.nested_units("random_forest", [{"max_depth": d, "min_instances_per_node": 2} for d in depths])
    models = unit.fit(data.where("split = 'train'"))
    assert [v.shape[1:] for v in models.votes] == [(3, 4)] * 20
    found = {tuple(r)[:4]: r.n for r in unit.score(models, data).groupBy("trial", "split", "label", "prediction").agg(F.sum("n").alias("n")).collect()}
    for trial, depth in enumerate(depths):
        alone = models[depth].transform(data).groupBy("split", "label", "prediction").count().collect()
        assert {k[1:]: n for k, n in found.items() if k[0] == trial} == {tuple(r)[:3]: r["count"] for r in alone}
