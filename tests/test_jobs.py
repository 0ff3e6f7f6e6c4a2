"""Multi-step jobs on the small tables: reruns change nothing, outputs agree with inputs."""

import os

from pyspark.sql import functions as F

from tabstudy.operators.versions import merge_report_redeliveries
from tabstudy.plans import jobs
from tabstudy.plans.study import Study
from tabstudy.sources import landed_csv, tables


def test_refresh_twice_gives_the_same_tables(spark, small_dir, scratch):
    reports = tables.crash_reports(spark, small_dir)
    lines = tables.report_csv_lines(spark, small_dir)
    first = jobs.refresh_cleaned(spark, reports, lines, scratch + "/a")
    second = jobs.refresh_cleaned(spark, reports, lines, scratch + "/b")
    assert first.count() == second.count() > 0
    assert first.exceptAll(second).count() == 0
    merged_a = spark.read.parquet(scratch + "/a/merged")
    merged_b = spark.read.parquet(scratch + "/b/merged")
    assert merged_a.exceptAll(merged_b).count() == 0
    assert merged_a.select("ID").distinct().count() == merged_a.count()


def test_merge_rerun_on_its_own_output_changes_nothing(spark, small_dir):
    reports = tables.crash_reports(spark, small_dir)
    landed = landed_csv.good_report_rows(landed_csv.parse_landed_lines(tables.report_csv_lines(spark, small_dir)))
    once = merge_report_redeliveries(reports, landed)
    twice = merge_report_redeliveries(once, landed)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    ids = reports.select("ID").union(landed.select("ID")).distinct().count()
    assert once.count() == ids


def test_explained_tree_and_scoring_reuse_one_search(spark, small_dir, scratch):
    s = Study(spark, small_dir, out_dir=scratch)
    grid = [{"max_depth": 3, "min_instances_per_node": 2}, {"max_depth": 4, "min_instances_per_node": 2}]
    res = s.tune("decision_tree", "all", grid)
    again = s.tune("decision_tree", "all", grid)
    assert again.best_trial == res.best_trial and again.model_path == res.model_path
    other = s.tune("decision_tree", "all", grid[:1])
    assert [r[2] for r in other.rows] == [0]
    assert os.path.isdir(os.path.join(scratch, "category_dictionary"))
    counts = s.dictionary.groupBy("column_name").agg(F.max("idx").alias("m"), F.count("*").alias("n")).collect()
    assert all(r.m == r.n - 1 for r in counts)


def test_common_rows_ablation_scores_every_subset_on_the_same_rows(spark, small_dir, scratch):
    s = Study(spark, small_dir, out_dir=scratch)
    grid = [{"max_depth": 2, "min_instances_per_node": 1}]
    subsets = ["coordinates_only", "no_environment"]
    union = list(dict.fromkeys(c for sub in subsets for c in s.subset_columns(sub)))
    counts = {sub: s.tune("decision_tree", sub, grid, complete_in=union).rows[0][8:10] for sub in subsets}
    assert counts["coordinates_only"] == counts["no_environment"]
    plain = s.tune("decision_tree", "coordinates_only", grid).rows[0][8:10]
    assert plain[0] >= counts["coordinates_only"][0]


def test_row_loss_audit_of_empty_input_has_null_fraction(spark):
    from tabstudy.operators.profile import row_loss_audit
    empty = spark.createDataFrame([], "x double")
    r = row_loss_audit(empty, empty).first()
    assert (r.n_before, r.n_after, r.n_lost, r.lost_fraction) == (0, 0, 0, None)
