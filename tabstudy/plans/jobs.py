"""Multi-step jobs: refreshing the cleaned table from landed files, exploring clusters,
tuning and comparing classifier families, ablating feature groups, explaining trees,
scoring landed reports, and the whole study in its batch and state variants."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.operators import cleaning, clustering, explain, features as feat, scaling, tuning
from tabstudy.operators import models as M
from tabstudy.operators.categories import index_categories
from tabstudy.operators.versions import merge_report_redeliveries
from tabstudy.plans.presets import ABLATION_SUBSETS
from tabstudy.plans.study import Study
from tabstudy.schema import CATEGORY_OUTPUTS, ID, INGESTED_AT, LABEL, REPORT_NAMES
from tabstudy.sources import landed_csv, model_io, trial_io

SUMMARY_SCHEMA = T.StructType([
    T.StructField("subset", T.StringType()), T.StructField("trial", T.IntegerType()),
    T.StructField("params", T.StringType()), T.StructField("test_accuracy", T.DoubleType()),
    T.StructField("test_f1", T.DoubleType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
])


def refresh_cleaned(spark: SparkSession, reports: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse and validate landed lines, quarantine bad ones, upsert the good ones into the
    report table, and clean the merged table with a dictionary fitted on it.

    Writes ``quarantine``, ``merged``, ``category_dictionary`` and ``cleaned`` under
    ``out_dir``; each is a deterministic function of the inputs, so a rerun rewrites the
    same tables.
    """
    parsed = landed_csv.write_parsed(lines, f"{out_dir}/parsed")
    landed_csv.quarantined_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good = landed_csv.good_report_rows(parsed)
    merge_report_redeliveries(reports, good).write.mode("overwrite").parquet(f"{out_dir}/merged")
    merged = spark.read.parquet(f"{out_dir}/merged")
    cleaning.require_labels(merged)
    index_categories(merged, list(CATEGORY_OUTPUTS)).write.mode("overwrite").parquet(f"{out_dir}/category_dictionary")
    dictionary = spark.read.parquet(f"{out_dir}/category_dictionary")
    cleaning.clean_reports(merged, dictionary).write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    return spark.read.parquet(f"{out_dir}/cleaned")


def explore_clusters(spark: SparkSession, rows: DataFrame, ks=range(10, 20), threshold: float = 0.95) -> DataFrame:
    """Elbow sweeps before and after standardising and reducing to the fewest components
    above ``threshold`` of the variance: (sweep, k, wcss, n_components)."""
    raw = clustering.elbow(spark, rows, "cluster_features", ks)
    scaled = scaling.standardize(rows)
    comps = scaling.fit_components(scaled)
    k = scaling.chosen_count(comps, threshold)
    reduced = clustering.elbow(spark, scaling.project(scaled, comps, k), "pca", ks)
    width = len(comps.ratios)
    return (raw.select(F.lit("raw").alias("sweep"), "k", "wcss", F.lit(width).alias("n_components"))
            .unionByName(reduced.select(F.lit("pca").alias("sweep"), "k", "wcss", F.lit(k).alias("n_components"))))


def compare(s: Study, results: list[tuning.SearchResult]) -> DataFrame:
    """Each family's best trial beside the majority-class floor on the test rows."""
    floor = s.majority(s.model_rows(s.groups.features()).select("split", LABEL))
    test = floor.where(F.col("split") == "test").first()
    acc = float(test["accuracy"]) if test else None
    f1 = float(test["weighted_f1"]) if test else None
    return tuning.compare_families(results, acc, f1, s.spark)


def tune_classifiers(s: Study, families=("decision_tree", "random_forest", "mlp")) -> DataFrame:
    """Tune each family on the full feature set; write the trial tables, the comparison
    and the best tree.  Resumes from the study folder after a stop."""
    results = [s.tune(f) for f in families]
    for res in results:
        trial_io.write_trials(res.trials, f"{s.out_dir}/trial_tables/{res.family}/all")
    compare(s, results).write.mode("overwrite").parquet(f"{s.out_dir}/family_comparison")
    tree = next((r for r in results if r.family == "decision_tree"), None)
    if tree is not None:
        model_io.save_model(tree.best_model(), f"{s.out_dir}/best_tree")
    out = results[0].trials
    for res in results[1:]:
        out = out.unionByName(res.trials)
    return out


def ablate(s: Study, subsets: list[str], family: str = "decision_tree", common_rows: bool = False,
           grid: list[dict] | None = None) -> DataFrame:
    """Retune ``family``'s grid on each subset; the best trial of each as a summary row.

    Every subset uses the same id-based split; rows must be complete in the subset, or,
    with ``common_rows``, in every subset's columns, so all subsets score the same rows.
    Writes each subset's trial table and the summary.
    """
    rows = []
    union = list(dict.fromkeys(c for sub in subsets for c in s.subset_columns(sub))) if common_rows else None
    for subset in subsets:
        res = s.tune(family, subset, grid, complete_in=union)
        trial_io.write_trials(res.trials, f"{s.out_dir}/trial_tables/{family}/{subset}")
        names = [f.name for f in res.trials.schema.fields]
        best = next(dict(zip(names, r)) for r in res.rows if r[names.index("is_best")])
        rows.append((subset, best["trial"], best["params"], best["test_accuracy"], best["test_f1"],
                     best["n_train"], best["n_test"]))
    summary = s.spark.createDataFrame(rows, SUMMARY_SCHEMA)
    list_key = hashlib.sha256(json.dumps(subsets).encode()).hexdigest()[:20]
    summary.write.mode("overwrite").parquet(f"{s.out_dir}/ablation/{family}/{list_key}")
    return summary


def explain_best_tree(s: Study, subset: str = "all") -> DataFrame:
    """Save the subset's best tuned tree, read its nodes back, and write its rules joined
    with the per-leaf class counts of its training rows.  Each call writes a folder of its
    own, so what an earlier call returned stays readable."""
    res = s.tune("decision_tree", subset)
    model = res.best_model()
    base = f"{s.out_dir}/explained/{subset}/{uuid.uuid4().hex[:12]}"
    rules = explain.tree_rules(s.spark, model, s.subset_columns(subset), f"{base}/model")
    rules.write.mode("overwrite").parquet(f"{base}/tree_rules")
    rules = s.spark.read.parquet(f"{base}/tree_rules")
    train = s.model_rows(s.subset_columns(subset)).where(F.col("split") == "train")
    explain.leaf_profile(model, rules, train).write.mode("overwrite").parquet(f"{base}/tree_leaf_profile")
    profile = s.spark.read.parquet(f"{base}/tree_leaf_profile")
    return explain.explained_tree(rules, profile)


def score_landed(s: Study, out_dir: str) -> DataFrame:
    """Score the latest landed line of each report id with the saved best tree and the
    saved category dictionary; a category value the dictionary lacks skips the row."""
    spark = s.spark
    res = s.tune("decision_tree")
    if res.model_path is None:
        res.model_path = model_io.save_model(res.best_model(), f"{s.out_dir}/best_tree")
    model = M.load_model("decision_tree", res.model_path)
    dictionary = spark.read.parquet(f"{s.out_dir}/category_dictionary")
    good = landed_csv.good_report_rows(landed_csv.parse_landed_lines(s.lines))
    order = [INGESTED_AT, "file_name", "line_no"]
    latest = good.groupBy(ID).agg(F.max(F.struct(*order, *[c for c in REPORT_NAMES if c != ID])).alias("_v"))
    latest = latest.select(ID, *[F.col("_v")[c].alias(c) for c in REPORT_NAMES[1:]])
    features = s.groups.features()
    clean = cleaning.clean_reports(latest, dictionary, with_label=False)
    rows = feat.assemble(cleaning.complete_cases(clean, features), features)
    scored = model.transform(rows).select(
        ID, "prediction", (F.col("prediction") + 1).cast("int").alias("predicted_severity"))
    scored.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def batch_study(s: Study) -> DataFrame:
    """The batch study: clean, explore clusters, tune three families, ablate the feature
    groups with trees, explain the best trees.  Returns (part, name, scores) rows."""
    s.clean()
    explore = explore_clusters(s.spark, s.cluster_rows())
    explore.write.mode("overwrite").parquet(f"{s.out_dir}/cluster_exploration")
    tune_classifiers(s)
    results = [s.tune(f) for f in ("decision_tree", "random_forest", "mlp")]
    families = compare(s, results)
    ablation = ablate(s, ABLATION_SUBSETS, "decision_tree")
    explain_best_tree(s, "all").write.mode("overwrite").parquet(f"{s.out_dir}/explained_best_tree")
    explain_best_tree(s, "coordinates_only").write.mode("overwrite").parquet(f"{s.out_dir}/explained_coordinate_tree")
    return _summary(families, ablation)


def state_variant_study(s: Study, grid: list[dict] | None = None,
                        subsets: list[str] | None = None) -> DataFrame:
    """The boosting variant: 26 features with the state category, the boosted grid, and
    the twelve-subset ablation with boosted trees as the learner."""
    cols = s.groups.features() + [c for c in s.groups.optional_columns() if c not in s.groups.features()]
    res = s.tune("boosted_trees", "all_with_state", grid, columns=cols)
    trial_io.write_trials(res.trials, f"{s.out_dir}/trial_tables/boosted_trees/all_with_state")
    families = compare(s, [res])
    ablation = ablate(s, subsets or ABLATION_SUBSETS, "boosted_trees", grid=grid)
    return _summary(families, ablation)


def _summary(families: DataFrame, ablation: DataFrame) -> DataFrame:
    a = families.select(F.lit("family").alias("part"), F.col("family").alias("name"), "trial", "params",
                        "test_accuracy", "test_f1")
    b = ablation.select(F.lit("ablation").alias("part"), F.col("subset").alias("name"), "trial", "params",
                        "test_accuracy", "test_f1")
    return a.unionByName(b)


def run_preset(spark: SparkSession, folder: str, preset, out_dir: str | None = None) -> DataFrame:
    """Run one variant of the study (see ``plans.presets``) end to end.

    Cleans with the preset's invalid-category policy, explores clusters over its k range,
    tunes its tree, ensemble and perceptron grids, ablates its subsets with its learner and
    explains the best tree.  Returns (part, name, trial, params, test scores) rows.
    """
    s = Study(spark, folder, out_dir=out_dir, handle_invalid=preset.handle_invalid)
    cols = s.groups.features() + (["StateId"] if preset.with_state else [])
    subset = "all_with_state" if preset.with_state else "all"
    explore_clusters(spark, s.cluster_rows(cols, preset.with_state), preset.kmeans_ks).write.mode("overwrite").parquet(f"{s.out_dir}/{preset.name}/clusters")
    results = [s.tune("decision_tree", subset, preset.tree_grid, cols),
               s.tune(preset.ensemble_family, subset, preset.ensemble_grid, cols),
               s.tune("mlp", subset, None, cols)]
    for res in results:
        trial_io.write_trials(res.trials, f"{s.out_dir}/{preset.name}/trial_tables/{res.family}")
    explain.tree_rules(spark, results[0].best_model(), cols, f"{s.out_dir}/{preset.name}/best_tree").write.mode(
        "overwrite").parquet(f"{s.out_dir}/{preset.name}/tree_rules")
    families = compare(s, results)
    summary = []
    for sub in preset.ablation_subsets:
        res = s.tune(preset.ablation_family, sub, preset.tree_grid if preset.ablation_family == "decision_tree"
                     else preset.ensemble_grid)
        names = [f.name for f in res.trials.schema.fields]
        best = next(dict(zip(names, r)) for r in res.rows if r[names.index("is_best")])
        summary.append((sub, best["trial"], best["params"], best["test_accuracy"], best["test_f1"],
                        best["n_train"], best["n_test"]))
    ablation = spark.createDataFrame(summary, SUMMARY_SCHEMA)
    return _summary(families, ablation)
