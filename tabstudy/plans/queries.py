"""The named queries of a severity study, each a function of (spark, folder).

``folder`` holds the study's tables (``crash_reports``, ``report_csv_lines``,
``feature_groups`` as Parquet).  Each function returns a DataFrame.  Steps that write
tables (dictionaries, cleaned tables, trial tables, models) write under the session's
shared folder, in a run folder named after the input, so queries of one application share
those tables and resumable searches instead of recomputing them.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.functions.columns import all_present, duration_minutes
from tabstudy.functions.metrics import accuracy, confusion_counts as confusion, weighted_f1
from tabstudy.operators import cleaning, features as feat, models as M, profile, tuning
from tabstudy.operators import  text
from tabstudy.operators.categories import category_cardinality as cardinality, encode_categories as encode
from tabstudy.operators.versions import drop_exact_duplicates as dedupe, merge_report_redeliveries as merge
from tabstudy.operators.versions import report_history as history
from tabstudy.plans.jobs import (
    ablate, batch_study, compare, explain_best_tree, explore_clusters, refresh_cleaned, score_landed,
    state_variant_study, tune_classifiers,
)
from tabstudy.plans.study import TEXT_FEATURES, Study, join_reports, write_once
from tabstudy.schema import (
    CATEGORY_OUTPUTS, CONTINUOUS_FEATURES, FEATURES_25, ID, INGESTED_AT, LABEL, REPORT_NAMES, UNUSED_COLUMNS,
)
from tabstudy.session import fresh_dir, is_finished
from tabstudy.sources import landed_csv, model_io, schema_check, trial_io

# Output column orders of the report-shaped queries.
LATEST_ORDER = [ID, INGESTED_AT, "Severity", "End_Time", "Source", "Start_Time"] + [
    c for c in REPORT_NAMES if c not in (ID, "Severity", "End_Time", "Source", "Start_Time")]
DUPLICATE_ORDER = [ID, INGESTED_AT, "n_copies"] + [c for c in REPORT_NAMES if c != ID]
MERGE_ORDER = [ID, INGESTED_AT, "origin"] + [c for c in REPORT_NAMES if c != ID]
RARE_ORDER = [ID, "Severity", INGESTED_AT] + [c for c in REPORT_NAMES if c not in (ID, "Severity")]
INGEST_ORDER = ["file_name", "line_no", ID, "Source", "Severity", "Start_Time", "End_Time", "Start_Lat",
                "Start_Lng", "Distance_mi", "Temperature_F", "Description", INGESTED_AT] + [
    c for c in REPORT_NAMES if c not in (ID, "Source", "Severity", "Start_Time", "End_Time", "Start_Lat",
                                         "Start_Lng", "Distance_mi", "Temperature_F", "Description")]
CSV_SCAN_ORDER = [ID, "Severity", "Start_Time", "End_Time", "Start_Lat", "Start_Lng", "Source"] + [
    c for c in REPORT_NAMES if c not in (ID, "Severity", "Start_Time", "End_Time", "Start_Lat", "Start_Lng", "Source")]
HISTORY_ORDER = [ID, "version", "valid_from", "valid_to", "changed", "Severity", "End_Time", "Source", "Start_Time"] + [
    c for c in REPORT_NAMES if c not in (ID, "Severity", "End_Time", "Source", "Start_Time")]
STREAM_ORDER = ["file_name", "line_no", ID, INGESTED_AT] + [c for c in REPORT_NAMES if c != ID]
CLEAN_ORDER = [ID, LABEL] + FEATURES_25
SUMMARY_COLUMNS = ["subset", "trial", "params", "test_accuracy", "test_f1", "n_train", "n_test"]



# -- versions, cleaning and profiles ------------------------------------------------------

def latest_report_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivery of every report id."""
    return Study(spark, folder).latest.select(*LATEST_ORDER)


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct report rows with how many copies of each were delivered."""
    return dedupe(Study(spark, folder).reports).select(*DUPLICATE_ORDER)


def rare_class_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row whose severity is neither 2 nor 3."""
    return profile.rare_class_rows(Study(spark, folder).reports).select(*RARE_ORDER)


def duration_minutes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Clearance duration in minutes of each current report."""
    latest = Study(spark, folder).latest_of(["Start_Time", "End_Time"])
    return latest.select(ID, "Start_Time", "End_Time", duration_minutes(latest).alias("Duration"))


def label_rebase(spark: SparkSession, folder: str) -> DataFrame:
    """Severity shifted to start at 0; the job fails on a severity outside 1..4."""
    return cleaning.rebase_label(Study(spark, folder).latest_of(["Severity"]).select(ID, "Severity"))


def prune_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Current reports without the columns the study never uses."""
    s = Study(spark, folder)
    kept = [c for c in s.reports.columns if c not in set(UNUSED_COLUMNS)]
    return cleaning.prune_columns(s.latest_of(kept))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled wind chill, wind speed and precipitation; empty weather text for null."""
    filled = cleaning.fill_defaults(Study(spark, folder).latest_of(
        ["Wind_Chill_F", "Wind_Speed_mph", "Precipitation_in", "Weather_Condition", "Temperature_F"]))
    return filled.select(ID, "Wind_Chill_F", "Wind_Speed_mph", "Precipitation_in", "Weather_Condition",
                         "Temperature_F")


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table: id, label and the 25 features; writes it and its dictionary."""
    return Study(spark, folder).clean().select(*CLEAN_ORDER)


def label_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table with the target as a double ``label`` beside the features."""
    return Study(spark, folder).clean().select(*CLEAN_ORDER)


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reports whose 25 features are all present."""
    return cleaning.complete_cases(Study(spark, folder).clean()).select(*CLEAN_ORDER)


def row_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reports lost because a feature is missing."""
    s = Study(spark, folder)
    clean = s.clean()
    return profile.row_loss_in_one_pass(clean, all_present(clean, s.groups.features()))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Current reports per severity and their share."""
    return profile.class_distribution(Study(spark, folder).latest_of(["Severity"]), "Severity")


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of every column of the current reports."""
    return profile.column_null_profile(Study(spark, folder).latest.select(*LATEST_ORDER))


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """The report table's columns against the 46 expected ones."""
    return schema_check.raw_schema_check(spark, Study(spark, folder).reports)


# -- categories ---------------------------------------------------------------------------

def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category dictionary of source, day/night and state (written for scoring)."""
    return Study(spark, folder).dictionary.select("column_name", "value", "idx", "n")


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary indexes of each current report's source, day/night and state."""
    s = Study(spark, folder)
    out = encode(s.latest_of(list(CATEGORY_OUTPUTS)), s.dictionary, CATEGORY_OUTPUTS, "skip")
    return out.select(ID, "SourceId", "DaytimeId", "StateId")


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of the categorical columns and the tree bins they need."""
    cols = ["Source", "Sunrise_Sunset", "State", "Weather_Condition", "Wind_Direction"]
    return cardinality(Study(spark, folder).latest_of(cols), cols)


# -- features -----------------------------------------------------------------------------

def feature_group_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """The feature subsets the study compares."""
    return feat.feature_group_subsets(spark, Study(spark, folder).groups)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors of complete cleaned reports, without and with the label."""
    s = Study(spark, folder)
    return feat.assemble_features(s.clean(), s.groups.features())


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The 75/25 split of cleaned reports by a hash of their id."""
    return feat.train_test_split(Study(spark, folder).clean().select(ID, LABEL))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of the continuous features on complete training rows."""
    s = Study(spark, folder)
    rows = feat.train_test_split(cleaning.complete_cases(s.clean(), s.groups.features()))
    return feat.approx_quantiles(rows.where(F.col("split") == "train"), CONTINUOUS_FEATURES)


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased words of each report's description and weather text."""
    latest = Study(spark, folder).latest_of(["Description", "Weather_Condition"]).select(ID, "Description", "Weather_Condition")
    return text.tokenize(latest, {"Description": "desc_words", "Weather_Condition": "weather_words"}).select(
        ID, "desc_words", "weather_words")


def embed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Mean learned word vectors of description (5 wide) and weather text (3 wide)."""
    return Study(spark, folder).text_vectors


def text_feature_variant(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table with embedded description and weather text as extra features."""
    s = Study(spark, folder)
    return join_reports(s.clean(), s.text_vectors).select(*CLEAN_ORDER, "desc_vector", "weather_vector")


# -- landed files ---------------------------------------------------------------------------

def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return landed_csv.parse_landed_lines(Study(spark, folder).lines)


def ingest_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed report rows of the good landed lines, written as a report table."""
    s = Study(spark, folder)
    out = fresh_dir(spark, "ingest")
    parsed = landed_csv.write_parsed(s.lines, f"{out}/parsed")
    landed_csv.good_report_rows(parsed).write.mode("overwrite").parquet(f"{out}/reports")
    landed_csv.quarantined_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/reports").select(*INGEST_ORDER)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed data lines that cannot become report rows, with the first reason."""
    out = fresh_dir(spark, "quarantine")
    landed_csv.quarantined_lines(_parsed(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The 46 typed columns of every good landed line, with a fixed schema."""
    return landed_csv.scan_reports(_parsed(spark, folder)).select(*CSV_SCAN_ORDER)


def merge_report_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The report table with landed re-deliveries and new reports upserted (written)."""
    s = Study(spark, folder)
    landed = landed_csv.good_report_rows(landed_csv.parse_landed_lines(s.lines))
    out = fresh_dir(spark, "merged")
    merge(s.reports, landed).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*MERGE_ORDER)


def refresh_cleaned_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files to a fresh cleaned table: parse, quarantine, merge, clean."""
    s = Study(spark, folder)
    return refresh_cleaned(spark, s.reports, s.lines, fresh_dir(spark, "refresh")).select(*CLEAN_ORDER)


# -- clustering and components ------------------------------------------------------------

def _cluster_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).cluster_rows()


def cluster_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """Raw elbow sweep, standardise, choose components, project, elbow sweep again."""
    return explore_clusters(spark, _cluster_rows(spark, folder))


# -- single models --------------------------------------------------------------------------

def _all_rows(s: Study) -> DataFrame:
    return s.model_rows(s.groups.features())


def _fit_and_score(s: Study, estimator, with_probability: bool) -> DataFrame:
    rows = _all_rows(s)
    model = estimator.fit(rows.where(F.col("split") == "train"))
    return M.predictions(model, rows.where(F.col("split") == "test"), with_probability=with_probability)


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """A depth-6 tree fitted on training reports, predicting test reports."""
    return _fit_and_score(Study(spark, folder), M.decision_tree(6, 2), True)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A 20-tree, depth-5 forest fitted on training reports, predicting test reports."""
    return _fit_and_score(Study(spark, folder), M.random_forest(5, 2, 20), True)


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Multiclass boosted trees (depth 5, 20 rounds, rate 0.2), predicting test reports."""
    return _fit_and_score(Study(spark, folder), M.boosted_trees(5, 20, 0.2), False)


def mlp(spark: SparkSession, folder: str) -> DataFrame:
    """A perceptron with hidden layers 12, 4, 16, 4, predicting test reports."""
    s = Study(spark, folder)
    return _fit_and_score(s, M.perceptron((12, 4, 16, 4), len(s.groups.features())), False)


def state_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """A depth-6 tree that also splits on the state category."""
    s = Study(spark, folder)
    cols = s.groups.features() + ["StateId"]
    rows = s.model_rows(cols)
    model = M.decision_tree(6, 2, s.model_config(cols)).fit(rows.where(F.col("split") == "train"))
    return M.predictions(model, rows.where(F.col("split") == "test"))


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete current report scored by the best tuned tree."""
    s = Study(spark, folder)
    model = s.tune("decision_tree").best_model()
    scored = model.transform(_all_rows(s))
    return scored.select(ID, "split", "prediction", (F.col("prediction") + 1).cast("int").alias("predicted_severity"))


def majority_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and F1 per split of always predicting the commonest training severity."""
    s = Study(spark, folder)
    return s.majority(_all_rows(s).select("split", LABEL))


def _rule_predictions(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    rows = feat.train_test_split(cleaning.complete_cases(s.clean(), s.groups.features()))
    rule = F.when((F.col("Start_Lat") > 37) & (F.col("Start_Lng") > -90), F.lit(2.0)).otherwise(F.lit(1.0))
    return rows.select("split", LABEL, rule.alias("prediction"))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per split, label and prediction of the stand-in location rule."""
    return confusion(_rule_predictions(spark, folder)).select("split", LABEL, "prediction", F.col("n").cast("bigint"))


def metric_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per split of the stand-in location rule."""
    return accuracy(confusion(_rule_predictions(spark, folder)))


def metric_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted F1 per split of the stand-in location rule."""
    return weighted_f1(confusion(_rule_predictions(spark, folder)))


# -- tuning ---------------------------------------------------------------------------------

def _tuned(spark: SparkSession, folder: str, family: str, subset: str = "all") -> DataFrame:
    s = Study(spark, folder)
    res = s.tune(family, subset)
    trial_io.write_trials(res.trials, f"{s.out_dir}/trial_tables/{family}/{subset}")
    return res.trials


def tune_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Decision trees over depth 6..9 and minimum rows per node 1..6."""
    return _tuned(spark, folder, "decision_tree")


def tune_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forests over depth 2..9 and minimum rows per node 1..6."""
    return _tuned(spark, folder, "random_forest")


def tune_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees over depth 6..9, rounds 40/60/80 and learning rate 0.1/0.2/0.3."""
    return _tuned(spark, folder, "boosted_trees")


def text_feature_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """The tree grid with and without the word vectors of description and weather text among the features."""
    s = Study(spark, folder)
    columns = s.groups.features()
    plain, texts = s.tune("decision_tree", "all"), s.tune("decision_tree", "all_with_text", columns=columns + TEXT_FEATURES)
    trials = plain.trials.union(texts.trials)
    trial_io.write_trials(trials, f"{s.out_dir}/trial_tables/text_features")
    return trials


def state_variant_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """The boosted grid on all 26 features, the state among them; writes a trial table of its own."""
    s = Study(spark, folder)
    res = s.tune("boosted_trees", "all_with_state", columns=s.groups.features(include_optional=True))
    trial_io.write_trials(res.trials, f"{s.out_dir}/trial_tables/boosted_trees/all_with_state")
    return res.trials


def tune_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Perceptrons of every one- and two-layer shape of widths 10, 20 and 30."""
    return _tuned(spark, folder, "mlp")


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """The winning-trial flag recomputed over the tuned tree's trial table."""
    trials = tune_decision_tree(spark, folder).drop("is_best")
    return tuning.best_trial(trials).select("family", "subset", "trial", "test_f1", "is_best")


def trials_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned tree's trial table written as pipe-delimited text and read back."""
    trials = tune_decision_tree(spark, folder)
    path = fresh_dir(spark, "trials_csv")
    trial_io.write_trials(trials, path)
    return trial_io.read_trials(spark, path)


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Best test scores of the tree, forest and perceptron searches beside the floor, and of the
    boosted trees once their search has run."""
    s = Study(spark, folder)
    boosted = ("boosted_trees",) if is_finished(spark, f"{s.out_dir}/trial_tables/boosted_trees/all") else ()
    return compare(s, [s.tune(f) for f in ("decision_tree", "random_forest", "mlp", *boosted)])


def classifier_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tree, forest and perceptron searches on one split, with written trial tables."""
    return tune_classifiers(Study(spark, folder))


# -- explanation ----------------------------------------------------------------------------

def _best_tree(s: Study, subset: str = "all"):
    res = s.tune("decision_tree", subset)
    return res.best_model(), s.subset_columns(subset)


def tree_explanation_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best tree saved, read back and published as rules with leaf counts."""
    return explain_best_tree(Study(spark, folder), "all")


def model_node_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The saved node records of the best tuned tree, in id order."""
    s = Study(spark, folder)
    model, _ = _best_tree(s)
    path = model_io.save_model(model, fresh_dir(spark, "node_scan"))
    return model_io.scan_tree_nodes(spark, path)


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the best tuned tree and of its saved-and-reloaded copy."""
    s = Study(spark, folder)
    model, _ = _best_tree(s)
    path = fresh_dir(spark, "save_reload")
    model_io.save_model(model, path)
    model_io.save_model(model, path)
    reloaded = M.load_model("decision_tree", path)
    rows = _all_rows(s)
    first = model.transform(rows).select(ID, "prediction", "features")
    second = reloaded.copy().setPredictionCol("reloaded_prediction").setProbabilityCol("_probability") \
        .setRawPredictionCol("_raw").transform(first)
    return second.select(ID, "prediction", "reloaded_prediction")


def coordinate_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Trees on coordinates alone, the best explained as rules with leaf counts."""
    s = Study(spark, folder)
    explain_best_tree(s, "coordinates_only")
    return _tuned(spark, folder, "decision_tree", "coordinates_only")


def score_landed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Newly landed reports scored with the saved best tree and saved dictionary."""
    return score_landed(Study(spark, folder), fresh_dir(spark, "scored_landed"))


# -- feature ablation -----------------------------------------------------------------------

def evaluate_feature_subset(spark: SparkSession, folder: str) -> DataFrame:
    """The tree grid retuned on the location-only subset."""
    return _tuned(spark, folder, "decision_tree", "location_only")


def _ablation(spark: SparkSession, folder: str, subsets: list[str], family: str = "decision_tree") -> DataFrame:
    return ablate(Study(spark, folder), subsets, family)


# -- whole studies --------------------------------------------------------------------------

def severity_study_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The batch study end to end; returns the summary of its steps."""
    return batch_study(Study(spark, folder))


def severity_study_state_variant(spark: SparkSession, folder: str) -> DataFrame:
    """The boosting variant: 26 features with state, boosted grid, boosted ablation."""
    return state_variant_study(Study(spark, folder))


def severity_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the recorded circumstances predict severity: a depth-6 tree fitted on the
    training reports, with rows, accuracy and weighted F1 per split."""
    s = Study(spark, folder)
    rows = _all_rows(s)
    model = M.decision_tree(6, 2).fit(rows.where(F.col("split") == "train"))
    counts = confusion(model.transform(rows).select("split", LABEL, "prediction"))
    return (accuracy(counts).join(weighted_f1(counts), "split")
            .select("split", F.col("n").alias("n_rows"), "accuracy", "weighted_f1"))


# -- trust in the models --------------------------------------------------------------------

def regional_severity_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a feed grades accidents of one state higher than those of all other states."""
    return profile.severity_bias(Study(spark, folder).latest_of(["State", "Source", "Severity"]))


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered version of each report and when it was valid (written)."""
    s = Study(spark, folder)
    landed = landed_csv.good_report_rows(landed_csv.parse_landed_lines(s.lines))
    return write_once(spark, history(s.reports, landed), f"{s.out_dir}/report_history").select(*HISTORY_ORDER)
