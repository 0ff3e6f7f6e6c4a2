"""One severity study over a folder of tables: shared, written intermediate tables.

A ``Study`` reads the report tables once per step and writes the intermediate tables
that many steps share (the category dictionary and the cleaned table) to its output
folder.  Later steps read those back, which cuts lineage and avoids recomputing the
latest-version aggregation for every feature subset.  Steps already written in the folder are
read back.  The default folder belongs to the present content of the input tables, so
changed tables start afresh; a folder given by the caller must belong to one input.
"""

from __future__ import annotations

import hashlib
import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.functions.metrics import accuracy, confusion_counts, weighted_f1
from tabstudy.operators import cleaning, features as feat, models as M, text, tuning
from tabstudy.operators.categories import index_categories, nominal
from tabstudy.operators.versions import latest_report_versions
from tabstudy.schema import CATEGORY_OUTPUTS, FEATURES_25, ID, INGESTED_AT, LABEL, LABEL_SOURCE, NUM_CLASSES

# Report columns the cleaned table is derived from.
CLEAN_INPUTS = ["Severity", "Source", "Sunrise_Sunset", "State", "Start_Time", "End_Time"] + [
    c for c in FEATURES_25 if c not in ("SourceId", "DaytimeId", "Duration")]
from tabstudy.session import input_key, is_finished, run_dir
from tabstudy.sources import tables


INPUT_TABLES = ("crash_reports", "report_csv_lines", "feature_groups")
# Learned text features: each vector's numbers are features of their own.
TEXT_VECTORS = {"desc_vector": 5, "weather_vector": 3}
TEXT_FEATURES = [f"{name}_{k + 1}" for name, size in TEXT_VECTORS.items() for k in range(size)]
# Rows of one task of a model fit; the number of tasks grows with the table, not with the cores.
ROWS_PER_FIT_TASK = 100_000
# From this many tasks on, tasks grow first: each reports to the driver in every pass of every fit.
MANY_FIT_TASKS, MOST_ROWS_PER_FIT_TASK = 48, 1_000_000


def fit_tasks(rows: int) -> int:
    """The number of tasks over which ``rows`` rows are dealt for fits."""
    return max(1, min(-(-rows // ROWS_PER_FIT_TASK), MANY_FIT_TASKS), -(-rows // MOST_ROWS_PER_FIT_TASK))


def join_reports(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two tables that hold rows for every report, by report id.

    Both grow with the reports.  Well compressed files make such a table look small, so the hint
    keeps Spark from sending it through the driver to every task.
    """
    return left.join(right.hint("merge"), ID, how)


def write_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a finished write is already there; read it back."""
    if not is_finished(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class Study:
    """The severity study over the tables in ``folder``, writing to ``out_dir``."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str | None = None,
                 parallelism: int | None = None, handle_invalid: str = "skip",
                 validation_share: float | None = None, fit_partitions: int | None = None):
        self.spark = spark
        self.folder = folder
        self.out_dir = out_dir or run_dir(spark, "study", input_key(spark, folder, INPUT_TABLES))
        # Concurrent fits per search: small fits are bound by job overhead, so several
        # share the cluster; the pool never exceeds the session's parallelism or 8.
        self.parallelism = parallelism or max(2, min(8, spark.sparkContext.defaultParallelism))
        # Partitions that each fit reads; by default as many as ``fit_tasks`` says.
        self.fit_partitions = fit_partitions
        self.handle_invalid = handle_invalid
        self.validation_share = validation_share

    # -- inputs -----------------------------------------------------------------------
    @cached_property
    def reports(self) -> DataFrame:
        return tables.crash_reports(self.spark, self.folder)

    @cached_property
    def lines(self) -> DataFrame:
        return tables.report_csv_lines(self.spark, self.folder)

    @cached_property
    def groups(self) -> feat.FeatureGroups:
        return feat.FeatureGroups.from_table(tables.feature_groups(self.spark, self.folder))

    @cached_property
    def latest(self) -> DataFrame:
        return latest_report_versions(self.reports)

    def latest_of(self, columns) -> DataFrame:
        """The latest version of each report, carrying only ``columns``.

        Which row is latest depends on the id and landing time alone, so projecting the
        payload first returns the same rows while the scan reads only those columns (the
        aggregate's struct would otherwise keep every column alive).
        """
        keep = [ID, INGESTED_AT] + [c for c in columns if c not in (ID, INGESTED_AT)]
        return latest_report_versions(self.reports.select(*keep))

    # -- shared written tables --------------------------------------------------------
    @cached_property
    def dictionary(self) -> DataFrame:
        """Category dictionary of Source, Sunrise_Sunset and State over the current reports."""
        return write_once(self.spark, index_categories(self.latest_of(list(CATEGORY_OUTPUTS)), list(CATEGORY_OUTPUTS)),
                          f"{self.out_dir}/category_dictionary")

    @cached_property
    def levels(self) -> dict[str, int]:
        """The number of values of each category column."""
        counts = self.dictionary.groupBy("column_name").count().collect()  # one row per category column
        return {CATEGORY_OUTPUTS[r.column_name]: r["count"] for r in counts}

    def clean(self, with_state: bool = False) -> DataFrame:
        """The cleaned table (written once); ``with_state`` adds StateId."""
        name = ("cleaned_with_state" if with_state else "cleaned") + (
            "" if self.handle_invalid == "skip" else f"_{self.handle_invalid}")
        if not is_finished(self.spark, f"{self.out_dir}/{name}"):
            cleaning.require_labels(self.latest_of([LABEL_SOURCE]))
        df = cleaning.clean_reports(self.latest_of(CLEAN_INPUTS), self.dictionary, with_state=with_state,
                                    handle_invalid=self.handle_invalid)
        return write_once(self.spark, df, f"{self.out_dir}/{name}")

    @cached_property
    def text_vectors(self) -> DataFrame:
        """The mean word vectors of each current report's description (5 wide) and weather text (3 wide)."""
        words = write_once(self.spark, text.tokenize(
            self.latest_of(["Description", "Weather_Condition"]), {"Description": "desc_words", "Weather_Condition": "weather_words"}
        ).select(ID, "desc_words", "weather_words"), f"{self.out_dir}/text_words")
        return write_once(self.spark, text.embed(
            words, {"desc_words": ("desc_vector", TEXT_VECTORS["desc_vector"]),
                    "weather_words": ("weather_vector", TEXT_VECTORS["weather_vector"])}), f"{self.out_dir}/text_vectors")

    # -- model inputs -----------------------------------------------------------------
    def subset_columns(self, subset: str) -> list[str]:
        return [c for c, _ in self.groups.subsets()[subset]]

    def max_bins(self, columns: list[str]) -> int:
        return max([32, *(n for c, n in self.levels.items() if c in columns)])

    def model_rows(self, columns: list[str], complete_in: list[str] | None = None) -> DataFrame:
        """Rows complete in ``columns`` with ``features``, ``label`` and ``split``.

        Indexed categories are marked as such, with as many levels as the dictionary lists, so
        trees split them as categories.  The label is marked with all its classes, so models
        know them even if the training rows lack one.
        """
        required = list(dict.fromkeys(list(columns) + list(complete_in or [])))
        return self.rows_of(self.clean(with_state="StateId" in required), columns, complete_in)

    def rows_of(self, base: DataFrame, columns: list[str], complete_in: list[str] | None = None) -> DataFrame:
        """``model_rows`` of any cleaned table that was encoded with this study's dictionary."""
        required = list(dict.fromkeys(list(columns) + list(complete_in or [])))
        parts = self.fit_partitions or fit_tasks(base.count())
        if set(required) & set(TEXT_FEATURES):
            base = join_reports(base, self.text_vectors.select(ID, *[
                F.col(name)[k].alias(f"{name}_{k + 1}") for name, size in TEXT_VECTORS.items() for k in range(size)]))
        rows = cleaning.complete_cases(base, required).where(F.col(LABEL).isNotNull())
        rows = rows.withColumns({c: nominal(c, n) for c, n in self.levels.items() if c in columns})
        rows = feat.assemble(rows, columns).select(ID, nominal(LABEL, NUM_CLASSES), "features")
        return feat.train_test_split(rows.repartition(parts, ID), validation_share=self.validation_share)

    def cluster_rows(self, columns: list[str] | None = None, with_state: bool = False) -> DataFrame:
        """``ID`` and ``cluster_features`` of complete reports, dealt over ``fit_tasks`` tasks.

        The cleaned table's files are small but hold many rows each, and every fit reads the rows many times.
        """
        clean = self.clean(with_state)
        rows = feat.assemble_features(clean, columns or self.groups.features()).select(ID, "cluster_features")
        parts = fit_tasks(clean.count())
        # Sorted, since the seeded choice of first centres follows the order of rows.
        return rows.repartition(parts, ID).sortWithinPartitions(ID) if parts > 1 else rows

    def model_config(self, columns: list[str]) -> M.ModelConfig:
        return M.ModelConfig(max_bins=self.max_bins(columns))

    def tune(self, family: str, subset: str = "all", grid: list[dict] | None = None,
             columns: list[str] | None = None, complete_in: list[str] | None = None) -> tuning.SearchResult:
        """Grid search of one family on one feature subset, resumable in the output folder."""
        cols = columns or self.subset_columns(subset)
        default = {"decision_tree": tuning.TREE_GRID, "random_forest": tuning.FOREST_GRID,
                   "boosted_trees": tuning.BOOST_GRID, "mlp": tuning.MLP_GRID}[family]
        grid = grid or default
        if family in ("decision_tree", "random_forest"):
            units = tuning.nested_units(family, grid, self.model_config(cols))
        else:
            units = tuning.family_units(family, grid, self.model_config(cols), num_inputs=len(cols))
        # The folder is keyed by the grid and columns too, so a different grid never
        # resumes from another grid's trials.
        key = hashlib.sha1(json.dumps([grid, cols, complete_in, self.validation_share],
                                      sort_keys=True).encode()).hexdigest()[:10]
        select_on = "test" if self.validation_share is None else "validation"
        return tuning.search(self.spark, self.model_rows(cols, complete_in), family, subset, units,
                             out_dir=f"{self.out_dir}/tuning/{family}/{subset}/{key}",
                             parallelism=self.parallelism, select_on=select_on)

    # -- baselines --------------------------------------------------------------------
    def majority(self, rows: DataFrame) -> DataFrame:
        """Metrics per split of always predicting the most common training label."""
        top = (rows.where(F.col("split") == "train").groupBy(LABEL).count()
               .orderBy(F.col("count").desc(), F.col(LABEL).asc()).first())
        c = float(top[LABEL]) if top is not None else 0.0
        scored = rows.select("split", LABEL, F.lit(c).alias("prediction"))
        counts = confusion_counts(scored)
        return (accuracy(counts).join(weighted_f1(counts), "split")
                .select("split", "n", F.lit(c).alias("predicted_label"), "accuracy", "weighted_f1"))
