"""What the model trust studies promise, on the small tables."""

import pytest
from pyspark.sql import functions as F

from tabstudy.operators.versions import merge_report_redeliveries, report_history
from tabstudy.plans import queries as Q
from tabstudy.plans.study import TEXT_FEATURES, TEXT_VECTORS, Study
from tabstudy.sources import landed_csv, tables


def _is_sent_to_all_tasks(rows) -> bool:
    """Whether the plan of ``rows`` sends one side of a join to every task."""
    return "Broadcast" in rows._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture()
def text_vectors(monkeypatch):
    """Made-up vectors for every report's texts, since learning real ones takes long."""
    zeros = [F.array(*[F.lit(0.0)] * size).alias(name) for name, size in TEXT_VECTORS.items()]
    monkeypatch.setattr(Study, "text_vectors", property(lambda s: s.clean().select("ID", *zeros)))


def test_text_vectors_of_all_reports_are_not_sent_to_every_task(spark, small_dir, text_vectors):
    rows = Q.text_feature_variant(spark, small_dir)
    assert not _is_sent_to_all_tasks(rows) and rows.count() == Q.clean_table(spark, small_dir).count()


def test_text_features_are_not_sent_to_every_task(spark, small_dir, text_vectors):
    assert not _is_sent_to_all_tasks(Study(spark, small_dir).model_rows(["Start_Lat", *TEXT_FEATURES]))


def test_history_keeps_every_version_and_ends_in_the_current_reports(spark, small_dir):
    reports = tables.crash_reports(spark, small_dir)
    landed = landed_csv.good_report_rows(landed_csv.parse_landed_lines(tables.report_csv_lines(spark, small_dir)))
    history = report_history(reports, landed).cache()
    deliveries = reports.select("ID", "ingested_at").union(landed.select("ID", "ingested_at")).distinct()
    assert history.count() == deliveries.count()
    current = merge_report_redeliveries(reports, landed).drop("origin").withColumnRenamed("ingested_at", "valid_from")
    last = history.where("valid_to is null").select(current.columns)
    assert last.exceptAll(current).isEmpty() and current.exceptAll(last).isEmpty()
    assert history.where("(version = 1) != (changed is null)").isEmpty()


def test_history_names_the_changed_columns(spark, small_dir):
    row = tables.crash_reports(spark, small_dir).limit(1).withColumns(
        {"Wind_Chill_F": F.lit(float("nan")), "Distance_mi": F.lit(0.0)})
    later = row.withColumns({"ingested_at": F.expr("ingested_at + interval 1 day"), "Severity": 5 - F.col("Severity"),
                             "Distance_mi": F.lit(-0.0), "City": F.lit("elsewhere")})
    landed = later.withColumns({"ingested_at": F.expr("ingested_at + interval 1 day"), "file_name": F.lit("f"), "line_no": F.lit(2)})
    found = report_history(row.union(row).union(later), landed).orderBy("version").collect()
    assert [r.changed for r in found] == [None, ["City", "Severity"], []]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]
