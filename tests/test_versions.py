import datetime as dt

from pyspark.sql import functions as F

from tabstudy.operators.versions import drop_exact_duplicates, latest_report_versions, merge_report_redeliveries
from tabstudy.schema import REPORT_TABLE_SCHEMA, REPORT_NAMES


def _report(spark, rows):
    """Report-table rows from (ID, ingested_at, Severity, Description) tuples, other columns null."""
    names = REPORT_TABLE_SCHEMA.fieldNames()
    full = []
    for rid, ts, sev, desc in rows:
        r = {n: None for n in names}
        r.update(ID=rid, ingested_at=ts, Severity=sev, Description=desc)
        full.append(tuple(r[n] for n in names))
    return spark.createDataFrame(full, REPORT_TABLE_SCHEMA)


T0 = dt.datetime(2023, 1, 1)


def test_latest_takes_greatest_landing_time_and_collapses_copies(spark):
    df = _report(spark, [("A-1", T0, 2, "old"), ("A-1", T0 + dt.timedelta(days=90), 3, "new"),
                         ("A-1", T0 + dt.timedelta(days=90), 3, "new"), ("a-1", T0, 1, "other case")])
    got = {r.ID: (r.Severity, r.Description) for r in latest_report_versions(df).collect()}
    assert got == {"A-1": (3, "new"), "a-1": (1, "other case")}


def test_latest_handles_one_hot_id_holding_most_rows(spark):
    rows = [("HOT", T0 + dt.timedelta(seconds=i), i % 4 + 1, str(i)) for i in range(3000)]
    rows += [(f"A-{i}", T0, 2, "x") for i in range(100)]
    out = latest_report_versions(_report(spark, rows).repartition(8))
    hot = out.where(F.col("ID") == "HOT").first()
    assert out.count() == 101 and hot.Description == "2999"


def test_exact_duplicates_count_copies_with_null_and_nan_equal(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (1, float("nan"), None), (1, 2.0, None), (1, 2.0, "x")],
                               "a int, b double, c string")
    out = drop_exact_duplicates(df)
    assert out.count() == 3
    assert sorted(r.n_copies for r in out.collect()) == [1, 1, 2]
    assert out.agg(F.sum("n_copies")).first()[0] == 4


def _landed(spark, rows):
    base = _report(spark, [(r[0], r[1], r[2], r[3]) for r in rows])
    files = spark.createDataFrame([(r[0], r[1], r[4], r[5]) for r in rows],
                                  "ID string, ingested_at timestamp_ntz, file_name string, line_no int")
    return base.join(files, ["ID", "ingested_at"]).dropDuplicates(["ID", "ingested_at", "file_name", "line_no"])


def test_merge_prefers_landed_on_ties_then_file_and_line(spark):
    table = _report(spark, [("A-1", T0, 2, "table"), ("A-2", T0, 2, "only table"), ("A-3", T0 + dt.timedelta(days=1), 2, "newer table")])
    landed = _landed(spark, [("A-1", T0, 3, "landed", "f1", 5), ("A-3", T0, 4, "older landed", "f1", 6),
                             ("A-4", T0, 1, "new", "f1", 7)])
    merged = merge_report_redeliveries(table, landed)
    got = {r.ID: (r.origin, r.Description) for r in merged.collect()}
    assert got == {"A-1": ("landed", "landed"), "A-2": ("table", "only table"),
                   "A-3": ("table", "newer table"), "A-4": ("landed", "new")}
    again = merge_report_redeliveries(merged, landed)
    cols = ["ID", "ingested_at", "origin"] + REPORT_NAMES[1:]
    assert again.select(*cols).exceptAll(merged.select(*cols)).count() == 0
    assert again.count() == merged.count()


def test_merge_between_landed_rows_uses_file_then_line(spark):
    table = _report(spark, [("A-9", T0 - dt.timedelta(days=1), 2, "t")])
    files = spark.createDataFrame(
        [("A-9", "f1", 9, "f1 line 9"), ("A-9", "f2", 2, "f2 line 2"), ("A-9", "f2", 3, "f2 line 3")],
        "ID string, file_name string, line_no int, Description string")
    landed = _report(spark, [("A-9", T0, 2, None)]).drop("Description").join(files, "ID")
    assert merge_report_redeliveries(table, landed).first().Description == "f2 line 3"


def test_exact_duplicates_with_a_third_of_rows_in_one_group(spark):
    hot = [(1, "same", 0.5)] * 2000
    rest = [(i, f"row {i}", float(i)) for i in range(4000)]
    out = drop_exact_duplicates(spark.createDataFrame(hot + rest, "a int, b string, c double").repartition(8))
    copies = {(r.a, r.b): r.n_copies for r in out.collect()}
    assert copies[(1, "same")] == 2000 and len(copies) == 4001
