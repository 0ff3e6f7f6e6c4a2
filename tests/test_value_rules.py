"""Values that must not depend on the session's zone or the machine's locale, and strict checks."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.functions.columns import duration_minutes
from tabstudy.operators.text import tokenize
from tabstudy.plans import queries as Q
from tabstudy.plans.study import Study, write_once
from tabstudy.schema import REPORT_NAMES
from tabstudy.sources.landed_csv import LINES_SCHEMA, parse_landed_lines
from tabstudy.sources.schema_check import raw_schema_check


def test_duration_ignores_the_session_zone(spark):
    at = lambda h, m=30: dt.datetime(2023, 3, 12, h, m)  # the night the clocks go forward
    schema = T.StructType([T.StructField(c, T.TimestampNTZType()) for c in ("Start_Time", "End_Time")])
    df = spark.createDataFrame([(at(2), at(3)), (at(1), at(2)), (at(3), at(1, 0))], schema)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [r[0] for r in df.select(duration_minutes(df)).collect()] == [60.0, 60.0, -150.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tokens_follow_no_locale(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        df = spark.createDataFrame([("LIGHT RAIN  ",), (None,), ("  ",), (" a\t\tB",)], "x string")
        assert [r.t for r in tokenize(df, {"x": "t"}).collect()] == [["light", "rain"], [""], [], ["", "a", "", "b"]]
    finally:
        locale.setDefault(before)


def test_quoted_line_separators_and_empty_severity(spark):
    header = ",".join(REPORT_NAMES)
    line = lambda **v: ",".join(v.get(n, "") for n in REPORT_NAMES)
    texts = [header, line(ID="A-1", Severity="2", Description='"a\u0085b, ""c"""'), line(ID="A-2")]
    rows = [(i, "f", i + 1, dt.datetime(2023, 5, 1), t) for i, t in enumerate(texts)]
    got = parse_landed_lines(spark.createDataFrame(rows, LINES_SCHEMA)).orderBy("line_no").collect()
    assert [(r.reason, r.Description) for r in got] == [(None, 'a\u0085b, "c"'), ("bad_severity", None)]


def test_float_is_not_double(spark):
    found = raw_schema_check(spark, spark.createDataFrame([], "Start_Lat float, Start_Lng double"))
    assert {r.column_name: r.type_ok for r in found.where("present").collect()} == {"Start_Lat": False, "Start_Lng": True}


@pytest.fixture()
def tables(small_dir, scratch):
    for name in ("crash_reports", "report_csv_lines", "feature_groups"):
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_replaced_tables_give_new_results(spark, tables):
    path, before = os.path.join(tables, "crash_reports.parquet"), Q.clean_table(spark, tables).count()
    again = Study(spark, tables).out_dir
    assert again == Study(spark, tables).out_dir
    fewer = spark.read.parquet(path).where("Source = 'Source1'").coalesce(1)
    fewer.write.parquet(f"{tables}/new")
    part = next(f for f in os.listdir(f"{tables}/new") if f.endswith(".parquet"))
    shutil.copyfile(f"{tables}/new/{part}", path)
    assert Study(spark, tables).out_dir != again
    assert 0 < Q.clean_table(spark, tables).count() < before
    assert {r.value for r in Q.index_categories(spark, tables).where("column_name = 'Source'").collect()} == {"Source1"}


def test_bad_severity_fails_even_where_the_row_is_dropped(spark, tables):
    path = os.path.join(tables, "crash_reports.parquet")
    rows = spark.read.parquet(path)
    bad = rows.limit(1).withColumns({"ID": F.lit("A-bad"), "Severity": F.lit(9), "Sunrise_Sunset": F.lit(None).cast("string")})
    rows.unionByName(bad).coalesce(1).write.parquet(f"{tables}/new")
    part = next(f for f in os.listdir(f"{tables}/new") if f.endswith(".parquet"))
    shutil.copyfile(f"{tables}/new/{part}", path)
    with pytest.raises(ValueError, match="found 9"):
        Q.clean_table(spark, tables)


def test_unfinished_writes_are_done_again(spark, scratch):
    path = f"{scratch}/t"
    write_once(spark, spark.range(3), path)
    assert write_once(spark, spark.range(5), path).count() == 3
    os.remove(f"{path}/_SUCCESS")
    assert write_once(spark, spark.range(5), path).count() == 5
