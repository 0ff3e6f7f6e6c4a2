import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.functions.columns import duration_minutes, fold_text, split_side
from tabstudy.functions.metrics import accuracy, confusion_counts, scores_from_counts, weighted_f1


def test_duration_truncates_each_end_before_subtracting(spark):
    schema = T.StructType([T.StructField("Start_Time", T.TimestampNTZType()),
                           T.StructField("End_Time", T.TimestampNTZType())])
    a, b = dt.datetime(2020, 1, 1, 0, 0, 0, 900000), dt.datetime(2020, 1, 1, 0, 1, 0, 100000)
    df = spark.createDataFrame([(a, b), (b, a), (a, None)], schema)
    got = [r[0] for r in df.select(duration_minutes(df)).collect()]
    assert got == [1.0, -1.0, None]


def test_duration_ignores_session_zone_for_wall_clock_times(spark):
    schema = T.StructType([T.StructField("Start_Time", T.TimestampNTZType()),
                           T.StructField("End_Time", T.TimestampNTZType())])
    # A span across the spring daylight-saving change in US zones.
    df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 1, 30), dt.datetime(2023, 3, 12, 3, 30))], schema)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(duration_minutes(df)).first()[0] == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_split_matches_md5_rule(spark):
    ids = [f"A-{i}" for i in range(200)] + ["é-x", ""]
    df = spark.createDataFrame([(i,) for i in ids], "ID string")
    got = {r.ID: r.split for r in df.select("ID", split_side(F.col("ID")).alias("split")).collect()}
    for i in ids:
        u32 = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
        assert got[i] == ("train" if u32 < 3221225472 else "test")


def test_split_ignores_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("A-"), F.col("id").cast("string")).alias("ID"))
    one = df.coalesce(1).select("ID", split_side(F.col("ID")).alias("s"))
    many = df.repartition(7).select("ID", split_side(F.col("ID")).alias("s"))
    assert one.exceptAll(many).count() == 0


def test_fold_text(spark):
    df = spark.createDataFrame([("  Light \t Rain ",), ("FAIR",), (None,)], "x string")
    assert [r[0] for r in df.select(fold_text(F.col("x"))).collect()] == ["light rain", "fair", None]


def test_weighted_f1_example(spark):
    df = spark.createDataFrame([("test", 0.0, 0.0)] * 3 + [("test", 1.0, 0.0)], "split string, label double, prediction double")
    counts = confusion_counts(df)
    assert accuracy(counts).first()["accuracy"] == pytest.approx(0.75)
    assert weighted_f1(counts).first()["weighted_f1"] == pytest.approx(9 / 14)


def test_scores_from_counts_agree_with_dataframe_metrics(spark):
    rows = [("train", float(l), float(p)) for l in range(4) for p in range(4) for _ in range((l * 3 + p) % 5)]
    rows += [("test", 2.0, 3.0), ("test", 3.0, 3.0), ("test", 1.0, 0.0)]
    df = spark.createDataFrame(rows, "split string, label double, prediction double")
    counts = confusion_counts(df)
    acc = {r.split: r.accuracy for r in accuracy(counts).collect()}
    f1 = {r.split: r.weighted_f1 for r in weighted_f1(counts).collect()}
    local = scores_from_counts((r.split, r.label, r.prediction, r.n) for r in counts.collect())
    for split in ("train", "test"):
        assert local[split]["accuracy"] == pytest.approx(acc[split], abs=1e-12)
        assert local[split]["f1"] == pytest.approx(f1[split], abs=1e-12)


def test_constant_predictor_f1_law(spark):
    p = 0.8
    rows = [("t", 1.0, 1.0)] * 80 + [("t", 0.0, 1.0)] * 15 + [("t", 3.0, 1.0)] * 5
    counts = confusion_counts(spark.createDataFrame(rows, "split string, label double, prediction double"))
    assert weighted_f1(counts).first()[1] == pytest.approx(2 * p * p / (1 + p))
