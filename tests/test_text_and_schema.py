import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.operators import text
from tabstudy.schema import REPORT_TABLE_SCHEMA
from tabstudy.sources.schema_check import raw_schema_check


def test_tokens_keep_inner_and_leading_empties_and_drop_trailing(spark):
    df = spark.createDataFrame([("A  b.",), ("",), (" x ",), ("   ",), (None,), ("a b",)], "t string")
    got = [r.w for r in text.tokenize(df, {"t": "w"}).collect()]
    assert got == [["a", "", "b."], [""], ["", "x"], [], [""], ["a b"]]


def test_a_text_has_the_mean_vector_of_its_words(spark):
    # Made-up short texts for the test.
    texts = [["lane", "closed"], ["lane"], ["closed", "closed", "rare", ""], [], [""], ["lane", "closed", "fog"]]
    df = spark.createDataFrame(list(enumerate(texts)), "ID long, w array<string>").repartition(3)
    vectors = text.word_vectors(df, "w", 3, contexts=2)
    known = {r.word: r.vector for r in vectors.collect()}
    assert set(known) == {"lane", "closed", "rare", "fog"} and any(known["rare"])
    for r in text.mean_vectors(df, "w", vectors, "v", 3).collect():
        words = [w for w in texts[r.ID] if w]
        expected = [sum(known[w][k] for w in words) / len(words) if words else 0.0 for k in range(3)]
        assert r.v == pytest.approx(expected)


def test_words_in_like_company_have_like_vectors(spark):
    # Made-up texts: ice and snow close roads, sun and heat open pools.
    texts = [[w, "road", "closed"] for w in ("ice", "snow") * 9] + [[w, "pool", "open"] for w in ("sun", "heat") * 9]
    df = spark.createDataFrame(list(enumerate(texts)), "ID long, w array<string>")
    known = {r.word: np.array(r.vector) for r in text.word_vectors(df, "w", 2, contexts=4).collect()}
    assert np.linalg.norm(known["ice"] - known["snow"]) < 1e-6 < np.linalg.norm(known["ice"] - known["sun"])


def test_no_table_of_texts_is_sent_to_every_task(spark):
    # Made-up texts for the test.
    df = spark.range(50).select(F.col("id").alias("ID"), F.split(F.lit("lane closed"), " ").alias("w"), F.split(F.lit("fog rain"), " ").alias("v"))
    found = text.embed(df, {"w": ("a", 2), "v": ("b", 2)})
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 50 and plan.count("Join") == 1


def test_texts_without_words_have_zero_vectors(spark):
    df = spark.createDataFrame([(1, [""]), (2, [])], "ID long, w array<string>")
    assert {tuple(r.v) for r in text.embed(df, {"w": ("v", 2)}).collect()} == {(0.0, 0.0)}


def test_schema_check_on_a_report_table(spark):
    df = spark.createDataFrame([], REPORT_TABLE_SCHEMA)
    rows = {r.column_name: r for r in raw_schema_check(spark, df).collect()}
    assert len(rows) == 47 and rows["ingested_at"].expected_type is None and rows["ingested_at"].type_ok is None
    assert all(r.present and r.type_ok for n, r in rows.items() if n != "ingested_at")


def test_schema_check_accepts_widths_and_zones_and_flags_problems(spark):
    fields = [T.StructField(f.name, f.dataType) for f in REPORT_TABLE_SCHEMA.fields
              if f.name not in ("Severity", "Start_Time", "Bump")]
    fields += [T.StructField("Severity", T.LongType()), T.StructField("Start_Time", T.TimestampType()),
               T.StructField("bump", T.BooleanType()), T.StructField("Temperature_F_", T.StringType())]
    rows = {r.column_name: r for r in raw_schema_check(spark, spark.createDataFrame([], T.StructType(fields))).collect()}
    assert rows["Severity"].type_ok and rows["Start_Time"].type_ok
    assert rows["Bump"].present is False and rows["Bump"].type_ok is False
    assert rows["bump"].expected_type is None
