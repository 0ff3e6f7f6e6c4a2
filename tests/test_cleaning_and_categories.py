import pytest
from pyspark.sql import functions as F

from tabstudy.operators import cleaning
from tabstudy.operators.categories import category_cardinality, encode_categories, index_categories


def test_index_ties_break_by_ascending_value_and_skip_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "x string")
    d = {r.value: r.idx for r in index_categories(df, ["x"]).collect()}
    assert d == {"c": 0, "a": 1, "b": 2}


def test_index_compares_values_exactly(spark):
    df = spark.createDataFrame([("Day",), ("day ",), ("Day",), ("Dáy",)], "x string")
    d = {r.value: (r.idx, r.n) for r in index_categories(df, ["x"]).collect()}
    assert d["Day"] == (0, 2) and set(d) == {"Day", "day ", "Dáy"}


def test_encode_skip_keep_and_error(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("z",)], "x string")
    dictionary = index_categories(spark.createDataFrame([("a",), ("a",), ("b",)], "x string"), ["x"])
    skipped = encode_categories(df, dictionary, {"x": "xi"}, "skip")
    assert sorted((r.x, r.xi) for r in skipped.collect()) == [("a", 0.0), ("b", 1.0)]
    kept = encode_categories(df, dictionary, {"x": "xi"}, "keep")
    assert kept.where(F.col("xi").isNull()).count() == 2
    with pytest.raises(Exception, match="without an index"):
        encode_categories(df, dictionary, {"x": "xi"}, "error").collect()


def test_fill_defaults_replaces_null_and_nan_only_in_listed_columns(spark):
    df = spark.createDataFrame([(1.0, 1.0, None), (float("nan"), float("nan"), "x"), (None, None, None)],
                               "Wind_Chill_F double, Temperature_F double, Weather_Condition string")
    out = cleaning.fill_defaults(df).collect()
    assert [r.Wind_Chill_F for r in out] == [1.0, 0.0, 0.0]
    assert out[2].Temperature_F is None
    assert out[1].Temperature_F != out[1].Temperature_F
    assert [r.Weather_Condition for r in out] == ["", "x", ""]


@pytest.mark.parametrize("bad", [0, 5])
def test_severity_out_of_range_fails_naming_the_column(spark, bad):
    df = spark.createDataFrame([(2,), (bad,)], "Severity int")
    with pytest.raises(Exception, match="Severity"):
        cleaning.rebase_label(df).collect()


def test_rebase_keeps_null(spark):
    df = spark.createDataFrame([(1,), (4,), (None,)], "Severity int")
    assert [r[0] for r in cleaning.rebase_label(df).collect()] == [0, 3, None]


def test_prune_ignores_repeated_and_absent_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert cleaning.prune_columns(df, ["b", "b", "zz"]).columns == ["a", "c"]


def test_complete_cases_rejects_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, True), (float("nan"), True), (None, False), (2.0, None)], "x double, f boolean")
    assert cleaning.complete_cases(df, ["x", "f"]).count() == 1


def test_cardinality_folds_case_and_spacing(spark):
    df = spark.createDataFrame([("Fair",), ("fair",), ("Light  Rain",), ("light rain ",), (None,)], "w string")
    r = category_cardinality(df, ["w"]).first()
    assert (r.n_distinct, r.n_distinct_folded, r.n_null, r.min_bins) == (4, 2, 1, 32)


def test_null_profile_counts_and_empty_table(spark):
    from tabstudy.operators.profile import column_null_profile
    df = spark.createDataFrame([(1.0, " "), (float("nan"), None), (-0.0, "a"), (0.0, "a"), (None, "")],
                               "x double, s string")
    rows = {r.column_name: r for r in column_null_profile(df).collect()}
    assert (rows["x"].n_null, rows["x"].n_nan, rows["x"].n_distinct) == (1, 1, 3)
    assert (rows["s"].n_null, rows["s"].n_empty, rows["s"].n_distinct) == (1, 2, 3)
    assert rows["x"].null_fraction == pytest.approx(0.4)
    empty = column_null_profile(df.limit(0)).collect()
    assert [r.column_name for r in empty] == ["x", "s"]
    assert all(r.n_rows == 0 and r.null_fraction is None for r in empty)


def test_dictionary_with_one_dominant_value(spark):
    rows = [("CA",)] * 3000 + [(f"S{i % 48}",) for i in range(6000)]
    d = index_categories(spark.createDataFrame(rows, "State string").repartition(8), ["State"]).collect()
    by_value = {r.value: (r.idx, r.n) for r in d}
    assert by_value["CA"] == (0, 3000) and sorted(r.idx for r in d) == list(range(49))
