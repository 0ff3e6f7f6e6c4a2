"""Checking that a report table has the expected columns with usable types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabstudy.schema import REPORT_COLUMNS

CHECK_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("found_type", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("type_ok", T.BooleanType()),
])


def _kind(dtype: T.DataType) -> str:
    """The coarse kind a study needs: integer widths and timestamp zones are alike."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dtype, T.DoubleType):
        return "double"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.StringType):
        return "string"
    return dtype.simpleString()


def raw_schema_check(spark: SparkSession, df: DataFrame,
                     expected: list[tuple[str, T.DataType]] = REPORT_COLUMNS) -> DataFrame:
    """One row per expected column (present, found type, type ok), plus one per extra.

    This reads only the table's schema; no data is scanned.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name, dtype in expected:
        got = found.get(name)
        rows.append((name, _kind(dtype), got.simpleString() if got is not None else None,
                     got is not None, got is not None and _kind(got) == _kind(dtype)))
    names = {n for n, _ in expected}
    for f in df.schema.fields:
        if f.name not in names:
            rows.append((f.name, None, f.dataType.simpleString(), True, None))
    return spark.createDataFrame(rows, CHECK_SCHEMA)
