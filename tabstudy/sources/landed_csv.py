"""Landed comma-separated report files, one table row per line, parsed and validated.

Each file's first line is its header and names the 46 report columns in that file's
order, so fields are matched to columns by name, not by position.  Every step is a
built-in expression (regular expressions, array lookups, casts) that runs inside the
JVM: no row reaches Python.  Headers are joined to data lines by file name, one header
row per file; a file holds a bounded number of lines, so no join key is hot.

A data line is good when it parses under CSV quoting (double quotes wrap a field, a
doubled quote inside stands for one) into exactly the header's number of fields, its ID
is non-empty and every typed field parses.  Otherwise it gets the first failing reason,
in this order: empty, field_count, missing_id, bad_severity, bad_number, bad_boolean,
bad_timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.schema import ID, INGESTED_AT, REPORT_COLUMNS, REPORT_NAMES

# One CSV field: a quoted field with doubled inner quotes, or a run without quotes and
# commas.  Possessive quantifiers keep matching linear on long quoted texts.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
LINE_PATTERN = rf"^{FIELD}(?:,{FIELD})*+$"
# A field starts at the line's start or right after a comma; matching from there (a
# lookbehind, not a consumed comma) keeps an empty first field.
FIELD_PATTERN = rf'(?:^|(?<=,))("(?:[^"]++|"")*+"|[^",]*+)'

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^(?:NaN|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$"
BOOLEAN_VALUES = ("True", "False")
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?$"

REASONS = ["empty", "field_count", "missing_id", "bad_severity", "bad_number", "bad_boolean", "bad_timestamp"]

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField(INGESTED_AT, T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def split_fields(text: Column) -> Column:
    """The line's fields, unquoted, with empty fields as null; null if it is not valid CSV."""
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    ).otherwise(f))
    cleaned = F.transform(unquoted, lambda f: F.when(f == "", F.lit(None).cast("string")).otherwise(f))
    return F.when(text.rlike(LINE_PATTERN), cleaned)


def _typed_check(dtype: T.DataType, value: Column) -> tuple[str | None, Column]:
    """(reason, condition that the non-null value is malformed) for a typed column."""
    if isinstance(dtype, T.IntegerType):
        return "bad_severity", value.isNull() | ~value.rlike(INT_PATTERN) | value.try_cast("int").isNull()
    if isinstance(dtype, T.DoubleType):
        return "bad_number", value.isNotNull() & ~value.rlike(DOUBLE_PATTERN)
    if isinstance(dtype, T.BooleanType):
        return "bad_boolean", value.isNotNull() & ~value.isin(*BOOLEAN_VALUES)
    if isinstance(dtype, T.TimestampNTZType):
        return "bad_timestamp", value.isNotNull() & (
            ~value.rlike(TIMESTAMP_PATTERN) | value.try_cast("timestamp_ntz").isNull())
    return None, F.lit(False)


def _typed_value(dtype: T.DataType, value: Column) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(value == "True", F.lit(True)).when(value == "False", F.lit(False))
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Every data line with ``reason`` (null when good) and the 46 typed report columns.

    Output columns: line_id, file_name, line_no, ingested_at, line (without the carriage
    return), reason, then the report columns in the table's order.
    """
    base = lines.select(
        "line_id", "file_name", "line_no", INGESTED_AT,
        strip_carriage_return(F.col("line")).alias("line"),
    )
    headers = base.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_h_file"),
        split_fields(F.col("line")).alias("_header"),
    )
    positions = [F.array_position(F.col("_header"), name).cast("int").alias(f"_p_{i}")
                 for i, name in enumerate(REPORT_NAMES)]
    headers = headers.select("_h_file", F.size("_header").alias("_n_header"), *positions)

    # Lines are split before the join: a filter on ``reason`` then stops at the join
    # (it needs both sides) and reads the split fields, instead of being pushed below
    # them with the split inlined into every condition.
    data = base.where(F.col("line_no") > 1).withColumn("_fields", split_fields(F.col("line"))).join(
        headers, F.col("file_name") == F.col("_h_file"), "left"
    )

    values = {
        name: F.when(F.col(f"_p_{i}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_p_{i}")))
        for i, name in enumerate(REPORT_NAMES)
    }
    checks: dict[str, Column] = {r: F.lit(False) for r in REASONS}
    checks["empty"] = F.col("line").rlike(r"^\s*$")
    checks["field_count"] = (
        F.col("_fields").isNull() | F.col("_n_header").isNull()
        | (F.size("_fields") != F.col("_n_header"))
    )
    checks["missing_id"] = values[ID].isNull()
    for name, dtype in REPORT_COLUMNS:
        reason, bad = _typed_check(dtype, values[name])
        if reason is not None:
            checks[reason] = checks[reason] | bad
    reason_col = F.lit(None).cast("string")
    for r in reversed(REASONS):
        reason_col = F.when(checks[r], F.lit(r)).otherwise(reason_col)

    return data.select(
        "line_id", "file_name", "line_no", INGESTED_AT, "line",
        reason_col.alias("reason"),
        *[_typed_value(dtype, values[name]).alias(name) for name, dtype in REPORT_COLUMNS],
    )


def write_parsed(lines: DataFrame, path: str) -> DataFrame:
    """Parse ``lines`` once, write every line with its reason, and read that table back."""
    parse_landed_lines(lines).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def good_report_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the good lines: file_name, line_no, the 46 columns, ingested_at."""
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *REPORT_NAMES, INGESTED_AT
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The bad lines with their first failing reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason", "line"
    )


def scan_reports(parsed: DataFrame) -> DataFrame:
    """The 46 typed report columns of the good lines, repeated lines kept."""
    return parsed.where(F.col("reason").isNull()).select(*REPORT_NAMES)
