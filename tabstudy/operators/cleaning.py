"""Cleaning the report table into the study's labelled feature table.

Each step is a projection or filter, so a chain of them compiles into one stage of
generated code, and Catalyst prunes every column the result does not use down to the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.functions.columns import all_present, duration_minutes
from tabstudy.operators.categories import encode_categories
from tabstudy.schema import (
    CATEGORY_OUTPUTS, FEATURES_25, ID, LABEL, LABEL_SOURCE, SEVERITY_MAX, SEVERITY_MIN,
    UNUSED_COLUMNS, ZERO_FILLED,
)


def checked_shift(col_name: str = LABEL_SOURCE, low: int = SEVERITY_MIN, high: int = SEVERITY_MAX):
    """``col - low``, failing the job with a message naming the column if out of range."""
    col = F.col(col_name)
    return F.when(
        col.isNotNull() & ~col.between(low, high),
        F.raise_error(F.concat(
            F.lit(f"{col_name} must lie in {low}..{high}, found "), col.cast("string"))),
    ).otherwise(col - F.lit(low))


def require_labels(reports: DataFrame, col_name: str = LABEL_SOURCE, low: int = SEVERITY_MIN,
                   high: int = SEVERITY_MAX) -> None:
    """Fail if any report's label is out of range, also of reports that cleaning drops."""
    bad = reports.where(~F.col(col_name).between(low, high)).select(ID, col_name).first()
    if bad is not None:
        raise ValueError(f"{col_name} must lie in {low}..{high}, found {bad[1]} in report {bad[0]}")


def rebase_label(df: DataFrame, col_name: str = LABEL_SOURCE, low: int = SEVERITY_MIN,
                 high: int = SEVERITY_MAX) -> DataFrame:
    """Shift the label so it starts at 0, keeping its name and integer type."""
    return df.withColumn(col_name, checked_shift(col_name, low, high).cast("int"))


def project_label(df: DataFrame, source: str = LABEL_SOURCE, low: int = SEVERITY_MIN,
                  high: int = SEVERITY_MAX, label: str = LABEL) -> DataFrame:
    """Expose the shifted target as a double ``label`` and drop the source column."""
    return df.withColumn(label, checked_shift(source, low, high).cast("double")).drop(source)


def prune_columns(df: DataFrame, drop: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop the named columns; a name given twice or absent changes nothing."""
    names = set(drop)
    return df.select(*[c for c in df.columns if c not in names])


def fill_defaults(df: DataFrame, zero: Sequence[str] = ZERO_FILLED,
                  empty_text: Sequence[str] = ("Weather_Condition",)) -> DataFrame:
    """Null or NaN readings in ``zero`` become 0.0; null text in ``empty_text`` becomes ''."""
    out = df
    present_zero = [c for c in zero if c in df.columns]
    if present_zero:
        out = out.fillna(0.0, subset=present_zero)
    present_text = [c for c in empty_text if c in df.columns]
    if present_text:
        out = out.fillna("", subset=present_text)
    return out


def complete_cases(df: DataFrame, features: Sequence[str] = FEATURES_25) -> DataFrame:
    """Rows whose listed features are all present (neither null nor NaN), unchanged."""
    return df.where(all_present(df, list(features)))


def clean_reports(
    latest: DataFrame,
    dictionary: DataFrame,
    with_state: bool = False,
    features: Sequence[str] = FEATURES_25,
    with_label: bool = True,
    handle_invalid: str = "skip",
) -> DataFrame:
    """The cleaned table: id, label and the features, one row per current report.

    ``latest`` is one version per report and ``dictionary`` the category dictionary
    fitted on those same rows.  The label is Severity - 1 (a value outside 1..4 fails the
    job); Source and Sunrise_Sunset become SourceId and DaytimeId, and rows where either
    is null are dropped (``handle_invalid='error'`` fails the job instead); with
    ``with_state`` StateId is added too, null for a null State under ``skip``.
    Duration is in minutes; three weather readings are zero-filled; other features keep
    nulls and NaN.  Without ``with_label`` (scoring new reports) no label is derived.
    """
    df = latest.withColumn(LABEL, checked_shift().cast("double")) if with_label else latest
    df = df.withColumn("Duration", duration_minutes(latest))
    required = {k: v for k, v in CATEGORY_OUTPUTS.items() if k != "State"}
    df = encode_categories(df, dictionary, required, handle_invalid=handle_invalid)
    out_features = list(features)
    if with_state:
        df = encode_categories(df, dictionary, {"State": "StateId"},
                               handle_invalid="keep" if handle_invalid == "skip" else handle_invalid)
        if "StateId" not in out_features:
            out_features.append("StateId")
    df = fill_defaults(df, empty_text=())
    return df.select(ID, *([LABEL] if with_label else []), *out_features)
