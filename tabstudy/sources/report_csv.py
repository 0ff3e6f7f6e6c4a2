"""Reading comma-separated report files directly.

The header names the columns; files may order them differently, and the raw feed writes
units in parentheses (``Distance(mi)``, ``Humidity(%)``).  Columns are read as text by
header name, renamed to the table's names (``Distance_mi``, ``Humidity_pct``) and cast to
the fixed report types, so nothing is inferred and the read stays a single, splittable
pass over the files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.schema import REPORT_COLUMNS


def normalise_name(name: str) -> str:
    """``Wind_Chill(F)`` -> ``Wind_Chill_F``; ``Humidity(%)`` -> ``Humidity_pct``."""
    name = name.strip().replace("%", "pct")
    return re.sub(r"\((\w+)\)$", r"_\1", name)


def _typed(col: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(col == "True", F.lit(True)).when(col == "False", F.lit(False)).otherwise(col.try_cast("boolean"))
    if isinstance(dtype, T.StringType):
        return col
    return col.try_cast(dtype)


def read_report_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """The report columns of the CSV files at ``path``, typed as in the report table.

    With ``infer_schema`` Spark infers types instead (an extra pass over the data), and
    only the names are normalised.  Columns the files lack are null.
    """
    raw = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "false")
           .option("inferSchema", str(infer_schema).lower()).csv(path))
    renamed = raw.select(*[F.col(f"`{c}`").alias(normalise_name(c)) for c in raw.columns])
    if infer_schema:
        return renamed
    present = set(renamed.columns)
    return renamed.select(*[
        (_typed(F.col(name), dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in REPORT_COLUMNS
    ])
