"""Trial tables as pipe-delimited text with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabstudy.schema import TRIAL_SCHEMA

OPTIONS = {"header": "true", "sep": "|", "quote": '"', "escape": "\\", "nullValue": "", "emptyValue": '""'}


def write_trials(trials: DataFrame, path: str) -> None:
    """Write one text file, trials in order, replacing any earlier write at ``path``.

    A trial table has one row per grid point, so one file holds it.
    """
    (trials.orderBy("family", "subset", "trial").coalesce(1)
     .write.mode("overwrite").options(**OPTIONS).csv(path))


def read_trials(spark: SparkSession, path: str, schema: T.StructType = TRIAL_SCHEMA) -> DataFrame:
    """Read a written trial table back with its declared types."""
    return spark.read.schema(schema).options(**OPTIONS).csv(path)
