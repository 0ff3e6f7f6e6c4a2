"""Intermediate tables written to the cluster's shared folder, which cuts their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabstudy.session import fresh_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later steps then read files that outlive any executor, instead of recomputing ``df``.
    """
    path = fresh_dir(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
