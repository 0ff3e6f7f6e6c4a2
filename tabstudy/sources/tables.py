"""Reading the study's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def crash_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crash_reports")


def report_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_csv_lines")


def feature_groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_groups")
