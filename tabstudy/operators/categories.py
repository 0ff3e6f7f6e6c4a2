"""Category dictionaries: string values to indexes by descending frequency.

The dictionary is a table ``(column_name, value, idx, n)``.  It is built with one
aggregation over the stacked (column, value) pairs, so map-side combining reduces each
value to one row per task before the shuffle, however skewed the values are.  Ranking runs
per column over its distinct values only, never over rows.

Encoding joins rows to the dictionary.  The planner broadcasts it when its measured size is
small, and otherwise joins by a shuffle, where adaptive execution splits skewed values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.functions.columns import fold_text


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each distinct non-null value of each column: 0 for the most frequent.

    Equal counts are ordered by ascending value in binary string order.  Values are
    compared exactly, with case, spaces and accents significant.  Nulls get no entry.
    """
    pairs = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ])).alias("p")
    ).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    rank = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select(
        "column_name", "value", (F.row_number().over(rank) - 1).cast("int").alias("idx"), "n"
    )


def _dictionary_side(dictionary: DataFrame, column: str, out: str) -> DataFrame:
    return dictionary.where(F.col("column_name") == column).select(
        F.col("value").alias(f"_v_{out}"), F.col("idx").cast("double").alias(out)
    )


def encode_categories(
    df: DataFrame,
    dictionary: DataFrame,
    mapping: dict[str, str],
    handle_invalid: str = "skip",
) -> DataFrame:
    """Add the index of each mapped column's value as a double column.

    ``mapping`` maps a string column to the name of its index column.  With
    ``handle_invalid='skip'`` a row whose value is null or missing from the dictionary is
    dropped; with ``'keep'`` its index is null; with ``'error'`` the job fails.
    """
    out = df
    for column, target in mapping.items():
        side = _dictionary_side(dictionary, column, target)
        out = out.join(side, on=F.col(column).cast("string") == F.col(f"_v_{target}"), how="left").drop(f"_v_{target}")
        if handle_invalid == "skip":
            out = out.where(F.col(target).isNotNull())
        elif handle_invalid == "error":
            out = out.withColumn(
                target,
                F.when(F.col(target).isNull(), F.raise_error(F.concat(
                    F.lit(f"{column} has a value without an index: "),
                    F.coalesce(F.col(column).cast("string"), F.lit("null"))))).otherwise(F.col(target)),
            )
    return out


def nominal(col_name: str, num_values: int) -> "F.Column":
    """The column tagged as categorical with ``num_values`` levels, for tree learners."""
    return F.col(col_name).alias(
        col_name, metadata={"ml_attr": {"type": "nominal", "num_vals": int(num_values), "name": col_name}}
    )


def category_cardinality(df: DataFrame, columns: Sequence[str], min_bins: int = 32) -> DataFrame:
    """Distinct values of each column, exactly and after folding case and spacing.

    ``min_bins`` is the histogram bin count a tree needs to split on the column as a
    category: the larger of the default 32 and the number of distinct values.  Cells are
    stacked as (column, value) pairs and aggregated once, map-side first; the folded count
    is then taken over the distinct values only.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.count_if(F.col("value").isNotNull()).cast("bigint").alias("n_distinct"),
        F.count_distinct(fold_text(F.col("value"))).cast("bigint").alias("n_distinct_folded"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _order int")
    out = F.broadcast(names).join(per_column, "column_name", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_distinct", "n_distinct_folded", "n_null")]
    return out.select("column_name", "_order", *counts).select(
        "column_name", "n_distinct", "n_distinct_folded", "n_null",
        F.greatest(F.lit(min_bins), F.col("n_distinct")).cast("int").alias("min_bins"), "_order",
    ).orderBy("_order").drop("_order")
