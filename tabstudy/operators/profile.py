"""Profiles of a table: class shares, missing values per column, rows lost to cleaning,
and the rare-class rows.  Each profile is one aggregation pass (partial aggregates
combine in every task before the shuffle)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def class_distribution(df: DataFrame, label: str = "Severity") -> DataFrame:
    """Rows per label value (null is its own value) and each value's share of all rows.

    The total is summed over the per-class counts, one row per class, so the input is
    aggregated once.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    everything = Window.partitionBy()
    return counts.select(label, "n", (F.col("n") / F.sum("n").over(everything)).alias("share"))


def rare_class_rows(df: DataFrame, label: str = "Severity", common: Sequence[int] = (2, 3)) -> DataFrame:
    """Rows whose label is non-null and not one of the common classes, all kept."""
    return df.where(F.col(label).isNotNull() & ~F.col(label).isin(*common))


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs (floating point), blank strings, null fraction and
    distinct non-null values (NaN counted once, strings compared exactly).

    Every cell becomes a (column, value) pair with the value as text (floating-point
    zeros normalised, so 0.0 and -0.0 are one value, as in grouping), and one aggregation
    over the pairs gives each column's counts per distinct value.  Map-side combining
    keeps one row per distinct pair and task; a second, small aggregation sums per column.
    """
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        is_text = isinstance(f.dataType, T.StringType)
        value = F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string") if is_float else c.cast("string")
        cells.append(F.struct(
            F.lit(f.name).alias("column_name"),
            value.alias("value"),
            (F.isnan(c) if is_float else F.lit(False)).alias("is_nan"),
            (c.rlike(r"^\s*$") if is_text else F.lit(False)).alias("is_empty"),
        ))
    pairs = df.select(F.explode(F.array(*cells)).alias("p")).select("p.*")
    per_value = pairs.groupBy("column_name", "value", "is_nan", "is_empty").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(F.col("is_nan"), F.col("n")).otherwise(0)).cast("bigint").alias("n_nan"),
        F.sum(F.when(F.coalesce(F.col("is_empty"), F.lit(False)), F.col("n")).otherwise(0)).cast("bigint").alias("n_empty"),
        F.count_if(F.col("value").isNotNull()).cast("bigint").alias("n_distinct"),
    )
    names = df.sparkSession.createDataFrame(
        [(f.name, i) for i, f in enumerate(df.schema.fields)], "column_name string, _order int")
    joined = F.broadcast(names).join(per_column, "column_name", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("n_rows", "n_null", "n_nan", "n_empty", "n_distinct")}
    out = joined.select("column_name", "_order", *counts.values())
    return out.select(
        "column_name", "n_rows", "n_null", "n_nan", "n_empty",
        F.when(F.col("n_rows") == 0, F.lit(None).cast("double"))
        .otherwise((F.col("n_null") + F.col("n_nan")) / F.col("n_rows")).alias("null_fraction"),
        "n_distinct", "_order",
    ).orderBy("_order").drop("_order")


def row_loss_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after a filtering step, rows lost and the lost fraction."""
    b = before.agg(F.count(F.lit(1)).cast("bigint").alias("n_before")).withColumn("_k", F.lit(1))
    a = after.agg(F.count(F.lit(1)).cast("bigint").alias("n_after")).withColumn("_k", F.lit(1))
    return b.join(a, "_k").select(
        "n_before", "n_after", (F.col("n_before") - F.col("n_after")).alias("n_lost"),
        F.when(F.col("n_before") == 0, F.lit(None).cast("double"))
        .otherwise((F.col("n_before") - F.col("n_after")) / F.col("n_before")).alias("lost_fraction"),
    )


def row_loss_in_one_pass(df: DataFrame, kept: "F.Column") -> DataFrame:
    """As :func:`row_loss_audit` for a filter given as a condition, counting both sides
    in one aggregation over ``df``."""
    agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_before"),
                 F.count_if(kept).cast("bigint").alias("n_after"))
    return agg.select(
        "n_before", "n_after", (F.col("n_before") - F.col("n_after")).alias("n_lost"),
        F.when(F.col("n_before") == 0, F.lit(None).cast("double"))
        .otherwise((F.col("n_before") - F.col("n_after")) / F.col("n_before")).alias("lost_fraction"),
    )


def severity_bias(reports: DataFrame, group: str = "State", rater: str = "Source") -> DataFrame:
    """How much higher a rater grades accidents in one group than in all others.

    Per group and rater: the share of severity 3 among severities 2 and 3, the same share over the
    rater's other groups together, and their difference.  Shares of nothing are null.
    """
    counts = reports.groupBy(group, rater).agg(
        F.count("*").alias("n_reports"), F.count_if(F.col("Severity") == 2).alias("n_2"),
        F.count_if(F.col("Severity") == 3).alias("n_3"))
    totals = counts.groupBy(rater).agg(F.sum("n_2").alias("all_2"), F.sum("n_3").alias("all_3"))

    def share(twos, threes):
        return threes / F.nullif(twos + threes, F.lit(0))

    return (counts.join(totals, counts[rater].eqNullSafe(totals[rater])).drop(totals[rater])
            .withColumn("share_3", share(F.col("n_2"), F.col("n_3")))
            .withColumn("elsewhere_share_3", share(F.col("all_2") - F.col("n_2"), F.col("all_3") - F.col("n_3")))
            .select(group, rater, "n_reports", "n_2", "n_3", "share_3", "elsewhere_share_3",
                    (F.col("share_3") - F.col("elsewhere_share_3")).alias("bias")))
