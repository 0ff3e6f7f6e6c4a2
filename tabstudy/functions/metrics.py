"""Classification metrics from confusion counts.

Accuracy and support-weighted F1 are both functions of the (label, prediction) counts, so
one grouped count per split serves every metric, instead of one pass over the scored rows
for each metric.  The per-class F1 is ``2 tp / (support + predicted)`` (0 when both are 0)
and the weighted F1 averages it over the true classes by their support.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from math import fsum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(
    scored: DataFrame,
    group_cols: Sequence[str] = ("split",),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Rows per (group, label, prediction) that occurs, as ``n``."""
    keys = list(group_cols) + [label, prediction]
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def accuracy(counts: DataFrame, group_cols: Sequence[str] = ("split",),
             label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: ``n`` rows and the share whose prediction equals the label."""
    return counts.groupBy(*group_cols).agg(
        F.sum("n").cast("bigint").alias("n"),
        (F.sum(F.when(F.col(label) == F.col(prediction), F.col("n")).otherwise(0))
         / F.sum("n")).alias("accuracy"),
    )


def weighted_f1(counts: DataFrame, group_cols: Sequence[str] = ("split",),
                label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: F1 of each true class weighted by its support.

    Classes that are only predicted, never true, add nothing.  The input is the small
    table of confusion counts, so the joins here touch at most groups x classes^2 rows.
    """
    g = list(group_cols)
    support = counts.groupBy(*g, label).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("n")).otherwise(0)).alias("tp"),
    )
    predicted = (counts.groupBy(*g, prediction).agg(F.sum("n").alias("predicted"))
                 .withColumnRenamed(prediction, label))
    per_class = support.join(predicted, on=g + [label], how="left").withColumn(
        "f1_c",
        F.when(F.col("support") + F.coalesce(F.col("predicted"), F.lit(0)) == 0, F.lit(0.0))
        .otherwise(2.0 * F.col("tp") / (F.col("support") + F.coalesce(F.col("predicted"), F.lit(0)))),
    )
    return per_class.groupBy(*g).agg(
        (F.sum(F.col("support") * F.col("f1_c")) / F.sum("support")).alias("weighted_f1")
    )


def scores_from_counts(rows: Iterable[tuple]) -> dict[str, dict[str, float | int]]:
    """Accuracy, weighted F1 and row count per group from collected confusion counts.

    ``rows`` holds (group, label, prediction, n) tuples; the same formulas as
    :func:`accuracy` and :func:`weighted_f1`, for the few rows a tuning trial collects.
    """
    by_group: dict[str, list[tuple[float, float, int]]] = defaultdict(list)
    for group, lab, pred, n in rows:
        by_group[group].append((lab, pred, int(n)))
    out: dict[str, dict[str, float | int]] = {}
    for group, cells in by_group.items():
        total = sum(n for _, _, n in cells)
        support: dict[float, int] = defaultdict(int)
        predicted: dict[float, int] = defaultdict(int)
        tp: dict[float, int] = defaultdict(int)
        for lab, pred, n in cells:
            support[lab] += n
            predicted[pred] += n
            if lab == pred:
                tp[lab] += n
        # An exact sum: equal counts give equal scores in whatever order they come.
        f1 = fsum((s / total) * (2.0 * tp.get(c, 0) / (s + predicted.get(c, 0))) for c, s in support.items() if s)
        out[group] = {
            "n": total,
            "accuracy": sum(tp.values()) / total if total else None,
            "f1": f1 if total else None,
        }
    return out
