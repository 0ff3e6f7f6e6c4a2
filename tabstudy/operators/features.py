"""Features: named feature groups and subsets, vector assembly, the id-based split,
and approximate quantiles of continuous features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.functions.columns import split_side
from tabstudy.operators.cleaning import complete_cases
from tabstudy.schema import ID, LABEL


@dataclass
class FeatureGroups:
    """Named groups of feature columns, in group order, columns in position order.

    ``optional`` columns (such as a state category used by one variant only) stay out of
    the default feature set.
    """

    groups: list[tuple[str, list[tuple[str, bool]]]] = field(default_factory=list)

    @classmethod
    def from_table(cls, table: DataFrame) -> "FeatureGroups":
        """Read the small, fixed feature-group table (one row per group column)."""
        rows = (table.select("group_name", "group_order", "column_name", "position", "optional")
                .distinct().orderBy("group_order", "position").collect())
        groups: dict[str, list[tuple[str, bool]]] = {}
        for r in rows:
            groups.setdefault(r["group_name"], []).append((r["column_name"], bool(r["optional"])))
        return cls(list(groups.items()))

    def names(self) -> list[str]:
        return [g for g, _ in self.groups]

    def columns(self, group: str, include_optional: bool = False) -> list[str]:
        for g, cols in self.groups:
            if g == group:
                return [c for c, opt in cols if include_optional or not opt]
        raise KeyError(group)

    def features(self, include_optional: bool = False) -> list[str]:
        return [c for g in self.names() for c in self.columns(g, include_optional)]

    def optional_columns(self) -> list[str]:
        return [c for _, cols in self.groups for c, opt in cols if opt]

    def subsets(self, anchor: str = "location",
                state_column: str = "StateId",
                coordinates: Sequence[str] = ("Start_Lat", "Start_Lng")) -> dict[str, list[tuple[str, str]]]:
        """The study's feature subsets: name -> ordered (column, group) pairs.

        ``all``; ``no_<g>`` for each group; ``<anchor>_<g>`` (that group, then the anchor)
        for each other group; ``<anchor>_only``; ``state_only``; ``coordinates_only``.
        """
        def cols(g: str) -> list[tuple[str, str]]:
            return [(c, g) for c in self.columns(g)]

        group_of = {c: g for g, cs in self.groups for c, _ in cs}
        out: dict[str, list[tuple[str, str]]] = {"all": [p for g in self.names() for p in cols(g)]}
        for g in self.names():
            out[f"no_{g}"] = [p for h in self.names() if h != g for p in cols(h)]
        for g in self.names():
            if g != anchor:
                out[f"{anchor}_{g}"] = cols(g) + cols(anchor)
        out[f"{anchor}_only"] = cols(anchor)
        out["state_only"] = [(state_column, group_of.get(state_column, anchor))]
        out["coordinates_only"] = [(c, group_of.get(c, anchor)) for c in coordinates]
        return out


SUBSET_SCHEMA = T.StructType([
    T.StructField("subset", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("n_columns", T.IntegerType()),
])


def feature_group_subsets(spark: SparkSession, groups: FeatureGroups, anchor: str = "location") -> DataFrame:
    """One row per (subset, column) with the column's position in the subset."""
    rows = []
    for name, pairs in groups.subsets(anchor).items():
        for i, (col, grp) in enumerate(pairs, start=1):
            rows.append((name, col, grp, i, len(pairs)))
    return spark.createDataFrame(rows, SUBSET_SCHEMA)


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add a vector of the listed columns (booleans as 0/1); rows must be complete."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def assemble_features(clean: DataFrame, features: Sequence[str]) -> DataFrame:
    """Complete rows with ``features`` (the listed values) and ``cluster_features``
    (the label, then the same values) as double arrays."""
    rows = complete_cases(clean, features).where(F.col(LABEL).isNotNull())
    rows = assemble(rows, features, "features")
    rows = assemble(rows, [LABEL] + list(features), "cluster_features")
    return rows.select(
        ID, LABEL,
        vector_to_array("features").alias("features"),
        vector_to_array("cluster_features").alias("cluster_features"),
    )


def train_test_split(df: DataFrame, id_col: str = ID, seed: int = 42,
                     validation_share: float | None = None) -> DataFrame:
    """Add ``split``: 'train' for about 75% of ids, 'test' otherwise, from the id alone.

    With ``validation_share`` that share of all ids is taken from the test side as
    'validation' rows.
    """
    from tabstudy.functions.columns import TRAIN_THRESHOLD
    upper = None if validation_share is None else TRAIN_THRESHOLD + int(validation_share * 2 ** 32)
    return df.withColumn("split", split_side(F.col(id_col), seed=seed, validation_threshold=upper))


def approx_quantiles(df: DataFrame, columns: Sequence[str],
                     probabilities: Sequence[float] = tuple(i / 10 for i in range(1, 10)),
                     relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles of each column: (feature, q, value), in one aggregation.

    Each value is an element of its column whose rank is within ``relative_error * n`` of
    ``q * n``.  The sketches merge across tasks, so nothing is sorted or collected.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = [float(p) for p in probabilities]
    wide = df.agg(*[
        F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col(c).alias("value")).alias("z"))
        for c in columns
    ]))
    return (wide.select(rows.alias("r"))
            .select("r.feature", F.explode("r.z").alias("e"))
            .select("feature", F.col("e.q").cast("double").alias("q"), F.col("e.value").cast("double").alias("value")))
