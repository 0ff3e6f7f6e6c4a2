"""Report versions: the latest delivery per id, exact-duplicate removal, upserts.

All three are single hash aggregations.  Picking the latest row with ``max_by``/``max``
of a struct is a declarative aggregate, so Spark combines each key's rows inside every
map task before the shuffle: a report id (or a group of identical rows) holding a large
share of the table is reduced to one row per task instead of landing whole in one task,
as a window with ``row_number`` would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.schema import ID, INGESTED_AT, REPORT_NAMES

FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DateType, T.TimestampType, T.TimestampNTZType)


def latest_report_versions(reports: DataFrame, id_col: str = ID, time_col: str = INGESTED_AT) -> DataFrame:
    """One row per id: the delivery with the greatest landing time, columns unchanged.

    Rows equal in id and landing time are copies, so which of them wins does not matter.
    """
    others = [c for c in reports.columns if c != id_col]
    payload = [f for f in reports.schema.fields if f.name not in (id_col, time_col)]
    if all(isinstance(f.dataType, FIXED_WIDTH) for f in payload):
        # Fixed-width values keep a hash aggregate; picking each column separately is
        # safe because rows tied on id and landing time are copies.
        latest = reports.groupBy(id_col).agg(
            *[F.max_by(F.col(f.name), F.col(time_col)).alias(f.name) for f in payload],
            F.max(F.col(time_col)).alias(time_col),
        )
        return latest.select(id_col, *others)
    latest = reports.groupBy(id_col).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(time_col)).alias("_v")
    )
    return latest.select(id_col, *[F.col("_v")[c].alias(c) for c in others])


def drop_exact_duplicates(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """Distinct rows over every column, with how many input rows equal each.

    Grouping treats two nulls as equal and NaN as equal to NaN.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))


def _deliveries(table: DataFrame, landed: DataFrame) -> DataFrame:
    """All deliveries of the report table and of landed files; ``_rank`` puts landed ones higher."""
    payload = REPORT_NAMES[1:] + [INGESTED_AT]
    table_origin = F.col("origin") if "origin" in table.columns else F.lit("table")
    t = table.select(
        *[F.col(c) for c in [ID] + payload],
        table_origin.alias("origin"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
    )
    lnd = landed.select(
        *[F.col(c) for c in [ID] + payload],
        F.lit("landed").alias("origin"),
        F.col("file_name"),
        F.col("line_no"),
    )
    return t.unionByName(lnd).withColumn(
        "_rank", F.when(F.col("origin") == "landed", F.lit(1)).otherwise(F.lit(0))
    )


def merge_report_redeliveries(table: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert landed report rows into the report table, keeping the latest per id.

    ``table`` has the 46 report columns and ``ingested_at`` (and may carry ``origin`` from
    an earlier merge); ``landed`` has those plus ``file_name`` and ``line_no``.  The winner
    per id has the greatest ``ingested_at``; on a tie a landed row beats a table row, and
    between landed rows the greater file name, then line number, wins.  The rule only
    depends on the rows, so merging the result with the same landed rows again changes
    nothing.
    """
    payload = REPORT_NAMES[1:] + [INGESTED_AT]
    both = _deliveries(table, landed)
    order_key = [INGESTED_AT, "_rank", "file_name", "line_no"]
    rest = [c for c in payload + ["origin"] if c not in order_key]
    merged = both.groupBy(ID).agg(
        F.max(F.struct(*[F.col(c) for c in order_key + rest])).alias("_v")
    )
    return merged.select(
        ID, F.col("_v")[INGESTED_AT].alias(INGESTED_AT), F.col("_v")["origin"].alias("origin"),
        *[F.col("_v")[c].alias(c) for c in REPORT_NAMES[1:]],
    )


def report_history(table: DataFrame, landed: DataFrame) -> DataFrame:
    """Every delivered version of each report with the time it was valid.

    One row per report id and ``ingested_at``; deliveries that share both follow the rule of
    ``merge_report_redeliveries``.  ``changed`` lists the columns that differ from the version before
    (null for the first).  The rows without ``valid_to`` are the current reports.
    """
    order_key = ["_rank", "file_name", "line_no"]
    versions = _deliveries(table, landed).groupBy(ID, INGESTED_AT).agg(
        F.max(F.struct(*order_key, F.struct(*REPORT_NAMES[1:]).alias("v"))).alias("d")).select(ID, INGESTED_AT, "d.v")
    by_id = Window.partitionBy(ID).orderBy(INGESTED_AT)
    versions = versions.select(
        ID, F.row_number().over(by_id).alias("version"), F.col(INGESTED_AT).alias("valid_from"),
        F.lead(INGESTED_AT).over(by_id).alias("valid_to"), "v", F.lag("v").over(by_id).alias("before"))
    differs = [F.when(~F.col("v")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(REPORT_NAMES[1:])]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*differs)))
    return versions.select(ID, "version", "valid_from", "valid_to", changed.alias("changed"), "v.*")
