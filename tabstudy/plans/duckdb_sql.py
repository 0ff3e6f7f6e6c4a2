"""DuckDB SQL stating what each exactly-defined query returns, over views named after the
tables (``crash_reports``, ``report_csv_lines``, ``feature_groups``).

These are independent statements of the queries' results, used to test the Spark jobs.
"""

from __future__ import annotations

from tabstudy.schema import FEATURES_25, REPORT_COLUMNS, REPORT_NAMES
from pyspark.sql import types as T


def _cols(names):
    return ", ".join(f'"{n}"' for n in names)


_LATEST_ORDER = ["ID", "ingested_at", "Severity", "End_Time", "Source", "Start_Time"] + [
    c for c in REPORT_NAMES if c not in ("ID", "Severity", "End_Time", "Source", "Start_Time")]

LATEST_SQL = f"""
SELECT {_cols(_LATEST_ORDER)} FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY ingested_at DESC) AS _rn FROM crash_reports
) WHERE _rn = 1
"""

LATEST_REPORT_VERSIONS_SQL = LATEST_SQL

DROP_EXACT_DUPLICATES_SQL = f"""
SELECT ID, ingested_at, count(*)::BIGINT AS n_copies, {_cols([c for c in REPORT_NAMES if c != 'ID'])}
FROM crash_reports GROUP BY ALL
"""

RARE_CLASS_ROWS_SQL = f"""
SELECT ID, Severity, ingested_at, {_cols([c for c in REPORT_NAMES if c not in ('ID', 'Severity')])}
FROM crash_reports WHERE Severity IS NOT NULL AND Severity NOT IN (2, 3)
"""

_DURATION = ("((epoch(date_trunc('second', End_Time)) - epoch(date_trunc('second', Start_Time))) / 60.0)")

DURATION_MINUTES_SQL = f"""
SELECT ID, Start_Time, End_Time, {_DURATION}::DOUBLE AS Duration FROM ({LATEST_SQL})
"""

LABEL_REBASE_SQL = f"""
SELECT ID, (Severity - 1)::INTEGER AS Severity FROM ({LATEST_SQL})
"""

_PRUNED = ["ID", "Severity", "Start_Lat", "Start_Lng", "Distance_mi", "Temperature_F", "Wind_Chill_F",
           "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Speed_mph", "Precipitation_in",
           "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway", "Roundabout",
           "Station", "Stop", "Traffic_Calming", "Traffic_Signal"]

PRUNE_COLUMNS_SQL = f"SELECT {_cols(_PRUNED)} FROM ({LATEST_SQL})"


def _zero(c: str) -> str:
    return f'CASE WHEN "{c}" IS NULL OR isnan("{c}") THEN 0.0 ELSE "{c}" END'


FILL_DEFAULTS_SQL = f"""
SELECT ID, {_zero('Wind_Chill_F')} AS Wind_Chill_F, {_zero('Wind_Speed_mph')} AS Wind_Speed_mph,
       {_zero('Precipitation_in')} AS Precipitation_in, coalesce(Weather_Condition, '') AS Weather_Condition,
       Temperature_F
FROM ({LATEST_SQL})
"""

INDEX_CATEGORIES_SQL = f"""
WITH latest AS ({LATEST_SQL}),
pairs AS (
  SELECT 'Source' AS column_name, Source AS value FROM latest
  UNION ALL SELECT 'Sunrise_Sunset', Sunrise_Sunset FROM latest
  UNION ALL SELECT 'State', State FROM latest
),
counts AS (SELECT column_name, value, count(*)::BIGINT AS n FROM pairs WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) - 1)::INTEGER AS idx, n
FROM counts
"""

ENCODE_CATEGORIES_SQL = f"""
WITH latest AS ({LATEST_SQL}), dict AS ({INDEX_CATEGORIES_SQL})
SELECT l.ID, s.idx::DOUBLE AS SourceId, d.idx::DOUBLE AS DaytimeId, t.idx::DOUBLE AS StateId
FROM latest l
JOIN dict s ON s.column_name = 'Source' AND s.value = l.Source
JOIN dict d ON d.column_name = 'Sunrise_Sunset' AND d.value = l.Sunrise_Sunset
JOIN dict t ON t.column_name = 'State' AND t.value = l.State
"""

_FEATURE_EXPR = {c: f'"{c}"' for c in FEATURES_25}
_FEATURE_EXPR["SourceId"] = "s.idx::DOUBLE"
_FEATURE_EXPR["DaytimeId"] = "d.idx::DOUBLE"
_FEATURE_EXPR["Duration"] = f"{_DURATION}::DOUBLE"
for _c in ("Wind_Chill_F", "Wind_Speed_mph", "Precipitation_in"):
    _FEATURE_EXPR[_c] = _zero(_c)

CLEAN_TABLE_SQL = f"""
WITH latest AS ({LATEST_SQL}), dict AS ({INDEX_CATEGORIES_SQL})
SELECT l.ID, (l.Severity - 1)::DOUBLE AS label,
       {", ".join(f'{_FEATURE_EXPR[c]} AS "{c}"' for c in FEATURES_25)}
FROM latest l
JOIN dict s ON s.column_name = 'Source' AND s.value = l.Source
JOIN dict d ON d.column_name = 'Sunrise_Sunset' AND d.value = l.Sunrise_Sunset
"""

LABEL_PROJECTION_SQL = CLEAN_TABLE_SQL

_DOUBLES = [c for c in FEATURES_25 if c not in (
    "Traffic_Signal", "Traffic_Calming", "Stop", "Station", "Roundabout", "Railway", "No_Exit", "Junction",
    "Give_Way", "Crossing", "Bump", "Amenity")]
_COMPLETE = " AND ".join(
    [f'"{c}" IS NOT NULL' for c in FEATURES_25] + [f'NOT isnan("{c}")' for c in _DOUBLES])

COMPLETE_CASES_SQL = f"SELECT * FROM ({CLEAN_TABLE_SQL}) WHERE {_COMPLETE}"

ROW_LOSS_AUDIT_SQL = f"""
WITH b AS (SELECT count(*)::BIGINT AS n FROM ({CLEAN_TABLE_SQL})),
     a AS (SELECT count(*)::BIGINT AS n FROM ({COMPLETE_CASES_SQL}))
SELECT b.n AS n_before, a.n AS n_after, (b.n - a.n)::BIGINT AS n_lost,
       CASE WHEN b.n = 0 THEN NULL ELSE (b.n - a.n) / b.n END::DOUBLE AS lost_fraction
FROM b, a
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH latest AS ({LATEST_SQL})
SELECT Severity, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM latest) AS share
FROM latest GROUP BY Severity
"""


def _fold(c: str) -> str:
    return f"""lower(trim(regexp_replace("{c}", '\\s+', ' ', 'g')))"""


CATEGORY_CARDINALITY_SQL = f"""
WITH latest AS ({LATEST_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT "{c}")::BIGINT AS n_distinct,
       count(DISTINCT {_fold(c)})::BIGINT AS n_distinct_folded,
       count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS n_null,
       greatest(32, count(DISTINCT "{c}"))::INTEGER AS min_bins FROM latest"""
    for c in ["Source", "Sunrise_Sunset", "State", "Weather_Condition", "Wind_Direction"])


def _profile(name: str, dtype: T.DataType) -> str:
    q = f'"{name}"'
    nan = f"count(*) FILTER (WHERE isnan({q}))" if isinstance(dtype, T.DoubleType) else "0"
    empty = f"count(*) FILTER (WHERE regexp_full_match({q}, '\\s*'))" if isinstance(dtype, T.StringType) else "0"
    return (f"SELECT '{name}' AS column_name, count(*)::BIGINT AS n_rows, "
            f"count(*) FILTER (WHERE {q} IS NULL)::BIGINT AS n_null, ({nan})::BIGINT AS n_nan, "
            f"({empty})::BIGINT AS n_empty, "
            f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE {q} IS NULL) + {nan}) / count(*) END::DOUBLE "
            f"AS null_fraction, count(DISTINCT {q})::BIGINT AS n_distinct FROM latest")


_TABLE_TYPES = dict(REPORT_COLUMNS)
_TABLE_TYPES["ingested_at"] = T.TimestampNTZType()
COLUMN_NULL_PROFILE_SQL = f"WITH latest AS ({LATEST_SQL})\n" + "\nUNION ALL\n".join(
    _profile(c, _TABLE_TYPES[c]) for c in _LATEST_ORDER)

_U32_SPLIT = ("CASE WHEN ('0x' || substr(md5('42:' || ID), 1, 8))::BIGINT < 3221225472 "
              "THEN 'train' ELSE 'test' END")

TRAIN_TEST_SPLIT_SQL = f"SELECT ID, label, {_U32_SPLIT} AS split FROM ({CLEAN_TABLE_SQL})"

ASSEMBLE_FEATURES_SQL = f"""
SELECT ID, label, [{", ".join(f'"{c}"::DOUBLE' for c in FEATURES_25)}] AS features,
       [label, {", ".join(f'"{c}"::DOUBLE' for c in FEATURES_25)}] AS cluster_features
FROM ({COMPLETE_CASES_SQL})
"""

_RULE = "CASE WHEN Start_Lat > 37 AND Start_Lng > -90 THEN 2.0 ELSE 1.0 END"
_RULE_ROWS = f"SELECT {_U32_SPLIT} AS split, label, {_RULE} AS prediction FROM ({COMPLETE_CASES_SQL})"

CONFUSION_COUNTS_SQL = f"""
SELECT split, label, prediction, count(*)::BIGINT AS n FROM ({_RULE_ROWS}) GROUP BY ALL
"""

METRIC_ACCURACY_SQL = f"""
SELECT split, sum(n)::BIGINT AS n, sum(CASE WHEN label = prediction THEN n ELSE 0 END) / sum(n) AS accuracy
FROM ({CONFUSION_COUNTS_SQL}) GROUP BY split
"""


def _weighted_f1(counts_sql: str) -> str:
    return f"""
WITH c AS ({counts_sql}),
sup AS (SELECT split, label, sum(n) AS support, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
        FROM c GROUP BY split, label),
pred AS (SELECT split, prediction AS label, sum(n) AS predicted FROM c GROUP BY split, prediction)
SELECT sup.split,
       sum(sup.support * CASE WHEN sup.support + coalesce(pred.predicted, 0) = 0 THEN 0.0
                              ELSE 2.0 * sup.tp / (sup.support + coalesce(pred.predicted, 0)) END)
       / sum(sup.support) AS weighted_f1
FROM sup LEFT JOIN pred ON sup.split = pred.split AND sup.label = pred.label
GROUP BY sup.split
"""


METRIC_WEIGHTED_F1_SQL = _weighted_f1(CONFUSION_COUNTS_SQL)

_MAJORITY_ROWS = f"""
WITH rows AS (SELECT {_U32_SPLIT} AS split, label FROM ({COMPLETE_CASES_SQL})),
top AS (SELECT label AS c FROM rows WHERE split = 'train' GROUP BY label ORDER BY count(*) DESC, label ASC LIMIT 1)
SELECT split, label, c AS prediction FROM rows, top
"""
_MAJORITY_COUNTS = f"SELECT split, label, prediction, count(*)::BIGINT AS n FROM ({_MAJORITY_ROWS}) GROUP BY ALL"

MAJORITY_BASELINE_METRICS_SQL = f"""
WITH acc AS (
  SELECT split, sum(n)::BIGINT AS n, max(prediction) AS predicted_label,
         sum(CASE WHEN label = prediction THEN n ELSE 0 END) / sum(n) AS accuracy
  FROM ({_MAJORITY_COUNTS}) GROUP BY split),
f1 AS ({_weighted_f1(_MAJORITY_COUNTS)})
SELECT acc.split, acc.n, acc.predicted_label, acc.accuracy, f1.weighted_f1 FROM acc JOIN f1 USING (split)
"""

FEATURE_GROUP_SUBSETS_SQL = """
WITH fg AS (SELECT * FROM feature_groups WHERE NOT optional),
groups AS (SELECT DISTINCT group_name, group_order FROM fg),
members AS (
  SELECT 'all' AS subset, column_name, group_name, group_order AS k1, position AS k2 FROM fg
  UNION ALL
  SELECT 'no_' || g.group_name, f.column_name, f.group_name, f.group_order, f.position
  FROM groups g JOIN fg f ON f.group_name <> g.group_name
  UNION ALL
  SELECT 'location_' || g.group_name, f.column_name, f.group_name,
         CASE WHEN f.group_name = 'location' THEN 1 ELSE 0 END, f.position
  FROM groups g JOIN fg f ON f.group_name IN (g.group_name, 'location') WHERE g.group_name <> 'location'
  UNION ALL
  SELECT 'location_only', column_name, group_name, 0, position FROM fg WHERE group_name = 'location'
  UNION ALL
  SELECT 'state_only', column_name, group_name, 0, position FROM feature_groups WHERE column_name = 'StateId'
  UNION ALL
  SELECT 'coordinates_only', column_name, group_name, 0, position FROM fg
  WHERE column_name IN ('Start_Lat', 'Start_Lng')
)
SELECT subset, column_name, group_name,
       row_number() OVER (PARTITION BY subset ORDER BY k1, k2)::INTEGER AS position,
       count(*) OVER (PARTITION BY subset)::INTEGER AS n_columns
FROM members
"""

TOKENIZE_TEXT_SQL = f"""
WITH latest AS ({LATEST_SQL})
SELECT ID,
""" + ",\n".join(
    f"""CASE WHEN coalesce("{src}", '') = '' THEN ['']
            WHEN regexp_full_match("{src}", '\\s+') THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(lower("{src}"), '\\s+$', ''), '\\s') END AS {dst}"""
    for src, dst in (("Description", "desc_words"), ("Weather_Condition", "weather_words"))) + "\nFROM latest"

# Query name -> SQL.
REGIONAL_SEVERITY_BIAS_SQL = f"""
WITH c AS (
  SELECT State, Source, count(*)::BIGINT AS n_reports, count(*) FILTER (Severity = 2)::BIGINT AS n_2,
         count(*) FILTER (Severity = 3)::BIGINT AS n_3
  FROM ({LATEST_SQL}) GROUP BY ALL
), s AS (
  SELECT c.*, n_3 / nullif(n_2 + n_3, 0) AS share_3,
         (SELECT sum(o.n_3) / nullif(sum(o.n_2 + o.n_3), 0) FROM c o
          WHERE o.Source = c.Source AND o.State <> c.State) AS elsewhere_share_3
  FROM c
)
SELECT State, Source, n_reports, n_2, n_3, share_3, elsewhere_share_3, share_3 - elsewhere_share_3 AS bias FROM s
"""

QUERIES = {
    "regional_severity_bias": REGIONAL_SEVERITY_BIAS_SQL,
    "latest_report_versions": LATEST_REPORT_VERSIONS_SQL,
    "drop_exact_duplicates": DROP_EXACT_DUPLICATES_SQL,
    "rare_class_rows": RARE_CLASS_ROWS_SQL,
    "duration_minutes": DURATION_MINUTES_SQL,
    "label_rebase": LABEL_REBASE_SQL,
    "prune_columns": PRUNE_COLUMNS_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "clean_table": CLEAN_TABLE_SQL,
    "label_projection": LABEL_PROJECTION_SQL,
    "complete_cases": COMPLETE_CASES_SQL,
    "row_loss_audit": ROW_LOSS_AUDIT_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "column_null_profile": COLUMN_NULL_PROFILE_SQL,
    "index_categories": INDEX_CATEGORIES_SQL,
    "encode_categories": ENCODE_CATEGORIES_SQL,
    "category_cardinality": CATEGORY_CARDINALITY_SQL,
    "feature_group_subsets": FEATURE_GROUP_SUBSETS_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "tokenize_text": TOKENIZE_TEXT_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "metric_accuracy": METRIC_ACCURACY_SQL,
    "metric_weighted_f1": METRIC_WEIGHTED_F1_SQL,
    "majority_baseline_metrics": MAJORITY_BASELINE_METRICS_SQL,
}
