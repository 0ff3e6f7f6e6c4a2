"""The exactly-defined queries against their DuckDB statements, on the small and odd tables."""

import math
import os

import duckdb
import pytest

from tabstudy.plans import duckdb_sql, queries as Q

FUNCTIONS = {name: getattr(Q, name) for name in duckdb_sql.QUERIES if hasattr(Q, name)}
FUNCTIONS["duration_minutes"] = Q.duration_minutes_query


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in ("crash_reports", "report_csv_lines", "feature_groups"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    expected = sorted((tuple(_norm(x) for x in r) for r in con.sql(duckdb_sql.QUERIES[name]).fetchall()), key=repr)
    df = FUNCTIONS[name](spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    assert got == expected
