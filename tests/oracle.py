"""Comparing a Spark result with a reference SQL query run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

REL_TOL = 1e-6
ABS_TOL = 1e-6


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 4):.4f}"))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def _spark_type_of(duck_type: str) -> str:
    t = str(duck_type)
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return _DUCK_TO_SPARK.get(t, t.lower())


def assert_matches_sql(df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    """Assert that ``df`` has the SQL result's columns and types and the same multiset of rows."""
    rel = duck(tables_dir).sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    spark_types = [t for _, t in df.dtypes]
    duck_types = [_spark_type_of(t) for t in rel.types]
    assert spark_types == duck_types, list(zip(df.columns, spark_types, duck_types))
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        expected.sort(key=_sort_key)
        actual.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), f"row differs:\n  got      {a}\n  expected {e}"
