"""Compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import Row


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in rows]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), normalize(df.collect())


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_over(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalize(cur.fetchall())


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare_with_sql(df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert equal columns and rows (as multisets unless ``ordered``);
    returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = sql_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
    return len(s_rows)


def same_rows(a, b) -> bool:
    """Whether two DataFrames hold the same rows, as multisets."""
    left = sorted(normalize(a.collect()), key=_key)
    right = sorted(normalize(b.select(*a.columns).collect()), key=_key)
    assert left == right, (left[:5], right[:5], len(left), len(right))
    return True
