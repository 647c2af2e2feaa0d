"""Comparing Spark results with DuckDB reference queries over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_query(sql: str, tables_dir: str):
    """Run ``sql`` with every table of ``tables_dir`` as a view; returns the
    column names and the rows as Python values."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        return f"{decimal.Decimal(str(v)):.6f}"
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df, columns):
    return rows_of([r.asDict(recursive=True) for r in df.collect()], columns)


def assert_same(spark_df, sql: str, tables_dir: str):
    columns = spark_df.columns
    names, records = duckdb_query(sql, tables_dir)
    assert names == columns, (names, columns)
    got = spark_rows(spark_df, columns)
    want = rows_of([dict(zip(names, r)) for r in records], columns)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from the reference query\n"
            f"missing: {missing}\nunexpected: {extra}"
        )
