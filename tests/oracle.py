"""Compare a Spark result with the same question asked of DuckDB.

Both engines read the same Parquet tables; DuckDB sees each table as a view
named after it. Rows are compared as multisets after sorting, with doubles
equal within a small relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("listeners", "tracks", "plays", "landing_files", "file_manifest", "ingest_log",
          "served_items", "erasure_requests")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    """One comparable Python value: dates and times as naive UTC timestamps, lists as tuples."""
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, (pd.Timestamp, dt.datetime, dt.date, np.datetime64)):
        ts = pd.Timestamp(value)
        if ts is pd.NaT:
            return None
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (float, np.floating)):
        return None if math.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    return value


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))

    def key(row):
        return tuple((v is None,
                      ("n", float(v), "") if isinstance(v, (int, float)) and not isinstance(v, bool)
                      else ("s", 0.0, str(v))) for v in row)
    return sorted(rows, key=key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return str(a) == str(b) if not isinstance(a, tuple) else a == b


def assert_same(spark_df: pd.DataFrame, oracle_df: pd.DataFrame, label: str = "") -> None:
    assert list(spark_df.columns) == list(oracle_df.columns), (
        f"{label}: columns {list(spark_df.columns)} != {list(oracle_df.columns)}")
    left, right = rows_of(spark_df), rows_of(oracle_df)
    assert len(left) == len(right), f"{label}: {len(left)} rows != {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        same = all(_close(x, y) for x, y in zip(a, b))
        assert same, f"{label}: row {i} differs:\n spark  {a}\n oracle {b}"
