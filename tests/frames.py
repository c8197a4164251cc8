"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["match_records", "team_records", "standing_records", "scorer_records", "load_audit", "snapshot_files"]


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of the statement as Python objects (dates stay dates)."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _canon(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        return value.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_canon(v) for v in value)
    if isinstance(value, (bool,)):
        return bool(value)
    if isinstance(value, int):
        return int(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _canon(value.item())
    return value


def canonical_rows(rows: list[tuple]) -> list[tuple]:
    canon = [tuple(_canon(v) for v in row) for row in rows]
    return sorted(canon, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_canon(v) for v in r) for r in df.collect()]
    return df.columns, sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(df, expected: tuple[list[str], list[tuple]]) -> None:
    columns, got = spark_rows(df)
    assert columns == list(expected[0])
    want = canonical_rows(expected[1])
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
