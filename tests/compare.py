"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "request_records",
    "login_records",
    "rule_records",
    "offset_commits",
    "kv_dump",
    "events",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return round(float(v), 9)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([[r[c] for c in cols] for r in rows], columns=cols, dtype=object)
    return cols, rows_of(pdf, cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    pdf = con.execute(sql).df()
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return rows_of(pdf, columns)


def assert_same(df, con, sql: str) -> int:
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=str)[:5]
        missing = sorted(ws - gs, key=str)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra={extra}; missing={missing}"
        )
    return len(got)
