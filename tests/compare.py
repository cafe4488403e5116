"""Comparison of a Spark result with the DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["pageviews", "pageviews_late", "legacy_export"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return (v - dt.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.value // 1000
    if hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert(None) if ts.tzinfo else ts
        return ts.value // 1000
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _eq(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def rows_of(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def mismatches(spark_df, con, sql: str, key, limit: int = 5):
    """Return (n_spark, n_ref, list of differences) comparing on ``key`` columns."""
    got = spark_df.toPandas()
    ref = con.execute(sql).fetchdf()
    cols = list(got.columns)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return len(got), len(ref), [f"reference lacks columns {missing}"]
    g = rows_of(got, cols)
    r = rows_of(ref, cols)
    kidx = [cols.index(k) for k in key]

    def keyed(rows):
        d = {}
        for row in rows:
            d.setdefault(tuple(row[i] for i in kidx), []).append(row)
        return d

    gd, rd = keyed(g), keyed(r)
    diffs = []
    for k in sorted(set(gd) | set(rd), key=repr):
        a, b = gd.get(k, []), rd.get(k, [])
        if len(a) != len(b):
            diffs.append(f"key {k}: {len(a)} spark rows vs {len(b)} reference rows")
        else:
            for x, y in zip(sorted(a, key=repr), sorted(b, key=repr)):
                bad = [cols[i] + f"={x[i]!r}/{y[i]!r}" for i in range(len(cols)) if not _eq(x[i], y[i])]
                if bad:
                    diffs.append(f"key {k}: " + ", ".join(bad))
        if len(diffs) >= limit:
            break
    return len(got), len(ref), diffs
