"""Comparing a Spark result with a DuckDB statement over the same landed tables.

Rows are matched as multisets. Floating-point values are compared with a
relative tolerance, since sums taken in another order may differ in the last
bits.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("sites", "turbines", "scada_readings", "scada_uploads", "forecast_docs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = float(f"{x:.6g}")
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return out


def _rows(values, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in values), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, con, sql):
    cols = df.columns
    got = _rows([r.asDict() for r in df.collect()], cols)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = _rows([dict(zip(names, r)) for r in res.fetchall()], cols)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), f"{g} != {w}"
