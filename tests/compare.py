"""Order-insensitive comparison of query results with a tolerance on floats."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, want) -> tuple[bool, str]:
    g, w = normalise(got), normalise(want)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        if len(x) != len(y) or not all(close(a, b) for a, b in zip(x, y)):
            return False, f"row {i} differs: {x} vs {y}"
    return True, ""


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.execute(sql).fetchall()
