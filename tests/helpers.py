"""Result comparison for tests: rows as multisets, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-9


def normalize(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return normalize(v.item())
    return v


def _key(row):
    return tuple(_sort_key(v) for v in row)


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 4))
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, str(v))


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    """Compare as multisets: sort both with a rounded key, then match pairwise with a tolerance."""
    if len(got) != len(expected):
        return False, f"{len(got)} rows, expected {len(expected)}"
    g, e = sorted(got, key=_key), sorted(expected, key=_key)
    for i, (a, b) in enumerate(zip(g, e)):
        if not close(a, b):
            return False, f"row {i}: {a!r} != {b!r}"
    return True, ""


def spark_rows(df) -> tuple[list[tuple], list[str]]:
    return [tuple(normalize(x) for x in r) for r in df.collect()], df.columns


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[tuple], list[str]]:
    rel = con.sql(sql)
    return [tuple(normalize(x) for x in r) for r in rel.fetchall()], rel.columns
