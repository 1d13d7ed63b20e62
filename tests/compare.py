"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duckdb_with_tables(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("release_files", "release_lines", "org_successions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return normalise([tuple(r[i] for i in idx) for r in rows])


def first_difference(a: list, b: list, tol: float = 1e-6):
    """None when the row multisets agree (floats within ``tol``), else a message."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                if abs(va - vb) > tol * max(1.0, abs(vb)):
                    return f"{ra} != {rb}"
            elif va != vb:
                return f"{ra} != {rb}"
    return None
