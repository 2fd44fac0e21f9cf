"""Comparison helpers: DuckDB evaluation of equivalent SQL over the same
Parquet tables, and row-set comparison with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
from pyspark.sql import Row


def duck(sql: str, data_dir: str) -> list[tuple]:
    """Run SQL in DuckDB with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return {name: _norm(part) for name, part in v.items()}
    if isinstance(v, list):
        return [_norm(part) for part in v]
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in tuple(r)) for r in rows]


def _sort_key(row):
    def part(v):
        if isinstance(v, float):
            return (False, "float", f"{v:.9g}")
        return (v is None, str(type(v)), str(v))

    return tuple(part(v) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = normalize(actual), normalize(expected)
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, (float, int)) and w is not None:
                assert math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-6), f"row {i}: {x} vs {y}"
            else:
                assert u == w, f"row {i}: {x} vs {y}"
