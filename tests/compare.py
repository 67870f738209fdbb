"""Row-multiset comparison between a Spark DataFrame and a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("position_reports", "topic_lines", "vector_lines", "stem_lines", "nav_status_codes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, digits))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x, digits) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, v)


def _key(row):
    # Sort on exact values first and on coarsely rounded floats last.
    exact = tuple(_norm(x, 0) if not isinstance(x, float) else (1, 0) for x in row)
    return exact + tuple(_norm(x, 5) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
        a = list(a.tolist() if hasattr(a, "tolist") else a)
        b = list(b.tolist() if hasattr(b, "tolist") else b)
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return _norm(a, 9) == _norm(b, 9)


def assert_same(df, con, sql, rel=1e-9):
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    want = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_close(x, y, rel) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
