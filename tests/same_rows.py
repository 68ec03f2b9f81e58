"""Compare rows with those of a DuckDB statement over the same tables."""

from __future__ import annotations

import json
import math

import duckdb

TABLES = [
    "feed_files",
    "feed_rows",
    "bronze_history",
    "quarantine_history",
    "operational_items",
    "lookup_requests",
    "watchlists",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row: tuple) -> str:
    # floats are ordered on a coarse rounding so that tiny differences
    # between engines do not change the pairing of rows
    return json.dumps([round(x, 3) if isinstance(x, float) else x for x in row], default=str)


def canon(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The DataFrame and the DuckDB statement give the same rows (as a
    multiset, with matching column names); returns the row count."""
    res = con.execute(sql)
    names = [d[0].lower() for d in res.description]
    assert [c.lower() for c in df.columns] == names
    want = canon(res.fetchall())
    got = canon(df.collect())
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, bad[:3]
    return len(got)
