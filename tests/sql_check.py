"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

SOURCE_TABLES = ["event_main", "event_qualifiers", "satisfied_event_types", "event_types",
                 "monthly_matches", "season_matches", "seasons"]


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, unordered_lists: bool):
    if value is None:
        return (0, None)
    if isinstance(value, bool):
        return (1, value)
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (2, round(value, 9))
    if isinstance(value, int):
        return (2, float(value)) if abs(value) < 2 ** 53 else (2, value)
    if isinstance(value, (list, tuple)):
        items = [_norm(v, unordered_lists) for v in value]
        if unordered_lists:
            items = sorted(items, key=repr)
        return (3, tuple(items))
    if isinstance(value, dt.datetime):
        return (4, value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return (4, value.isoformat())
    return (5, str(value))


def normalise(rows, unordered_lists: bool = False) -> list:
    out = [tuple(_norm(v, unordered_lists) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_matches_sql(df, sql: str, source_dir: str, unordered_lists: bool = False,
                       check_order: bool = False) -> int:
    """Assert that ``df`` holds the same multiset of rows (and columns) as ``sql``."""
    con = duck_connection(source_dir)
    rel = con.sql(sql)
    expected_cols = [c for c in rel.columns]
    expected = rel.fetchall()
    assert list(df.columns) == expected_cols, (list(df.columns), expected_cols)
    actual = [tuple(r) for r in df.collect()]
    if check_order:
        assert [tuple(_norm(v, unordered_lists) for v in r) for r in actual] == \
               [tuple(_norm(v, unordered_lists) for v in r) for r in expected]
    a, e = normalise(actual, unordered_lists), normalise(expected, unordered_lists)
    if a != e:
        missing = [r for r in e if r not in set(a)][:5]
        extra = [r for r in a if r not in set(e)][:5]
        raise AssertionError(f"rows differ: spark={len(a)} sql={len(e)}\n"
                             f"in sql only: {missing}\nin spark only: {extra}")
    return len(actual)
