"""Run a DuckDB statement of expected results and compare it with a Spark result."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

TABLES = ["contest_rows", "finding_rows", "export_files", "view_requests"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 4)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(df, sql: str, folder: str, ordered: bool = False) -> None:
    """The Spark DataFrame and the DuckDB statement return the same rows (and column names)."""
    names, expected = duckdb_rows(sql, folder)
    actual = [tuple(r) for r in df.collect()]
    assert list(df.columns) == names, (df.columns, names)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in actual] == [tuple(_norm(v) for v in r) for r in expected]
        return
    a, e = normalized(actual), normalized(expected)
    missing = list((e - a).items())[:5]
    extra = list((a - e).items())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra}"


def assert_close(df, sql: str, folder: str, keys: int) -> None:
    """As ``assert_same``, but sums of doubles may differ by rounding; the first ``keys`` columns tell rows apart."""
    names, expected = duckdb_rows(sql, folder)
    assert list(df.columns) == names, (df.columns, names)
    values = lambda row: tuple(math.nan if value is None else value for value in row[keys:])
    found, wanted = ({tuple(row[:keys]): values(row) for row in rows} for rows in (df.collect(), expected))
    assert found.keys() == wanted.keys() and len(wanted) == len(expected)
    for key, row in wanted.items():
        assert found[key] == pytest.approx(row, rel=1e-9, abs=1e-9, nan_ok=True), key
