"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from railspark.sources.schemas import TABLES


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            target = path if os.path.isfile(path) else os.path.join(path, "*.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.timedelta):
        return value.days * 86_400_000_000 + value.seconds * 1_000_000 + value.microseconds
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False) -> int:
    """The DataFrame equals the statement's result: same columns, same rows."""
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in actual]
        want = [tuple(_norm(v) for v in r) for r in expected]
        assert got == want
    else:
        got, want = normalized(actual), normalized(expected)
        assert len(got) == len(want), (len(got), len(want))
        assert got == want
    return len(actual)
