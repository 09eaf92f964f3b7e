"""Shared comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb


def norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def assert_same_rows(spark_df, expected_rows) -> None:
    got, want = bag(spark_df.collect()), bag(expected_rows)
    assert got == want, f"only in Spark: {list((got - want).items())[:5]}; only expected: {list((want - got).items())[:5]}"
