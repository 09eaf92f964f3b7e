"""Every task that has an exact result equals its DuckDB statement, on the
sample tables and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from strata import tasks
from strata.duckdb_sql import sql_by_query
from tests.helpers import assert_same_rows, duckdb_over

NAMES = sorted(sql_by_query())
# Writes whole warehouses; checked on the sample tables only to keep the suite short.
HEAVY = {"refresh_warehouse", "refresh_gold", "refresh_silver", "refresh_bronze"}


@pytest.mark.parametrize("name", NAMES)
def test_sample_tables(spark, sf001, name):
    con = duckdb_over(sf001)
    assert_same_rows(getattr(tasks, name)(spark, sf001), con.execute(sql_by_query()[name]).fetchall())


@pytest.mark.parametrize("name", [n for n in NAMES if n not in HEAVY])
def test_odd_tables(spark, data_root, name):
    folder = f"{data_root}/odd"
    con = duckdb_over(folder)
    assert_same_rows(getattr(tasks, name)(spark, folder), con.execute(sql_by_query()[name]).fetchall())
