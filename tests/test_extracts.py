"""Jobs over dated extract files.  All lines here are made up for the tests, damaged ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata import tasks
from strata.plans import extracts, jobs
from strata.schemas import BRONZE, GOLD, SILVER
from strata.sources.feeds import load_warnings
from strata.sources.warehouse import Warehouse, read_rows
from tests.helpers import bag

SALES = "crm_sales_details"
JULY, AUGUST = dt.date(2024, 7, 31), dt.date(2024, 8, 31)


def _lines(spark, files):
    rows = [(name, feed, n, line) for name, feed, lines in files for n, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, feed string, line_no bigint, line string")


@pytest.fixture
def sent(spark):
    """Two dated sales files, one withdrawn one, and one customer file of the second month."""
    lines = _lines(spark, [
        ("july", SALES, ["SO1,A-1,7,20240102,,,10,1,10", "SO2,A-1,5,20240730,,,10,1,10", "SO3,A-1,,0,,,10,1,10"]),
        ("august", SALES, ["SO4,A-1,3,20240820,,,10,1,10", "SO5,A-1,7,20240821,,,10,1,10"]),
        ("recalled", SALES, ["SO6,A-1,99,20200101,,,10,1,10"]),
        ("customers", "crm_cust_info", ["5,CK5,a,b,S,F,2024-08-01", "4,CK4,a,b,S,F,2024-08-01"]),
    ])
    files = spark.createDataFrame([("july", JULY), ("august", AUGUST), ("customers", AUGUST), ("lost", AUGUST)], extracts.FILES_SCHEMA)
    return lines, files


def test_late_sales(spark, sent):
    lines, files = sent
    late = extracts.late_sales_lines(lines, files)
    assert [(r.file_name, r.line_no, r.sls_ord_num) for r in late.collect()] == [("july", 2, "SO1")]
    assert bag(extracts.late_sales_report(lines, files, late).collect()) == bag([
        ("july", JULY, 3, 1, Decimal("10.00"), dt.date(2024, 1, 2)),
        ("august", AUGUST, 2, 0, Decimal(0), None),
        ("recalled", None, 1, 0, Decimal(0), None),
    ])


def test_customer_keys_are_extended_and_never_changed(spark, sent, tmp_path):
    ids, path = extracts.customer_ids(*sent), str(tmp_path / "keys")
    for day in (JULY, AUGUST, JULY, AUGUST):
        extracts.extend_customer_keys(spark, ids.where(F.col("extract_date") == F.lit(day)).select("customer_id"), day, path)
    assert sorted(map(tuple, read_rows(spark, path).collect())) == [(1, 5, JULY), (2, 7, JULY), (3, 3, AUGUST), (4, 4, AUGUST)]


def test_warnings_name_every_damaged_field(spark):
    lines = _lines(spark, [
        ("sales", SALES, ["SO1,A-1,7,20240102,,\\N,10,1,10", "SO1,A-1,x,20240102,,,10,3pcs,10,more,\r", "SO1,A-1,7,20240102,,,10\r"]),
        ("customers", "crm_cust_info", ['5,CK5,"a,b",c,S,F,2024-08-01', "5,CK5,a,b,S,F,2024-08"]),
    ])
    found = load_warnings(lines, BRONZE).drop("feed").collect()
    assert bag(found) == bag([
        ("sales", 3, "invalid_value", "sls_cust_id", "x"),
        ("sales", 3, "invalid_value", "sls_quantity", "3pcs"),
        ("sales", 3, "extra_fields", None, "more,"),
        ("sales", 4, "missing_fields", "sls_quantity", None),
        ("customers", 2, "invalid_value", "cst_create_date", "F"),
        ("customers", 2, "extra_fields", None, "2024-08-01"),
        ("customers", 3, "invalid_value", "cst_create_date", "2024-08"),
    ])


def test_dated_loads_end_like_one_full_load(spark, sf001, tmp_path, monkeypatch):
    lines, files = tasks.source(spark, sf001, "extract_lines"), tasks.source(spark, sf001, "extract_files")
    # Two long months keep the test short.
    files = files.withColumn("extract_date", F.when(F.col("extract_date") > "2024-09-30", F.lit(AUGUST)).otherwise(F.lit(JULY)))
    dated = Warehouse(str(tmp_path / "dated"))
    assert extracts.pending_dates(spark, files, dated) == [JULY, AUGUST]
    extracts.load_extracts(spark, lines, files, JULY, dated)
    # The second day breaks off before gold and is run again.
    with monkeypatch.context() as broken:
        broken.setattr(extracts, "refresh_gold", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            extracts.load_extracts(spark, lines, files, AUGUST, dated)
    assert extracts.pending_dates(spark, files, dated) == [AUGUST]
    counts = extracts.load_extracts(spark, lines, files, AUGUST, dated)
    assert extracts.pending_dates(spark, files, dated) == []

    whole = Warehouse(str(tmp_path / "whole"))
    jobs.refresh_warehouse(spark, lines.join(files, "file_name", "left_semi"), whole)
    for layer, tables in (("bronze", BRONZE), ("silver", SILVER), ("gold", GOLD)):
        for name in tables:
            rows = bag(dated.read(spark, layer, name).collect())
            assert rows == bag(whole.read(spark, layer, name).collect()), (layer, name)
            assert counts[layer, name] == rows.total()
