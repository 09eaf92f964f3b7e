"""Extract parsing: the lines table and raw files give the same rows."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from strata.schemas import BRONZE
from strata.sources.feeds import parse_lines, read_feed
from tests.helpers import bag

# Made-up extract lines with the export's quirks: a byte-order mark, CRLF
# ends, a quoted name holding a comma, empty and \N fields, short and long
# lines, an unparsable quantity and an empty line.
SALES_A = [
    "﻿sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\r",
    "SO1,P-1,7,20200101,20200105,20200110,20,2,10\r",
    "SO2,P-2,,0,2010122,,\\N,3pcs,5\r",
    "SO3,\"P,3\",8,20200101\r",
    "SO4,P-4,9,20200101,20200102,20200103,1,1,1,extra,fields\r",
]
SALES_B = [
    "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
    "SO5,p-5, 7 ,20200101,20200102,20200103,12.345,1,n/a",
    "",
]


def _lines(spark):
    rows = [("a.csv", "crm_sales_details", i + 1, line) for i, line in enumerate(SALES_A)]
    rows += [("b.csv", "crm_sales_details", i + 1, line) for i, line in enumerate(SALES_B)]
    return spark.createDataFrame(rows, "file_name string, feed string, line_no bigint, line string")


def test_lines_table_rules(spark):
    rows = {r.sls_ord_num: r for r in parse_lines(_lines(spark), BRONZE["crm_sales_details"]).collect()}
    assert len(parse_lines(_lines(spark), BRONZE["crm_sales_details"]).collect()) == len(SALES_A) + len(SALES_B) - 2
    assert rows["SO1"].sls_price == D("10.00") and rows["SO1"].sls_sales == D("20.00")
    assert rows["SO2"].sls_cust_id is None and rows["SO2"].sls_order_dt == 0 and rows["SO2"].sls_ship_dt == 2010122
    assert rows["SO2"].sls_sales is None and rows["SO2"].sls_quantity is None and rows["SO2"].sls_price == D("5.00")
    assert rows["SO3"].sls_prd_key == '"P' and rows["SO3"].sls_cust_id is None and rows["SO3"].sls_price is None
    assert rows["SO4"].sls_price == D("1.00")
    assert rows["SO5"].sls_prd_key == "p-5" and rows["SO5"].sls_price is None
    assert None in rows


def test_empty_as_zero(spark):
    rows = {r.sls_ord_num: r for r in parse_lines(_lines(spark), BRONZE["crm_sales_details"], empty_as_zero=True).collect()}
    assert rows["SO2"].sls_cust_id == 0 and rows["SO2"].sls_due_dt == 0
    assert rows["SO2"].sls_sales is None and rows["SO2"].sls_quantity is None


def test_files_match_lines_table(spark, tmp_path):
    for name, lines in (("a.csv", SALES_A), ("b.csv", SALES_B)):
        (tmp_path / name).write_bytes("\n".join(lines).encode("utf-8") + b"\n")
    from_files = read_feed(spark, str(tmp_path), BRONZE["crm_sales_details"])
    from_lines = parse_lines(_lines(spark), BRONZE["crm_sales_details"])
    assert bag(from_files.collect()) == bag(from_lines.collect())
    assert from_files.where(F.col("sls_ord_num").contains("\r")).count() == 0


def test_lf_only_split_keeps_the_carriage_return(spark):
    # Made-up location extract with CRLF line ends.
    lines = spark.createDataFrame(
        [("l.csv", "erp_loc_a101", 1, "cid,cntry\r"), ("l.csv", "erp_loc_a101", 2, "CK-1,DE\r")],
        "file_name string, feed string, line_no bigint, line string",
    )
    assert parse_lines(lines, BRONZE["erp_loc_a101"]).first().cntry == "DE"
    assert parse_lines(lines, BRONZE["erp_loc_a101"], strip_cr=False).first().cntry == "DE\r"


def test_partial_dates_are_no_dates(spark):
    # Made-up customer lines; only the last date is a whole one.
    dates = ["2011", "2011-07", "2011-7-5", "2011-07-05"]
    lines = ["header", *[f"{i},K{i},a,b,M,F,{d}" for i, d in enumerate(dates)]]
    rows = [("c.csv", "crm_cust_info", i + 1, line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "file_name string, feed string, line_no bigint, line string")
    found = parse_lines(table, BRONZE["crm_cust_info"], feed="crm_cust_info")
    assert {r.cst_id: str(r.cst_create_date) for r in found.collect()} == {0: "None", 1: "None", 2: "None", 3: "2011-07-05"}
