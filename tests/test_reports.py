"""Sales reports on a few made-up lines, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata import tasks
from strata.plans import reports

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_sales decimal(18,2), sls_quantity bigint"
VERSIONS = "prd_id bigint, prd_key string, prd_line string, prd_cost decimal(18,2), prd_start_dt date, prd_end_dt date"


@pytest.fixture(scope="module")
def sales(spark):
    january, march = dt.date(2024, 1, 31), dt.date(2024, 3, 1)
    rows = [
        ("A", "x", 1, january, Decimal(10), 2),
        ("A", "X", 1, january, Decimal(10), 2),
        ("A", "Y", 1, january, Decimal(7), 1),
        ("B", "Y", 1, march, Decimal(7), None),
        ("B", "X", 2, march, Decimal(12), 2),
        ("C", "Z", 3, january, None, 1),
        ("D", "X", None, None, Decimal(5), 1),
    ]
    return spark.createDataFrame(rows, SALES)


def test_pairs_count_orders_not_lines(sales):
    # X is in three orders of four, Y in two, and both in two.
    assert [tuple(r) for r in reports.products_bought_together(sales).collect()] == [("X", "Y", 2, 3, 2, pytest.approx(8 / 6))]


def test_retention_counts_calendar_months(sales):
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    got = sorted(tuple(r) for r in reports.customer_cohort_retention(sales).collect())
    assert got == [(january, 0, 2, 2, 1.0), (january, 2, 1, 2, 0.5), (march, 0, 1, 1, 1.0)]


def test_margin_uses_the_version_of_the_order_date(spark, sales):
    start, change = dt.date(2023, 1, 1), dt.date(2024, 2, 1)
    versions = [
        (1, "X", "Road", Decimal(3), start, dt.date(2024, 1, 31)),
        (2, "X", "Road", Decimal(4), change, None),
        (3, "Y", "Road", Decimal(1), start, None),
        (4, "Y", "Touring", None, start, None),
    ]
    got = reports.margin_by_month_line(sales, spark.createDataFrame(versions, VERSIONS)).collect()
    assert {(str(r.order_month), r.product_line): tuple(r)[2:] for r in got} == {
        ("2024-01-01", "Road"): (2, 20, 2, 12, 8),
        ("2024-01-01", "Touring"): (1, 7, 0, None, None),
        ("2024-01-01", None): (1, None, 0, None, None),
        ("2024-03-01", "Road"): (1, 12, 1, 8, 4),
        ("2024-03-01", "Touring"): (1, 7, 0, None, None),
        ("None", None): (1, 5, 0, None, None),
    }


def test_forecast_of_monthly_sales(spark, sf001):
    # Bikes sell 120 each June and 24 in all other months; 2024 differs.  Hats are new in 2024.
    rows = [(f"{y}-{m:02d}-01", "Bikes", 120 if m == 6 else 24) for y in (2021, 2022, 2023) for m in range(1, 13)]
    rows += [("2024-06-01", "Bikes", 600), ("2024-07-01", "Bikes", None), ("2024-01-01", "Hats", 5), ("2023-01-01", None, 7), (None, "Bikes", 9)]
    monthly = spark.createDataFrame(rows, "m string, category string, amount int").selectExpr(
        "cast(m as date) order_month", "category", "cast(amount as decimal(38,2)) sales_amount"
    )
    found = {str(r.order_month): r for r in reports.monthly_sales_forecast(monthly, 2024).collect()}
    assert len(found) == 24 and {r.category for r in found.values()} == {"Bikes"}
    assert found["2024-06-01"].forecast == (120 + 24) / 2 and found["2024-06-01"].actual_amount == 600
    assert found["2024-07-01"].forecast == 24 and found["2024-07-01"].actual_amount == 0
    # 2025: June averages (120 + 120 + 600) / 3; the median month of 2023 and 2024 is 24.
    assert found["2025-06-01"].forecast == (280 + 24) / 2 and found["2025-06-01"].actual_amount is None
    changed = monthly.withColumn("sales_amount", F.when(F.year("order_month") == 2024, F.lit(1)).otherwise(F.col("sales_amount")).cast("decimal(38,2)"))
    again = {str(r.order_month): r.forecast for r in reports.monthly_sales_forecast(changed, 2024).collect()}
    assert all(again[m] == r.forecast for m, r in found.items() if m < "2025")

    sales = tasks.sales_by_month_category(spark, sf001)
    last_year = {(r.category, r.order_month.month): float(r.sales_amount or 0) for r in sales.where("year(order_month) = 2023").collect()}
    test = [r for r in tasks.monthly_sales_forecast(spark, sf001).collect() if r.order_month.year == 2024]
    error = sum(abs(r.forecast - float(r.actual_amount)) for r in test)
    assert error <= sum(abs(last_year.get((r.category, r.order_month.month), 0) - float(r.actual_amount)) for r in test)
