"""Physical plan checks: no Python in the hot path, filters pushed into scans,
map-side top-1, and no single-partition exchange over full-size input."""

import datetime as dt
import re

from strata import tasks
from strata.operators.typos import one_error_pairs
from strata.plans import reports, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_fact_has_no_python_and_no_fact_shuffle(spark, sf001):
    fact = tasks.fact_sales(spark, sf001)
    plan = _plan(fact)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_key_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _formatted(tasks.drop_null_keys(spark, sf001))
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_newest_version_is_limited_before_the_shuffle(spark, sf001):
    df = silver.clean_customers(tasks.source(spark, sf001, "crm_cust_info"))
    plan = _formatted(df)
    assert plan.count("WindowGroupLimit") >= 2


def test_single_partition_exchanges_only_over_partition_counts(spark, sf001):
    for df in (tasks.dim_customers(spark, sf001), tasks.dim_products(spark, sf001)):
        plan = _formatted(df)
        for block in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: SinglePartition", plan):
            cols = [c.split("#")[0].strip() for c in block.split(",")]
            assert cols == ["_strata_part", "_n"], block


def test_version_history_has_no_window_over_a_key(spark, sf001):
    for df in (silver.clean_products(tasks.source(spark, sf001, "crm_prd_info")), tasks.customer_history(spark, sf001)):
        df.write.format("noop").mode("overwrite").save()
        windows = [line for line in _plan(df).splitlines() if "Window [" in line and "WindowGroupLimit" not in line]
        keyed = [w for w in windows if "_strata_part" not in w and "row_number()" not in w]
        assert not keyed, keyed


def test_neighbourhoods_of_keys_are_not_broadcast(spark):
    keys = [spark.createDataFrame([("AB1",), ("AB2",)], f"{side} string") for side in ("sent", "known")]
    pairs = one_error_pairs(*keys)
    assert pairs.count() == 2
    assert "Broadcast" not in _plan(pairs)


def test_levels_of_sales_totals_are_made_from_sums_without_customers(spark):
    day = dt.date(2024, 1, 5)
    lines = [(1, 1, day, 2), (1, 2, day, 3), (1, 1, dt.date(2024, 2, 1), 4), (2, 1, day, 5), (None, 1, day, 6), (3, None, None, None)]
    fact = spark.createDataFrame(lines, "customer_key bigint, product_key bigint, order_date date, sales_amount int")
    products = spark.createDataFrame([(1, "Bikes"), (2, "Clothes")], "product_key bigint, category string")
    customers = spark.createDataFrame([(1, "France"), (2, "France"), (3, None)], "customer_key bigint, country string")
    totals = reports.sales_totals_all_levels(fact, products, customers)
    levels = {tuple(r)[:6]: (r.line_count, r.customer_count, r.sales_amount) for r in totals.collect()}
    assert levels[False, False, False, None, None, None] == (6, 3, 20)
    assert levels[False, False, True, None, None, "France"] == (4, 2, 14)
    assert levels[True, False, False, day.replace(day=1), None, None] == (4, 2, 16)
    assert levels[False, True, False, None, "Bikes", None] == (4, 2, 17)
    assert levels[True, True, False, day.replace(day=1), "Bikes", None] == (3, 2, 13)
    assert levels[True, True, True, None, None, None] == (1, 1, None)
    expands = re.findall(r"\(\d+\) Expand\nInput[^\n]*", _formatted(totals))
    assert expands and not any("customer_key" in e for e in expands)


def test_fact_without_broadcast_is_a_shuffle_join_with_the_same_rows(spark, sf001):
    from strata.plans import gold
    from tests.helpers import bag

    fact, products, customers = tasks.star_schema(spark, sf001)
    sales = tasks.cleaned(spark, sf001, "crm_sales_details")
    confs = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in confs}
    try:
        for k, v in confs.items():
            spark.conf.set(k, v)
        shuffled = gold.fact_sales(sales, products, customers)
        rows = shuffled.collect()
        plan = _plan(shuffled)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    lookups = [line for line in plan.splitlines() if "Join" in line and ("sls_prd_key" in line or "sls_cust_id" in line)]
    assert any("sls_prd_key" in line for line in lookups) and any("sls_cust_id" in line for line in lookups)
    assert all("SortMergeJoin" in line for line in lookups), lookups
    assert bag(rows) == bag(fact.collect())


def test_one_year_of_the_fact_reads_only_its_own_files(spark, sf001):
    fact = tasks.fact_sales_by_order_year(spark, sf001)
    year = fact.where("order_year = 2023")
    assert "PartitionFilters: [isnotnull(order_year" in _formatted(year)
    files = {r[0] for r in year.select("_metadata.file_path").distinct().collect()}
    assert files and all("/order_year=2023/" in f for f in files)
    assert fact.where("order_year is null").count() == fact.where("order_date is null").count() > 0
