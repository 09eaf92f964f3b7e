"""Sessions, key typos, table changes, active customers and point lookups on small cases worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.changes import table_changes
from strata.operators.sessions import sessions
from strata.operators.typos import one_error_pairs
from strata.plans import activity
from strata.schemas import GOLD, SILVER
from strata.sources import point_lookup
from strata.sources.warehouse import full_refresh


def at(text):
    return dt.datetime.fromisoformat(text)


def test_sessions_end_after_a_pause_only(spark):
    events = [
        (1, at("2024-01-01 10:00:00"), "view"),
        (1, at("2024-01-01 10:30:00"), "purchase"),  # exactly the pause: same session
        (1, at("2024-01-01 11:00:00.000001"), "view"),  # a microsecond more: a new one
        (2, at("2024-01-01 23:45:00"), "view"),
        (2, at("2024-01-02 00:15:00"), "view"),  # over midnight
        (2, at("2024-01-02 00:15:00"), "Purchase"),
        (2, at("2024-01-02 00:45:00.5"), "view"),
        (3, None, "view"), (None, at("2024-01-01 10:00:00"), "view"),
        *[(4, at("2024-02-28 00:00:00") + dt.timedelta(minutes=30 * i), "purchase") for i in range(150)],  # over three midnights
    ]
    rows = spark.createDataFrame(events, "user_id bigint, ts timestamp_ntz, event_type string").repartition(4)
    counts = {"events": F.lit(True), "purchases": F.col("event_type") == "purchase"}
    found = sessions(rows, "user_id", "ts", dt.timedelta(minutes=30), counts)
    assert {tuple(r) for r in found.collect()} == {
        (1, at("2024-01-01 10:00:00"), at("2024-01-01 10:30:00"), 2, 1),
        (1, at("2024-01-01 11:00:00.000001"), at("2024-01-01 11:00:00.000001"), 1, 0),
        (2, at("2024-01-01 23:45:00"), at("2024-01-02 00:15:00"), 3, 0),
        (2, at("2024-01-02 00:45:00.5"), at("2024-01-02 00:45:00.5"), 1, 0),
        (4, at("2024-02-28 00:00:00"), at("2024-03-02 02:30:00"), 150, 150),
    }
    assert found.count() == 5
    assert {r.events for r in sessions(rows, "user_id", "ts", dt.timedelta(days=3), counts).collect()} == {3, 4, 150}


def test_typos_equal_a_comparison_of_all_keys(spark):
    draw = random.Random(1)
    left, right = ({"".join(draw.choices("aab1", k=draw.randint(0, 5))) for _ in range(150)} for _ in range(2))

    def one_error(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    found = one_error_pairs(spark.createDataFrame([(v,) for v in left], "l string"), spark.createDataFrame([(v,) for v in right], "r string"))
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a in left for b in right if one_error(a, b))


def test_changes_between_two_loads(spark):
    schema = "id bigint, no int, name string, town string"
    old = spark.createDataFrame([(i, i, "a", "b") for i in range(1000)] + [(None, 1, "x", None)], schema)
    new = spark.createDataFrame(
        [(i, i + 7, "a", "b") for i in range(995)] + [(995, 1, "A", "b"), (996, 1, "a", None), (997, 1, None, "b "), (1000, 1, "a", "b"), (None, 1, "x", "y")],
        schema,
    )
    found = {r.id: (r.change, r.changed_columns) for r in table_changes(old, new, "id", ignore=["no"]).collect()}
    assert found == {
        995: ("changed", ["name"]), 996: ("changed", ["town"]), 997: ("changed", ["name", "town"]), None: ("changed", ["town"]),
        998: ("removed", []), 999: ("removed", []), 1000: ("added", []),
    }
    assert table_changes(new, new, "id").count() == 0
    swapped = {r.id: r.change for r in table_changes(new, old, "id", ignore=["no"]).collect()}
    assert swapped == {i: {"added": "removed", "removed": "added"}.get(c, c) for i, (c, _) in found.items()}


def test_active_customers_from_the_summary(spark, tmp_path):
    draw, path, exact = random.Random(2), str(tmp_path / "summary"), {}

    def sales(year):
        rows = []
        for _ in range(20_000):
            day, customer = dt.date(year, 1, 1) + dt.timedelta(days=draw.randrange(365)), draw.randrange(6000)
            exact.setdefault(day, set()).add(customer)
            rows.append((customer, day))
        odd = [(None, dt.date(year, 1, 1)), (5, None)]
        return spark.createDataFrame(rows + odd, "sls_cust_id bigint, sls_order_dt date")

    for year in (2021, 2022):
        activity.add_to_summary(sales(year), path, f"year-{year}")
    periods = [(dt.date(2021, 1, 5), dt.date(2021, 1, 5)), (dt.date(2021, 1, 1), dt.date(2022, 12, 31)), (dt.date(2021, 3, 17), dt.date(2022, 2, 3)),
               (dt.date(2021, 2, 1), dt.date(2021, 2, 28)), (dt.date(2030, 1, 1), dt.date(2030, 5, 1))]
    found = activity.active_customers(spark, path, spark.createDataFrame(periods, "from_date date, to_date date")).collect()
    assert len(found) == len(periods)
    for r in found:
        true = len(set().union(*[c for day, c in exact.items() if r.from_date <= day <= r.to_date]))
        assert r.active_customers == pytest.approx(true, rel=0.05)
    months = activity.month_periods(spark, path)
    assert months.count() == 24 * 25 // 2 and months.where("from_date = '2022-12-01' AND to_date = '2022-12-31'").count() == 1


def test_point_lookup_leaves_most_of_the_fact_unread(spark, tmp_path):
    names = GOLD["fact_sales"].names
    fact = spark.range(100_000).select(*[
        (F.when(F.col("id") % 11 > 0, F.col("id") % 1000) if n == "customer_key" else F.col("id") if n == "order_number" else F.lit(None)).cast(t.dataType).alias(n)
        for n, t in zip(names, GOLD["fact_sales"])
    ])
    customers = spark.range(1000).select((F.col("id") + 5000).alias("customer_id"), F.col("id").alias("customer_key"))
    path = str(tmp_path / "fact")
    point_lookup.store_by_customer(fact.repartition(8), path)
    found = point_lookup.sales_of_customers(spark, path, customers, [5003, 5004, 1])
    expected = fact.where("customer_key IN (3, 4)").selectExpr("customer_key + 5000 AS customer_id", "*")
    assert found.columns == ["customer_id", *names]
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    read = spark.read.parquet(path).where("customer_key IN (3, 4)").select(F.input_file_name()).distinct().count()
    assert read <= len(spark.read.parquet(path).inputFiles()) / 2
    assert "In(customer_key, [3,4])" in found._jdf.queryExecution().executedPlan().toString()
    everyone = point_lookup.sales_of_customers(spark, path, customers, range(5000, 7000))
    assert everyone.count() == fact.where("customer_key IS NOT NULL").count()
    assert point_lookup.sales_of_customers(spark, path, customers, []).count() == 0


def test_a_table_stored_by_a_column_can_be_loaded_again(spark, tmp_path):
    path = str(tmp_path / "by_country")
    schema = SILVER["erp_loc_a101"]
    rows = [("A1", "France"), ("A2", None), ("A2", None)]
    for _ in range(2):
        assert full_refresh(spark.createDataFrame(rows, schema), path, partition_by=["cntry"]) == 3
        assert sorted(map(str, spark.read.schema(schema).parquet(path).collect())) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
    assert full_refresh(spark.createDataFrame(rows[:1], schema).select("cntry", "cid"), path, partition_by=["cntry"]) == 1
    assert [tuple(r) for r in spark.read.schema(schema).parquet(path).collect()] == rows[:1]
