"""Streaming loads end with the same tables as the batch builds, across restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import streaming, tasks
from strata.plans import gold, silver
from strata.schemas import BRONZE
from strata.sources.feeds import parse_lines
from strata.sources.warehouse import Warehouse, read_rows
from tests.helpers import bag

AS_OF = dt.datetime(2025, 1, 1)


def _arrive(df, landing, parts, start):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for k in range(parts):
        df.where(bucket == k).write.mode("append").parquet(landing)
        start().awaitTermination()
    start().awaitTermination()


def test_file_stream_survives_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ck = str(tmp_path / "bronze"), str(tmp_path / "ck")
    header = "cid,cntry"

    def start():
        return streaming.stream_bronze_feed(spark, str(landing), "erp_loc_a101", table, ck, files=True)

    # Made-up location extracts, each with its own header line.
    (landing / "e1.csv").write_text(f"{header}\r\nCK-1,DE\r\nCK-2, us \r\n")
    start().awaitTermination()
    (landing / "e2.csv").write_text(f"{header}\nCK-3,\nCK-2, us \n")
    start().awaitTermination()
    start().awaitTermination()
    got = bag(read_rows(spark, table).collect())
    assert got == bag([("CK-1", "DE"), ("CK-2", " us "), ("CK-3", None), ("CK-2", " us ")])


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
def test_streams_add_to_tables_loaded_by_batch(spark, sf001, tmp_path, layer):
    raw = tasks.source(spark, sf001, "crm_sales_details")
    wh, landing, ck = Warehouse(str(tmp_path / "wh")), str(tmp_path / "landing"), str(tmp_path / "ck")
    products, customers = tasks.dim_products(spark, sf001), tasks.dim_customers(spark, sf001)
    lines = tasks.source(spark, sf001, "feed_lines").where("feed = 'crm_sales_details'")
    name = "fact_sales" if layer == "gold" else "crm_sales_details"
    table = wh.path(layer, name)
    arriving, batch, start = {
        "bronze": (lines, parse_lines(lines, BRONZE[name]) if layer == "bronze" else None,
                   lambda: streaming.stream_bronze_feed(spark, landing, name, table, ck)),
        "silver": (raw, silver.clean_sales(raw), lambda: streaming.stream_silver_sales(spark, landing, table, ck)),
        "gold": (raw, gold.fact_sales(silver.clean_sales(raw), products, customers),
                 lambda: streaming.stream_fact_sales(spark, landing, products, customers, table, ck)),
    }[layer]
    wh.replace(batch, layer, name)
    _arrive(arriving, landing, 2, start)
    twice = bag(batch.collect())
    assert bag(wh.read(spark, layer, name).collect()) == twice + twice
    wh.replace(batch, layer, name)
    assert bag(wh.read(spark, layer, name).collect()) == twice


def test_dimensions_are_not_broadcast_with_every_batch(spark, tmp_path, capsys):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([("SO1", "P1", 7, 20240105, 20240106, 20240107, None, 1, None)], BRONZE["crm_sales_details"]).write.parquet(landing)
    products = spark.createDataFrame([(1, "p1")], "product_key bigint, product_number string")
    customers = spark.createDataFrame([(2, 7)], "customer_key bigint, customer_id bigint")
    query = streaming.stream_fact_sales(spark, landing, products, customers, str(tmp_path / "fact"), str(tmp_path / "ck"))
    query.awaitTermination()
    assert [r[:3] for r in read_rows(spark, str(tmp_path / "fact")).collect()] == [("SO1", 1, 2)]
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_customer_merge_equals_batch(spark, sf001, tmp_path):
    table = str(tmp_path / "silver")

    def start():
        return streaming.upsert_silver_customers(
            spark, str(tmp_path / "landing"), str(tmp_path / "log"), table, str(tmp_path / "ck"), AS_OF,
            buckets=8, max_files_per_trigger=1,
        )

    raw = tasks.source(spark, sf001, "crm_cust_info")
    _arrive(raw, str(tmp_path / "landing"), 4, start)
    assert bag(streaming.read_merged(spark, table).collect()) == bag(silver.clean_customers(raw, AS_OF).collect())


def test_product_history_equals_batch(spark, sf001, tmp_path):
    table = str(tmp_path / "silver")

    def start():
        return streaming.upsert_product_history(
            spark, str(tmp_path / "landing"), str(tmp_path / "log"), table, str(tmp_path / "ck"),
            buckets=8, max_files_per_trigger=1,
        )

    raw = tasks.source(spark, sf001, "crm_prd_info")
    _arrive(raw, str(tmp_path / "landing"), 3, start)
    assert bag(streaming.read_merged(spark, table).collect()) == bag(silver.clean_products(raw).collect())


def test_daily_totals_count_late_lines(spark, sf001, tmp_path):
    table = str(tmp_path / "daily")

    def start():
        return streaming.daily_sales_stream(spark, str(tmp_path / "landing"), table, str(tmp_path / "ck"), max_files_per_trigger=1)

    raw = tasks.source(spark, sf001, "crm_sales_details")
    _arrive(raw, str(tmp_path / "landing"), 3, start)
    from strata.plans import reports

    assert bag(spark.read.parquet(table).collect()) == bag(reports.daily_sales(silver.clean_sales(raw)).collect())


def test_late_orders_withdraw_alerts(spark, tmp_path):
    landing, log, table, ck = (str(tmp_path / n) for n in ("landing", "log", "table", "ck"))
    schema = BRONZE["crm_sales_details"]

    def arrives(*orders):
        rows = [{"sls_ord_num": "SO1", "sls_prd_key": "P", "sls_cust_id": customer, "sls_order_dt": day} for customer, day in orders]
        spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema).write.mode("append").parquet(landing)
        streaming.dormant_customer_alerts(spark, landing, log, table, ck).awaitTermination()
        return {(r.customer_id, str(r.last_order_date), str(r.alert_date), str(r.returned_date)) for r in streaming.due_alerts(spark, table, AS_OF).collect()}

    # 2024-03-31 lies 90 days after 2024-01-01.
    assert arrives((1, 20240101), (1, 20240401), (2, 20241201), (None, 20240101), (3, 0)) == {
        (1, "2024-01-01", "2024-03-31", "2024-04-01"), (1, "2024-04-01", "2024-06-30", "None")
    }
    assert arrives((1, 20240331), (1, 20240331)) == {(1, "2024-04-01", "2024-06-30", "None")}
    assert arrives((1, 20241231), (2, 20200101)) == {
        (1, "2024-04-01", "2024-06-30", "2024-12-31"), (2, "2020-01-01", "2020-03-31", "2024-12-01")
    }


def test_resent_lines_are_dropped(spark, tmp_path):
    landing, table, ck = (str(tmp_path / n) for n in ("landing", "table", "ck"))
    schema = BRONZE["crm_sales_details"]
    line = ("SO1", "P", None, 20240101, None, None, None, 1, None)
    others = [("so1", *line[1:]), ("SO1 ", *line[1:]), (*line[:7], 2, None), (*line[:2], 0, *line[3:])]
    for rows in ([line, line], [*others, line], [line], others):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        streaming.stream_unique_sales(spark, landing, table, ck).awaitTermination()
    assert bag(read_rows(spark, table).collect()) == bag([line, *others])


def test_unique_lines_need_no_state_and_a_repeated_batch_loses_none(spark, tmp_path):
    landing, table, ck = (str(tmp_path / n) for n in ("landing", "table", "ck"))
    lines = [(f"SO{n}", "P", None, day, None, None, None, 1, None) for n, day in enumerate([20240101, None, 20240301, 0])]
    for rows in (lines[:2], lines[1:], lines[::-1]):
        spark.createDataFrame(rows, BRONZE["crm_sales_details"]).write.mode("append").parquet(landing)
        query = streaming.stream_unique_sales(spark, landing, table, ck)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    # As if the job had stopped after it wrote the second batch and before it noted that.
    for n in (1, 2):
        for name in (f"{n}", f".{n}.crc"):
            (tmp_path / "ck" / "commits" / name).unlink(missing_ok=True)
    streaming.stream_unique_sales(spark, landing, table, ck).awaitTermination()
    assert bag(read_rows(spark, table).collect()) == bag(lines)
