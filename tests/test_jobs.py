"""Layer jobs: reruns replace, a failing load stops the run, the audit records it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import tasks
from strata.plans import jobs, silver
from strata.schemas import GOLD, SILVER
from strata.sources.warehouse import Warehouse, full_refresh

AS_OF = dt.datetime(2025, 1, 1)


def test_full_refresh_never_accumulates(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id int, v string")
    spark.createDataFrame([("old", 9)], "v string, id int").write.parquet(path)
    assert full_refresh(df, path) == 3
    assert full_refresh(df, path) == 3
    back = spark.read.parquet(path)
    assert back.columns == ["v", "id"]
    assert sorted(back.collect()) == sorted(df.select("v", "id").collect())


def test_warehouse_rerun_gives_same_tables(spark, sf001, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    lines = tasks.source(spark, sf001, "feed_lines")
    first = jobs.refresh_warehouse(spark, lines, wh, AS_OF)
    fact_1 = sorted(wh.read(spark, "gold", "fact_sales").collect(), key=str)
    second = jobs.refresh_warehouse(spark, lines, wh, AS_OF)
    assert sorted(first.counts().collect()) == sorted(second.counts().collect())
    assert sorted(wh.read(spark, "gold", "fact_sales").collect(), key=str) == fact_1
    audit = spark.read.parquet(wh.audit_path)
    assert audit.count() == 30 and audit.where(F.col("status") != "success").count() == 0
    assert set(first.audit.layer_seconds) == {"bronze", "silver", "gold"}
    audit_rows = first.audit.rows().collect()
    assert len(audit_rows) == 15
    assert {(r.layer, r.table_name, r.row_count) for r in audit_rows} == set(map(tuple, first.counts().collect()))
    assert all(r.seconds >= 0 and r.error_message is None and r.sql_state is None for r in audit_rows)


def test_third_silver_load_failing_stops_the_run(spark, sf001, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), sources={"bronze": sf001})
    older = dt.datetime(2000, 1, 1)
    jobs.refresh_silver(spark, wh, older)
    before = {n: sorted(wh.read(spark, "silver", n).collect(), key=str) for n in ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")}

    def broken(df, as_of):
        return df.select(F.col("no_such_column"))

    audit = jobs.LoadAudit(spark, wh)
    with pytest.raises(Exception):
        jobs.refresh_silver(spark, wh, AS_OF, audit=audit, builds={"crm_sales_details": broken})
    rows = {r.table_name: r for r in audit.rows().collect()}
    assert [rows[n].status for n in ("crm_cust_info", "crm_prd_info")] == ["success", "success"]
    failed = rows["crm_sales_details"]
    assert failed.status == "failed" and failed.row_count is None and failed.error_code.startswith("UNRESOLVED_COLUMN")
    assert failed.sql_state == "42703" and "no_such_column" in failed.error_message
    assert set(rows) == {"crm_cust_info", "crm_prd_info", "crm_sales_details"}
    stamp = wh.read(spark, "silver", "crm_cust_info").select(F.max("dwh_create_date")).first()[0]
    assert stamp == AS_OF
    for name, rows_before in before.items():
        assert sorted(wh.read(spark, "silver", name).collect(), key=str) == rows_before


def test_live_views_follow_silver(spark, sf001, tmp_path):
    from tests.helpers import bag

    wh = Warehouse(str(tmp_path / "wh"), sources={"bronze": sf001})
    assert jobs.refresh_gold(spark, wh, materialize=False) == dict.fromkeys(GOLD, 0)
    views = {name: spark.table(name) for name in GOLD}
    jobs.refresh_silver(spark, wh, AS_OF)
    # Read as views, without publishing them again.
    live = {name: bag(spark.table(name).collect()) for name in GOLD}
    assert {name: df.schema.names for name, df in views.items()} == {name: GOLD[name].names for name in GOLD}
    jobs.refresh_gold(spark, wh, materialize=True)
    for name, rows in live.items():
        assert rows == bag(wh.read(spark, "gold", name).collect()), name
    # A table that shrinks shows at once.
    jobs.refresh_gold(spark, wh, materialize=False)
    few = wh.read(spark, "silver", "crm_cust_info").limit(5).collect()
    wh.replace(spark.createDataFrame(few, SILVER["crm_cust_info"]), "silver", "crm_cust_info")
    assert spark.table("dim_customers").count() == 5
    assert spark.table("fact_sales").where("customer_key > 5").count() == 0


def test_bronze_layer_equals_per_feed_parsing(spark, sf001, tmp_path):
    from strata.schemas import BRONZE
    from strata.sources.feeds import parse_lines
    from tests.helpers import bag

    wh = Warehouse(str(tmp_path / "wh"))
    lines = tasks.source(spark, sf001, "feed_lines")
    counts = jobs.refresh_bronze(spark, lines, wh)
    for feed, schema in BRONZE.items():
        expected = parse_lines(lines, schema, feed=feed)
        assert bag(wh.read(spark, "bronze", feed).collect()) == bag(expected.collect()), feed
        assert counts[feed] == expected.count()


def test_bronze_from_a_landing_folder_equals_the_lines_table(spark, sf001, tmp_path):
    from strata.schemas import BRONZE, FEED_PATHS
    from tests.helpers import bag

    lines = tasks.source(spark, sf001, "feed_lines")
    landing = tmp_path / "landing"
    by_file: dict = {}
    for r in lines.select("file_name", "feed", "line_no", "line").collect():
        by_file.setdefault((r.feed, r.file_name), []).append((r.line_no, r.line))
    for (feed, file_name), rows in by_file.items():
        target = landing / FEED_PATHS[feed] / file_name.rsplit("/", 1)[-1]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(("\n".join(line for _, line in sorted(rows)) + "\n").encode("utf-8"))
    from_files = Warehouse(str(tmp_path / "a"))
    from_lines = Warehouse(str(tmp_path / "b"))
    counts_files = jobs.refresh_bronze(spark, str(landing), from_files)
    counts_lines = jobs.refresh_bronze(spark, lines, from_lines)
    assert counts_files == counts_lines
    for feed in BRONZE:
        assert bag(from_files.read(spark, "bronze", feed).collect()) == bag(from_lines.read(spark, "bronze", feed).collect()), feed


def test_load_that_fails_while_writing_can_be_rerun(spark, sf001, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), sources={"bronze": sf001})
    jobs.refresh_silver(spark, wh, AS_OF)
    clean = sorted(wh.read(spark, "silver", "erp_loc_a101").collect(), key=str)

    def breaks_off(df, as_of):
        rows = wh.read(spark, "bronze", "erp_loc_a101").select("cid", "cntry")
        broken = F.when(F.col("cid").isNotNull(), F.raise_error(F.lit("disk lost")).cast("string"))
        return rows.select("cid", broken.alias("cntry"))

    with pytest.raises(Exception, match="disk lost"):
        jobs.refresh_silver(spark, wh, AS_OF, builds={"erp_loc_a101": breaks_off})
    assert wh.read(spark, "silver", "erp_loc_a101").count() == 0
    jobs.refresh_silver(spark, wh, AS_OF)
    assert sorted(wh.read(spark, "silver", "erp_loc_a101").collect(), key=str) == clean


def test_other_columns_are_refused(spark, tmp_path):
    path = str(tmp_path / "table")
    full_refresh(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    with pytest.raises(ValueError, match="missing .'b'., unknown .'c'."):
        full_refresh(spark.createDataFrame([(1, "x")], "a int, c string"), path)
    full_refresh(spark.createDataFrame([("y", 2)], "b string, a int"), path)
    assert spark.read.parquet(path).collect() == [(2, "y")]


def test_loads_are_on_record_as_soon_as_they_end(spark, sf001, tmp_path):
    wh, seen = Warehouse(str(tmp_path / "wh"), sources={"bronze": sf001}), []

    def looks_at_the_audit(df, as_of):
        seen.extend(r.table_name for r in spark.read.parquet(wh.audit_path).collect())
        return silver.clean_sales(df)

    jobs.refresh_silver(spark, wh, AS_OF, builds={"crm_sales_details": looks_at_the_audit})
    assert sorted(seen) == ["crm_cust_info", "crm_prd_info"]


def test_each_feed_reads_only_its_part_of_the_lines(spark, sf001, tmp_path, monkeypatch):
    plans, load_feed = {}, jobs.load_feed

    def noted(spark, source, feed):
        rows = load_feed(spark, source, feed)
        plans[feed] = rows._jdf.queryExecution().executedPlan().toString()
        return rows

    monkeypatch.setattr(jobs, "load_feed", noted)
    jobs.refresh_bronze(spark, tasks.source(spark, sf001, "feed_lines"), Warehouse(str(tmp_path / "wh")))
    assert len(plans) == 6
    for feed, plan in plans.items():
        assert "PartitionFilters: [isnotnull(feed" in plan and "feed_lines.parquet" not in plan, feed
