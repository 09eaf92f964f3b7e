"""Taking persons and wrongly sent extracts back out.  All persons, sales and files here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import tasks
from strata.plans import erasure, extracts, jobs
from strata.schemas import BRONZE, GOLD, SILVER
from strata.sources import warehouse
from strata.sources.feeds import read_extract_folder
from strata.sources.warehouse import Warehouse
from tests.helpers import bag

JULY, AUGUST, SEPTEMBER = dt.date(2024, 7, 31), dt.date(2024, 8, 31), dt.date(2024, 9, 30)


def _rows(spark, feed, *rows):
    names = BRONZE[feed].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], BRONZE[feed])


@pytest.fixture
def shop(spark, tmp_path):
    """Customer 1 is to be erased; 2 and 3 stay."""
    wh = Warehouse(str(tmp_path / "shop"))
    tables = {
        "crm_cust_info": [
            {"cst_id": 1, "cst_key": "ck1", "cst_firstname": "Ann"}, {"cst_id": 1, "cst_key": "CK9"}, {"cst_id": 1},
            {"cst_key": "Ck9", "cst_firstname": "Ann"}, {"cst_key": "CK2"}, {},
            {"cst_id": 2, "cst_key": "CK2"}, {"cst_id": 3, "cst_key": "CK9"},
        ],
        "erp_cust_az12": [{"cid": "nasNASck9"}, {"cid": "C-K9"}, {"cid": "CK-1"}, {"cid": "NASCK2"}, {"cid": "CKNAS9"}, {}],
        "erp_loc_a101": [{"cid": "C-K-9"}, {"cid": "CK-2"}],
        "crm_sales_details": [{"sls_ord_num": f"SO{n}", "sls_cust_id": c, "sls_quantity": 1} for n, c in enumerate([1, 1, 2, None])],
        "crm_prd_info": [],
        "erp_px_cat_g1v2": [],
    }
    for feed, rows in tables.items():
        wh.replace(_rows(spark, feed, *rows), "bronze", feed)
    jobs.refresh_silver(spark, wh)
    jobs.refresh_gold(spark, wh, materialize=True)
    return wh


def _check_erased(spark, wh):
    customers = wh.read(spark, "bronze", "crm_cust_info").select("cst_id", "cst_key")
    assert bag(customers.collect()) == bag([(None, "CK2"), (None, None), (2, "CK2"), (3, "CK9")])
    assert bag(wh.read(spark, "bronze", "erp_cust_az12").select("cid").collect()) == bag([("NASCK2",), ("CKNAS9",), (None,)])
    assert bag(wh.read(spark, "bronze", "erp_loc_a101").select("cid").collect()) == bag([("CK-2",)])
    assert sorted(r.customer_id for r in wh.read(spark, "gold", "dim_customers").collect()) == [2, 3]
    fact = wh.read(spark, "gold", "fact_sales").orderBy("order_number").collect()
    assert [r.customer_key for r in fact] == [None, None, 1, None]


def test_customers_are_erased_from_every_layer(spark, shop):
    before = erasure.held_rows(spark, shop)
    assert before["gold", "fact_sales"] == (4, 3) and before["bronze", "crm_cust_info"] == (8, 0)
    erasure.erase_customers(spark, shop, [1])
    _check_erased(spark, shop)


def test_an_erasure_that_breaks_off_can_be_repeated(spark, shop, monkeypatch):
    replace = Warehouse.replace

    def breaks(self, df, layer, name):
        if name == "crm_cust_info":
            # The old rows are gone and the new ones not there yet.
            unfinished = df.limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            unfinished.mode("overwrite").parquet(self.path(layer, name))
            raise OSError("disk full")
        return replace(self, df, layer, name)

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "replace", breaks)
        with pytest.raises(OSError):
            erasure.erase_customers(spark, shop, [1])
    erasure.erase_customers(spark, shop, [1])
    _check_erased(spark, shop)


def test_a_rewrite_moves_its_rows_in_instead_of_writing_them_twice(spark, tmp_path, monkeypatch):
    wh, replace, written = Warehouse(str(tmp_path)), Warehouse.replace, []
    wh.replace(spark.range(5), "bronze", "numbers")
    monkeypatch.setattr(Warehouse, "replace", lambda *args: written.append(replace(*args)))
    for least in (1, 2):
        assert wh.rewrite(spark, "bronze", "numbers", lambda rows: rows.where(F.col("id") >= least)) == 5 - least
        assert sorted(r.id for r in wh.read(spark, "bronze", "numbers").collect()) == list(range(least, 5))
    assert sum(written) == 0
    assert not warehouse.table_exists(spark, f"{tmp_path}/rewrites/bronze/numbers")


def test_a_rewrite_that_breaks_off_before_its_rows_are_moved_in_loses_none(spark, tmp_path, monkeypatch):
    wh = Warehouse(str(tmp_path))
    wh.replace(spark.range(5), "bronze", "numbers")

    def breaks(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "move_folder", breaks)
        with pytest.raises(OSError):
            wh.rewrite(spark, "bronze", "numbers", lambda rows: rows.where("id > 0"))
    assert wh.rewrite(spark, "bronze", "numbers", lambda rows: rows.where("id < 4")) == 3
    assert sorted(r.id for r in wh.read(spark, "bronze", "numbers").collect()) == [1, 2, 3]


def test_withdrawn_files_leave_no_trace(spark, sf001, tmp_path):
    lines, files = tasks.source(spark, sf001, "extract_lines"), tasks.source(spark, sf001, "extract_files")
    date = F.when(F.col("extract_date") > "2024-10-31", F.lit(SEPTEMBER)).when(F.col("extract_date") > "2024-08-31", F.lit(AUGUST))
    files = files.withColumn("extract_date", F.coalesce(date, F.lit(JULY)))
    wh, never = Warehouse(str(tmp_path / "all")), Warehouse(str(tmp_path / "never"))
    extracts.load_extracts(spark, lines, files, [JULY, AUGUST, SEPTEMBER], wh)
    tables = [(layer, name) for layer, names in (("bronze", BRONZE), ("silver", SILVER), ("gold", GOLD)) for name in names]
    before = {table: bag(wh.read(spark, *table).collect()) for table in tables}
    found = {(r.layer, r.table_name): tuple(r)[2:] for r in extracts.withdraw_extract(spark, files, AUGUST, wh).collect()}
    extracts.load_extracts(spark, lines, files, [JULY, SEPTEMBER], never)
    assert len(found) == 15
    for table, old in before.items():
        new = bag(wh.read(spark, *table).collect())
        assert new == bag(never.read(spark, *table).collect()), table
        assert found[table] == (old.total(), new.total(), (old - new).total(), (new - old).total()), table
    # No later run takes the files in, and a second withdrawal changes nothing.
    assert extracts.pending_dates(spark, files, wh) == []
    extracts.load_extracts(spark, lines, files, AUGUST, wh)
    assert all(r.rows_removed == r.rows_added == 0 for r in extracts.withdraw_extract(spark, files, AUGUST, wh).collect())


def test_folder_lines_keep_their_place(spark, tmp_path):
    (tmp_path / "crm 1+é%20").mkdir()
    (tmp_path / "crm 1+é%20" / "a.csv").write_bytes(b'id,name\r\n1,"x,y"\r\n\n\\N, z ,\r\r\nlast')
    (tmp_path / "only_header.csv").write_bytes(b"id,name\n")
    long = [f"{n},{'v' * (n % 97)}" for n in range(2, 20_001)]
    (tmp_path / "long.csv").write_text("\n".join(["id,v", *long]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")  # the long file is read in several blocks
    try:
        rows = read_extract_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.file_name, r.line_no): r.fields for r in rows}
    assert len(got) == len(rows) == 4 + len(long)
    assert [got["crm 1+é%20/a.csv", n] for n in (2, 3, 4, 5)] == [["1", '"x', 'y"'], [""], ["\\N", " z ", "\r"], ["last"]]
    assert all(got["long.csv", n] == line.split(",") for n, line in enumerate(long, 2))
