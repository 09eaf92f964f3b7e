"""Jobs over dated extract files, which arrive file by file and day by day.

``lines`` is a lines table (``file_name``, ``feed``, ``line_no``, ``line``) and ``files`` dates
each valid file (``file_name``, ``extract_date``).  Files that ``files`` does not list are not loaded.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.changes import count_changed_rows
from strata.operators.keys import dense_key
from strata.plans import gold, silver
from strata.plans.jobs import LoadAudit, refresh_gold
from strata.schemas import BRONZE, BRONZE_ORDER, DEFAULT_AS_OF, GOLD_ORDER, SILVER, SILVER_ORDER
from strata.session import materialize, temporary_scratch
from strata.sources.feeds import parse_fields, parse_lines
from strata.sources.warehouse import Warehouse, has_rows_written, put_load, put_loads, read_rows

FILES_SCHEMA = "file_name string, extract_date date"
CUSTOMER_KEYS_SCHEMA = "customer_key bigint, customer_id bigint, first_extract_date date"

# Silver tables whose rules read one row at a time: a day's rows are cleaned and added.
# The others compare versions of a key and are rebuilt from bronze.
ROW_BY_ROW = {
    "crm_sales_details": lambda rows, as_of: silver.clean_sales(rows, keep=("load",)),
    "erp_loc_a101": lambda rows, as_of: silver.clean_locations(rows, keep=("load",)),
    "erp_cust_az12": lambda rows, as_of: silver.clean_demographics(rows, as_of, keep=("load",)),
    "erp_px_cat_g1v2": lambda rows, as_of: silver.clean_categories(rows, keep=("load",)),
}


def dated_files(files: DataFrame) -> DataFrame:
    """Each valid file once, with the day it was written."""
    return files.where("extract_date IS NOT NULL").groupBy("file_name").agg(F.min("extract_date").alias("extract_date"))


def _recorded_files(spark: SparkSession, warehouse: Warehouse, record: str) -> DataFrame:
    path = warehouse.path("audit", record)
    if not has_rows_written(spark, path):
        return spark.createDataFrame([], FILES_SCHEMA)
    return read_rows(spark, path, spark.createDataFrame([], FILES_SCHEMA).schema)


def loaded_files(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The lasting record of extract files that a warehouse has taken in."""
    return _recorded_files(spark, warehouse, "loaded_files")


def withdrawn_files(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The lasting record of extract files that a warehouse must not hold."""
    return _recorded_files(spark, warehouse, "withdrawn_files")


def _valid_files(spark: SparkSession, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    return dated_files(files).join(withdrawn_files(spark, warehouse), "file_name", "left_anti")


def pending_dates(spark: SparkSession, files: DataFrame, warehouse: Warehouse) -> list[_dt.date]:
    """Days with files that are neither loaded yet nor withdrawn, oldest first."""
    waiting = _valid_files(spark, files, warehouse).join(loaded_files(spark, warehouse), ["file_name", "extract_date"], "left_anti")
    return [r[0] for r in waiting.select("extract_date").distinct().orderBy("extract_date").collect()]


def _load_name(day: _dt.date) -> str:
    return f"extract-{day}"


def load_extracts(
    spark: SparkSession, lines: DataFrame, files: DataFrame, days: _dt.date | Sequence[_dt.date], warehouse: Warehouse,
    as_of: _dt.datetime = DEFAULT_AS_OF, audit: LoadAudit | None = None,
) -> dict[tuple[str, str], int]:
    """Take in the files of one or more days and bring all layers up to date; rows per (layer, table) afterwards.

    Only those days' lines are parsed.  Each day is one load of each bronze table, and of the
    silver tables cleaned row by row, so running a day again replaces its own rows.  The
    files enter the record last: an interrupted run stays pending.
    """
    audit = audit or LoadAudit(spark, warehouse)
    days = [days] if isinstance(days, _dt.date) else list(days)
    loads = [_load_name(day) for day in days]
    chosen = _valid_files(spark, files, warehouse).where(F.col("extract_date").isin(days))
    chosen = chosen.withColumn("load", F.concat(F.lit("extract-"), F.col("extract_date").cast("string")))
    counts = {}
    with temporary_scratch(spark):
        arrived = materialize(lines.where("line_no > 1").join(chosen.select("file_name", "load"), "file_name"), "extract", partition_by=["feed"])
        for feed in BRONZE_ORDER:
            rows = parse_fields(arrived.where(F.col("feed") == feed), BRONZE[feed], keep=("load",))
            counts["bronze", feed] = audit.load("bronze", feed, lambda: warehouse.add(rows, "bronze", feed, loads))
            if feed in ROW_BY_ROW:
                clean = ROW_BY_ROW[feed](rows, as_of)
                counts["silver", feed] = audit.load("silver", feed, lambda: warehouse.add(clean, "silver", feed, loads))
    counts |= _rebuild(spark, warehouse, as_of, audit)
    put_loads(chosen, warehouse.path("audit", "loaded_files"), loads)
    return counts


def _rebuild(spark: SparkSession, warehouse: Warehouse, as_of: _dt.datetime, audit: LoadAudit) -> dict[tuple[str, str], int]:
    """Build anew the tables that depend on more than one day."""
    counts = {}
    for feed in SILVER_ORDER:
        if feed not in ROW_BY_ROW:
            def build(feed: str = feed) -> int:
                return warehouse.replace(silver.SILVER_BUILDS[feed](warehouse.read(spark, "bronze", feed), as_of), "silver", feed)

            counts["silver", feed] = audit.load("silver", feed, build)
    # Surrogate keys are positions, so the star schema is always rebuilt whole.
    for name, rows in refresh_gold(spark, warehouse, materialize=True, audit=audit).items():
        counts["gold", name] = rows
    return counts


def withdraw_extract(
    spark: SparkSession, files: DataFrame, day: _dt.date, warehouse: Warehouse,
    as_of: _dt.datetime = DEFAULT_AS_OF, audit: LoadAudit | None = None,
) -> DataFrame:
    """Take the files of one day back out of a warehouse filled by ``load_extracts``, as if they had never arrived.

    They enter the record of withdrawn files first, so no later run loads them, even if this one breaks off.  Then
    the day's own loads are emptied, and tables that compare rows of several days are rebuilt.  An interrupted run can
    be repeated; a further one changes nothing.

    One row per table: ``layer``, ``table_name``, ``rows_before``, ``rows_after``, ``rows_removed`` and ``rows_added``
    (rows held before but not after, and the reverse, with repeats).
    """
    audit = audit or LoadAudit(spark, warehouse)
    load, found = _load_name(day), []
    gone = dated_files(files).where(F.col("extract_date") == F.lit(day)).withColumn("load", F.lit(load))
    put_loads(gone, warehouse.path("audit", "withdrawn_files"), [load])
    compared = [("silver", feed) for feed in SILVER_ORDER if feed not in ROW_BY_ROW] + [("gold", name) for name in GOLD_ORDER]
    with temporary_scratch(spark):
        old = {table: materialize(warehouse.read(spark, *table), "before") for table in compared}
        for layer, schemas, feeds in (("bronze", BRONZE, BRONZE_ORDER), ("silver", SILVER, [f for f in SILVER_ORDER if f in ROW_BY_ROW])):
            for feed in feeds:
                before = after = warehouse.read(spark, layer, feed).count()
                if has_rows_written(spark, f"{warehouse.path(layer, feed)}/load={load}"):
                    nothing = spark.createDataFrame([], schemas[feed]).withColumn("load", F.lit(load))
                    after = audit.load(layer, feed, lambda: warehouse.add(nothing, layer, feed, [load]))
                found.append((layer, feed, before, after, before - after, 0))
        counts = _rebuild(spark, warehouse, as_of, audit)
        for table in compared:
            changed = count_changed_rows(old[table], warehouse.read(spark, *table))
            found.append((*table, old[table].count(), counts[table], *changed))
    return spark.createDataFrame(
        found, "layer string, table_name string, rows_before bigint, rows_after bigint, rows_removed bigint, rows_added bigint"
    )


def extend_customer_keys(spark: SparkSession, ids: DataFrame, day: _dt.date, path: str) -> None:
    """Give the customers of ``ids`` (``customer_id``) that have no key yet the next free ones, in id order.

    Keys once given are never changed.  Running a day again finds no new customers.
    """
    known = spark.createDataFrame([], CUSTOMER_KEYS_SCHEMA)
    if has_rows_written(spark, path):
        known = read_rows(spark, path, known.schema)
    last = known.agg(F.max("customer_key")).first()[0] or 0
    new = ids.where("customer_id IS NOT NULL").distinct().join(known, "customer_id", "left_anti")
    keyed = dense_key(new, "position", [F.col("customer_id").asc()])
    rows = keyed.select((F.col("position") + last).alias("customer_key"), "customer_id", F.lit(day).alias("first_extract_date"))
    # The first free key names the load: a run that broke off is replaced, a finished one never.
    put_load(rows, path, f"keys-from-{last + 1}")


def customer_ids(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every ``customer_id`` in dated customer and sales extracts: one row per id, day and whether the CRM sent it."""
    dated = lines.join(dated_files(files), "file_name").where(F.col("line_no") > 1)
    found = [
        parse_fields(dated.where(F.col("feed") == feed), BRONZE[feed], keep=("extract_date",)).select(
            F.col(column).alias("customer_id"), "extract_date", F.lit(feed == "crm_cust_info").alias("in_crm")
        )
        for feed, column in (("crm_cust_info", "cst_id"), ("crm_sales_details", "sls_cust_id"))
    ]
    return found[0].unionByName(found[1]).where("customer_id IS NOT NULL").distinct()


def customers_as_of(lines: DataFrame, files: DataFrame, day: _dt.date, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The customer dimension that the extracts written up to ``day`` give."""
    chosen = lines.join(dated_files(files).where(F.col("extract_date") <= F.lit(day)), "file_name", "left_semi")
    feeds = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")
    return gold.dim_customers(*[silver.SILVER_BUILDS[feed](parse_lines(chosen, BRONZE[feed], feed=feed), as_of) for feed in feeds])


def late_sales_lines(lines: DataFrame, files: DataFrame, max_age_days: int = 90) -> DataFrame:
    """Cleaned sales lines ordered more than ``max_age_days`` days before their extract was written."""
    feed = "crm_sales_details"
    data = lines.where((F.col("feed") == feed) & (F.col("line_no") > 1)).join(dated_files(files), "file_name")
    origin = ("file_name", "line_no", "extract_date")
    sales = silver.clean_sales(parse_fields(data, BRONZE[feed], keep=origin), keep=origin)
    return sales.where(F.datediff("extract_date", "sls_order_dt") > max_age_days)


def late_sales_report(lines: DataFrame, files: DataFrame, late: DataFrame) -> DataFrame:
    """Per sales extract file its lines and, from ``late_sales_lines``, how many were late, their amount and oldest date."""
    sent = lines.where("feed = 'crm_sales_details'").groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("line_count"))
    found = late.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("late_lines"), F.sum("sls_sales").alias("amount"), F.min("sls_order_dt").alias("oldest_order_date")
    )
    return sent.join(dated_files(files), "file_name", "left").join(found, "file_name", "left").select(
        "file_name",
        "extract_date",
        "line_count",
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("late_sales_amount"),
        "oldest_order_date",
    )
