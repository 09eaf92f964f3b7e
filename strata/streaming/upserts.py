"""Merging arriving rows into keyed silver tables.

Each table is a pure function of all rows received so far.  A micro-batch
first lands in a row log partitioned by (key bucket, batch id); writing a
batch overwrites only its own log partitions, so a re-run batch never
duplicates rows.  Then only the buckets the batch touched are rebuilt from
the log and replaced in the table with dynamic partition overwrite.  The log
and the table are different paths, so a rebuild never reads what it
overwrites, and the result is independent of batch sizes and order.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.text import fold
from strata.plans import silver
from strata.schemas import DEFAULT_AS_OF
from strata.streaming.sales import table_stream

BUCKET = "bucket"
BATCH = "batch_id"
DEFAULT_BUCKETS = 64


def key_bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _dynamic_overwrite(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def bucketed_merge(
    log_path: str,
    table_path: str,
    key: Column,
    rebuild: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that logs the batch and rebuilds touched buckets.

    ``rebuild`` maps all logged rows of some buckets (with the ``bucket``
    column) to their table rows, keeping ``bucket``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logged = batch.withColumn(BUCKET, key_bucket(key, buckets)).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        _dynamic_overwrite(logged, log_path, BUCKET, BATCH)
        log = spark.read.parquet(log_path)
        # At most `buckets` values: a bounded list.
        touched = [r[0] for r in log.where(F.col(BATCH) == batch_id).select(BUCKET).distinct().collect()]
        if not touched:
            return
        rows = log.where(F.col(BUCKET).isin(touched)).drop(BATCH)
        _dynamic_overwrite(rebuild(rows), table_path, BUCKET)

    return handle


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table without its bucket column."""
    return spark.read.parquet(table_path).drop(BUCKET)


def _start(rows: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def upsert_silver_customers(
    spark: SparkSession, landing: str, log_path: str, table_path: str, checkpoint: str,
    as_of: _dt.datetime = DEFAULT_AS_OF, buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge arriving CRM customer rows into silver customers by ``cst_id``: the
    table keeps, per id, the newest version under the silver customer rule."""

    def rebuild(rows: DataFrame) -> DataFrame:
        return silver.clean_customers(rows, as_of, keep=(BUCKET,))

    handler = bucketed_merge(log_path, table_path, F.col("cst_id"), rebuild, buckets)
    rows = table_stream(spark, landing, "crm_cust_info", max_files_per_trigger)
    return _start(rows, handler, checkpoint, available_now)


def upsert_product_history(
    spark: SparkSession, landing: str, log_path: str, table_path: str, checkpoint: str,
    buckets: int = DEFAULT_BUCKETS, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the product version history as version rows arrive: the end dates
    of every raw key the batch touched are recomputed from all its versions."""

    def rebuild(rows: DataFrame) -> DataFrame:
        return silver.clean_products(rows, keep=(BUCKET,))

    handler = bucketed_merge(log_path, table_path, fold("prd_key"), rebuild, buckets)
    rows = table_stream(spark, landing, "crm_prd_info", max_files_per_trigger)
    return _start(rows, handler, checkpoint, available_now)


def dormant_customer_alerts(
    spark: SparkSession, landing: str, log_path: str, table_path: str, checkpoint: str,
    dormant_days: int = 90, buckets: int = DEFAULT_BUCKETS, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the customers' order dates that no other order follows within ``dormant_days`` days.

    Lines may arrive in any order: the alerts of every customer in a touched bucket are found anew from all order
    dates, so a late line withdraws, changes or adds alerts.  Read them with ``due_alerts``.
    """

    def rebuild(rows: DataFrame) -> DataFrame:
        dates = rows.distinct()
        following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
        alert = F.date_add("order_date", dormant_days)
        found = dates.select("customer_id", F.col("order_date").alias("last_order_date"), alert.alias("alert_date"), following.alias("returned_date"), BUCKET)
        # A customer's last order always stays, so no touched bucket is left without rows to replace its old ones.
        return found.where("returned_date IS NULL OR returned_date > alert_date")

    handler = bucketed_merge(log_path, table_path, F.col("customer_id"), rebuild, buckets)
    sales = silver.clean_sales(table_stream(spark, landing, "crm_sales_details", max_files_per_trigger))
    orders = sales.select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date")).dropna()
    return _start(orders, lambda batch, batch_id: handler(batch.distinct(), batch_id), checkpoint, available_now)


def due_alerts(spark: SparkSession, table_path: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The alerts raised up to ``as_of``."""
    return read_merged(spark, table_path).where(F.col("alert_date") <= F.lit(as_of.date()))
