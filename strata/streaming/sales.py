"""Continuous loads of the sales tables with Structured Streaming.

Every micro-batch is one load of the table, which batch loads may fill as well.  A batch
that is run again after a stop replaces its own rows, so a job restarted on the same
checkpoint resumes where it stopped, without loss or duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans import gold, reports, silver
from strata.schemas import BRONZE
from strata.sources.feeds import lines_without_headers, parse_fields, parse_lines
from strata.sources.warehouse import put_load

LINES_SCHEMA = "file_name string, feed string, line_no bigint, line string"


def _start(
    df: DataFrame, table_path: str, checkpoint: str, available_now: bool,
    choose: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> StreamingQuery:
    """Add each batch to the table, or what ``choose`` makes of it and the paths of the stream's earlier loads."""
    # Batches are numbered per checkpoint, so its path tells the streams of a table apart.
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def add(batch: DataFrame, batch_id: int) -> None:
        if choose:
            # A batch that is run again must not meet its own rows, so only those before it count as earlier.
            batch = choose(batch, [f"{table_path}/stream-{stream}/batch-{n}" for n in range(batch_id)])
        put_load(batch, table_path, f"stream-{stream}/batch-{batch_id}")

    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def feed_line_stream(spark: SparkSession, landing: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of one feed from a landing folder of lines-table Parquet files
    (``file_name``, ``feed``, ``line_no``, ``line``), parsed as the bronze load does."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_lines(reader.parquet(landing), BRONZE[feed], feed=feed)


def feed_file_stream(spark: SparkSession, landing: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of one feed from a landing folder of raw extract files."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(landing).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
    return parse_fields(lines_without_headers(raw), BRONZE[feed])


def table_stream(spark: SparkSession, landing: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A bronze table read as a stream of arriving Parquet files."""
    reader = spark.readStream.schema(BRONZE[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stream_bronze_feed(
    spark: SparkSession, landing: str, feed: str, table_path: str, checkpoint: str,
    files: bool = False, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append a feed's arriving extracts to its bronze table.

    ``files`` reads raw extract files; otherwise the landing folder holds
    lines-table Parquet files.
    """
    source = feed_file_stream if files else feed_line_stream
    rows = source(spark, landing, feed, max_files_per_trigger)
    return _start(rows, table_path, checkpoint, available_now)


def stream_silver_sales(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean arriving bronze sales lines into the silver sales table.  Each rule
    reads one row only, so late lines are cleaned like any other."""
    rows = silver.clean_sales(table_stream(spark, landing, "crm_sales_details", max_files_per_trigger))
    return _start(rows, table_path, checkpoint, available_now)


def stream_fact_sales(
    spark: SparkSession, landing: str, products: DataFrame, customers: DataFrame,
    table_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Extend the sales fact as bronze sales lines arrive, looking up both keys in
    the given dimensions by a stream-static left join.

    The join shuffles: broadcast dimensions would pass through the driver again with every micro-batch.
    """
    sales = silver.clean_sales(table_stream(spark, landing, "crm_sales_details", max_files_per_trigger))
    fact = gold.fact_sales(sales, products.hint("merge"), customers.hint("merge"))
    return _start(fact, table_path, checkpoint, available_now)


def daily_sales_stream(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running daily totals by order date over arriving sales lines.

    The totals are a stateful streaming aggregation without a watermark, so a
    line arriving long after others of its date still updates that date.  The
    state holds one row per order date; after every batch the complete totals
    replace the table, which makes a re-run batch harmless.
    """
    sales = silver.clean_sales(table_stream(spark, landing, "crm_sales_details", max_files_per_trigger))
    totals = reports.daily_sales(sales)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _new_lines(batch: DataFrame, earlier: Sequence[str]) -> DataFrame:
    """The different lines of ``batch`` that are in none of the ``earlier`` loads."""
    if not earlier:
        return batch.distinct()
    date = F.col("sls_order_dt")
    first, last = batch.agg(F.min(date), F.max(date)).first()
    stored = batch.sparkSession.read.schema(batch.schema).parquet(*earlier)
    # Equal lines have equal dates, so files and row groups of other dates are skipped.
    stored = stored.where(date.between(F.lit(first), F.lit(last)) | date.isNull())
    lines = batch.withColumn("_strata_stored", F.lit(False)).unionByName(stored.withColumn("_strata_stored", F.lit(True)))
    # Grouping takes NULL as equal to NULL.
    return lines.groupBy(*batch.columns).agg(F.max("_strata_stored").alias("_strata_stored")).where("not _strata_stored").drop("_strata_stored")


def stream_unique_sales(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append arriving bronze sales lines that have not arrived before, with all columns as sent.

    A copy is dropped however long after the first it arrives.  The table itself is the memory of what has arrived:
    each batch is compared with the stored lines of its span of order dates, so no state grows beside the table.
    """
    rows = table_stream(spark, landing, "crm_sales_details", max_files_per_trigger)
    return _start(rows, table_path, checkpoint, available_now, _new_lines)
