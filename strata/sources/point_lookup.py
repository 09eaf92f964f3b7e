"""A stored sales fact from which the sales of a few customers can be fetched while most files stay unread."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Above this, a list of keys is joined instead of being pushed into the scan.
MOST_PUSHED_KEYS = 1000


def store_by_customer(fact: DataFrame, path: str) -> None:
    """Write the fact in customer order, replacing what ``path`` held.

    Each file covers a narrow range of keys, so the files' statistics rule out most of them; a Bloom filter rules out files
    whose range contains a key that they do not hold.  The order number spreads a customer with very many sales over several files.
    There are as many files as the session has shuffle partitions.
    """
    files = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = fact.repartitionByRange(files, "customer_key", "order_number").sortWithinPartitions("customer_key")
    ordered.write.mode("overwrite").option("parquet.bloom.filter.enabled#customer_key", "true").parquet(path)


def sales_of_customers(spark: SparkSession, path: str, customers: DataFrame, customer_ids: Sequence[int]) -> DataFrame:
    """``customer_id`` and the fact rows of the given customers; ids without sales or unknown to ``customers`` give no rows."""
    keys = customers.where(F.col("customer_id").isin(list(customer_ids))).select("customer_id", "customer_key")
    fact = spark.read.parquet(path)
    if len(customer_ids) <= MOST_PUSHED_KEYS:
        fact = fact.where(F.col("customer_key").isin([r.customer_key for r in keys.collect()]))
    return fact.join(keys, "customer_key").select("customer_id", *fact.columns)
