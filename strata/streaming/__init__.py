"""Structured Streaming jobs: continuous bronze, silver and fact loads, running
daily totals, and merges of arriving rows into keyed silver tables."""

from strata.streaming.sales import (
    daily_sales_stream,
    feed_file_stream,
    feed_line_stream,
    stream_bronze_feed,
    stream_fact_sales,
    stream_silver_sales,
    stream_unique_sales,
    table_stream,
)
from strata.streaming.upserts import (
    dormant_customer_alerts,
    due_alerts,
    read_merged,
    upsert_product_history,
    upsert_silver_customers,
)

__all__ = [
    "daily_sales_stream",
    "dormant_customer_alerts",
    "due_alerts",
    "feed_file_stream",
    "feed_line_stream",
    "read_merged",
    "stream_bronze_feed",
    "stream_fact_sales",
    "stream_silver_sales",
    "stream_unique_sales",
    "table_stream",
    "upsert_product_history",
    "upsert_silver_customers",
]
