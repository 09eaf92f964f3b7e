"""Distinct customers of any period, from a stored summary by day.

The summary holds a mergeable distinct-count sketch of each day's customers.  A period's sketches are merged, so a
customer who orders on several days counts once, and the sales lines are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.warehouse import put_load, read_rows

# Sketches of 2^12 cells: a standard error of 1.6%.
SKETCH_SIZE = 12


def add_to_summary(sales: DataFrame, path: str, load: str) -> None:
    """Add silver sales lines to the summary at ``path`` as the load named ``load``; earlier loads stay as they are.

    A load may hold new days, and late lines of days that the summary has already.  One that is run again replaces its own rows.
    """
    known = sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    days = known.groupBy(F.col("sls_order_dt").alias("day")).agg(F.hll_sketch_agg("sls_cust_id", SKETCH_SIZE).alias("customers"))
    put_load(days, path, load)


def active_customers(spark: SparkSession, path: str, periods: DataFrame) -> DataFrame:
    """``periods`` (``from_date``, ``to_date``, both included) with the estimated number of distinct customers who ordered in them.

    Months that lie in a period as a whole are merged once for all periods, so a long one needs a sketch per month and single days
    at its ends only.
    """
    days = read_rows(spark, path).withColumn("month", F.trunc("day", "month"))
    months = days.groupBy("month").agg(F.hll_union_agg("customers").alias("customers"))
    touched = periods.select("from_date", "to_date", F.explode(F.expr(
        "sequence(trunc(from_date, 'month'), trunc(to_date, 'month'), interval 1 month)"
    )).alias("month"))
    whole = (F.col("month") >= F.col("from_date")) & (F.last_day("month") <= F.col("to_date"))
    by_month = touched.where(whole).join(months, "month")
    by_day = touched.where(~whole).join(days, "month").where("day BETWEEN from_date AND to_date")
    columns = ["from_date", "to_date", "customers"]
    merged = by_month.select(columns).unionByName(by_day.select(columns)).groupBy("from_date", "to_date").agg(F.hll_union_agg("customers").alias("customers"))
    found = merged.select("from_date", "to_date", F.hll_sketch_estimate("customers").cast("double").alias("active_customers"))
    return periods.join(found, ["from_date", "to_date"], "left").na.fill(0.0, ["active_customers"])


def month_periods(spark: SparkSession, path: str) -> DataFrame:
    """All periods from the first day of a month to the last day of the same or a later one, both months with orders."""
    months = read_rows(spark, path).select(F.trunc("day", "month").alias("from_date")).distinct()
    last = F.lit(months.agg(F.max("from_date")).first()[0]).cast("date")
    later = F.explode(F.sequence("from_date", last, F.expr("interval 1 month"))).alias("month")
    pairs = months.select("from_date", later).join(months.withColumnRenamed("from_date", "month"), "month", "left_semi")
    return pairs.select("from_date", F.last_day("month").alias("to_date"))
