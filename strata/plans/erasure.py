"""Erasing the personal data of customers who ask for it."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import fold, remove_chars
from strata.plans.jobs import LoadAudit, refresh_gold, refresh_silver
from strata.schemas import BRONZE, DEFAULT_AS_OF, GOLD, SILVER
from strata.session import materialize, run_together, temporary_scratch
from strata.sources.warehouse import Warehouse

# The column that links a table's rows to a customer, in tables that keep their rows.
LINKS = {("bronze", "crm_sales_details"): "sls_cust_id", ("silver", "crm_sales_details"): "sls_cust_id", ("gold", "fact_sales"): "customer_key"}


def _without(rows: DataFrame, number: Column, numbers: DataFrame) -> DataFrame:
    return rows.withColumn("_strata_number", number).join(numbers, "_strata_number", "left_anti").drop("_strata_number")


def erase_customers(
    spark: SparkSession, warehouse: Warehouse, customer_ids: Sequence[int],
    as_of: _dt.datetime = DEFAULT_AS_OF, audit: LoadAudit | None = None,
) -> None:
    """Erase customers from every layer of a warehouse; their sales stay, linked to nobody.

    A customer's rows in the ERP tables are found by the customer numbers that the CRM holds for the id, whatever the
    case, dashes and ``NAS`` prefixes.  CRM rows without an id go by their number too.  Silver and gold are then rebuilt.

    The CRM customers are erased last, as they hold the numbers: an interrupted run can be repeated.  Only the
    warehouse is cleaned.  Extract files still hold the customers, so loading them again brings the customers back.
    """
    audit = audit or LoadAudit(spark, warehouse)
    asked = F.array(*[F.lit(i).cast("bigint") for i in customer_ids])

    def is_asked(column: str) -> Column:
        return F.coalesce(F.array_contains(asked, F.col(column)), F.lit(False))

    with temporary_scratch(spark):
        found = warehouse.read(spark, "bronze", "crm_cust_info").where(is_asked("cst_id") & F.col("cst_key").isNotNull())
        numbers = materialize(found.select(fold("cst_key").alias("_strata_number")).distinct(), "numbers")
        erp_number = F.regexp_replace(fold(remove_chars("cid", "-")), "^(NAS)+", "")
        unlinked = F.when(~is_asked("sls_cust_id"), F.col("sls_cust_id"))
        changes = {
            "erp_cust_az12": lambda rows: _without(rows, erp_number, numbers),
            "erp_loc_a101": lambda rows: _without(rows, erp_number, numbers),
            "crm_sales_details": lambda rows: rows.withColumn("sls_cust_id", unlinked),
            "crm_cust_info": lambda rows: _without(
                rows.where(~is_asked("cst_id")), F.when(F.col("cst_id").isNull(), fold("cst_key")), numbers
            ),
        }

        def erase(name: str) -> int:
            return audit.load("bronze", name, lambda: warehouse.rewrite(spark, "bronze", name, changes[name]))

        run_together(spark, [partial(erase, name) for name in changes if name != "crm_cust_info"])
        erase("crm_cust_info")
    refresh_silver(spark, warehouse, as_of, audit)
    refresh_gold(spark, warehouse, materialize=True, audit=audit)


def held_rows(spark: SparkSession, warehouse: Warehouse) -> dict[tuple[str, str], tuple[int, int]]:
    """Per (layer, table) its rows and how many of them are linked to a customer (see ``LINKS``; 0 for other tables)."""
    def held(layer: str, name: str) -> tuple[int, int]:
        link = LINKS.get((layer, name))
        linked = F.count(link) if link else F.lit(0).cast("bigint")
        return tuple(warehouse.read(spark, layer, name).agg(F.count(F.lit(1)), linked).first())

    tables = [(layer, name) for layer, names in (("bronze", BRONZE), ("silver", SILVER), ("gold", GOLD)) for name in names]
    return dict(zip(tables, run_together(spark, [partial(held, *table) for table in tables])))
