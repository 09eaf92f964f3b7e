"""Gold star schema: customer and product dimensions and the sales fact.

Text keys are matched ignoring case.  Surrogate keys are dense positions
(1..N) computed in parallel by ``dense_key``; they shift when rows change,
so the fact is always rebuilt together with its dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import first_known, fold
from strata.operators.filters import current_versions
from strata.operators.joins import enrich
from strata.operators.keys import dense_key

_K = "_strata_key"


def _smallest(*cols: str):
    """Aggregate picking the row that is smallest in ``cols``, each ascending with
    NULLs last; returns a struct holding the columns."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.min(F.struct(*parts))


def best_demographics(demo: DataFrame) -> DataFrame:
    """Per customer number (ignoring case), the demographics row with the smallest
    (bdate, gen), NULLs last.  One row per key, pre-aggregated map-side."""
    best = (
        demo.where(F.col("cid").isNotNull())
        .groupBy(fold("cid").alias(_K))
        .agg(_smallest("bdate", "gen").alias("_best"))
    )
    return best.select(_K, F.col("_best.bdate").alias("bdate"), F.col("_best.gen").alias("gen"))


def best_location(loc: DataFrame) -> DataFrame:
    """Per dash-free customer number (ignoring case), the smallest country, NULLs last."""
    best = (
        loc.where(F.col("cid").isNotNull())
        .groupBy(fold("cid").alias(_K))
        .agg(_smallest("cntry").alias("_best"))
    )
    return best.select(_K, F.col("_best.cntry").alias("cntry"))


def customers_with_erp(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Each silver customer once, with the ERP values of its best candidate.

    A customer with k demographics rows and m location rows has k x m
    candidates; the one kept is the smallest in (bdate, gen, cntry), NULLs
    last.  Because that order compares the demographics part first, the best
    candidate is the best demographics row combined with the best location
    row, so both sides are reduced to one row per key before the join and the
    k x m fan-out is never built.  Unmatched customers get NULL ERP values.
    """
    left = cust.withColumn(_K, fold("cst_key"))
    with_demo = left.join(best_demographics(demo), _K, "left")
    return with_demo.join(best_location(loc), _K, "left").drop(_K)


def collapse_fanout(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """One row per customer id after the ERP lookups: cst_id, cst_key, bdate, gen, cntry."""
    return customers_with_erp(cust, demo, loc).select("cst_id", "cst_key", "bdate", "gen", "cntry")


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Gold customer dimension with a dense key in customer id order."""
    joined = customers_with_erp(cust, demo, loc)
    keyed = dense_key(joined, "customer_key", [F.col("cst_id").asc_nulls_first()])
    return keyed.select(
        "customer_key",
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        first_known("cst_gndr", "gen").alias("gender"),
        F.col("dwh_create_date").alias("create_date"),
        F.col("bdate").alias("birth_date"),
        F.col("cntry").alias("country"),
    )


def products_with_category(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Product versions with category, subcategory and maintenance (case-insensitive id)."""
    return enrich(prd, cat, "cat_id", "id", ["cat", "subcat", "maintenance"], ignore_case=True)


def product_key_order() -> list:
    return [
        F.col("prd_start_dt").asc_nulls_first(),
        fold("prd_key").asc_nulls_first(),
        F.col("prd_id").asc_nulls_first(),
        F.col("cat").asc_nulls_first(),
        F.col("subcat").asc_nulls_first(),
        F.col("maintenance").asc_nulls_first(),
    ]


def dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Gold product dimension: current versions with category names and a dense
    key by start date, then product number (ignoring case) and the other columns."""
    current = products_with_category(current_versions(prd, "prd_end_dt"), cat)
    keyed = dense_key(current, "product_key", product_key_order())
    return keyed.select(
        "product_key",
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def lookup_product_key(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows with ``product_key`` of every current product whose number equals
    ``sls_prd_key`` ignoring case; NULL when none."""
    return enrich(
        sales, products, "sls_prd_key", "product_number", ["product_key"],
        ignore_case=True,
    )


def lookup_customer_key(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales rows with the ``customer_key`` of their customer id; NULL when none."""
    return enrich(sales, customers, "sls_cust_id", "customer_id", ["customer_key"])


def fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Gold sales fact: every silver sales line with both surrogate keys.

    The current product version is used whatever the order date.  No line is
    lost; a product number with several current rows multiplies the line.
    Spark broadcasts small dimensions; larger ones are shuffle joins, where adaptive
    execution splits the hot product and customer on the sales side.
    """
    keyed = lookup_customer_key(lookup_product_key(sales, products), customers)
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def fact_sales_as_of_version(sales: DataFrame, prd: DataFrame) -> DataFrame:
    """Sales lines linked to the product version valid on the order date.

    A range join: equal product number (ignoring case) and
    ``prd_start_dt <= order date <= prd_end_dt`` (open end when NULL).  The
    versions side is broadcast when small, otherwise the join is a
    sort-merge on the product number with the range as a join filter.
    """
    versions = prd.select(
        fold("prd_key").alias("_strata_pk"),
        F.col("prd_id"),
        F.col("prd_cost"),
        F.col("prd_start_dt").alias("_strata_from"),
        F.col("prd_end_dt").alias("_strata_to"),
    )
    od = F.col("sls_order_dt")
    cond = (
        (fold("sls_prd_key") == F.col("_strata_pk"))
        & (F.col("_strata_from") <= od)
        & (F.col("_strata_to").isNull() | (od <= F.col("_strata_to")))
    )
    return sales.join(versions, cond, "left").select(
        F.col("sls_ord_num").alias("order_number"),
        "sls_prd_key",
        od.alias("order_date"),
        "prd_id",
        "prd_cost",
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
    )


def dim_customer_versions(history: DataFrame) -> DataFrame:
    """Type-2 customer dimension: every dated customer version with a dense
    ``customer_version_key`` in (customer id, valid from) order."""
    keyed = dense_key(history, "customer_version_key", [F.col("cst_id").asc(), F.col("valid_from").asc()])
    return keyed.select(
        "customer_version_key",
        F.col("cst_id").alias("customer_id"),
        "valid_from",
        "valid_to",
        "is_current",
        "first_name",
        "last_name",
        "marital_status",
        "gender",
    )


def fact_sales_customer_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales lines linked to the customer version valid on the order date.

    A range join: equal customer id and ``valid_from <= order date <= valid_to``
    (open end when NULL).  Versions of one customer do not overlap, so a line
    has at most one match; without one, or with no order date, it stays once
    with a NULL version key.  The versions side is broadcast when small,
    otherwise the join shuffles on the customer id with the range as a join
    filter, and adaptive execution splits a hot customer on the sales side.
    """
    side = versions.select(
        F.col("customer_id").alias("_strata_cid"),
        "customer_version_key",
        F.col("valid_from").alias("_strata_from"),
        F.col("valid_to").alias("_strata_to"),
    )
    od = F.col("sls_order_dt")
    cond = (
        (F.col("sls_cust_id") == F.col("_strata_cid"))
        & (F.col("_strata_from") <= od)
        & (F.col("_strata_to").isNull() | (od <= F.col("_strata_to")))
    )
    return sales.join(side, cond, "left").select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_cust_id").alias("customer_id"),
        od.alias("order_date"),
        "customer_version_key",
        F.col("sls_sales").alias("sales_amount"),
    )
