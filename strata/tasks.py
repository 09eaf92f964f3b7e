"""Runnable warehouse tasks.

Each task takes a session and a *source folder* holding the raw tables, one
``<name>.parquet`` per table (the bronze extracts ``crm_cust_info``,
``crm_prd_info``, ``crm_sales_details``, ``erp_cust_az12``, ``erp_loc_a101``,
``erp_px_cat_g1v2``, the raw extract lines ``feed_lines``, and for dated extracts
``extract_lines`` and ``extract_files``), and returns
its result as a DataFrame.  Tasks that write tables write them into a fresh
warehouse folder below the shared ``spark.checkpoint.dir`` and return what
they read back.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import functions as sf
from strata.operators import changes, cleanse, filters, history, joins, keys, sessions
from strata.plans import activity, erasure, extracts, gold, jobs, reports, silver
from strata.plans.live_views import publish_live_views
from strata.schemas import (
    BRONZE,
    COUNTRY,
    DEFAULT_AS_OF,
    GENDER_CODES,
    GENDER_WORDS,
    MARITAL,
    PRODUCT_LINE,
)
from strata.session import materialize, run_together, scratch_dir
from strata.sources import feeds, point_lookup
from strata.sources.feeds import parse_lines
from strata.sources.warehouse import Warehouse, full_refresh, publish_view, read_rows, read_table


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table of the source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A fresh warehouse whose bronze layer is the source folder, read in place."""
    return Warehouse(scratch_dir(spark, "warehouse"), sources={"bronze": source_dir})


def cleaned(spark: SparkSession, source_dir: str, name: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The silver DataFrame of one bronze table of the source folder (not written)."""
    return silver.SILVER_BUILDS[name](source(spark, source_dir, name), as_of)


# ---------------------------------------------------------------- bronze


def _bronze_load(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    wh = Warehouse(scratch_dir(spark, "warehouse"))
    wh.replace(parse_lines(source(spark, source_dir, "feed_lines"), BRONZE[feed], feed=feed), "bronze", feed)
    return wh.read(spark, "bronze", feed)


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CRM customer extract lines into the bronze customer table."""
    return _bronze_load(spark, source_dir, "crm_cust_info")


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CRM product extract lines into the bronze product table."""
    return _bronze_load(spark, source_dir, "crm_prd_info")


def bronze_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CRM sales order line extract lines into the bronze sales table."""
    return _bronze_load(spark, source_dir, "crm_sales_details")


def bronze_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ERP location extract lines into the bronze location table."""
    return _bronze_load(spark, source_dir, "erp_loc_a101")


def bronze_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ERP demographics extract lines into the bronze demographics table."""
    return _bronze_load(spark, source_dir, "erp_cust_az12")


def bronze_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ERP category extract lines into the bronze category table."""
    return _bronze_load(spark, source_dir, "erp_px_cat_g1v2")


def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the sales extract lines by field position into the sales schema."""
    lines = source(spark, source_dir, "feed_lines")
    return parse_lines(lines, BRONZE["crm_sales_details"], feed="crm_sales_details")


def csv_ingest_empty_as_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """As csv_ingest, with empty numeric fields read as 0 (the source database's rule)."""
    lines = source(spark, source_dir, "feed_lines")
    return parse_lines(lines, BRONZE["crm_sales_details"], feed="crm_sales_details", empty_as_zero=True)


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the bronze sales table."""
    return read_table(spark, Warehouse(source_dir, sources={"bronze": source_dir}), "bronze", "crm_sales_details")


# ------------------------------------------------------- column operators


def stamp_load_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row with the run's load time as dwh_create_date."""
    return cleanse.stamp_load_time(source(spark, source_dir, "crm_cust_info"), DEFAULT_AS_OF)


def trim_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names without outer spaces."""
    df = source(spark, source_dir, "crm_cust_info").select("cst_id", "cst_key", "cst_firstname", "cst_lastname")
    return cleanse.trim_columns(df, ["cst_firstname", "cst_lastname"])


def decode_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM marital status codes decoded to labels."""
    df = source(spark, source_dir, "crm_cust_info").select("cst_id", "cst_marital_status")
    return cleanse.decode(df, "cst_marital_status", MARITAL, out="marital_status")


def decode_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM one-letter gender codes decoded to labels."""
    df = source(spark, source_dir, "crm_cust_info").select("cst_id", "cst_gndr")
    return cleanse.decode(df, "cst_gndr", GENDER_CODES, out="gender")


def decode_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product line codes decoded to line names."""
    df = source(spark, source_dir, "crm_prd_info").select("prd_id", "prd_line")
    return cleanse.decode(df, "prd_line", PRODUCT_LINE, out="product_line")


def decode_gender_synonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP gender letters and words decoded to labels."""
    df = source(spark, source_dir, "erp_cust_az12").select("cid", "gen")
    return cleanse.decode(df, "gen", GENDER_WORDS, out="gender")


def normalize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP country codes turned into names; other names kept, trimmed; blanks n/a."""
    df = source(spark, source_dir, "erp_loc_a101").select("cid", "cntry")
    return cleanse.decode(df, "cntry", COUNTRY, out="country", keep_unmapped=True)


def split_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product keys split into category id and product number."""
    df = source(spark, source_dir, "crm_prd_info").select("prd_id", "prd_key")
    return cleanse.split_key(df, "prd_key", "cat_id", "product_number")


def default_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product costs with a missing cost made 0."""
    df = source(spark, source_dir, "crm_prd_info").select("prd_id", "prd_cost")
    return cleanse.fill_nulls(df, {"prd_cost": 0})


def truncate_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product start date-times reduced to their calendar date."""
    df = source(spark, source_dir, "crm_prd_info").select("prd_id", "prd_start_dt")
    return cleanse.to_dates(df, ["prd_start_dt"])


def parse_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """yyyyMMdd integer dates of sales lines read as dates."""
    df = source(spark, source_dir, "crm_sales_details")
    out = cleanse.parse_int_dates(
        df, {"sls_order_dt": "order_date", "sls_ship_dt": "ship_date", "sls_due_dt": "due_date"}
    )
    return out.select("sls_ord_num", "sls_prd_key", "order_date", "ship_date", "due_date")


def _measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return source(spark, source_dir, "crm_sales_details").select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price"
    )


def repair_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales line amounts repaired from quantity and price."""
    return cleanse.repair_measures(
        _measures(spark, source_dir), "sls_sales", "sls_quantity", "sls_price",
        amount_out="sales_amount", repair_price=False,
    )


def repair_sales_script_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """The older amount repair, without the non-positive test."""
    return cleanse.repair_measures(
        _measures(spark, source_dir), "sls_sales", "sls_quantity", "sls_price",
        amount_out="sales_amount", repair_nonpositive=False, repair_price=False,
    )


def repair_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing or non-positive prices derived from the raw amount and quantity."""
    df = _measures(spark, source_dir)
    return df.withColumn("price", sf.repaired_price("sls_sales", "sls_quantity", "sls_price"))


def strip_key_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP customer numbers without one leading NAS."""
    df = source(spark, source_dir, "erp_cust_az12").select("cid")
    return cleanse.strip_prefix(df, "cid", "NAS", out="customer_number")


def strip_key_separators(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP location customer numbers without dashes."""
    df = source(spark, source_dir, "erp_loc_a101").select("cid")
    return cleanse.remove_chars(df, "cid", "-", out="customer_number")


def null_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth dates after the load time cleared."""
    df = source(spark, source_dir, "erp_cust_az12").select("cid", "bdate")
    return cleanse.null_after(df, "bdate", DEFAULT_AS_OF, out="birth_date")


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with an id (0 included)."""
    return filters.drop_missing_keys(source(spark, source_dir, "crm_cust_info"), "cst_id")


def drop_null_or_zero_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with an id other than 0."""
    return filters.drop_missing_keys(source(spark, source_dir, "crm_cust_info"), "cst_id", zero_is_missing=True)


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales columns selected and renamed to business names."""
    mapping = {
        "sls_ord_num": "order_number",
        "sls_order_dt": "order_date",
        "sls_quantity": "quantity",
        "sls_price": "price",
    }
    return filters.project(source(spark, source_dir, "crm_sales_details"), mapping)


# ------------------------------------------------- history, keys and joins


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest raw customer row per id."""
    return silver.latest_customers(source(spark, source_dir, "crm_cust_info"))


def version_end_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with the end date given by the next version's start."""
    versions = silver.product_versions(source(spark, source_dir, "crm_prd_info"))
    return versions.select(
        "prd_id", "prd_key", sf.to_date("prd_start_dt").alias("start_date"), F.col("prd_end_dt").alias("end_date")
    )


def current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product rows that have no end date."""
    return filters.current_versions(cleaned(spark, source_dir, "crm_prd_info"), "prd_end_dt")


def customer_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense customer keys in customer id order."""
    cust = cleaned(spark, source_dir, "crm_cust_info").select(F.col("cst_id").alias("customer_id"))
    return keys.dense_key(cust, "customer_key", [F.col("customer_id").asc_nulls_first()])


def product_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense product keys of current product rows by start date and product number."""
    prd = filters.current_versions(cleaned(spark, source_dir, "crm_prd_info"), "prd_end_dt")
    current = gold.products_with_category(prd, cleaned(spark, source_dir, "erp_px_cat_g1v2"))
    keyed = keys.dense_key(current, "product_key", gold.product_key_order())
    return keyed.select(
        "product_key",
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_start_dt").alias("start_date"),
    )


def _customer_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        cleaned(spark, source_dir, "crm_cust_info"),
        cleaned(spark, source_dir, "erp_cust_az12"),
        cleaned(spark, source_dir, "erp_loc_a101"),
    )


def join_customer_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with every matching ERP demographics row (unmatched kept once)."""
    cust, demo, _ = _customer_inputs(spark, source_dir)
    out = joins.enrich(cust, demo, "cst_key", "cid", ["bdate", "gen"], ignore_case=True, repeated_keys=True)
    return out.select("cst_id", "cst_key", "bdate", "gen")


def join_customer_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with every matching ERP location row (unmatched kept once)."""
    cust, _, loc = _customer_inputs(spark, source_dir)
    out = joins.enrich(cust, loc, "cst_key", "cid", ["cntry"], ignore_case=True, repeated_keys=True)
    return out.select("cst_id", "cst_key", "cntry")


def resolve_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer gender: the CRM label, else the ERP label, else n/a."""
    cust, demo, _ = _customer_inputs(spark, source_dir)
    joined = joins.enrich(cust, demo, "cst_key", "cid", {"gen": "erp_gender"}, ignore_case=True, repeated_keys=True)
    return joined.select(
        "cst_id", F.col("cst_gndr").alias("crm_gender"), "erp_gender",
        sf.first_known("cst_gndr", "erp_gender").alias("gender"),
    )


def collapse_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer after the ERP lookups, keeping the smallest candidate."""
    return gold.collapse_fanout(*_customer_inputs(spark, source_dir))


def join_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with category names."""
    prd = cleaned(spark, source_dir, "crm_prd_info")
    out = gold.products_with_category(prd, cleaned(spark, source_dir, "erp_px_cat_g1v2"))
    return out.select("prd_id", "cat_id", "prd_key", "cat", "subcat", "maintenance")


def _dims(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    products = gold.dim_products(cleaned(spark, source_dir, "crm_prd_info"), cleaned(spark, source_dir, "erp_px_cat_g1v2"))
    customers = gold.dim_customers(*_customer_inputs(spark, source_dir))
    return products, customers


def lookup_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the product key of the current product version."""
    products = dim_products(spark, source_dir)
    out = gold.lookup_product_key(cleaned(spark, source_dir, "crm_sales_details"), products)
    return out.select("sls_ord_num", "sls_prd_key", "product_key")


def lookup_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the customer surrogate key."""
    customers = dim_customers(spark, source_dir)
    out = gold.lookup_customer_key(cleaned(spark, source_dir, "crm_sales_details"), customers)
    return out.select("sls_ord_num", "sls_cust_id", "customer_key")


# ---------------------------------------------------------------- silver


def _silver_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = new_warehouse(spark, source_dir)
    wh.replace(cleaned(spark, source_dir, name), "silver", name)
    return wh.read(spark, "silver", name)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver customer table."""
    return _silver_table(spark, source_dir, "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver product version table."""
    return _silver_table(spark, source_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver sales table."""
    return _silver_table(spark, source_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver demographics table."""
    return _silver_table(spark, source_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver location table."""
    return _silver_table(spark, source_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the silver category table."""
    return _silver_table(spark, source_dir, "erp_px_cat_g1v2")


def silver_products_keep_null_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """The older product cleaning, which keeps a missing cost missing."""
    return silver.clean_products(source(spark, source_dir, "crm_prd_info"), default_cost=False)


# ------------------------------------------------------------------ gold


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the gold customer dimension."""
    dim = gold.dim_customers(*_customer_inputs(spark, source_dir))
    publish_view(dim, "dim_customers")
    return dim


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the gold product dimension."""
    dim = gold.dim_products(cleaned(spark, source_dir, "crm_prd_info"), cleaned(spark, source_dir, "erp_px_cat_g1v2"))
    publish_view(dim, "dim_products")
    return dim


def star_schema(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sales fact and its product and customer dimensions (not published)."""
    products, customers = _dims(spark, source_dir)
    fact = gold.fact_sales(cleaned(spark, source_dir, "crm_sales_details"), products, customers)
    return fact, products, customers


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the gold dimensions and the sales fact; return the fact."""
    fact, products, customers = star_schema(spark, source_dir)
    publish_view(customers, "dim_customers")
    publish_view(products, "dim_products")
    publish_view(fact, "fact_sales")
    return fact


def fact_sales_by_order_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales fact stored by order year, so that a year's query reads only that year's files."""
    fact, _, _ = star_schema(spark, source_dir)
    path = new_warehouse(spark, source_dir).path("gold", "fact_sales_by_order_year")
    # Rebalancing gives each year few files and splits a year that is too large for one task.
    by_year = fact.withColumn("order_year", F.year("order_date")).hint("rebalance", "order_year")
    full_refresh(by_year, path, partition_by=["order_year"])
    return spark.read.schema(by_year.schema).parquet(path)


def fact_sales_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines linked to the product version valid on the order date."""
    return gold.fact_sales_as_of_version(
        cleaned(spark, source_dir, "crm_sales_details"), cleaned(spark, source_dir, "crm_prd_info")
    )


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of CRM customers with validity ranges."""
    raw = source(spark, source_dir, "crm_cust_info")
    tiebreak = [F.col(c).asc_nulls_first() for c in silver.CUSTOMER_TIEBREAK]
    hist = history.type2_history(raw, "cst_id", "cst_create_date", tiebreak, valid_to="valid_to")
    return hist.select(
        "cst_id",
        F.col("cst_create_date").alias("valid_from"),
        "valid_to",
        "is_current",
        sf.trim_spaces("cst_firstname").alias("first_name"),
        sf.trim_spaces("cst_lastname").alias("last_name"),
        sf.map_codes("cst_marital_status", MARITAL).alias("marital_status"),
        sf.map_codes("cst_gndr", GENDER_CODES).alias("gender"),
    )


def dim_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the type-2 customer dimension (one row per dated version)."""
    dim = gold.dim_customer_versions(customer_history(spark, source_dir))
    publish_view(dim, "dim_customer_versions")
    return dim


def fact_sales_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines linked to the customer version valid on the order date."""
    versions = gold.dim_customer_versions(customer_history(spark, source_dir))
    return gold.fact_sales_customer_version(cleaned(spark, source_dir, "crm_sales_details"), versions)


# --------------------------------------------------------------- reports


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines sent more than once, with the number of copies received."""
    return reports.duplicate_rows(source(spark, source_dir, "crm_sales_details"))


def sales_date_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with invalid or out-of-order dates, one row per issue."""
    return reports.sales_date_exceptions(source(spark, source_dir, "crm_sales_details"))


def quality_checks_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per data quality check over the silver tables."""
    names = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_px_cat_g1v2")
    return reports.quality_checks_silver(*[cleaned(spark, source_dir, n) for n in names])


def orphan_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines with an unknown product or customer, per reason."""
    fact, _, _ = star_schema(spark, source_dir)
    return reports.orphan_sales_report(fact)


def product_sales(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sales lines with their product key, for reports that need no customers; and the products."""
    products = dim_products(spark, source_dir)
    sales = gold.lookup_product_key(cleaned(spark, source_dir, "crm_sales_details"), products)
    lines = sales.select(
        "product_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
    )
    return lines, products


def sales_by_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per order month and product category."""
    fact, products = product_sales(spark, source_dir)
    return reports.sales_by_month_category(fact, products)


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer orders, lines, revenue and first and last order date."""
    fact, _, customers = star_schema(spark, source_dir)
    return reports.customer_sales_summary(fact, customers)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the largest total sales amount."""
    fact, products = product_sales(spark, source_dir)
    return reports.top_products_by_revenue(fact, products, k=10)


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders and revenue per customer country."""
    fact, _, customers = star_schema(spark, source_dir)
    return reports.sales_by_country(fact, customers)


def sales_amount_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate amount percentiles per product category."""
    fact, products = product_sales(spark, source_dir)
    return reports.sales_amount_quantiles_approx(fact, products)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products ordered together, with their lift."""
    return reports.products_bought_together(source(spark, source_dir, "crm_sales_details"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    return reports.customer_cohort_retention(cleaned(spark, source_dir, "crm_sales_details"))


def margin_by_month_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per month and product line; products without a cost stay uncosted."""
    return reports.margin_by_month_line(
        cleaned(spark, source_dir, "crm_sales_details"), silver_products_keep_null_cost(spark, source_dir)
    )


def monthly_active_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return reports.monthly_active_customers_approx(cleaned(spark, source_dir, "crm_sales_details"))


def bronze_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values of every bronze column."""
    return reports.bronze_profile_approx({name: source(spark, source_dir, name) for name in BRONZE})


def sales_totals_all_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by month, category and country with every subtotal and the grand total."""
    return reports.sales_totals_all_levels(*star_schema(spark, source_dir))


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, the repairs and repeated product rows that make its revenue in gold differ from what was sent."""
    raw = source(spark, source_dir, "crm_sales_details").withColumn("raw_sales", F.col("sls_sales"))
    return reports.sales_reconciliation(silver.clean_sales(raw, keep=("raw_sales",)), dim_products(spark, source_dir))


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected sales per category and month of 2025, with a test of the method on 2024."""
    return reports.monthly_sales_forecast(materialize(sales_by_month_category(spark, source_dir), "monthly-sales"), test_year=2024)


def customer_key_typos(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP customer numbers unknown to the CRM that are one typing error away from a known one."""
    sent = [
        cleaned(spark, source_dir, table).select(sf.fold("cid").alias("erp_number"), F.lit(table == "erp_cust_az12").alias("in_demographics"))
        for table in ("erp_cust_az12", "erp_loc_a101")
    ]
    known = source(spark, source_dir, "crm_cust_info").select(sf.fold("cst_key").alias("customer_number")).distinct()
    return reports.customer_key_typos(sent[0].unionByName(sent[1]), known)


def active_customers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers of every range of whole months, from a stored summary by day."""
    path = Warehouse(scratch_dir(spark, "warehouse")).path("gold", "daily_customers")
    activity.add_to_summary(cleaned(spark, source_dir, "crm_sales_details"), path, "all-sales")
    return activity.active_customers(spark, path, activity.month_periods(spark, path))


def event_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits of each user: events with pauses of at most 30 minutes, and the purchases among them."""
    counts = {"event_count": F.lit(True), "purchase_count": F.col("event_type") == "purchase"}
    return sessions.sessions(source(spark, source_dir, "events"), "user_id", "ts", _dt.timedelta(minutes=30), counts)


def fact_point_lookup(
    spark: SparkSession, source_dir: str, customer_ids: Sequence[int] = (1000000004, 1000000011, 1000000020)
) -> DataFrame:
    """All sales of a few customers, from a fact stored so that most of it stays unread."""
    fact, _, customers = star_schema(spark, source_dir)
    path = Warehouse(scratch_dir(spark, "warehouse")).path("gold", "fact_sales_by_customer")
    point_lookup.store_by_customer(fact, path)
    return point_lookup.sales_of_customers(spark, path, customers, customer_ids)


# ------------------------------------------------------------ layer jobs


def refresh_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the six bronze tables from the extract lines; rows per table."""
    wh = Warehouse(scratch_dir(spark, "warehouse"))
    counts = jobs.refresh_bronze(spark, source(spark, source_dir, "feed_lines"), wh)
    return jobs.counts_frame(spark, counts)


def refresh_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six silver tables from the bronze tables; rows per table."""
    counts = jobs.refresh_silver(spark, new_warehouse(spark, source_dir), DEFAULT_AS_OF)
    return jobs.counts_frame(spark, counts)


def refresh_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver, then write the gold star schema; rows per gold table."""
    wh = new_warehouse(spark, source_dir)
    jobs.refresh_silver(spark, wh, DEFAULT_AS_OF)
    counts = jobs.refresh_gold(spark, wh, materialize=True)
    return jobs.counts_frame(spark, counts)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract lines to bronze, silver and gold; rows per written table."""
    wh = Warehouse(scratch_dir(spark, "warehouse"))
    run = jobs.refresh_warehouse(spark, source(spark, source_dir, "feed_lines"), wh, DEFAULT_AS_OF)
    return run.counts()


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit rows of one full warehouse load."""
    wh = Warehouse(scratch_dir(spark, "warehouse"))
    run = jobs.refresh_warehouse(spark, source(spark, source_dir, "feed_lines"), wh, DEFAULT_AS_OF)
    return run.audit.rows()


def live_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with their customer and product, from gold views published before silver was loaded."""
    wh = new_warehouse(spark, source_dir)
    publish_live_views(spark, wh)
    jobs.refresh_silver(spark, wh, DEFAULT_AS_OF)
    fact, customers, products = (spark.table(name) for name in ("fact_sales", "dim_customers", "dim_products"))
    return fact.join(customers, "customer_key", "left").join(products, "product_key", "left").select(
        "order_number", "order_date", "customer_id", "country", "product_number", "category", "quantity", "sales_amount"
    )


def erase_customers(
    spark: SparkSession, source_dir: str, customer_ids: Sequence[int] = (1000000004, 1000000011, 1000000020)
) -> DataFrame:
    """Load all layers, then erase a few customers from every one; rows, erased rows and unlinked rows per table."""
    wh = Warehouse(scratch_dir(spark, "warehouse"))
    run_together(spark, [partial(wh.replace, source(spark, source_dir, feed), "bronze", feed) for feed in BRONZE])
    jobs.refresh_silver(spark, wh, DEFAULT_AS_OF)
    jobs.refresh_gold(spark, wh, materialize=True)
    before = erasure.held_rows(spark, wh)
    erasure.erase_customers(spark, wh, customer_ids, DEFAULT_AS_OF)
    after = erasure.held_rows(spark, wh)
    rows = [(*table, n, before[table][0] - n, before[table][1] - linked) for table, (n, linked) in after.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, erased_rows bigint, unlinked_rows bigint")


# ---------------------------------------------------------- dated extracts


def incremental_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in dated extract files day by day; rows that every table holds after each day."""
    wh = Warehouse(scratch_dir(spark, "warehouse"))
    lines, files = source(spark, source_dir, "extract_lines"), source(spark, source_dir, "extract_files")
    rows = []
    for day in extracts.pending_dates(spark, files, wh):
        counts = extracts.load_extracts(spark, lines, files, day, wh)
        rows += [(day, layer, table, n) for (layer, table), n in counts.items()]
    return spark.createDataFrame(rows, "extract_date date, layer string, table_name string, row_count bigint")


def withdraw_extract(spark: SparkSession, source_dir: str, extract_date: _dt.date = _dt.date(2024, 10, 31)) -> DataFrame:
    """Load all dated extract files, then take one day's back out; what that changed in every table."""
    wh = Warehouse(scratch_dir(spark, "warehouse"))
    lines, files = source(spark, source_dir, "extract_lines"), source(spark, source_dir, "extract_files")
    extracts.load_extracts(spark, lines, files, extracts.pending_dates(spark, files, wh), wh)
    return extracts.withdraw_extract(spark, files, extract_date, wh)


def stable_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys that later extracts extend but never change."""
    path = Warehouse(scratch_dir(spark, "warehouse")).path("gold", "customer_keys")
    found = extracts.customer_ids(source(spark, source_dir, "extract_lines"), source(spark, source_dir, "extract_files"))
    ids = materialize(found, "customer-ids")
    for (day,) in ids.select("extract_date").distinct().orderBy("extract_date").collect():
        extracts.extend_customer_keys(spark, ids.where(F.col("extract_date") == F.lit(day)).select("customer_id"), day, path)
    in_crm = ids.groupBy("customer_id").agg(F.bool_or("in_crm").alias("in_crm"))
    keys = read_rows(spark, path).join(in_crm, "customer_id")
    return keys.select("customer_key", "customer_id", "first_extract_date", "in_crm")


def late_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales extract file, the lines much older than the extract; the late lines are written as a table."""
    lines, files = source(spark, source_dir, "extract_lines"), source(spark, source_dir, "extract_files")
    late = materialize(extracts.late_sales_lines(lines, files), "late-sales-lines")
    return extracts.late_sales_report(lines, files, late)


def table_changes(
    spark: SparkSession, source_dir: str, old: _dt.date = _dt.date(2024, 11, 30), new: _dt.date = _dt.date(2024, 12, 31)
) -> DataFrame:
    """Customers added, removed or changed in the customer dimension between the extracts up to two days."""
    lines, files = source(spark, source_dir, "extract_lines"), source(spark, source_dir, "extract_files")
    dims = [extracts.customers_as_of(lines, files, day) for day in (old, new)]
    return changes.table_changes(*dims, key="customer_id", ignore=["customer_key"])


def load_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field of the extracts that the bronze load pads, drops or turns into NULL."""
    return feeds.load_warnings(source(spark, source_dir, "extract_lines"), BRONZE)
