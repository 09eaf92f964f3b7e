"""Table schemas, feed layout and code tables of the warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")

# Default load time used when a run is given no explicit one in tests and examples.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

MONEY = T.DecimalType(18, 2)
# Sums of money keep two places and get the widest precision.
MONEY_SUM = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Bronze tables, in the column order of the extract files.
BRONZE = {
    "crm_cust_info": _schema(
        ("cst_id", T.LongType()),
        ("cst_key", T.StringType()),
        ("cst_firstname", T.StringType()),
        ("cst_lastname", T.StringType()),
        ("cst_marital_status", T.StringType()),
        ("cst_gndr", T.StringType()),
        ("cst_create_date", T.DateType()),
    ),
    "crm_prd_info": _schema(
        ("prd_id", T.LongType()),
        ("prd_key", T.StringType()),
        ("prd_nm", T.StringType()),
        ("prd_cost", MONEY),
        ("prd_line", T.StringType()),
        ("prd_start_dt", T.TimestampNTZType()),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", T.StringType()),
        ("sls_prd_key", T.StringType()),
        ("sls_cust_id", T.LongType()),
        ("sls_order_dt", T.LongType()),
        ("sls_ship_dt", T.LongType()),
        ("sls_due_dt", T.LongType()),
        ("sls_sales", MONEY),
        ("sls_quantity", T.LongType()),
        ("sls_price", MONEY),
    ),
    "erp_loc_a101": _schema(
        ("cid", T.StringType()),
        ("cntry", T.StringType()),
    ),
    "erp_cust_az12": _schema(
        ("cid", T.StringType()),
        ("bdate", T.DateType()),
        ("gen", T.StringType()),
    ),
    "erp_px_cat_g1v2": _schema(
        ("id", T.StringType()),
        ("cat", T.StringType()),
        ("subcat", T.StringType()),
        ("maintenance", T.StringType()),
    ),
}

# Order in which the bronze loads run.
BRONZE_ORDER = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
)

# Order in which the silver builds run.
SILVER_ORDER = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

GOLD_ORDER = ("dim_customers", "dim_products", "fact_sales")

# Where each feed's extract files live below a landing root.
FEED_PATHS = {
    "crm_cust_info": "source_crm/cust_info",
    "crm_prd_info": "source_crm/prd_info",
    "crm_sales_details": "source_crm/sales_details",
    "erp_loc_a101": "source_erp/loc_a101",
    "erp_cust_az12": "source_erp/cust_az12",
    "erp_px_cat_g1v2": "source_erp/px_cat_g1v2",
}

SILVER = {
    "crm_cust_info": _schema(
        ("cst_id", T.LongType()),
        ("cst_key", T.StringType()),
        ("cst_firstname", T.StringType()),
        ("cst_lastname", T.StringType()),
        ("cst_marital_status", T.StringType()),
        ("cst_gndr", T.StringType()),
        ("cst_create_date", T.DateType()),
        ("dwh_create_date", T.TimestampNTZType()),
    ),
    "crm_prd_info": _schema(
        ("prd_id", T.LongType()),
        ("cat_id", T.StringType()),
        ("prd_key", T.StringType()),
        ("prd_nm", T.StringType()),
        ("prd_cost", MONEY),
        ("prd_line", T.StringType()),
        ("prd_start_dt", T.DateType()),
        ("prd_end_dt", T.DateType()),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", T.StringType()),
        ("sls_prd_key", T.StringType()),
        ("sls_cust_id", T.LongType()),
        ("sls_order_dt", T.DateType()),
        ("sls_ship_dt", T.DateType()),
        ("sls_due_dt", T.DateType()),
        ("sls_sales", MONEY),
        ("sls_quantity", T.LongType()),
        ("sls_price", MONEY),
    ),
    "erp_cust_az12": BRONZE["erp_cust_az12"],
    "erp_loc_a101": BRONZE["erp_loc_a101"],
    "erp_px_cat_g1v2": BRONZE["erp_px_cat_g1v2"],
}

GOLD = {
    "dim_customers": _schema(
        ("customer_key", T.LongType()),
        ("customer_id", T.LongType()),
        ("customer_number", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("marital_status", T.StringType()),
        ("gender", T.StringType()),
        ("create_date", T.TimestampNTZType()),
        ("birth_date", T.DateType()),
        ("country", T.StringType()),
    ),
    "dim_products": _schema(
        ("product_key", T.LongType()),
        ("product_id", T.LongType()),
        ("product_number", T.StringType()),
        ("product_name", T.StringType()),
        ("category_id", T.StringType()),
        ("category", T.StringType()),
        ("subcategory", T.StringType()),
        ("maintenance", T.StringType()),
        ("cost", MONEY),
        ("product_line", T.StringType()),
        ("start_date", T.DateType()),
    ),
    "fact_sales": _schema(
        ("order_number", T.StringType()),
        ("product_key", T.LongType()),
        ("customer_key", T.LongType()),
        ("order_date", T.DateType()),
        ("shipping_date", T.DateType()),
        ("due_date", T.DateType()),
        ("sales_amount", MONEY),
        ("quantity", T.LongType()),
        ("price", MONEY),
    ),
}

AUDIT = _schema(
        ("run_id", T.StringType()),
        ("layer", T.StringType()),
        ("table_name", T.StringType()),
        ("status", T.StringType()),
        ("row_count", T.LongType()),
        ("seconds", T.LongType()),
        ("error_message", T.StringType()),
        ("error_code", T.StringType()),
        ("sql_state", T.StringType()),
        ("started_at", T.TimestampNTZType()),
    )

# Code tables.  Keys are matched on the space-trimmed, upper-cased value;
# anything not listed becomes "n/a" unless the caller keeps unmapped values.
UNKNOWN = "n/a"

# CRM marital status codes.
MARITAL = {"S": "Single", "M": "Married"}

# CRM one-letter gender codes; the full words are not codes.
GENDER_CODES = {"F": "Female", "M": "Male"}

# CRM product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender letters and words.
GENDER_WORDS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country codes; other names are kept as sent, trimmed.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}
