"""Silver builds: one cleansing plan per bronze table.

Each function maps a bronze DataFrame to its silver DataFrame.  Only the
customer and product builds shuffle (a window on the business key); the
others are single projections.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import functions as sf
from strata.operators.filters import drop_missing_keys
from strata.operators.history import close_versions, latest_per_key
from strata.schemas import (
    COUNTRY,
    DEFAULT_AS_OF,
    GENDER_CODES,
    GENDER_WORDS,
    MARITAL,
    PRODUCT_LINE,
    SILVER,
)

# Tie-break of customer versions that share a create date: the raw columns.
CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_version_order() -> list:
    """Newest create date first (a NULL date loses), then the raw columns ascending."""
    return [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in CUSTOMER_TIEBREAK
    ]


def latest_customers(bronze: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """The newest raw row per non-missing ``cst_id``."""
    keyed = drop_missing_keys(bronze, "cst_id", zero_is_missing=zero_is_missing)
    return latest_per_key(keyed, ["cst_id"], customer_version_order())


def clean_customer_columns(df: DataFrame, as_of: _dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed names, decoded codes and the load time, per row; ``keep`` columns follow."""
    return df.select(
        "cst_id",
        "cst_key",
        sf.trim_spaces("cst_firstname").alias("cst_firstname"),
        sf.trim_spaces("cst_lastname").alias("cst_lastname"),
        sf.map_codes("cst_marital_status", MARITAL).alias("cst_marital_status"),
        sf.map_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        sf.load_time(as_of).alias("dwh_create_date"),
        *keep,
    )


def clean_customers(
    bronze: DataFrame,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    zero_is_missing: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One clean row per customer id: the newest version, names trimmed, marital
    status and gender decoded, stamped with the load time."""
    return clean_customer_columns(latest_customers(bronze, zero_is_missing), as_of, keep)


def product_versions(bronze: DataFrame) -> DataFrame:
    """Raw product rows with ``prd_end_dt``: versions of one raw key (compared
    ignoring case) ordered by start (NULL first), then ``prd_id``."""
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    return close_versions(bronze, [sf.fold("prd_key")], "prd_start_dt", "prd_end_dt", order)


def clean_products(bronze: DataFrame, default_cost: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every product version with category id, product number, decoded line and
    validity dates.  ``default_cost=False`` keeps a missing cost missing."""
    cost = F.coalesce(F.col("prd_cost"), F.lit(0).cast("decimal(18,2)")) if default_cost else F.col("prd_cost")
    return product_versions(bronze).select(
        "prd_id",
        sf.split_prefix("prd_key").alias("cat_id"),
        sf.split_rest("prd_key").alias("prd_key"),
        "prd_nm",
        cost.alias("prd_cost"),
        sf.map_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        sf.to_date("prd_start_dt").alias("prd_start_dt"),
        "prd_end_dt",
        *keep,
    )


def clean_sales(bronze: DataFrame, repair_nonpositive: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales lines with real dates and repaired amount and price; no line dropped.  ``keep`` columns follow."""
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        sf.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        sf.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        sf.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        sf.repaired_amount(
            "sls_sales", "sls_quantity", "sls_price", repair_nonpositive=repair_nonpositive
        ).alias("sls_sales"),
        "sls_quantity",
        sf.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        *keep,
    )


def clean_demographics(bronze: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Customer number without the NAS prefix, future birth dates removed, gender decoded."""
    return bronze.select(
        sf.strip_prefix("cid", "NAS").alias("cid"),
        sf.null_after("bdate", as_of).alias("bdate"),
        sf.map_codes("gen", GENDER_WORDS).alias("gen"),
        *keep,
    )


def clean_locations(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Customer number without dashes and country codes turned into names."""
    return bronze.select(
        sf.remove_chars("cid", "-").alias("cid"),
        sf.map_codes("cntry", COUNTRY, keep_unmapped=True).alias("cntry"),
        *keep,
    )


def clean_categories(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The four category columns, unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance", *keep)


SilverBuild = Callable[[DataFrame, _dt.datetime], DataFrame]

# Silver build of each feed, taking the bronze table and the load time.
SILVER_BUILDS: dict[str, SilverBuild] = {
    "crm_cust_info": lambda df, as_of: clean_customers(df, as_of),
    "crm_prd_info": lambda df, as_of: clean_products(df),
    "crm_sales_details": lambda df, as_of: clean_sales(df),
    "erp_cust_az12": lambda df, as_of: clean_demographics(df, as_of),
    "erp_loc_a101": lambda df, as_of: clean_locations(df),
    "erp_px_cat_g1v2": lambda df, as_of: clean_categories(df),
}

assert set(SILVER_BUILDS) == set(SILVER)
