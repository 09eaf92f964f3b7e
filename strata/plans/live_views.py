"""The gold star schema as live views over the silver tables.

The views are published as SQL text that names the folders of the silver tables.  Spark
resolves such a text on every read, so a view always shows the silver tables as they
are then; a DataFrame would keep the files it found when it was made.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.schemas import GOLD_ORDER, SILVER, SILVER_ORDER, UNKNOWN
from strata.sources.warehouse import Warehouse, full_refresh, has_rows_written

# Boundaries that split a table for numbering; one task numbers about a 200th of it.
_CUTS = 200

_CUSTOMERS = f"""
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
       coalesce(nullif(c.cst_gndr, '{UNKNOWN}'), nullif(d.best.gen, '{UNKNOWN}'), '{UNKNOWN}') AS gender,
       c.dwh_create_date AS create_date, d.best.bdate AS birth_date, l.best.cntry AS country
FROM {{crm_cust_info}} c
LEFT JOIN (SELECT upper(cid) AS id, min(struct(bdate IS NULL, bdate, gen IS NULL, gen)) AS best
           FROM {{erp_cust_az12}} GROUP BY upper(cid)) d ON upper(c.cst_key) = d.id
LEFT JOIN (SELECT upper(cid) AS id, min(struct(cntry IS NULL, cntry)) AS best
           FROM {{erp_loc_a101}} GROUP BY upper(cid)) l ON upper(c.cst_key) = l.id"""

_PRODUCTS = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
       p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM {crm_prd_info} p LEFT JOIN {erp_px_cat_g1v2} c ON upper(p.cat_id) = upper(c.id)
WHERE p.prd_end_dt IS NULL"""

_FACT = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM {crm_sales_details} s
LEFT JOIN dim_products p ON upper(s.sls_prd_key) = upper(p.product_number)
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id"""


def _numbered(rows: str, key: str, order: str) -> str:
    """``rows`` with ``key`` = 1..N in ascending order of the columns ``order``, NULLs first.

    A single ``row_number`` over the table would run in one task.  A few rows, drawn by
    hash, cut the order into ranges; rows are numbered within their range, after the
    number of rows in the ranges before it.
    """
    return f"""
WITH sorted AS (SELECT *, struct({order}) AS place FROM ({rows})),
cut_off AS (SELECT *, (SELECT array_sort(collect_list(place)) FROM
              (SELECT place FROM sorted ORDER BY xxhash64(place) LIMIT {_CUTS})) AS cuts FROM sorted),
ranged AS (SELECT * EXCEPT (cuts), size(filter(cuts, cut -> cut < place)) AS part FROM cut_off),
starts AS (SELECT part, sum(n) OVER (ORDER BY part) - n AS before
           FROM (SELECT part, count(*) AS n FROM ranged GROUP BY part))
SELECT before + row_number() OVER (PARTITION BY part ORDER BY place) AS {key}, * EXCEPT (part, before, place)
FROM ranged JOIN starts USING (part)"""


def publish_live_views(spark: SparkSession, warehouse: Warehouse) -> None:
    """Publish ``dim_customers``, ``dim_products`` and ``fact_sales`` as views that follow every silver refresh.

    Silver tables that were never loaded are created empty.  While a silver table is being replaced, or after a load of
    it failed, reading a view over it is an error until the table is loaded again.
    """
    tables = {}
    for name in SILVER_ORDER:
        path = warehouse.path("silver", name)
        if not has_rows_written(spark, path):
            full_refresh(spark.createDataFrame([], SILVER[name]), path)
        tables[name] = f"(SELECT * FROM parquet.`{path}` WITH (recursiveFileLookup = 'true'))"
    customers = _numbered(_CUSTOMERS.format(**tables), "customer_key", "customer_id")
    product_order = "start_date, upper(product_number), product_id, category, subcategory, maintenance"
    products = _numbered(_PRODUCTS.format(**tables), "product_key", product_order)
    for name, text in zip(GOLD_ORDER, (customers, products, _FACT.format(**tables))):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
