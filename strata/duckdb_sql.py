"""DuckDB statements of what the warehouse tasks return.

They run over the source tables registered as views under their names and
state each result independently of the Spark plans (for example the ERP
candidates of a customer are joined out in full here, and surrogate keys
are a plain global ROW_NUMBER).  The tests compare each task with its
statement.  Money is derived with exact integer arithmetic because DuckDB
divides decimals as doubles.  Load time: 2025-01-01 00:00:00.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"


def _int_date(c: str) -> str:
    return (
        f"CASE WHEN {c} <> 0 AND length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


def _code(c: str, pairs: list[tuple[str, str]]) -> str:
    whens = " ".join(f"WHEN upper(trim({c}, ' ')) IN ({', '.join(repr(k) for k in keys.split('|'))}) THEN '{v}'" for keys, v in pairs)
    return f"CASE {whens} ELSE 'n/a' END"


_CENTS = "CAST(sls_sales * 100 AS HUGEINT)"
# sls_sales / sls_quantity rounded half-up to two places, exactly.
DERIVED_PRICE = (
    "CASE WHEN sls_quantity <> 0 THEN CAST(CAST(sign(" + _CENTS + ") * sign(sls_quantity) * "
    "((2 * abs(" + _CENTS + ") + abs(sls_quantity)) // (2 * abs(sls_quantity))) AS DECIMAL(18,0)) "
    "* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END"
)
EXPECTED_AMOUNT = "sls_quantity * abs(sls_price)"
REPAIRED_AMOUNT = (
    f"CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> {EXPECTED_AMOUNT} "
    f"THEN CAST({EXPECTED_AMOUNT} AS DECIMAL(18,2)) ELSE sls_sales END"
)
SCRIPT_AMOUNT = (
    f"CASE WHEN sls_sales IS NULL OR sls_sales <> {EXPECTED_AMOUNT} "
    f"THEN CAST({EXPECTED_AMOUNT} AS DECIMAL(18,2)) ELSE sls_sales END"
)
REPAIRED_PRICE = f"CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN {DERIVED_PRICE} ELSE sls_price END"

MARITAL_SQL = _code("cst_marital_status", [("S", "Single"), ("M", "Married")])
GENDER_SQL = _code("cst_gndr", [("F", "Female"), ("M", "Male")])
LINE_SQL = _code("prd_line", [("M", "Mountain"), ("R", "Road"), ("S", "Other Sales"), ("T", "Touring")])
GENDER_WORDS_SQL = _code("gen", [("F|FEMALE", "Female"), ("M|MALE", "Male")])
COUNTRY_SQL = (
    "CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany' "
    "WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States' "
    "WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a' ELSE trim(cntry, ' ') END"
)
CUSTOMER_ORDER = (
    "cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, "
    "cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST"
)

LATEST_PER_KEY = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY {CUSTOMER_ORDER}) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1"""

SILVER_CUSTOMERS = f"""
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       {MARITAL_SQL} AS cst_marital_status, {GENDER_SQL} AS cst_gndr, cst_create_date,
       {AS_OF} AS dwh_create_date
FROM ({LATEST_PER_KEY}) t"""

PRODUCT_END = (
    "CAST(lead(prd_start_dt) OVER (PARTITION BY upper(prd_key) "
    "ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) - 1"
)


def _silver_products(cost: str) -> str:
    return f"""
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
       {cost} AS prd_cost, {LINE_SQL} AS prd_line, CAST(prd_start_dt AS DATE) AS prd_start_dt,
       {PRODUCT_END} AS prd_end_dt
FROM crm_prd_info"""


SILVER_PRODUCTS = _silver_products("CAST(coalesce(prd_cost, 0) AS DECIMAL(18,2))")
SILVER_PRODUCTS_KEEP_NULL_COST = _silver_products("prd_cost")

SILVER_SALES = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date('sls_order_dt')} AS sls_order_dt, {_int_date('sls_ship_dt')} AS sls_ship_dt,
       {_int_date('sls_due_dt')} AS sls_due_dt, {REPAIRED_AMOUNT} AS sls_sales, sls_quantity,
       {REPAIRED_PRICE} AS sls_price
FROM crm_sales_details"""

SILVER_DEMOGRAPHICS = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= {AS_OF} THEN bdate END AS bdate, {GENDER_WORDS_SQL} AS gen
FROM erp_cust_az12"""

SILVER_LOCATIONS = f"SELECT replace(cid, '-', '') AS cid, {COUNTRY_SQL} AS cntry FROM erp_loc_a101"

SILVER_CATEGORIES = "SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2"

SILVER_CTES = f"""
sc AS ({SILVER_CUSTOMERS}), sp AS ({SILVER_PRODUCTS}), ss AS ({SILVER_SALES}),
sd AS ({SILVER_DEMOGRAPHICS}), sl AS ({SILVER_LOCATIONS}), sk AS ({SILVER_CATEGORIES})"""

CUSTOMER_CANDIDATES = """
SELECT sc.*, sd.bdate, sd.gen, sl.cntry,
       row_number() OVER (PARTITION BY sc.cst_id
                          ORDER BY sd.bdate ASC NULLS LAST, sd.gen ASC NULLS LAST, sl.cntry ASC NULLS LAST) AS rn
FROM sc LEFT JOIN sd ON upper(sd.cid) = upper(sc.cst_key) LEFT JOIN sl ON upper(sl.cid) = upper(sc.cst_key)"""

DIM_CUSTOMERS_BODY = f"""
SELECT row_number() OVER (ORDER BY cst_id) AS customer_key, cst_id AS customer_id, cst_key AS customer_number,
       cst_firstname AS first_name, cst_lastname AS last_name, cst_marital_status AS marital_status,
       CASE WHEN cst_gndr <> 'n/a' THEN cst_gndr ELSE coalesce(gen, 'n/a') END AS gender,
       dwh_create_date AS create_date, bdate AS birth_date, cntry AS country
FROM ({CUSTOMER_CANDIDATES}) c WHERE rn = 1"""

PRODUCTS_WITH_CATEGORY = """
SELECT sp.*, sk.cat, sk.subcat, sk.maintenance FROM sp LEFT JOIN sk ON upper(sk.id) = upper(sp.cat_id)"""

PRODUCT_KEY = (
    "row_number() OVER (ORDER BY prd_start_dt ASC NULLS FIRST, upper(prd_key) ASC NULLS FIRST, "
    "prd_id ASC NULLS FIRST, cat ASC NULLS FIRST, subcat ASC NULLS FIRST, maintenance ASC NULLS FIRST)"
)

DIM_PRODUCTS_BODY = f"""
SELECT {PRODUCT_KEY} AS product_key, prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
       cat_id AS category_id, cat AS category, subcat AS subcategory, maintenance, prd_cost AS cost,
       prd_line AS product_line, prd_start_dt AS start_date
FROM ({PRODUCTS_WITH_CATEGORY}) p WHERE prd_end_dt IS NULL"""

FACT_BODY = """
SELECT ss.sls_ord_num AS order_number, dp.product_key, dc.customer_key, ss.sls_order_dt AS order_date,
       ss.sls_ship_dt AS shipping_date, ss.sls_due_dt AS due_date, ss.sls_sales AS sales_amount,
       ss.sls_quantity AS quantity, ss.sls_price AS price
FROM ss LEFT JOIN dp ON upper(dp.product_number) = upper(ss.sls_prd_key)
        LEFT JOIN dc ON dc.customer_id = ss.sls_cust_id"""

GOLD_CTES = f"""{SILVER_CTES},
dc AS ({DIM_CUSTOMERS_BODY}), dp AS ({DIM_PRODUCTS_BODY}), fs AS ({FACT_BODY})"""

DIM_CUSTOMERS = f"WITH {SILVER_CTES} {DIM_CUSTOMERS_BODY}"
DIM_PRODUCTS = f"WITH {SILVER_CTES} {DIM_PRODUCTS_BODY}"
FACT_SALES = f"WITH {GOLD_CTES} SELECT * FROM fs"

# ------------------------------------------------------------------ bronze

_LINE = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
_BRONZE_TYPES = {
    "crm_cust_info": [("cst_id", "BIGINT"), ("cst_key", None), ("cst_firstname", None), ("cst_lastname", None),
                      ("cst_marital_status", None), ("cst_gndr", None), ("cst_create_date", "DATE")],
    "crm_prd_info": [("prd_id", "BIGINT"), ("prd_key", None), ("prd_nm", None), ("prd_cost", "DECIMAL(18,2)"),
                     ("prd_line", None), ("prd_start_dt", "TIMESTAMP")],
    "crm_sales_details": [("sls_ord_num", None), ("sls_prd_key", None), ("sls_cust_id", "BIGINT"),
                          ("sls_order_dt", "BIGINT"), ("sls_ship_dt", "BIGINT"), ("sls_due_dt", "BIGINT"),
                          ("sls_sales", "DECIMAL(18,2)"), ("sls_quantity", "BIGINT"), ("sls_price", "DECIMAL(18,2)")],
    "erp_loc_a101": [("cid", None), ("cntry", None)],
    "erp_cust_az12": [("cid", None), ("bdate", "DATE"), ("gen", None)],
    "erp_px_cat_g1v2": [("id", None), ("cat", None), ("subcat", None), ("maintenance", None)],
}


def _bronze(feed: str, empty_as_zero: bool = False) -> str:
    cols = []
    for i, (name, typ) in enumerate(_BRONZE_TYPES[feed], start=1):
        raw = f"s[{i}]"
        value = f"CASE WHEN {raw} = '' OR {raw} = '\\N' THEN NULL ELSE {raw} END"
        if typ is None:
            cols.append(f"{value} AS {name}")
        elif empty_as_zero:
            cols.append(f"CASE WHEN {raw} = '' THEN CAST(0 AS {typ}) ELSE TRY_CAST({value} AS {typ}) END AS {name}")
        else:
            cols.append(f"TRY_CAST({value} AS {typ}) AS {name}")
    return (
        f"SELECT {', '.join(cols)} FROM (SELECT string_split({_LINE}, ',') AS s FROM feed_lines "
        f"WHERE feed = '{feed}' AND line_no > 1) f"
    )


BRONZE_CUSTOMERS = _bronze("crm_cust_info")
BRONZE_PRODUCTS = _bronze("crm_prd_info")
BRONZE_SALES = _bronze("crm_sales_details")
BRONZE_LOCATIONS = _bronze("erp_loc_a101")
BRONZE_DEMOGRAPHICS = _bronze("erp_cust_az12")
BRONZE_CATEGORIES = _bronze("erp_px_cat_g1v2")
CSV_INGEST = BRONZE_SALES
CSV_INGEST_EMPTY_AS_ZERO = _bronze("crm_sales_details", empty_as_zero=True)

# --------------------------------------------------------------- operators

TABLE_SCAN = "SELECT * FROM crm_sales_details"
STAMP_LOAD_TIME = f"SELECT *, {AS_OF} AS dwh_create_date FROM crm_cust_info"
TRIM_NAMES = ("SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, "
              "trim(cst_lastname, ' ') AS cst_lastname FROM crm_cust_info")
DECODE_MARITAL_STATUS = f"SELECT cst_id, cst_marital_status, {MARITAL_SQL} AS marital_status FROM crm_cust_info"
DECODE_GENDER = f"SELECT cst_id, cst_gndr, {GENDER_SQL} AS gender FROM crm_cust_info"
DECODE_PRODUCT_LINE = f"SELECT prd_id, prd_line, {LINE_SQL} AS product_line FROM crm_prd_info"
DECODE_GENDER_SYNONYMS = f"SELECT cid, gen, {GENDER_WORDS_SQL} AS gender FROM erp_cust_az12"
NORMALIZE_COUNTRY = f"SELECT cid, cntry, {COUNTRY_SQL} AS country FROM erp_loc_a101"
SPLIT_PRODUCT_KEY = ("SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, "
                     "substr(prd_key, 7) AS product_number FROM crm_prd_info")
DEFAULT_COST = "SELECT prd_id, CAST(coalesce(prd_cost, 0) AS DECIMAL(18,2)) AS prd_cost FROM crm_prd_info"
TRUNCATE_TO_DATE = "SELECT prd_id, CAST(prd_start_dt AS DATE) AS prd_start_dt FROM crm_prd_info"
PARSE_INT_DATES = (f"SELECT sls_ord_num, sls_prd_key, {_int_date('sls_order_dt')} AS order_date, "
                   f"{_int_date('sls_ship_dt')} AS ship_date, {_int_date('sls_due_dt')} AS due_date "
                   "FROM crm_sales_details")
_MEASURES = "sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price"
REPAIR_SALES = f"SELECT {_MEASURES}, {REPAIRED_AMOUNT} AS sales_amount FROM crm_sales_details"
REPAIR_SALES_SCRIPT_RULE = f"SELECT {_MEASURES}, {SCRIPT_AMOUNT} AS sales_amount FROM crm_sales_details"
REPAIR_PRICE = f"SELECT {_MEASURES}, {REPAIRED_PRICE} AS price FROM crm_sales_details"
STRIP_KEY_PREFIX = ("SELECT cid, CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END "
                    "AS customer_number FROM erp_cust_az12")
STRIP_KEY_SEPARATORS = "SELECT cid, replace(cid, '-', '') AS customer_number FROM erp_loc_a101"
NULL_FUTURE_DATES = f"SELECT cid, bdate, CASE WHEN bdate <= {AS_OF} THEN bdate END AS birth_date FROM erp_cust_az12"
DROP_NULL_KEYS = "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL"
DROP_NULL_OR_ZERO_KEYS = "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_id <> 0"
PROJECT_RENAME = ("SELECT sls_ord_num AS order_number, sls_order_dt AS order_date, sls_quantity AS quantity, "
                  "sls_price AS price FROM crm_sales_details")
VERSION_END_DATES = (f"SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date, {PRODUCT_END} AS end_date "
                     "FROM crm_prd_info")
CURRENT_VERSIONS = f"SELECT * FROM ({SILVER_PRODUCTS}) p WHERE prd_end_dt IS NULL"
CUSTOMER_SURROGATE_KEY = (f"SELECT cst_id AS customer_id, row_number() OVER (ORDER BY cst_id) AS customer_key "
                          f"FROM ({SILVER_CUSTOMERS}) c")
PRODUCT_SURROGATE_KEY = (f"WITH {SILVER_CTES} SELECT {PRODUCT_KEY} AS product_key, prd_id AS product_id, "
                         f"prd_key AS product_number, prd_start_dt AS start_date "
                         f"FROM ({PRODUCTS_WITH_CATEGORY}) p WHERE prd_end_dt IS NULL")
JOIN_CUSTOMER_DEMOGRAPHICS = (f"WITH {SILVER_CTES} SELECT sc.cst_id, sc.cst_key, sd.bdate, sd.gen "
                              "FROM sc LEFT JOIN sd ON upper(sd.cid) = upper(sc.cst_key)")
JOIN_CUSTOMER_LOCATION = (f"WITH {SILVER_CTES} SELECT sc.cst_id, sc.cst_key, sl.cntry "
                          "FROM sc LEFT JOIN sl ON upper(sl.cid) = upper(sc.cst_key)")
RESOLVE_GENDER = (f"WITH {SILVER_CTES} SELECT sc.cst_id, sc.cst_gndr AS crm_gender, sd.gen AS erp_gender, "
                  "CASE WHEN sc.cst_gndr IS NOT NULL AND sc.cst_gndr <> 'n/a' THEN sc.cst_gndr "
                  "ELSE coalesce(sd.gen, 'n/a') END AS gender "
                  "FROM sc LEFT JOIN sd ON upper(sd.cid) = upper(sc.cst_key)")
COLLAPSE_FANOUT = (f"WITH {SILVER_CTES} SELECT cst_id, cst_key, bdate, gen, cntry "
                   f"FROM ({CUSTOMER_CANDIDATES}) c WHERE rn = 1")
JOIN_PRODUCT_CATEGORY = (f"WITH {SILVER_CTES} SELECT prd_id, cat_id, prd_key, cat, subcat, maintenance "
                         f"FROM ({PRODUCTS_WITH_CATEGORY}) p")
LOOKUP_PRODUCT_KEY = (f"WITH {GOLD_CTES} SELECT ss.sls_ord_num, ss.sls_prd_key, dp.product_key "
                      "FROM ss LEFT JOIN dp ON upper(dp.product_number) = upper(ss.sls_prd_key)")
LOOKUP_CUSTOMER_KEY = (f"WITH {GOLD_CTES} SELECT ss.sls_ord_num, ss.sls_cust_id, dc.customer_key "
                       "FROM ss LEFT JOIN dc ON dc.customer_id = ss.sls_cust_id")

FACT_SALES_AS_OF_VERSION = f"""WITH {SILVER_CTES}
SELECT ss.sls_ord_num AS order_number, ss.sls_prd_key, ss.sls_order_dt AS order_date, sp.prd_id, sp.prd_cost,
       ss.sls_sales AS sales_amount, ss.sls_quantity AS quantity
FROM ss LEFT JOIN sp ON upper(sp.prd_key) = upper(ss.sls_prd_key)
     AND sp.prd_start_dt <= ss.sls_order_dt AND (sp.prd_end_dt IS NULL OR ss.sls_order_dt <= sp.prd_end_dt)"""

CUSTOMER_HISTORY = f"""
SELECT cst_id, cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS valid_to,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current,
       trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
       {MARITAL_SQL} AS marital_status, {GENDER_SQL} AS gender
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key ASC NULLS FIRST,
             cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST,
             cst_gndr ASC NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL) t
WHERE rn = 1"""

DIM_CUSTOMER_VERSIONS = f"""
SELECT row_number() OVER (ORDER BY cst_id, valid_from) AS customer_version_key, cst_id AS customer_id, valid_from,
       valid_to, is_current, first_name, last_name, marital_status, gender
FROM ({CUSTOMER_HISTORY}) h"""

FACT_SALES_CUSTOMER_VERSION = f"""WITH ss AS ({SILVER_SALES}), v AS ({DIM_CUSTOMER_VERSIONS})
SELECT ss.sls_ord_num AS order_number, ss.sls_cust_id AS customer_id, ss.sls_order_dt AS order_date,
       v.customer_version_key, ss.sls_sales AS sales_amount
FROM ss LEFT JOIN v ON v.customer_id = ss.sls_cust_id AND v.valid_from <= ss.sls_order_dt
     AND (v.valid_to IS NULL OR ss.sls_order_dt <= v.valid_to)"""

# ---------------------------------------------------------------- reports

_RAW_DATES = "sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt"
SALES_DATE_EXCEPTIONS = f"""
WITH p AS (SELECT {_RAW_DATES}, {_int_date('sls_order_dt')} AS o, {_int_date('sls_ship_dt')} AS s,
                  {_int_date('sls_due_dt')} AS d FROM crm_sales_details)
SELECT {_RAW_DATES}, 'bad_order_date' AS issue FROM p WHERE sls_order_dt IS NOT NULL AND o IS NULL
UNION ALL SELECT {_RAW_DATES}, 'bad_ship_date' FROM p WHERE sls_ship_dt IS NOT NULL AND s IS NULL
UNION ALL SELECT {_RAW_DATES}, 'bad_due_date' FROM p WHERE sls_due_dt IS NOT NULL AND d IS NULL
UNION ALL SELECT {_RAW_DATES}, 'ship_before_order' FROM p WHERE s < o
UNION ALL SELECT {_RAW_DATES}, 'due_before_order' FROM p WHERE d < o"""

QUALITY_CHECKS_SILVER = f"""WITH {SILVER_CTES}
SELECT 'customer_id_repeated' AS check_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM sc WHERE cst_id IS NOT NULL
                                           GROUP BY cst_id HAVING count(*) > 1) r), 0) AS BIGINT) AS violations
UNION ALL SELECT 'product_cost_negative', (SELECT count(*) FROM sp WHERE prd_cost < 0)
UNION ALL SELECT 'product_end_before_start', (SELECT count(*) FROM sp WHERE prd_end_dt < prd_start_dt)
UNION ALL SELECT 'product_category_unknown',
       (SELECT count(*) FROM sp WHERE NOT EXISTS (SELECT 1 FROM sk WHERE upper(sk.id) = upper(sp.cat_id)))
UNION ALL SELECT 'sales_dates_missing',
       (SELECT count(*) FROM ss WHERE sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL)
UNION ALL SELECT 'sales_amount_mismatch',
       (SELECT count(*) FROM ss WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
               OR sls_sales <= 0 OR sls_sales <> sls_quantity * sls_price)
UNION ALL SELECT 'birth_date_missing', (SELECT count(*) FROM sd WHERE bdate IS NULL)"""

ORPHAN_SALES_REPORT = f"""WITH {GOLD_CTES},
r AS (SELECT * FROM (VALUES ('unknown_product'), ('unknown_customer'), ('unknown_both')) t(reason)),
x AS (SELECT 'unknown_product' AS reason, order_number, sales_amount FROM fs WHERE product_key IS NULL
      UNION ALL SELECT 'unknown_customer', order_number, sales_amount FROM fs WHERE customer_key IS NULL
      UNION ALL SELECT 'unknown_both', order_number, sales_amount FROM fs
                WHERE product_key IS NULL AND customer_key IS NULL)
SELECT r.reason, count(x.reason) AS line_count, count(DISTINCT x.order_number) AS order_count,
       CAST(coalesce(sum(x.sales_amount), 0) AS DECIMAL(38,2)) AS sales_amount
FROM r LEFT JOIN x ON x.reason = r.reason GROUP BY r.reason"""

SALES_BY_MONTH_CATEGORY = f"""WITH {GOLD_CTES}
SELECT CAST(date_trunc('month', fs.order_date) AS DATE) AS order_month, dp.category, count(*) AS line_count,
       sum(fs.quantity) AS quantity, CAST(sum(fs.sales_amount) AS DECIMAL(38,2)) AS sales_amount
FROM fs LEFT JOIN dp ON dp.product_key = fs.product_key GROUP BY 1, 2"""

FACT_SALES_BY_ORDER_YEAR = f"WITH {GOLD_CTES} SELECT *, year(order_date) AS order_year FROM fs"

PRODUCTS_BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT sls_ord_num AS o, upper(sls_prd_key) AS p FROM crm_sales_details),
n AS (SELECT p, count(*) AS orders FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS order_count, any_value(nx.orders) AS orders_a,
       any_value(ny.orders) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM b) / (any_value(nx.orders) * any_value(ny.orders)) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p GROUP BY 1, 2"""

CUSTOMER_COHORT_RETENTION = f"""
WITH s AS ({SILVER_SALES}),
f AS (SELECT sls_cust_id AS c, date_trunc('month', min(sls_order_dt)) AS cohort FROM s
      WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1),
z AS (SELECT cohort, count(*) AS size FROM f GROUP BY 1)
SELECT CAST(f.cohort AS DATE) AS cohort_month, datediff('month', f.cohort, s.sls_order_dt) AS months_since,
       count(DISTINCT f.c) AS active_customers, any_value(z.size) AS cohort_size,
       count(DISTINCT f.c) / any_value(z.size) AS retention
FROM s JOIN f ON f.c = s.sls_cust_id JOIN z ON z.cohort = f.cohort WHERE s.sls_order_dt IS NOT NULL GROUP BY 1, 2"""

MARGIN_BY_MONTH_LINE = f"""
WITH s AS (SELECT *, row_number() OVER () AS line FROM ({SILVER_SALES})), p AS ({SILVER_PRODUCTS_KEEP_NULL_COST}),
v AS (SELECT s.*, p.prd_line, p.prd_cost,
             row_number() OVER (PARTITION BY s.line ORDER BY p.prd_start_dt DESC, p.prd_id DESC) AS choice
      FROM s LEFT JOIN p ON upper(p.prd_key) = upper(s.sls_prd_key) AND p.prd_start_dt <= s.sls_order_dt
           AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt))
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, prd_line AS product_line, count(*) AS line_count,
       CAST(sum(sls_sales) AS DECIMAL(38,2)) AS sales_amount,
       count(*) FILTER (sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND prd_cost IS NOT NULL) AS costed_lines,
       CAST(sum(sls_quantity * prd_cost) FILTER (sls_sales IS NOT NULL) AS DECIMAL(38,2)) AS cost_amount,
       CAST(sum(sls_sales - sls_quantity * prd_cost) AS DECIMAL(38,2)) AS margin_amount
FROM v WHERE choice = 1 GROUP BY 1, 2"""

CUSTOMER_SALES_SUMMARY = f"""WITH {GOLD_CTES}
SELECT fs.customer_key, dc.customer_id, dc.country, count(DISTINCT fs.order_number) AS order_count,
       count(*) AS line_count, CAST(sum(fs.sales_amount) AS DECIMAL(38,2)) AS total_sales,
       min(fs.order_date) AS first_order_date, max(fs.order_date) AS last_order_date
FROM fs LEFT JOIN dc ON dc.customer_key = fs.customer_key
WHERE fs.customer_key IS NOT NULL GROUP BY 1, 2, 3"""

TOP_PRODUCTS_BY_REVENUE = f"""WITH {GOLD_CTES},
t AS (SELECT product_key, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales_amount FROM fs
      WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL GROUP BY product_key),
r AS (SELECT *, row_number() OVER (ORDER BY sales_amount DESC, product_key ASC) AS rank FROM t)
SELECT CAST(r.rank AS INTEGER) AS rank, r.product_key, dp.product_number, dp.product_name, dp.category, r.sales_amount
FROM r LEFT JOIN dp ON dp.product_key = r.product_key WHERE r.rank <= 10"""

SALES_BY_COUNTRY = f"""WITH {GOLD_CTES}
SELECT dc.country, count(DISTINCT fs.customer_key) AS customer_count, count(DISTINCT fs.order_number) AS order_count,
       CAST(sum(fs.sales_amount) AS DECIMAL(38,2)) AS sales_amount
FROM fs LEFT JOIN dc ON dc.customer_key = fs.customer_key GROUP BY 1"""

DUPLICATE_SALES_LINES = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"""

# ------------------------------------------------------------- layer jobs

SALES_TOTALS_ALL_LEVELS = f"""WITH {GOLD_CTES},
l AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, dp.category AS c, dc.country AS o, fs.customer_key AS k, sales_amount
      FROM fs LEFT JOIN dp ON dp.product_key = fs.product_key LEFT JOIN dc ON dc.customer_key = fs.customer_key)
SELECT grouping(m) = 0 AS by_month, grouping(c) = 0 AS by_category, grouping(o) = 0 AS by_country, m, c, o,
       count(*), count(DISTINCT k), CAST(sum(sales_amount) AS DECIMAL(38,2))
FROM l GROUP BY CUBE (m, c, o)"""
# Built from the whole fact, not from the number of product rows per line.
SALES_RECONCILIATION = f"""WITH {GOLD_CTES},
r AS (SELECT sls_ord_num AS o, coalesce(sum(sls_sales), 0) AS raw, coalesce(sum({REPAIRED_AMOUNT}), 0) AS clean, count(*) AS n,
             count(*) FILTER (({REPAIRED_AMOUNT}) IS DISTINCT FROM sls_sales) AS repaired FROM crm_sales_details GROUP BY 1),
g AS (SELECT order_number AS o, coalesce(sum(sales_amount), 0) AS gold, count(*) AS n FROM fs GROUP BY 1)
SELECT r.o, raw, repaired, clean - raw, g.n - r.n, gold - clean, gold FROM r JOIN g USING (o) WHERE repaired > 0 OR g.n > r.n"""
CUSTOMER_KEY_TYPOS = f"""WITH {SILVER_CTES},
k AS (SELECT DISTINCT upper(cst_key) AS k FROM crm_cust_info),
e AS (SELECT upper(cid) AS e, bool_or(d) AS d, bool_or(NOT d) AS l
      FROM (SELECT cid, true AS d FROM sd UNION ALL SELECT cid, false FROM sl) WHERE cid IS NOT NULL GROUP BY 1)
SELECT e, k, d, l, count(*) OVER (PARTITION BY e) FROM e JOIN k ON levenshtein(e, k) = 1 WHERE e NOT IN (SELECT k FROM k)"""
EVENT_SESSIONS = """WITH e AS (SELECT *, ts > lag(ts) OVER w + INTERVAL 30 MINUTE AS later FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(CAST(coalesce(later, true) AS INT)) OVER (PARTITION BY user_id ORDER BY ts) AS s FROM e)
SELECT user_id, min(ts), max(ts), count(*), count(*) FILTER (event_type = 'purchase') FROM s GROUP BY user_id, s"""
FACT_POINT_LOOKUP = f"""WITH {GOLD_CTES}
SELECT dc.customer_id, fs.* FROM fs JOIN dc ON dc.customer_key = fs.customer_key
WHERE dc.customer_id IN (1000000004, 1000000011, 1000000020)"""
UNIQUE_SALES = "SELECT DISTINCT * FROM crm_sales_details"
DORMANT_CUSTOMERS = f"""WITH d AS (SELECT DISTINCT sls_cust_id AS c, sls_order_dt AS d FROM ({SILVER_SALES}) s
  WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
n AS (SELECT c, d, lead(d) OVER (PARTITION BY c ORDER BY d) AS n FROM d)
SELECT c, d, d + 90, n FROM n WHERE (n IS NULL OR n > d + 90) AND d + 90 <= DATE '2025-01-01'"""
REFRESH_BRONZE = ("SELECT feed AS table_name, count(*) AS row_count FROM feed_lines "
                  "WHERE line_no > 1 GROUP BY feed")

REFRESH_SILVER = f"""WITH {SILVER_CTES}
SELECT 'crm_cust_info' AS table_name, count(*) AS row_count FROM sc
UNION ALL SELECT 'crm_prd_info', count(*) FROM sp
UNION ALL SELECT 'crm_sales_details', count(*) FROM ss
UNION ALL SELECT 'erp_cust_az12', count(*) FROM sd
UNION ALL SELECT 'erp_loc_a101', count(*) FROM sl
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM sk"""

REFRESH_GOLD = f"""WITH {GOLD_CTES}
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dc
UNION ALL SELECT 'dim_products', count(*) FROM dp
UNION ALL SELECT 'fact_sales', count(*) FROM fs"""

_FROM_FEEDS = ", ".join(
    f"{feed} AS ({_bronze(feed)})" for feed in _BRONZE_TYPES
)

REFRESH_WAREHOUSE = f"""WITH {_FROM_FEEDS}, {GOLD_CTES}
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, count(*) AS row_count FROM crm_cust_info
UNION ALL SELECT 'bronze', 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'bronze', 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'bronze', 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'bronze', 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
UNION ALL SELECT 'silver', 'crm_cust_info', count(*) FROM sc
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM sp
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM ss
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM sd
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM sl
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM sk
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dc
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dp
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fs"""


def sql_by_query() -> dict[str, str]:
    """Statement of each task that has an exact result, keyed by task name."""
    return {
        "bronze_customers": BRONZE_CUSTOMERS,
        "bronze_products": BRONZE_PRODUCTS,
        "bronze_sales": BRONZE_SALES,
        "bronze_locations": BRONZE_LOCATIONS,
        "bronze_demographics": BRONZE_DEMOGRAPHICS,
        "bronze_categories": BRONZE_CATEGORIES,
        "csv_ingest": CSV_INGEST,
        "csv_ingest_empty_as_zero": CSV_INGEST_EMPTY_AS_ZERO,
        "table_scan": TABLE_SCAN,
        "stamp_load_time": STAMP_LOAD_TIME,
        "trim_names": TRIM_NAMES,
        "decode_marital_status": DECODE_MARITAL_STATUS,
        "decode_gender": DECODE_GENDER,
        "decode_product_line": DECODE_PRODUCT_LINE,
        "decode_gender_synonyms": DECODE_GENDER_SYNONYMS,
        "normalize_country": NORMALIZE_COUNTRY,
        "split_product_key": SPLIT_PRODUCT_KEY,
        "default_cost": DEFAULT_COST,
        "truncate_to_date": TRUNCATE_TO_DATE,
        "parse_int_dates": PARSE_INT_DATES,
        "repair_sales": REPAIR_SALES,
        "repair_sales_script_rule": REPAIR_SALES_SCRIPT_RULE,
        "repair_price": REPAIR_PRICE,
        "strip_key_prefix": STRIP_KEY_PREFIX,
        "strip_key_separators": STRIP_KEY_SEPARATORS,
        "null_future_dates": NULL_FUTURE_DATES,
        "drop_null_keys": DROP_NULL_KEYS,
        "drop_null_or_zero_keys": DROP_NULL_OR_ZERO_KEYS,
        "project_rename": PROJECT_RENAME,
        "latest_per_key": LATEST_PER_KEY,
        "version_end_dates": VERSION_END_DATES,
        "current_versions": CURRENT_VERSIONS,
        "customer_surrogate_key": CUSTOMER_SURROGATE_KEY,
        "product_surrogate_key": PRODUCT_SURROGATE_KEY,
        "join_customer_demographics": JOIN_CUSTOMER_DEMOGRAPHICS,
        "join_customer_location": JOIN_CUSTOMER_LOCATION,
        "resolve_gender": RESOLVE_GENDER,
        "collapse_fanout": COLLAPSE_FANOUT,
        "join_product_category": JOIN_PRODUCT_CATEGORY,
        "lookup_product_key": LOOKUP_PRODUCT_KEY,
        "lookup_customer_key": LOOKUP_CUSTOMER_KEY,
        "silver_customers": SILVER_CUSTOMERS,
        "silver_products": SILVER_PRODUCTS,
        "silver_sales": SILVER_SALES,
        "silver_demographics": SILVER_DEMOGRAPHICS,
        "silver_locations": SILVER_LOCATIONS,
        "silver_categories": SILVER_CATEGORIES,
        "silver_products_keep_null_cost": SILVER_PRODUCTS_KEEP_NULL_COST,
        "dim_customers": DIM_CUSTOMERS,
        "dim_products": DIM_PRODUCTS,
        "fact_sales": FACT_SALES,
        "fact_sales_as_of_version": FACT_SALES_AS_OF_VERSION,
        "customer_history": CUSTOMER_HISTORY,
        "dim_customer_versions": DIM_CUSTOMER_VERSIONS,
        "fact_sales_customer_version": FACT_SALES_CUSTOMER_VERSION,
        "sales_date_exceptions": SALES_DATE_EXCEPTIONS,
        "duplicate_sales_lines": DUPLICATE_SALES_LINES,
        "quality_checks_silver": QUALITY_CHECKS_SILVER,
        "orphan_sales_report": ORPHAN_SALES_REPORT,
        "fact_sales_by_order_year": FACT_SALES_BY_ORDER_YEAR,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
        "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
        "margin_by_month_line": MARGIN_BY_MONTH_LINE,
        "sales_by_month_category": SALES_BY_MONTH_CATEGORY,
        "customer_sales_summary": CUSTOMER_SALES_SUMMARY,
        "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE,
        "sales_by_country": SALES_BY_COUNTRY,
        "sales_totals_all_levels": SALES_TOTALS_ALL_LEVELS,
        "sales_reconciliation": SALES_RECONCILIATION,
        "customer_key_typos": CUSTOMER_KEY_TYPOS,
        "event_sessions": EVENT_SESSIONS,
        "fact_point_lookup": FACT_POINT_LOOKUP,
        "refresh_bronze": REFRESH_BRONZE,
        "refresh_silver": REFRESH_SILVER,
        "refresh_gold": REFRESH_GOLD,
        "refresh_warehouse": REFRESH_WAREHOUSE,
    }
