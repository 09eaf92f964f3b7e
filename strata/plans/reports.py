"""Reports over the warehouse: data quality, exceptions and sales analytics.

All are aggregations with partial (map-side) aggregation, so a hot product
or customer is combined inside each task before any shuffle.  Lookups of
dimension attributes are joins against size-checked broadcast sides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import functions as sf
from strata.functions.text import fold
from strata.operators.joins import enrich
from strata.operators.typos import one_error_pairs
from strata.schemas import MONEY_SUM

# Relative standard deviation of the distinct-count sketches (HyperLogLog++);
# 1% keeps the estimate within 5% of the exact count at 95% confidence.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _money_sum(c: str):
    return F.sum(F.col(c)).cast(MONEY_SUM)


def _with_all_labels(spark: SparkSession, counts: DataFrame, label_col: str, labels: Sequence[str], zero: Mapping[str, object]) -> DataFrame:
    """Right-join a fixed list of labels so every label is reported, zero counts included."""
    wanted = spark.createDataFrame([(lbl, i) for i, lbl in enumerate(labels)], f"{label_col} string, _order int")
    out = F.broadcast(wanted).join(counts, label_col, "left")
    return out.select(
        label_col,
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) if v is not None else F.col(c) for c, v in zero.items()],
    )


ORPHAN_REASONS = ("unknown_product", "unknown_customer", "unknown_both")


def orphan_sales_report(fact: DataFrame) -> DataFrame:
    """Fact lines whose product or customer is unknown: lines, distinct orders and amount
    per reason.  A line with both keys unknown counts under all three reasons."""
    pk, ck = F.col("product_key").isNull(), F.col("customer_key").isNull()
    reasons = F.array_compact(
        F.array(
            F.when(pk, F.lit("unknown_product")),
            F.when(ck, F.lit("unknown_customer")),
            F.when(pk & ck, F.lit("unknown_both")),
        )
    )
    exploded = fact.where(pk | ck).select(F.explode(reasons).alias("reason"), "order_number", "sales_amount")
    counts = exploded.groupBy("reason").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_number").alias("order_count"),
        _money_sum("sales_amount").alias("sales_amount"),
    )
    return _with_all_labels(
        fact.sparkSession, counts, "reason", ORPHAN_REASONS,
        {"line_count": 0, "order_count": 0, "sales_amount": 0},
    ).select(
        "reason",
        F.col("line_count").cast("bigint"),
        F.col("order_count").cast("bigint"),
        F.col("sales_amount").cast(MONEY_SUM),
    )


def sales_date_exceptions(bronze_sales: DataFrame) -> DataFrame:
    """One row per sales line and date issue: a raw date that parses to NULL, or a
    ship or due date before the order date."""
    raw = {c: F.col(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")}
    parsed = {c: sf.parse_int_date(c) for c in raw}
    o, s, d = parsed["sls_order_dt"], parsed["sls_ship_dt"], parsed["sls_due_dt"]

    def bad(c: str):
        return raw[c].isNotNull() & parsed[c].isNull()

    issues = F.array_compact(
        F.array(
            F.when(bad("sls_order_dt"), F.lit("bad_order_date")),
            F.when(bad("sls_ship_dt"), F.lit("bad_ship_date")),
            F.when(bad("sls_due_dt"), F.lit("bad_due_date")),
            F.when(s < o, F.lit("ship_before_order")),
            F.when(d < o, F.lit("due_before_order")),
        )
    )
    return bronze_sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        F.explode(issues).alias("issue"),
    )


QUALITY_CHECKS = (
    "customer_id_repeated",
    "product_cost_negative",
    "product_end_before_start",
    "product_category_unknown",
    "sales_dates_missing",
    "sales_amount_mismatch",
    "birth_date_missing",
)


def _counts_as_rows(df: DataFrame, checks: Mapping[str, object]) -> DataFrame:
    """Count the rows of ``df`` meeting each condition in one pass; one row per check."""
    one = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(f"_c{i}") for i, cond in enumerate(checks.values())])
    entries = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"_c{i}").cast("bigint").alias("violations"))
        for i, name in enumerate(checks)
    ])
    return one.select(F.inline(entries))


def quality_checks_silver(cust: DataFrame, prd: DataFrame, sales: DataFrame, demo: DataFrame, cat: DataFrame) -> DataFrame:
    """Number of silver rows failing each data quality check; every check is reported.
    Each table is read once: its checks are conditional counts of one aggregation."""
    repeated = (
        cust.where(F.col("cst_id").isNotNull())
        .groupBy("cst_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("customer_id_repeated").alias("check_name"), "violations")
    )
    ids = cat.where(F.col("id").isNotNull()).select(fold("id").alias("_id")).distinct()
    products = prd.join(ids, fold("cat_id") == F.col("_id"), "left")
    q, a, p = F.col("sls_quantity"), F.col("sls_sales"), F.col("sls_price")
    parts = [
        repeated,
        _counts_as_rows(products, {
            "product_cost_negative": F.col("prd_cost") < 0,
            "product_end_before_start": F.col("prd_end_dt") < F.col("prd_start_dt"),
            "product_category_unknown": F.col("_id").isNull(),
        }),
        _counts_as_rows(sales, {
            "sales_dates_missing": F.col("sls_order_dt").isNull() | F.col("sls_ship_dt").isNull() | F.col("sls_due_dt").isNull(),
            "sales_amount_mismatch": q.isNull() | a.isNull() | p.isNull() | (a <= 0) | (a != q * p),
        }),
        _counts_as_rows(demo, {"birth_date_missing": F.col("bdate").isNull()}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("check_name", F.col("violations").cast("bigint"))


def _with_product(fact: DataFrame, products: DataFrame, cols: Sequence[str]) -> DataFrame:
    return enrich(fact, products, "product_key", "product_key", list(cols))


def sales_by_month_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, quantity and amount per order month and product category."""
    month = F.trunc("order_date", "month").alias("order_month")
    per_product = fact.groupBy(month, "product_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount"),
    )
    return _with_product(per_product, products, ["category"]).groupBy("order_month", "category").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        _money_sum("sales_amount").alias("sales_amount"),
    )


def customer_sales_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: orders, lines, revenue, first and last order date."""
    per_customer = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.countDistinct("order_number").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
            _money_sum("sales_amount").alias("total_sales"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    with_attrs = enrich(per_customer, customers, "customer_key", "customer_key", ["customer_id", "country"])
    return with_attrs.select(
        "customer_key", "customer_id", "country", "order_count", "line_count",
        "total_sales", "first_order_date", "last_order_date",
    )


def top_products_by_revenue(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest total amount; ties go to the smaller key."""
    totals = (
        fact.where(F.col("product_key").isNotNull() & F.col("sales_amount").isNotNull())
        .groupBy("product_key")
        .agg(_money_sum("sales_amount").alias("sales_amount"))
    )
    top = totals.orderBy(F.col("sales_amount").desc(), F.col("product_key").asc()).limit(k)
    # At most k rows remain, so a global window over them is cheap.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("sales_amount").desc(), F.col("product_key").asc()))
    )
    named = enrich(ranked, products, "product_key", "product_key", ["product_number", "product_name", "category"])
    return named.select(
        F.col("rank").cast("int"), "product_key", "product_number", "product_name", "category", "sales_amount"
    )


def sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders and revenue per customer country (NULL without a customer).

    Lines are first combined per (customer, order), so at most one row per order
    meets the dimension; distinct counts and sums compose exactly over that step.
    """
    per_order = fact.groupBy("customer_key", "order_number").agg(F.sum("sales_amount").alias("sales_amount"))
    rows = enrich(per_order, customers, "customer_key", "customer_key", ["country"])
    return rows.groupBy("country").agg(
        F.countDistinct("customer_key").alias("customer_count"),
        F.countDistinct("order_number").alias("order_count"),
        _money_sum("sales_amount").alias("sales_amount"),
    )


def sales_amount_quantiles_approx(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category."""
    joined = _with_product(fact.where(F.col("sales_amount").isNotNull()), products, ["category"])
    q = F.percentile_approx(F.col("sales_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = joined.groupBy("category").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
    return agg.select(
        "category",
        "line_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def monthly_active_customers_approx(sales: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per order month (HyperLogLog++)."""
    dated = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    return dated.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("sls_cust_id", DISTINCT_RSD).cast("double").alias("active_customers"),
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and estimated distinct non-NULL values of every column of ``df``,
    all from one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}"))
        aggs.append(F.approx_count_distinct(F.col(c), DISTINCT_RSD).alias(f"_d{i}"))
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").cast("bigint").alias("null_count"),
                F.col(f"_d{i}").cast("double").alias("distinct_estimate"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return one.select(
        F.lit(table_name).alias("table_name"), F.col("_rows").cast("bigint").alias("row_count"),
        F.inline(entries),
    ).select("table_name", "column_name", "row_count", "null_count", "distinct_estimate")


def bronze_profile_approx(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile of every column of the given tables."""
    out = None
    for name, df in tables.items():
        prof = column_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


def daily_sales(sales: DataFrame) -> DataFrame:
    """Lines, quantity and amount per order date over silver sales lines."""
    return sales.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sls_quantity").alias("quantity"),
        _money_sum("sls_sales").alias("sales_amount"),
    )



def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Rows that occur more than once, each once with the number of times it occurs.
    A partially aggregated count over all columns: copies combine map-side."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share orders: how many, and how much more often than by chance.

    Repeated products of an order are removed before the join, so only different products
    of one order meet, each pair once.
    """
    baskets = sales.select(F.col("sls_ord_num").alias("_order"), fold("sls_prd_key").alias("product")).distinct()
    total = baskets.agg(F.countDistinct("_order")).first()[0]
    orders = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    first = baskets.withColumnRenamed("product", "product_a")
    second = baskets.withColumnRenamed("product", "product_b")
    pairs = first.join(second, "_order").where("product_a < product_b").groupBy("product_a", "product_b")
    counted = pairs.agg(F.count(F.lit(1)).alias("order_count"))
    for side in ("a", "b"):
        counted = counted.join(orders.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("order_count").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered again in each later month.

    A customer's months are collected as a set, which holds one entry per calendar month
    however many lines the customer has.
    """
    dated = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    months = dated.groupBy("sls_cust_id").agg(F.collect_set(F.trunc("sls_order_dt", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active in the cohort's own month.
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


def margin_by_month_line(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Gross margin per order month and product line, at the cost valid on the order date.

    Sales are summed per product and date before they meet the product versions, so each
    line counts once and a best seller is combined before any shuffle.
    """
    costable = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = sales.groupBy(fold("sls_prd_key").alias("product"), F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").alias("sales"),
        F.count_if(costable).alias("costable_lines"),
        F.sum(F.when(costable, F.col("sls_quantity"))).alias("costable_quantity"),
        F.sum(F.when(costable, F.col("sls_sales"))).alias("costable_sales"),
    )
    valid = (fold("prd_key") == F.col("product")) & (F.col("prd_start_dt") <= F.col("order_date"))
    valid &= F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("order_date"))
    version = F.max(F.struct("prd_start_dt", "prd_id", "prd_line", "prd_cost")).alias("version")
    costed = daily.join(versions, valid, "left").groupBy(*daily.columns).agg(version)
    cost = F.col("costable_quantity") * F.col("version.prd_cost")
    return costed.groupBy(F.trunc("order_date", "month").alias("order_month"), F.col("version.prd_line").alias("product_line")).agg(
        F.sum("lines").alias("line_count"),
        _money_sum("sales").alias("sales_amount"),
        F.sum(F.when(F.col("version.prd_cost").isNotNull(), F.col("costable_lines")).otherwise(0)).alias("costed_lines"),
        F.sum(cost).cast(MONEY_SUM).alias("cost_amount"),
        F.sum(F.col("costable_sales") - cost).cast(MONEY_SUM).alias("margin_amount"),
    )


def sales_totals_all_levels(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales by order month, category and country with every subtotal and the grand total.

    ``by_month``, ``by_category`` and ``by_country`` tell which columns a row is split by; NULL is also an ordinary value of a
    split column.  A customer counts once at every level.  So that no level has to gather its customers, one row of
    each customer is marked per month, per category and overall; marks add up as lines and amounts do.  A customer has one country.
    """
    lines = enrich(fact, products, "product_key", "product_key", ["category"])
    bought = lines.groupBy("customer_key", F.trunc("order_date", "month").alias("order_month"), "category").agg(
        F.count(F.lit(1)).alias("lines"), _money_sum("sales_amount").alias("amount")
    )
    known = F.col("customer_key").isNotNull()

    def first_within(*columns: str) -> Column:
        rows = Window.partitionBy("customer_key", *columns).orderBy("order_month", "category")
        return (known & (F.row_number().over(rows) == 1)).cast("bigint")

    marks = {
        "_both": known.cast("bigint"), "_month": first_within("order_month"),
        "_category": first_within("category"), "_overall": first_within(),
    }
    split = ["order_month", "category", "country"]
    cells = enrich(bought, customers, "customer_key", "customer_key", ["country"]).withColumns(marks).groupBy(*split).agg(
        F.sum("lines").alias("lines"), _money_sum("amount").alias("amount"), *[F.sum(mark).alias(mark) for mark in marks]
    )
    by_month, by_category, by_country = (F.grouping(c) == 0 for c in split)
    customer_count = F.when(by_month & by_category, F.sum("_both")).when(by_month, F.sum("_month"))
    return cells.cube(*split).agg(
        by_month.alias("by_month"), by_category.alias("by_category"), by_country.alias("by_country"),
        F.sum("lines").alias("line_count"),
        customer_count.when(by_category, F.sum("_category")).otherwise(F.sum("_overall")).alias("customer_count"),
        _money_sum("amount").alias("sales_amount"),
    ).select("by_month", "by_category", "by_country", *split, "line_count", "customer_count", "sales_amount")


def sales_reconciliation(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """Per order, why its revenue in the fact differs from what was sent; orders without a difference in their lines are absent.

    ``cleaned`` has silver sales lines with the amount sent as ``raw_sales``.  A line is repeated in the fact for every
    current product row of its number, so counting these rows replaces building the fact.
    """
    matches = products.groupBy(fold("product_number").alias("_number")).agg(F.count(F.lit(1)).alias("_rows"))
    lines = cleaned.join(matches, fold("sls_prd_key") == F.col("_number"), "left").withColumn("_rows", F.coalesce("_rows", F.lit(1)))

    def total(amount) -> Column:
        return F.coalesce(F.sum(amount).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))

    money = F.coalesce("sls_sales", F.lit(0))
    orders = lines.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        total(F.col("raw_sales")).alias("raw_amount"),
        F.count_if(~F.col("sls_sales").eqNullSafe(F.col("raw_sales"))).alias("repaired_lines"),
        total(money).alias("_clean"),
        F.sum(F.col("_rows") - 1).alias("extra_lines"),
        total(money * (F.col("_rows") - 1).cast("decimal(9,0)")).alias("extra_amount"),
    )
    return orders.where("repaired_lines > 0 OR extra_lines > 0").select(
        "order_number", "raw_amount", "repaired_lines",
        (F.col("_clean") - F.col("raw_amount")).cast(MONEY_SUM).alias("repair_amount"),
        "extra_lines", "extra_amount",
        (F.col("_clean") + F.col("extra_amount")).cast(MONEY_SUM).alias("gold_amount"),
    )


def customer_key_typos(sent: DataFrame, known: DataFrame) -> DataFrame:
    """Unknown ERP numbers with the customer numbers that are one typing error away.

    ``sent`` has the ERP numbers (``erp_number``, ``in_demographics``), repeated or not; ``known`` the distinct ``customer_number``.
    A ``candidate_count`` of 1 marks a clear correction.
    """
    numbers = sent.where("erp_number IS NOT NULL").groupBy("erp_number").agg(
        F.bool_or("in_demographics").alias("in_demographics"), F.bool_or(~F.col("in_demographics")).alias("in_locations")
    )
    unmatched = numbers.join(known, F.col("erp_number") == F.col("customer_number"), "left_anti")
    pairs = one_error_pairs(unmatched.select("erp_number"), known)
    candidates = F.count(F.lit(1)).over(Window.partitionBy("erp_number"))
    return pairs.join(unmatched, "erp_number").select(
        "erp_number", "customer_number", "in_demographics", "in_locations", candidates.alias("candidate_count")
    )


def monthly_sales_forecast(monthly: DataFrame, test_year: int) -> DataFrame:
    """Expected sales per category and month of ``test_year`` and the year after it.

    ``monthly`` has ``order_month``, ``category`` and ``sales_amount``, as ``sales_by_month_category`` gives them.  A forecast is the mean of
    two figures from the years before its own: the average of the same month over three years, which follows the seasons, and
    the median month of two years, which single large orders do not move.  Months without sales count as 0.  The first year's
    forecasts come with the actual sales, as a test of the method; categories without sales before it are left out.
    """
    known = monthly.where(F.col("category").isNotNull() & (F.year("order_month") <= test_year))
    months = F.expr(f"sequence(DATE '{test_year - 3}-01-01', DATE '{test_year + 1}-12-01', INTERVAL 1 MONTH)")
    every = known.where(F.year("order_month") < test_year).select("category").distinct().select("category", F.explode(months).alias("order_month"))
    sales = every.join(known, ["category", "order_month"], "left").select(
        "category", "order_month", F.coalesce("sales_amount", F.lit(0)).cast(MONEY_SUM).alias("sales")
    )
    found = []
    for year in (test_year, test_year + 1):
        past = sales.where(F.year("order_month").between(year - 3, year - 1)).withColumn("sales", F.col("sales").cast("double"))
        season = past.groupBy("category", F.month("order_month").alias("month")).agg(F.avg("sales").alias("season"))
        level = past.where(F.year("order_month") >= year - 2).groupBy("category").agg(F.median("sales").alias("level"))
        expected = season.join(level, "category").select("category", "month", F.greatest(F.lit(0.0), (F.col("season") + F.col("level")) / 2).alias("forecast"))
        actual = F.when(F.lit(year == test_year), F.col("sales")).alias("actual_amount")
        target = sales.where(F.year("order_month") == year).withColumn("month", F.month("order_month"))
        found.append(target.join(expected, ["category", "month"]).select("order_month", "category", "forecast", actual))
    return found[0].unionByName(found[1])
