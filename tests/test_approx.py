"""Approximate reports stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from strata import tasks


def test_profile_distinct_estimates(spark, sf01):
    prof = {(r.table_name, r.column_name): r for r in tasks.bronze_profile_approx(spark, sf01).collect()}
    for (table, column), r in prof.items():
        df = tasks.source(spark, sf01, table)
        exact = df.agg(F.count(F.lit(1)), F.count(F.when(F.col(column).isNull(), 1)), F.countDistinct(column)).first()
        assert (r.row_count, r.null_count) == (exact[0], exact[1])
        assert abs(r.distinct_estimate - exact[2]) <= 0.05 * exact[2] + 1e-9, (table, column)


def test_monthly_active_customers(spark, sf01):
    got = {r.order_month: r for r in tasks.monthly_active_customers_approx(spark, sf01).collect()}
    sales = tasks.cleaned(spark, sf01, "crm_sales_details").where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()
    )
    exact = sales.groupBy(F.trunc("sls_order_dt", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("sls_cust_id").alias("d")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        assert got[r.m].line_count == r.n
        assert abs(got[r.m].active_customers - r.d) <= 0.05 * r.d


def test_amount_quantiles_are_actual_amounts_near_their_rank(spark, sf01):
    got = {r.category: r for r in tasks.sales_amount_quantiles_approx(spark, sf01).collect()}
    fact, products, _ = tasks.star_schema(spark, sf01)
    joined = fact.where(F.col("sales_amount").isNotNull()).join(
        products.select("product_key", "category"), "product_key", "left"
    )
    amounts: dict = {}
    for r in joined.select("category", F.col("sales_amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.category, []).append(r.a)
    assert set(amounts) == set(got)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cat].line_count == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (cat, q)
