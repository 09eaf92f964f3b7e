"""Row conservation and key invariants of a full build at sf0.01."""

from pyspark.sql import functions as F

from strata import tasks
from strata.functions.text import fold
from tests.helpers import bag


def test_layers_conserve_rows(spark, sf01):
    raw = {n: tasks.source(spark, sf01, n) for n in ("crm_cust_info", "crm_prd_info", "crm_sales_details",
                                                      "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")}
    for name, df in raw.items():
        built = tasks.cleaned(spark, sf01, name)
        if name == "crm_cust_info":
            assert built.count() == df.where(F.col("cst_id").isNotNull()).select("cst_id").distinct().count()
            assert built.where(F.col("cst_id").isNull()).count() == 0
        else:
            assert built.count() == df.count(), name

    fact, products, customers = tasks.star_schema(spark, sf01)
    for dim, key in ((products, "product_key"), (customers, "customer_key")):
        stats = dim.agg(F.min(key), F.max(key), F.countDistinct(key), F.count(F.lit(1))).first()
        assert (stats[0], stats[1], stats[2]) == (1, stats[3], stats[3])

    sales = tasks.cleaned(spark, sf01, "crm_sales_details")
    matches = products.groupBy(fold("product_number").alias("k")).agg(F.count(F.lit(1)).alias("m"))

    def fact_rows(lines):
        joined = lines.join(matches, fold("sls_prd_key") == F.col("k"), "left")
        return joined.agg(F.sum(F.coalesce(F.col("m"), F.lit(1)))).first()[0] or 0

    assert fact.count() == fact_rows(sales)
    orphans = sales.join(customers, F.col("sls_cust_id") == F.col("customer_id"), "left_anti")
    assert fact.where(F.col("customer_key").isNull()).count() == fact_rows(orphans)


def test_gold_does_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            fact, products, customers = tasks.star_schema(spark, sf001)
            results.append([sorted(map(tuple, d.collect()), key=repr) for d in (fact, products, customers)])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_country_report_is_the_same_with_and_without_broadcast(spark, sf001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    broadcast = tasks.sales_by_country(spark, sf001).collect()
    spark.conf.set(threshold, "-1")
    try:
        shuffled = tasks.sales_by_country(spark, sf001).collect()
    finally:
        spark.conf.unset(threshold)
    assert bag(broadcast) == bag(shuffled)



def test_each_sale_links_to_at_most_one_customer_version(spark, sf01):
    linked = tasks.fact_sales_customer_version(spark, sf01)
    assert linked.count() == tasks.cleaned(spark, sf01, "crm_sales_details").count()
    versions = tasks.dim_customer_versions(spark, sf01)
    stats = versions.agg(F.min("customer_version_key"), F.max("customer_version_key"), F.count(F.lit(1))).first()
    assert (stats[0], stats[1]) == (1, stats[2])
    assert versions.where(F.col("is_current")).count() == versions.select("customer_id").distinct().count()
