"""Dense surrogate keys: 1..N without gaps, in order, whatever the partitioning."""

from pyspark.sql import functions as F

from strata.operators.keys import dense_key


def test_dense_in_order_with_nulls_and_many_partitions(spark):
    # Made-up ids: unique values, a NULL and a wide spread with clusters.
    ids = [None] + list(range(0, 3000, 7)) + [10**15 + i for i in range(50)] + [999]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(13)
    out = dense_key(df, "k", [F.col("id").asc_nulls_first()], partitions=9).collect()
    ordered = sorted(out, key=lambda r: r.k)
    assert [r.k for r in ordered] == list(range(1, len(ids) + 1))
    assert ordered[0].id is None
    values = [r.id for r in ordered[1:]]
    assert values == sorted(values)


def test_independent_of_input_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("id"), (F.col("id") % 3).alias("g"))
    order = [F.col("g").asc(), F.col("id").desc()]
    a = {(r.g, r.id): r.k for r in dense_key(df.repartition(3), "k", order).collect()}
    b = {(r.g, r.id): r.k for r in dense_key(df.repartition(17), "k", order, partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))


def test_ties_get_consecutive_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (1,)], "v int")
    out = sorted((r.k, r.v) for r in dense_key(df, "k", [F.col("v").asc()]).collect())
    assert out == [(1, 1), (2, 1), (3, 1), (4, 2)]
