"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return around.where("b > a").join(least, "a").select(F.col("root").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("root"))
    moved = edges.join(least, "b").where("a != root").select(F.col("root").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(least.select(F.col("root").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)`` with ``a < b``.

    The component is the smallest node reachable; that node itself has no row.
    Alternates the two star steps, each a join with pre-aggregated minima, until
    every edge points at its component; the number of rounds grows with the logarithm of the
    size of a component.  Each round is written down, so a lost executor costs one round.
    """
    state = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        # Unchanged edges mean that all are stars.  Order-free fingerprint of the set.
        summary = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        state = summary
