"""Pairs of keys that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _neighbourhood(key: Column, whole: str, shortened: str) -> Column:
    """What a key may share with one that differs in a single character.

    That is the key without one character: together with its position if both keys have a character there, else
    alone, when it equals the other key as a whole.
    """

    def shared(how: str, position: Column, text: Column) -> Column:
        return F.struct(F.lit(how).alias("how"), position.alias("position"), text.alias("text"))

    def without(position: Column) -> Column:
        return F.concat(F.left(key, position - 1), F.substr(key, position + 1))

    positions = F.filter(F.sequence(F.lit(0), F.length(key)), lambda i: i > 0)
    replaced = F.transform(positions, lambda i: shared("replaced", i, without(i)))
    shorter = F.transform(F.array_distinct(F.transform(positions, without)), lambda text: shared(shortened, F.lit(0), text))
    return F.concat(replaced, shorter, F.array(shared(whole, F.lit(0), key)))


def one_error_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of ``left`` and ``right`` (one column each, distinct values) that become equal by replacing, inserting or deleting
    exactly one character.

    An equality join over the keys' neighbourhoods, not over all pairs.  As few keys share all but
    one character, no group is large.  A neighbourhood is many times as large as its key, which Spark's size estimate
    leaves out, so the join is told to shuffle: broadcast, the neighbourhoods would have to fit into the driver.
    """
    (a,), (b,) = left.columns, right.columns
    left = left.select(a, F.explode(_neighbourhood(F.col(a), "longer", "shorter")).alias("_shared"))
    right = right.select(b, F.explode(_neighbourhood(F.col(b), "shorter", "longer")).alias("_shared"))
    return left.join(right.hint("merge"), "_shared").where(F.col(a) != F.col(b)).select(a, b)
