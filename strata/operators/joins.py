"""Lookup joins.

Every lookup is a left outer equi-join: unmatched rows survive with NULLs,
NULL keys never match, and repeated lookup keys multiply rows.  Text keys
can be compared case-insensitively.  Spark chooses between a broadcast and a
shuffle by the lookup's size in bytes, and adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import fold


def join_key(c: str, ignore_case: bool) -> Column:
    return fold(c) if ignore_case else F.col(c)


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    cols: Sequence[str] | Mapping[str, str],
    ignore_case: bool = False,
    repeated_keys: bool = False,
) -> DataFrame:
    """Left-join ``lookup`` on ``left_key = right_key`` and add ``cols``.

    ``cols`` is a list of lookup columns or ``{lookup column: output name}``.
    Only the key and these columns of the lookup are read, so the join
    carries no unused data.

    Adaptive execution can split a skewed left side of a left join, but not a skewed
    lookup side.  With ``repeated_keys``, for lookups where one key may hold very
    many rows, the matches come from an inner join, of which both sides can be split, and
    the unmatched rows from an anti join against the distinct keys.
    """
    mapping = dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}
    rk = "_strata_rk"
    right = lookup.select(join_key(right_key, ignore_case).alias(rk), *[F.col(s).alias(d) for s, d in mapping.items()])
    same = join_key(left_key, ignore_case) == F.col(rk)
    if not repeated_keys:
        return df.join(right, same, "left").drop(rk)
    matched = df.join(right, same).drop(rk)
    unmatched = df.join(right.select(rk).distinct(), same, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
