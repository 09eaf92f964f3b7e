"""Version operators: newest row per key, validity ranges and type-2 history.

A "newest row" filter is written as ``row_number() == 1`` so that Spark
plans a ``WindowGroupLimit`` on the map side: each task keeps one row per key
before the shuffle, which also defuses a hot key.  The next version of a key
is found through a parallel global numbering instead of a window, so a key
with very many versions is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import dense_key

_RN = "_strata_rn"
_POS = "_strata_position"


def latest_per_key(df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order_by`` (whole rows, unchanged)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def next_value(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column],
    value: str,
    out: str,
) -> DataFrame:
    """``out`` = ``value`` of the next row of the same key in ``order_by`` order
    (NULL for a key's last row): a ``lead`` that no hot key can overload.

    Rows are numbered 1..N in (key, order) order by ``dense_key``, which
    range-partitions on the whole order, so one key's rows spread over many
    tasks however many there are.  Each row then meets the row numbered one
    higher through an equi-join on that unique number, and takes its value
    when it belongs to the same key.  Rows tied on the whole order are
    interchangeable and are put in an arbitrary order.
    """
    key_cols = [f"_strata_key{i}" for i in range(len(keys))]
    keyed = df.withColumns({c: (F.col(k) if isinstance(k, str) else k) for c, k in zip(key_cols, keys)})
    order = [F.col(c).asc_nulls_first() for c in key_cols] + list(order_by)
    numbered = dense_key(keyed, _POS, order)
    following = numbered.select(
        (F.col(_POS) - 1).alias(_POS),
        *[F.col(c).alias(f"{c}_next") for c in key_cols],
        F.col(value).alias("_strata_next_value"),
    )
    same_key = None
    for c in key_cols:
        cond = F.col(c).eqNullSafe(F.col(f"{c}_next"))
        same_key = cond if same_key is None else same_key & cond
    joined = numbered.join(following, _POS, "left")
    return joined.withColumn(out, F.when(same_key, F.col("_strata_next_value"))).drop(
        _POS, "_strata_next_value", *key_cols, *[f"{c}_next" for c in key_cols]
    )


def close_versions(
    df: DataFrame,
    keys: Sequence[Column | str],
    start: str,
    end_out: str,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Give each version an end date: the day before the next version of the same
    key starts (``order_by`` defaults to the start, NULLs first).  The last version
    stays open (NULL).  Same-day versions give the earlier an end before its start;
    no history is validated.  Computed with ``next_value``, so neither a key with
    very many versions nor a large group of copies of one row sits in one task.
    """
    order = list(order_by) if order_by is not None else [F.col(start).asc_nulls_first()]
    with_next = next_value(df, keys, order, start, "_strata_next_start")
    return with_next.withColumn(end_out, F.date_sub(F.col("_strata_next_start"), 1)).drop("_strata_next_start")


def type2_history(
    df: DataFrame,
    key: str,
    valid_from: str,
    tiebreak: Sequence[Column],
    valid_to: str = "valid_to",
    current_flag: str = "is_current",
) -> DataFrame:
    """Type-2 history: one row per (key, valid_from) with a validity range.

    Rows with a NULL key or NULL ``valid_from`` are dropped; several rows on one
    date keep the first under ``tiebreak`` (limited map-side, shuffled on
    (key, date), so a hot key is spread and reduced first).  ``valid_to`` is the
    next later ``valid_from`` of the key minus a day, found with ``next_value``.
    """
    dated = df.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull())
    one_per_day = latest_per_key(dated, [key, valid_from], tiebreak)
    with_next = next_value(one_per_day, [key], [F.col(valid_from).asc()], valid_from, "_strata_next_from")
    return (
        with_next.withColumn(valid_to, F.date_sub(F.col("_strata_next_from"), 1))
        .withColumn(current_flag, F.col(valid_to).isNull())
        .drop("_strata_next_from")
    )
