"""Sharding along a Hilbert curve.

Several metadata columns are quantised into a small grid by their own quantiles,
rows are ordered by the position of their grid cell on a Hilbert curve, and the
ordered rows are cut into runs of equal length.  Neighbours on the curve are
neighbours in every dimension, so each shard covers a small box of the metadata
space and a reader that filters on any of the columns can skip most shards.
Everything is a built-in DataFrame function.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.keys import number_rows
from strata.session import materialize

_CURVE, _ROW, _POSITION = "_curve", "_curve_row", "_curve_position"


def hilbert_index(cell: Sequence[int], bits: int) -> int:
    """Position on the Hilbert curve of a grid cell with ``bits`` bits per dimension."""
    x = list(cell)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(x)):
            if x[i] >> level & 1:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[i]) & below
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flips ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | (value ^ flips) >> level & 1
    return index


def _measure(docs: DataFrame, name: str) -> Column:
    """A column as a number in the column's own order; of texts, the first seven bytes."""
    if isinstance(docs.schema[name].dataType, T.StringType):
        head = F.substring(F.hex(F.encode(F.col(name), "UTF-8")), 1, 14)
        return F.conv(F.rpad(head, 14, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def curve_position(docs: DataFrame, dimensions: Sequence[str], bits: int = 4) -> Column:
    """The Hilbert index of each row's cell; boundaries are quantiles over all rows.

    Dimensions are numeric or text columns; nulls share the lowest cell of theirs.
    """
    cells = 1 << bits
    steps = [i / cells for i in range(1, cells)]
    measures = [_measure(docs, name) for name in dimensions]
    bounds = docs.agg(*[F.percentile_approx(m, steps, 2000).alias(str(i)) for i, m in enumerate(measures)]).first()
    code = F.lit(0)
    for measure, found in zip(measures, bounds):
        passed = [F.when(measure >= b, 1).otherwise(0) for b in sorted(set(found or []))]
        code = code * cells + sum(passed, F.lit(0))
    curve = [hilbert_index(cell, bits) for cell in product(range(cells), repeat=len(dimensions))]
    return F.element_at(F.expr(f"array({', '.join(map(str, curve))})"), code + 1)


def shard_by_curve(docs: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 4) -> DataFrame:
    """All columns of ``docs`` plus ``shard`` (0 to ``shards - 1``) and ``slot`` within it.

    Row counts of the shards differ by one at most; slots run from 0 without gaps in
    curve order.  Equal rows may lie in different shards, so a hot value spreads over
    as many shards as it fills.  Columns of the input named ``shard`` or ``slot``
    are replaced.  An empty table gives an empty result.
    """
    stored = materialize(docs.drop("shard", "slot").withColumn(_ROW, F.monotonically_increasing_id()), "shard-input")
    placed = stored.withColumn(_CURVE, curve_position(stored, dimensions, bits))
    order = [F.col(_CURVE).asc(), F.col(_ROW).asc()]
    total = stored.count()
    position = F.col(_POSITION) - 1
    numbered = number_rows(placed, _POSITION, order)
    # Integer arithmetic: the first position of shard s is ceil(s * total / shards).
    shard = F.expr(f"({_POSITION} - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"(({_POSITION} - 1) * {shards} div {max(total, 1)} * {total} + {shards - 1}) div {shards}")
    return numbered.select(
        *[c for c in stored.columns if c != _ROW], shard.cast("int").alias("shard"), (position - first).alias("slot")
    )
