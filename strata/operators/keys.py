"""Dense surrogate keys computed in parallel.

A global ``row_number() OVER (ORDER BY ...)`` moves every row into one task.
Instead, rows are range-partitioned on the sort order (Spark samples the
boundaries), sorted within each partition and given their position there.
The positions are written to shared scratch storage, and the running sum of the
per-partition counts (one number per partition) is added to them.  The result equals
the global numbering and does not depend on the input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

_POS = "_strata_pos"
_PART = "_strata_part"
_TIE = "_strata_tie"
# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row's position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def dense_key(df: DataFrame, out: str, order_by: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..N without gaps, in ``order_by`` order.

    Rows that tie on the whole sort order are interchangeable and get
    consecutive keys in an arbitrary order.
    """
    # A random last sort column spreads rows that tie on the whole order (for
    # example many copies of one row) over several range partitions.  The draw is
    # written down first: a retried task must not move a row across a boundary.
    tied = materialize(df.withColumn(_TIE, F.rand(seed=17)), "ties")
    return number_rows(tied, out, [*order_by, F.col(_TIE).asc()], partitions).drop(_TIE)


def number_rows(stored: DataFrame, out: str, order_by: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``dense_key`` for a table that reads the same every time, with an order free of large ties."""
    ranged = stored.repartitionByRange(partitions, *order_by) if partitions else stored.repartitionByRange(*order_by)
    positioned = ranged.sortWithinPartitions(*order_by).withColumn(_POS, F.monotonically_increasing_id())
    # Counting and numbering must see the same assignment, also after a lost executor.
    positioned = materialize(positioned, "positions")
    part = F.shiftrightunsigned(F.col(_POS), _POSITION_BITS).cast("int")
    local = F.col(_POS).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One number per partition.  As constants they need no join, so Spark still knows the table's size.
    counts = dict(positioned.groupBy(part.alias(_PART)).agg(F.count(F.lit(1))).collect())
    before = [0, *accumulate(counts.get(i, 0) for i in range(max(counts, default=0)))]
    offset = F.element_at(F.expr(f"array({', '.join(f'{n}L' for n in before)})"), part + 1)
    return positioned.withColumn(out, offset + local + F.lit(1)).drop(_POS)
