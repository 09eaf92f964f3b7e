"""Amount and price repair of sales lines.

Both rules read the *raw* amount, quantity and price, so they must be
evaluated side by side in one projection, never one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repaired_amount(
    amount: Column | str,
    quantity: Column | str,
    price: Column | str,
    repair_nonpositive: bool = True,
) -> Column:
    """quantity * |price| when the amount is NULL, not positive (optional) or differs
    from that product; else the amount.  A comparison with NULL is no difference."""
    a, q, p = _col(amount), _col(quantity), _col(price)
    expected = q * F.abs(p)
    bad = a.isNull() | (a != expected)
    if repair_nonpositive:
        bad = a.isNull() | (a <= F.lit(0)) | (a != expected)
    return F.when(bad, expected).otherwise(a).try_cast(MONEY)


def repaired_price(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """amount / quantity, rounded half-up to two places, when the price is NULL or not
    positive (NULL when quantity is 0 or NULL); else the price."""
    a, q, p = _col(amount), _col(quantity), _col(price)
    derived = F.round(F.try_divide(a, q), 2)
    return F.when(p.isNull() | (p <= F.lit(0)), derived).otherwise(p).try_cast(MONEY)
