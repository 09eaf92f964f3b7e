"""DataFrame-level cleansing operators.  None of them changes the row count
or shuffles; each is one projection of built-in expressions."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import functions as sf
from strata.schemas import UNKNOWN


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove outer U+0020 spaces from text columns; NULL stays NULL."""
    return df.withColumns({c: sf.trim_spaces(c) for c in cols})


def decode(
    df: DataFrame,
    col: str,
    mapping: Mapping[str, str],
    out: str | None = None,
    default: str = UNKNOWN,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Decode ``col`` through a code table into ``out`` (``col`` itself by default)."""
    return df.withColumn(
        out or col, sf.map_codes(col, mapping, default=default, keep_unmapped=keep_unmapped)
    )


def split_key(
    df: DataFrame,
    col: str,
    prefix_col: str,
    rest_col: str | None = None,
    prefix_len: int = 5,
    rest_from: int = 7,
) -> DataFrame:
    """Split a compound key: characters 1..prefix_len (dashes made underscores)
    go to ``prefix_col``; the key from ``rest_from`` on goes to ``rest_col``."""
    return df.withColumns(
        {
            prefix_col: sf.split_prefix(col, prefix_len),
            rest_col or col: sf.split_rest(col, rest_from),
        }
    )


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()}
    )


def to_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the time of day from date-time columns."""
    return df.withColumns({c: sf.to_date(c) for c in cols})


def parse_int_dates(df: DataFrame, cols: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Turn yyyyMMdd integer columns into dates; ``{source: output}`` or names."""
    pairs = cols.items() if isinstance(cols, Mapping) else ((c, c) for c in cols)
    return df.withColumns({dst: sf.parse_int_date(src) for src, dst in pairs})


def repair_measures(
    df: DataFrame,
    amount: str,
    quantity: str,
    price: str,
    amount_out: str | None = None,
    price_out: str | None = None,
    repair_nonpositive: bool = True,
    repair_price: bool = True,
) -> DataFrame:
    """Repair a line's amount from quantity and price, and its price from amount and
    quantity.  Both read the raw values: they are computed in one projection."""
    new = {
        amount_out or amount: sf.repaired_amount(
            amount, quantity, price, repair_nonpositive=repair_nonpositive
        )
    }
    if repair_price:
        new[price_out or price] = sf.repaired_price(amount, quantity, price)
    return df.withColumns(new)


def strip_prefix(df: DataFrame, col: str, prefix: str, out: str | None = None) -> DataFrame:
    """Remove one leading ``prefix`` (any case) from ``col``."""
    return df.withColumn(out or col, sf.strip_prefix(col, prefix))


def remove_chars(df: DataFrame, col: str, chars: str, out: str | None = None) -> DataFrame:
    """Delete every occurrence of the given characters from ``col``."""
    return df.withColumn(out or col, sf.remove_chars(col, chars))


def null_after(df: DataFrame, col: str, as_of: _dt.datetime, out: str | None = None) -> DataFrame:
    """NULL out values of ``col`` later than ``as_of``."""
    return df.withColumn(out or col, sf.null_after(col, as_of))


def first_known(df: DataFrame, out: str, cols: Iterable[str], unknown: str = UNKNOWN) -> DataFrame:
    """``out`` = the first of ``cols`` that is neither NULL nor ``unknown``."""
    return df.withColumn(out, sf.first_known(*cols, unknown=unknown))


def stamp_load_time(df: DataFrame, as_of: _dt.datetime, col: str = "dwh_create_date") -> DataFrame:
    """Add the run's load time to every row."""
    return df.withColumn(col, sf.load_time(as_of))
