"""Column-level rules: each function maps Columns to a Column built from
Spark's built-in expressions, so it stays inside whole-stage codegen."""

from strata.functions.dates import load_time, null_after, parse_int_date, to_date
from strata.functions.money import repaired_amount, repaired_price
from strata.functions.text import (
    first_known,
    fold,
    map_codes,
    remove_chars,
    split_prefix,
    split_rest,
    strip_prefix,
    trim_spaces,
)

__all__ = [
    "first_known",
    "fold",
    "load_time",
    "map_codes",
    "null_after",
    "parse_int_date",
    "remove_chars",
    "repaired_amount",
    "repaired_price",
    "split_prefix",
    "split_rest",
    "strip_prefix",
    "to_date",
    "trim_spaces",
]
