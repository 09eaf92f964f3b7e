"""Generic DataFrame -> DataFrame operators used to build the warehouse."""

from strata.operators.cleanse import (
    decode,
    fill_nulls,
    first_known,
    null_after,
    parse_int_dates,
    remove_chars,
    repair_measures,
    split_key,
    stamp_load_time,
    strip_prefix,
    to_dates,
    trim_columns,
)
from strata.operators.filters import current_versions, drop_missing_keys, project
from strata.operators.history import close_versions, latest_per_key, next_value, type2_history
from strata.operators.joins import enrich
from strata.operators.keys import dense_key

__all__ = [
    "close_versions",
    "current_versions",
    "decode",
    "dense_key",
    "drop_missing_keys",
    "enrich",
    "fill_nulls",
    "first_known",
    "latest_per_key",
    "next_value",
    "null_after",
    "parse_int_dates",
    "project",
    "remove_chars",
    "repair_measures",
    "split_key",
    "stamp_load_time",
    "strip_prefix",
    "to_dates",
    "trim_columns",
    "type2_history",
]
