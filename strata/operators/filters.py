"""Row filters and projections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_missing_keys(df: DataFrame, key: str, zero_is_missing: bool = False) -> DataFrame:
    """Drop rows whose ``key`` is NULL (and 0 too with ``zero_is_missing``).

    The predicate is a plain column filter, so Spark pushes it into the
    Parquet scan.
    """
    cond = F.col(key).isNotNull()
    if zero_is_missing:
        cond = cond & (F.col(key) != F.lit(0))
    return df.where(cond)


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep the versions that have no end date."""
    return df.where(F.col(end_col).isNull())


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{source: output}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
