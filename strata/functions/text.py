"""Text rules: trimming, code tables, key splitting and key conforming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import UNKNOWN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs, CR and no-break spaces stay."""
    return F.trim(_col(c))


def fold(c: Column | str) -> Column:
    """Case-folded form of a text key, used to compare, join, partition and sort keys
    that the warehouse treats as case-insensitive.  Accents stay significant."""
    return F.upper(_col(c))


def map_codes(
    c: Column | str,
    mapping: Mapping[str, str],
    default: str = UNKNOWN,
    keep_unmapped: bool = False,
) -> Column:
    """Decode a code column through ``mapping``.

    The match is on the space-trimmed, upper-cased value.  A value that matches
    no code gives ``default``; with ``keep_unmapped`` it is kept, trimmed, and only
    NULL or blank values give ``default``.  The result is never NULL.
    """
    trimmed = trim_spaces(c)
    probe = F.upper(trimmed)
    expr = None
    for code, label in mapping.items():
        cond = probe == F.lit(code.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if keep_unmapped:
        blank = trimmed.isNull() | (trimmed == F.lit(""))
        expr = F.when(blank, F.lit(default)) if expr is None else expr.when(blank, F.lit(default))
        return expr.otherwise(trimmed)
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def split_prefix(c: Column | str, length: int = 5, sep_from: str = "-", sep_to: str = "_") -> Column:
    """First ``length`` characters of a key, with ``sep_from`` turned into ``sep_to``."""
    return F.translate(F.substring(_col(c), 1, length), sep_from, sep_to)


def split_rest(c: Column | str, start: int = 7) -> Column:
    """The key from character ``start`` (1-based) on; '' when the key is shorter."""
    return F.substr(_col(c), F.lit(start))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any case; the rest keeps its case."""
    col = _col(c)
    return F.when(
        F.upper(col).startswith(prefix.upper()), F.substr(col, F.lit(len(prefix) + 1))
    ).otherwise(col)


def remove_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def first_known(*cols: Column | str, unknown: str = UNKNOWN) -> Column:
    """The first value that is neither NULL nor ``unknown``; else ``unknown``."""
    parts = [F.nullif(_col(c), F.lit(unknown)) for c in cols]
    return F.coalesce(*parts, F.lit(unknown))
