"""Exact deduplication with a separate path for very frequent texts.

Texts are compared by the SHA-256 of their normalised form.  A Misra-Gries
summary (``freqItems``) names every digest that may hold more than ``support`` of
all rows.  Those few digests are counted exactly, and their winners are broadcast,
so that their rows are settled where they lie; only rows of rarer digests are
shuffled.  Everything is a built-in DataFrame function.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: the number of rows and the row that stays."""
    last = F.max(F.struct("id", "row"))
    return rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), last.alias("winner"))


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.005) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z.  The row with the
    largest id stays; a null id loses to any other, and of rows that repeat the
    largest id exactly one is ``kept``.  Other input columns are ignored.  An empty
    table gives an empty result.

    ``support`` is the share of rows from which a text is handled as frequent.  At
    most ``1 / support`` texts can reach it, which bounds the broadcast.
    """
    digest = F.unhex(F.sha2(ascii_lower(F.col(text_col)), 256))
    rows = materialize(
        docs.select(F.col(id_col).alias("id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row")),
        "digests",
    )
    # The summary misses no frequent digest but may name rare ones too; both are counted exactly.
    named = rows.select(F.hex("digest").alias("named")).freqItems(["named"], support)
    named = named.select(F.explode("named_freqItems").alias("named")).select(F.unhex("named").alias("digest"))
    frequent = F.broadcast(materialize(_winners(rows.join(F.broadcast(named), "digest", "left_semi")), "frequent-digests"))
    rare = rows.join(frequent, "digest", "left_anti")
    settled = rows.join(frequent, "digest").unionByName(rare.join(_winners(rare), "digest"))
    return settled.select(
        F.col("id").alias(id_col),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
