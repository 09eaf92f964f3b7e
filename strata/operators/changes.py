"""What changed in a table between two loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14


def _checksums(table: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows and a checksum of all values per bucket of keys; the order of rows does not matter."""
    value = F.xxhash64(key, *columns).cast("decimal(38,0)")
    return table.groupBy(_bucket(key)).agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("checksum"))


def _bucket(key: str):
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket")


def table_changes(old: DataFrame, new: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` whose row differs: ``key``, ``change`` (added, removed or changed) and ``changed_columns``.

    Both tables hold a key once and have the same columns, of which those in ``ignore`` are not compared.  NULL equals
    NULL only.  Checksums of buckets of keys are compared first, and only rows in buckets that differ are joined, so a
    few changes in a large table move few rows.  Read both tables from storage, as each is read twice.
    """
    columns = [c for c in new.columns if c != key and c not in ignore]
    before, after = _checksums(old, key, columns), _checksums(new, key, columns)
    same = before.join(after, ["bucket", "rows", "checksum"]).select("bucket")

    def differing(table: DataFrame) -> DataFrame:
        keyed = table.select(_bucket(key), F.col(key).alias("key"), F.struct(*columns).alias("row"))
        return keyed.join(F.broadcast(same), "bucket", "left_anti")

    o, n = differing(old).alias("o"), differing(new).alias("n")
    both = o.join(n, F.col("o.key").eqNullSafe(F.col("n.key")), "full")
    added, removed = F.col("o.row").isNull(), F.col("n.row").isNull()
    differ = F.array_compact(F.array(*[F.when(~F.col(f"o.row.{c}").eqNullSafe(F.col(f"n.row.{c}")), F.lit(c)) for c in columns]))
    found = both.select(
        F.coalesce("n.key", "o.key").alias(key),
        F.when(added, "added").when(removed, "removed").otherwise("changed").alias("change"),
        F.when(added | removed, F.array().cast("array<string>")).otherwise(differ).alias("changed_columns"),
    )
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def count_changed_rows(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """Rows of ``old`` that ``new`` lacks, and rows of ``new`` that ``old`` lacks.

    Whole rows are compared, NULL equals NULL, and repeats count: three copies before and one after are two rows lacking.
    """
    signed = old.withColumn("_strata_n", F.lit(-1)).unionByName(new.withColumn("_strata_n", F.lit(1)))
    net = signed.groupBy(*old.columns).agg(F.sum("_strata_n").alias("net"))
    removed, added = net.agg(F.sum(F.greatest(-F.col("net"), F.lit(0))), F.sum(F.greatest("net", F.lit(0)))).first()
    return removed or 0, added or 0
