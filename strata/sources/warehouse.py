"""Warehouse storage: one folder per layer, one Parquet table per name.

A full load replaces a table whole (truncate and insert).  Dated loads and streams add to
it: each load has a folder of its own below the table's, so repeating a load replaces its
rows and nothing else.  Published views are session views, and the load audit is an
append-only table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import BRONZE, GOLD, SILVER
from strata.session import move_folder

# Known tables by layer; one without data files reads as empty.
TABLES = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}


def _count_rows_written(df: DataFrame, write) -> int:
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def has_rows_written(spark: SparkSession, path: str) -> bool:
    """True when the table's folder holds data files; a load that failed while writing leaves none."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path, "*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return any(not f.getPath().getName().startswith(("_", ".")) for f in found or ())


def read_rows(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every row of the table at ``path``, from full loads and from added ones."""
    reader = spark.read.option("recursiveFileLookup", "true")
    return (reader.schema(schema) if schema else reader).parquet(path)


def put_load(df: DataFrame, path: str, load: str) -> None:
    """Add ``df`` to the table at ``path`` as the load named ``load``.

    A load of that name that is already there is replaced, so a load that was interrupted
    can be run again.  Read the table with ``read_rows``.
    """
    df.write.mode("overwrite").parquet(f"{path}/{load}")


def put_loads(df: DataFrame, path: str, loads: Sequence[str]) -> None:
    """``put_load`` for the loads ``load=<name>`` of several ``loads`` in one write; column ``load`` names each row's."""
    nothing = df.drop("load").limit(0)
    for load in loads:
        if has_rows_written(df.sparkSession, f"{path}/load={load}"):
            put_load(nothing, path, f"load={load}")  # the new load may have no rows to replace the old ones with
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path)


class ColumnMismatch(ValueError):
    """A result whose columns are not those of the table it should fill."""

    def __init__(self, path: str, columns: Sequence[str], offered: Sequence[str]):
        self.missing = sorted(set(columns) - set(offered))
        self.unknown = sorted(set(offered) - set(columns))
        super().__init__(f"columns do not match the table {path}: missing {self.missing}, unknown {self.unknown}")


def full_refresh(df: DataFrame, path: str, columns: Sequence[str] | None = None, partition_by: Sequence[str] = ()) -> int:
    """Replace the table at ``path`` with ``df``, stored by ``partition_by``, and return the rows written.

    Columns are matched by name and written in the table's order, which is that of
    ``columns`` or else of the table's present contents; other columns are an error, and
    the table then stays as it was.  The old contents are removed before the new ones are
    written, so a load that fails while writing leaves the table empty, never half old and half
    new, and can simply be run again.
    """
    spark = df.sparkSession
    if columns is None and has_rows_written(spark, path):
        # Columns that the table is stored by are in its folder names only.
        columns = dict.fromkeys([*read_rows(spark, path).columns, *partition_by])
    columns = list(columns or df.columns)
    if sorted(columns) != sorted(df.columns):
        raise ColumnMismatch(path, columns, df.columns)
    return _count_rows_written(df.select(*columns), lambda d: d.write.mode("overwrite").partitionBy(*partition_by).parquet(path))


def append_rows(df: DataFrame, path: str) -> int:
    """Append ``df`` to the table at ``path`` and return the rows written."""
    return _count_rows_written(df, lambda d: d.write.mode("append").parquet(path))


def publish_view(df: DataFrame, name: str) -> None:
    """Expose ``df`` under ``name``, replacing an earlier view of that name."""
    df.createOrReplaceTempView(name)


@dataclass(frozen=True)
class Warehouse:
    """Table locations of one warehouse below ``root``.

    ``sources`` maps a layer to an existing folder holding one
    ``<name>.parquet`` per table; such a layer is read in place and never
    written.
    """

    root: str
    sources: Mapping[str, str] = field(default_factory=dict)

    def path(self, layer: str, name: str) -> str:
        if layer in self.sources:
            return f"{self.sources[layer].rstrip('/')}/{name}.parquet"
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @property
    def audit_path(self) -> str:
        return f"{self.root.rstrip('/')}/audit/load_audit"

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        """Every row of table ``name`` in ``layer``."""
        path = self.path(layer, name)
        if layer in self.sources or name not in TABLES.get(layer, {}):
            return read_rows(spark, path)
        if not has_rows_written(spark, path):
            return spark.createDataFrame([], TABLES[layer][name])
        return read_rows(spark, path, TABLES[layer][name])

    def exists(self, spark: SparkSession, layer: str, name: str) -> bool:
        return table_exists(spark, self.path(layer, name))

    def _writable(self, layer: str, name: str) -> str:
        if layer in self.sources:
            raise ValueError(f"layer {layer!r} is a read-only source folder")
        return self.path(layer, name)

    def replace(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace a table; one of the known tables takes exactly its own columns."""
        known = TABLES.get(layer, {}).get(name)
        return full_refresh(df, self._writable(layer, name), known.names if known else None)

    def rewrite(self, spark: SparkSession, layer: str, name: str, change: Callable[[DataFrame], DataFrame]) -> int:
        """Replace a table with ``change`` of its own rows and return the rows written.

        The new rows are written beside the table first, then their folder is moved into the emptied table, so every row
        is written once.  If that breaks off, the next rewrite starts from them, so run that before anything else is
        loaded into the table.
        """
        path, beside = self._writable(layer, name), f"{self.root.rstrip('/')}/rewrites/{layer}/{name}"
        if table_exists(spark, f"{beside}/_SUCCESS") and (
            not table_exists(spark, f"{path}/_SUCCESS") or self.read(spark, layer, name).isEmpty()
        ):
            self._move_in(spark, beside, layer, name)
        rows = _count_rows_written(change(self.read(spark, layer, name)), lambda d: d.write.mode("overwrite").parquet(beside))
        self._move_in(spark, beside, layer, name)
        return rows

    def _move_in(self, spark: SparkSession, beside: str, layer: str, name: str) -> None:
        self.replace(spark.read.parquet(beside).limit(0), layer, name)
        move_folder(spark, beside, f"{self.path(layer, name)}/rewritten")

    def add(self, df: DataFrame, layer: str, name: str, loads: Sequence[str]) -> int:
        """Add the rows of some loads (see ``put_loads``) and return the rows the table then holds."""
        put_loads(df, self._writable(layer, name), loads)
        return self.read(df.sparkSession, layer, name).count()


def read_table(spark: SparkSession, warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    """Every row of a warehouse table of a given layer."""
    return warehouse.read(spark, layer, name)
