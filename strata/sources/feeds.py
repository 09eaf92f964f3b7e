"""Reading comma-separated extract files by field position.

The extracts follow the source system's export rules: one header line per
file, every comma splits fields, quote characters are ordinary data, an
empty field or the text ``\\N`` is missing, missing trailing fields are
missing, extra fields are ignored, and one carriage return ending a line is
not data.  A value that is not valid for its column's type is missing too.

Two inputs are supported:

* a *lines table* with one row per text line (``file_name``, ``line_no``,
  ``line``), as extracts are often landed; line 1 of each file is the header;
* a folder of extract files, read with Spark's text source.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import materialize

NULL_TEXT = "\\N"

_FORMATS = {
    T.DateType: r"^\d{4}-\d{2}-\d{2}$",
    T.TimestampType: r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    T.TimestampNTZType: r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
}
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)


def strip_line_end(line: Column) -> Column:
    """Drop one carriage return that ends the line."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - F.lit(1))).otherwise(line)


def _typed(raw: Column, dtype: T.DataType, empty_as_zero: bool) -> Column:
    missing = raw.isNull() | (raw == F.lit("")) | (raw == F.lit(NULL_TEXT))
    if isinstance(dtype, T.StringType):
        return F.when(~missing, raw)
    given = ~missing
    if isinstance(dtype, tuple(_FORMATS)):
        # A cast alone would also read partial dates such as "2011".
        given = given & raw.rlike(next(f for t, f in _FORMATS.items() if isinstance(dtype, t)))
    value = F.when(given, raw).try_cast(dtype)
    if empty_as_zero and isinstance(dtype, _NUMERIC):
        return F.when(raw == F.lit(""), F.lit(0).cast(dtype)).otherwise(value)
    return value


def split_fields(line: Column, sep: str = ",", strip_cr: bool = True) -> Column:
    """The fields of a line: every ``sep`` splits, quotes are data, empty trailing
    fields are kept.  One carriage return ending the line is dropped unless
    ``strip_cr`` is off (as a load splitting at LF only would keep it)."""
    text = strip_line_end(line) if strip_cr else line
    return F.split(text, _regex_literal(sep), -1)


def typed_fields(
    df: DataFrame,
    schema: T.StructType,
    fields_col: str = "fields",
    empty_as_zero: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Map an array of field texts onto the columns of ``schema`` by position.

    Field i fills column i; missing fields are NULL and extra fields ignored.
    ``empty_as_zero`` follows the source database's load rule, where an empty
    numeric field becomes 0 instead of NULL (``\\N`` stays NULL).  Columns named
    in ``keep`` are carried along in front.
    """
    fields = F.col(fields_col)
    cols = [
        _typed(F.try_element_at(fields, F.lit(i + 1)), f.dataType, empty_as_zero).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return df.select(*[F.col(k) for k in keep], *cols)


def parse_fields(
    df: DataFrame,
    schema: T.StructType,
    line_col: str = "line",
    sep: str = ",",
    empty_as_zero: bool = False,
    keep: tuple[str, ...] = (),
    strip_cr: bool = True,
) -> DataFrame:
    """Split each line of ``df`` into the columns of ``schema`` by position
    (see ``split_fields`` and ``typed_fields``)."""
    split = df.select(*[F.col(k) for k in keep], split_fields(F.col(line_col), sep, strip_cr).alias("_strata_fields"))
    return typed_fields(split, schema, "_strata_fields", empty_as_zero, keep)


def field_issues(line: Column, schema: T.StructType) -> Column:
    """What a load of ``line`` into ``schema`` pads, drops or turns into NULL.

    An array of ``(issue, column_name, value)``: ``missing_fields`` with the first column
    left without a field, ``extra_fields`` with the text beyond the last column, and one
    ``invalid_value`` per field that its column's type cannot hold.
    """
    fields, n = split_fields(line), len(schema)
    sent = F.size(fields)

    def issue(name: str, column: Column, value: Column) -> Column:
        return F.struct(F.lit(name).alias("issue"), column.cast("string").alias("column_name"), value.cast("string").alias("value"))

    names = F.array(*[F.lit(c) for c in schema.names])
    beyond = F.array_join(F.slice(fields, n + 1, F.greatest(sent - n, F.lit(0))), ",")
    found = [
        F.when(sent < n, issue("missing_fields", F.try_element_at(names, sent + 1), F.lit(None))),
        F.when(sent > n, issue("extra_fields", F.lit(None), beyond)),
    ]
    for i, column in enumerate(schema.fields):
        raw = F.try_element_at(fields, F.lit(i + 1))
        if not isinstance(column.dataType, T.StringType):
            lost = ~raw.isin("", NULL_TEXT) & _typed(raw, column.dataType, False).isNull()
            found.append(F.when(lost, issue("invalid_value", F.lit(column.name), raw)))
    return F.array_compact(F.array(*found))


def load_warnings(lines: DataFrame, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """One row per issue (see ``field_issues``) of a lines table, read once for all feeds."""
    issues = F.lit(None)
    for feed, schema in schemas.items():
        issues = F.when(F.col("feed") == feed, field_issues(F.col("line"), schema)).otherwise(issues)
    data = lines.where(F.col("line_no") > 1)
    return data.select("file_name", "line_no", "feed", F.explode(issues).alias("found")).select("file_name", "line_no", "feed", "found.*")


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def parse_lines(
    lines: DataFrame,
    schema: T.StructType,
    feed: str | None = None,
    empty_as_zero: bool = False,
    sep: str = ",",
    strip_cr: bool = True,
) -> DataFrame:
    """Rows of the extract files held in a lines table.

    ``lines`` has ``file_name``, ``line_no`` (1-based) and ``line``; an optional
    ``feed`` column selects one feed.  Line 1 of every file is the header and is
    skipped; every other line gives exactly one row, whatever its content.
    """
    data = lines
    if feed is not None:
        data = data.where(F.col("feed") == F.lit(feed))
    data = data.where(F.col("line_no") > F.lit(1))
    return parse_fields(data, schema, sep=sep, empty_as_zero=empty_as_zero, strip_cr=strip_cr)


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines (headers removed) of the extract files below ``path``.

    Lines end at LF only, so a carriage return before it stays in the line and
    is dropped by the field parser, exactly as for a lines table.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
        )
    )
    return lines_without_headers(raw)


def lines_without_headers(raw: DataFrame) -> DataFrame:
    """Drop the first line of each file from text-source rows that carry
    ``file_name``, ``_block`` (split start) and ``line``, in one pass with no shuffle.

    A file's first split (block start 0) begins with its header, and a split's
    rows arrive in file order within a partition, so the header is the first
    row of each file seen with block start 0.  The filter is defined inside
    this function so that it is shipped to the executors by value.
    """

    def drop_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[str] = set()
        for pdf in batches:
            starts = pdf.loc[pdf["_block"].eq(0), "file_name"]
            headers = starts.index[~starts.duplicated() & ~starts.isin(seen)]
            seen.update(starts.unique())
            yield pdf.drop(index=headers)[["file_name", "line"]]

    return raw.mapInPandas(drop_headers, schema="file_name string, line string")


def read_feed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    empty_as_zero: bool = False,
    strip_cr: bool = True,
) -> DataFrame:
    """Read the extract files below ``path`` by field position into ``schema``."""
    return parse_fields(file_lines(spark, path), schema, sep=sep, empty_as_zero=empty_as_zero, strip_cr=strip_cr)


def read_extract_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the extract files of any feed below ``folder``, traceable to its place.

    ``file_name`` is the path below the folder, ``line_no`` the line's position in the file (the header, line 1, is left
    out), and ``fields`` its fields as sent (see ``split_fields``).

    Large files are read in blocks by many tasks.  Each line is stored with its position in its task; the lines in a file's
    earlier blocks, one number per block, are then added.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    placed = read.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"), F.col("value").alias("line"),
    )
    placed = materialize(placed, "placed-lines")
    blocks = placed.groupBy("file", "block").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    starts = blocks.select("file", "block", (before + 1 - F.col("first")).alias("shift"))
    numbered = placed.join(starts, ["file", "block"]).withColumn("line_no", F.col("position") + F.col("shift"))
    # File paths are URIs, in which a plus sign stands for itself.
    whole = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    name = F.substring(whole, F.locate(root, whole) + len(root.rstrip("/")) + 1, F.length(whole))
    return numbered.where("line_no > 1").select(name.alias("file_name"), "line_no", split_fields(F.col("line")).alias("fields"))
