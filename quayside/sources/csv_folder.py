"""Folders of real CSV files: discovery and reading into the lines table.

``read_csv_lines`` turns files into the ``(file_path, line_no, line,
arrived_at)`` table that the record parser consumes, so a folder on storage
and a table of exported lines go through the same code.  Files are read by
Spark's text source with a line-feed separator (a carriage return stays on
its line, as the record rules expect), split into blocks like any large
file.  Line numbers are rebuilt without gathering a file into one task:
within one block the source keeps line order, so each line's position in
its block plus the line count of the file's earlier blocks gives its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id that hold the row index in a partition.
_ROW_BITS = 33


def _decoded(uri):
    """A file URI's path text, percent-decoding undone (a '+' stays a '+')."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def discover_csv(spark: SparkSession, folder: str, pattern: str = "*.csv",
                 recursive: bool = False) -> DataFrame:
    """Files of ``folder`` matching ``pattern``: file_path, file_name, bytes,
    modified.  Only file metadata is read; contents are never loaded."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(folder).withColumn("path", _decoded(F.col("path")))
    return files.select(F.col("path").alias("file_path"),
                        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
                        F.col("length").alias("bytes"),
                        F.col("modificationTime").alias("modified"))


def read_csv_lines(spark: SparkSession, folder: str, pattern: str = "*.csv",
                   recursive: bool = True, root: str | None = None) -> DataFrame:
    """Physical lines of the CSV files under ``folder``.

    ``file_path`` is made relative to ``root`` (default: ``folder``) so that
    batch folders read as ``<root-name>/<batch>/<file>``; ``arrived_at`` is
    the file's modification time.
    """
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(folder).select(
        _decoded(F.col("_metadata.file_path")).alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"))
    row = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    raw = raw.withColumn("_row", row)
    blocks = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    lines = raw.join(blocks.select("_path", "_block", "_first", "_offset"), ["_path", "_block"])
    base = (root or folder).rstrip("/")
    top = base.rsplit("/", 1)[-1]
    rel = F.concat(F.lit(top + "/"), F.regexp_replace(
        "_path", "^.*?" + _escape(base.split("://")[-1].lstrip("/")) + "/", ""))
    return lines.select(rel.alias("file_path"),
                        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
                        "line", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"))


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)
