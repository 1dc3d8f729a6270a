"""Landing tables: all text, one per batch folder and table name, replaced one by one.

A table's records lie under ``<target>/landing/<table_name>`` with its columns by
name.  What is landed together is one partition, sorted by folder, however many small
tables it holds.  A version counts once it stands in ``<target>/landing_versions`` with
its partition, so a stopped run is never seen, and what one run lands leaves all other
folders' tables as they are.  Earlier versions stay.

Columns that start with ``_`` say where a record comes from; no header column can,
since normalised names start with a letter or with ``_`` and a digit.
"""

from __future__ import annotations

import os
import time
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.util import side_by_side

VERSIONS_SCHEMA = "table_name string, folder string, version string, seq long, columns array<string>"
ORIGIN_SCHEMA = "_file string, _line long, _version string, _folder string, _seq long"


def replace_tables(spark: SparkSession, target: str, files: DataFrame, records: DataFrame) -> None:
    """Land ``records`` as the new versions of the tables that ``files`` names.

    ``files`` has one row per landed file: folder, table_name, version, columns.
    ``records`` has folder, table_name, version, file_name, line_no and ``cells`` in
    the order of the table's columns.  A file without records empties its table.
    Versions of one table that are landed together count in the order of their names.
    """
    seq = time.time_ns()
    tables = files.select("table_name", "columns").distinct().collect()  # one row per table name

    def land(table) -> None:
        named = [F.get("cells", F.lit(i)).alias(name) for i, name in enumerate(table["columns"])]
        (records.where(F.col("table_name") == table["table_name"])
         .select(*named, F.col("file_name").alias("_file"), F.col("line_no").alias("_line"),
                 F.col("version").alias("_version"), F.col("folder").alias("_folder"))
         .sortWithinPartitions("_folder", "_version")
         .write.parquet(os.path.join(target, "landing", table["table_name"], f"_seq={seq}")))

    side_by_side([partial(land, table) for table in tables])
    (files.select("table_name", "folder", "version", F.lit(seq).alias("seq"), "columns")
     .write.mode("append").parquet(os.path.join(target, "landing_versions")))


def landed_versions(spark: SparkSession, target: str) -> DataFrame:
    """Every version of every landing table: table_name, folder, version, seq, columns."""
    try:
        return spark.read.schema(VERSIONS_SCHEMA).parquet(os.path.join(target, "landing_versions"))
    except AnalysisException:
        return spark.createDataFrame([], VERSIONS_SCHEMA)


def current_versions(spark: SparkSession, target: str) -> DataFrame:
    """The version of each folder's table that counts now."""
    latest = F.max_by(F.struct("version", "columns", "seq"), F.struct("seq", "version")).alias("latest")
    return (landed_versions(spark, target).groupBy("table_name", "folder").agg(latest)
            .select("table_name", "folder", "latest.version", "latest.columns", "latest.seq"))


def read_table(spark: SparkSession, target: str, table_name: str, columns: list[str] | None = None,
               folder: str | None = None) -> DataFrame:
    """A landing table as it stands now, of one batch folder or of all: ``_folder, _file,
    _line`` and its text columns, or those asked for.  A column that it lacks is null."""
    current = current_versions(spark, target).where(F.col("table_name") == table_name)
    if folder is not None:
        current = current.where(F.col("folder") == folder)
    held = list(dict.fromkeys(c for r in current.select("columns").distinct().collect() for c in r["columns"]))
    wanted = columns or held
    schema = ", ".join([*(f"`{c}` string" for c in held), ORIGIN_SCHEMA])
    try:
        rows = spark.read.schema(schema).parquet(os.path.join(target, "landing", table_name))
    except AnalysisException:  # nothing but headers has ever landed
        rows = spark.createDataFrame([], schema)
    counts = current.select(F.col("version").alias("_version"), F.col("folder").alias("_folder"),
                            F.col("seq").alias("_seq"))
    return rows.join(counts, ["_seq", "_version", "_folder"], "left_semi").select(
        "_folder", "_file", "_line", *[F.col(c) if c in held else F.lit(None).cast("string").alias(c) for c in wanted])
