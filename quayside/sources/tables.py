"""Access to landing tables stored as Parquet, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.spec import LIBRARY_TABLES, TableSpec


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table (all columns as stored)."""
    return spark.read.parquet(table_path(folder, name))


def read_landing(spark: SparkSession, folder: str,
                 specs: tuple[TableSpec, ...] = LIBRARY_TABLES) -> dict[str, DataFrame]:
    """Read the landing tables of ``specs`` from ``folder``, keyed by name."""
    return {s.name: read_table(spark, folder, s.name) for s in specs}


def table_stage(folder: str):
    """A staging function writing each frame as a Parquet table under
    ``folder`` and reading it back: the lineage is cut at a table on shared
    storage, so a lost executor re-reads it instead of re-parsing lines."""
    def stage(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)
    return stage
