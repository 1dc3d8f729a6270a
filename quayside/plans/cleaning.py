"""The cleaning export: profile, check, convert strictly, export and recount.

The job reads the six landing tables and removes no rows.  It first writes
its reports (row counts, column types and nulls, return-to-loan matches,
key uniqueness).  It then checks the strict date rule on the three date
columns; one failing value anywhere fails the whole job before anything is
exported.  Otherwise the dates are converted, phone numbers stay text as
read, each table is exported as CSV and read back to prove the counts hold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.casts import strict_iso_date, strict_iso_date_fails
from quayside.operators import integrity as ig
from quayside.operators import profile as pf
from quayside.operators.util import count_where, union_all
from quayside.session import work_folder
from quayside.sources.csv_files import export_csv, read_csv_folder
from quayside.sources.tables import read_landing
from quayside.spec import LIBRARY_TABLES

# Columns the cleaning step converts strictly to dates.
STRICT_DATE_COLUMNS = {"members": ("reg_date",), "issued_status": ("issued_date",),
                       "return_status": ("return_date",)}


def write_reports(tables: dict[str, DataFrame], out: str) -> None:
    """The checks the cleaning step reports before converting anything."""
    reports = {
        "row_counts": pf.for_tables(pf.row_count, tables),
        "column_profile": pf.for_tables(pf.null_profile, tables),
        "return_loan_matches": ig.match_counts(ig.flag_matches(
            tables["return_status"], "issued_id", tables["issued_status"], "issued_id")),
        "key_uniqueness": union_all([ig.key_uniqueness(tables[s.name], s.name, s.key)
                                     for s in LIBRARY_TABLES if s.name in tables]),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(os.path.join(out, "reports", name))


def strict_failures(tables: dict[str, DataFrame]) -> int:
    """Number of date values the strict conversion would reject (one
    aggregate row per table reaches the driver)."""
    total = 0
    for table, cols in STRICT_DATE_COLUMNS.items():
        row = tables[table].agg(*[count_where(strict_iso_date_fails(F.col(c))).alias(c)
                                  for c in cols]).first()
        total += sum(row[c] for c in cols)
    return total


def converted(df: DataFrame, table: str) -> DataFrame:
    """Strict date conversion for the table's date columns; all else as read."""
    cols = STRICT_DATE_COLUMNS.get(table, ())
    return df.select(*[strict_iso_date(F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def clean_folder(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Run the cleaning export on ``tables`` into ``out``; one row per table:
    table_name, n_rows, n_exported, status ('exported' or 'failed')."""
    write_reports(tables, out)
    counts = {r["table_name"]: r["n_rows"]
              for r in spark.read.parquet(os.path.join(out, "reports", "row_counts")).collect()}
    ok = strict_failures(tables) == 0
    rows = []
    for name, df in tables.items():
        n_exported = 0
        if ok:
            path = os.path.join(out, "cleaned", name)
            conv = converted(df, name)
            export_csv(conv, path)
            n_exported = read_csv_folder(spark, path, conv.schema).count()
        rows.append((name, counts[name], n_exported, "exported" if ok else "failed"))
    return spark.createDataFrame(
        rows, "table_name string, n_rows bigint, n_exported bigint, status string")


def clean_export_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The cleaning export over the landing tables in ``folder``."""
    out = out or work_folder(spark, "clean_export")
    return clean_folder(spark, read_landing(spark, folder), out)


def roundtrip_counts(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Export each table as CSV, read it back and compare row counts."""
    back = {}
    for name, df in tables.items():
        path = os.path.join(out, name)
        export_csv(df, path)
        back[name] = read_csv_folder(spark, path, df.schema)
    return pf.reconcile_counts(tables, back)


def export_roundtrip_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Round trip of the six landing tables through CSV folders."""
    out = out or work_folder(spark, "export_roundtrip")
    return roundtrip_counts(spark, read_landing(spark, folder), out)
