"""Reports over the six landing tables of the lending library.

These are the checks a data team runs on each delivery before and after a
typed load: counts, null and blank profiles, widths, key uniqueness, key and
reference violations, and a one-line health score per table.  Every function
takes ``(spark, folder)`` where ``folder`` holds ``<table>.parquet`` files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.casts import try_date
from quayside.operators import integrity as ig
from quayside.operators import profile as pf
from quayside.operators.util import union_all
from quayside.session import work_folder
from quayside.sources.tables import read_landing, read_table
from quayside.spec import ISSUED_STATUS, LIBRARY_FOREIGN_KEYS, LIBRARY_TABLES


def _landing(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_landing(spark, folder)


# ------------------------------------------------------------- profiles

def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each landing table, every row counted."""
    return pf.for_tables(pf.row_count, _landing(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing column's stored type, its table's rows and its true nulls."""
    return pf.for_tables(pf.null_profile, _landing(spark, folder))


def column_max_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Longest untrimmed value and non-null count of every landing column."""
    return pf.for_tables(pf.max_lengths, _landing(spark, folder))


def blank_cells_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Blank, space-padded and literal-NULL values per landing column."""
    return pf.for_tables(pf.blank_cells, _landing(spark, folder))


def all_null_columns(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Landing columns that hold only true nulls.

    Each table is also written to ``out`` (by default a new folder under the
    shared checkpoint root) without those columns, as the cleaned export is.
    """
    tables = _landing(spark, folder)
    out = out or work_folder(spark, "without_null_columns")
    for name, df in tables.items():
        pf.drop_all_null_columns(df).write.mode("overwrite").parquet(os.path.join(out, name))
    return pf.for_tables(pf.all_null_columns, tables)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row and null counts with estimated distinct values per column."""
    return pf.approx_profiles(_landing(spark, folder))


# ------------------------------------------------------------- keys

def _per_key(spark: SparkSession, folder: str, fn) -> DataFrame:
    tables = _landing(spark, folder)
    return union_all([fn(tables[s.name], s.name, s.key) for s in LIBRARY_TABLES])


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct primary key values against row counts, per table."""
    return _per_key(spark, folder, ig.key_uniqueness)


def approx_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct primary key values with exact row counts.

    The six key columns are read as one union and sketched by a single
    grouped aggregate (one HyperLogLog++ sketch per table)."""
    tables = _landing(spark, folder)
    return ig.approx_key_uniqueness_all(
        {s.name: (tables[s.name], s.key) for s in LIBRARY_TABLES})


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null and repeated primary key values of the six tables."""
    return _per_key(spark, folder, ig.primary_key_violations)


def duplicate_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys split into exact repeats and conflicting versions."""
    return _per_key(spark, folder, ig.duplicate_key_groups)


# ------------------------------------------------------------- references

def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan child values of the five foreign keys, with their row counts."""
    return ig.foreign_key_violations(_landing(spark, folder), LIBRARY_FOREIGN_KEYS)


def foreign_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Checked, null, orphan rows and orphan values per foreign key."""
    return ig.foreign_key_summary(_landing(spark, folder), LIBRARY_FOREIGN_KEYS)


def fk_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan values that match a parent key when case and trailing spaces
    are ignored - likely typing variants rather than missing parents."""
    tables = _landing(spark, folder)
    parts = []
    for child, fk in LIBRARY_FOREIGN_KEYS:
        orphans = ig.foreign_key_orphans(tables[child], fk.column, tables[fk.parent],
                                         fk.parent_column)
        parts.append(ig.near_matches(orphans, tables[fk.parent], fk.parent_column)
                     .select(F.lit(fk.name).alias("constraint_name"), "child_key",
                             "parent_key", "n"))
    return union_all(parts)


LOAN_FLAGS = {
    "FK_issued_status_members": "member_missing",
    "FK_issued_status_books": "book_missing",
    "FK_issued_status_employees": "employee_missing",
}


def loans_blocking_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with a member, book or staff reference that has no parent."""
    tables = {n: read_table(spark, folder, n)
              for n in ("issued_status", "members", "books", "employees")}
    loans = tables["issued_status"].select("issued_id", "issued_member_id", "issued_book_isbn",
                                           "issued_emp_id")
    flagged = ig.missing_reference_flags(loans, ISSUED_STATUS.foreign_keys, tables, LOAN_FLAGS)
    flags = list(LOAN_FLAGS.values())
    return flagged.where(F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2]))


def _returns_and_loans(spark: SparkSession, folder: str):
    return read_table(spark, folder, "return_status"), read_table(spark, folder, "issued_status")


def return_loan_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every return with ``matched``: is its loan id among the loans?"""
    returns, loans = _returns_and_loans(spark, folder)
    return ig.flag_matches(returns, "issued_id", loans, "issued_id")


def return_loan_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Returns whose loan id is found against those not found."""
    return ig.match_counts(return_loan_flags(spark, folder))


def orphan_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Whole return rows whose loan id is not among the loans."""
    flagged = return_loan_flags(spark, folder)
    return flagged.where(~F.col("matched")).drop("matched")


def orphan_return_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The loan ids cited by orphan returns, one per orphan return row."""
    return orphan_returns(spark, folder).select("issued_id")


# ------------------------------------------------------------- lengths

def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 declared text limits: values over each and the longest value."""
    tables = _landing(spark, folder)
    return union_all([ig.length_violations(tables[s.name], s) for s in LIBRARY_TABLES])


# ------------------------------------------------------------- preview

def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a deterministic order (all columns, nulls last).

    Spark plans ``orderBy().limit()`` as a top-k: each partition keeps its
    best ``n`` rows and only those are merged.
    """
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n)


def preview_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The first five loans ordered by all columns, issued_id first."""
    loans = read_table(spark, folder, "issued_status")
    return preview(loans, 5, ["issued_id", "issued_member_id", "issued_book_name",
                              "issued_date", "issued_book_isbn", "issued_emp_id"])


def returns_before_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Returns dated before their loan was issued - a temporal integrity check.

    Both dates use the safe conversion; a return is compared with the
    earliest issue date among the loan rows sharing its exact loan id (loans
    are reduced to one row per id first, so repeated loans never multiply a
    return).  One row per such return row: return_id, issued_id, issued_date,
    return_date, days_early.
    """
    returns, loans = _returns_and_loans(spark, folder)
    first_issue = (loans.where(F.col("issued_id").isNotNull())
                   .groupBy("issued_id").agg(F.min(try_date(F.col("issued_date")))
                                             .alias("issued_date")))
    r = returns.select("return_id", "issued_id", try_date(F.col("return_date")).alias("return_date"))
    joined = r.join(first_issue, "issued_id")
    return (joined.where(F.col("return_date") < F.col("issued_date"))
            .select("return_id", "issued_id", "issued_date", "return_date",
                    F.datediff("issued_date", "return_date").alias("days_early")))


def duplicate_rows_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per landing table, as a file loaded twice leaves them."""
    tables = _landing(spark, folder)
    return union_all([ig.repeated_rows(tables[s.name], s.name, s.key) for s in LIBRARY_TABLES])


def discover_references(spark: SparkSession, folder: str) -> DataFrame:
    """Which landing columns refer to which others, declared or not, by their common values."""
    return ig.shared_values(_landing(spark, folder))
