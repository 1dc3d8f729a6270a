"""Reports on converting landing text to typed values.

The typed load turns unconvertible money and dates into nulls without
failing; these reports list and count those values so they are not lost
silently, and check the strict date rule of the cleaning export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.casts import (is_blank, strict_iso_date_fails, try_date, try_money)
from quayside.operators import integrity as ig
from quayside.operators import profile as pf
from quayside.operators.util import count_where, union_all
from quayside.plans.loads import load_all
from quayside.sources.tables import read_landing, read_table
from quayside.spec import DECIMAL, LIBRARY, LIBRARY_FOREIGN_KEYS, LIBRARY_TABLES

# The typed columns of the library, by the rule that converts them.
MONEY_COLUMNS = (("employees", "salary"), ("books", "rental_price"))
DATE_COLUMNS = (("members", "reg_date"), ("issued_status", "issued_date"),
                ("return_status", "return_date"))


def _converter(table: str, column: str):
    kind = LIBRARY[table].column(column).kind
    return try_money if kind == DECIMAL else try_date


def cast_fails(c: Column, convert) -> Column:
    """Present, non-blank text that the safe conversion still turns into null."""
    return c.isNotNull() & ~is_blank(c) & convert(c).isNull()


def failing_values(df: DataFrame, table: str, column: str, fails: Column) -> DataFrame:
    """Rows where ``fails`` holds: table_name, row_key, column_name, value."""
    return df.where(fails).select(F.lit(table).alias("table_name"),
                                  F.col(df.columns[0]).alias("row_key"),
                                  F.lit(column).alias("column_name"),
                                  F.col(column).alias("value"))


def _cast_failures(spark: SparkSession, folder: str, columns) -> DataFrame:
    parts = []
    for table, column in columns:
        df = read_table(spark, folder, table)
        parts.append(failing_values(df, table, column,
                                    cast_fails(F.col(column), _converter(table, column))))
    return union_all(parts)


def decimal_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Money values that are present but cannot be converted."""
    return _cast_failures(spark, folder, MONEY_COLUMNS)


def date_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Date values that are present but cannot be converted."""
    return _cast_failures(spark, folder, DATE_COLUMNS)


def cast_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed column: rows split into null, blank, failed and converted."""
    parts = []
    for table, column in MONEY_COLUMNS + DATE_COLUMNS:
        df = read_table(spark, folder, table)
        c = F.col(column)
        convert = _converter(table, column)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            count_where(c.isNull()).alias("n_null"),
            count_where(is_blank(c)).alias("n_blank"),
            count_where(cast_fails(c, convert)).alias("n_failed"),
            count_where(convert(c).isNotNull()).alias("n_converted"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "n_rows", "n_null", "n_blank", "n_failed", "n_converted"))
    return union_all(parts)


def strict_date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Date values that would make the strict ``yyyy-MM-dd`` conversion fail."""
    parts = []
    for table, column in DATE_COLUMNS:
        df = read_table(spark, folder, table)
        parts.append(failing_values(df, table, column, strict_iso_date_fails(F.col(column))))
    return union_all(parts)


def loaded_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, rows and nulls of every typed column after the load."""
    loaded = load_all(read_landing(spark, folder))
    return pf.for_tables(pf.null_profile, loaded)


def data_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One health line per landing table.

    Rows, null keys, rows with a repeated key, rows with an orphan reference,
    rows over a length limit, and unconvertible money or date values.
    """
    tables = read_landing(spark, folder)
    child_fks = {}
    for child, fk in LIBRARY_FOREIGN_KEYS:
        child_fks.setdefault(child, []).append(fk)
    parts = []
    for spec in LIBRARY_TABLES:
        df = tables[spec.name]
        keys = ig.duplicate_key_rows(df, spec.key)
        fks = tuple(child_fks.get(spec.name, ()))
        if fks:
            flags = {fk.name: f"_miss_{i}" for i, fk in enumerate(fks)}
            flagged = ig.missing_reference_flags(df, fks, tables, flags)
            any_orphan = F.lit(False)
            for f in flags.values():
                any_orphan = any_orphan | F.col(f)
        else:
            flagged, any_orphan = df, F.lit(False)
        fail_count = F.lit(0).cast("bigint")
        for col in spec.typed_columns:
            convert = try_money if col.kind == DECIMAL else try_date
            fail_count = fail_count + count_where(cast_fails(F.col(col.name), convert))
        row_stats = flagged.agg(
            F.count(F.lit(1)).alias("n_rows"),
            count_where(any_orphan).alias("n_orphan_rows"),
            count_where(ig.over_limit_any(spec)).alias("n_long_rows"),
            fail_count.alias("n_cast_failures"))
        zero = F.lit(0).cast("bigint")
        parts.append(row_stats.select(F.lit(spec.name).alias("table_name"), "n_rows",
                                      zero.alias("n_null_keys"),
                                      zero.alias("n_duplicate_key_rows"), "n_orphan_rows",
                                      "n_long_rows", "n_cast_failures"))
        parts.append(keys.select(F.lit(spec.name).alias("table_name"), zero.alias("n_rows"),
                                 "n_null_keys", "n_duplicate_key_rows",
                                 zero.alias("n_orphan_rows"), zero.alias("n_long_rows"),
                                 zero.alias("n_cast_failures")))
    cols = ("n_rows", "n_null_keys", "n_duplicate_key_rows", "n_orphan_rows", "n_long_rows",
            "n_cast_failures")
    return (union_all(parts).groupBy("table_name")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in cols]))
