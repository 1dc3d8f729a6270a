"""Conform a landing table (all text) to its declared typed schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.casts import number_text, try_date, try_money
from quayside.functions.names import dedupe_names, sanitize_name
from quayside.spec import DATE, DECIMAL, ColumnSpec, TableSpec


def conform_column(df: DataFrame, col: ColumnSpec) -> Column:
    """Landing text to the declared type: text passes through untouched,
    money and dates go through the safe conversions.  A column the landing
    table lacks becomes a typed null."""
    if col.name not in df.columns:
        return F.lit(None).cast(col.spark_type).alias(col.name)
    src = F.col(col.name).cast("string")
    if col.kind == DECIMAL:
        return try_money(src).alias(col.name)
    if col.kind == DATE:
        return try_date(src).alias(col.name)
    return src.alias(col.name)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the spec's columns, in spec order.

    Extra landing columns are ignored, text is never trimmed or cut (limits
    are checked separately), and no row is removed.
    """
    return df.select(*[conform_column(df, c) for c in spec.columns])


def as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast ``columns`` to text (null stays null).  Numbers are written without an
    exponent, and so that they read back as the same number; whole ones without a point."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in columns:
            if f.dataType.typeName() in ("double", "float"):
                double = c.cast("double") if f.dataType.typeName() == "double" else c.cast("string").cast("double")
                c = F.regexp_replace(number_text(double), r"\.0$", "")
            out.append(c.cast("string").alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename ``df``'s columns to safe, unique, lower-case identifiers.

    The names are run through the same Column rules as CSV headers (one tiny
    row of metadata), so tables and files are named alike.
    """
    names = df.sparkSession.range(1).select(
        F.array(*[F.lit(c) for c in df.columns]).alias("n"))
    new = names.select(dedupe_names(F.transform("n", sanitize_name)).alias("d")).first()["d"]
    return df.toDF(*new)
