"""Profiles of tables and columns: counts, nulls, blanks, widths, distincts.

Each function takes one table and returns long-form rows (one per column),
computed in a single aggregate pass over the table.  The ``*_tables``
variants union the per-table results for a dict of tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.casts import is_blank, trim_spaces
from quayside.operators.util import count_where, per_column_rows, union_all


def _tc(table_name: str, column_name: str) -> list[Column]:
    return [F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name")]


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: stored type, the table's row count and true nulls."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    n_rows = F.count(F.lit(1))
    rows = [F.struct(*_tc(table_name, c), F.lit(types[c]).alias("data_type"),
                     n_rows.alias("n_rows"), count_where(F.col(c).isNull()).alias("n_null"))
            for c in df.columns]
    return per_column_rows(df, rows)


def max_lengths(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: longest value in code points (untrimmed; 0 if none) and
    the number of non-null values."""
    rows = [F.struct(*_tc(table_name, c),
                     F.coalesce(F.max(F.length(F.col(c))), F.lit(0)).cast("int").alias("max_len"),
                     F.count(F.col(c)).alias("n_values"))
            for c in df.columns]
    return per_column_rows(df, rows)


def blank_cells(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: values a trim-to-null step would change.

    n_blank: empty after trimming spaces; n_padded: non-blank with a leading
    or trailing space; n_null_word: the word NULL after trimming, any case.
    """
    def padded(c: Column) -> Column:
        return ~is_blank(c) & (c.startswith(" ") | c.endswith(" "))

    rows = [F.struct(*_tc(table_name, c),
                     count_where(is_blank(F.col(c))).alias("n_blank"),
                     count_where(padded(F.col(c))).alias("n_padded"),
                     count_where(F.upper(trim_spaces(F.col(c))) == F.lit("NULL")).alias("n_null_word"))
            for c in df.columns]
    return per_column_rows(df, rows)


def all_null_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Columns whose every value is a true null (none for an empty table)."""
    rows = [F.struct(*_tc(table_name, c), F.count(F.col(c)).alias("_values"),
                     F.count(F.lit(1)).alias("_rows"))
            for c in df.columns]
    return (per_column_rows(df, rows)
            .where((F.col("_rows") > 0) & (F.col("_values") == 0))
            .select("table_name", "column_name"))


def long_values(df: DataFrame, table_name: str) -> DataFrame:
    """The table unpivoted inside each task: table_name, column_name, value."""
    return df.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns])))


def approx_profiles(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact row and null counts with a HyperLogLog++ distinct estimate for
    every column of every table.

    All tables are unpivoted (inside each task) into one stream of
    (table, column, value) and aggregated per column, so each column keeps
    one sketch, only partial sketches are shuffled, and one aggregate serves
    every table.  With ``rsd=0.01`` the estimate's relative standard
    deviation is 1%, so a 5% tolerance is five deviations; small columns are
    counted nearly exactly.  Every column gets a row, also for empty tables.
    """
    long = union_all([long_values(df, name) for name, df in tables.items()])
    stats = long.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(F.col("value").isNull()).alias("n_null"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
    spark = next(iter(tables.values())).sparkSession
    names = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"))
        for t, df in tables.items() for c in df.columns])))
    return names.join(stats, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"))


def approx_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """:func:`approx_profiles` for one table."""
    return approx_profiles({table_name: df}, rsd)


def for_tables(fn, tables: dict[str, DataFrame], **kwargs) -> DataFrame:
    """Apply a per-table profile to every table and union the results."""
    return union_all([fn(df, name, **kwargs) for name, df in tables.items()])


def reconcile_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the same tables at two points: table_name, n_before,
    n_after, ok.  A table missing on one side counts 0 there."""
    zero = F.lit(0).cast("bigint")
    parts = [row_count(df, n).select("table_name", F.col("n_rows").alias("n_before"),
                                     zero.alias("n_after")) for n, df in before.items()]
    parts += [row_count(df, n).select("table_name", zero.alias("n_before"),
                                      F.col("n_rows").alias("n_after")) for n, df in after.items()]
    return (union_all(parts).groupBy("table_name")
            .agg(F.sum("n_before").cast("bigint").alias("n_before"),
                 F.sum("n_after").cast("bigint").alias("n_after"))
            .withColumn("ok", F.col("n_before") == F.col("n_after")))


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """``df`` without the columns that are null in every row.

    The counts are one small aggregate row read on the driver; an empty
    table keeps all of its columns.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_v{i}") for i, c in enumerate(df.columns)]).first()
    if counts["_rows"] == 0:
        return df
    keep = [c for i, c in enumerate(df.columns) if counts[f"_v{i}"] > 0]
    return df.select(*keep)


# ------------------------------------------------------------------ widths

# Landing width sizing: pad the observed length by 30%, never below 50
# characters, then round up to the first of these widths; longer is unbounded.
WIDTH_STEPS = (50, 100, 255, 500, 1000, 2000, 4000)
WIDTH_PAD_NUM, WIDTH_PAD_DEN = 13, 10
WIDTH_MIN = 50


def recommended_width(max_len: Column) -> Column:
    """Landing text width for a longest value, null meaning unbounded."""
    m = F.greatest(F.coalesce(max_len, F.lit(0)), F.lit(1))
    p = F.greatest(F.floor(m * WIDTH_PAD_NUM / WIDTH_PAD_DEN), F.lit(WIDTH_MIN))
    out = F.lit(None).cast("int")
    for step in reversed(WIDTH_STEPS):
        out = F.when(p <= step, F.lit(step)).otherwise(out)
    return out.cast("int")
