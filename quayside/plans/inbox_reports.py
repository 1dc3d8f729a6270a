"""Reports over CSV export files held as lines (the inbox).

``lines`` tables have ``file_path``, ``line_no``, ``line`` and optionally
``arrived_at``.  These jobs discover the files, normalise their headers,
parse records, find malformed ones, apply the reject budget, size text
columns and infer column types - the checks to run on a delivery before it
is landed.  Every ``(spark, folder)`` job reads ``folder/raw_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.casts import trim_spaces
from quayside.functions.names import sanitize_name
from quayside.operators.profile import recommended_width
from quayside.session import work_folder
from quayside.sources import csv_lines as cl
from quayside.sources.tables import read_table, table_stage

# Reject budget per file: up to this many malformed records still load.
MAX_ERRORS = 50
# Records sampled per file by the landing width sizing.
SAMPLE_RECORDS = 50_000
# Counted files sit directly inside a batch folder: <root>/<batch>/<name>.
BATCH_FILE_PATTERN = r"^[^/]+/[^/]+/[^/]+$"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")


def parsed_inbox(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(headers, data records) of the inbox; its marked lines are written once to a
    new folder under the shared checkpoint root and everything reads them there."""
    stage = table_stage(work_folder(spark, "inbox"))
    return cl.split_parsed(cl.parse_all(read_lines(spark, folder), stage=stage))


# ---------------------------------------------------------------- headers

def header_columns(headers: DataFrame) -> DataFrame:
    """One row per header field: file_path, position, raw_name, column_name."""
    return headers.select(
        "file_path",
        F.posexplode(F.arrays_zip(F.col("raw_names").alias("raw_name"),
                                  F.col("column_names").alias("column_name"))))\
        .select("file_path", (F.col("pos") + 1).cast("int").alias("position"),
                F.coalesce(F.col("col.raw_name"), F.lit("")).alias("raw_name"),
                F.col("col.column_name").alias("column_name"))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Safe, unique, lower-case column names for every CSV file's header."""
    return header_columns(cl.parse_headers(read_lines(spark, folder)))


# ---------------------------------------------------------------- records

def parse_csv_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed record as text fields under normalised names."""
    _, data = parsed_inbox(spark, folder)
    return cl.long_values(data).drop("position")


def quarantine_rows(data: DataFrame) -> DataFrame:
    """Malformed data records with their raw text, for the reject log."""
    return data.where(~F.col("well_formed")).select(
        "file_path", "line_no", F.col("n_fields").cast("int").alias("n_fields"),
        F.col("n_expected").cast("int").alias("n_expected"),
        F.col("text").alias("raw_record"))


def quarantine_malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record whose field count differs from its header's."""
    _, data = parsed_inbox(spark, folder)
    return quarantine_rows(data)


def record_counts(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Per file: n_records, n_good, n_rejected (header-only files give 0s).

    Records are counted per file with map-side partial aggregation, so a
    file holding most of the records still costs one row per task.
    """
    counts = data.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("well_formed")).alias("n_good"))
    return (headers.select("file_path").join(counts, "file_path", "left")
            .select("file_path",
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    F.coalesce("n_good", F.lit(0)).cast("bigint").alias("n_good"),
                    (F.coalesce("n_records", F.lit(0)) - F.coalesce("n_good", F.lit(0)))
                    .cast("bigint").alias("n_rejected")))


def budget_status(n_rejected: Column, max_errors: int = MAX_ERRORS) -> Column:
    return F.when(n_rejected <= max_errors, F.lit("loaded")).otherwise(F.lit("failed"))


def load_status(headers: DataFrame, data: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """:func:`record_counts` with each file's ``status``, its lines cut because of a quote
    that is never closed (``n_cut``) and the first of them.  A cut header fails its file."""
    cut = headers.where("cut").select("file_path", F.lit(1).cast("bigint").alias("line_no")).unionByName(
        data.where("cut").select("file_path", "line_no"))
    cut = cut.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_cut"), F.min("line_no").alias("first_cut_line"))
    counts = record_counts(headers, data).join(headers.select("file_path", "cut"), "file_path")
    status = F.when(F.col("cut"), "failed").otherwise(budget_status(F.col("n_rejected"), max_errors))
    return (counts.withColumn("status", status).drop("cut").join(cut, "file_path", "left")
            .withColumn("n_cut", F.coalesce("n_cut", F.lit(0)).cast("bigint")))


def file_load_status(spark: SparkSession, folder: str, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Good and rejected records per CSV file and whether it loads."""
    headers, data = parsed_inbox(spark, folder)
    return load_status(headers, data, max_errors).drop("n_cut", "first_cut_line")


# ---------------------------------------------------------------- widths

def column_widths(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Longest field per file and header position, malformed records
    included, surplus fields ignored, 0 for a column without data."""
    fields = (data.select("file_path", "n_expected", F.posexplode("fields"))
              .where(F.col("pos") < F.col("n_expected"))
              .groupBy("file_path", (F.col("pos") + 1).cast("int").alias("position"))
              .agg(F.max(F.length(F.coalesce(F.col("col"), F.lit("")))).alias("_max")))
    cols = header_columns(headers).select("file_path", "position", "column_name")
    return (cols.join(fields, ["file_path", "position"], "left")
            .select("file_path", "position", "column_name",
                    F.coalesce("_max", F.lit(0)).cast("int").alias("max_len")))


def csv_column_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Longest value of each column of each CSV file over all data records."""
    headers, data = parsed_inbox(spark, folder)
    return column_widths(headers, data)


def sampled_column_widths(headers: DataFrame, data: DataFrame,
                          sample_records: int = SAMPLE_RECORDS) -> DataFrame:
    """Widths over each file's first ``sample_records`` data records."""
    return column_widths(headers, data.where(F.col("record_no") <= sample_records + 1))


def sampled_csv_column_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Longest value per column over the first 50,000 data records of each file."""
    headers, data = parsed_inbox(spark, folder)
    return sampled_column_widths(headers, data)


def recommend_landing_widths(spark: SparkSession, folder: str) -> DataFrame:
    """A text width per landing column from its sampled longest value."""
    return sampled_csv_column_widths(spark, folder).withColumn(
        "width", recommended_width(F.col("max_len")))


# ---------------------------------------------------------------- types

INT_PATTERN = r"^[+-]?[0-9]+\z"
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_missing_token(v: Column) -> Column:
    """Missing for type inference: null, empty or exactly ``NULL``."""
    return v.isNull() | (v == F.lit("")) | (v == F.lit("NULL"))


def inferred_types(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Per file and column: inferred_type and n_missing over well-formed records.

    bigint if every present value (trimmed) is a 64-bit integer, else double
    if every one is a decimal number, else boolean if every one is
    true/false, else string; a column with no present value is double.
    """
    vals = cl.long_values(data)
    t = trim_spaces(F.col("value"))
    present = ~is_missing_token(F.col("value"))
    is_int = t.rlike(INT_PATTERN) & t.try_cast("bigint").isNotNull()
    is_float = t.rlike(FLOAT_PATTERN)
    is_bool = F.lower(t).isin("true", "false")
    stats = vals.groupBy("file_path", "column_name").agg(
        F.count_if(~present).alias("n_missing"),
        F.count_if(present).alias("_n"),
        F.count_if(present & ~is_int).alias("_not_int"),
        F.count_if(present & ~is_float).alias("_not_float"),
        F.count_if(present & ~is_bool).alias("_not_bool"))
    cols = header_columns(headers).select("file_path", "position", "column_name")
    out = cols.join(stats, ["file_path", "column_name"], "left")
    kind = (F.when(F.coalesce("_n", F.lit(0)) == 0, F.lit("double"))
            .when(F.col("_not_int") == 0, F.lit("bigint"))
            .when(F.col("_not_float") == 0, F.lit("double"))
            .when(F.col("_not_bool") == 0, F.lit("boolean"))
            .otherwise(F.lit("string")))
    return out.select("file_path", "position", "column_name", kind.alias("inferred_type"),
                      F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"))


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type and missing count of each column of each CSV file."""
    headers, data = parsed_inbox(spark, folder)
    return inferred_types(headers, data).drop("position")


def read_inferred(headers: DataFrame, data: DataFrame,
                  overrides: dict[str, str] | None = None) -> DataFrame:
    """Well-formed values with their column's inferred type applied.

    Long form, since files differ in columns and types: file_path, line_no,
    column_name, inferred_type, value (text as read) and the typed value in
    the one of value_bigint / value_double / value_boolean / value_string
    that matches the type.  Missing values (null, empty, ``NULL``) are null.
    """
    types = inferred_types(headers, data).select("file_path", "column_name", "inferred_type")
    for name, kind in (overrides or {}).items():
        types = types.withColumn("inferred_type", F.when(F.col("column_name") == name,
                                                         F.lit(kind))
                                 .otherwise(F.col("inferred_type")))
    vals = cl.long_values(data).join(types, ["file_path", "column_name"])
    t = F.when(~is_missing_token(F.col("value")), trim_spaces(F.col("value")))
    ty = F.col("inferred_type")
    return vals.select(
        "file_path", "line_no", "column_name", "inferred_type", "value",
        F.when(ty == "bigint", t.try_cast("bigint")).alias("value_bigint"),
        F.when(ty == "double", t.try_cast("double")).alias("value_double"),
        F.when(ty == "boolean", F.lower(t) == F.lit("true")).alias("value_boolean"),
        F.when(ty == "string", F.when(~is_missing_token(F.col("value")), F.col("value")))
        .alias("value_string"))


def read_csv_inferred(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every CSV file read with NULL and empty as missing and each column
    cast to its inferred type (long form).

    Types need a full pass before any value is cast, so the parsed records
    are written once to ``work`` (by default a new folder under the shared
    checkpoint root) and both passes read that table.
    """
    stage = table_stage(work or work_folder(spark, "read_csv_inferred"))
    parsed = cl.parse_all(read_lines(spark, folder), stage=stage)
    return read_inferred(*cl.split_parsed(stage("_records", parsed)))


# ---------------------------------------------------------------- discovery

def file_catalog(lines: DataFrame, batch_file_pattern: str = BATCH_FILE_PATTERN) -> DataFrame:
    """Every file: folder, file_name, table_name, bytes, counted, clashes.

    Counted files sit directly in a batch folder and end in ``.csv``;
    ``clashes`` counts counted files of the same folder landing under the
    same table name.  Bytes are UTF-8 bytes of the lines plus a line feed
    each, summed with partial aggregation.
    """
    files = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"))
    folder_ = F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    files = files.select(
        "file_path", folder_.alias("folder"), name.alias("file_name"),
        sanitize_name(F.regexp_replace(name, r"\.csv$", "")).alias("table_name"), "bytes",
        (F.col("file_path").rlike(batch_file_pattern) & name.endswith(".csv")).alias("counted"))
    same = Window.partitionBy("folder", "table_name", "counted")
    return files.withColumn("clashes", F.count(F.lit(1)).over(same))


def discover_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files found directly in each batch folder, with table name,
    size and how many files of the folder share that table name."""
    cat = file_catalog(read_lines(spark, folder))
    return cat.where("counted").select("folder", "file_name", "table_name", "bytes", "clashes")


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Table names whose files arrive with differing normalised headers."""
    lines = read_lines(spark, folder)
    cat = file_catalog(lines).where("counted").select("file_path", "table_name")
    headers = cl.parse_headers(lines)
    sig = (headers.join(cat, "file_path")
           .groupBy("table_name", F.array_join("column_names", ",").alias("header"))
           .agg(F.count(F.lit(1)).alias("n_files")))
    per_table = Window.partitionBy("table_name")
    return (sig.withColumn("_sigs", F.count(F.lit(1)).over(per_table))
            .where(F.col("_sigs") >= 2).drop("_sigs"))
