"""Real CSV folders: discovery, line numbering across blocks, and the same
ingest outcome as the lines table."""

import os

from pyspark.sql import functions as F

from quayside.operators.conform import as_text, normalize_columns
from quayside.sources.csv_folder import discover_csv, read_csv_lines
from .test_csv_lines import FILES


def write_files(root):
    for path, lines in FILES.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))


def test_lines_round_trip_files(spark, scratch):
    write_files(scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = {(r.file_path, r.line_no): r.line
               for r in read_csv_lines(spark, os.path.join(scratch, "inbox")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {}
    for path, lines in FILES.items():
        if path.endswith(".csv"):
            for i, line in enumerate(lines):
                # The text source drops a byte-order mark at the start of a file.
                expected[(path, i + 1)] = line.lstrip("﻿") if i == 0 else line
    assert got == expected


def test_discover_is_not_recursive(spark, scratch):
    write_files(scratch)
    names = sorted(r.file_name for r in
                   discover_csv(spark, os.path.join(scratch, "inbox", "b1")).collect())
    assert names == ["2nd branch.csv", "Books.csv", "books.csv", "members.csv"]


def test_normalize_columns_and_as_text(spark):
    df = spark.createDataFrame([(1, 2, 12345678.9, None)], "a long, A long, `Phone No` double, "
                                                          "`2nd` string")
    out = as_text(normalize_columns(df), ["phone_no"])
    assert out.columns == ["a", "a_1", "phone_no", "_2nd"]
    assert out.first()["phone_no"] == "12345678.9"
    assert out.select(F.col("_2nd")).first()[0] is None
