"""Column functions: safe casts, strict dates, name rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions.casts import (blank_to_null, strict_iso_date, strict_iso_date_fails,
                                      try_date, try_money)
from quayside.functions.names import dedupe_names, sanitize_name
from quayside.operators.profile import recommended_width


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_money_rule(spark):
    cases = {
        "7.005": Decimal("7.01"), "-7.005": Decimal("-7.01"), ".5": Decimal("0.50"),
        "+5": Decimal("5.00"), "99999999.99": Decimal("99999999.99"), " 12.5 ": Decimal("12.50"),
        "7.": Decimal("7.00"), "99999999.995": None, "1,000": None, "$5": None, "1e3": None,
        "NaN": None, "\t5": None, "n/a": None, "   ": None, "": None, None: None,
    }
    got = dict(one_col(spark, list(cases)).select("v", try_money("v").alias("m")).collect())
    assert got == cases


def test_date_rule(spark):
    d = dt.date(2024, 3, 10)
    cases = {
        "2024-03-10": d, "20240310": d, "03/10/2024": d, "3/10/2024": d, " 2024-03-10 ": d,
        "2024-02-30": None, "2023-13-01": None, "2024-03": None, "2024-03-10 junk": None,
        "2024-03-10 00:00:00": None, "NULL": None, "TBD": None, "31/12/2023": None,
        "0000-00-00": None, "00000101": None, "": None, None: None, "2024-3-10": None,
    }
    got = dict(one_col(spark, list(cases)).select("v", try_date("v").alias("d")).collect())
    assert got == cases


def test_blank_to_null_keeps_tabs(spark):
    got = dict(one_col(spark, ["  ", "", None, "\t", " a "]).select(
        "v", blank_to_null("v").alias("b")).collect())
    assert got == {"  ": None, "": None, None: None, "\t": "\t", " a ": "a"}


def test_strict_date_fails_and_raises(spark):
    vals = ["2024-03-10", " 2024-03-10 ", "NULL", " ", None, "20240310", "2024-02-30"]
    got = dict(one_col(spark, vals).select("v", strict_iso_date_fails("v").alias("f")).collect())
    assert got == {"2024-03-10": False, " 2024-03-10 ": False, "NULL": False, " ": False,
                   None: False, "20240310": True, "2024-02-30": True}
    ok = one_col(spark, ["2024-03-10", None, "NULL"]).select(strict_iso_date("v").alias("d"))
    assert sorted(ok.collect(), key=repr)[0] is not None
    try:
        one_col(spark, ["2024-03-10", "TBD"]).select(strict_iso_date("v")).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_sanitize_name(spark):
    cases = {" Order ID ": "order_id", "2nd col": "_2nd_col", "%%": "col", "Café No.": "café_no",
             "a_ b": "a__b", "\ufeffissued_id": "issued_id", "Salary ($)": "salary",
             " Issued ID ": "issued_id", "Issued-ID": "issued_id", "": "col"}
    got = dict(one_col(spark, list(cases)).select("v", sanitize_name(F.col("v")).alias("n"))
               .collect())
    assert got == cases


def test_dedupe_names(spark):
    df = spark.createDataFrame([(["a", "a", "a_1"],), (["a", "A", "a"],), (["x", "x", "x"],),
                                (["a_1", "a", "a"],)], "n array<string>")
    got = [r["d"] for r in df.select(dedupe_names(F.col("n")).alias("d")).collect()]
    assert got == [["a", "a_1", "a_1_1"], ["a", "A", "a_1"], ["x", "x_1", "x_2"],
                   ["a_1", "a", "a_2"]]


def test_recommended_width(spark):
    cases = {0: 50, 1: 50, 39: 50, 40: 100, 77: 100, 78: 255, 196: 255, 197: 500, 385: 500,
             386: 1000, 769: 1000, 770: 2000, 1539: 2000, 1540: 4000, 3077: 4000, 3078: None}
    df = spark.createDataFrame([(k,) for k in cases], "m int")
    got = dict(df.select("m", recommended_width(F.col("m")).alias("w")).collect())
    assert got == cases


def test_numbers_before_a_line_break_are_not_numbers(spark):
    from quayside.functions import try_money
    rows = spark.createDataFrame([("7.00\n",), ("7.00\r",), ("7.00",)], "v string")
    assert [r[0] is None for r in rows.select(try_money("v")).collect()] == [True, True, False]


def test_only_the_line_ending_is_removed_from_a_record(spark):
    from quayside.sources.csv_lines import parse_headers, split_records
    lines = spark.createDataFrame([("a.csv", 1, '"a'), ("a.csv", 2, 'b"'), ("a.csv", 3, "1\r\r"), ("b.csv", 1, "x,y\r")],
                                  "file_path string, line_no long, line string")
    assert [r.text for r in split_records(lines).where("line_no = 3").collect()] == ["1\r"]
    names = {r.file_path: r.raw_names for r in parse_headers(lines, chunk_lines=1).collect()}
    assert names == {"a.csv": ["a\nb"], "b.csv": ["x", "y"]}
