"""CSV text held as lines: records, fields, headers, budget, widths, types.

The expected values come from Python's csv module run over the same file
text (a brute-force reading of each whole file on the test machine).
"""

import csv
import io
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import inbox_reports as ib
from quayside.sources import csv_lines as cl
from quayside.sources.tables import table_stage

from .conftest import rows_of

ARRIVED = dt.datetime(2024, 6, 1)

# Made-up export files for the test: dialect quirks, malformed rows, clashes.
FILES = {
    "inbox/b1/members.csv": [
        "\ufeffmember_id,Member Name,member_address,reg_date\r",
        "C1,Ann,\"1 Main St\r",
        "Rear entrance\",2024-01-02\r",
        "C2,\"O\"\"Neil, Bo\",,\"\"\r",
        "C3,Short\r",
        "C4,Long,x,y,z\r",
        "C5, padded ,NULL,2024-01-05\r",
    ],
    "inbox/b1/books.csv": [
        "\"isbn\",\"book_title\",\"author\",\"author\"",
        "\"1\",\"A, B\",\"x\",\"y\"",
        "\"2\",\"multi",
        "line",
        "title\",\"z\",\"w\"",
    ],
    "inbox/b1/Books.csv": ["isbn,book_title", "9,T"],
    "inbox/b1/2nd branch.csv": ["branch_id,manager_id,branch_address,contact_no"],
    "inbox/b1/cleaned/books.csv": ["isbn", "5"],
    "inbox/b1/members.csv.bak": ["a", "b"],
    "inbox/b2/issued_status.csv": ["issued_id,n"] + [f"I{i},{i}" for i in range(40)]
    + [f"I{i}" for i in range(51)],
    "inbox/b2/return_status.csv": ["return_id,n"] + [f"R{i},{i}" for i in range(5)]
    + [f"R{i}" for i in range(50)],
}


def lines_df(spark, files=FILES):
    rows = [(p, i + 1, line, ARRIVED) for p, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string, "
                                       "arrived_at timestamp_ntz")


def python_records(lines):
    text = "".join(line + "\n" for line in lines)
    if text.startswith("\ufeff"):
        text = text[1:]
    rd = csv.reader(io.StringIO(text, newline=""))
    out, prev = [], 0
    for r in rd:
        out.append((prev + 1, r))
        prev = rd.line_num
    return out


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 16])
def test_records_match_python_csv(spark, chunk):
    headers, data = cl.parse_lines(lines_df(spark), chunk_lines=chunk)
    got = {(r.file_path, r.line_no): ["" if v is None else v for v in r.fields]
           for r in data.collect()}
    got_h = {r.file_path: list(r.raw_names) for r in headers.collect()}
    for path, ls in FILES.items():
        if not path.endswith(".csv"):
            continue
        recs = python_records(ls)
        assert got_h[path] == recs[0][1]
        for start, fields in recs[1:]:
            assert got[(path, start)] == fields


# Made-up files with a quote that is never closed: in line 2, in the last line, after a
# record of several lines, and in the header.
DAMAGED = {
    "inbox/b1/second.csv": ["a,b", "1,\"x"] + [f"{i},y" for i in range(9)],
    "inbox/b1/last.csv": ["a,b", "1,x", "2,\"y"],
    "inbox/b1/later.csv": ["a,b", "1,\"x", "y\"", "2,\"\"\"z\"", "\"3", "more,\"\",", "4,\"w\""],
    "inbox/b1/header.csv": ["a,\"b", "1,x", "2,y"],
    "inbox/b1/sound.csv": ["a,b", "1,\"x\""],
}


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 16])
def test_a_quote_never_closed_costs_its_line_only(spark, chunk):
    headers, data = cl.parse_lines(lines_df(spark, DAMAGED), chunk_lines=chunk)
    got = {r.file_path.split("/")[-1]: (r.n_good, r.n_rejected, r.n_cut, r.first_cut_line, r.status)
           for r in ib.load_status(headers, data).collect()}
    assert got == {"second.csv": (9, 1, 1, 2, "loaded"), "last.csv": (1, 1, 1, 3, "loaded"), "later.csv": (3, 2, 1, 5, "loaded"),
                   "header.csv": (0, 0, 1, 1, "failed"), "sound.csv": (1, 0, 0, None, "loaded")}
    rows = data.where("file_path like '%second.csv'").collect()
    assert sorted((r.line_no, r.record_no) for r in rows) == [(i, i) for i in range(2, 12)]
    assert max(len(r.text) for r in rows) == 4  # no record holds what follows the open quote


def test_null_and_empty_fields(spark):
    _, data = cl.parse_lines(lines_df(spark))
    row = data.where("file_path = 'inbox/b1/members.csv' and line_no = 4").first()
    assert row.fields == ["C2", 'O"Neil, Bo', None, ""]
    multi = data.where("file_path = 'inbox/b1/members.csv' and line_no = 2").first()
    assert multi.fields[2] == "1 Main St\r\nRear entrance"
    assert multi.fields[3] == "2024-01-02"


def test_headers_normalised(spark):
    lines = lines_df(spark)
    headers = cl.file_headers(cl.split_records(cl.csv_lines_only(lines)))
    got = {r.file_path: list(r.column_names) for r in headers.collect()}
    assert got["inbox/b1/members.csv"] == ["member_id", "member_name", "member_address",
                                           "reg_date"]
    assert got["inbox/b1/books.csv"] == ["isbn", "book_title", "author", "author_1"]
    assert got["inbox/b1/2nd branch.csv"][0] == "branch_id"


def test_quarantine_and_budget(spark):
    headers, data = cl.parse_lines(lines_df(spark))
    bad = {(r.file_path, r.line_no): (r.n_fields, r.n_expected, r.raw_record)
           for r in ib.quarantine_rows(data).collect()}
    assert bad[("inbox/b1/members.csv", 5)] == (2, 4, "C3,Short")
    assert bad[("inbox/b1/members.csv", 6)] == (5, 4, "C4,Long,x,y,z")
    status = {r.file_path: (r.n_records, r.n_good, r.n_rejected, r.status) for r in
              ib.record_counts(headers, data).withColumn(
                  "status", ib.budget_status(F.col("n_rejected"))).collect()}
    assert status["inbox/b2/issued_status.csv"] == (91, 40, 51, "failed")
    assert status["inbox/b2/return_status.csv"] == (55, 5, 50, "loaded")
    assert status["inbox/b1/2nd branch.csv"] == (0, 0, 0, "loaded")


def test_widths_full_and_sampled(spark):
    headers, data = cl.parse_lines(lines_df(spark))
    full = {(r.file_path, r.position): r.max_len
            for r in ib.column_widths(headers, data).collect()}
    assert full[("inbox/b1/members.csv", 3)] == len("1 Main St\r\nRear entrance")
    assert full[("inbox/b1/members.csv", 4)] == 10
    assert full[("inbox/b1/2nd branch.csv", 1)] == 0
    sampled = {(r.file_path, r.position): r.max_len
               for r in ib.sampled_column_widths(headers, data, sample_records=1).collect()}
    assert sampled[("inbox/b1/members.csv", 3)] == len("1 Main St\r\nRear entrance")
    assert sampled[("inbox/b1/members.csv", 2)] == 3
    assert all(sampled[k] <= full[k] for k in full)


def test_type_inference(spark):
    files = {"inbox/t/x.csv": ["a,b,c,d,e,f",
                               "+441234567890,7.00,true,x,,1",
                               " 12 ,1e3,FALSE,NULL,NULL,",
                               "NULL,.5,True,1,,99999999999999999999"]}
    headers, data = cl.parse_lines(lines_df(spark, files))
    got = {r.column_name: (r.inferred_type, r.n_missing)
           for r in ib.inferred_types(headers, data).collect()}
    assert got == {"a": ("bigint", 1), "b": ("double", 0), "c": ("boolean", 0),
                   "d": ("string", 1), "e": ("double", 3), "f": ("double", 1)}


def test_header_only_path_matches_full_parse(spark):
    lines = lines_df(spark)
    full, _ = cl.parse_lines(lines, chunk_lines=2)
    quick = cl.parse_headers(lines, chunk_lines=2)
    cols = ["file_path", "raw_names", "column_names", "n_expected"]
    assert sorted(full.select(*cols).collect()) == sorted(quick.select(*cols).collect())


def test_typed_read_and_text_override(spark):
    # Made-up phone numbers and prices for the test.
    files = {"inbox/t/branch.csv": ["branch_id,contact_no,price,open",
                                    "B1,+441234567890,7.00,true",
                                    "B2,+15550001111,NULL,False"]}
    headers, data = cl.parse_lines(lines_df(spark, files))
    got = {(r.line_no, r.column_name): r for r in ib.read_inferred(headers, data).collect()}
    assert got[(2, "contact_no")].value_bigint == 441234567890
    assert got[(2, "price")].value_double == 7.0
    assert got[(3, "price")].value_double is None
    assert got[(3, "open")].value_boolean is False
    kept = {(r.line_no, r.column_name): r for r in
            ib.read_inferred(headers, data, {"contact_no": "string"}).collect()}
    assert kept[(2, "contact_no")].value_string == "+441234567890"
    assert kept[(2, "contact_no")].inferred_type == "string"


def test_records_in_full_quotes_split_between_fields(spark):
    texts = ['"a","b"', '"a,b","c"', '","', '"a","b', '"a",b,"c"', '"a, ""b""","c"', '"","b"', '"a","","c"', '"é","NULL"', '"a"x,"b"']
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    got = [r.fields for r in rows.select("i", cl.record_fields(F.col("text")).alias("fields")).orderBy("i").collect()]
    assert got[3] == ["a", '"b']  # a quote that is left open is data
    assert [f for i, f in enumerate(got) if i != 3] == [next(csv.reader([text])) for i, text in enumerate(texts) if i != 3]
    files = spark.createDataFrame([("b/x.csv", i, line) for i, line in enumerate(['"n","m"\r', '"1","2"\r', '"3","4\r\r'], 1)],
                                  "file_path string, line_no long, line string")
    assert {r.text for r in cl.split_records(files).collect()} == {'"n","m"', '"1","2"', '"3","4\r'}


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 16])
@pytest.mark.parametrize("files", [FILES, DAMAGED])
def test_records_are_the_same_when_tables_are_written_on_the_way(spark, scratch, files, chunk):
    lines = lines_df(spark, files).where("line_no <> 3")  # a gap, as where lines are still to arrive
    expected = cl.parse_all(lines, chunk)
    assert rows_of(cl.parse_all(lines, chunk, table_stage(scratch)).select(expected.columns)) == rows_of(expected)


def test_only_lines_near_an_open_quote_are_written(spark, scratch):
    lines = lines_df(spark, {"plain.csv": ["a,b", "1,2", '"x,y",3'], "open.csv": ["a", '"two', 'lines"']})
    assert cl.parse_all(lines, stage=table_stage(scratch)).count() == 5
    marked = spark.read.parquet(os.path.join(scratch, "_marked"))
    assert {r.file_path for r in marked.collect()} == {"open.csv"}
