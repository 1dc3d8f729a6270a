"""Folder ingest, its restart, the inbox stream and the returns stream."""

import os

from quayside.plans import landing as ld
from quayside.sources.tables import table_stage
from quayside.sources.csv_lines import parse_all
from quayside.streaming.returns import start_returns_stream, stream_load_returns, typed_returns

from .conftest import rows_of
from .test_csv_lines import lines_df


def test_returns_stream_equals_batch(spark, scratch):
    loans = spark.createDataFrame([("L1",), ("L1",), ("L2",), (None,)], "issued_id string")
    rows = [("R1", "L1", "2024-01-02"), ("R2", "L3", "2024-01-03"), ("R3", None, "x"),
            ("R4", "L2", "20240105"), ("R4", "L2", "20240105"), ("R5", "l1", "2024-01-06")]
    schema = "return_id string, issued_id string, return_date string"
    src = os.path.join(scratch, "returns_in")
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).write.parquet(os.path.join(src, f"f{i}"))
    expected = rows_of(typed_returns(spark.createDataFrame(rows, schema), loans))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", 2).parquet(src))
        start_returns_stream(stream, loans, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    assert rows_of(got) == expected
    assert sorted(r.return_id for r in got.collect()) == ["R1", "R4", "R4"]


def test_returns_stream_reads_a_table_of_part_files(spark, scratch):
    loans = spark.createDataFrame([("L1",), ("L2",)], "issued_id string")
    rows = [(f"R{i}", f"L{i % 3}", None, "2024-01-02", None) for i in range(9)]
    schema = ("return_id string, issued_id string, return_book_name string, return_date string, "
              "return_book_isbn string")
    loans.write.parquet(os.path.join(scratch, "issued_status.parquet"))
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(scratch, "return_status.parquet"))
    got = stream_load_returns(spark, scratch, os.path.join(scratch, "out"))
    assert sorted(r.return_id for r in got.collect()) == ["R1", "R2", "R4", "R5", "R7", "R8"]


def test_returns_stream_reads_the_loans_less_often_than_files(spark, scratch):
    spark.range(5000).selectExpr("concat('L', id) issued_id").coalesce(1).write.parquet(os.path.join(scratch, "issued_status.parquet"))
    returns = spark.range(8).selectExpr("concat('R', id) return_id", "concat('L', id) issued_id", "'T' return_book_name",
                                        "'2024-01-02' return_date", "'I' return_book_isbn")
    returns.repartition(8, "return_id").write.option("maxRecordsPerFile", 1).parquet(os.path.join(scratch, "return_status.parquet"))
    assert stream_load_returns(spark, scratch, os.path.join(scratch, "out")).count() == 8
    batches = [b for b in os.listdir(os.path.join(scratch, "out", "_checkpoint", "commits")) if b.isdigit()]
    assert 1 <= len(batches) < 8


def files_to_lines(spark, files):
    rows = [(path, i, line) for path, text in files.items() for i, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def delivery(batch, n_returns):
    """A clean, made-up delivery of all six tables."""
    return {f"inbox/{batch}/{name}.csv": text for name, text in {
        "branch": ["branch_id,manager_id,branch_address,contact_no", "B1,M1,here,1"],
        "employees": ["emp_id,emp_name,position,salary,branch_id", "E1,Ann,Clerk,10.00,B1"],
        "books": ["isbn,book_title,category,rental_price,status,author,publisher", "I1,T,C,1.50,yes,A,P"],
        "members": ["member_id,member_name,member_address,reg_date", "C1,Bo,there,2024-01-01"],
        "issued_status": ["issued_id,issued_member_id,issued_book_name,issued_date,issued_book_isbn,issued_emp_id",
                          "L1,C1,T,2024-02-01,I1,E1"],
        "return_status": ["return_id,issued_id,return_book_name,return_date,return_book_isbn",
                          *[f"R{i},L1,T,2024-03-01,I1" for i in range(n_returns)]]}.items()}


def test_many_small_tables_land_in_few_files(spark, scratch):
    folders = [f"inbox/b{k}" for k in range(30)]
    files = spark.createDataFrame([(f, "notes", "v", ["a"]) for f in folders],
                                  "folder string, table_name string, version string, columns array<string>")
    records = spark.createDataFrame([(f, "notes", "v", "notes.csv", 2, [f]) for f in folders],
                                    "folder string, table_name string, version string, file_name string, line_no long, cells array<string>")
    for _ in range(2):  # landed again, each table is replaced
        ld.replace_tables(spark, scratch, files, records.coalesce(1))
        assert {r.a for r in ld.read_table(spark, scratch, "notes").collect()} == set(folders)
        assert ld.read_table(spark, scratch, "notes", folder="inbox/b7").count() == 1
    assert ld.read_table(spark, scratch, "notes").count() == 30
    assert len(spark.read.parquet(os.path.join(scratch, "landing/notes")).inputFiles()) == 2


def test_records_meet_the_written_headers(spark, scratch):
    parsed = parse_all(lines_df(spark), stage=table_stage(scratch))
    assert any("/_headers/" in file for file in parsed.inputFiles())
