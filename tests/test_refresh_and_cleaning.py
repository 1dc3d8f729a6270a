"""Full refresh (publish only when clean, keep the old run otherwise) and
the cleaning export (strict dates gate the export)."""

import os

from quayside.plans import publish as pb
from quayside.plans.cleaning import clean_folder
from quayside.plans.refresh import refresh_to

from .conftest import rows_of

# Made-up library rows for the test.
CLEAN = {
    "branch": ([("B1", "E1", "1 Main St", "+4412345")],
               "branch_id string, manager_id string, branch_address string, contact_no string"),
    "employees": ([("E1", "Ann", "Clerk", "45000.00", "B1"), ("E2", "Bo", "Clerk", " 7.005 ", "B1")],
                  "emp_id string, emp_name string, position string, salary string, "
                  "branch_id string"),
    "books": ([("978-1", "A, B", "Poetry", "5.50", "yes", "X", "Y")],
              "isbn string, book_title string, category string, rental_price string, "
              "status string, author string, publisher string"),
    "members": ([("C1", "Cy", "2 Elm St\nRear", "2024-01-02"), ("C2", "Di", "3 Oak", None)],
                "member_id string, member_name string, member_address string, reg_date string"),
    "issued_status": ([("IS1", "C1", "A, B", "2024-02-01", "978-1", "E1"),
                       ("IS2", "C2", "A, B", "2024-02-03", "978-1", "E2")],
                      "issued_id string, issued_member_id string, issued_book_name string, "
                      "issued_date string, issued_book_isbn string, issued_emp_id string"),
    "return_status": ([("RS1", "IS1", None, "2024-02-10", None),
                       ("RS2", "IS9", None, "2024-02-11", None)],
                      "return_id string, issued_id string, return_book_name string, "
                      "return_date string, return_book_isbn string"),
}


def tables(spark, folder, overrides=None):
    out = {}
    for name, (rows, schema) in CLEAN.items():
        rows = (overrides or {}).get(name, rows)
        path = os.path.join(folder, name)
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def test_clean_refresh_publishes(spark, scratch):
    target = os.path.join(scratch, "typed")
    report = {r.table_name: r for r in
              refresh_to(spark, tables(spark, os.path.join(scratch, "in1")), target).collect()}
    assert all(r.published for r in report.values())
    assert (report["return_status"].n_in, report["return_status"].n_out,
            report["return_status"].n_dropped) == (2, 1, 1)
    run = pb.published_run(spark, target)
    salaries = sorted(r.salary for r in pb.read_published(spark, target, "employees").collect())
    assert [str(s) for s in salaries] == ["7.01", "45000.00"]
    # A second refresh with a duplicate key fails validation and keeps the old run.
    bad = tables(spark, os.path.join(scratch, "in2"), {
        "branch": [("B1", "E1", "1 Main St", "+1"), ("B1", "E2", "dup", "+2")]})
    report2 = {r.table_name: r for r in refresh_to(spark, bad, target).collect()}
    assert not any(r.published for r in report2.values())
    assert report2["branch"].n_pk_violations == 2
    assert pb.published_run(spark, target) == run
    # Rerunning the first input reproduces the published tables.
    again = refresh_to(spark, tables(spark, os.path.join(scratch, "in1")), target)
    assert all(r.published for r in again.collect())


def test_refresh_counts_orphans_and_lengths(spark, scratch):
    t = tables(spark, os.path.join(scratch, "in"), {
        "issued_status": [("IS1", "C9", "A, B", "2024-02-01", "978-1", "E1"),
                          ("IS2", "C2", "x" * 101, "2024-02-03", "978-1", None)]})
    report = {r.table_name: r for r in refresh_to(spark, t, os.path.join(scratch, "o")).collect()}
    assert report["issued_status"].n_fk_violations == 1
    assert report["issued_status"].n_length_violations == 1
    assert not report["branch"].published


def test_cleaning_fails_on_one_bad_date(spark, scratch):
    t = tables(spark, os.path.join(scratch, "in"), {
        "members": [("C1", "Cy", "2 Elm", "20240102"), ("C2", "Di", "3 Oak", "NULL")]})
    out = os.path.join(scratch, "clean")
    got = {r.table_name: (r.n_exported, r.status) for r in clean_folder(spark, t, out).collect()}
    assert set(got.values()) == {(0, "failed")}
    assert not os.path.exists(os.path.join(out, "cleaned"))


def test_repeating_a_published_run_touches_nothing(spark, scratch):
    landing = tables(spark, os.path.join(scratch, "in"))
    target = os.path.join(scratch, "typed")
    first = rows_of(refresh_to(spark, landing, target, run_id="first"))
    run = pb.run_folder(target, pb.published_run(spark, target))

    def files():
        out = {}
        for root, _, names in os.walk(run):
            for n in names:
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
        return out

    before = files()
    again = rows_of(refresh_to(spark, landing, target, run_id="first"))
    assert again == first
    assert files() == before
    assert spark.read.parquet(pb.publish_log_path(target)).count() == 1
