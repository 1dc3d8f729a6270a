"""Each landing report and typed load equals its reference SQL (DuckDB).

Runs on the small scale and on the odd copy, which holds nulls, repeated
rows and repeated keys.
"""

import os

import duckdb
import pytest

from quayside.plans import cast_reports as cr
from quayside.plans import landing_reports as lr
from quayside.plans import landing_reports_sql as sql
from quayside.plans import loads
from quayside.spec import LANDING_COLUMNS

from .conftest import data_dir, rows_of

CASES = {
    "row_counts": (lr.row_counts, sql.ROW_COUNTS_SQL),
    "column_null_profile": (lr.column_null_profile, sql.COLUMN_NULL_PROFILE_SQL),
    "column_max_lengths": (lr.column_max_lengths, sql.COLUMN_MAX_LENGTHS_SQL),
    "blank_cells_profile": (lr.blank_cells_profile, sql.BLANK_CELLS_PROFILE_SQL),
    "key_uniqueness": (lr.key_uniqueness, sql.KEY_UNIQUENESS_SQL),
    "primary_key_violations": (lr.primary_key_violations, sql.PRIMARY_KEY_VIOLATIONS_SQL),
    "duplicate_key_groups": (lr.duplicate_key_groups, sql.DUPLICATE_KEY_GROUPS_SQL),
    "foreign_key_violations": (lr.foreign_key_violations, sql.FOREIGN_KEY_VIOLATIONS_SQL),
    "foreign_key_summary": (lr.foreign_key_summary, sql.FOREIGN_KEY_SUMMARY_SQL),
    "fk_near_matches": (lr.fk_near_matches, sql.FK_NEAR_MATCHES_SQL),
    "loans_blocking_refresh": (lr.loans_blocking_refresh, sql.LOANS_BLOCKING_REFRESH_SQL),
    "return_loan_flags": (lr.return_loan_flags, sql.RETURN_LOAN_FLAGS_SQL),
    "return_loan_match_counts": (lr.return_loan_match_counts, sql.RETURN_LOAN_MATCH_COUNTS_SQL),
    "orphan_returns": (lr.orphan_returns, sql.ORPHAN_RETURNS_SQL),
    "orphan_return_keys": (lr.orphan_return_keys, sql.ORPHAN_RETURN_KEYS_SQL),
    "length_violations": (lr.length_violations, sql.LENGTH_VIOLATIONS_SQL),
    "preview_loans": (lr.preview_loans, sql.PREVIEW_LOANS_SQL),
    "returns_before_loan": (lr.returns_before_loan, sql.RETURNS_BEFORE_LOAN_SQL),
    "duplicate_rows_profile": (lr.duplicate_rows_profile, sql.DUPLICATE_ROWS_PROFILE_SQL),
    "discover_references": (lr.discover_references, sql.DISCOVER_REFERENCES_SQL),
    "decimal_cast_failures": (cr.decimal_cast_failures, sql.DECIMAL_CAST_FAILURES_SQL),
    "date_cast_failures": (cr.date_cast_failures, sql.DATE_CAST_FAILURES_SQL),
    "cast_failure_summary": (cr.cast_failure_summary, sql.CAST_FAILURE_SUMMARY_SQL),
    "strict_date_check": (cr.strict_date_check, sql.STRICT_DATE_CHECK_SQL),
    "loaded_null_profile": (cr.loaded_null_profile, sql.LOADED_NULL_PROFILE_SQL),
    "data_quality_scorecard": (cr.data_quality_scorecard, sql.DATA_QUALITY_SCORECARD_SQL),
    "load_branch": (loads.load_branch, sql.LOAD_BRANCH_SQL),
    "load_employees": (loads.load_employees, sql.LOAD_EMPLOYEES_SQL),
    "load_books": (loads.load_books, sql.LOAD_BOOKS_SQL),
    "load_members": (loads.load_members, sql.LOAD_MEMBERS_SQL),
    "load_issued_status": (loads.load_issued_status, sql.LOAD_ISSUED_STATUS_SQL),
    "load_return_status": (loads.load_return_status, sql.LOAD_RETURN_STATUS_SQL),
}


def duck(folder):
    con = duckdb.connect()
    for t in LANDING_COLUMNS:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, text):
    rel = con.sql(text)
    from .conftest import norm
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    fn, text = CASES[name]
    folder = data_dir(scale)
    df = fn(spark, folder)
    cols, expected = duck_rows(duck(folder), text)
    assert df.columns == list(cols)
    assert rows_of(df) == expected
