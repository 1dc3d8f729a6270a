"""Plan shape: no Python UDFs, no cartesian or nested-loop joins, single
scans for the one-pass profiles, and filters that reach the Parquet scan."""

import contextlib
import io

import pytest

from quayside.plans import cast_reports as cr
from quayside.plans import inbox_reports as ib
from quayside.plans import landing_reports as lr
from quayside.plans import loads

from .conftest import data_dir

JOBS = [lr.row_counts, lr.column_null_profile, lr.column_max_lengths, lr.blank_cells_profile,
        lr.key_uniqueness, lr.primary_key_violations, lr.duplicate_key_groups,
        lr.foreign_key_violations, lr.foreign_key_summary, lr.fk_near_matches,
        lr.loans_blocking_refresh, lr.return_loan_flags, lr.length_violations,
        lr.preview_loans, lr.returns_before_loan, lr.approx_column_profile,
        cr.decimal_cast_failures, cr.date_cast_failures, cr.cast_failure_summary,
        cr.data_quality_scorecard, loads.load_return_status, ib.parse_csv_text,
        ib.file_load_status, ib.csv_column_widths, ib.infer_csv_types, ib.header_drift]


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


@pytest.mark.parametrize("job", [lr.column_null_profile, lr.column_max_lengths,
                                 lr.blank_cells_profile, lr.length_violations],
                         ids=lambda j: j.__name__)
def test_one_scan_per_table(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")), "simple")
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 6


def test_projection_and_filter_reach_the_scan(spark):
    text = plan_text(lr.returns_before_loan(spark, data_dir("sf0.001")), "simple")
    loans_scan = [line for line in text.splitlines()
                  if "FileScan parquet" in line and "issued_status" in line][0]
    assert "IsNotNull(issued_id)" in loans_scan
    assert "ReadSchema: struct<issued_id:string,issued_date:string>" in loans_scan
