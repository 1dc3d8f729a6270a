"""Publishing of valid rows, and what is built on it, against plain Python over the same rows."""

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quayside.plans import lending, valid_rows
from quayside.plans import publish as pb
from quayside.sources.tables import table_stage
from quayside.spec import LANDING_COLUMNS, LIBRARY, LIBRARY_TABLES

from .conftest import data_dir


def plain_date(text):
    text = (text or "").strip(" ")
    for pattern in (r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)", r"(?P<y>\d{4})(?P<m>\d\d)(?P<d>\d\d)", r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})"):
        if found := re.fullmatch(pattern, text, re.ASCII):
            try:
                return date(int(found["y"]), int(found["m"]), int(found["d"]))
            except ValueError:
                return None
    return None


def plain_money(text):
    text = (text or "").strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text, re.ASCII):
        return None
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if abs(value) < 10**8 else None


def plain_publish(landing):
    """``(kept, rejected)``: typed rows as dicts, and (table_name, row_key, reason, n_copies)."""
    kept, rejected = {}, []
    for spec in LIBRARY_TABLES:
        columns = LANDING_COLUMNS[spec.name]
        rows = Counter(landing.get(spec.name, []))
        keys = Counter(r[columns.index(spec.key)] for r in rows)
        kept[spec.name] = []
        for row, n in rows.items():
            cell = dict(zip(columns, row))
            lost = [fk for fk in spec.foreign_keys if (fk.on_orphan == "drop" or cell[fk.column] is not None)
                    and cell[fk.column] not in {r[fk.parent_column] for r in kept[fk.parent]}]
            too_long = any(len((cell[c.name] or "").rstrip(" ")) > c.max_len for c in spec.limited_columns)
            reason = ("null_key" if cell[spec.key] is None else "conflicting_key" if keys[cell[spec.key]] > 1
                      else "too_long" if too_long else "orphan" if lost else None)
            if reason:
                rejected.append((spec.name, cell[spec.key], reason, n))
            else:
                convert = {"text": lambda v: v, "decimal": plain_money, "date": plain_date}
                kept[spec.name].append({c.name: convert[c.kind](cell[c.name]) for c in spec.columns})
    return kept, rejected


def same(got, expected):
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def published(spark, request, tmp_path_factory):
    """(folder, landing rows, plain result, target) of one scale, published once."""
    folder, target = data_dir(request.param), str(tmp_path_factory.mktemp("valid") / "typed")
    landing = {t: [tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(*c).collect()] for t, c in LANDING_COLUMNS.items()}
    rejected = valid_rows.publish_valid_rows(spark, folder, target).collect()
    tables = {s.name: pb.read_published(spark, target, s.name) for s in LIBRARY_TABLES}
    return folder, landing, plain_publish(landing), rejected, tables, target


def test_rejected_and_published_rows(spark, published):
    _, _, (kept, expected), rejected, tables, target = published
    same(rejected, expected)
    assert {r[2] for r in expected} >= {"orphan", "too_long"}
    for spec in LIBRARY_TABLES:
        same(tables[spec.name].collect(), [tuple(r.values()) for r in kept[spec.name]])
        aside = valid_rows.quarantined(spark, target, spec.name)
        assert set(LANDING_COLUMNS[spec.name]) < set(aside.columns)
        assert aside.count() == sum(r[0] == spec.name for r in expected)


def test_lending_reports(spark, published):
    folder, landing, (kept, _), _, tables, _ = published
    branch = {e["emp_id"]: e["branch_id"] for e in kept["employees"]}
    books = {b["isbn"]: b for b in kept["books"]}
    members = {m["member_id"]: m for m in kept["members"]}
    back = {r["issued_id"] for r in kept["return_status"]}
    months = defaultdict(lambda: [0, 0, Decimal("0.00")])
    for loan in kept["issued_status"]:
        row = months[branch.get(loan["issued_emp_id"]), loan["issued_date"] and loan["issued_date"].replace(day=1)]
        row[0] += 1
        row[1] += loan["issued_id"] in back
        row[2] += books.get(loan["issued_book_isbn"], {}).get("rental_price") or 0
    same(lending.monthly_lending(tables).collect(), [(*k, *v) for k, v in months.items()])

    returns = defaultdict(list)
    for r in landing["return_status"]:
        returns[r[1]].append(plain_date(r[3]))
    landed = spark.read.parquet(f"{folder}/return_status.parquet")
    missing = []
    for loan in kept["issued_status"]:
        if loan["issued_id"] not in returns:
            member, book = members.get(loan["issued_member_id"], {}), books.get(loan["issued_book_isbn"], {})
            missing.append((loan["issued_id"], loan["issued_date"], *[member.get(c) for c in ("member_id", "member_name", "member_address")],
                            book.get("isbn"), book.get("book_title")))
    same(lending.never_returned(tables, landed).collect(), missing)

    periods = defaultdict(list)
    for loan in kept["issued_status"]:
        start, found = loan["issued_date"], returns.get(loan["issued_id"])
        later = [d for d in found or [] if d and start and d >= start]
        if start and loan["issued_book_isbn"] and (later or found is None):
            periods[loan["issued_book_isbn"]].append((start, min(later, default=date(9999, 1, 1))))
    expected = []
    for isbn, held in periods.items():
        at = {day: sum(a <= day <= b for a, b in held) for day in {a for a, _ in held}}
        peak = max(at.values())
        expected.append((isbn, books[isbn]["book_title"], len(held), peak, min(d for d, n in at.items() if n == peak)))
    same(lending.peak_copies(tables, landed).collect(), expected)


def test_rejected_parents_take_their_children_along(spark, scratch):
    text = lambda name, rows: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LANDING_COLUMNS[name]))
    landing = {
        "branch": text("branch", [("B1", None, None, None), ("B2", None, "x" * 101, None)]),
        "employees": text("employees", [("E1", "a", "b", "1", "B1"), ("E2", "a", "b", "1", "B2")]),
        "books": text("books", [("I1", "t", None, "n/a", None, None, None)] * 2),
        "members": text("members", [("C1", "n", None, None), ("C2", "n", None, None), ("C2", "m", None, None)]),
        "issued_status": text("issued_status", [("L1", "C1", "t", "x", "I1", "E1"), ("L2", "C1", "t", "x", "I1", "E2"), ("L3", "C2", "t", "x", "I1", None)]),
        "return_status": text("return_status", [("R1", "L1", None, "", None), ("R2", "L2", None, "", None), ("R3", None, None, "", None)])}
    judged = valid_rows.publish_rows_to(spark, landing, scratch)
    assert {(r.row_key, r.reason) for r in valid_rows.rejected_rows(judged).collect()} == {
        ("B2", "too_long"), ("E2", "orphan"), ("C2", "conflicting_key"), ("L2", "orphan"), ("L3", "orphan"), ("R2", "orphan"), ("R3", "orphan")}


def test_whole_rows_stay_where_they_are_when_few_are_at_fault(spark, scratch):
    """Only repeated keys and missing references, which are few, are sent to the loans."""
    spec = LIBRARY["issued_status"]
    kept = {fk.parent: spark.createDataFrame([("1", None)], f"{fk.parent_column} string, reason string") for fk in spec.foreign_keys}
    loans = [(str(i), "1", "t", None, "1", "1") for i in range(5)] + [("2", "1", "u", None, "1", "1"), ("3", "1", "t", None, "1", "1"), ("9", "7", "t", None, "1", "1")]
    rows = spark.createDataFrame(loans, ", ".join(f"{c} string" for c in LANDING_COLUMNS["issued_status"]))
    judged = valid_rows.judge_rows(rows, spec, kept, stage=table_stage(scratch))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1  # rows with repeated keys meet the keys in conflict
    found = sorted((r.issued_id, r.n_copies, r.reason) for r in judged.where("issued_id > '0'").collect())
    assert found == [("1", 1, None), ("2", 1, "conflicting_key"), ("2", 1, "conflicting_key"), ("3", 2, None), ("4", 1, None), ("9", 1, "orphan")]


def test_broken_references_are_found_by_key(spark):
    spec = next(s for s in LIBRARY_TABLES if s.name == "employees")
    rows = spark.createDataFrame([("E1", "Ann", "Clerk", "1.00", "B1"), ("E2", "Bo", "Clerk", "1.00", "B9"), (None, "Cy", "Clerk", "1.00", "B9"),
                                  ("E3", "Di", "Clerk", "1.00", None), ("E4", "Ed", "Clerk", "1.00", "B9"), ("E4", "Ed", "Clerk", "1.00", "B9")],
                                 "emp_id string, emp_name string, position string, salary string, branch_id string")
    branches = spark.createDataFrame([("B1", None)], "branch_id string, reason string")
    written = {}
    judged = valid_rows.judge_rows(rows, spec, {"branch": branches}, stage=lambda name, df: written.setdefault(name, df))
    assert sorted((r.emp_id or "", r.reason or "", r.n_copies) for r in judged.collect()) == [
        ("", "null_key", 1), ("E1", "", 1), ("E2", "orphan", 1), ("E3", "", 1), ("E4", "orphan", 2)]
    assert written["broken"].columns == ["emp_id"]


def test_each_loan_meets_its_returns_once(spark):
    loans = spark.createDataFrame([("I1", "9", date(2024, 1, 5)), ("I2", "9", date(2024, 1, 6))],
                                  "issued_id string, issued_book_isbn string, issued_date date")
    returns = spark.createDataFrame([("I1", "2024-01-01"), ("I1", "2024-01-06")], "issued_id string, return_date string")
    peaks = lending.peak_copies({"issued_status": loans, "books": spark.createDataFrame([("9", "T")], "isbn string, book_title string")}, returns)
    assert [tuple(r) for r in peaks.collect()] == [("9", "T", 2, 2, date(2024, 1, 6))]
    assert peaks._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1
