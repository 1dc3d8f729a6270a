"""Reference SQL (DuckDB dialect) for the landing reports and typed loads.

Each constant states, over views named after the landing tables, what the
query of the same name returns; the tests compare the Spark jobs with them.
The per-column unions are generated from the table specs.
"""

from __future__ import annotations

from quayside.spec import LANDING_COLUMNS, LIBRARY, LIBRARY_FOREIGN_KEYS, LIBRARY_TABLES


def q(name: str) -> str:
    return '"' + name + '"'


def _s(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def trim_sql(x: str) -> str:
    return f"trim({x}, ' ')"


def money_sql(x: str) -> str:
    t = trim_sql(x)
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"THEN TRY_CAST({t} AS DECIMAL(10,2)) END")


def date_sql(x: str) -> str:
    t = trim_sql(x)
    parts = [("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "%Y-%m-%d"), ("^[0-9]{8}$", "%Y%m%d"),
             ("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%m/%d/%Y")]
    alts = [f"CASE WHEN regexp_matches({t}, '{g}') AND year(TRY_STRPTIME({t}, '{f}')) >= 1 "
            f"THEN CAST(TRY_STRPTIME({t}, '{f}') AS DATE) END" for g, f in parts]
    return "COALESCE(" + ", ".join(alts) + ")"


def strict_fail_sql(x: str) -> str:
    t = trim_sql(x)
    ok = (f"(regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
          f"AND year(TRY_STRPTIME({t}, '%Y-%m-%d')) >= 1)")
    return f"({x} IS NOT NULL AND {t} <> '' AND {t} <> 'NULL' AND NOT coalesce({ok}, false))"


def typed_sql(table: str, column: str, x: str) -> str:
    kind = LIBRARY[table].column(column).kind
    return money_sql(x) if kind == "decimal" else date_sql(x)


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _per_column(select) -> str:
    return _union([select(t, c) for t in LANDING_COLUMNS for c in LANDING_COLUMNS[t]])


ROW_COUNTS_SQL = _union([f"SELECT {_s(t)} AS table_name, count(*) AS n_rows FROM {q(t)}"
                         for t in LANDING_COLUMNS])

COLUMN_NULL_PROFILE_SQL = _per_column(lambda t, c: (
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, 'string' AS data_type, "
    f"count(*) AS n_rows, count(*) - count({q(c)}) AS n_null FROM {q(t)}"))

COLUMN_MAX_LENGTHS_SQL = _per_column(lambda t, c: (
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, "
    f"CAST(coalesce(max(length({q(c)})), 0) AS INTEGER) AS max_len, "
    f"count({q(c)}) AS n_values FROM {q(t)}"))

BLANK_CELLS_PROFILE_SQL = _per_column(lambda t, c: (
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, "
    f"count(*) FILTER (WHERE {trim_sql(q(c))} = '') AS n_blank, "
    f"count(*) FILTER (WHERE {trim_sql(q(c))} <> '' AND ({q(c)} LIKE ' %' OR {q(c)} LIKE '% ')) "
    f"AS n_padded, "
    f"count(*) FILTER (WHERE upper({trim_sql(q(c))}) = 'NULL') AS n_null_word FROM {q(t)}"))

ALL_NULL_COLUMNS_SQL = ("SELECT table_name, column_name FROM (\n" + _per_column(lambda t, c: (
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, count(*) AS n, "
    f"count({q(c)}) AS v FROM {q(t)}")) + "\n) WHERE n > 0 AND v = 0")

_KEYS = [(s.name, s.key) for s in LIBRARY_TABLES]

KEY_UNIQUENESS_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {_s(k)} AS key_column, count(DISTINCT {q(k)}) AS n_unique, "
    f"count(*) AS n_rows FROM {q(t)}" for t, k in _KEYS])

PRIMARY_KEY_VIOLATIONS_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {q(k)} AS key_value, count(*) AS n, "
    f"CASE WHEN {q(k)} IS NULL THEN 'null' ELSE 'duplicate' END AS reason "
    f"FROM {q(t)} GROUP BY {q(k)} HAVING {q(k)} IS NULL OR count(*) > 1" for t, k in _KEYS])

DUPLICATE_KEY_GROUPS_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {q(k)} AS key_value, sum(cnt)::BIGINT AS n_rows, "
    f"count(*) AS n_versions, CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflicting' END AS kind "
    f"FROM (SELECT *, count(*) AS cnt FROM {q(t)} GROUP BY ALL) "
    f"WHERE {q(k)} IS NOT NULL GROUP BY {q(k)} HAVING sum(cnt) >= 2" for t, k in _KEYS])


def _orphans(child: str, fk) -> str:
    return (f"SELECT {q(fk.column)} AS child_key, count(*) AS n FROM {q(child)} c "
            f"WHERE {q(fk.column)} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {q(fk.parent)} p "
            f"WHERE p.{q(fk.parent_column)} = c.{q(fk.column)}) GROUP BY {q(fk.column)}")


FOREIGN_KEY_VIOLATIONS_SQL = _union([
    f"SELECT {_s(fk.name)} AS constraint_name, child_key, n FROM ({_orphans(child, fk)})"
    for child, fk in LIBRARY_FOREIGN_KEYS])

FOREIGN_KEY_SUMMARY_SQL = _union([
    f"SELECT {_s(fk.name)} AS constraint_name, "
    f"(SELECT count(*) FROM {q(child)}) AS n_child_rows, "
    f"(SELECT count(*) FROM {q(child)} WHERE {q(fk.column)} IS NULL) AS n_null_child, "
    f"(SELECT coalesce(sum(n), 0)::BIGINT FROM ({_orphans(child, fk)})) AS n_orphan_rows, "
    f"(SELECT count(*) FROM ({_orphans(child, fk)})) AS n_orphan_keys"
    for child, fk in LIBRARY_FOREIGN_KEYS])

FK_NEAR_MATCHES_SQL = _union([
    f"SELECT {_s(fk.name)} AS constraint_name, o.child_key, min(p.{q(fk.parent_column)}) "
    f"AS parent_key, any_value(o.n) AS n FROM ({_orphans(child, fk)}) o "
    f"JOIN {q(fk.parent)} p ON lower(rtrim(p.{q(fk.parent_column)}, ' ')) = "
    f"lower(rtrim(o.child_key, ' ')) GROUP BY o.child_key"
    for child, fk in LIBRARY_FOREIGN_KEYS])


def _missing(col: str, parent: str, pcol: str) -> str:
    return (f"(i.{q(col)} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {q(parent)} p "
            f"WHERE p.{q(pcol)} = i.{q(col)}))")


LOANS_BLOCKING_REFRESH_SQL = (
    "SELECT * FROM (SELECT i.issued_id, i.issued_member_id, i.issued_book_isbn, i.issued_emp_id, "
    f"{_missing('issued_member_id', 'members', 'member_id')} AS member_missing, "
    f"{_missing('issued_book_isbn', 'books', 'isbn')} AS book_missing, "
    f"{_missing('issued_emp_id', 'employees', 'emp_id')} AS employee_missing "
    "FROM issued_status i) WHERE member_missing OR book_missing OR employee_missing")

RETURN_LOAN_FLAGS_SQL = (
    "SELECT r.*, EXISTS (SELECT 1 FROM issued_status i "
    "WHERE i.issued_id IS NOT DISTINCT FROM r.issued_id) AS matched FROM return_status r")

RETURN_LOAN_MATCH_COUNTS_SQL = (
    f"SELECT matched, count(*) AS n FROM ({RETURN_LOAN_FLAGS_SQL}) GROUP BY matched")

ORPHAN_RETURNS_SQL = (
    "SELECT return_id, issued_id, return_book_name, return_date, return_book_isbn "
    f"FROM ({RETURN_LOAN_FLAGS_SQL}) WHERE NOT matched")

ORPHAN_RETURN_KEYS_SQL = f"SELECT issued_id FROM ({ORPHAN_RETURNS_SQL})"


def _rtrim_len(c: str) -> str:
    return f"length(rtrim({q(c)}, ' '))"


LENGTH_VIOLATIONS_SQL = _union([
    f"SELECT {_s(s.name)} AS table_name, {_s(c.name)} AS column_name, "
    f"CAST({c.max_len} AS INTEGER) AS max_allowed, "
    f"count(*) FILTER (WHERE {_rtrim_len(c.name)} > {c.max_len}) AS n, "
    f"CAST(max({_rtrim_len(c.name)}) AS INTEGER) AS max_len FROM {q(s.name)}"
    for s in LIBRARY_TABLES for c in s.limited_columns])

PREVIEW_LOANS_SQL = (
    "SELECT * FROM issued_status ORDER BY issued_id ASC NULLS LAST, "
    "issued_member_id ASC NULLS LAST, issued_book_name ASC NULLS LAST, "
    "issued_date ASC NULLS LAST, issued_book_isbn ASC NULLS LAST, "
    "issued_emp_id ASC NULLS LAST LIMIT 5")


def _load_select(table: str, src: str = "") -> str:
    spec = LIBRARY[table]
    cols = []
    for c in spec.columns:
        ref = f"{src}{q(c.name)}"
        cols.append(f"{typed_sql(table, c.name, ref)} AS {q(c.name)}" if c.kind != "text"
                    else f"{ref} AS {q(c.name)}")
    return ", ".join(cols)


LOAD_BRANCH_SQL = f"SELECT {_load_select('branch')} FROM branch"
LOAD_EMPLOYEES_SQL = f"SELECT {_load_select('employees')} FROM employees"
LOAD_BOOKS_SQL = f"SELECT {_load_select('books')} FROM books"
LOAD_MEMBERS_SQL = f"SELECT {_load_select('members')} FROM members"
LOAD_ISSUED_STATUS_SQL = f"SELECT {_load_select('issued_status')} FROM issued_status"
LOAD_RETURN_STATUS_SQL = (
    f"SELECT {_load_select('return_status', 'r.')} FROM return_status r "
    "WHERE EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_id = r.issued_id)")

_MONEY = (("employees", "salary"), ("books", "rental_price"))
_DATES = (("members", "reg_date"), ("issued_status", "issued_date"),
          ("return_status", "return_date"))


def _fails(t: str, c: str) -> str:
    return (f"({q(c)} IS NOT NULL AND {trim_sql(q(c))} <> '' AND "
            f"{typed_sql(t, c, q(c))} IS NULL)")


def _first_col(t: str) -> str:
    return LANDING_COLUMNS[t][0]


def _failing(cols, cond) -> str:
    return _union([
        f"SELECT {_s(t)} AS table_name, {q(_first_col(t))} AS row_key, {_s(c)} AS column_name, "
        f"{q(c)} AS value FROM {q(t)} WHERE {cond(t, c)}" for t, c in cols])


DECIMAL_CAST_FAILURES_SQL = _failing(_MONEY, _fails)
DATE_CAST_FAILURES_SQL = _failing(_DATES, _fails)
STRICT_DATE_CHECK_SQL = _failing(_DATES, lambda t, c: strict_fail_sql(q(c)))

CAST_FAILURE_SUMMARY_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {q(c)} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {trim_sql(q(c))} = '') AS n_blank, "
    f"count(*) FILTER (WHERE {_fails(t, c)}) AS n_failed, "
    f"count(*) FILTER (WHERE {typed_sql(t, c, q(c))} IS NOT NULL) AS n_converted FROM {q(t)}"
    for t, c in _MONEY + _DATES])

_LOADS = {"branch": LOAD_BRANCH_SQL, "employees": LOAD_EMPLOYEES_SQL, "books": LOAD_BOOKS_SQL,
          "members": LOAD_MEMBERS_SQL, "issued_status": LOAD_ISSUED_STATUS_SQL,
          "return_status": LOAD_RETURN_STATUS_SQL}

LOADED_NULL_PROFILE_SQL = _union([
    f"SELECT {_s(s.name)} AS table_name, {_s(c.name)} AS column_name, "
    f"{_s(c.spark_type)} AS data_type, count(*) AS n_rows, "
    f"count(*) - count({q(c.name)}) AS n_null FROM ({_LOADS[s.name]}) AS l"
    for s in LIBRARY_TABLES for c in s.columns])


def _scorecard(s) -> str:
    t = s.name
    fks = [fk for child, fk in LIBRARY_FOREIGN_KEYS if child == t]
    orphan = " OR ".join(_missing(fk.column, fk.parent, fk.parent_column) for fk in fks) or "false"
    long_ = " OR ".join(f"coalesce({_rtrim_len(c.name)} > {c.max_len}, false)"
                        for c in s.limited_columns) or "false"
    fails = " + ".join(f"(count(*) FILTER (WHERE {_fails(t, c.name)}))"
                       for c in s.typed_columns) or "0"
    k = q(s.key)
    return (f"SELECT {_s(t)} AS table_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE i.{k} IS NULL) AS n_null_keys, "
            f"count(*) FILTER (WHERE i.{k} IS NOT NULL AND "
            f"(SELECT count(*) FROM {q(t)} d WHERE d.{k} = i.{k}) >= 2) AS n_duplicate_key_rows, "
            f"count(*) FILTER (WHERE {orphan}) AS n_orphan_rows, "
            f"count(*) FILTER (WHERE {long_}) AS n_long_rows, "
            f"CAST({fails} AS BIGINT) AS n_cast_failures FROM {q(t)} i")


DATA_QUALITY_SCORECARD_SQL = _union([_scorecard(s) for s in LIBRARY_TABLES])

RETURNS_BEFORE_LOAN_SQL = (
    "SELECT r.return_id, r.issued_id, l.issued_date, r.return_date, "
    "CAST(date_diff('day', r.return_date, l.issued_date) AS INTEGER) AS days_early FROM "
    f"(SELECT return_id, issued_id, {date_sql(q('return_date'))} AS return_date "
    "FROM return_status) r JOIN "
    f"(SELECT issued_id, min({date_sql(q('issued_date'))}) AS issued_date FROM issued_status "
    "WHERE issued_id IS NOT NULL GROUP BY issued_id) l ON l.issued_id = r.issued_id "
    "WHERE r.return_date < l.issued_date")


def _repeats(s) -> str:
    every = ", ".join(q(c) for c in LANDING_COLUMNS[s.name])
    rows = f"(SELECT {every}, count(*) AS n FROM {q(s.name)} GROUP BY ALL)"
    return (f"SELECT {_s(s.name)} AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows, "
            "count(*) FILTER (WHERE n > 1) AS n_repeated_rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_surplus_rows, "
            f"coalesce(max(n), 0) AS max_copies, (SELECT count(*) FROM (SELECT {q(s.key)} FROM {rows} WHERE {q(s.key)} IS NOT NULL "
            f"GROUP BY 1 HAVING count(*) > 1)) AS n_conflicting_keys FROM {rows}")


DUPLICATE_ROWS_PROFILE_SQL = _union([_repeats(s) for s in LIBRARY_TABLES])

_ALL_VALUES = _union([f"SELECT {_s(t)} AS t, {_s(c)} AS c, {q(c)} AS v, count(*) AS n FROM {q(t)} "
                      f"WHERE trim({q(c)}, ' ') <> '' AND {q(c)} <> 'NULL' GROUP BY ALL"
                      for t, columns in LANDING_COLUMNS.items() for c in columns])
DISCOVER_REFERENCES_SQL = (
    f"WITH found AS ({_ALL_VALUES}), sizes AS (SELECT t, c, count(*) AS n, CAST(sum(n) AS BIGINT) AS r FROM found GROUP BY ALL) "
    "SELECT a.t AS child_table, a.c AS child_column, b.t AS parent_table, b.c AS parent_column, any_value(x.n) AS n_values, "
    "count(*) AS n_found, any_value(y.n) AS n_parent_values, any_value(y.r) AS n_parent_rows FROM found a JOIN found b "
    "ON a.v = b.v AND (a.t, a.c) <> (b.t, b.c) JOIN sizes x ON (x.t, x.c) = (a.t, a.c) JOIN sizes y ON (y.t, y.c) = (b.t, b.c) "
    "GROUP BY a.t, a.c, b.t, b.c")
