"""Declared schemas of the typed library tables.

A :class:`TableSpec` names a table's columns in order, with each column's
target kind (``text``, ``decimal`` or ``date``) and, for text, its declared
``VARCHAR`` limit in characters.  It also carries the primary key and the
foreign keys of which the table is the child.  Operators work on any spec;
``LIBRARY_TABLES`` is the lending-library set, listed parents first so a
refresh can load in that order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

TEXT = "text"
DECIMAL = "decimal"
DATE = "date"

# The money type of the typed tables: DECIMAL(10,2).
MONEY_PRECISION = 10
MONEY_SCALE = 2


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str = TEXT
    max_len: int | None = None

    @property
    def spark_type(self) -> str:
        if self.kind == DECIMAL:
            return f"decimal({MONEY_PRECISION},{MONEY_SCALE})"
        if self.kind == DATE:
            return "date"
        return "string"


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    parent: str
    parent_column: str
    # "fail": an orphan fails the refresh; "drop": orphans are dropped on load.
    on_orphan: str = "fail"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: str
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def limited_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.kind == TEXT and c.max_len is not None]

    @property
    def typed_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.kind != TEXT]


def _t(name: str, n: int) -> ColumnSpec:
    return ColumnSpec(name, TEXT, n)


# The six typed tables of the lending library, parents first.  Text limits are
# the VARCHAR(n) sizes of the target tables; the foreign key names are the
# constraint names of the target database.
BRANCH = TableSpec(
    "branch",
    (_t("branch_id", 10), _t("manager_id", 10), _t("branch_address", 100), _t("contact_no", 20)),
    key="branch_id",
)
EMPLOYEES = TableSpec(
    "employees",
    (_t("emp_id", 10), _t("emp_name", 50), _t("position", 50), ColumnSpec("salary", DECIMAL),
     _t("branch_id", 10)),
    key="emp_id",
    foreign_keys=(ForeignKey("FK_employees_branch", "branch_id", "branch", "branch_id"),),
)
BOOKS = TableSpec(
    "books",
    (_t("isbn", 20), _t("book_title", 100), _t("category", 50), ColumnSpec("rental_price", DECIMAL),
     _t("status", 20), _t("author", 100), _t("publisher", 100)),
    key="isbn",
)
MEMBERS = TableSpec(
    "members",
    (_t("member_id", 10), _t("member_name", 50), _t("member_address", 100),
     ColumnSpec("reg_date", DATE)),
    key="member_id",
)
ISSUED_STATUS = TableSpec(
    "issued_status",
    (_t("issued_id", 10), _t("issued_member_id", 10), _t("issued_book_name", 100),
     ColumnSpec("issued_date", DATE), _t("issued_book_isbn", 20), _t("issued_emp_id", 10)),
    key="issued_id",
    foreign_keys=(
        ForeignKey("FK_issued_status_members", "issued_member_id", "members", "member_id"),
        ForeignKey("FK_issued_status_books", "issued_book_isbn", "books", "isbn"),
        ForeignKey("FK_issued_status_employees", "issued_emp_id", "employees", "emp_id"),
    ),
)
RETURN_STATUS = TableSpec(
    "return_status",
    (_t("return_id", 10), _t("issued_id", 10), ColumnSpec("return_date", DATE)),
    key="return_id",
    foreign_keys=(
        ForeignKey("FK_return_status_issued", "issued_id", "issued_status", "issued_id",
                   on_orphan="drop"),
    ),
)

LIBRARY_TABLES: tuple[TableSpec, ...] = (BRANCH, EMPLOYEES, BOOKS, MEMBERS, ISSUED_STATUS,
                                         RETURN_STATUS)
LIBRARY = {t.name: t for t in LIBRARY_TABLES}

# Foreign keys in the order the target database declares them.
LIBRARY_FOREIGN_KEYS: tuple[tuple[str, ForeignKey], ...] = (
    ("issued_status", ISSUED_STATUS.foreign_keys[0]),
    ("issued_status", ISSUED_STATUS.foreign_keys[1]),
    ("issued_status", ISSUED_STATUS.foreign_keys[2]),
    ("return_status", RETURN_STATUS.foreign_keys[0]),
    ("employees", EMPLOYEES.foreign_keys[0]),
)

# The landing export of return_status carries two more columns that the typed
# table does not keep.
LANDING_EXTRA_COLUMNS = {"return_status": ("return_book_name", "return_book_isbn")}

# Column order of each table's landing export (the typed columns plus any
# columns the typed table drops, in file order).
LANDING_COLUMNS = {
    t.name: t.column_names for t in LIBRARY_TABLES
}
LANDING_COLUMNS["return_status"] = ["return_id", "issued_id", "return_book_name", "return_date",
                                    "return_book_isbn"]
