"""Typed loads: each landing table conformed to its declared schema.

Text passes through unchanged, money and dates use the safe conversions, and
the only rows removed are returns whose loan is not among the loaded loans
(the one foreign key declared ``on_orphan="drop"``).  Loans with unknown
members, books or staff are kept; they fail validation instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.conform import conform
from quayside.operators.integrity import keep_matched
from quayside.sources.tables import read_landing, read_table
from quayside.spec import LIBRARY, LIBRARY_TABLES, TableSpec


def load_table(landing: dict[str, DataFrame], spec: TableSpec,
               loaded: dict[str, DataFrame] | None = None) -> DataFrame:
    """Conform ``landing[spec.name]``; drop orphans of ``drop`` foreign keys.

    ``loaded`` holds already-loaded parent tables; when a parent is missing
    there it is conformed from ``landing`` (keys are text, so the loaded key
    equals the landing key).
    """
    loaded = loaded or {}
    out = landing[spec.name]
    for fk in spec.foreign_keys:
        if fk.on_orphan != "drop":
            continue
        parent = loaded.get(fk.parent)
        if parent is None:
            parent = conform(landing[fk.parent], LIBRARY[fk.parent])
        out = keep_matched(out, fk.column, parent, fk.parent_column)
    return conform(out, spec)


def load_all(landing: dict[str, DataFrame],
             specs: tuple[TableSpec, ...] = LIBRARY_TABLES) -> dict[str, DataFrame]:
    """Load every table, parents first, children checked against loaded parents."""
    loaded: dict[str, DataFrame] = {}
    for spec in specs:
        loaded[spec.name] = load_table(landing, spec, loaded)
    return loaded


def _load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spec = LIBRARY[name]
    needed = {name} | {fk.parent for fk in spec.foreign_keys if fk.on_orphan == "drop"}
    landing = {n: read_table(spark, folder, n) for n in needed}
    return load_table(landing, spec)


def load_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Typed branch rows: four text columns copied unchanged."""
    return _load(spark, folder, "branch")


def load_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Typed employees: text unchanged, salary by the safe money rule."""
    return _load(spark, folder, "employees")


def load_books(spark: SparkSession, folder: str) -> DataFrame:
    """Typed books: text unchanged, rental_price by the safe money rule."""
    return _load(spark, folder, "books")


def load_members(spark: SparkSession, folder: str) -> DataFrame:
    """Typed members: text unchanged, reg_date by the safe date rule."""
    return _load(spark, folder, "members")


def load_issued_status(spark: SparkSession, folder: str) -> DataFrame:
    """Typed loans: text unchanged, issued_date by the safe date rule; orphans kept."""
    return _load(spark, folder, "issued_status")


def load_return_status(spark: SparkSession, folder: str) -> DataFrame:
    """Typed returns whose loan id is among the loans, return_date converted."""
    return _load(spark, folder, "return_status")


def loaded_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six typed tables from the landing tables in ``folder``."""
    return load_all(read_landing(spark, folder))
