"""Column expressions used across the library (all JVM-side, no UDFs)."""

from quayside.functions.casts import (
    blank_to_null,
    is_blank,
    strict_iso_date,
    strict_iso_date_fails,
    try_date,
    try_money,
    trim_spaces,
)
from quayside.functions.names import dedupe_names, sanitize_name

__all__ = [
    "blank_to_null",
    "dedupe_names",
    "is_blank",
    "sanitize_name",
    "strict_iso_date",
    "strict_iso_date_fails",
    "trim_spaces",
    "try_date",
    "try_money",
]
