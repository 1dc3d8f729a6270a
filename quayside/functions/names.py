"""Identifier rules for table and column names taken from CSV files.

``sanitize_name`` makes one safe lower-case identifier; ``dedupe_names`` makes
the names of one header unique.  Both are Column expressions so a header of
any file is normalised on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"


def sanitize_name(c: Column) -> Column:
    """Safe identifier from a raw name.

    Strip white space, then a leading byte-order mark; replace each run of
    characters other than letters and digits of any script by ``_``; strip ``_`` at both ends;
    use ``col`` if nothing is left; prefix ``_`` to a leading digit;
    lower-case.
    """
    s = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    s = F.regexp_replace(s, "^" + BOM + "+", "")
    s = F.regexp_replace(s, r"[^\p{L}\p{Nd}_]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    s = F.when(s == F.lit(""), F.lit("col")).otherwise(s)
    s = F.when(s.rlike(r"(?U)^\d"), F.concat(F.lit("_"), s)).otherwise(s)
    return F.lower(s)


def dedupe_names(names: Column) -> Column:
    """Make an array of names unique, left to right.

    A name already given to an earlier column becomes ``name_k`` with the
    smallest ``k >= 1`` not yet given.  Among ``n`` given names one of
    ``1 .. n + 1`` is always free, so the candidate range is bounded.
    """
    def step(acc: Column, name: Column) -> Column:
        free_k = F.filter(
            F.sequence(F.lit(1), F.size(acc) + 1),
            lambda k: ~F.array_contains(acc, F.concat(name, F.lit("_"), k.cast("string"))),
        )
        chosen = F.when(~F.array_contains(acc, name), name).otherwise(
            F.concat(name, F.lit("_"), F.element_at(free_k, 1).cast("string")))
        return F.concat(acc, F.array(chosen))

    return F.aggregate(names, F.array().cast("array<string>"), step)
