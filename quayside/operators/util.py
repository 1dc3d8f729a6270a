"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

T = TypeVar("T")

#: Spark jobs started at once; more would only share the same cores.
JOBS = 4


def side_by_side(jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run jobs that don't need each other at the same time; their results in order.

    Small jobs leave most cores idle, and large ones do when their last tasks end.
    """
    with ThreadPoolExecutor(JOBS) as pool:
        return list(pool.map(lambda job: job(), jobs))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """``unionByName`` of a non-empty list of frames with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def per_column_rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    """One aggregate pass over ``df`` that yields one output row per struct.

    ``rows`` are struct expressions built from aggregate functions (for
    example one struct per column of the table).  They are evaluated in a
    single ``agg`` - one scan with partial and final aggregation - and then
    exploded, so profiling 30 columns costs one pass, not 30 jobs.
    """
    return df.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
