"""Places of rows in a sorted order, found without gathering the rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` counts rows in its low bits and partitions above them.
_PARTITION_BITS = 33


def numbered(rows: DataFrame, order: list[str], stage: Callable[[str, DataFrame], DataFrame], name: str, group: str) -> DataFrame:
    """``rows`` with ``index``, their place from 0 within ``group`` by ``order``, and ``total``, the group's rows.

    Rows are dealt out by ranges of the sort key and written sorted with ``stage(name, rows)``; a row's
    place is then its place in its part plus the rows of the parts before.  Rows equal in ``order`` come
    in the order of the table, so one value on most rows is spread over parts as well.  ``group`` has no
    nulls; nulls in ``order`` come first.
    """
    keys = [group, *order, "_tie"]
    written = stage(name, rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys)
                    .sortWithinPartitions(*keys).drop("_tie").withColumn("_at", F.monotonically_increasing_id()))
    written = written.withColumn("_part", F.shiftright("_at", _PARTITION_BITS))
    parts = written.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    all_parts = Window.partitionBy(group)
    before = all_parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(all_parts).alias("total"))
    return (written.join(parts, [group, "_part"]).withColumn("index", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))
