"""Publish the rows that satisfy every declared constraint and set the others aside.

The strict refresh refuses a whole run for one bad row.  Here each row is judged by
itself, parents before children, and a child of a rejected parent is rejected as well:

1. ``null_key``        - its primary key is null;
2. ``conflicting_key`` - another, different row has the same key;
3. ``too_long``        - a text is over its declared limit;
4. ``orphan``          - it refers to a row that no kept parent is.

Exact repeats of a row count as one.  So the published tables satisfy every primary
key, foreign key and length limit.  They go to a run folder with the quarantined rows
and are published together; the tables published before stay until then.

Many sets of tables, one per folder say, can be judged at once: ``scope`` names the
columns that tell them apart, and keys count within it.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.conform import conform_column
from quayside.operators.integrity import over_limit_any
from quayside.operators.util import side_by_side, union_all
from quayside.plans import publish as pb
from quayside.session import work_folder
from quayside.sources.tables import read_landing, table_stage
from quayside.spec import LIBRARY_TABLES, TableSpec


def judge_rows(rows: DataFrame, spec: TableSpec, kept: dict[str, DataFrame], scope: tuple[str, ...] = (), stage=None) -> DataFrame:
    """The different rows of a landing table with ``n_copies`` and ``reason`` (null if kept).

    ``kept`` has the judged parent tables.  Keys are counted and references looked up
    by value first, so that one value on many rows is a single row in each join.  Only rows
    without a key of their own can be copies, so no others are compared as a whole.
    A row with its own key is known by it: its broken references are found from its key and
    references alone, and the whole row moves once at most, to meet what is said of its key.

    ``stage(name, df)`` may write the repeated keys, the missing references and the keys of
    rows that make them as tables.  Spark then knows that they are small, and whole rows
    need not move at all.
    """
    stage = stage or (lambda name, df: df)
    key = [*scope, spec.key]
    keyed = rows.where(F.col(spec.key).isNotNull())
    found = {"repeated": keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key)}
    for fk in spec.foreign_keys:
        parents = kept[fk.parent].where("reason is null").select(*scope, F.col(fk.parent_column).alias(fk.column))
        found[f"missing_{fk.column}"] = rows.where(F.col(fk.column).isNotNull()).select(*scope, fk.column).distinct().join(
            parents, [*scope, fk.column], "left_anti")
    repeated, *missing = side_by_side([partial(stage, name, df) for name, df in found.items()])
    single = keyed.join(repeated, key, "left_anti").select(
        *rows.columns, F.lit(1).cast("bigint").alias("n_copies"), F.lit(None).cast("boolean").alias("_conflict"))
    others = (keyed.join(repeated, key, "left_semi").unionByName(rows.where(F.col(spec.key).isNull()))
              .groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n_copies")))
    shared = (others.where(F.col(spec.key).isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").select(*key, F.lit(True).alias("_conflict")))
    others = others.join(shared, key, "left")
    orphan = F.lit(False)
    if missing:
        broken = [keyed.select(*dict.fromkeys([*key, fk.column])).join(values, [*scope, fk.column], "left_semi").select(*key)
                  for fk, values in zip(spec.foreign_keys, missing)]
        single = single.join(stage("broken", union_all(broken).distinct()).withColumn("_orphan", F.lit(True)), key, "left")
        for i, (fk, values) in enumerate(zip(spec.foreign_keys, missing)):
            others = others.join(values.withColumn(f"_orphan_{i}", F.lit(True)), [*scope, fk.column], "left")
        others = others.withColumn("_orphan", F.coalesce(*[f"_orphan_{i}" for i in range(len(missing))])).drop(
            *[f"_orphan_{i}" for i in range(len(missing))])
        orphan = F.col("_orphan").isNotNull()
    out = single.unionByName(others)
    for fk in spec.foreign_keys:
        if fk.on_orphan == "drop":  # such a row means nothing without its parent
            orphan = orphan | F.col(fk.column).isNull()
    reason = (F.when(F.col(spec.key).isNull(), "null_key").when(F.col("_conflict"), "conflicting_key")
              .when(over_limit_any(spec), "too_long").when(orphan, "orphan"))
    return out.select(*rows.columns, "n_copies", reason.alias("reason"))


def publish_rows_to(spark: SparkSession, landing: dict[str, DataFrame], target: str, scope: tuple[str, ...] = (),
                    specs: tuple[TableSpec, ...] = LIBRARY_TABLES) -> dict[str, DataFrame]:
    """Judge, write and publish all tables under ``target``; return the judged rows of each.

    A run holds each typed table under its name (see :func:`quayside.plans.publish.read_published`)
    and the rejected rows, with all landing columns and their reason, under ``quarantine``.
    """
    run_id = pb.new_run_id()
    stage = table_stage(pb.run_folder(target, run_id))
    judged: dict[str, DataFrame] = {}
    outputs: dict[str, DataFrame] = {}
    for spec in specs:
        found = table_stage(os.path.join(pb.run_folder(target, run_id), "_found", spec.name))
        rows = judged[spec.name] = stage(f"_judged/{spec.name}", judge_rows(landing[spec.name], spec, judged, scope, found))
        kept = rows.where("reason is null")
        outputs[spec.name] = kept.select(*scope, *[conform_column(kept, c) for c in spec.columns])
        outputs[f"quarantine/{spec.name}"] = rows.where("reason is not null")
    side_by_side([partial(stage, name, df) for name, df in outputs.items()])
    pb.publish(spark, target, run_id)
    return judged


def rejected_rows(judged: dict[str, DataFrame], specs: tuple[TableSpec, ...] = LIBRARY_TABLES) -> DataFrame:
    """One row per rejected row: table_name, row_key, reason, n_copies."""
    return union_all([judged[s.name].where("reason is not null").select(
        F.lit(s.name).alias("table_name"), F.col(s.key).alias("row_key"), "reason", "n_copies") for s in specs])


def publish_valid_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Refresh the typed tables with every valid row; returns the rejected ones with their reasons."""
    target = target or work_folder(spark, "valid_rows")
    return rejected_rows(publish_rows_to(spark, read_landing(spark, folder), target))


def published_tables(spark: SparkSession, folder: str, name: str) -> dict[str, DataFrame]:
    """The typed tables that :func:`publish_valid_rows` publishes for ``folder``, for one report."""
    target = work_folder(spark, name)
    publish_rows_to(spark, read_landing(spark, folder), target)
    return {s.name: pb.read_published(spark, target, s.name) for s in LIBRARY_TABLES}


def quarantined(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The rows of a table that the latest run set aside, with their reasons."""
    return pb.read_published(spark, target, os.path.join("quarantine", name))
