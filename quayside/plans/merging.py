"""Typed tables kept up to date from many deliveries: merged, or refreshed after each."""

from __future__ import annotations

import os
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.layout import cells, wide_layouts
from quayside.operators.util import side_by_side, union_all
from quayside.plans import publish as pb
from quayside.plans.deliveries import (known_cells, land_deliveries, plan_deliveries)
from quayside.plans.inbox_reports import read_lines
from quayside.plans.valid_rows import publish_rows_to
from quayside.session import work_folder
from quayside.sources.tables import read_table, table_stage
from quayside.spec import LANDING_COLUMNS, LIBRARY_TABLES, TableSpec


def _named(table: str) -> list[Column]:
    return [F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(LANDING_COLUMNS[table])]


# ---------------------------------------------------------------- merge of all folders

def latest_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The latest record of each key, where it stands, and how many there were.

    ``records`` has arrived_at, file_path, line_no and ``cells``.  Records count by arrival,
    then path, then line; those without a key are left out.
    """
    key = F.get("cells", F.lit(LANDING_COLUMNS[spec.name].index(spec.key)))
    order = F.struct("arrived_at", "file_path", "line_no")
    latest = records.withColumn("row_key", key).where("row_key is not null").groupBy("row_key").agg(
        F.max_by(F.struct("file_path", "line_no", "cells"), order).alias("latest"),
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("cells").alias("n_versions"))
    return latest.select("row_key", "latest.*", "n_records", "n_versions")


def merge_batch_folders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge all batch folders' exports into one set of typed tables, published under ``target``.

    Returns every key with its latest record's place and, if that was rejected, the reason.
    """
    target = target or work_folder(spark, "merged_folders")
    stage = table_stage(os.path.join(target, "_landed"))
    plan = plan_deliveries(read_lines(spark, folder).withColumn("path", F.col("file_path")), stage)
    files = wide_layouts(plan.report.where((F.col("status") == "loaded") & F.col("table_name").isin(*LANDING_COLUMNS)))
    keys = files.select("folder", "file_name", "file_path", "arrived_at", "places")
    landed = stage("cells", plan.landed.join(keys, ["folder", "file_name"]).select(
        "table_name", "arrived_at", "file_path", "line_no", cells(F.col("fields"), F.col("places")).alias("cells")))
    latest = {}
    for spec in LIBRARY_TABLES:
        rows = landed.where(F.col("table_name") == spec.name)
        rows = rows.withColumn("cells", known_cells(F.col("cells"), F.lit(len(LANDING_COLUMNS[spec.name]))))
        latest[spec.name] = stage(f"latest/{spec.name}", latest_records(rows, spec))
    judged = publish_rows_to(spark, {name: rows.select(*_named(name)) for name, rows in latest.items()}, target)
    return union_all([latest[s.name].join(judged[s.name].select(F.col(s.key).alias("row_key"), "reason"), "row_key").select(
        F.lit(s.name).alias("table_name"), "row_key", "file_path", "line_no", "n_records", "n_versions", "reason")
        for s in LIBRARY_TABLES])


# ---------------------------------------------------------------- refresh after every delivery

def table_states(report: DataFrame, files: DataFrame, versions: DataFrame) -> DataFrame:
    """What each folder's landing tables hold after every delivery: folder, delivered_at, table_name, cells.

    A table stays as it was until a file replaces it, so a version stands for all deliveries
    from its own to the one that replaces it.
    """
    times = report.groupBy("folder").agg(F.collect_set("arrived_at").alias("_times"))
    stands = files.join(times, "folder").select("folder", "table_name", "arrived_at", F.filter(
        "_times", lambda t: (t >= F.col("arrived_at")) & (F.col("next_at").isNull() | (t < F.col("next_at")))).alias("_times"))
    return versions.join(stands, ["folder", "table_name", "arrived_at"]).select(
        "folder", F.explode("_times").alias("delivered_at"), "table_name", "cells")


def row_changes(rows: DataFrame, deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """How a typed table differs from that of the folder's delivery before, by primary key.

    One row per changed key: folder, delivered_at, row_key, ``change`` (``inserted``,
    ``updated`` or ``deleted``), and the row before and after as JSON.
    """
    row = F.struct(*[c.name for c in spec.columns])
    now = rows.select("folder", "delivered_at", F.col(spec.key).alias("row_key"), F.lit(None).alias("old"), row.alias("new"))
    before = rows.join(deliveries.where("next_at is not null"), ["folder", "delivered_at"]).select(
        "folder", F.col("next_at").alias("delivered_at"), F.col(spec.key).alias("row_key"), row.alias("old"), F.lit(None).alias("new"))
    met = now.unionByName(before).groupBy("folder", "delivered_at", "row_key").agg(
        F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(~F.col("old").eqNullSafe(F.col("new")), "updated"))
    return met.withColumn("change", change).where("change is not null").select(
        "folder", "delivered_at", "row_key", "change", F.to_json("old").alias("old"), F.to_json("new").alias("new"))


def refresh_each_delivery(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Refresh each folder's typed tables after every delivery and report what changed.

    The typed tables and the quarantine are published under ``target`` with their folder and
    ``delivered_at``; ``<target>/changes/<table_name>`` is the change log.
    """
    target = target or work_folder(spark, "delivery_refreshes")
    stage = table_stage(target)
    files, versions = land_deliveries(spark, read_table(spark, folder, "deliveries"), target)
    report = spark.read.parquet(os.path.join(target, "deliveries", "_report"))
    states = stage("states", table_states(report, files, versions))
    following = F.lead("delivered_at").over(Window.partitionBy("folder").orderBy("delivered_at"))
    deliveries = report.select("folder", F.col("arrived_at").alias("delivered_at")).distinct().withColumn("next_at", following)
    scope = ("folder", "delivered_at")
    landing = {name: states.where(F.col("table_name") == name).select(*scope, *_named(name)) for name in LANDING_COLUMNS}
    judged = publish_rows_to(spark, landing, target, scope)
    logs = side_by_side([partial(stage, f"changes/{s.name}", row_changes(pb.read_published(spark, target, s.name), deliveries, s))
                         for s in LIBRARY_TABLES])
    counts = []
    for spec, changes in zip(LIBRARY_TABLES, logs):
        kept = judged[spec.name].groupBy(*scope).agg(
            F.count_if(F.col("reason").isNull()).alias("n_published"), F.count_if(F.col("reason").isNotNull()).alias("n_rejected"))
        changed = changes.groupBy(*scope).agg(*[F.count_if(F.col("change") == kind).alias(f"n_{kind}")
                                                for kind in ("inserted", "updated", "deleted")])
        rows = reduce(lambda a, b: a.join(b, list(scope), "left"), (deliveries, kept, changed))
        counts.append(rows.select("folder", F.col("delivered_at").alias("arrived_at"), F.lit(spec.name).alias("table_name"), *[
            F.coalesce(f"n_{c}", F.lit(0)).cast("bigint").alias(f"n_{c}")
            for c in ("published", "rejected", "inserted", "updated", "deleted")]))
    return union_all(counts)
