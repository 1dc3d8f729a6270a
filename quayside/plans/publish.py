"""Run folders and an append-only publish log.

A job writes its complete output to ``<target>/runs/<run_id>/`` and only
after validating it appends ``run_id`` to ``<target>/_publish_log``.
Readers resolve the latest published run, so they see either the previous
complete output or the new complete output, never a half-written one.  Each
call is a new run unless the caller names one: a run that stopped part way
leaves an unpublished folder, and rerunning with the same ``run_id``
overwrites it.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_folder(target: str, run_id: str) -> str:
    return os.path.join(target, "runs", run_id)


def publish_log_path(target: str) -> str:
    return os.path.join(target, "_publish_log")


def new_run_id() -> str:
    """An id no other run has; ids sort by the time their runs began."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, target: str, run_id: str) -> None:
    """Append ``run_id`` to the publish log (one small committed file)."""
    (spark.range(1).select(F.lit(run_id).alias("run_id"), F.lit(time.time_ns()).alias("seq"))
     .write.mode("append").parquet(publish_log_path(target)))


def published_run(spark: SparkSession, target: str) -> str | None:
    """The run id most recently published under ``target``, if any."""
    try:
        log = spark.read.parquet(publish_log_path(target))
    except AnalysisException:
        return None
    row = log.orderBy(F.desc("seq"), F.desc("run_id")).select("run_id").first()
    return row["run_id"] if row else None


def read_published(spark: SparkSession, target: str, name: str,
                   schema: str | None = None) -> DataFrame:
    """Read output ``name`` of the latest published run (with ``schema`` when
    given, so partition values are never re-typed by inference)."""
    run_id = published_run(spark, target)
    if run_id is None:
        raise FileNotFoundError(f"nothing published under {target}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(os.path.join(run_folder(target, run_id), name))
