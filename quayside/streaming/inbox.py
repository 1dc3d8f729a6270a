"""Land inbox files continuously as their lines arrive.

Lines stream in arrival order.  Each micro-batch parses only the files whose lines it
brings, so the work grows with what arrives, however much has arrived before:

1. its lines are appended to a line store, partitioned by micro-batch (a replayed
   batch overwrites its own partition, so no line is stored twice);
2. its files are ingested; of a file that began in earlier micro-batches, the stored
   lines are read again, from those micro-batches' partitions only;
3. their outcomes, landed records and rejects are written under the micro-batch's id.

A file's outcome also depends on its folder: two files landing under one table name
clash, whichever arrived first.  That is settled when the report is read, from one row
per file.  Of a file decided by several micro-batches the last one counts, and landed
records and rejects are read under the same rules.

The stream's checkpoint records which micro-batches committed, so a restart
resumes without loss or repeats, and the final report equals a batch
ingest of all lines.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.inbox_reports import MAX_ERRORS
from quayside.plans.ingest import (LANDED_SCHEMA, REJECTS_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA,
                                   plan_ingest)
from quayside.sources.tables import table_stage

STORE_SCHEMA = "file_path string, line_no long, line string, batch_id long"


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def _outcomes(spark: SparkSession, target: str) -> DataFrame:
    """What each micro-batch decided for its files, ``batch_id`` included."""
    schema = REPORT_SCHEMA + ", batch_id long"
    try:
        return spark.read.schema(schema).parquet(os.path.join(target, "report"))
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], schema)


def process_batch(batch: DataFrame, batch_id: int, target: str,
                  max_errors: int = MAX_ERRORS) -> None:
    """Handle one micro-batch of lines (see the module description)."""
    spark = batch.sparkSession
    store = os.path.join(target, "lines")
    decided = F.lit(batch_id).cast("long").alias("batch_id")
    _overwrite_partitions(batch.select("file_path", "line_no", "line", decided), store, "batch_id")
    stored = spark.read.schema(STORE_SCHEMA).parquet(store)
    files = stored.where(F.col("batch_id") == batch_id).select("file_path").distinct()
    begun = (_outcomes(spark, target).where(F.col("batch_id") < batch_id)
             .join(files, "file_path", "left_semi").select("batch_id").distinct())
    lines = stored.where(F.col("batch_id").isin(batch_id, *[r["batch_id"] for r in begun.collect()]))
    plan = plan_ingest(lines.join(files, "file_path", "left_semi").drop("batch_id"), max_errors,
                       stage=table_stage(os.path.join(target, "_staged", str(batch_id))))
    for name, rows in (("landing", plan.landed), ("rejects", plan.rejects)):
        _overwrite_partitions(rows.select("*", decided), os.path.join(target, name),
                              "folder", "batch_id")
    _overwrite_partitions(plan.report.select("*", decided), os.path.join(target, "report"), "batch_id")


def start_inbox_stream(lines_stream: DataFrame, target: str, checkpoint: str,
                       max_errors: int = MAX_ERRORS,
                       available_now: bool = True) -> StreamingQuery:
    """Start landing a stream of lines under ``target``."""
    writer = (lines_stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, target, max_errors))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _current_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """Each file's latest outcome, with name clashes among all files that have arrived."""
    outcomes = _outcomes(spark, target)
    latest = (outcomes.groupBy("file_path").agg(F.max_by(F.struct(*outcomes.columns), "batch_id").alias("last"))
              .select("last.*"))
    clash = F.count(F.lit(1)).over(Window.partitionBy("folder", "table_name")) > 1
    kept = [F.when(F.col("_clash"), F.lit(value)).otherwise(F.col(name)).alias(name)
            for name, value in (("status", "name_collision"), ("n_loaded", 0), ("n_rejected", 0))]
    return latest.withColumn("_clash", clash).select("folder", "file_name", "table_name", *kept, "batch_id")


def stream_report(spark: SparkSession, target: str) -> DataFrame:
    """Current per-file outcome of the inbox stream."""
    return _current_outcomes(spark, target).select(*REPORT_COLUMNS)


def _current(spark: SparkSession, target: str, name: str, schema: str, statuses: list[str]) -> DataFrame:
    """Rows of an output table for files of these statuses, from the micro-batch that last decided each."""
    files = _current_outcomes(spark, target).where(F.col("status").isin(statuses))
    rows = spark.read.schema(schema + ", batch_id long").parquet(os.path.join(target, name))
    keys = ["folder", "file_name", "batch_id"]
    return rows.join(files.select(*keys), keys, "left_semi").drop("batch_id")


def visible_landing(spark: SparkSession, target: str) -> DataFrame:
    """Landed records of files whose current status is ``loaded``."""
    return _current(spark, target, "landing", LANDED_SCHEMA, ["loaded"])


def visible_rejects(spark: SparkSession, target: str) -> DataFrame:
    """The current reject log: malformed records of files that loaded or failed."""
    return _current(spark, target, "rejects", REJECTS_SCHEMA, ["loaded", "failed"])
