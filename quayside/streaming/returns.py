"""Load returns continuously as they arrive.

Returns stream in; loaded loans are a static table.  A stream-static left
semi join keeps returns whose ``issued_id`` equals some loan's (a null never
matches, a repeated loan id never multiplies a return), the date is
converted by the safe rule, and kept rows are appended to the typed returns
table by the file sink, whose commit log together with the checkpoint makes
each micro-batch land exactly once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.conform import conform
from quayside.operators.integrity import keep_matched
from quayside.session import work_folder
from quayside.sources.tables import read_table, table_path
from quayside.spec import RETURN_STATUS


def typed_returns(returns: DataFrame, loans: DataFrame) -> DataFrame:
    """Returns with a loan, conformed to the typed schema (batch or stream)."""
    return conform(keep_matched(returns, "issued_id", loans, "issued_id"), RETURN_STATUS)


def start_returns_stream(returns_stream: DataFrame, loans: DataFrame, sink: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending typed returns to the Parquet table at ``sink``."""
    writer = (typed_returns(returns_stream, loans).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a table's files, from their metadata alone."""
    return spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0


def stream_load_returns(spark: SparkSession, folder: str, target: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``return_status`` against the loans of ``folder`` to completion
    and return the typed returns table the stream wrote.

    Every micro-batch reads all loans.  Unless a number of files is given, it takes about as many
    bytes of returns as the loans have, so that this work grows with the tables and not with
    the number of files times the loans.
    """
    target = target or work_folder(spark, "returns_stream")
    loans = read_table(spark, folder, "issued_status")
    returns = read_table(spark, folder, "return_status")
    path = table_path(folder, "return_status")
    name = os.path.basename(path)
    reader = spark.readStream.schema(returns.schema)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", max(1, stored_bytes(spark, table_path(folder, "issued_status"))))
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if [os.path.basename(file) for file in returns.inputFiles()] == [name]:
        # A file stream needs a folder, so a table that is one file is picked by name.
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    q = start_returns_stream(stream, loans, os.path.join(target, "return_status"),
                             os.path.join(target, "_checkpoint"))
    q.awaitTermination()
    return spark.read.schema(typed_returns(returns, loans).schema).parquet(
        os.path.join(target, "return_status"))
