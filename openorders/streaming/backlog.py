"""Streaming versions of the backlog, funnel and current-state jobs.

Export lines arrive as files in a folder (``readStream`` over Parquet). The
checkpoint holds a stream's progress, so a restarted query resumes exactly where it
stopped. ``foreachBatch`` sums up every micro-batch per key and appends that to an
updates table under ``batch_id=<n>/attempt=<id>``; nothing is overwritten or deleted.

Reading the updates table merges the batches: the first line of a key is the earliest
of all batches, its counts add up. No stream keeps keys in memory between batches, so
late lines of any age are welcome and an executor never holds more than a batch. A batch
written twice (a replay after a failure) counts once. What depends on several streams is
logged as it arrives and put together when the log is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from openorders.operators import grid
from openorders.operators.lines import flag_lines, kept_lines
from openorders.operators.orders import first_line_per_order, store_day_counts
from openorders.operators.versions import STATE_COLUMNS, VERSION_FIELDS, latest_versions
from openorders.sources.sinks import stage
from openorders.sources.tables import export_lines_schema


def read_line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Export lines arriving as Parquet files in ``source``.

    A batch takes all files that have arrived, so that all executors share its work, or at most
    ``files_per_batch``.
    """
    reader = spark.readStream.schema(export_lines_schema())
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def _start(arriving: DataFrame, summed_up: Callable[[DataFrame], DataFrame], checkpoint: str, out: str,
           available_now: bool) -> StreamingQuery:
    """Append ``summed_up`` of every batch to the table at ``out``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        summed_up(batch).write.parquet(f"{out}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")

    writer = arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# -- per-file backlog --------------------------------------------------------------

def backlog_stream(lines: DataFrame, checkpoint: str, out: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the first kept line of every (file, order) as lines stream in."""
    def first_lines(batch: DataFrame) -> DataFrame:
        return kept_lines(flag_lines(batch)).groupBy("file_id", "order_key").agg(
            F.min(F.struct("line_no", "store", "day_key")).alias("first"))

    return _start(lines, first_lines, checkpoint, out, available_now)


def backlog_stream_result(spark: SparkSession, out: str) -> DataFrame:
    """Per-file store-by-day counts with overdue flags from the streamed first lines."""
    updates = spark.read.parquet(out)
    first = updates.groupBy("file_id", "order_key").agg(F.min("first").alias("first"))
    lines = first.select("file_id", "order_key", F.col("first.store").alias("store"),
                         F.col("first.day_key").alias("day_key"))
    cells = store_day_counts(lines, ["file_id"])
    return grid.overdue_vs_latest(cells, ["file_id"]).select(
        "file_id", "store", "day_key", "order_count", "overdue")


# -- per-file funnel ---------------------------------------------------------------

def funnel_stream(lines: DataFrame, checkpoint: str, out: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep line and excluded-line counts of every (file, order) as lines stream in."""
    def counts(batch: DataFrame) -> DataFrame:
        return flag_lines(batch).groupBy("file_id", "order_key").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if("excluded").alias("excluded_lines"))

    return _start(lines, counts, checkpoint, out, available_now)


def funnel_stream_result(spark: SparkSession, out: str) -> DataFrame:
    """Per-file funnel counts from the streamed per-order counts.

    Of a batch that was written more than once, the attempt with the most lines is a whole one.
    """
    updates = spark.read.parquet(out)
    attempts = updates.groupBy("batch_id", "attempt").agg(F.sum("lines").alias("lines"))
    whole = attempts.groupBy("batch_id").agg(F.max(F.struct("lines", "attempt")).alias("most")).select(
        "batch_id", F.col("most.attempt").alias("attempt"))
    per_key = updates.join(F.broadcast(whole), ["batch_id", "attempt"], "left_semi").groupBy("file_id", "order_key").agg(
        F.sum("lines").alias("lines"), F.sum("excluded_lines").alias("excluded_lines"))
    return (per_key.groupBy("file_id")
            .agg(F.sum("lines").cast("bigint").alias("original_lines"),
                 F.sum("excluded_lines").cast("bigint").alias("excluded_lines"),
                 F.sum(F.col("lines") - F.col("excluded_lines")).cast("bigint").alias("kept_lines"),
                 F.count_if(F.col("lines") > F.col("excluded_lines")).cast("bigint")
                 .alias("unique_orders")))


# -- current state of order lines --------------------------------------------------

def log_stream(arriving: DataFrame, checkpoint: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Log rows as they arrive.

    Lines may arrive before the row of ``export_files`` that says when their file was exported,
    and files in any order: both tables are logged, and put together when the log is read.
    """
    return _start(arriving, lambda batch: batch, checkpoint, out, available_now)


def logged_versions(spark: SparkSession, lines: str, files: str) -> DataFrame:
    """The logged lines with their files' export times; a batch that was written twice counts once.

    Lines whose file is not known yet take no part, until it is. All versions of an order line
    come to one task, and are sorted once both to find repeats and to compare them.
    """
    exports = spark.read.parquet(files).groupBy("file_id").agg(F.max("exported_at").alias("exported_at"))
    narrow = spark.read.parquet(lines).select("order_id", "file_id", "line_no", "row_id", *VERSION_FIELDS)
    return (narrow.join(F.broadcast(exports), "file_id").repartition("order_id")
            .dropDuplicates(["order_id", "row_id"]))


def current_lines_result(spark: SparkSession, lines: str, files: str) -> DataFrame:
    """The current-state table of all logged lines."""
    return latest_versions(logged_versions(spark, lines, files)).select(*STATE_COLUMNS)


def live_backlog_result(spark: SparkSession, lines: str, files: str, counts: str) -> DataFrame:
    """One store-by-day backlog that counts every order line in its latest exported state only.

    A newer version can bring an order in, move it to another store or day, or take it out.
    The counts are written to ``counts``, since both the cells and the latest day are read from them.
    """
    current = latest_versions(logged_versions(spark, lines, files))
    cells = stage(store_day_counts(first_line_per_order(kept_lines(flag_lines(current)))), counts)
    return grid.overdue_vs_latest(cells).select("store", "day_key", "order_count", "overdue")
