"""Jobs over the versions of order lines across successive exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from openorders.operators.lines import flag_lines, kept_lines
from openorders.operators.versions import (order_line_history, read_current, status_transitions, upsert_files,
                                           versioned_lines)
from openorders.sources.sinks import run_folder, stage
from openorders.sources.tables import read_export_lines, read_table


def _versioned(spark: SparkSession, folder: str) -> DataFrame:
    return versioned_lines(read_export_lines(spark, folder), read_table(spark, folder, "export_files"))


def current_order_lines_upsert(spark: SparkSession, folder: str,
                               target: str | None = None) -> DataFrame:
    """Merge every export file of a folder into a current-state table of order lines."""
    target = target or f"{run_folder(spark, 'current_order_lines')}/table"
    return upsert_files(spark, target, _versioned(spark, folder))


def current_order_lines_as_of(spark: SparkSession, folder: str, as_of: str = "2026-07-15 00:00:00",
                              target: str | None = None) -> DataFrame:
    """The current-state table as it stood at a given time, after merging every export file."""
    target = target or f"{run_folder(spark, 'current_order_lines_as_of')}/table"
    upsert_files(spark, target, _versioned(spark, folder))
    return read_current(spark, target, as_of)


def order_line_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line's periods of equal values over all exports, as a table."""
    return stage(order_line_history(_versioned(spark, folder)), f"{run_folder(spark, 'order_line_history')}/history")


def backlog_changes_between_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Open orders that appeared, stayed and left since the previous export of the same scope.

    Each file's order numbers count for the file itself and for the one after it, so one
    aggregation over order numbers compares all neighbours. Order numbers are dealt to a set number
    of tasks: they compress so well that Spark would otherwise join too many of them into one.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines, files = read_export_lines(spark, folder), read_table(spark, folder, "export_files")
    within = Window.partitionBy("account_scope").orderBy("exported_at", "file_id")
    exports = files.join(lines.select("file_id").distinct(), "file_id", "left_semi").select(
        "file_id", F.lag("file_id").over(within).alias("previous_file_id"), F.lead("file_id").over(within).alias("next"))
    orders = (kept_lines(flag_lines(lines)).select("file_id", "order_key").repartition(tasks, "file_id", "order_key")
              .distinct().join(F.broadcast(exports), "file_id"))
    seen = orders.select("order_key", F.explode(F.array(
        F.struct(F.col("file_id"), F.lit(True).alias("own")),
        F.struct(F.col("next").alias("file_id"), F.lit(False).alias("own")))).alias("seen")).select("order_key", "seen.*").where("file_id IS NOT NULL")
    compared = seen.repartition(tasks, "file_id", "order_key").groupBy("file_id", "order_key").agg(
        F.bool_or("own").alias("here"), F.bool_or(~F.col("own")).alias("before"))
    here, before = F.col("here"), F.col("before")
    counts = compared.groupBy("file_id").agg(
        F.count_if(here & ~before).alias("added"), F.count_if(here & before).alias("carried"),
        F.count_if(~here).alias("gone"))
    return exports.join(counts, "file_id", "left").select(
        "file_id", "previous_file_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "carried", "gone")])


def resent_files(rows: DataFrame, checksums: str) -> DataFrame:
    """Files with the same rows as one with a smaller id: (file_id, first_file_id, row_count).

    ``rows`` holds (file_id, row_idx, cells); a null cell equals an empty one. A file's checksum
    adds up hashes of its rows, positions included, so the order in which they are stored does
    not matter. A second, unrelated hash confirms it. ``checksums`` receives one row per file.
    """
    row = F.struct("row_idx", F.transform("cells", lambda c: F.coalesce(c, F.lit(""))).alias("cells"))
    other = F.conv(F.substring(F.sha2(F.to_json(row), 256), 1, 15), 16, 10)
    hashed = rows.select("file_id", F.xxhash64(row).cast("decimal(38,0)").alias("a"), other.cast("decimal(38,0)").alias("b"))
    files = stage(hashed.groupBy("file_id").agg(F.count(F.lit(1)).alias("row_count"), F.sum("a").alias("checksum"),
                                                F.sum("b").alias("confirmation")), checksums)
    same = Window.partitionBy("row_count", "checksum", "confirmation")
    return (files.withColumn("first_file_id", F.min("file_id").over(same)).where("file_id > first_file_id")
            .select("file_id", "first_file_id", "row_count"))


def resent_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV files that were received again under a higher id."""
    return resent_files(read_table(spark, folder, "csv_rows"), f"{run_folder(spark, 'resent_export_files')}/checksums")


def payment_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of normalised payment status between successive versions of a line."""
    return status_transitions(_versioned(spark, folder))
