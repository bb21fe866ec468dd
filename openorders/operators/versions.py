"""Versions of an order line across successive exports, and the current-state table.

An order line (``order_id``) is re-exported in later files with updated fields.
Its versions are ordered by the file's export time, then file id, then line
number, and the greatest wins. Because "greatest wins" is associative, merging
any number of files in one aggregation gives the same table as applying them one
at a time, so an upsert of many files is a single shuffle on ``order_id``.

The current-state table lives in a folder as a log that only grows:

    <target>/changes/run_id=<R>/   the lines of the files that run R merged, one per order line and file
    <target>/merged/run_id=<R>/    those files

Reading merges the log, so the table can be read as it stood at any time, and a merge writes
its new files' lines only. A run counts once its list of files is written, after its lines;
an interrupted run leaves nothing a reader would pick up. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from openorders.functions.text import normalize_label
from openorders.sources.sinks import new_run_id

VERSION_FIELDS = ("order_number", "merchant_id", "nickname", "payment_status",
                  "payment_methods", "ordered_date")
STATE_COLUMNS = ("order_id", "file_id", "row_id", *VERSION_FIELDS, "versions")
VERSION_ORDER = ("exported_at", "file_id", "line_no")


def versioned_lines(lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """Lines with their file's export time, the first part of the version order."""
    return lines.join(export_files.select("file_id", "exported_at"), "file_id")


def _winner() -> F.Column:
    return F.max(F.struct(*VERSION_ORDER, "row_id", *VERSION_FIELDS)).alias("w")


def latest_versions(versioned: DataFrame, weight: str | None = None) -> DataFrame:
    """Per order_id the greatest version, and the number of versions (lines) seen.

    ``weight`` names a column holding how many versions a row stands for (a row
    of an earlier state); plain lines count one each.
    """
    count = F.sum(weight) if weight else F.count(F.lit(1))
    agg = versioned.groupBy("order_id").agg(_winner(), count.cast("bigint").alias("versions"))
    return agg.select("order_id", *[F.col(f"w.{c}").alias(c)
                                    for c in (*VERSION_ORDER, "row_id", *VERSION_FIELDS)],
                      "versions")


def status_transitions(versioned: DataFrame) -> DataFrame:
    """Each change of normalised payment status between consecutive versions."""
    w = Window.partitionBy("order_id").orderBy(*VERSION_ORDER)
    seq = versioned.select("order_id", "row_id", *VERSION_ORDER,
                           normalize_label("payment_status").alias("status"))
    seq = seq.withColumns({"from_row_id": F.lag("row_id").over(w),
                           "from_status": F.lag("status").over(w)})
    return (seq.where(F.col("from_row_id").isNotNull() & (F.col("from_status") != F.col("status")))
            .select("order_id", "from_row_id", F.col("row_id").alias("to_row_id"),
                    "from_status", F.col("status").alias("to_status")))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A folder of merges without lines has no schema; a damaged table must not pass for a new one.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def merged_files(spark: SparkSession, target: str) -> DataFrame | None:
    """(run_id, file_id) of every file merged so far, or None before the first."""
    return _read_or_none(spark, f"{target}/merged")


def read_current(spark: SparkSession, target: str, as_of: str | None = None) -> DataFrame | None:
    """The current-state table, or None before the first merge.

    With ``as_of`` (a time) it is the table as it stood then: files exported later take no
    part, whenever they were merged.
    """
    merged = merged_files(spark, target)
    if merged is None:
        return None
    changes = spark.read.parquet(f"{target}/changes").join(merged, ["run_id", "file_id"], "left_semi")
    if as_of is not None:
        changes = changes.where(F.col("exported_at") <= F.lit(as_of).cast(changes.schema["exported_at"].dataType))
    return latest_versions(changes, weight="versions").select(*STATE_COLUMNS)


def upsert_files(spark: SparkSession, target: str, versioned: DataFrame) -> DataFrame:
    """Merge the lines of every file not merged yet into the table at ``target``.

    ``versioned`` holds lines with ``exported_at`` (see versioned_lines). Files
    already merged are skipped, so applying a file twice changes nothing.
    Returns the table after the merge.
    """
    done = merged_files(spark, target)
    pending = versioned if done is None else versioned.join(done, "file_id", "left_anti")
    run = F.lit(new_run_id()).alias("run_id")
    per_file = (pending.groupBy("order_id", "file_id").agg(_winner(), F.count(F.lit(1)).alias("versions"))
                .select("order_id", *[F.col(f"w.{c}").alias(c) for c in (*VERSION_ORDER, "row_id", *VERSION_FIELDS)],
                        "versions", run))
    per_file.write.mode("append").partitionBy("run_id").parquet(f"{target}/changes")
    new_files = pending.select("file_id", run).distinct()
    new_files.write.mode("append").partitionBy("run_id").parquet(f"{target}/merged")
    current = read_current(spark, target)
    return latest_versions(pending).select(*STATE_COLUMNS) if current is None else current


def order_line_history(versioned: DataFrame) -> DataFrame:
    """Per order line, one row for each period in which its values stayed the same.

    A period ends when a version differs in any value (null equals null, but not ''); values
    that return later open a new one. ``valid_to`` is null for the last period.
    """
    order = Window.partitionBy("order_id").orderBy(*VERSION_ORDER)
    values = F.struct(*VERSION_FIELDS)
    changed = F.lag("values").over(order).isNull() | ~F.col("values").eqNullSafe(F.lag("values").over(order))
    numbered = (versioned.select("order_id", *VERSION_ORDER, values.alias("values"))
                .withColumn("changed", changed)
                .withColumn("period_no", F.sum(F.col("changed").cast("long")).over(order)))
    periods = numbered.groupBy("order_id", "period_no").agg(
        F.min(F.struct(*VERSION_ORDER, "values")).alias("first"), F.count(F.lit(1)).alias("versions"))
    following = Window.partitionBy("order_id").orderBy("period_no")
    return periods.select(
        "order_id", "period_no", *[F.col(f"first.values.{c}").alias(c) for c in VERSION_FIELDS],
        F.col("first.exported_at").alias("valid_from"),
        F.lead("first.exported_at").over(following).alias("valid_to"), "versions")
