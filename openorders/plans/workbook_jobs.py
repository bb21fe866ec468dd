"""Jobs over workbook exports (decoded sheet rows) and the export file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.operators import workbooks as wb
from openorders.sources.exports import WorkbookPlan, file_kind, scan_exports, workbook_rows
from openorders.sources.sinks import run_folder, stage, write_table
from openorders.sources.tables import read_table


def _plan(spark: SparkSession, folder: str) -> WorkbookPlan:
    return WorkbookPlan.build(spark, read_table(spark, folder, "sheet_rows"))


def first_populated_sheet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook, the first sheet that holds a real table."""
    return wb.first_populated_sheet(read_table(spark, folder, "sheet_rows"))


def conform_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Header position of each report field in every workbook."""
    return _plan(spark, folder).mapping.select("file_id", "field", "header",
                                               F.col("position").cast("int").alias("position"))


def unmapped_field_files(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks held back because a report field has no header."""
    return wb.unmapped_fields(_plan(spark, folder).mapping)


def header_layout_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts across workbooks, with how many files use each."""
    headers = _plan(spark, folder).headers
    return headers.groupBy("header").agg(F.count(F.lit(1)).alias("file_count"),
                                         F.min("file_id").alias("first_file_id"))


def account_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each workbook's account column found by header name."""
    return wb.account_by_name(_plan(spark, folder).headers)


def account_by_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Account column found by value, for workbooks whose headers name none."""
    plan = _plan(spark, folder)
    unnamed = wb.account_by_name(plan.headers).where(F.col("position").isNull())
    return wb.account_by_value(plan.rows, unnamed, read_table(spark, folder, "recipients"))


def account_detection_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Each workbook's account column, by name first and value second."""
    plan = _plan(spark, folder)
    return plan.detection(read_table(spark, folder, "recipients")).select(
        "file_id", F.col("position").cast("int").alias("position"), "header", "found_by")


def scan_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    """First sheet of every workbook as (file_id, row_idx, column_name, value)."""
    rows = workbook_rows(read_table(spark, folder, "sheet_rows"),
                         read_table(spark, folder, "export_files"))
    return wb.named_cells(rows.where(F.col("sheet_idx") == 0))


def scan_exports_lines(spark: SparkSession, folder: str, stage_dir: str | None = None,
                       workbooks_only: bool = False) -> tuple[DataFrame, DataFrame]:
    return scan_exports(spark, None if workbooks_only else read_table(spark, folder, "export_lines"),
                        read_table(spark, folder, "sheet_rows"),
                        read_table(spark, folder, "export_files"),
                        read_table(spark, folder, "recipients"), stage_dir=stage_dir)


def scan_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV and workbook exports of a folder as one conformed line table.

    Files that could not be read are written to the run folder, each with its reason.
    """
    out = run_folder(spark, "scan_exports")
    lines, skipped = scan_exports_lines(spark, folder, f"{out}/workbooks")
    write_table(skipped, f"{out}/skipped_files")
    return lines


def skipped_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every export file that a scan leaves out, with the first reason that holds, as a table.

    ``missing_fields`` names the report fields that no header of an ``unmapped_fields`` file matches.
    """
    files = read_table(spark, folder, "export_files").where(file_kind("file_name") != "csv")
    sheet_rows = read_table(spark, folder, "sheet_rows")
    mapping = WorkbookPlan.build(spark, sheet_rows.join(files, "file_id", "left_semi")).mapping
    missing = F.when(F.col("position").isNull(), F.col("field"))
    mapped = mapping.groupBy("file_id").agg(F.array_sort(F.collect_list(missing)).alias("missing_fields"))
    seen = sheet_rows.select("file_id", F.lit(True).alias("has_rows")).distinct()
    reason = (F.when(F.col("has_rows").isNull(), "unreadable")
              .when(F.col("missing_fields").isNull(), "no_populated_sheet")
              .when(F.size("missing_fields") > 0, "unmapped_fields"))
    listed = (files.join(seen, "file_id", "left").join(mapped, "file_id", "left")
              .select("file_id", "file_name", reason.alias("reason"), "missing_fields")
              .where(F.col("reason").isNotNull()))
    return stage(listed, f"{run_folder(spark, 'skipped_export_files')}/skipped")


def export_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against actual line counts for every received export file."""
    files = read_table(spark, folder, "export_files")
    kinds = files.select("file_id", "declared_rows", file_kind("file_name").alias("kind"))
    csv_counts = (read_table(spark, folder, "export_lines").groupBy("file_id")
                  .agg(F.count(F.lit(1)).alias("csv_rows")))
    plan = WorkbookPlan.build(spark, workbook_rows(read_table(spark, folder, "sheet_rows"), files))
    book_counts = (plan.rows.where(F.col("row_idx") >= 1).groupBy("file_id")
                   .agg(F.count(F.lit(1)).alias("book_rows")))
    joined = kinds.join(csv_counts, "file_id", "left").join(book_counts, "file_id", "left")
    actual = (F.when(F.col("kind") == "csv", F.coalesce("csv_rows", F.lit(0)))
              .when(F.col("kind") == "workbook", F.coalesce("book_rows", F.lit(0)))
              .otherwise(F.lit(0))).cast("bigint")
    status = (F.when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("declared_rows") == F.col("actual_rows"), "match").otherwise("mismatch"))
    return stage(joined.select("file_id", "kind", "declared_rows", actual.alias("actual_rows"))
                 .withColumn("status", status),
                 f"{run_folder(spark, 'export_file_reconciliation')}/reconciliation")
