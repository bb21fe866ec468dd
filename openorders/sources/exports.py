"""A mixed folder of CSV and workbook exports read as one conformed line table.

The reader is chosen by file extension, case-insensitively: ``.csv`` files are
line tables already; every other file is a workbook whose first populated sheet
is mapped onto the report fields. ``.xls`` files cannot be decoded and give no
rows. Files that give no rows are listed with a reason, so nothing is dropped
silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.config import DEFAULT, ReportConfig
from openorders.operators import workbooks as wb
from openorders.sources.sinks import stage

CONFORMED_COLUMNS = ("file_id", "line_no", "order_number", "payment_status",
                     "payment_method", "store", "order_date_raw", "account")


def file_kind(file_name) -> Column:
    """'csv', 'unreadable' (.xls) or 'workbook', from the extension in any case."""
    name = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    return (F.when(name.endswith(".csv"), "csv").when(name.endswith(".xls"), "unreadable")
            .otherwise("workbook"))


@dataclass
class WorkbookPlan:
    """The shared steps of every workbook job, built once per job."""

    sheets: DataFrame      # (file_id, sheet_idx, sheet_name): first populated sheet
    rows: DataFrame        # rows of those sheets
    headers: DataFrame     # (file_id, header)
    mapping: DataFrame     # (file_id, field, header, position)

    @classmethod
    def build(cls, spark: SparkSession, sheet_rows: DataFrame,
              config: ReportConfig = DEFAULT) -> "WorkbookPlan":
        """Sheet choice, header rows and field mapping of every workbook."""
        sheets = wb.first_populated_sheet(sheet_rows)
        rows = wb.chosen_sheet_rows(sheet_rows, sheets)
        headers = wb.header_rows(rows)
        return cls(sheets, rows, headers, wb.conform_columns(spark, headers, config))

    def detection(self, codes: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
        return wb.account_detection(self.rows, codes, config, self.headers)

    def positions(self, codes: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
        """One row per workbook: chosen sheet, field positions and account column."""
        return wb.workbook_positions(self.sheets, self.mapping, self.detection(codes, config))


def workbook_rows(sheet_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Sheet rows of files that are workbooks by name."""
    books = export_files.where(file_kind("file_name") == "workbook").select("file_id")
    return sheet_rows.join(books, "file_id", "left_semi")


def scan_exports(spark: SparkSession, csv_lines: DataFrame | None, sheet_rows: DataFrame,
                 export_files: DataFrame, codes: DataFrame,
                 config: ReportConfig = DEFAULT,
                 stage_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(lines, skipped): conformed lines of every readable file, and files left out.

    ``csv_lines`` uses the CSV export column names, or is None to read workbooks only;
    workbook values are trimmed.
    ``skipped`` holds (file_id, file_name, reason) with reason 'unreadable',
    'no_populated_sheet' or 'unmapped_fields'. With ``stage_dir`` the small
    per-workbook positions table (chosen sheet, field positions, account
    column) is written once there, so every later pass over the lines reads it
    instead of deriving it again.
    """
    kinds = export_files.select("file_id", "file_name", file_kind("file_name").alias("kind"))
    books_rows = workbook_rows(sheet_rows, export_files)
    positions = WorkbookPlan.build(spark, books_rows, config).positions(codes, config)
    if stage_dir is not None:
        positions = stage(positions, f"{stage_dir}/positions")
    books = wb.conformed_workbook_lines(books_rows, positions)
    lines = books.select(*CONFORMED_COLUMNS)
    if csv_lines is not None:
        csv_ids = kinds.where(F.col("kind") == "csv").select("file_id")
        lines = (csv_lines.join(csv_ids, "file_id", "left_semi")
                 .select("file_id", "line_no",
                         *[F.coalesce(F.col(src), F.lit("")).alias(dst) for src, dst in (
                             ("order_number", "order_number"), ("payment_status", "payment_status"),
                             ("payment_methods", "payment_method"), ("nickname", "store"),
                             ("ordered_date", "order_date_raw"), ("merchant_id", "account"))])
                 .unionByName(lines))

    unmapped = (positions.where(~wb.fully_mapped()).select("file_id")
                .withColumn("reason", F.lit("unmapped_fields")))
    seen = sheet_rows.select("file_id", F.lit(True).alias("has_rows")).distinct()
    no_sheet = (kinds.where(F.col("kind") != "csv").select("file_id")
                .join(positions, "file_id", "left_anti").join(seen, "file_id", "left")
                .select("file_id", F.when(F.col("has_rows"), "no_populated_sheet").otherwise("unreadable").alias("reason")))
    skipped = (no_sheet.unionByName(unmapped)
               .join(kinds.select("file_id", "file_name"), "file_id"))
    return lines, skipped.select("file_id", "file_name", "reason")
