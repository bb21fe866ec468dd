"""Reports straight from a folder of raw CSV and workbook files, each with its own header.

The folder is read once: every file's rows go into one table of cells, and a list says what
became of each file. All further steps are plain table work: headers are mapped onto the
report fields, with users' corrections, and each line picks its fields by its file's mapping.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.config import CSV_NA_TOKENS, DEFAULT, REPORT_FIELDS, ReportConfig
from openorders.functions.text import clean_text
from openorders.operators import workbooks as wb
from openorders.operators.lines import CONFORMED_FIELDS
from openorders.plans.report import backlog_report
from openorders.sources.csv_text import csv_file_facts, scan_csv_cells
from openorders.sources.sinks import run_folder, stage, write_table
from openorders.sources.tables import read_table
from openorders.sources.workbook_files import DAMAGED, EMPTY, READ, workbook_contents


def file_number() -> Column:
    """A file's id: the number at the end of its name."""
    return F.regexp_extract("source_file", r"([0-9]+)\.[^./]*$", 1).cast("bigint")


@dataclass
class RawFolder:
    """What a delivered folder holds."""

    files: DataFrame   # (source_file, kind, status): 'csv' or 'workbook'; 'read', 'empty' or 'damaged'
    rows: DataFrame    # (source_file, kind, sheet_idx, sheet_name, row_idx, cells) of the files read


def read_raw_folder(spark: SparkSession, path: str, stage_dir: str) -> RawFolder:
    """Read every ``.csv`` and ``.xlsx`` file under ``path``; no file can stop the others.

    A file without bytes is 'empty'. One that is no UTF-8 text or no whole workbook is
    'damaged' and gives no rows at all. The tables are written to ``stage_dir``.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).inputFiles()
    found = [re.sub("^([^/:]+):///", r"\1:/", f) for f in found]  # as scans spell a path without a host
    kind = F.regexp_extract(F.lower("source_file"), r"\.(csv|xlsx)$", 1)
    listing = spark.createDataFrame([(f,) for f in found], "source_file string").select(
        "source_file", F.when(kind == "csv", "csv").when(kind == "xlsx", "workbook").alias("kind"))
    facts = stage(csv_file_facts(spark, path), f"{stage_dir}/csv_files")
    width = facts.agg(F.max("width")).first()[0]  # one number
    csv = scan_csv_cells(spark, path, width or 1).join(facts.where("readable"), "source_file", "left_semi").select(
        "source_file", F.lit("csv").alias("kind"), F.lit(0).alias("sheet_idx"), F.lit("").alias("sheet_name"),
        "row_idx", "cells")
    books = stage(workbook_contents(spark, path).withColumnRenamed("path", "source_file")
                  .withColumn("kind", F.lit("workbook")), f"{stage_dir}/workbooks")
    known = (facts.select("source_file", F.when(F.col("readable"), READ).otherwise(DAMAGED).alias("status"))
             .unionByName(books.where("sheet_idx IS NULL").select("source_file", "status")))
    files = (listing.where("kind IS NOT NULL").join(known, "source_file", "left")  # Spark skips files without bytes
             .withColumn("status", F.coalesce("status", F.lit(EMPTY))))
    rows = csv.unionByName(books.where("sheet_idx IS NOT NULL").drop("status"))
    return RawFolder(stage(files, f"{stage_dir}/files"), stage(rows, f"{stage_dir}/rows"))


def _has_value(cells: str = "cells") -> Column:
    return F.exists(cells, lambda c: F.coalesce(c != "", F.lit(False)))


def folder_intake(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Take in the intact files of a folder and list the others: (file_name, status, data_rows).

    Writes the rows of all intact files and the list of damaged and empty ones.
    """
    out = out or run_folder(spark, "folder_intake")
    raw = read_raw_folder(spark, path, out)
    counts = (raw.rows.where((F.col("row_idx") >= 1) & _has_value())
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("data_rows")))
    listed = raw.files.join(counts, "source_file", "left").select(
        F.regexp_extract("source_file", "[^/]*$", 0).alias("file_name"), "status",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"))
    write_table(listed.where(F.col("status") != READ), f"{out}/left_out")
    return listed


def _field(position: Column) -> Column:
    """A line's value at a position: CSV text as it is but for missing-value tokens, other text trimmed."""
    cell = F.coalesce(F.try_element_at("cells", position + 1), F.lit(""))
    csv = F.when(cell.isin(*CSV_NA_TOKENS), "").otherwise(cell)
    return F.when(F.col("kind") == "csv", csv).otherwise(clean_text(cell))


def folder_lines(spark: SparkSession, rows: DataFrame, overrides: DataFrame,
                 config: ReportConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(lines, held_back): conformed lines of raw files, and files with unresolved fields.

    ``rows`` holds (file_id, kind, sheet_idx, sheet_name, row_idx, cells). A workbook's lines
    come from its first populated sheet, and its rows without any value are no lines.
    """
    sheets = wb.first_populated_sheet(rows.where("kind = 'workbook'"))
    chosen = rows.where("kind = 'csv'").unionByName(
        wb.chosen_sheet_rows(rows.where(F.col("kind") == "workbook"), sheets).select(*rows.columns))
    mapping = wb.conform_with_overrides(spark, wb.header_rows(chosen), overrides, config)
    positions = wb.field_positions(mapping)
    lines = (chosen.where((F.col("row_idx") >= 1) & ((F.col("kind") == "csv") | _has_value()))
             .join(positions.where(wb.fully_mapped()), "file_id"))
    names = [CONFORMED_FIELDS[f] for f in REPORT_FIELDS]
    return (lines.select("file_id", F.col("row_idx").alias("line_no"),
                         *[_field(F.col(f"p_{f}")).alias(n) for f, n in zip(REPORT_FIELDS, names)], "cells"),
            wb.unmapped_fields(mapping))


def folder_backlog_report(spark: SparkSession, path: str, overrides: DataFrame,
                          file_id: Column | None = None, out: str | None = None) -> DataFrame:
    """One backlog report over all raw files of a folder, with users' corrections of the mapping.

    ``overrides`` is described at ``operators.workbooks.conform_with_overrides``; ``file_id``
    tells a file's id from its path ``source_file`` (by default the number at the end of its
    name), and the first line of an order is that of the smallest id. Writes the summary, the details with each line's original cells, one row
    of metrics, and the files held back with their unresolved fields.
    """
    out = out or run_folder(spark, "folder_backlog_report")
    raw = read_raw_folder(spark, path, f"{out}/files")
    lines, held_back = folder_lines(spark, raw.rows.withColumn("file_id", file_number() if file_id is None else file_id),
                                    overrides)
    write_table(held_back, f"{out}/held_back")
    report = backlog_report(lines, None, fields=CONFORMED_FIELDS, order_by=["file_id", "line_no"], stage_dir=out)
    return report.write(out)


def conform_with_overrides_job(spark: SparkSession, folder: str) -> DataFrame:
    """Header position of each report field in every raw CSV file and workbook, corrections first."""
    sheet_rows = read_table(spark, folder, "sheet_rows")
    books = wb.chosen_sheet_rows(sheet_rows, wb.first_populated_sheet(sheet_rows))
    headers = wb.header_rows(books).unionByName(wb.header_rows(read_table(spark, folder, "csv_rows")))
    return wb.conform_with_overrides(spark, headers, read_table(spark, folder, "mapping_overrides"))
