"""Reading the order tables of an export folder.

Every table is one Parquet dataset named after the table. Only the columns a
query selects are read (Parquet column pruning), and filters on plain columns
reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("export_lines", "sheet_rows", "export_files", "report_requests", "recipients",
          "csv_rows", "mapping_overrides", "typed_cells")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of an export folder."""
    return spark.read.parquet(table_path(folder, name))


def export_lines_schema() -> str:
    """Explicit schema of a CSV line table: ids as integers, every export column as text."""
    from openorders.config import EXPORT_COLUMNS
    text = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    return f"row_id bigint, file_id bigint, line_no bigint, {text}"


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """CSV order lines read with the explicit all-text schema (no type inference)."""
    return spark.read.schema(export_lines_schema()).parquet(table_path(folder, "export_lines"))
