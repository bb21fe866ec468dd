"""End-to-end report jobs: compute a report and write its outputs.

Each job writes into a fresh run folder under the session's shared output
folder (see sources.sinks) and returns the report's canonical result as a lazy
DataFrame.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.config import ALL_ACCOUNTS, DEFAULT, EXPORT_COLUMNS
from openorders.operators.accounts import with_scopes
from openorders.operators.lines import CONFORMED_FIELDS
from openorders.plans import requests as rq
from openorders.plans.report import BacklogReport, backlog_report, delivery_rows
from openorders.plans.workbook_jobs import scan_exports_lines
from openorders.sources.sinks import (append_snapshot, new_run_id, read_latest_snapshot,
                                      run_folder, stage, write_table)
from openorders.sources.tables import read_export_lines, read_table

DETAIL_COLUMNS = ("row_id", "file_id", "line_no", *EXPORT_COLUMNS)


def backlog_report_job(spark: SparkSession, folder: str, account: str | None = "KXR01",
                       as_of: str | _dt.date = "2026-08-05", title: str = DEFAULT.title,
                       out: str | None = None) -> DataFrame:
    """One account's backlog report: counts with overdue flags, plus written outputs.

    Writes the known-days summary grid, the kept-line details, one metrics row
    and, when the account has recipients, one delivery manifest row.
    """
    out = out or run_folder(spark, "backlog_report")
    if account is not None and "merchant_id" not in read_table(spark, folder, "export_lines").columns:
        raise ValueError("export_lines has no account column merchant_id to choose an account by")
    report = backlog_report(read_export_lines(spark, folder), account,
                            detail_columns=DETAIL_COLUMNS, stage_dir=out)
    cells = report.write(out)
    if account is not None:
        metrics = spark.read.parquet(f"{out}/metrics")
        runs = metrics.select(F.lit(account).alias("account"), F.lit(title).alias("title"),
                              F.lit(as_of).cast("date").alias("as_of"), "unique_orders")
        manifest = delivery_rows(runs, read_table(spark, folder, "recipients"))
        write_table(manifest, f"{out}/manifest")
    return cells


def backlog_report_all_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The backlog report over every account at once (no manifest row)."""
    return backlog_report_job(spark, folder, None, out=run_folder(spark, "backlog_report_all"))


def account_report(spark: SparkSession, folder: str, scope: str = "account", all_label: str | None = None,
                   **options) -> BacklogReport:
    """Independent reports for every recipient account, and for all lines under ``all_label``.

    Lines are flagged before they are copied to the accounts they belong to.
    """
    codes = read_table(spark, folder, "recipients")

    def copies(flagged: DataFrame) -> DataFrame:
        return with_scopes(flagged, codes, "merchant_id", all_label).withColumnRenamed("scope", scope)

    return backlog_report(read_export_lines(spark, folder), scope=[scope], into_scopes=copies, **options)


def backlog_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Independent backlog reports for every recipient account in one job."""
    out = run_folder(spark, "backlog_by_account")
    report = account_report(spark, folder, detail_columns=DETAIL_COLUMNS, stage_dir=out)
    counts = [c for c in report.metrics.columns if c != "account"]
    metrics = (_account_codes(spark, folder).join(report.metrics, "account", "left")
               .na.fill(0, counts).select(*report.metrics.columns))
    return replace(report, metrics=metrics).write(out)


def backlog_per_export_file(spark: SparkSession, folder: str) -> DataFrame:
    """Independent all-accounts backlog reports for every CSV export file."""
    out = run_folder(spark, "backlog_per_export_file")
    report = backlog_report(read_export_lines(spark, folder), scope=["file_id"],
                            order_by=["line_no"], detail_columns=DETAIL_COLUMNS,
                            stage_dir=out)
    return report.write(out)


def fixed_layout_backlog_report(spark: SparkSession, folder: str) -> DataFrame:
    """The batch layout: quotes kept in payment text, known-days grid with totals and flags.

    Writes the summary grid; the kept-line details are written while staging.
    """
    config = DEFAULT.with_(quotes_as_space=False)
    out = run_folder(spark, "fixed_layout_backlog_report")
    report = backlog_report(read_export_lines(spark, folder), None, config,
                            detail_columns=DETAIL_COLUMNS, stage_dir=out)
    path = write_table(report.summary, f"{out}/summary")
    return spark.read.schema(report.summary.schema).parquet(path)


def summary_table_write(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Known-days summary per account and for all accounts, written and read back.

    A ``target`` folder keeps the table between runs; each run then replaces the summary of
    every account, also of one that has no lines any more.
    """
    out = run_folder(spark, "summary_table_write")
    report = account_report(spark, folder, "scope", ALL_ACCOUNTS, detail_columns=("row_id",), stage_dir=out)
    scopes = _account_codes(spark, folder).unionAll(spark.range(1).select(F.lit(ALL_ACCOUNTS)))
    path = target or f"{out}/summary"
    write_summary_table(report.summary, path, scopes=scopes.toDF("scope"))
    return read_summary_table(spark, path)


def _account_codes(spark: SparkSession, folder: str) -> DataFrame:
    code = F.upper("account")
    return read_table(spark, folder, "recipients").where(code != "").select(code.alias("account")).distinct()


def write_summary_table(summary: DataFrame, path: str, run_id: str | None = None,
                        scopes: DataFrame | None = None) -> str:
    """Append a summary snapshot; it replaces earlier rows of ``scopes``, by default its own."""
    return append_snapshot(summary, path, run_id or new_run_id(), ["scope"], scopes)


def read_summary_table(spark: SparkSession, path: str) -> DataFrame:
    """Each scope's latest summary rows."""
    columns = "scope string, level string, store string, day_key string, order_count bigint, overdue boolean"
    return read_latest_snapshot(spark, path, ["scope"], columns).select(*[c.split()[0] for c in columns.split(", ")])


def detail_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept line with its source columns as text, written and read back."""
    cols = ("row_id", *EXPORT_COLUMNS)
    report = backlog_report(read_export_lines(spark, folder), detail_columns=cols)
    details = report.details.select("row_id", *[F.coalesce(F.col(c), F.lit("")).alias(c)
                                                for c in EXPORT_COLUMNS])
    path = write_table(details, f"{run_folder(spark, 'detail_table_write')}/details",
                       sort_by=["row_id"])
    return spark.read.schema(details.schema).parquet(path)


# -- reports over the mixed folder of CSV and workbook exports ------------------------

def mixed_export_backlog_report(spark: SparkSession, folder: str) -> DataFrame:
    """One all-accounts report over every CSV and workbook export read together."""
    out = run_folder(spark, "mixed_export_backlog_report")
    lines, skipped = scan_exports_lines(spark, folder, f"{out}/workbooks")
    report = backlog_report(lines, None, fields=CONFORMED_FIELDS,
                            order_by=["file_id", "line_no"], stage_dir=out)
    write_table(skipped, f"{out}/skipped_files")
    return report.write(out)


def workbook_backlog_report(spark: SparkSession, folder: str) -> DataFrame:
    """Independent all-accounts reports for every workbook export."""
    out = run_folder(spark, "workbook_backlog_report")
    lines, skipped = scan_exports_lines(spark, folder, f"{out}/workbooks", workbooks_only=True)
    report = backlog_report(lines, None, fields=CONFORMED_FIELDS, scope=["file_id"],
                            order_by=["line_no"], stage_dir=out)
    write_table(skipped.where(F.col("reason") != "unreadable"), f"{out}/unmapped_files")
    return report.write(out)


def _answer_requests(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, BacklogReport, DataFrame]:
    """The requests, one report per distinct run, and one metrics row per request."""
    lines, skipped = scan_exports_lines(spark, folder, f"{out}/workbooks")
    requests = read_table(spark, folder, "report_requests")
    report = rq.run_reports(lines, requests, stage_dir=out)
    return requests, report, rq.request_metrics(requests, report, read_table(spark, folder, "export_files"), skipped)


def report_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Store-day counts for every report request, flagged by latest day and request date."""
    out = run_folder(spark, "report_request_batch")
    requests, report, metrics = _answer_requests(spark, folder, out)
    write_table(metrics, f"{out}/metrics")
    cells = rq.request_cells(requests, report)
    return spark.read.schema(cells.schema).parquet(write_table(cells, f"{out}/cells"))


def request_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """How every report request went: line and order counts, and why it has no report, as a table."""
    out = run_folder(spark, "request_run_metrics")
    _, _, metrics = _answer_requests(spark, folder, out)
    return stage(metrics.select("request_id", "status", "original_lines", "excluded_lines", "kept_lines",
                                "unique_orders"), f"{out}/metrics")


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The mail outbox: one row per account request whose account has recipients."""
    out = run_folder(spark, "delivery_manifest")
    _, _, metrics = _answer_requests(spark, folder, out)
    runs = metrics.where(F.col("account").isNotNull()).select(
        "request_id", "account", "title", "as_of", "unique_orders")
    manifest = delivery_rows(runs, read_table(spark, folder, "recipients")).select(
        "request_id", "account", "to_line", "subject", "file_name", "unique_orders")
    path = write_table(manifest, f"{out}/outbox")
    return spark.read.schema(manifest.schema).parquet(path)


def distinct_report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated report requests collapsed into distinct runs."""
    return rq.distinct_runs(read_table(spark, folder, "report_requests"))


def ordinal_date_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each report request's ordinal date label and title line."""
    from openorders.functions.dates import ordinal_date_label
    reqs = read_table(spark, folder, "report_requests")
    label = ordinal_date_label("as_of")
    return reqs.select("request_id", label.alias("label"),
                       F.concat_ws(" - ", F.col("title"), label).alias("title_line"))
