"""Line-level jobs over a folder of CSV order lines (``export_lines``).

Each job takes a SparkSession and the folder holding the tables, and returns a
lazy DataFrame; nothing is collected. They share one flagged-line plan, so the
rule columns are computed in the scan stage and every downstream step reads
only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.config import DEFAULT, EXPORT_COLUMNS, ReportConfig
from openorders.functions.dates import day_label, with_day_key
from openorders.functions.text import (clean_text, is_cod, is_cod_whole_word,
                                       normalize_label)
from openorders.operators import grid
from openorders.operators.accounts import filter_account
from openorders.operators.lines import flag_lines, kept_lines
from openorders.operators.orders import (first_line_per_order, funnel_metrics,
                                         store_day_counts)
from openorders.sources.sinks import run_folder, stage, write_table
from openorders.sources.tables import read_table


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def flagged_export_lines(spark: SparkSession, folder: str,
                         config: ReportConfig = DEFAULT) -> DataFrame:
    return flag_lines(export_lines(spark, folder), config=config)


def report_cells(spark: SparkSession, folder: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """All-accounts store-by-day counts of unique kept orders."""
    kept = kept_lines(flagged_export_lines(spark, folder, config))
    return store_day_counts(first_line_per_order(kept))


def staged_cells(spark: SparkSession, folder: str, job: str,
                 config: ReportConfig = DEFAULT) -> DataFrame:
    """The counts written once to the job's run folder, for views that read them many times.

    The grid views join and aggregate the counts in several branches; reading
    a small written table keeps each branch from recomputing the line plan.
    """
    return stage(report_cells(spark, folder, config), f"{run_folder(spark, job)}/counts")


# -- scalar views of every line ------------------------------------------------

def clean_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned payment status, payment method, date and store text of every line."""
    lines = export_lines(spark, folder)
    return lines.select("row_id",
                        clean_text("payment_status").alias("status_clean"),
                        clean_text("payment_methods").alias("method_clean"),
                        clean_text("ordered_date").alias("date_clean"),
                        clean_text("nickname").alias("store_clean"))


def normalize_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised payment status and method labels of every line."""
    lines = export_lines(spark, folder)
    return lines.select("row_id", normalize_label("payment_status").alias("status_norm"),
                        normalize_label("payment_methods").alias("method_norm"))


def cod_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cash-on-delivery flag of every line (substring rule)."""
    lines = export_lines(spark, folder).select(
        "row_id", normalize_label("payment_methods").alias("method_norm"))
    return lines.withColumn("is_cod", is_cod("method_norm"))


def cod_lines_whole_word(spark: SparkSession, folder: str) -> DataFrame:
    """Cash-on-delivery flag of every line, matching whole words only."""
    lines = export_lines(spark, folder)
    return lines.select("row_id",
                        is_cod_whole_word(normalize_label("payment_methods")).alias("is_cod"))


def exclude_unpaid(spark: SparkSession, folder: str,
                   config: ReportConfig = DEFAULT) -> DataFrame:
    """Lines kept by the payment rule, with their source fields unchanged."""
    kept = kept_lines(flagged_export_lines(spark, folder, config))
    return kept.select("row_id", "order_number", "merchant_id", "nickname",
                       "payment_status", "payment_methods", "ordered_date")


def order_day_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Day key of every line."""
    lines = export_lines(spark, folder).select("row_id", "ordered_date")
    return with_day_key(lines, "ordered_date").select("row_id", "day_key")


def day_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct day keys of kept lines with their short display labels."""
    keys = kept_lines(flagged_export_lines(spark, folder)).select("day_key").distinct()
    return keys.withColumn("label", day_label("day_key"))


def filter_account_job(spark: SparkSession, folder: str, account: str | None = "KXR01") -> DataFrame:
    """Lines of one requested account code."""
    lines = export_lines(spark, folder)
    return filter_account(lines, account, "merchant_id").select("row_id", "merchant_id")


def first_line_per_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """First kept line of every raw order number."""
    kept = kept_lines(flagged_export_lines(spark, folder))
    first = first_line_per_order(kept)
    return first.select(F.col("order_key").alias("order_number"), "row_id", "store", "day_key")


def funnel_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row of line and order funnel counts for the whole export."""
    return funnel_metrics(flagged_export_lines(spark, folder))


def detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept line with its sixteen source columns, nulls read as ''."""
    kept = kept_lines(flagged_export_lines(spark, folder))
    return kept.select("row_id", *[F.coalesce(F.col(c), F.lit("")).alias(c)
                                   for c in EXPORT_COLUMNS])


# -- counts and the grid -------------------------------------------------------

def store_day_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unique kept orders per raw store and day key."""
    return report_cells(spark, folder)


def backlog_pending_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Store-by-day counts when 'pending' is the excluded status."""
    return report_cells(spark, folder, DEFAULT.with_(excluded_status="pending"))


def known_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store-by-day counts without the unknown-date bucket."""
    return grid.known_days(report_cells(spark, folder))


def day_axis_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report's known day keys with the latest marked."""
    return grid.day_axis(staged_cells(spark, folder, "day_axis"))


def pivot_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Complete store x day grid with zeros, in long form."""
    return grid.complete_grid(staged_cells(spark, folder, "pivot_grid"))


def totals_all_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grid with totals over every day key (screen view)."""
    return grid.totals_all_days(staged_cells(spark, folder, "totals_all_days"))


def totals_known_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grid with totals over known days only (workbook view)."""
    return grid.totals_known_days(staged_cells(spark, folder, "totals_known_days"))


def overdue_vs_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Known-day cells flagged when older than the report's latest day key."""
    return grid.overdue_vs_latest(staged_cells(spark, folder, "overdue_vs_latest"),
                                  keep_unknown=False)


def overdue_vs_latest_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue flags with unparsed date text folded into the unknown bucket."""
    cells = staged_cells(spark, folder, "overdue_vs_latest_folded",
                         DEFAULT.with_(fold_unparsed=True))
    return grid.overdue_vs_latest(cells, keep_unknown=False)


def overdue_vs_today_job(spark: SparkSession, folder: str, as_of: str = "2026-07-15") -> DataFrame:
    """Known-day cells flagged when dated before a run date."""
    return grid.overdue_vs_today(grid.known_days(report_cells(spark, folder)), as_of)


def report_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report row positions of the known-days grid."""
    known = grid.totals_known_days(staged_cells(spark, folder, "report_order"))
    return grid.report_order(known, f"{run_folder(spark, 'report_order')}/stores")


def summary_grid_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The known-days summary as a sheet, one row per store, with header and totals.

    Also writes it as a table with a column per day key, named ``day_1`` and so on, since day
    keys may be any text; the table's first row has the keys' labels.
    """
    out = run_folder(spark, "summary_grid_wide")
    sheet = stage(grid.wide_grid(staged_cells(spark, folder, "summary_grid_wide"), f"{out}/stores"), f"{out}/rows")
    width = sheet.agg(F.max(F.size("cells"))).first()[0]  # one number
    names = ["store", *[f"day_{i}" for i in range(1, width - 1)], "grand_total"]
    write_table(sheet.select("row_no", *[F.col("cells")[i].alias(n) for i, n in enumerate(names)]), f"{out}/grid")
    return sheet


def render_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Screen and workbook text of every known-days grid count."""
    g = grid.totals_known_days(staged_cells(spark, folder, "render_count"))
    digits = F.col("order_count").cast("string")
    zero = F.col("order_count") == 0
    workbook = F.when((F.col("level") == "cell") & zero, "").otherwise(digits)
    return g.select("level", "store", "day_key",
                    F.when(zero, "-").otherwise(digits).alias("screen_text"),
                    workbook.alias("workbook_text"))


def column_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Display width of each detail column: longest value or name plus 4, at most 40."""
    kept = kept_lines(flagged_export_lines(spark, folder))
    longest = kept.agg(*[F.max(F.length(F.coalesce(F.col(c), F.lit("")))).alias(c)
                         for c in EXPORT_COLUMNS])
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                 F.coalesce(F.col(c), F.lit(0)).alias("longest"))
        for i, c in enumerate(EXPORT_COLUMNS, start=1)]))
    profile = longest.select(rows)
    width = F.least(F.greatest(F.length("column_name"), F.col("longest")) + 4, F.lit(40))
    return profile.select("column_name", "position", width.cast("int").alias("width"))


def mixed_line_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose kept lines disagree on store or day key."""
    kept = kept_lines(flagged_export_lines(spark, folder))
    per_order = kept.groupBy("order_key").agg(
        F.count_distinct("store").alias("store_count"),
        F.count_distinct("day_key").alias("day_count"),
        F.min_by(F.struct("store", "day_key"), "row_id").alias("first"))
    return (per_order.where((F.col("store_count") > 1) | (F.col("day_count") > 1))
            .select(F.col("order_key").alias("order_number"), "store_count", "day_count",
                    F.col("first.store").alias("first_store"),
                    F.col("first.day_key").alias("first_day_key")))
