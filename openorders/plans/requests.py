"""Report requests: many (file, account, date) reports answered in one job.

Requests that share a file and an account need the same store-by-day counts, so
the counts are computed once per distinct (file, account) run and joined back to
every request; only the run-date flag differs per request. Lines are joined to
the runs of their own file, so each line is read once per account requested for
its file, not once per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openorders.config import DEFAULT, ReportConfig
from openorders.operators import grid
from openorders.operators.lines import CONFORMED_FIELDS, flag_lines, kept_lines
from openorders.operators.orders import first_line_per_order, funnel_metrics, store_day_counts
from openorders.plans.report import CELL_COLUMNS, BacklogReport, backlog_report
from openorders.sources.sinks import stage

RUN_KEY = ("file_id", "run_account")


def distinct_runs(requests: DataFrame) -> DataFrame:
    """Repeated requests collapsed: one row per (file, upper-case account, date, title).

    ``first_request_id`` is the earliest request (ties by smallest id).
    """
    keyed = requests.withColumn("account", F.upper("account"))
    key = ["file_id", "account", "as_of", "title"]
    return (keyed.groupBy(*key)
            .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"),
                 F.count(F.lit(1)).alias("request_count"))
            .select(*key, F.col("_first.request_id").alias("first_request_id"), "request_count"))


def _null_safe(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    cond = (left["file_id"] == right["file_id"]) & left["run_account"].eqNullSafe(right["run_account"])
    return left.join(right, cond, how).drop(right["file_id"]).drop(right["run_account"])


def run_reports(lines: DataFrame, requests: DataFrame, config: ReportConfig = DEFAULT,
                stage_dir: str | None = None) -> BacklogReport:
    """One backlog report per distinct (file_id, run_account) of the requests.

    ``lines`` is a conformed line table (see sources.exports.scan_exports). A
    run with a null account takes every line of its file. With ``stage_dir``
    the lines are flagged once, before they are joined to the runs: only the
    columns the runs need are written, so a line requested under several
    accounts is flagged and stored once.
    """
    runs = requests.select("file_id", F.upper("account").alias("run_account")).distinct()
    lines = lines.join(runs.select("file_id").distinct(), "file_id", "left_semi")  # nobody asked for the others
    belongs = F.col("run_account").isNull() | F.upper(F.col("account")).contains(F.col("run_account"))
    if stage_dir is None:
        joined = lines.join(runs, "file_id").where(F.coalesce(belongs, F.lit(False)))
        return backlog_report(joined, None, config, CONFORMED_FIELDS, RUN_KEY, ("line_no",))
    flagged = flag_lines(lines, CONFORMED_FIELDS, config).select(
        "file_id", "line_no", "account", "order_key", "store", "day_key", "excluded")
    flagged = stage(flagged, f"{stage_dir}/flagged_lines")
    joined = flagged.join(runs, "file_id").where(F.coalesce(belongs, F.lit(False)))
    first = first_line_per_order(kept_lines(joined), RUN_KEY, ("line_no",))
    counts = stage(store_day_counts(first, RUN_KEY), f"{stage_dir}/counts")
    cells = grid.overdue_vs_latest(counts, RUN_KEY).select(*RUN_KEY, *CELL_COLUMNS)
    return BacklogReport(RUN_KEY, cells, grid.summary_grid(counts, RUN_KEY),
                         kept_lines(joined), funnel_metrics(joined, RUN_KEY))


def request_cells(requests: DataFrame, report: BacklogReport) -> DataFrame:
    """Per request: its run's cells, flagged against the run's latest day and the request date."""
    reqs = requests.select("request_id", "file_id", F.upper("account").alias("run_account"), "as_of")
    cells = report.cells.withColumnRenamed("overdue", "overdue_latest")
    per_request = _null_safe(reqs, cells)
    flagged = grid.overdue_vs_today(per_request, F.col("as_of"), "overdue_today")
    return flagged.select("request_id", "store", "day_key", "order_count",
                          "overdue_latest", "overdue_today")


def request_metrics(requests: DataFrame, report: BacklogReport, export_files: DataFrame,
                    skipped: DataFrame) -> DataFrame:
    """One metrics row per request, with a status: ok, no_lines, unknown_file or the skip reason."""
    reqs = requests.select("request_id", "file_id", F.upper("account").alias("run_account"),
                           "as_of", "title")
    metrics = _null_safe(reqs, report.metrics, "left")
    known = export_files.select("file_id", F.lit(True).alias("_known"))
    reasons = skipped.select("file_id", "reason")
    out = metrics.join(known, "file_id", "left").join(reasons, "file_id", "left")
    counts = ["original_lines", "excluded_lines", "kept_lines", "unique_orders"]
    status = (F.when(F.col("_known").isNull(), "unknown_file")
              .when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.coalesce(F.col("kept_lines"), F.lit(0)) == 0, "no_lines")
              .otherwise("ok"))
    return out.select("request_id", "file_id", F.col("run_account").alias("account"), "as_of",
                      "title", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in counts], status.alias("status"))
