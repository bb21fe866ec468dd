"""The end-to-end backlog report as one composable plan.

    lines -> account filter -> payment rule -> day keys -> first line per order
          -> store x day counts -> known-days grid with totals and overdue flags

``scope`` columns make one plan compute many independent reports (per account,
per export file, per report request); each scope gets its own first line per
order and its own latest day. The result object holds lazy DataFrames; writing
them is a separate step so callers choose which outputs to materialise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openorders.config import DEFAULT, ReportConfig
from openorders.functions.dates import file_date_stamp, ordinal_date_label
from openorders.operators import grid
from openorders.operators.accounts import filter_account, resolve_account_column
from openorders.operators.lines import EXPORT_FIELDS, flag_lines, kept_lines
from openorders.operators.orders import first_line_per_order, funnel_metrics, store_day_counts
from openorders.sources.sinks import stage, write_table

CELL_COLUMNS = ("store", "day_key", "order_count", "overdue")


@dataclass
class BacklogReport:
    scope: tuple[str, ...]
    cells: DataFrame      # (scope..., store, day_key, order_count, overdue)
    summary: DataFrame    # (scope..., level, store, day_key, order_count, overdue)
    details: DataFrame    # kept lines with their source columns
    metrics: DataFrame    # (scope..., original_lines, excluded_lines, kept_lines, unique_orders)
    details_written: str | None = None   # where details already are, when staged

    def write(self, folder: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write cells, summary, details and metrics as Parquet tables under ``folder``.

        Details staged by the report are not written a second time. Returns the
        cells as read back from their table.
        """
        parts = list(partition_by) if partition_by is not None else list(self.scope)
        order = [c for c in ("row_id", "line_no") if c in self.details.columns]
        cells = write_table(self.cells, f"{folder}/cells", parts or None)
        write_table(self.summary, f"{folder}/summary", parts or None)
        if self.details_written is None:
            write_table(self.details, f"{folder}/details", parts or None, order)
        write_table(self.metrics, f"{folder}/metrics")
        back = self.cells.sparkSession.read.schema(self.cells.schema).parquet(cells)
        return back.select(*self.cells.columns)


def account_column(lines: DataFrame, fields: dict, config: ReportConfig) -> str | None:
    """The account column: the mapped one if present, else found by header name."""
    mapped = fields.get("account")
    if mapped and mapped in lines.columns:
        return mapped
    return resolve_account_column(lines.columns, config.account_candidates)


def backlog_report(lines: DataFrame, account: str | None = None,
                   config: ReportConfig = DEFAULT, fields: dict | None = None,
                   scope: Sequence[str] = (), order_by: Sequence[str] = ("row_id",),
                   detail_columns: Sequence[str] | None = None,
                   stage_dir: str | None = None,
                   into_scopes: Callable[[DataFrame], DataFrame] | None = None) -> BacklogReport:
    """Backlog report of ``lines`` for one account (None: all accounts), per scope.

    Raises when an account is requested and the lines have no account column.
    ``into_scopes`` adds the ``scope`` columns to the flagged lines, and may copy them.

    With ``stage_dir`` the lines are flagged once: the kept lines, with their
    order key, store and day key, are written there as the details table, and
    the first line per order, the counts and the kept half of the metrics are
    read from it. Only a cheap pass over the payment columns counts the
    excluded lines. The store-by-day counts (small: one row per scope, store and
    day) are written there too, and the cells, grid and totals read them.
    """
    fields = fields or EXPORT_FIELDS
    scope = tuple(scope)
    if account is not None:
        col = account_column(lines, fields, config)
        if col is None:
            raise ValueError("no account column found; cannot filter by account")
        lines = filter_account(lines, account, col)
    source_cols = list(detail_columns) if detail_columns is not None else list(lines.columns)
    flagged = flag_lines(lines, fields, config)
    if into_scopes is not None:
        flagged = into_scopes(flagged)
    kept = kept_lines(flagged)
    details = kept.select(*[c for c in scope if c not in source_cols], *source_cols)
    details_written = None
    if stage_dir is not None:
        derived = [c for c in ("order_key", "store", "day_key", *order_by)
                   if c not in details.columns]
        details_written = f"{stage_dir}/details"
        kept = stage(kept.select(*details.columns, *derived), details_written,
                     list(scope) or None, list(order_by))
        details = kept
        metrics = _metrics_from_kept(kept, flagged, scope)
    else:
        metrics = funnel_metrics(flagged, scope)
    first = first_line_per_order(kept, scope, order_by)
    counts = store_day_counts(first, scope)
    if stage_dir is not None:
        counts = stage(counts, f"{stage_dir}/counts")
    cells = grid.overdue_vs_latest(counts, scope).select(*scope, *CELL_COLUMNS)
    summary = grid.summary_grid(counts, scope)
    return BacklogReport(scope, cells, summary, details, metrics, details_written)


def _metrics_from_kept(kept: DataFrame, flagged: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """Funnel metrics from the written kept lines plus a count of the excluded ones."""
    per_key = kept.groupBy(*scope, "order_key").agg(F.count(F.lit(1)).alias("n"))
    kept_part = per_key.groupBy(*scope).agg(
        F.sum("n").alias("kept_lines"), F.count(F.lit(1)).alias("unique_orders"),
        F.lit(0).cast("bigint").alias("excluded_lines"))
    excl_part = flagged.where(F.col("excluded")).groupBy(*scope).agg(
        F.lit(0).cast("bigint").alias("kept_lines"), F.lit(0).cast("bigint").alias("unique_orders"),
        F.count(F.lit(1)).alias("excluded_lines"))
    both = kept_part.unionByName(excl_part).groupBy(*scope).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("kept_lines", "unique_orders", "excluded_lines")])
    return both.select(*scope, (F.col("kept_lines") + F.col("excluded_lines")).alias("original_lines"),
                       "excluded_lines", "kept_lines", "unique_orders")


def delivery_rows(runs: DataFrame, recipients: DataFrame, title_col: str = "title",
                  as_of_col: str = "as_of") -> DataFrame:
    """Outbox rows for runs with an account that has a non-empty recipient list.

    ``runs`` holds (account, title, as_of, unique_orders) plus any id columns;
    nothing is sent. The recipient table is small and fixed; the join is on the
    account code.
    """
    rcpt = recipients.select(F.upper("account").alias("account"), "to_addresses") \
        .where(F.size("to_addresses") > 0)
    joined = runs.withColumn("account", F.upper("account")).join(rcpt, "account")
    label = ordinal_date_label(F.col(as_of_col))
    stem = F.concat_ws("_", F.col(title_col), F.col("account"), file_date_stamp(F.col(as_of_col)))
    return joined.withColumns({
        "to_line": F.array_join("to_addresses", ", "),
        "subject": F.concat_ws(" - ", F.col(title_col), F.col("account"), label),
        "file_name": F.concat(F.regexp_replace(stem, " ", "_"), F.lit(".xlsx")),
        "unique_orders": F.coalesce(F.col("unique_orders"), F.lit(0)).cast("bigint"),
    }).drop("to_addresses")
