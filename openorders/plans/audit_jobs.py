"""Data-quality audits, profiles and per-scope funnels over the order exports.

These jobs explain a report: which lines it cannot use and why, which spellings
collapse into one label, where order numbers or store names look alike, and how
the backlog is spread over accounts, files and export days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from openorders.config import EXPORT_COLUMNS, UNKNOWN_DATE
from openorders.functions.dates import day_of_key, is_real_day
from openorders.functions.text import WS_CLASS, clean_text, shape_of
from openorders.operators import grid
from openorders.operators.accounts import belongs_to_any, with_scopes
from openorders.operators.lines import flag_lines, kept_lines, where_derived
from openorders.operators.orders import first_line_per_order, funnel_metrics
from openorders.plans.report_jobs import account_report
from openorders.sources.sinks import run_folder, stage, write_table
from openorders.sources.tables import read_export_lines, read_table

ALL_SCOPE = "ALL"


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    return flag_lines(read_export_lines(spark, folder))


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recipients")


def _scoped(spark: SparkSession, folder: str, all_label: str | None = ALL_SCOPE) -> DataFrame:
    return with_scopes(_flagged(spark, folder), _codes(spark, folder), "merchant_id", all_label)


# -- line quality --------------------------------------------------------------

def bad_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be reported cleanly, with every reason (sorted)."""
    lines = belongs_to_any(_flagged(spark, folder), _codes(spark, folder), "merchant_id")
    known = F.col("day_key") == UNKNOWN_DATE
    checks = [  # in ascending order of the reason text
        ("blank_order_number", clean_text("order_number") == ""),
        ("blank_store", clean_text("nickname") == ""),
        ("no_account", ~F.col("has_account")),
        ("unknown_date", known),
        ("unparsed_date", ~known & ~is_real_day("day_key")),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks]),
                       lambda x: x.isNotNull())
    out = where_derived(lines.select("row_id", "file_id", reasons.alias("reasons")),
                        lambda r: F.size(r["reasons"]) > 0)
    path = write_table(out, f"{run_folder(spark, 'bad_line_quarantine')}/quarantine")
    return spark.read.schema(out.schema).parquet(path)


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes of raw order-date text, and how many lines of each shape parse."""
    lines = _flagged(spark, folder)
    return (lines.groupBy(shape_of(clean_text("ordered_date")).alias("shape"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(is_real_day("day_key")).alias("parsed_lines")))


def unparsed_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct date texts that no day layout accepts."""
    lines = _flagged(spark, folder).select("row_id", "day_key")
    bad = where_derived(lines, lambda r: (r["day_key"] != UNKNOWN_DATE) & ~is_real_day(r["day_key"]))
    return bad.groupBy(F.col("day_key").alias("value")).agg(
        F.count(F.lit(1)).alias("line_count"), F.min("row_id").alias("first_row_id"))


def _variants(raw: str) -> Column:
    """Distinct raw values, a null counted as one value of its own."""
    return (F.count_distinct(F.col(raw))
            + F.max(F.when(F.col(raw).isNull(), 1).otherwise(0))).cast("bigint")


def payment_status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised payment statuses with line counts, raw spellings and the unpaid mark."""
    lines = _flagged(spark, folder)
    prof = lines.groupBy("status_norm").agg(F.count(F.lit(1)).alias("line_count"),
                                            _variants("payment_status").alias("raw_variants"))
    return prof.withColumn("is_unpaid", F.col("status_norm") == "not initiated")


def payment_method_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised payment methods with line counts, raw spellings and the COD mark."""
    lines = _flagged(spark, folder)
    return lines.groupBy("method_norm").agg(F.count(F.lit(1)).alias("line_count"),
                                            _variants("payment_methods").alias("raw_variants"),
                                            F.first("is_cod").alias("is_cod"))


def duplicate_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated exactly (all sixteen source columns) within one export file."""
    lines = read_export_lines(spark, folder)
    groups = lines.groupBy("file_id", *EXPORT_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("file_id", "first_row_id", "copies")


def _look_alikes(lines: DataFrame, raw: str, fold: Column) -> DataFrame:
    """Folded values with two or more distinct raw values, and their line counts.

    Raw spellings are first reduced to distinct (folded, raw) pairs, so the list
    gathered per folded value holds spellings, never lines.
    """
    pairs = (lines.where(clean_text(raw) != "")
             .groupBy(fold.alias("folded"), F.col(raw).alias("raw"))
             .agg(F.count(F.lit(1)).alias("n")))
    grouped = pairs.groupBy("folded").agg(F.array_sort(F.collect_list("raw")).alias("raw_values"),
                                          F.sum("n").cast("bigint").alias("line_count"))
    return grouped.where(F.size("raw_values") >= 2)


def order_number_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw order numbers that look alike after case, space and zero folding."""
    up = F.upper(clean_text("order_number"))
    stripped = F.regexp_replace(up, "^0+", "")
    fold = F.when((stripped == "") & (up != ""), "0").otherwise(stripped)
    return _look_alikes(read_export_lines(spark, folder), "order_number", fold)


def store_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Store names kept apart that differ only in case, spacing or underscores."""
    fold = F.regexp_replace(F.lower(clean_text("nickname")), f"({WS_CLASS}|_)+", "_")
    return _look_alikes(read_export_lines(spark, folder), "nickname", fold)


def shared_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Order numbers used under two or more accounts."""
    lines = read_export_lines(spark, folder).withColumn(
        "order_key", F.coalesce("order_number", F.lit("")))
    lines = lines.where(F.col("order_key") != "")
    codes = _codes(spark, folder)
    scoped = with_scopes(lines, codes, "merchant_id")
    accounts = (scoped.select("order_key", "scope").distinct().groupBy("order_key")
                .agg(F.array_sort(F.collect_list("scope")).alias("accounts")))
    counted = (belongs_to_any(lines, codes, "merchant_id").where("has_account")
               .groupBy("order_key").agg(F.count(F.lit(1)).alias("line_count")))
    return (accounts.where(F.size("accounts") >= 2).join(counted, "order_key")
            .select(F.col("order_key").alias("order_number"), "accounts", "line_count"))


def late_lines(spark: SparkSession, folder: str, threshold_days: int = 14) -> DataFrame:
    """Lines dated more than ``threshold_days`` before their file's export day."""
    lines = (_flagged(spark, folder).select("row_id", "file_id", "day_key")
             .withColumn("_day", day_of_key("day_key")))
    files = read_table(spark, folder, "export_files").select(
        "file_id", F.to_date("exported_at").alias("export_day"))
    joined = where_derived(lines, lambda r: r["_day"].isNotNull()).join(files, "file_id")
    late = joined.withColumn("days_late", F.datediff("export_day", "_day").cast("int"))
    return (late.where(F.col("days_late") > threshold_days)
            .select("row_id", "file_id", "day_key", "export_day", "days_late"))


def recipient_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every recipient address checked for shape and for repeats within its list."""
    rcpt = read_table(spark, folder, "recipients")
    rows = rcpt.select("account", "to_addresses",
                       F.posexplode_outer("to_addresses").alias("pos", "address"))
    parts = F.split(F.col("address"), "@", -1)
    local, domain = F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2))
    valid = ((F.size(parts) == 2) & ~F.col("address").rlike(WS_CLASS) & (local != "")
             & domain.rlike(r"^.+\..+$"))
    earlier = F.transform(F.slice("to_addresses", 1, F.col("pos")), lambda a: F.lower(a))
    repeated = F.array_contains(earlier, F.lower("address"))
    has = F.col("address").isNotNull()
    return rows.select("account", (F.col("pos") + 1).cast("int").alias("position"), "address",
                       F.when(has, valid).alias("valid"),
                       F.when(has, F.coalesce(repeated, F.lit(False))).alias("repeated"))


# -- backlog spread ------------------------------------------------------------

AGE_BUCKETS = ((0, 2, "0-2"), (3, 7, "3-7"), (8, 14, "8-14"), (15, 30, "15-30"))


def backlog_age_buckets(spark: SparkSession, folder: str, as_of: str = "2026-08-05") -> DataFrame:
    """Each store's unique kept orders bucketed by age against a run date."""
    first = first_line_per_order(kept_lines(_flagged(spark, folder)))
    age = F.datediff(F.lit(as_of).cast("date"), day_of_key("day_key"))
    bucket = F.when(age.isNull(), "undated").when(age < 0, "future")
    for lo, hi, name in AGE_BUCKETS:
        bucket = bucket.when(age.between(lo, hi), name)
    bucket = bucket.otherwise("31+")
    return first.groupBy("store", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("order_count"))


def funnel_metrics_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Line and order funnel per CSV export file, overall and per account."""
    return funnel_metrics(_scoped(spark, folder), ["file_id", "scope"])


def backlog_trend_by_export_day(spark: SparkSession, folder: str) -> DataFrame:
    """Unique open orders and kept lines per export day, overall and per account."""
    files = read_table(spark, folder, "export_files").select(
        "file_id", F.to_date("exported_at").alias("export_day"))
    scoped = _scoped(spark, folder).join(files, "file_id")
    m = funnel_metrics(scoped, ["export_day", "scope"])
    return m.select("export_day", "scope", "unique_orders", "kept_lines")


def overdue_summary_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: latest day key, dated orders and how much of them is overdue."""
    cells = account_report(spark, folder).cells
    known = grid.is_known()
    return cells.groupBy("account").agg(
        F.max(F.when(known, F.col("day_key"))).alias("latest_day_key"),
        F.sum(F.when(known, F.col("order_count")).otherwise(0)).cast("bigint").alias("dated_orders"),
        F.count_if("overdue").alias("overdue_cells"),
        F.sum(F.when(F.col("overdue"), F.col("order_count")).otherwise(0)).cast("bigint")
        .alias("overdue_orders"))


def store_backlog_rank(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The top stores of each account by dated backlog (a top-k report)."""
    cells = account_report(spark, folder).cells
    per_store = cells.groupBy("account", "store").agg(
        F.sum(F.when(grid.is_known(), F.col("order_count")).otherwise(0)).cast("bigint")
        .alias("dated_orders")).where(F.col("dated_orders") > 0)
    w = Window.partitionBy("account").orderBy(F.col("dated_orders").desc(), F.col("store"))
    ranked = per_store.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("account", "rank", "store", "dated_orders")


def report_line_trace(spark: SparkSession, folder: str) -> DataFrame:
    """What the report did with every line, and the store and day in which its order counts.

    A line is 'excluded' as unpaid, 'counted' as its order's first kept line, or a 'repeat' of
    it. The place is null for orders without a kept line. Written as a table.
    """
    flagged = _flagged(spark, folder)
    counted = first_line_per_order(kept_lines(flagged)).select(
        "order_key", F.col("row_id").alias("counted_row_id"), "store", "day_key")
    outcome = (F.when(F.col("excluded"), "excluded").when(F.col("row_id") == F.col("counted_row_id"), "counted")
               .otherwise("repeat"))
    trace = flagged.select("row_id", "order_key", "excluded").join(counted, "order_key", "left").select(
        "row_id", outcome.alias("outcome"), "counted_row_id", "store", "day_key")
    return stage(trace, f"{run_folder(spark, 'report_line_trace')}/trace")


# -- estimates -----------------------------------------------------------------

def approx_unique_orders_by_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct kept orders per store and line day."""
    kept = kept_lines(_flagged(spark, folder))
    return kept.groupBy("store", "day_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("order_key"), 14)).cast("double").alias("approx_orders"))


def approx_distinct_orders_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of each account's distinct kept orders."""
    scoped = _scoped(spark, folder, None)
    kept_key = F.when(~F.col("excluded"), F.col("order_key"))
    return scoped.groupBy(F.col("scope").alias("account")).agg(
        F.approx_count_distinct(kept_key, 0.004).cast("double").alias("approx_orders"))


def approx_backlog_age_quantiles(spark: SparkSession, folder: str,
                                 as_of: str = "2026-08-05") -> DataFrame:
    """Approximate median, p90 and p99 backlog age per scope (ALL and each account)."""
    scoped = _scoped(spark, folder)
    first = first_line_per_order(kept_lines(scoped), ["scope"])
    aged = first.select("scope", F.datediff(F.lit(as_of).cast("date"),
                                            day_of_key("day_key")).alias("age"))
    q = (aged.where(F.col("age").isNotNull()).groupBy("scope")
         .agg(F.percentile_approx("age", [0.5, 0.9, 0.99], 10000).alias("q"),
              F.count(F.lit(1)).alias("n")))
    return q.select("scope", *[F.col("q")[i].cast("int").alias(n)
                               for i, n in enumerate(("p50", "p90", "p99"))], "n")
