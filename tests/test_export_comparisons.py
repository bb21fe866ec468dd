"""Order lines over time, exports compared with each other, and the summary as a sheet."""

from __future__ import annotations

import datetime as dt
import os

from openorders.operators import grid
from openorders.operators.versions import order_line_history, read_current, upsert_files
from openorders.plans.version_jobs import resent_files

VERSIONS = ("order_id string, exported_at timestamp_ntz, file_id bigint, line_no bigint, row_id bigint, order_number string, "
            "merchant_id string, nickname string, payment_status string, payment_methods string, ordered_date string")


def _versions(spark, rows):
    """Made-up versions: (order_id, day, file_id, payment_status)."""
    return spark.createDataFrame([(o, dt.datetime(2026, 7, day), f, 1, 10 * f, "N", "M", None, status, "COD", "d")
                                  for o, day, f, status in rows], VERSIONS)


def test_history_has_a_period_for_values_that_return(spark):
    versions = _versions(spark, [("a", 1, 5, "open"), ("a", 2, 1, "open"), ("a", 3, 2, None), ("a", 4, 3, ""), ("a", 5, 4, "open")])
    day = lambda d: dt.datetime(2026, 7, d)
    found = order_line_history(versions).orderBy("period_no").select(
        "period_no", "payment_status", "valid_from", "valid_to", "versions").collect()
    assert [tuple(r) for r in found] == [(1, "open", day(1), day(3), 2), (2, None, day(3), day(4), 1),
                                         (3, "", day(4), day(5), 1), (4, "open", day(5), None, 1)]


def test_the_log_is_readable_as_of_any_time_and_grows_by_new_files_only(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    assert read_current(spark, target) is None
    upsert_files(spark, target, _versions(spark, [("a", 3, 2, "new"), ("b", 3, 2, "x")]))
    upsert_files(spark, target, _versions(spark, [("a", 1, 1, "old"), ("a", 3, 2, "ignored")]))  # a late file and a known one
    state = lambda as_of: {r.order_id: (r.payment_status, r.versions) for r in read_current(spark, target, as_of).collect()}
    assert state(None) == {"a": ("new", 2), "b": ("x", 1)}
    assert state("2026-07-02 00:00:00") == {"a": ("old", 1)}
    assert spark.read.parquet(f"{target}/changes").count() == 3
    os.makedirs(f"{target}/changes/run_id=unfinished")
    spark.read.parquet(f"{target}/changes").drop("run_id").write.mode("append").parquet(f"{target}/changes/run_id=unfinished")
    assert state(None) == {"a": ("new", 2), "b": ("x", 1)}  # a run without its list of files does not count


def test_resent_files_have_the_same_rows_in_any_stored_order(spark, scratch_dir):
    first = [(0, ["a", "b"]), (1, ["1", None]), (2, ["2", "x"])]
    others = {8: [(0, ["a", "b"]), (1, ["1", ""]), (2, ["2", "x"])], 9: first[:2], 10: [(0, ["a", "b"]), (2, ["1", None]), (1, ["2", "x"])],
              11: [(0, ["a", "b"]), (1, ["1"]), (2, ["2", "x"])], 12: [(0, ["ab", ""]), (1, ["1", None]), (2, ["2", "x"])]}
    rows = [(7, *r) for r in first] + [(f, *r) for f, own in others.items() for r in reversed(own)]
    table = spark.createDataFrame(rows, "file_id bigint, row_idx bigint, cells array<string>").repartition(5)
    assert [tuple(r) for r in resent_files(table, f"{scratch_dir}/sums").collect()] == [(8, 7, 3)]


def test_keys_with_one_label_keep_their_own_columns(spark, scratch_dir):
    cells = spark.createDataFrame([("b", "2025-07-03", 2), ("b", "2026-07-03", 1), ("Grand Total", "2026-07-03", 4),
                                   ("a", "Unknown Date", 9)], "store string, day_key string, order_count bigint")
    sheet = grid.wide_grid(cells, f"{scratch_dir}/a").orderBy("row_no").collect()
    assert [(r.row_no, r.cells) for r in sheet] == [
        (1, ["Store / Nickname", "03-Jul", "03-Jul", "Grand Total"]), (2, ["Grand Total", "", "4", "4"]),
        (3, ["a", "", "", "0"]), (4, ["b", "2", "1", "3"]), (5, ["Grand Total", "2", "5", "7"])]
    assert [r.overdue for r in sheet if any(r.overdue)] == [[False, True, False, False]]
    empty = grid.wide_grid(cells.limit(0), f"{scratch_dir}/b").orderBy("row_no").collect()
    assert [r.cells for r in empty] == [["Store / Nickname", "Grand Total"], ["Grand Total", "0"]]


def test_rows_are_numbered_across_ranges(spark, scratch_dir):
    rows = spark.range(5000).selectExpr("cast(id * 7919 % 5000 AS string) AS store").unionByName(spark.sql("SELECT cast(null AS string) store"))
    found = grid.numbered(rows, ["store"], scratch_dir + "/rows", "row_no").orderBy("row_no").collect()
    assert [r.row_no for r in found] == list(range(1, 5002))
    assert [r.store for r in found] == [*sorted(map(str, range(5000))), None]
    assert spark.read.parquet(scratch_dir + "/rows").select("_range").distinct().count() >= 1


def test_order_numbers_are_compared_by_a_set_number_of_tasks(spark, sf0001):
    from openorders.plans.version_jobs import backlog_changes_between_exports
    plan = backlog_changes_between_exports(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2
