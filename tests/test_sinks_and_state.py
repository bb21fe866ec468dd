"""Written outputs: scope replacement on rerun, upsert idempotence and stream restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from openorders.operators.lines import flag_lines
from openorders.operators.orders import funnel_metrics
from openorders.operators.versions import latest_versions, read_current, upsert_files, versioned_lines
from openorders.plans.report_jobs import read_summary_table, write_summary_table
from openorders.sources.sinks import write_table
from openorders.sources.tables import read_export_lines, read_table
from openorders.streaming import backlog as st

SUMMARY = "scope string, level string, store string, day_key string, order_count bigint, overdue boolean"


def test_summary_rerun_replaces_only_that_scope(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary")
    first = spark.createDataFrame([("A", "cell", "s", "2026-07-01", 1, False),
                                   ("B", "cell", "s", "2026-07-01", 2, False)], SUMMARY)
    write_summary_table(first, path, run_id="r1")
    again = spark.createDataFrame([("A", "cell", "s", "2026-07-02", 5, False)], SUMMARY)
    write_summary_table(again, path, run_id="r2")
    got = sorted((r.scope, r.day_key, r.order_count) for r in read_summary_table(spark, path).collect())
    assert got == [("A", "2026-07-02", 5), ("B", "2026-07-01", 2)]


def test_upsert_file_by_file_equals_all_at_once_and_skips_merged(spark, sf001, scratch_dir):
    lines = read_export_lines(spark, sf001)
    files = read_table(spark, sf001, "export_files")
    versioned = versioned_lines(lines, files)
    order = [r.file_id for r in files.orderBy("exported_at", "file_id").collect()]
    stepwise = os.path.join(scratch_dir, "stepwise")
    for fid in reversed(order):  # any order gives the same table
        upsert_files(spark, stepwise, versioned.where(F.col("file_id") == fid))
    upsert_files(spark, stepwise, versioned.where(F.col("file_id") == order[0]))  # already merged
    at_once = upsert_files(spark, os.path.join(scratch_dir, "at_once"), versioned)
    a = sorted(tuple(r) for r in read_current(spark, stepwise).select(*at_once.columns).collect())
    b = sorted(tuple(r) for r in at_once.collect())
    assert a == b
    assert sum(r.versions for r in at_once.collect()) == lines.count()


def test_backlog_stream_survives_a_restart(spark, sf001, scratch_dir):
    from openorders.plans.report import backlog_report
    lines = read_export_lines(spark, sf001)
    source, ckpt, out = (os.path.join(scratch_dir, d) for d in ("source", "ckpt", "updates"))
    n = 4
    bounds = lines.agg(F.min("row_id"), F.max("row_id")).first()
    step = (bounds[1] - bounds[0]) // n + 1
    for k in range(n):
        part = lines.where((F.col("row_id") >= bounds[0] + k * step)
                           & (F.col("row_id") < bounds[0] + (k + 1) * step))
        part.coalesce(1).write.mode("append").parquet(source)
        if k in (1, n - 1):  # stop after the second arrival, restart after the last
            st.backlog_stream(st.read_line_stream(spark, source), ckpt, out).awaitTermination()
    streamed = sorted(tuple(r) for r in st.backlog_stream_result(spark, out).collect())
    batch = backlog_report(lines, scope=["file_id"], order_by=["line_no"]).cells
    assert streamed == sorted(tuple(r) for r in batch.collect())


def test_written_tables_refuse_to_overwrite(spark, scratch_dir):
    import pytest
    path = os.path.join(scratch_dir, "t")
    df = spark.range(3)
    write_table(df, path)
    with pytest.raises(Exception):
        write_table(df, path)


def test_one_batch_takes_all_arrivals_and_a_replayed_batch_counts_once(spark, sf0001, scratch_dir):
    source, ckpt, out = (os.path.join(scratch_dir, d) for d in ("source", "ckpt", "updates"))
    lines = read_export_lines(spark, sf0001)
    for session in range(2):  # a restart after the first half
        lines.where(F.col("row_id") % 2 == session).repartition(6).write.mode("append").parquet(source)
        st.funnel_stream(st.read_line_stream(spark, source), ckpt, out).awaitTermination()
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 2
    spark.read.parquet(f"{out}/batch_id=1").drop("attempt").limit(5).write.parquet(f"{out}/batch_id=1/attempt=broken")
    spark.read.parquet(f"{out}/batch_id=0").drop("attempt").write.parquet(f"{out}/batch_id=0/attempt=again")
    got = sorted(tuple(r) for r in st.funnel_stream_result(spark, out).collect())
    expected = funnel_metrics(flag_lines(lines), ["file_id"])
    assert got == sorted(tuple(r) for r in expected.collect())


def test_a_partition_value_held_by_many_tasks_gets_one_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_table(spark.range(800).repartition(8).selectExpr("id", "id % 20 AS part"), path, ["part"])
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert len(files) == 20
    assert spark.read.parquet(path).where("id % 20 = part").count() == 800


def test_logged_versions_are_shuffled_once_and_a_replayed_batch_counts_once(spark, sf0001, scratch_dir):
    log, files = os.path.join(scratch_dir, "log"), os.path.join(sf0001, "export_files.parquet")
    lines = read_export_lines(spark, sf0001)
    for attempt in ("first", "again"):
        lines.write.parquet(f"{log}/batch_id=0/attempt={attempt}")
    current = st.current_lines_result(spark, log, files)
    expected = latest_versions(versioned_lines(lines, spark.read.parquet(files))).select(*current.columns)
    assert sorted(map(str, current.collect())) == sorted(map(str, expected.collect()))
    shuffles = current._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert shuffles.count("Exchange hashpartitioning(order_id") == 1
    assert "Exchange hashpartitioning(row_id" not in shuffles


def test_live_backlog_writes_its_counts_once(spark, sf0001, scratch_dir):
    log, counts = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "counts")
    read_export_lines(spark, sf0001).write.parquet(log)
    backlog = st.live_backlog_result(spark, log, os.path.join(sf0001, "export_files.parquet"), counts)
    assert all(counts in path for path in backlog.inputFiles())
    assert backlog.count() == spark.read.parquet(counts).count() > 0
