"""Physical plan shape: native expressions, partial aggregation, pruning and pushdown."""

from __future__ import annotations

from pyspark.sql import functions as F

from openorders.plans import line_jobs
from openorders.plans.report import backlog_report
from openorders.sources.tables import read_export_lines


def _plan(df, run: bool = False) -> str:
    """The physical plan; with ``run`` the final adaptive plan after executing it."""
    if run:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_and_stays_in_codegen(spark, sf001):
    report = backlog_report(read_export_lines(spark, sf001), "KXR01")
    plan = _plan(report.cells, run=True)
    assert "isFinalPlan=true" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "*(" in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(line_jobs.first_line_per_order_job(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_counts_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(line_jobs.funnel_metrics_job(spark, sf001))
    assert "partial_" in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    df = read_export_lines(spark, sf001).where(F.col("file_id") == 3).select("row_id", "nickname")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(file_id), EqualTo(file_id,3)]" in plan
    assert "ReadSchema: struct<row_id:bigint,file_id:bigint,nickname:string>" in plan
