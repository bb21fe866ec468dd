"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from openorders.functions.dates import day_of_key
from openorders.operators.accounts import with_scopes
from openorders.operators.lines import flag_lines, kept_lines
from openorders.operators.orders import first_line_per_order
from openorders.plans import audit_jobs
from openorders.sources.tables import read_export_lines, read_table


def test_distinct_orders_per_store_day(spark, sf001):
    approx = {(r.store, r.day_key): r.approx_orders
              for r in audit_jobs.approx_unique_orders_by_store_day(spark, sf001).collect()}
    kept = kept_lines(flag_lines(read_export_lines(spark, sf001)))
    exact = {(r.store, r.day_key): r.n for r in
             kept.groupBy("store", "day_key").agg(F.count_distinct("order_key").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_orders_per_account(spark, sf001):
    approx = {r.account: r.approx_orders
              for r in audit_jobs.approx_distinct_orders_by_account(spark, sf001).collect()}
    scoped = with_scopes(flag_lines(read_export_lines(spark, sf001)),
                         read_table(spark, sf001, "recipients"), "merchant_id")
    exact = {r.scope: r.n for r in scoped.groupBy("scope").agg(
        F.count_distinct(F.when(~F.col("excluded"), F.col("order_key"))).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_age_quantiles_fall_within_rank_tolerance(spark, sf001):
    got = {r.scope: r for r in audit_jobs.approx_backlog_age_quantiles(spark, sf001).collect()}
    scoped = with_scopes(flag_lines(read_export_lines(spark, sf001)),
                         read_table(spark, sf001, "recipients"), "merchant_id", "ALL")
    first = first_line_per_order(kept_lines(scoped), ["scope"])
    ages = first.select("scope", F.datediff(F.lit("2026-08-05").cast("date"),
                                            day_of_key("day_key")).alias("age")).where("age IS NOT NULL")
    by_scope: dict[str, list[int]] = {}
    for r in ages.collect():
        by_scope.setdefault(r.scope, []).append(r.age)
    assert got.keys() == by_scope.keys()
    for scope, values in by_scope.items():
        values.sort()
        n = len(values)
        assert got[scope].n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[scope].p50), (0.9, got[scope].p90), (0.99, got[scope].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(p - target) <= tol for p in positions), (scope, q, v)
