"""Laws that hold on any input: funnel arithmetic, totals, idempotence, partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from openorders.config import UNKNOWN_DATE
from openorders.operators import grid
from openorders.operators.lines import flag_lines, kept_lines
from openorders.operators.orders import first_line_per_order, funnel_metrics, store_day_counts
from openorders.sources.tables import read_export_lines


def _cells(lines):
    return store_day_counts(first_line_per_order(kept_lines(flag_lines(lines))))


def test_funnel_arithmetic_and_totals(spark, sf001):
    lines = read_export_lines(spark, sf001)
    m = funnel_metrics(flag_lines(lines)).first()
    assert m.original_lines == m.excluded_lines + m.kept_lines == lines.count()
    cells = _cells(lines)
    every = grid.totals_all_days(cells)
    known = grid.totals_known_days(cells)
    g_all = every.where("level = 'grand_total'").first().order_count
    g_known = known.where("level = 'grand_total'").first().order_count
    undated = cells.where(F.col("day_key") == UNKNOWN_DATE).agg(F.sum("order_count")).first()[0]
    assert g_all == m.unique_orders
    assert g_all - g_known == (undated or 0)
    for level in ("store_total", "day_total"):
        assert every.where(F.col("level") == level).agg(F.sum("order_count")).first()[0] == g_all


def test_first_line_per_order_is_idempotent(spark, sf001):
    kept = kept_lines(flag_lines(read_export_lines(spark, sf001)))
    once = first_line_per_order(kept)
    twice = first_line_per_order(once)
    assert sorted(once.select("order_key", "row_id").collect()) == \
        sorted(twice.select("order_key", "row_id").collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = read_export_lines(spark, sf001)
    a = sorted(_cells(lines).collect())
    b = sorted(_cells(lines.repartition(13, "nickname")).collect())
    c = sorted(_cells(lines.repartition(1)).collect())
    assert a == b == c


def test_exclusion_is_idempotent_and_a_subset(spark, sf001):
    lines = read_export_lines(spark, sf001)
    kept = kept_lines(flag_lines(lines)).select(*lines.columns)
    again = kept_lines(flag_lines(kept)).select(*lines.columns)
    assert kept.count() == again.count()
    assert kept.join(lines, "row_id", "left_anti").count() == 0


def test_where_derived_equals_where(spark, sf001):
    from openorders.operators.lines import where_derived
    lines = flag_lines(read_export_lines(spark, sf001)).select("row_id", "day_key")
    a = where_derived(lines, lambda r: r["day_key"] == UNKNOWN_DATE)
    b = lines.where(F.col("day_key") == UNKNOWN_DATE)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.columns == lines.columns
