"""Per-order reduction and the store-by-day counts.

``scope`` columns (an account, an export file, a report request) are passed
through every step, so one job computes any number of independent reports: each
scope has its own first line per order and its own counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_line_per_order(kept: DataFrame, scope: Sequence[str] = (),
                         order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """The first kept line of every raw order key, per scope.

    ``row_number() == 1`` lets Spark place a partial group limit before the
    shuffle, so each map task forwards at most one line per key; a key shared
    by a huge number of lines (blank order numbers) does not become a hot
    partition.
    """
    w = Window.partitionBy(*scope, "order_key").orderBy(*order_by)
    return (kept.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def store_day_counts(first_lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Unique orders per raw store and day key (no zero rows)."""
    return (first_lines.groupBy(*scope, "store", "day_key")
            .agg(F.count(F.lit(1)).alias("order_count")))


def funnel_metrics(flagged: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Original, excluded and kept lines and unique kept orders, per scope.

    Distinct keys are counted with a two-level aggregate (keys first), so the
    count never gathers the keys of a scope in one place.
    """
    per_key = (flagged.groupBy(*scope, "order_key")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count_if(F.col("excluded")).alias("excluded_lines")))
    return (per_key.groupBy(*scope)
            .agg(F.sum("lines").alias("original_lines"),
                 F.sum("excluded_lines").alias("excluded_lines"),
                 F.sum(F.col("lines") - F.col("excluded_lines")).alias("kept_lines"),
                 F.count_if(F.col("lines") > F.col("excluded_lines")).alias("unique_orders"))
            .select(*scope,
                    F.coalesce(F.col("original_lines"), F.lit(0)).cast("bigint").alias("original_lines"),
                    F.coalesce(F.col("excluded_lines"), F.lit(0)).cast("bigint").alias("excluded_lines"),
                    F.coalesce(F.col("kept_lines"), F.lit(0)).cast("bigint").alias("kept_lines"),
                    F.coalesce(F.col("unique_orders"), F.lit(0)).cast("bigint").alias("unique_orders")))
