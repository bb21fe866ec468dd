"""The store-by-day grid: axis, completion with zeros, totals and overdue flags.

All inputs here are cell counts ``(scope..., store, day_key, order_count)``, which
are already aggregated, so these steps are small next to the line scan. Grids
are kept in long form; only ``wide_grid`` lays them out as a sheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openorders.config import UNKNOWN_DATE
from openorders.functions.dates import day_label, day_of_key, is_real_day
from openorders.sources.sinks import stage

#: Shares of a day axis that are joined to the stores one by one.
AXIS_SHARES = 16

LEVELS = ("cell", "store_total", "day_total", "grand_total")


def is_known(day_key: str = "day_key") -> Column:
    return F.col(day_key) != F.lit(UNKNOWN_DATE)


def known_days(cells: DataFrame) -> DataFrame:
    """Cells without the 'Unknown Date' bucket; unparsed text keys stay."""
    return cells.where(is_known())


def latest_day(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame | Column:
    """The greatest known day key in code-point order.

    Without scope it is a scalar subquery column, evaluated once and inlined;
    with scope it is a table of one row per scope.
    """
    known = cells.where(is_known())
    if not scope:
        return known.agg(F.max("day_key")).scalar()
    return known.groupBy(*scope).agg(F.max("day_key").alias("latest_day_key"))


def with_latest(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Adds ``latest_day_key`` (the scope's greatest known day key) to every cell."""
    if not scope:
        return cells.withColumn("latest_day_key", latest_day(cells))
    w = Window.partitionBy(*scope)
    return cells.withColumn("latest_day_key",
                            F.max(F.when(is_known(), F.col("day_key"))).over(w))


def overdue_vs_latest(cells: DataFrame, scope: Sequence[str] = (),
                      keep_unknown: bool = True) -> DataFrame:
    """Adds ``overdue``: a known day key strictly below the scope's latest one.

    'Unknown Date' cells are never overdue; with ``keep_unknown=False`` they are
    dropped, as in the known-days view.
    """
    flagged = with_latest(cells, scope)
    overdue = is_known() & F.coalesce(F.col("day_key") < F.col("latest_day_key"), F.lit(False))
    out = flagged.withColumn("overdue", overdue).drop("latest_day_key")
    return out if keep_unknown else out.where(is_known())


def overdue_vs_today(cells: DataFrame, as_of, column: str = "overdue") -> DataFrame:
    """Adds a flag: the day key is a real ISO day strictly before ``as_of``."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    before = day_of_key("day_key") < as_of_col
    return cells.withColumn(column, is_real_day("day_key") & F.coalesce(before, F.lit(False)))


def day_axis(cells: DataFrame) -> DataFrame:
    """Distinct known day keys, with ``is_latest`` on the greatest one."""
    days = known_days(cells).select("day_key").distinct()
    return days.withColumn("is_latest", F.col("day_key") == latest_day(cells))


def complete_grid(cells: DataFrame, scope: Sequence[str] = (),
                  known_only: bool = False) -> DataFrame:
    """Every store x day key pair of a scope, zero where no order falls.

    Stores come from all cells of the scope; days from its (known) day keys. The
    day axis is dealt into shares and every store meets each share of its scope's
    axis, so this is an equi-join, and no task or row holds all days of a scope.
    """
    keys = list(scope)
    day_cells = cells.where(is_known()) if known_only else cells
    axis = day_cells.select(*keys, "day_key").distinct().withColumn(
        "_share", F.pmod(F.xxhash64("day_key"), F.lit(AXIS_SHARES)).cast("int"))
    stores = cells.select(*keys, "store").distinct().withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(AXIS_SHARES - 1))))
    pairs = stores.join(axis, [*keys, "_share"]).drop("_share")
    counts = day_cells.select(*keys, "store", "day_key", "order_count")
    return (pairs.join(counts, [*keys, "store", "day_key"], "left")
            .withColumn("order_count", F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")))


def _totals(cells: DataFrame, scope: Sequence[str], value: Column) -> DataFrame:
    keys = list(scope)
    sets = [[*keys, "store"], [*keys, "day_key"], keys]
    agg = (cells.groupingSets(sets, *keys, "store", "day_key")
           .agg(F.sum(value).cast("bigint").alias("order_count"),
                (F.grouping("store") * 2 + F.grouping("day_key")).alias("_gid")))
    level = (F.when(F.col("_gid") == 1, "store_total").when(F.col("_gid") == 2, "day_total")
             .otherwise("grand_total"))
    totals = agg.select(*keys, level.alias("level"), "store", "day_key", "order_count")
    if keys:
        return totals
    none = F.lit(None).cast("string")  # a plain aggregate has its one row on empty input too
    grand = cells.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("order_count")).select(
        F.lit("grand_total").alias("level"), none.alias("store"), none.alias("day_key"), "order_count")
    return totals.where("level <> 'grand_total'").unionByName(grand)


def totals_all_days(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Complete grid plus store, day and grand totals over every day key."""
    grid = complete_grid(cells, scope).withColumn("level", F.lit("cell"))
    totals = _totals(cells, scope, F.col("order_count"))
    cols = [*scope, "level", "store", "day_key", "order_count"]
    return grid.select(*cols).unionByName(totals.select(*cols))


def totals_known_days(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Complete known-day grid plus totals that leave 'Unknown Date' out.

    Every store keeps its store total, even when all of its orders are undated.
    """
    grid = complete_grid(cells, scope, known_only=True).withColumn("level", F.lit("cell"))
    totals = _totals(cells, scope, F.when(is_known(), F.col("order_count")).otherwise(0))
    totals = totals.where(F.col("day_key").isNull() | is_known())
    cols = [*scope, "level", "store", "day_key", "order_count"]
    return grid.select(*cols).unionByName(totals.select(*cols))


def summary_grid(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Known-days grid with totals and overdue flags on non-zero older cells."""
    grid = totals_known_days(cells, scope)
    if scope:
        grid = grid.join(latest_day(cells, scope), list(scope), "left")
    else:
        grid = grid.withColumn("latest_day_key", latest_day(cells))
    overdue = ((F.col("level") == "cell") & (F.col("order_count") > 0)
               & F.coalesce(F.col("day_key") < F.col("latest_day_key"), F.lit(False)))
    return grid.withColumn("overdue", overdue).drop("latest_day_key")


def numbered(rows: DataFrame, order: Sequence[str], folder: str, column: str) -> DataFrame:
    """Number ``rows`` from 1 in the order of the given columns, nulls last, on all tasks.

    The rows are dealt by ranges of the order and written to ``folder`` with their place in
    their range; a range starts after all rows of the ranges before it.
    """
    keys = [F.col(c).asc_nulls_last() for c in order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))
    dealt = stage(dealt, folder)
    ranges = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return (dealt.join(F.broadcast(starts), "_range")
            .withColumn(column, (F.col("_start") + F.col("_place") + 1).cast("bigint"))
            .drop("_range", "_place", "_start"))


def report_order(grid_known: DataFrame, folder: str) -> DataFrame:
    """Row positions: stores ascending by code point, the grand total last."""
    rows = grid_known.where(F.col("level").isin("store_total", "grand_total")).select(
        "store", F.col("order_count").alias("total"))
    return numbered(rows, ["store"], folder, "row_pos").select("store", "row_pos", "total")


def wide_grid(cells: DataFrame, folder: str) -> DataFrame:
    """The known-days summary as a sheet: (row_no, cells, overdue), header and totals included.

    Cells follow one axis, the known day keys in code-point order, so keys that share a label
    stay apart. A store's zeros are empty, and ``overdue`` marks its counts before the latest
    day. One row holds a value for every day, as a sheet's row does.
    """
    known = F.when(is_known(), F.struct("day_key", "order_count"))
    axis = cells.agg(F.array_sort(F.collect_set(F.when(is_known(), F.col("day_key")))).alias("axis")).scalar()
    row = [F.map_from_entries(F.collect_list(known)).alias("counts"),
           F.coalesce(F.sum(known["order_count"]), F.lit(0)).alias("total")]
    per_day = known_days(cells).groupBy("day_key").agg(F.sum("order_count").alias("order_count"))
    rows = (cells.groupBy("store").agg(*row)
            .unionByName(per_day.agg(*row).withColumn("store", F.lit(None).cast("string"))))
    rows = numbered(rows, ["store"], folder, "row_no").withColumn("axis", axis)
    is_store = F.col("store").isNotNull()
    digits = F.transform("axis", lambda day: F.coalesce(F.try_element_at("counts", day).cast("string"), F.lit("")))
    late = F.transform("axis", lambda day: is_store & F.try_element_at("counts", day).isNotNull()
                       & (day < F.array_max("axis")))
    no = F.array(F.lit(False))
    body = rows.select(
        (F.col("row_no") + 1).alias("row_no"),
        F.concat(F.array(F.coalesce("store", F.lit("Grand Total"))), digits, F.array(F.col("total").cast("string"))).alias("cells"),
        F.concat(no, late, no).alias("overdue"))
    header = cells.sparkSession.range(1).withColumn("axis", axis).select(
        F.lit(1).cast("bigint").alias("row_no"),
        F.concat(F.array(F.lit("Store / Nickname")), F.transform("axis", day_label), F.array(F.lit("Grand Total"))).alias("cells"),
        F.concat(no, F.transform("axis", lambda day: F.lit(False)), no).alias("overdue"))
    return header.unionByName(body)
