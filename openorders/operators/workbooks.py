"""Workbook exports as decoded sheet rows: sheet choice, header mapping, account column.

Input is the sheet-row table ``(file_id, sheet_idx, sheet_name, row_idx, cells)``
with one row per sheet row and ``cells`` the texts left to right (null for an
empty cell). Header mapping is a join of every file's header cells against the
small, fixed synonym table, so all files are mapped in one job, however many
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.config import DEFAULT, LAST_RESORT_HEADERS, REPORT_FIELDS, ReportConfig
from openorders.functions.text import clean_text, normalize_label
from openorders.operators.accounts import belongs_to_any


def first_populated_sheet(sheet_rows: DataFrame) -> DataFrame:
    """Per file, the first sheet wider than one column that has a data row."""
    stats = (sheet_rows.groupBy("file_id", "sheet_idx")
             .agg(F.max(F.size("cells")).alias("width"),
                  F.count_if(F.col("row_idx") >= 1).alias("data_rows"),
                  F.min("sheet_name").alias("sheet_name")))
    qualifying = stats.where((F.col("width") > 1) & (F.col("data_rows") >= 1))
    first = qualifying.groupBy("file_id").agg(F.min(F.struct("sheet_idx", "sheet_name")).alias("s"))
    return first.select("file_id", F.col("s.sheet_idx").alias("sheet_idx"),
                        F.col("s.sheet_name").alias("sheet_name"))


def chosen_sheet_rows(sheet_rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """The rows of each file's chosen sheet (``sheets`` holds one sheet per file)."""
    return sheet_rows.join(sheets.select("file_id", "sheet_idx"), ["file_id", "sheet_idx"])


def header_rows(rows: DataFrame) -> DataFrame:
    """(file_id, header): row 0 of each file's chosen sheet."""
    return rows.where(F.col("row_idx") == 0).select("file_id", F.col("cells").alias("header"))


def header_name(cell: Column, position: Column) -> Column:
    """A header cell's name; an empty (null) cell i is called 'Column_<i>'."""
    return F.coalesce(cell, F.concat(F.lit("Column_"), position.cast("string")))


def header_cells(headers: DataFrame) -> DataFrame:
    """(file_id, position, cell, name): one row per header cell."""
    cells = headers.select("file_id", F.posexplode("header").alias("position", "cell"))
    return cells.withColumn("name", header_name(F.col("cell"), F.col("position")))


def synonym_table(spark: SparkSession, config: ReportConfig = DEFAULT) -> DataFrame:
    """The fixed synonym list as a table: (field, rank, synonym); last resorts have a negative rank."""
    rows = [(field, rank, syn) for field, syns in config.field_synonyms
            for rank, syn in enumerate(syns)]
    rows += [(field, -1, norm) for field, norm in LAST_RESORT_HEADERS]
    return spark.createDataFrame(rows, "field string, rank int, synonym string")


def conform_columns(spark: SparkSession, headers: DataFrame,
                    config: ReportConfig = DEFAULT) -> DataFrame:
    """(file_id, field, header, position) for the five report fields of every file.

    Per field, an exact match on any synonym beats a containment match; within
    a kind the earlier synonym wins, then the leftmost header. An order number that
    no synonym finds is the leftmost header '#'. Unresolved fields have null header
    and position. One header may serve several fields.
    """
    cells = (header_cells(headers).withColumn("norm", normalize_label(F.col("name")))
             .where(F.col("norm") != ""))
    syn = F.broadcast(synonym_table(spark, config))
    last_resort = syn["rank"] < 0
    exact = cells.join(syn, cells["norm"] == syn["synonym"]).withColumn("kind", F.when(last_resort, 2).otherwise(0))
    loose = (cells.join(syn, ~last_resort & (cells["norm"].contains(syn["synonym"])
                                             | syn["synonym"].contains(cells["norm"])))
             .withColumn("kind", F.lit(1)))
    cands = exact.unionByName(loose)
    best = (cands.groupBy("file_id", "field")
            .agg(F.min(F.struct("kind", "rank", "position", "name")).alias("b"))
            .select("file_id", "field", F.col("b.name").alias("header"),
                    F.col("b.position").alias("position")))
    fields = F.array(*[F.lit(f) for f, _ in config.field_synonyms])
    grid = headers.select("file_id", F.explode(fields).alias("field"))
    return grid.join(best, ["file_id", "field"], "left")


def conform_with_overrides(spark: SparkSession, headers: DataFrame, overrides: DataFrame,
                           config: ReportConfig = DEFAULT) -> DataFrame:
    """(file_id, field, header, position, source): the automatic match with users' corrections.

    ``overrides`` holds (override_id, file_id, field, header). A correction applies if its
    file has a header with exactly that text, and takes the leftmost one; of several for a
    field the latest applying one wins. ``source`` is 'override', 'automatic' or 'none'.
    """
    cells = headers.select("file_id", F.posexplode("header").alias("position", "header"))
    fitting = overrides.select("override_id", "file_id", "field", "header").join(cells, ["file_id", "header"])
    latest = (fitting.groupBy("file_id", "field")
              .agg(F.max(F.struct("override_id", -F.col("position"), "header")).alias("o"))
              .select("file_id", "field", F.col("o.header").alias("chosen"),
                      (-F.col("o.col2")).alias("chosen_position")))
    source = (F.when(F.col("chosen_position").isNotNull(), "override")
              .when(F.col("position").isNotNull(), "automatic").otherwise("none"))
    return (conform_columns(spark, headers, config).join(latest, ["file_id", "field"], "left")
            .select("file_id", "field", F.coalesce("chosen", "header").alias("header"),
                    F.coalesce("chosen_position", "position").cast("int").alias("position"),
                    source.alias("source")))


def field_positions(mapping: DataFrame) -> DataFrame:
    """One row per file: ``p_<field>`` positions of the five fields (null if unresolved)."""
    return mapping.groupBy("file_id").agg(*[
        F.max(F.when(F.col("field") == f, F.col("position"))).alias(f"p_{f}")
        for f in REPORT_FIELDS])


def workbook_positions(sheets: DataFrame, mapping: DataFrame, detection: DataFrame) -> DataFrame:
    """One row per workbook with a chosen sheet: its index, field and account positions."""
    return (sheets.select("file_id", "sheet_idx")
            .join(field_positions(mapping), "file_id", "left")
            .join(detection.select("file_id", F.col("position").alias("p_account")),
                  "file_id", "left"))


def unmapped_fields(mapping: DataFrame) -> DataFrame:
    """Files with at least one unresolved field, and those fields sorted."""
    missing = mapping.where(F.col("position").isNull())
    return missing.groupBy("file_id").agg(F.array_sort(F.collect_list("field")).alias("missing_fields"))


def account_by_name(headers: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per file, the leftmost header whose trimmed, lower-cased text is a candidate name."""
    cells = header_cells(headers)
    hit = F.lower(clean_text(F.col("cell"))).isin(*sorted(config.account_candidates))
    best = (cells.where(hit).groupBy("file_id")
            .agg(F.min(F.struct("position", "cell")).alias("b")))
    return (headers.select("file_id").join(best, "file_id", "left")
            .select("file_id", F.col("b.cell").alias("header"),
                    F.col("b.position").cast("int").alias("position")))


def account_by_value(rows: DataFrame, files: DataFrame, codes: DataFrame,
                     headers: DataFrame | None = None) -> DataFrame:
    """Per file in ``files``, the leftmost column whose data cells contain an account code."""
    data = (rows.join(files.select("file_id"), "file_id", "left_semi")
            .where(F.col("row_idx") >= 1)
            .select("file_id", F.posexplode("cells").alias("position", "cell"))
            .where(F.col("cell").isNotNull()))
    hits = belongs_to_any(data, codes, "cell").where("has_account")
    best = hits.groupBy("file_id").agg(F.min("position").alias("position"))
    headers = headers if headers is not None else header_rows(rows)
    head = header_cells(headers).select("file_id", "position", F.col("cell").alias("header"))
    return (files.select("file_id").join(best, "file_id", "left")
            .join(head, ["file_id", "position"], "left")
            .select("file_id", "header", F.col("position").cast("int").alias("position")))


def account_detection(rows: DataFrame, codes: DataFrame, config: ReportConfig = DEFAULT,
                      headers: DataFrame | None = None) -> DataFrame:
    """Per file: the account column found by name first, else by value, and how."""
    headers = headers if headers is not None else header_rows(rows)
    by_name = account_by_name(headers, config)
    unnamed = by_name.where(F.col("position").isNull()).select("file_id")
    by_value = account_by_value(rows, unnamed, codes, headers)
    n = by_name.alias("n")
    v = by_value.alias("v")
    joined = n.join(v, "file_id", "left")
    found_by = (F.when(F.col("n.position").isNotNull(), "name")
                .when(F.col("v.position").isNotNull(), "value").otherwise("none"))
    return joined.select(
        "file_id",
        F.coalesce(F.col("n.position"), F.col("v.position")).alias("position"),
        F.when(F.col("n.position").isNotNull(), F.col("n.header"))
        .otherwise(F.col("v.header")).alias("header"),
        found_by.alias("found_by"))


def cell_at(position: Column) -> Column:
    """The trimmed cell at a 0-based position; '' when null or beyond the row."""
    return F.coalesce(clean_text(F.try_element_at(F.col("cells"), position + 1)), F.lit(""))


def fully_mapped() -> Column:
    """True for a positions row whose five report fields are all resolved."""
    complete = F.lit(True)
    for f in REPORT_FIELDS:
        complete = complete & F.col(f"p_{f}").isNotNull()
    return complete


def conformed_workbook_lines(sheet_rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Data rows of mapped workbooks as conformed lines.

    ``positions`` is the per-file table of workbook_positions. Files with an
    unresolved field give no rows; a file without an account column gets a null
    account. The positions table has one row per file, so the join with the
    rows needs no shuffle of the rows when it is small.
    """
    resolved = positions.where(fully_mapped())
    data = (sheet_rows.where(F.col("row_idx") >= 1)
            .join(resolved, ["file_id", "sheet_idx"]))
    fields = {
        "order_number": "p_order_number",
        "payment_status": "p_payment_status",
        "payment_method": "p_payment_method",
        "store": "p_store",
        "order_date_raw": "p_order_date",
    }
    account = F.when(F.col("p_account").isNotNull(), cell_at(F.col("p_account")))
    return data.select("file_id", F.col("row_idx").alias("line_no"),
                       *[cell_at(F.col(p)).alias(name) for name, p in fields.items()],
                       account.alias("account"))


def named_cells(first_sheet_rows: DataFrame) -> DataFrame:
    """(file_id, row_idx, column_name, value) for every data row and header name.

    Names are the trimmed header cells ('Column_<i>' for an empty or missing
    one); when names repeat the rightmost cell with that name counts.
    """
    head = first_sheet_rows.where(F.col("row_idx") == 0).select(
        "file_id", F.col("cells").alias("header"))
    data = first_sheet_rows.where(F.col("row_idx") >= 1)
    width = data.groupBy("file_id").agg(F.max(F.size("cells")).alias("data_width"))
    columns = (head.join(width, "file_id")
               .select("file_id", "header", F.explode(F.sequence(
                   F.lit(0), F.greatest(F.size("header"), F.col("data_width")) - 1)).alias("pos"))
               .where(F.col("pos") >= 0))
    raw = F.try_element_at(F.col("header"), F.col("pos") + 1)
    name = F.when(raw.isNull(), header_name(raw, F.col("pos"))).otherwise(clean_text(raw))
    names = (columns.select("file_id", name.alias("column_name"), "pos")
             .groupBy("file_id", "column_name").agg(F.max("pos").alias("pos")))
    return (data.join(names, "file_id")
            .select("file_id", "row_idx", "column_name", cell_at(F.col("pos")).alias("value")))
