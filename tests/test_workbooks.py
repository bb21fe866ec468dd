"""Workbook exports: decoding, sheet choice, header mapping and account columns."""

from __future__ import annotations

import os

import pytest

from openorders.operators import workbooks as wb

SHEET_ROWS = "file_id bigint, sheet_idx int, sheet_name string, row_idx bigint, cells array<string>"


def _sheet_rows(spark, files: dict[int, list[tuple[str, list[list]]]]):
    rows = [(fid, s, name, r, cells)
            for fid, sheets in files.items()
            for s, (name, table) in enumerate(sheets)
            for r, cells in enumerate(table)]
    return spark.createDataFrame(rows, SHEET_ROWS)


def test_first_populated_sheet_skips_empty_narrow_and_header_only(spark):
    rows = _sheet_rows(spark, {1: [("Empty", []), ("Narrow", [["x"], ["y"]]),
                                   ("HeaderOnly", [["a", "b"]]), ("Data", [["a", "b"], ["1", "2"]])]})
    first = wb.first_populated_sheet(rows).collect()
    assert [(r.file_id, r.sheet_idx, r.sheet_name) for r in first] == [(1, 3, "Data")]


def test_named_cells_blank_repeated_and_trimmed(spark):
    rows = _sheet_rows(spark, {1: [("S", [["a", None, "c", "a"], [" 1 ", None, "x", "second"],
                                          ["2"]])]})
    got = {(r.row_idx, r.column_name): r.value for r in wb.named_cells(rows).collect()}
    assert got == {(1, "a"): "second", (1, "Column_1"): "", (1, "c"): "x",
                   (2, "a"): "", (2, "Column_1"): "", (2, "c"): ""}


@pytest.mark.parametrize("headers,expected", [
    (["order_id", "order_number", "merchant_id", "nickname", "order_status", "payment_status",
      "payment_methods", "ordered_date"],
     ["order_number", "payment_status", "payment_methods", "nickname", "ordered_date"]),
    (["Order No.", "Pay Status", "Payment Mode", "Shop", "Created Time"],
     ["Order No.", "Pay Status", "Payment Mode", "Shop", "Created Time"]),
    (["Sales Order Number", "Latest Payment Status", "Payment Method Name", "Store Name",
      "Order Date (UTC)"],
     ["Sales Order Number", "Latest Payment Status", "Payment Method Name", "Store Name",
      "Order Date (UTC)"]),
    (["id", "status", "method", "name", "date"], ["id", "status", "method", "name", "date"]),
    (["foo", "bar"], [None, None, None, None, None]),
])
def test_conform_columns_by_synonym_priority(spark, headers, expected):
    head = spark.createDataFrame([(1, headers)], "file_id bigint, header array<string>")
    mapping = {r.field: r.header for r in wb.conform_columns(spark, head).collect()}
    fields = ["order_number", "payment_status", "payment_method", "store", "order_date"]
    assert [mapping[f] for f in fields] == expected


def test_unresolved_fields_are_listed(spark):
    head = spark.createDataFrame([(1, ["foo", "bar"])], "file_id bigint, header array<string>")
    got = wb.unmapped_fields(wb.conform_columns(spark, head)).first()
    assert got.missing_fields == sorted(["order_number", "payment_status", "payment_method",
                                         "store", "order_date"])


def test_account_column_by_name_then_by_value(spark):
    codes = spark.createDataFrame([("ACCTA",), ("ACCTB",)], "account string")
    rows = _sheet_rows(spark, {
        1: [("S", [["x", "seller_id", "merchant_id"], ["1", "a", "ACCTA"]])],
        2: [("S", [["Merchant ID", "order"], ["th-acctb", "1"]])],
        3: [("S", [["a", "b"], ["1", "2"]])],
    })
    got = {r.file_id: (r.position, r.header, r.found_by)
           for r in wb.account_detection(rows, codes).collect()}
    assert got == {1: (1, "seller_id", "name"), 2: (0, "Merchant ID", "value"),
                   3: (None, None, "none")}


def test_lines_belong_to_every_code_in_their_account_text(spark):
    import openorders.operators.accounts as acc
    many = [(f"OTHER{k}",) for k in range(600)]
    codes = spark.createDataFrame([("ACCTA",), ("ACCTB",), ("",), (None,), *many], "account string")
    lines = spark.createDataFrame([(1, "th-acctb"), (2, "ACCTA-ACCTB"), (3, None), (4, "zz")],
                                  "row_id long, merchant_id string")
    scoped = acc.with_scopes(lines, codes, "merchant_id", "ALL")
    got = sorted((r.row_id, r.scope) for r in scoped.collect())
    assert got == [(1, "ACCTB"), (1, "ALL"), (2, "ACCTA"), (2, "ACCTB"), (2, "ALL"),
                   (3, "ALL"), (4, "ALL")]
    flags = {r.row_id: r.has_account for r in acc.belongs_to_any(lines, codes, "merchant_id").collect()}
    assert flags == {1: True, 2: True, 3: False, 4: False}


def test_conformed_lines_trim_values_and_keep_missing_account_null(spark):
    codes = spark.createDataFrame([("ACCTA",)], "account string")
    rows = _sheet_rows(spark, {7: [("S", [["Order No", "Pay Status", "Payment Mode", "Shop", "Date"],
                                          [" A-1 ", "PAID", "[CARD]", "shop ", "3/7/2026"],
                                          ["A-2", None]])]})
    headers = wb.header_rows(rows)
    positions = wb.workbook_positions(wb.first_populated_sheet(rows),
                                      wb.conform_columns(spark, headers),
                                      wb.account_detection(rows, codes))
    lines = wb.conformed_workbook_lines(rows, positions)
    got = sorted(tuple(r) for r in lines.collect())
    assert got == [(7, 1, "A-1", "PAID", "[CARD]", "shop", "3/7/2026", None),
                   (7, 2, "A-2", "", "", "", "", None)]


def test_every_workbook_is_scanned_or_listed_as_skipped(spark, sf0001, sf001):
    from openorders.plans import workbook_jobs
    from openorders.sources.tables import read_table
    for folder in (sf0001, sf001):
        skipped = {r.file_id: r for r in workbook_jobs.skipped_export_files(spark, folder).collect()}
        scanned = {r.file_id for r in workbook_jobs.scan_exports_job(spark, folder).select("file_id").distinct().collect()}
        books = {r.file_id for r in read_table(spark, folder, "export_files").collect()
                 if not r.file_name.lower().endswith(".csv")}
        assert set(skipped) == books - scanned
        assert all((r.reason == "unmapped_fields") == bool(r.missing_fields) for r in skipped.values())
