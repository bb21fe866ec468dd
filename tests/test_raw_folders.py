"""Folders of raw files: differing headers, corrections of the mapping, damaged files, exact cells."""

from __future__ import annotations

import os

import pytest

from openorders.operators import workbooks as wb
from openorders.plans.folder_jobs import folder_backlog_report, folder_intake
from xlsx_builder import write_xlsx

OVERRIDES = "override_id bigint, file_id bigint, field string, header string"
FIELDS = ["order_number", "payment_status", "payment_method", "store", "order_date"]


def _mapping(spark, header, overrides=()):
    headers = spark.createDataFrame([(1, header)], "file_id bigint, header array<string>")
    table = spark.createDataFrame([(k, 1, *o) for k, o in enumerate(overrides)], OVERRIDES)
    found = {r.field: (r.header, r.position, r.source)
             for r in wb.conform_with_overrides(spark, headers, table).collect()}
    return [found[f] for f in FIELDS]


@pytest.mark.parametrize("header,expected", [
    (["Ref", " # ", "#"], (" # ", 1)),             # the leftmost sign
    (["#", "Sales Order No."], ("Sales Order No.", 1)),  # any synonym wins over it
    (["#1"], (None, None)),                        # only the sign alone counts
])
def test_a_number_sign_is_the_last_resort_for_the_order_number(spark, header, expected):
    headers = spark.createDataFrame([(1, header)], "file_id bigint, header array<string>")
    row = wb.conform_columns(spark, headers).where("field = 'order_number'").first()
    assert (row.header, row.position) == expected


def test_corrections_win_if_their_header_exists(spark):
    header = ["Order No", "Ref", "Ref", "Payment Status", None]
    none = (None, None, "none")
    assert _mapping(spark, header) == [("Order No", 0, "automatic"), ("Payment Status", 3, "automatic"), none, none, none]
    corrected = _mapping(spark, header, [
        ("order_number", "Payment Status"), ("order_number", "Ref"), ("order_number", "ref"),  # the second is the last to apply
        ("store", "Ref"), ("payment_status", "Payment Status "), ("unknown", "Ref")])
    assert corrected == [("Ref", 1, "override"), ("Payment Status", 3, "automatic"), none, ("Ref", 1, "override"), none]


def _write(folder, name, data):
    with open(os.path.join(folder, name), "wb") as out:
        out.write(data)


def test_report_from_files_with_differing_headers(spark, scratch_dir):
    """The orders are made up. File 3 has no store column until a user names one."""
    files, out = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "out")
    os.mkdir(files)
    _write(files, "1.csv", b'#,Shop,Pay Status,Payment Mode,Created Time\n'
                           b'A1,"Pen, ""Ink""",PAID,CARD,3/7/2026\nA2,NA,not_initiated,CARD,3/7/2026\nA3,NA,paid,,2/7/2026\n')
    _write(files, "3.CSV", b'Order Date,Outlet,Order No,x,Payment Method,Payment Status\n'
                           b'2026-07-01,North,A1,,COD,PAID\n2026-07-01,North,B1,,COD,NOT INITIATED\n')
    write_xlsx(os.path.join(files, "2.xlsx"), [("Notes", [["n"]]), ("Orders", [
        ["Order Number", "Nickname", "Payment Status", "Payment Method", "Date"],
        [584930211234567891, " South ", "PAID", "CARD", ("date", 46206)], [None, "", None]])])
    overrides = spark.createDataFrame([(1, 3, "store", "Outlet")], OVERRIDES)
    cells = folder_backlog_report(spark, files, overrides, out=out)
    assert sorted(map(tuple, cells.collect())) == [
        ("", "2026-07-02", 1, True), ("North", "2026-07-01", 1, True), ('Pen, "Ink"', "2026-07-03", 1, False),
        ("South", "2026-07-03", 1, False)]
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert (metrics.original_lines, metrics.excluded_lines, metrics.kept_lines, metrics.unique_orders) == (6, 1, 5, 4)
    assert spark.read.parquet(f"{out}/held_back").count() == 0
    without = folder_backlog_report(spark, files, overrides.limit(0), out=f"{out}2")
    assert "North" not in {r.store for r in without.collect()}
    assert [tuple(r) for r in spark.read.parquet(f"{out}2/held_back").collect()] == [(3, ["store"])]


def test_damaged_files_stop_no_others(spark, scratch_dir):
    files, out = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "out")
    os.mkdir(files)
    good = write_xlsx(os.path.join(files, "good.xlsx"), [("S", [["a", "b"], ["1", None], [None, ""]])])
    with open(good, "rb") as book:
        data = book.read()
    _write(files, "half.xlsx", data[:len(data) // 2])
    _write(files, "empty.xlsx", b"")
    _write(files, "good.csv", "a,b\nÄ,\n,\n".encode())
    _write(files, "bad.csv", b"a,b\n1,2\n\xff")
    _write(files, "empty.csv", b"")
    _write(files, "notes.txt", b"neither")
    found = {r.file_name: (r.status, r.data_rows) for r in folder_intake(spark, files, out).collect()}
    assert found == {"good.xlsx": ("read", 1), "half.xlsx": ("damaged", 0), "empty.xlsx": ("empty", 0),
                     "good.csv": ("read", 1), "bad.csv": ("damaged", 0), "empty.csv": ("empty", 0)}
    assert {os.path.basename(r.source_file) for r in spark.read.parquet(f"{out}/rows").collect()} == {"good.xlsx", "good.csv"}
