"""Scalar rules: cleaning, normalisation, cash on delivery, day keys and labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from openorders.functions.dates import (day_label, file_date_stamp, order_day_key,
                                        ordinal_date_label)
from openorders.functions.text import clean_text, is_cod, is_cod_whole_word, normalize_label


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("raw,norm,cod", [
    ('["COD"]', "cod", True), ("Cash_On-Delivery", "cash on delivery", True),
    ("delivery (cash)", "delivery (cash)", True), ("QR_CODE", "qr code", True),
    ("C-O-D", "c o d", False), ("a[b]c", "abc", False), (None, "", False), ("   ", "", False),
    ("  [NOT_INITIATED]　", "not initiated", False),
])
def test_normalize_and_cod(spark, raw, norm, cod):
    assert _one(spark, normalize_label, raw) == norm
    assert _one(spark, lambda c: is_cod(normalize_label(c)), raw) == cod


def test_quotes_kept_in_batch_normalisation(spark):
    assert _one(spark, lambda c: normalize_label(c, quotes_as_space=False),
                '["NOT_INITIATED"]') == '"not initiated"'


@pytest.mark.parametrize("raw,cod", [("[COD]", True), ("Delivery (cash)", True),
                                     ("QR_CODE", False), ("barcode_pay", False), ("C.O.D.", False)])
def test_whole_word_cod(spark, raw, cod):
    assert _one(spark, lambda c: is_cod_whole_word(normalize_label(c)), raw) == cod


@pytest.mark.parametrize("raw,clean", [("  a b \t", "a b"), ("\x1cx\x1f", "x"),
                                       (None, ""), ("​z", "​z")])
def test_clean_text(spark, raw, clean):
    assert _one(spark, clean_text, raw) == clean


@pytest.mark.parametrize("raw,key", [
    (None, "Unknown Date"), ("  ", "Unknown Date"),
    ("3/7/2026", "2026-07-03"), ("03/07/2026 09:15", "2026-07-03"),
    ("23/07/2569", "2569-07-23"),
    ("07/23/2026", "2026-07-23"), ("23-07-2026", "2026-07-23"), ("23-Jul-2026", "2026-07-23"),
    ("Jul 23, 2026", "2026-07-23"), ("20260723", "2026-07-23"),
    ("03-07-2026", "2026-03-07"), ("03/07/26", "2026-03-07"),
    ("2026-07-23T23:30:00-05:00", "2026-07-23"), ("2026-07-23 08:30:00", "2026-07-23"),
    ("7/23/2026 9:15 AM", "2026-07-23"), ("23 July 2026", "2026-07-23"),
    ("31/02/2026", "31/02/2026"), ("TBD", "TBD"), ("46226", "46226"), (" 12/7/2026 ", "2026-07-12"),
])
def test_order_day_key(spark, raw, key):
    assert _one(spark, order_day_key, raw) == key


def test_folded_unparsed_dates(spark):
    assert _one(spark, lambda c: order_day_key(c, fold_unparsed=True), "TBD") == "Unknown Date"


@pytest.mark.parametrize("key,label", [("2026-07-03", "03-Jul"), ("2025-07-03", "03-Jul"),
                                       ("TBD", "TBD"), ("Unknown Date", "Unknown Date")])
def test_day_label(spark, key, label):
    assert _one(spark, day_label, key) == label


@pytest.mark.parametrize("day,label", [(1, "1st"), (2, "2nd"), (3, "3rd"), (4, "4th"),
                                       (11, "11th"), (12, "12th"), (13, "13th"), (21, "21st"),
                                       (22, "22nd"), (23, "23rd"), (31, "31st")])
def test_ordinal_date_label(spark, day, label):
    d = dt.date(2026, 7 if day <= 31 else 8, day)
    assert _one(spark, ordinal_date_label, d, "date") == f"{label} Jul -2026"


def test_file_date_stamp(spark):
    assert _one(spark, file_date_stamp, dt.date(2026, 6, 4), "date") == "04Jun_2026"
