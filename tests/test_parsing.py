"""Scalar cleansing rules, with ANSI mode on and off."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import parsing as P


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("label,want", [
    ("local currency", "LKR"), ("#local", "LKR"), ("in LOCAL-", "LKR"), ("local ", "LKR"), ("LOCAL", "LKR"),
    ("Local", "EUR"), ("non-local", "EUR"), ("LKR", "EUR"), ("€", "EUR"), (None, "EUR"), ("", "EUR"), ("HUF", "EUR"),
])
def test_historical_currency_class(spark, ansi, label, want):
    assert one_col(spark, [label], P.classify_currency_as_written) == [want]


@pytest.mark.parametrize("label,want", [
    ("Local", True), ("LOCAL", True), ("in LOCAL-", True), ("non-local", True), ("EUR", False), (None, False), ("€", False),
])
def test_corrected_local_label(spark, label, want):
    assert one_col(spark, [label], P.is_local_label) == [want]


def test_dates(spark, ansi):
    got = one_col(spark, ["2030-01-02", "2030/01/02", "02-01-2030", "31-02-2030", None, "n/a", "", "2030-1-2", " 2030-01-02"], P.parse_date)
    jan2 = dt.date(2030, 1, 2)
    assert got == [jan2, jan2, jan2, None, None, None, None, None, None]


def test_money(spark, ansi):
    got = one_col(spark, ["7.12344999999", "1.2E3", "1,5", "NaN", "oops", None, " 12.50 ", "-0", "1.2500E1", "-0.0000005", "1e400"], P.parse_money)
    assert got == [Decimal("7.123450"), Decimal("1200.000000"), None, None, None, None, Decimal("12.500000"),
                   Decimal("0.000000"), Decimal("12.500000"), Decimal("-0.000001"), None]


def test_rate(spark, ansi):
    got = one_col(spark, ["4.3520E-03", "0,004", "0.123456785"], P.parse_rate)
    assert got == [Decimal("0.00435200"), None, Decimal("0.12345679")]


def test_shop_name_split(spark):
    df = spark.createDataFrame([(v,) for v in ["Brimlow DE", "Brimlow Home DE", "Brimlow  DE", "Brimlow DE ", "Brimlow", None]], "v string")
    brand, market = P.split_shop_name("v")
    got = [tuple(r) for r in df.select(brand, market).collect()]
    assert got == [("Brimlow", "DE"), ("Brimlow", "Home"), ("Brimlow", ""), ("Brimlow", "DE"), ("Brimlow", None), (None, None)]


def test_category_normalization(spark):
    got = one_col(spark, ["Patio_Seating", " patio  seating ", "PATIO SEATING", "Décor", "NaN", "", "  ", None], P.normalize_category)
    assert got == ["patio seating", "patio seating", "patio seating", "décor", None, None, None, None]
