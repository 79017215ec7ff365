"""Randomized checks of the parsing rules against Python's decimal and datetime."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_date, parse_money

PLAIN = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def expected_money(text):
    if text is None or not PLAIN.match(text):
        return None
    try:
        value = Decimal(text.strip()).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 12 else None


numbers = st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, allow_nan=False, places=9).map(str),
    st.tuples(st.integers(-999, 999), st.integers(0, 99999), st.integers(-8, 8)).map(lambda t: f"{t[0]}.{t[1]}E{t[2]}"),
    st.sampled_from(["12,50", "NaN", "n/a", "", " 7.5 ", "-0", "+3.", ".25", "1e400", "0.0000005", "-2.5000005"]),
)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.lists(numbers, min_size=20, max_size=60))
def test_money_matches_decimal_rounding(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_money("s")).collect()]
    assert got == [expected_money(t) for t in texts]


def expected_date(text):
    for fmt, shape in (("%Y-%m-%d", r"^\d{4}-\d{2}-\d{2}$"), ("%Y/%m/%d", r"^\d{4}/\d{2}/\d{2}$"), ("%d-%m-%Y", r"^\d{2}-\d{2}-\d{4}$")):
        if re.match(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                pass
    return None


parts = st.tuples(st.integers(1900, 2100), st.integers(1, 13), st.integers(1, 31), st.integers(0, 2))
dates = parts.map(lambda p: [f"{p[0]:04d}-{p[1]:02d}-{p[2]:02d}", f"{p[0]:04d}/{p[1]:02d}/{p[2]:02d}", f"{p[2]:02d}-{p[1]:02d}-{p[0]:04d}"][p[3]])


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.lists(dates, min_size=20, max_size=60))
def test_dates_match_datetime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_date(F.col("s"))).collect()]
    assert got == [expected_date(t) for t in texts]
