"""Delimited register and rate files, and the jobs that build on them; field contents are made up."""

import datetime as dt
import glob
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleanse import cleanse_shops
from tillroll.plans import cleansing, reports

from conftest import data_dir


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_shops_from_register_files_equal_those_from_the_table(spark, sf, tmp_path):
    raw = spark.read.parquet(f"{data_dir(sf)}/shop_list.parquet")
    blank = raw.withColumns({c: F.expr(f"nullif({c}, '')") for c in ("shop_name", "local_currency")})
    assert as_set(cleansing.cleanse_shop_register_csv(spark, data_dir(sf))) == as_set(cleanse_shops(blank))


def test_sales_months_fill_up(spark):
    rows = sorted(as_set(reports.revenue_development_by_month(spark, data_dir("sf0.001"))))
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert a[2] <= b[2] and (b[1].year * 12 + b[1].month) - (a[1].year * 12 + a[1].month) == 1
        else:
            assert a[4] == 100.0
