"""The monthly KPI ledger against KPI runs over what was loaded by then."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.plans import etl, ledger
from tillroll.plans.cleansing import latest_ad_costs
from tillroll.plans.inputs import Inputs

from compare import same_rows
from conftest import data_dir
from fixture import write_tables

LOADED = {"order_rows": "loaded_at", "ad_spend": "loaded_at", "shop_list": "exported_at", "fx_rates": "fetched_at", "rate_responses": "fetched_at"}


def tables_at(spark, root, end):
    """A folder with the rows of each table from before ``end``, orders without copies and only the latest ad costs."""
    folder = tempfile.mkdtemp(prefix="tillroll-known-")
    for name, since in LOADED.items():
        rows = Inputs(spark, root).raw(name).where(F.col(since) < F.lit(end))
        if name == "order_rows":
            rows = rows.dropDuplicates(["source_file", "source_row"])
        if name == "ad_spend":
            rows = latest_ad_costs(rows).select(
                F.col("date").cast("string").alias("cost_date"), "shop_id",
                F.col("advertising_costs_local_currency").cast("string").alias("advertising_costs"),
                F.lit("f").alias("source_file"), F.lit(end).alias("loaded_at"))
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def entries(df):
    return [tuple(r) for r in df.select("kpi", "label", "value").collect()]


def test_entries_equal_a_run_over_what_was_known(spark):
    root = data_dir("odd")
    held = ledger.kpi_ledger_by_month_end(spark, root, tempfile.mkdtemp()).cache()
    months = sorted(r.as_of for r in held.select("as_of").distinct().collect())
    for as_of in (months[3], months[-1]):
        end = dt.datetime.combine(as_of, dt.time(), dt.timezone.utc) + dt.timedelta(1)
        run = etl.run_kpi_etl(spark, tables_at(spark, root, end), "corrected", tempfile.mkdtemp())
        ok, why = same_rows(entries(held.where(F.col("as_of") == F.lit(as_of))), entries(run))
        assert ok, why


def test_later_loads_leave_booked_months_alone(spark, monkeypatch):
    first, out = write_tables(spark), tempfile.mkdtemp()
    before = ledger.kpi_ledger_by_month_end(spark, first, out).collect()
    assert {r.as_of for r in before} == {dt.date(2030, 1, 31)}
    # The same orders again from two later files, one in January and one in March.
    second = tempfile.mkdtemp()
    for name in LOADED:
        rows = Inputs(spark, first).raw(name)
        if name == "order_rows":
            for k, day in enumerate(("2030-01-20", "2030-03-31 23:59:59")):
                rows = rows.union(Inputs(spark, first).raw(name).withColumns({"source_file": F.lit(f"late_{k}"), "loaded_at": F.lit(day).cast("timestamp")}))
        rows.write.parquet(os.path.join(second, f"{name}.parquet"))
    # A run that stops before a month takes effect leaves the ledger as it was.
    with monkeypatch.context() as m:
        m.setattr(ledger.KeyedTable, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger.kpi_ledger_by_month_end(spark, second, out)
    after = ledger.kpi_ledger_by_month_end(spark, second, out).collect()
    assert sorted(map(str, before)) == sorted(str(r) for r in after if r.as_of.month == 1)
    total = {r.as_of.month: r.value for r in after if r.kpi == "total_revenue" and r.label == "HU"}
    assert total[3] == pytest.approx(3 * total[1])
    assert sorted(map(str, ledger.kpi_ledger_by_month_end(spark, second, out).collect())) == sorted(map(str, after))


def test_no_orders_no_entries(spark):
    first, empty = write_tables(spark), tempfile.mkdtemp()
    for name in LOADED:
        Inputs(spark, first).raw(name).limit(0).write.parquet(os.path.join(empty, f"{name}.parquet"))
    assert ledger.kpi_ledger_by_month_end(spark, empty, tempfile.mkdtemp()).count() == 0


def test_an_order_is_repeated_for_changes_only(spark):
    # Made-up tables: the shop is exported every month and moves in May, the rate is revised in March.
    end = [dt.date(2030, m + 1, 1) - dt.timedelta(1) for m in range(1, 7)]
    shops = ledger.versions(spark.createDataFrame([(d, 1, "HU" if d < end[4] else "PL", "HUF") for d in end], "since date, shop_id long, market string, currency string"), ["shop_id"], ["market", "currency"])
    day = dt.date(2030, 1, 5)
    rates = spark.createDataFrame([(end[0], day, "HUF", "EUR", 2), (end[1], day, "HUF", "EUR", 2), (end[2], day, "HUF", "EUR", 3)], "since date, rate_date date, base string, quote string, rate int")
    lines = spark.createDataFrame([(day, 1, "a", 10, 1, label, dt.datetime(2030, 1, 6)) for label in ("local", "EUR")], "order_date date, shop_id long, product_category string, revenue_before_discount int, discount int, discount_currency string, loaded_at timestamp")
    got = ledger.orders_in_euro(lines, shops, ledger.versions(rates, ["rate_date", "base", "quote"], ["rate"])).collect()
    spans = sorted((int(r.discount_eur), r.market, r.since.month, r.until and r.until.month) for r in got)
    assert spans == [(1, "HU", 1, 5), (1, "PL", 5, None), (2, "HU", 1, 3), (3, "HU", 3, 5), (3, "PL", 5, None)]
