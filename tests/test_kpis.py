"""The three KPIs under both policies on the hand-worked fixture, ANSI on and off."""

import math
import tempfile

import pytest

from tillroll.plans import kpis

import fixture


@pytest.fixture(scope="module")
def root(spark):
    return fixture.write_tables(spark)


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_total_revenue_as_written(spark, root, ansi):
    got = as_map(kpis.total_revenue_by_market(spark, root), "Local_Currency", "Total_Revenue_Euro")
    want = {"DE": 162.0, "HU": 205.0, "Uk": 50.02, None: None}
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def test_revenue_share_as_written(spark, root, ansi):
    rows = kpis.revenue_share_by_category(spark, root).orderBy("position").collect()
    assert [r.product_category for r in rows] == ["Chairs", "Tables", "Not_Defined", "NaN", "Lamps"]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    want = {"Chairs": (310, 65.957447), "Tables": (108, 22.978723), "Not_Defined": (40, 8.510638), "NaN": (12, 2.553191)}
    for r in rows[:4]:
        assert math.isclose(r.category_revenue, want[r.product_category][0])
        assert math.isclose(r.revenue_share, want[r.product_category][1], abs_tol=1e-6)
    assert rows[4].category_revenue is None and rows[4].revenue_share is None


def test_cost_revenue_ratio_as_written(spark, root, ansi):
    (row,) = kpis.cost_revenue_ratio(spark, root).collect()
    assert math.isclose(row.crr, (20.5 + 20) / 470)


def test_total_revenue_corrected(spark, root, ansi):
    got = as_map(kpis.total_revenue_by_market_corrected(spark, root), "Local_Currency", "Total_Revenue_Euro")
    want = {"DE": 1137.0, "HU": 197.5, "Uk": 43.75, None: 20.0}
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def test_revenue_share_corrected(spark, root, ansi):
    rows = kpis.revenue_share_by_category_corrected(spark, root).orderBy("position").collect()
    assert [r.product_category for r in rows] == ["Chairs", "Not_Defined", "Lamps", "Tables"]
    want = {"Chairs": (1286.5, 92.007867), "Not_Defined": (48, 3.432863), "Lamps": (43.75, 3.128911), "Tables": (20, 1.430359)}
    for r in rows:
        assert math.isclose(r.category_revenue, want[r.product_category][0])
        assert math.isclose(r.revenue_share, want[r.product_category][1], abs_tol=1e-6)
    assert math.isclose(sum(r.revenue_share for r in rows), 100.0)


def test_cost_revenue_ratio_corrected(spark, root, ansi):
    (row,) = kpis.cost_revenue_ratio_corrected(spark, root).collect()
    assert math.isclose(row.crr, (180 + 20.75) / 1398.25)


def test_corrected_kpi1_and_kpi2_totals_agree(spark, root):
    k1 = sum(r.Total_Revenue_Euro for r in kpis.total_revenue_by_market_corrected(spark, root).collect())
    k2 = sum(r.category_revenue for r in kpis.revenue_share_by_category_corrected(spark, root).collect())
    assert math.isclose(k1, k2)


def test_discounts_convert_from_the_currency_their_label_names(spark, ansi):
    # Invented orders of an HUF shop; LKR has no rate on the second day.
    s = fixture.SHOP + 2
    lines = [
        ("2030-01-01", "100", "-1000", "HUF"),  # 2.5
        ("2030-01-01", "100", "-10", " gbp."),  # 12
        ("2030-01-01", "100", "-1000", "LKR"),  # 5
        ("2030-01-03", "100", "-1000", "LKR"),  # no rate: dropped
        ("2030-01-03", "100", "-7", "XYZ"),  # no currency: 7 euro
        (None, "50", "0", "GBP"),  # no day, no rate: dropped
        ("2030-01-02", "10", "-10000", "in LOCAL-"),  # 20, more than the price
        ("2030-01-02", None, "-10000", "Local"),  # 20
    ]
    rows = [(d, None, None, None, s, "C1", "Lamps", rev, disc, label, "w.xlsx", i, fixture.T0) for i, (d, rev, disc, label) in enumerate(lines, 2)]
    root = tempfile.mkdtemp(prefix="tillroll-labels-")
    spark.createDataFrame(rows, fixture.ORDER_SCHEMA).write.parquet(f"{root}/order_rows.parquet")
    source = fixture.write_tables(spark)
    for name in ("shop_list", "fx_rates", "ad_spend"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    discounts = 2.5 + 12 + 5 + 7 + 20 + 20
    net = 410 - discounts
    (kpi1,) = kpis.total_revenue_by_market_corrected(spark, root).collect()
    assert kpi1.Local_Currency == "HU" and close(kpi1.Total_Revenue_Euro, net)
    (kpi2,) = kpis.revenue_share_by_category_corrected(spark, root).collect()
    assert close(kpi2.category_revenue, net)
    (kpi3,) = kpis.cost_revenue_ratio_corrected(spark, root).collect()
    assert close(kpi3.crr, (100 + 10 + 70 + discounts) / net)
    (causes,) = kpis.kpi_difference_causes(spark, root).collect()
    assert close(causes.corrected_eur, net)
    (high,) = kpis.discounts_above_revenue(spark, root).collect()
    assert (high.source_row, high.market, high.shop_currency, high.discount_currency, high.discount_eur) == (8, "HU", "HUF", "in LOCAL-", 20.0)
