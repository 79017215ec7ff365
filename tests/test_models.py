"""Segmentation and forecasting on synthetic inputs with known structure (values are made up)."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tillroll.plans.models import forecast, segment_customers


def test_kmeans_recovers_separated_groups(spark):
    rng = random.Random(3)
    rows = []
    centres = [(5, 40, 5000.0), (300, 2, 30.0), (60, 10, 400.0)]
    for g, (rec, freq, mon) in enumerate(centres):
        for i in range(60):
            rows.append((f"C{g}{i:04d}", rec + rng.randint(-2, 2), freq + rng.randint(0, 1), mon * (1 + rng.uniform(-0.05, 0.05)), g))
    df = spark.createDataFrame(rows, "customer_id string, recency_days int, frequency long, monetary_eur double, truth int")
    out = segment_customers(df.drop("truth"), k=3).join(df.select("customer_id", "truth"), "customer_id")
    pairs = {(r.truth, r.segment) for r in out.select("truth", "segment").distinct().collect()}
    assert len(pairs) == 3 and len({s for _, s in pairs}) == 3


def test_forecast_extends_trend_and_weekday_profile(spark):
    start = dt.date(2030, 1, 1)
    effect = {1: 10.0, 2: -5.0, 3: 0.0, 4: 3.0, 5: 7.0, 6: -8.0, 7: -7.0}
    last = start + dt.timedelta(days=181)
    rows = []
    for i in range(182):
        day = start + dt.timedelta(days=i)
        t = (day - last).days
        rows.append((day, "DE", 1000.0 + 2.0 * t + effect[day.isoweekday()]))
    daily = spark.createDataFrame(rows, "order_date date, market string, net double")
    out = forecast(daily, horizon_days=14).collect()
    assert len(out) == 14
    for r in out:
        want = 1000.0 + 2.0 * r.horizon_days + effect[r.forecast_date.isoweekday()]
        assert math.isclose(r.net_eur_forecast, want, abs_tol=0.5)


def test_rfm_features_and_segments_on_the_order_tables(spark):
    import os
    from collections import defaultdict

    from tillroll.plans.models import customer_segments_kmeans
    from tillroll.plans.reports import enrich_orders_eur

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    fact = enrich_orders_eur(spark, root).collect()
    last, rows, net = {}, defaultdict(int), defaultdict(float)
    for r in fact:
        c = r.customer_id
        if c is None or c == "C0000000000":
            continue
        last[c] = max(last.get(c, r.order_date), r.order_date)
        rows[c] += 1
        net[c] += r.net_eur or 0.0
    as_of = max(last.values())
    got = {r.customer_id: r for r in customer_segments_kmeans(spark, root, k=4).collect()}
    assert got.keys() == last.keys()
    assert {r.segment for r in got.values()} == {0, 1, 2, 3}
    for c, r in got.items():
        assert r.recency_days == (as_of - last[c]).days
        assert r.frequency == rows[c]
        assert math.isclose(r.monetary_eur, net[c], rel_tol=1e-9, abs_tol=1e-6)


def test_forecast_of_rows_without_a_market(spark):
    days = spark.range(70).select(F.date_add(F.lit("2030-01-01").cast("date"), F.col("id").cast("int")).alias("order_date"), F.lit(100).alias("net"))
    daily = days.withColumn("market", F.lit(None).cast("string")).union(days.where("order_date < '2030-03-01'").withColumn("market", F.lit("DE")))
    out = forecast(daily.select("market", "order_date", "net"), horizon_days=7).collect()
    assert {abs(r.net_eur_forecast - 100) < 1e-6 for r in out if r.market is None} == {True}
    # All markets are forecast for the same days.
    assert len(out) == 14 and len({r.forecast_date for r in out}) == 7
