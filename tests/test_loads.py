"""Streaming and incremental loads: files land in steps, runs resume, replays change nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleanse import cleanse_orders
from tillroll.operators.enrich import enrich_orders
from tillroll.functions.parsing import utc_date
from tillroll.plans.cleansing import dedupe_orders
from tillroll.plans.inputs import Inputs
from tillroll.streaming import incremental, loads

from compare import same_rows
from conftest import data_dir

SOURCE = "sf0.001"


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def landing(spark):
    """A copy of the small tables where the fact tables are folders that receive files in steps."""
    src = data_dir(SOURCE)
    root = tempfile.mkdtemp(prefix="tillroll-landing-")
    for name in ("shop_list", "fx_rates"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def test_orders_stream_resumes_and_matches_batch(spark, landing):
    raw = spark.read.parquet(f"{data_dir(SOURCE)}/order_rows.parquet")
    times = sorted({r[0] for r in raw.select("loaded_at").distinct().collect()})
    a, b = times[len(times) // 3], times[2 * len(times) // 3]
    # The newest load lands first, the oldest last, and then a late copy of some rows.
    parts = [raw.where(F.col("loaded_at") > b), raw.where((F.col("loaded_at") > a) & (F.col("loaded_at") <= b)),
             raw.where(F.col("loaded_at") <= a), raw.where(F.col("loaded_at") == b)]
    home_orders = tempfile.mkdtemp(prefix="tillroll-stream-")
    home_daily = tempfile.mkdtemp(prefix="tillroll-stream-")
    inc_target = tempfile.mkdtemp(prefix="tillroll-inc-")
    for i, part in enumerate(parts):
        part.repartition(2).write.parquet(f"{landing}/order_rows.parquet/step={i}")
        loads.stream_cleanse_orders(spark, landing, home=home_orders, max_files=1)
        loads.stream_daily_revenue_by_market(spark, landing, home=home_daily, max_files=1)
        incremental.incremental_order_upsert(spark, landing, target=inc_target)
    # A run with nothing new changes nothing.
    final_orders = rows(loads.stream_cleanse_orders(spark, landing, home=home_orders))
    final_daily = rows(loads.stream_daily_revenue_by_market(spark, landing, home=home_daily))
    final_inc = rows(incremental.incremental_order_upsert(spark, landing, target=inc_target))

    batch = dedupe_orders(cleanse_orders(raw, keep_lineage=True))
    ok, why = same_rows(final_orders, rows(batch))
    assert ok, why
    ok, why = same_rows(final_inc, rows(batch))
    assert ok, why

    inputs = Inputs(spark, data_dir(SOURCE))
    lines = dedupe_orders(cleanse_orders(raw, keep_lineage=True, keep_label=True))
    fact = enrich_orders(lines, inputs.shops(), inputs.rates()).where(F.col("order_date").isNotNull())
    fact = fact.where(F.datediff(utc_date("loaded_at"), "order_date") <= 30)
    want = fact.groupBy("order_date", "market").agg(
        F.count(F.lit(1)).alias("order_rows"), F.sum("net_eur").cast("double").alias("net_eur"))
    ok, why = same_rows(final_daily, rows(want))
    assert ok, why


def test_incremental_replay_changes_nothing(spark):
    target = tempfile.mkdtemp(prefix="tillroll-inc-")
    root = data_dir(SOURCE)
    first = rows(incremental.incremental_order_upsert(spark, root, target=target))
    raw = Inputs(spark, root).raw("order_rows")
    times = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    # Replay the first half of the batches, as after a stop before progress was recorded.
    incremental.merge_rows(spark, raw.where(F.col("loaded_at") <= F.lit(times[len(times) // 2])), target)
    again = rows(incremental.current_orders(spark, target))
    ok, why = same_rows(first, again)
    assert ok, why
    ok, why = same_rows(first, rows(incremental.incremental_order_upsert(spark, root, target=target)))
    assert ok, why


def test_latest_load_of_a_row_wins_in_any_order(spark):
    target = tempfile.mkdtemp(prefix="tillroll-inc-")
    raw = spark.read.parquet(f"{data_dir(SOURCE)}/order_rows.parquet").limit(200).checkpoint()
    later = raw.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY")).withColumn("product_category", F.lit("Changed"))
    for step in (raw.unionByName(later), later, raw):
        incremental.merge_rows(spark, step, target)
        got = incremental.current_orders(spark, target)
        assert {r[0] for r in got.select("product_category").distinct().collect()} == {"Changed"}
        assert got.count() == raw.select("source_file", "source_row").distinct().count()


def test_a_file_with_an_old_load_time_is_still_merged(spark):
    root, target = (tempfile.mkdtemp(prefix="tillroll-inc-") for _ in range(2))
    raw = spark.read.parquet(f"{data_dir(SOURCE)}/order_rows.parquet").withColumn("loaded_at", F.timestamp_seconds(F.lit(0)))
    files = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").limit(2).collect()]
    for name in files:
        raw.where(F.col("source_file") == name).write.mode("append").parquet(f"{root}/order_rows.parquet")
        got = incremental.incremental_order_upsert(spark, root, target=target, max_loads=1)
    assert {r[0] for r in got.select("source_file").distinct().collect()} == set(files)
