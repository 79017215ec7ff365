"""Atomic merges: a stop between any two steps loses nothing, and newer input keeps older keys. Rows are invented."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans import cleansing
from tillroll.sinks.keyed import KeyedTable
from tillroll.streaming import incremental

from conftest import data_dir


def day(n):
    return dt.datetime(2030, 1, n, tzinfo=dt.timezone.utc)


def raw(spark, path, name, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def stopped(*args):
    raise RuntimeError("stopped for the test")


SPEND = "cost_date string, shop_id bigint, advertising_costs string, source_file string, loaded_at timestamp"


def test_newer_ad_costs_replace_amounts_and_keep_other_keys(spark, tmp_path):
    out = str(tmp_path / "out")
    old = raw(spark, tmp_path / "a", "ad_spend", SPEND, [("2030-01-01", 1, "5", "a", day(2)), ("2030-01-01", 2, "6", "a", day(2)), ("2030-01-02", 1, None, "a", day(2)), ("n/a", 1, "9", "a", day(2))])
    new = raw(spark, tmp_path / "b", "ad_spend", SPEND, [("01-01-2030", 1, "7", "b", day(3)), ("2030-01-02", 1, None, "b", day(3)), ("2030-01-03", 3, "x", "b", day(3))])
    first = as_set(cleansing.dedupe_ad_costs_latest(spark, old, out))
    want = {(dt.date(2030, 1, 1), 1, 7, "b", True), (dt.date(2030, 1, 1), 2, 6, "a", False), (dt.date(2030, 1, 2), 1, None, "b", False), (dt.date(2030, 1, 3), 3, None, "b", False)}
    for root in (new, new, old):
        got = cleansing.dedupe_ad_costs_latest(spark, root, out).drop("loaded_at")
        assert as_set(got) == want
    assert len(first) == 3


def test_a_stopped_merge_loses_no_row(spark, tmp_path, monkeypatch):
    old = raw(spark, tmp_path / "a", "ad_spend", SPEND, [("2030-01-01", i, str(i), "a", day(2)) for i in range(50)])
    new = raw(spark, tmp_path / "b", "ad_spend", SPEND, [("2030-01-01", i, "1000", "b", day(3)) for i in range(0, 60, 2)])
    out = str(tmp_path / "out")
    before = as_set(cleansing.dedupe_ad_costs_latest(spark, old, out))
    table = KeyedTable(spark, out, cleansing.COST_KEYS)
    monkeypatch.setattr(KeyedTable, "_publish", stopped)
    with pytest.raises(RuntimeError):
        cleansing.dedupe_ad_costs_latest(spark, new, out)
    assert as_set(cleansing.typed_ad_costs(table.read())) == before
    monkeypatch.undo()
    after = as_set(cleansing.dedupe_ad_costs_latest(spark, new, out))
    assert len(after) == 55 and sum(r[2] == 1000 for r in after) == 30


def test_shop_snapshots_merge_in_any_order(spark, tmp_path):
    schema = "shop_id bigint, shop_name string, local_currency string, exported_at timestamp"
    snaps = {
        1: [(1, "Acme DE", "EUR"), (2, "Acme HU", "HUF")],
        2: [(1, "Acme DE", "EUR"), (2, "Acme HU", None), (3, "Bolt PL", "PLN")],
        3: [(1, "Acme FR", "EUR"), (2, "Acme HU", None), (3, "Bolt PL", "PLN")],
        4: [(1, "Acme DE", "EUR"), (2, "Acme HU", None)],
    }
    roots = {d: raw(spark, tmp_path / str(d), "shop_list", schema, [(*r, day(d)) for r in rows]) for d, rows in snaps.items()}
    every = raw(spark, tmp_path / "all", "shop_list", schema, [(*r, day(d)) for d, rows in snaps.items() for r in rows])
    want = as_set(cleansing.shop_dimension_history(spark, every, str(tmp_path / "once")))
    current = {(r[0], r[1], r[2]) for r in want if r[5]}
    assert len(want) == 6 and current == {(1, "Acme DE", "EUR"), (2, "Acme HU", None), (3, "Bolt PL", "PLN")}
    for k, order in enumerate([(1, 2, 3, 3, 2, 4), (4, 1, 3, 2)]):
        for d in order:
            got = cleansing.shop_dimension_history(spark, roots[d], str(tmp_path / f"steps{k}"))
        assert as_set(got) == want


@pytest.mark.parametrize("fails_at", [1, 2, 3])
def test_an_order_load_can_stop_anywhere(spark, tmp_path, monkeypatch, fails_at):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/order_rows.parquet").limit(300).withColumn("source_file", F.concat(F.lit("f"), F.col("source_row") % 7)).checkpoint()
    first, target = rows.where("source_file < 'f4'"), str(tmp_path / "t")
    incremental.merge_rows(spark, first, target)
    before = as_set(incremental.current_orders(spark, target))
    calls, publish = [], KeyedTable._publish

    def counted(*args):
        calls.append(1)
        if len(calls) == fails_at:
            stopped()
        publish(*args)

    monkeypatch.setattr(KeyedTable, "_publish", counted)
    changed = rows.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    if fails_at < 3:
        with pytest.raises(RuntimeError):
            incremental.merge_rows(spark, changed, target)
        assert fails_at == 2 or as_set(incremental.current_orders(spark, target)) == before
    incremental.merge_rows(spark, changed, target)
    monkeypatch.undo()
    want = rows.select("source_file", "source_row").distinct().count()
    got = incremental.current_orders(spark, target)
    assert got.count() == got.select("source_file", "source_row").distinct().count() == want
