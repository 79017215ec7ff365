"""Readers, column helpers and writers, with files the tests write themselves (contents made up)."""

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.columns import apply_schema, blank_missing, fill_missing, rename_columns
from tillroll.plans.cleansing import cleanse_rate_file, cleanse_shop_register_file
from tillroll.sinks.stage import load_stage, read_table_if_complete, write_result_csv, write_table


def test_shop_register_csv_with_bom_and_trailing_space(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    path = os.path.join(folder, "IDs.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("ID;Shop Name ;Local Currency Abbreviation\n")
        f.write("10000000001;Acme DE;EUR\n10000000002;Acme HU;huf \n10000000003;Acme;\n")
    got = sorted(tuple(r) for r in cleanse_shop_register_file(spark, path, "2030-01-01 00:00:00").collect())
    assert got == [(10000000001, "Acme", "DE", "EUR"), (10000000002, "Acme", "HU", "HUF"), (10000000003, "Acme", None, None)]


def test_wide_rate_file_with_unnamed_date_column(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    path = os.path.join(folder, "exchange_rate.csv")
    with open(path, "w") as f:
        f.write(",EUR,USD\n2022-02-15,0.004352,0.0049\n16-02-2022,0.004361,\n2022-02-17,oops,0.005\n")
    got = sorted(tuple(r) for r in cleanse_rate_file(spark, path, "LKR", "2022-03-01 00:00:00").collect())
    assert got == [
        (dt.date(2022, 2, 15), "LKR", "EUR", Decimal("0.00435200")),
        (dt.date(2022, 2, 15), "LKR", "USD", Decimal("0.00490000")),
        (dt.date(2022, 2, 16), "LKR", "EUR", Decimal("0.00436100")),
        (dt.date(2022, 2, 17), "LKR", "USD", Decimal("0.00500000")),
    ]


def test_apply_schema_binds_by_position(spark, ansi):
    df = spark.createDataFrame([("2030-01-02", "7", "x", "extra"), ("bad", "n/a", None, "extra")], "a string, b string, c string, d string")
    got = apply_schema(df, "order_date date, year int, label string").collect()
    assert [tuple(r) for r in got] == [(dt.date(2030, 1, 2), 7, "x"), (None, None, None)]


def test_rename_fill_and_blank(spark):
    df = spark.createDataFrame([(None, 1.5), ("NaN", float("nan")), ("Chairs", None)], "cat string, v double")
    renamed = rename_columns(df, {"cat": "product_category", "absent": "ignored"})
    assert renamed.columns == ["product_category", "v"]
    filled = [r[0] for r in fill_missing(renamed, ["product_category"], "Not_Defined", ["NaN"]).collect()]
    assert filled == ["Not_Defined", "Not_Defined", "Chairs"]
    blank = [tuple(r) for r in blank_missing(renamed).collect()]
    assert blank == [("", "1.5"), ("", ""), ("Chairs", "")]


def test_stage_round_trip_and_result_csv(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-stage-")
    df = spark.createDataFrame([(i, f"m{i % 3}", i * 1.5) for i in range(50)], "id int, market string, v double")
    write_table(df, os.path.join(folder, "t"))
    write_table(df, os.path.join(folder, "t"))  # a rerun replaces the table
    back = read_table_if_complete(spark, os.path.join(folder, "t"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert read_table_if_complete(spark, os.path.join(folder, "missing")) is None
    tables = load_stage(spark, folder, ("t",))
    assert spark.sql("SELECT count(*) FROM t").first()[0] == 50 and tables["t"].count() == 50
    write_result_csv(df.repartition(4), os.path.join(folder, "csv"), [F.col("id").desc()])
    (csv,) = glob.glob(os.path.join(folder, "csv", "*.csv"))
    lines = open(csv).read().splitlines()
    assert lines[0] == "id,market,v" and [int(x.split(",")[0]) for x in lines[1:]] == list(range(49, -1, -1))


def test_reads_follow_file_changes(spark):
    from tillroll.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="tillroll-read-")
    path = os.path.join(root, "ad_spend.parquet")
    schema = "cost_date string, shop_id bigint, advertising_costs string, source_file string, loaded_at timestamp"
    t = dt.datetime(2030, 1, 2, tzinfo=dt.timezone.utc)
    # Invented cost rows.
    spark.createDataFrame([("2030-01-01", 1, "5", "a.xlsx", t)], schema).coalesce(1).write.parquet(path)
    assert [r.advertising_costs for r in read_table(spark, root, "ad_spend").collect()] == ["5"]
    spark.createDataFrame([("2030-01-01", 1, "7", "a.xlsx", t)], schema).coalesce(1).write.mode("overwrite").parquet(path)
    assert [r.advertising_costs for r in read_table(spark, root, "ad_spend").collect()] == ["7"]
