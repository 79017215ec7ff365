"""Rows loaded more than once: one of each stays, and only rows near copies are compared. Rows are invented."""

from pyspark.sql import functions as F

from tillroll.operators import copies


def test_only_rows_near_copies_are_compared(spark):
    files = spark.range(5000).select(F.concat(F.lit("f"), F.col("id") % 5).alias("source_file"), F.floor(F.col("id") / 5).cast("int").alias("source_row"))
    odd = spark.createDataFrame([(None, None), (None, None), (None, 3), ("f1", None), ("f1", None), ("f2", -1), ("f2", -1), ("f2", -64)], files.schema)
    again = files.where("source_file = 'f3' AND source_row BETWEEN 100 AND 110")
    rows = files.union(odd).union(again).union(again)
    compared = []

    def settle(some):
        compared.append(some.count())
        return some.dropDuplicates(copies.ORDER_KEYS)

    got = [tuple(r) for r in copies.settle_copies(rows, settle).collect()]
    assert len(got) == 5000 + 5 and set(got) == {tuple(r) for r in rows.distinct().collect()}
    assert compared[0] < 200
    assert copies.without_copies(files).count() == 5000


def test_copies_all_over_the_table(spark, monkeypatch):
    monkeypatch.setattr(copies, "fits_broadcast", lambda _: False)
    rows = spark.createDataFrame([("a", i % 70) for i in range(100)], "source_file string, source_row int")
    assert copies.without_copies(rows).count() == 70
