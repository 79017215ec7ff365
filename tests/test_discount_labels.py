"""Currencies of discounts, inferred from their amounts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans.discount_labels import LABELS_UNTIL, likely_currencies
from tillroll.plans.inputs import Inputs

from conftest import data_dir

LINES = "source_file string, source_row int, loaded_at timestamp, shop_id long, discount_currency string, revenue_before_discount decimal(18,6), discount decimal(18,6)"
SHOPS = "shop_id long, currency string"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_unseen_labels_are_met_and_have_no_say(spark, sf):
    inputs = Inputs(spark, data_dir(sf))
    lines, shops = inputs.order_lines().cache(), inputs.shops().cache()
    later = F.col("loaded_at") >= F.lit(LABELS_UNTIL).cast("timestamp")
    found = likely_currencies(lines, shops).cache()
    assert found.count() == found.select("source_file", "source_row").distinct().count()
    assert found.where("likely_currency IS NULL").isEmpty()

    unseen = found.join(lines.where(later).select("source_file", "source_row").distinct(), ["source_file", "source_row"])
    for currency in ("HUF", "CZK", "SEK"):
        known = unseen.where((F.col("shop_currency") == currency) & F.col("stated_currency").isNotNull())
        n, right = known.agg(F.count("*"), F.sum((F.col("likely_currency") == F.col("stated_currency")).cast("int"))).first()
        assert n >= 100 and right >= 0.95 * n, currency

    swapped = F.when(later, F.when(F.col("discount_currency").contains("EUR"), "local").otherwise("EUR")).otherwise(F.col("discount_currency"))
    again = likely_currencies(lines.withColumn("discount_currency", swapped), shops)
    key = ["source_file", "source_row", "likely_currency"]
    assert found.select(key).exceptAll(again.select(key)).isEmpty()


def test_each_currency_has_its_own_side(spark):
    early, late = dt.datetime(2030, 1, 1), dt.datetime(2031, 1, 1)
    # Invented orders of 100 euro: shop 1 in a weak currency, shop 2 in a strong one, shop 3 never labelled.
    rows = [("a", i, early, shop, label, 100, -amount) for i, (shop, label, amount) in enumerate(
        [(1, "EUR", 10), (1, "euro.", 20), (1, "#local", 4000), (1, "in LOCAL-", 8000), (2, "EUR", 10), (2, "EUR", 20), (2, "local", 1), (2, "Local", 2)])]
    asked = [(1, None, 5000, "HUF"), (1, "EUR", 6000, "HUF"), (1, "local", 15, "EUR"), (2, "", 1, "KWD"), (2, "local", 30, "EUR"), (3, "local", 5000, "EUR"), (4, "local", 30, "EUR")]
    rows += [("b", i, late, shop, label, 100, amount) for i, (shop, label, amount, _) in enumerate(asked)]
    rows += [("b", 0, late, 1, None, 100, 5000), ("c", 0, late, 1, "EUR", 0, 5), ("c", 1, late, 1, "EUR", None, 5), ("c", 2, late, 1, "EUR", 5, 0), ("c", 3, late, 5, "EUR", 5, 1), ("c", 4, late, None, "EUR", 5, 1)]
    money = [(*r[:5], *(None if x is None else Decimal(x) for x in r[5:])) for r in rows]
    shops = spark.createDataFrame([(1, "HUF"), (2, "KWD"), (3, "SEK"), (4, "EUR"), (5, None)], SHOPS)
    found = likely_currencies(spark.createDataFrame(money, LINES), shops).where("source_file != 'a'").orderBy("source_file", "source_row").collect()
    assert [r.likely_currency for r in found] == [a[-1] for a in asked]
    assert [r.stated_currency for r in found] == [None, "EUR", "HUF", None, "KWD", "SEK", "EUR"]
    assert likely_currencies(spark.createDataFrame([], LINES), shops).isEmpty()
