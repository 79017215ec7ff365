"""Finding out from the amounts in which currency a discount was given.

Prices are in euro, and a discount is a part of its price. A discount given in forint
is hundreds of times too large for that, so its size beside the price tells
the currency even where the label is missing or wrong. How large is too large is
learned for each currency from labelled orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import strip_non_alnum
from tillroll.operators.currency import REPORTING_CURRENCY
from tillroll.operators.joins import join_dimension
from tillroll.plans.inputs import Inputs

LABELS_UNTIL = "2030-07-01 00:00:00+00:00"
# Steps of the learned cuts for each power of ten.
STEPS = 50


def sized_discounts(lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Discounts with ``shop_currency``, ``stated_currency`` and ``size``, the logarithm of their share of the price.

    ``lines`` are cleansed orders with label and lineage. Those with a missing or zero
    amount and those of shops without a currency are left out. A label other than 'local' or euro
    states nothing.
    """
    own = shops.where("currency IS NOT NULL").select("shop_id", F.col("currency").alias("shop_currency"))
    code = F.upper(strip_non_alnum("discount_currency"))
    stated = F.when(code.contains("LOCAL"), F.col("shop_currency")).when(code.isin("EUR", "EURO"), REPORTING_CURRENCY)
    size = F.log10(F.abs("discount").cast("double")) - F.log10(F.abs("revenue_before_discount").cast("double"))
    return join_dimension(lines.where("revenue_before_discount != 0 AND discount != 0"), own, "shop_id").select(
        "source_file", "source_row", "loaded_at", "shop_id", "shop_currency", stated.alias("stated_currency"), size.alias("size"))


def learned_cuts(labelled: DataFrame) -> DataFrame:
    """The ``cut`` between euro and each ``shop_currency`` that contradicts the fewest labels.

    ``above`` tells on which side the shop's currency lies: it is false for one that is worth more
    than a euro. Only counts for each step of size are compared, however many orders there are.
    """
    own = (F.col("stated_currency") == F.col("shop_currency")).cast("int")
    steps = labelled.groupBy("shop_currency", F.floor(F.col("size") * STEPS).alias("step")).agg(F.sum(own).alias("own"), F.sum(1 - own).alias("euro"))
    every = Window.partitionBy("shop_currency")
    by_size = every.orderBy("step")
    own_below, euro_below = (F.sum(c).over(by_size) for c in ("own", "euro"))
    # In the middle of the gap to the next size; behind the last one nothing follows.
    cut = F.coalesce((F.col("step") + 1 + F.lead("step").over(by_size)) / (2 * STEPS), F.lit(float("inf")))
    options = F.array(
        F.struct((own_below + F.sum("euro").over(every) - euro_below).alias("wrong"), cut.alias("cut"), F.lit(True).alias("above")),
        F.struct((euro_below + F.sum("own").over(every) - own_below).alias("wrong"), cut.alias("cut"), F.lit(False).alias("above")))
    tried = steps.select("shop_currency", F.array_min(options).alias("option"))
    return tried.groupBy("shop_currency").agg(F.min("option").alias("best")).select("shop_currency", "best.cut", "best.above")


def likely_currencies(lines: DataFrame, shops: DataFrame, until: str = LABELS_UNTIL) -> DataFrame:
    """``stated_currency`` and ``likely_currency`` of every discount, once for each row of an order file.

    Only labels of rows loaded before ``until`` are learned from. A currency without any
    such label counts as unused, so its shops' discounts are taken for euro.
    """
    sized = sized_discounts(lines, shops)
    labelled = sized.where(F.col("stated_currency").isNotNull() & (F.col("shop_currency") != REPORTING_CURRENCY) & (F.col("loaded_at") < F.lit(until).cast("timestamp")))
    judged = join_dimension(sized.dropDuplicates(["source_file", "source_row"]), learned_cuts(labelled), "shop_currency", "left")
    in_own = F.coalesce((F.col("size") >= F.col("cut")) == F.col("above"), F.lit(False))
    likely = F.when(in_own, F.col("shop_currency")).otherwise(REPORTING_CURRENCY)
    return judged.select("source_file", "source_row", "shop_id", "shop_currency", "stated_currency", likely.alias("likely_currency"))


def infer_discount_currency(spark: SparkSession, root: str, until: str = LABELS_UNTIL) -> DataFrame:
    """The currency each discount was likely given in, beside the one that its label states."""
    inputs = Inputs(spark, root)
    return likely_currencies(inputs.order_lines(), inputs.shops(), until)
