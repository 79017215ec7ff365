"""The order facts in euro under the corrected policy: one for the KPIs, one for the reports.

The KPIs convert a discount from the currency its label names
(:func:`orders_at_named_currency`), the revenue reports tell only local money from
euro (:func:`enrich_orders`). Amounts stay exact decimals
(gross decimal(18,6), discount and net decimal(33,14)); reports sum the
decimals and convert to double only at the end, so a total does not depend on
row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import is_local_label, strip_non_alnum
from tillroll.operators.cleanse import NOT_DEFINED
from tillroll.operators.columns import fill_missing
from tillroll.operators.currency import REPORTING_CURRENCY, attach_own_currency_rate
from tillroll.operators.joins import join_dimension


def enrich_orders(orders: DataFrame, shops: DataFrame, rates: DataFrame) -> DataFrame:
    """Cleansed orders (with the raw ``discount_currency`` label) -> euro fact.

    Orders of unknown or NULL shops are dropped (inner join to the shop
    dimension). A local order - its stripped label contains 'local' in any
    case - converts at its shop's currency rate on its order day and is
    dropped when that rate is missing; other orders convert at 1.

    Columns: the order columns plus market, currency, is_local, rate,
    gross_eur, discount_eur, net_eur. NULL order dates are kept (the KPIs
    count them when no rate is needed).
    """
    base = fill_missing(
        orders.withColumn("is_local", is_local_label("discount_currency")),
        ["product_category"], NOT_DEFINED, null_tokens=["NaN"],
    )
    dims = shops.select("shop_id", "market", "currency")
    with_shop = join_dimension(base, dims, "shop_id", "inner")
    with_rate = attach_own_currency_rate(with_shop, rates, "order_date", F.col("is_local"))
    discount_eur = F.abs(F.coalesce(F.col("discount"), F.lit(0).cast("decimal(18,6)"))) * F.col("rate")
    return (
        with_rate.withColumn("gross_eur", F.col("revenue_before_discount"))
        .withColumn("discount_eur", discount_eur)
        .withColumn("net_eur", F.col("gross_eur") - F.col("discount_eur"))
    )


def with_named_currency(orders: DataFrame, rates: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Add ``given_in``, the currency that the label of a discount names; ``orders`` have their shop's ``currency``."""
    coded = orders.withColumn("label_code", F.upper(strip_non_alnum("discount_currency")))
    bases = rates.select(*per, F.col("base").alias("label_code"), F.col("base").alias("named")).distinct()
    joined = join_dimension(coded, bases, [*per, "label_code"], "left")
    local = F.coalesce(F.col("label_code").contains("LOCAL"), F.lit(False))
    given_in = F.when(local, F.col("currency")).otherwise(F.coalesce("named", F.lit(REPORTING_CURRENCY)))
    return joined.withColumn("given_in", given_in).drop("label_code", "named")


def orders_at_named_currency(orders: DataFrame, shops: DataFrame, rates: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Orders of known shops with each discount converted from the currency its label names.

    A label that contains 'local' means the shop's currency, one that equals a
    base currency of ``rates`` (reduced to letters and digits, in any case) means
    that one, and all others mean euro. An order is dropped if the rate of its
    discount's currency is missing on its day. Columns as in :func:`enrich_orders`.
    With ``per``, shops and rates hold only for orders that are equal in these columns.
    """
    base = fill_missing(orders, ["product_category"], NOT_DEFINED, null_tokens=["NaN"])
    with_shop = join_dimension(base, shops.select(*per, "shop_id", "market", "currency"), [*per, "shop_id"], "inner")
    with_rate = attach_own_currency_rate(with_named_currency(with_shop, rates, per), rates, "order_date", F.lit(True), "given_in", per)
    discount = F.abs(F.coalesce(F.col("discount"), F.lit(0).cast("decimal(18,6)"))) * F.col("rate")
    return with_rate.withColumns({"gross_eur": F.col("revenue_before_discount"), "discount_eur": discount, "net_eur": F.col("revenue_before_discount") - discount})


ENRICHED_OUTPUT = (
    "source_file", "source_row", "order_date", "shop_id", "market", "currency", "customer_id",
    "product_category", "is_local", "rate", "gross_eur", "discount_eur", "net_eur",
)


def enriched_output(enriched: DataFrame) -> DataFrame:
    """The published row-level fact: dated rows only, euro amounts as double."""
    money = ("gross_eur", "discount_eur", "net_eur")
    return enriched.where(F.col("order_date").isNotNull()).select(
        *[F.col(c).cast("double").alias(c) if c in money else F.col(c) for c in ENRICHED_OUTPUT]
    )
