"""The three KPIs under both policies.

KPI 1 - net revenue in euro per market      (Local_Currency, Total_Revenue_Euro)
KPI 2 - net revenue share per category      (product_category, category_revenue, revenue_share, position)
KPI 3 - cost-revenue ratio over everything  (crr)

Core functions take cleansed DataFrames, so they run equally on freshly
cleansed data and on staged tables. Plan shape: the fact table is scanned
once, joined to broadcast dimensions (rates, shops) without a shuffle, and
aggregated with partial aggregation; only aggregated rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import net_of_sums, ratio, share_with_position, with_scalars
from tillroll.operators.currency import (
    attach_own_currency_rate,
    convert_ad_cost,
    convert_discount_as_written,
    eur_rates_by_currency,
    fixed_base_rates,
)
from tillroll.operators.enrich import with_named_currency
from tillroll.operators.joins import join_dimension
from tillroll.plans.inputs import Inputs
from tillroll.policy import AS_WRITTEN, Policy, resolve

# ---------------------------------------------------------------- as written


def _orders_at_local_rate(order_data: DataFrame, rates: DataFrame, local: str) -> DataFrame:
    """Orders inner-joined to the local-currency rate of their day (undated rows drop)."""
    return join_dimension(order_data, fixed_base_rates(rates, local, "order_date"), "order_date", "inner")


def total_revenue_as_written(order_data: DataFrame, shops: DataFrame, rates: DataFrame, local: str = "LKR") -> DataFrame:
    joined = _orders_at_local_rate(order_data, rates, local)
    joined = join_dimension(joined, shops.select("shop_id", "market"), "shop_id", "inner")
    disc = convert_discount_as_written(F.col("discount"), F.col("discount_currency_new"), F.col("rate"), True)
    return joined.groupBy(F.col("market").alias("Local_Currency")).agg(
        net_of_sums(F.col("revenue_before_discount"), disc).cast("double").alias("Total_Revenue_Euro")
    )


def _category_net_as_written(order_data: DataFrame, rates: DataFrame, local: str) -> DataFrame:
    joined = _orders_at_local_rate(order_data, rates, local)
    disc = convert_discount_as_written(F.col("discount"), F.col("discount_currency_new"), F.col("rate"), False)
    return joined.groupBy("product_category").agg(
        F.sum(disc).alias("discount_sum"),
        net_of_sums(F.col("revenue_before_discount"), disc).alias("total_revenue"),
    )


def revenue_share_as_written(order_data: DataFrame, rates: DataFrame, local: str = "LKR") -> DataFrame:
    per_cat = _category_net_as_written(order_data, rates, local).select(
        "product_category", F.col("total_revenue").alias("category_revenue")
    )
    ranked = share_with_position(per_cat, "product_category", "category_revenue", "revenue_share")
    return ranked.select(
        "product_category",
        F.col("category_revenue").cast("double").alias("category_revenue"),
        "revenue_share",
        "position",
    )


def cost_revenue_ratio_as_written(
    order_data: DataFrame, ad_costs: DataFrame, rates: DataFrame, local: str = "LKR"
) -> DataFrame:
    costs = join_dimension(ad_costs, fixed_base_rates(rates, local, "date"), "date", "inner")
    spend = costs.agg(F.sum(convert_ad_cost(F.col("advertising_costs_local_currency"), F.col("rate"))).alias("A"))
    per_cat = _category_net_as_written(order_data, rates, local)
    totals = per_cat.agg((-F.sum("discount_sum")).alias("D"), F.sum("total_revenue").alias("N"))
    both = with_scalars(totals, spend)
    return both.select(ratio(F.col("D") + F.col("A"), F.col("N")).alias("crr"))


# ---------------------------------------------------------------- corrected


def total_revenue_from_enriched(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(F.col("market").alias("Local_Currency")).agg(
        (F.sum("gross_eur") - F.sum("discount_eur")).cast("double").alias("Total_Revenue_Euro")
    )


def revenue_share_from_enriched(enriched: DataFrame) -> DataFrame:
    per_cat = enriched.groupBy("product_category").agg(
        (F.sum("gross_eur") - F.sum("discount_eur")).alias("category_revenue")
    )
    ranked = share_with_position(per_cat, "product_category", "category_revenue", "revenue_share")
    return ranked.select(
        "product_category",
        F.col("category_revenue").cast("double").alias("category_revenue"),
        "revenue_share",
        "position",
    )


def converted_ad_costs(ad_costs: DataFrame, shops: DataFrame, rates: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Ad costs of known shops converted from the shop's currency to euro.

    Adds market, currency, rate and ``ad_cost_eur`` (exact decimal). Rows
    needing a missing rate are dropped; a NULL cost stays NULL. With ``per``,
    shops and rates hold only for costs that are equal in these columns.
    """
    with_shop = join_dimension(ad_costs, shops.select(*per, "shop_id", "market", "currency"), [*per, "shop_id"], "inner")
    converted = attach_own_currency_rate(with_shop, rates, "date", F.lit(True), per=per)
    return converted.withColumn("ad_cost_eur", F.col("advertising_costs_local_currency") * F.col("rate"))


def cost_revenue_ratio_from_enriched(enriched: DataFrame, ad_costs: DataFrame, shops: DataFrame, rates: DataFrame) -> DataFrame:
    totals = enriched.agg(
        (F.sum("gross_eur") - F.coalesce(F.sum("discount_eur"), F.lit(0))).alias("N"),
        F.coalesce(F.sum("discount_eur"), F.lit(0)).alias("S"),
    )
    spend = converted_ad_costs(ad_costs, shops, rates).agg(
        F.coalesce(F.sum("ad_cost_eur"), F.lit(0)).alias("A")
    )
    both = with_scalars(totals, spend)
    return both.select(ratio(F.col("A") + F.col("S"), F.col("N")).alias("crr"))


# ---------------------------------------------------------------- by policy


def kpi_total_revenue(inputs: Inputs, policy: Policy | str = AS_WRITTEN) -> DataFrame:
    p = resolve(policy)
    if p.local_currency is not None:
        return total_revenue_as_written(inputs.order_data(), inputs.shops(), inputs.rates(), p.local_currency)
    return total_revenue_from_enriched(inputs.kpi_orders())


def kpi_revenue_share(inputs: Inputs, policy: Policy | str = AS_WRITTEN) -> DataFrame:
    p = resolve(policy)
    if p.local_currency is not None:
        return revenue_share_as_written(inputs.order_data(), inputs.rates(), p.local_currency)
    return revenue_share_from_enriched(inputs.kpi_orders())


def kpi_cost_revenue_ratio(inputs: Inputs, policy: Policy | str = AS_WRITTEN) -> DataFrame:
    p = resolve(policy)
    if p.local_currency is not None:
        return cost_revenue_ratio_as_written(inputs.order_data(), inputs.ad_costs(), inputs.rates(), p.local_currency)
    return cost_revenue_ratio_from_enriched(inputs.kpi_orders(), inputs.ad_costs(), inputs.shops(), inputs.rates())


# ---------------------------------------------------------------- jobs over a raw root


def total_revenue_by_market(spark: SparkSession, root: str) -> DataFrame:
    """KPI 1, historical rules: net revenue per market, local discounts at the LKR rate."""
    return kpi_total_revenue(Inputs(spark, root), "as_written")


def revenue_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """KPI 2, historical rules: net revenue and percent share per category."""
    return kpi_revenue_share(Inputs(spark, root), "as_written")


def cost_revenue_ratio(spark: SparkSession, root: str) -> DataFrame:
    """KPI 3, historical rules: (ad cost + negated discounts) / net revenue."""
    return kpi_cost_revenue_ratio(Inputs(spark, root), "as_written")


def total_revenue_by_market_corrected(spark: SparkSession, root: str) -> DataFrame:
    """KPI 1, corrected: each discount at the rate of the currency its label names."""
    return kpi_total_revenue(Inputs(spark, root), "corrected")


def revenue_share_by_category_corrected(spark: SparkSession, root: str) -> DataFrame:
    """KPI 2, corrected: converted net revenue per category and its share."""
    return kpi_revenue_share(Inputs(spark, root), "corrected")


def cost_revenue_ratio_corrected(spark: SparkSession, root: str) -> DataFrame:
    """KPI 3, corrected: (converted ad cost + absolute discounts) / net revenue."""
    return kpi_cost_revenue_ratio(Inputs(spark, root), "corrected")


def discounts_above_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose discount in euro is greater than their price, as a wrong currency label makes it."""
    found = Inputs(spark, root).kpi_orders().where(F.col("discount").isNotNull() & (F.col("discount_eur") > F.abs("revenue_before_discount")))
    return found.select(
        "source_file", "source_row", "shop_id", "market", F.col("currency").alias("shop_currency"), "discount_currency",
        "revenue_before_discount", "discount", F.col("discount_eur").cast("double").alias("discount_eur"))


def kpi_policy_comparison(spark: SparkSession, root: str) -> DataFrame:
    """KPI 1 per market under both policies side by side, with the difference.

    Both inputs are aggregated per market (a few rows), so the full outer
    join that lines them up moves no fact rows. Markets match NULL-safely.
    """
    inputs = Inputs(spark, root)
    written = kpi_total_revenue(inputs, "as_written").select(
        F.col("Local_Currency").alias("w_market"), F.col("Total_Revenue_Euro").alias("as_written_eur")
    )
    corrected = kpi_total_revenue(inputs, "corrected").select(
        F.col("Local_Currency").alias("c_market"), F.col("Total_Revenue_Euro").alias("corrected_eur")
    )
    both = written.join(corrected, written["w_market"].eqNullSafe(corrected["c_market"]), "full_outer")
    return both.select(
        F.coalesce("w_market", "c_market").alias("market"),
        "as_written_eur",
        "corrected_eur",
        (F.col("corrected_eur") - F.col("as_written_eur")).alias("difference_eur"),
    )


def kpi_difference_causes(spark: SparkSession, root: str, local: str = "LKR") -> DataFrame:
    """Per market, where the KPI 1 gap between the two policies comes from.

    Every order of a known shop is evaluated under both policies in one
    pass (two broadcast rate lookups: the historical local rate and that of
    the currency the label names). The gap splits into:

    * ``rows_dropped_eur``: net of rows only the historical rules keep
      (the rate of the discount's currency is missing), negated;
    * ``rows_added_eur``: net of rows only the corrected rules keep (days
      without a historical local rate, undated orders);
    * ``discount_sign_eur``: for rows both keep, the stored (negative)
      discount subtracted as is versus as an absolute amount;
    * ``discount_conversion_eur``: for rows both keep, the absolute discount
      at the historical class and rate versus the corrected class and rate.

    NULL amounts count as 0, so ``as_written_eur`` plus the four parts
    equals ``corrected_eur`` exactly.
    """
    inputs = Inputs(spark, root)
    rates = inputs.rates()
    orders = join_dimension(inputs.order_lines(), inputs.shops().select("shop_id", "market", "currency"), "shop_id")
    with_local = join_dimension(
        orders, fixed_base_rates(rates, local, "order_date").withColumnRenamed("rate", "local_rate"), "order_date", "left"
    )
    zero = F.lit(0).cast("decimal(18,6)")
    rev = F.coalesce(F.col("revenue_before_discount"), zero)
    disc = F.coalesce(F.col("discount"), zero)
    aw_factor = F.when(F.col("discount_currency_new") == "LKR", F.col("local_rate")).otherwise(F.lit(1))
    lookup = eur_rates_by_currency(rates, "given_in", "order_date")
    both = join_dimension(with_named_currency(with_local, rates), lookup, ["given_in", "order_date"], "left")
    needs_own = ~F.coalesce(F.col("given_in") == "EUR", F.lit(False))
    c_factor = F.when(needs_own, F.col("rate_to_eur")).otherwise(F.lit(1))
    aw_kept = F.col("local_rate").isNotNull()
    c_kept = ~(needs_own & F.col("rate_to_eur").isNull())
    aw_disc = disc * aw_factor
    aw_abs = F.abs(disc) * aw_factor
    c_disc = F.abs(disc) * c_factor

    def part(cond, value):
        return F.sum(F.when(cond, value).otherwise(F.lit(0)))

    g = both.groupBy("market").agg(
        part(aw_kept, rev - aw_disc).alias("aw"),
        part(c_kept, rev - c_disc).alias("c"),
        part(aw_kept & ~c_kept, -(rev - aw_disc)).alias("dropped"),
        part(c_kept & ~aw_kept, rev - c_disc).alias("added"),
        part(aw_kept & c_kept, aw_disc - aw_abs).alias("sign"),
        part(aw_kept & c_kept, aw_abs - c_disc).alias("conversion"),
    )
    return g.select(
        "market",
        F.col("aw").cast("double").alias("as_written_eur"),
        F.col("c").cast("double").alias("corrected_eur"),
        F.col("dropped").cast("double").alias("rows_dropped_eur"),
        F.col("added").cast("double").alias("rows_added_eur"),
        F.col("sign").cast("double").alias("discount_sign_eur"),
        F.col("conversion").cast("double").alias("discount_conversion_eur"),
    )
