"""A ledger of the KPIs as they were known at the end of each month.

Late orders, restated costs, revised rates and corrected shops change what a KPI
says about the past. The ledger keeps what it said at the time: once a month is
booked, its entries stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import RATE_TYPE, strip_non_alnum, utc_date
from tillroll.operators.aggregates import ratio
from tillroll.operators.cleanse import NOT_DEFINED, cleanse_orders, cleanse_rates, cleanse_shops
from tillroll.operators.columns import fill_missing
from tillroll.operators.copies import without_copies
from tillroll.operators.currency import REPORTING_CURRENCY
from tillroll.operators.joins import join_dimension
from tillroll.plans.cleansing import ad_cost_entries, settle_ad_costs, typed_ad_costs
from tillroll.plans.inputs import Inputs
from tillroll.session import output_path
from tillroll.sinks.keyed import KeyedTable

LEDGER_SCHEMA = "as_of date, kpi string, label string, value double"
# Every state of the tables holds from the month-end ``since`` until the one before ``until``, or to this day.
PER = ("since",)


def dated(rows: DataFrame, loaded: str) -> DataFrame:
    """Rows with the month-end ``since`` which they are known."""
    return rows.withColumn("since", F.last_day(utc_date(loaded))).where(F.col("since").isNotNull())


def versions(states: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The spans in which the ``values`` of a key stay the same, from its state at some month-ends."""
    in_order = Window.partitionBy(*key).orderBy("since")
    told = states.withColumn("state", F.struct(*values)).withColumn("before", F.lag("state").over(in_order))
    changes = told.where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(*key, *values, "since", F.lead("since").over(in_order).alias("until"))


def during(rows: DataFrame, spans: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables with spans; each pair holds while both of its rows do. An open end is null."""
    other = spans.withColumnsRenamed({"since": "other_since", "until": "other_until"})
    both = join_dimension(rows, other, on, how).withColumns({"since": F.greatest("since", "other_since"), "until": F.least("until", "other_until")})
    return both.drop("other_since", "other_until").where(F.col("until").isNull() | (F.col("since") < F.col("until")))


def at_known_rates(rows: DataFrame, rates: DataFrame, date: str, currency: str) -> DataFrame:
    """Add the ``rate`` from ``currency`` to euro while one is known; ``rates`` are :func:`versions`."""
    lookup = rates.where((F.col("quote") == REPORTING_CURRENCY) & (F.col("base") != REPORTING_CURRENCY))
    found = during(rows, lookup.select(F.col("base").alias(currency), F.col("rate_date").alias(date), "rate", "since", "until"), [currency, date], "left")
    rate = F.when(F.col(currency) == REPORTING_CURRENCY, F.lit(1)).otherwise(F.col("rate")).cast(RATE_TYPE)
    return found.withColumn("rate", rate).where(F.col("rate").isNotNull())


def orders_in_euro(lines: DataFrame, shops: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders as :func:`tillroll.operators.enrich.orders_at_named_currency` converts them, over the time.

    An order has one row, and another one for each later change of its shop or rate, however
    many months there are.
    """
    first = rates.groupBy(F.col("base").alias("label_code")).agg(F.min("since").alias("first"))
    never = F.lit(None).cast("date")
    # A label names a currency once there are rates for it, and means euro before.
    meanings = first.select("label_code", F.col("label_code").alias("named"), F.col("first").alias("since"), never.alias("until")).unionByName(
        first.select("label_code", F.lit(REPORTING_CURRENCY).alias("named"), never.alias("since"), F.col("first").alias("until")))
    known = fill_missing(dated(lines, "loaded_at"), ["product_category"], NOT_DEFINED, null_tokens=["NaN"]).select(
        "since", never.alias("until"), "order_date", "shop_id", "product_category", "revenue_before_discount", "discount",
        F.upper(strip_non_alnum("discount_currency")).alias("label_code"))
    named = during(during(known, shops, "shop_id"), meanings, "label_code", "left")
    local = F.coalesce(F.col("label_code").contains("LOCAL"), F.lit(False))
    given = named.withColumn("given_in", F.when(local, F.col("currency")).otherwise(F.coalesce("named", F.lit(REPORTING_CURRENCY))))
    discount = F.abs(F.coalesce("discount", F.lit(0).cast("decimal(18,6)"))) * F.col("rate")
    return at_known_rates(given, rates, "order_date", "given_in").select(
        "since", "until", "market", "product_category", F.col("revenue_before_discount").alias("gross_eur"), discount.alias("discount_eur"))


def known_by(spans: DataFrame, months: list[dt.date]) -> DataFrame:
    """Every row once for each of ``months`` that it holds in, as ``as_of``."""
    holds = F.filter(F.array(*map(F.lit, months)), lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return spans.withColumn("as_of", F.explode(holds))


def kpis_known_at(inputs: Inputs, months: list[dt.date]) -> DataFrame:
    """The KPIs under the corrected policy from what was loaded up to the end of each of ``months``."""
    shops = versions(cleanse_shops(dated(inputs.raw("shop_list"), "exported_at"), PER), ["shop_id"], ["market", "currency"]).checkpoint()
    rates = versions(cleanse_rates(dated(inputs.raw("fx_rates"), "fetched_at"), PER), ["rate_date", "base", "quote"], ["rate"]).checkpoint()
    gross, discount = F.sum("gross_eur"), F.sum("discount_eur")
    lines = cleanse_orders(without_copies(inputs.raw("order_rows")), keep_lineage=True, keep_label=True)
    # Added up by span first, so that only totals are repeated for the months.
    totals = orders_in_euro(lines, shops, rates).groupBy("since", "until", "market", "product_category").agg(gross.alias("gross_eur"), discount.alias("discount_eur"))
    sold = known_by(totals, months).groupBy("as_of", "market", "product_category").agg(gross.alias("gross_eur"), discount.alias("discount_eur")).checkpoint()
    costs = typed_ad_costs(settle_ad_costs(dated(ad_cost_entries(inputs.raw("ad_spend")), "loaded_at"), PER), PER)
    costs = versions(costs, ["date", "shop_id"], ["advertising_costs_local_currency"])
    spent = at_known_rates(during(costs, shops, "shop_id"), rates, "date", "currency")
    spans = spent.groupBy("since", "until").agg(F.sum(F.col("advertising_costs_local_currency") * F.col("rate")).alias("spend"))
    spend = known_by(spans, months).groupBy("as_of").agg(F.sum("spend").alias("spend"))

    def entries(rows: DataFrame, kpi: str, label: Column, value: Column) -> DataFrame:
        return rows.select("as_of", F.lit(kpi).alias("kpi"), label.cast("string").alias("label"), value.cast("double").alias("value"))

    markets = sold.groupBy("as_of", "market").agg((gross - discount).alias("net"))
    categories = sold.groupBy("as_of", "product_category").agg((gross - discount).alias("net"))
    share = F.try_divide(F.col("net").cast("double") * 100, F.sum("net").over(Window.partitionBy("as_of")).cast("double"))
    # A month whose orders all fell out still has a ratio, which is null.
    every = inputs.spark.createDataFrame([(m,) for m in months], "as_of date")
    whole = every.join(sold.groupBy("as_of").agg(gross.alias("gross"), discount.alias("discount")), "as_of", "left").join(spend, "as_of", "left").na.fill(0, ["discount", "spend"])
    return (
        entries(markets, "total_revenue", F.col("market"), F.col("net"))
        .union(entries(categories, "category_revenue", F.col("product_category"), F.col("net")))
        .union(entries(categories, "revenue_share", F.col("product_category"), share))
        .union(entries(whole, "crr", F.lit(None), ratio(F.col("spend") + F.col("discount"), F.col("gross") - F.col("discount"))))
    )


def kpi_ledger_by_month_end(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Book the KPIs of every month with order loads that the ledger lacks, and return the whole ledger.

    The missing months are booked in one atomic step, so a run that stopped leaves
    the ledger as it was, and booked months are never computed again.
    """
    inputs = Inputs(spark, root)
    ledger = KeyedTable(spark, out or output_path(spark, root, "kpi_ledger"), ["as_of"])
    held = ledger.read()
    booked = set() if held is None else {r.as_of for r in held.select("as_of").distinct().collect()}
    loaded = inputs.raw("order_rows").select(F.last_day(utc_date("loaded_at")).alias("as_of")).distinct()
    missing = sorted({r.as_of for r in loaded.collect()} - booked)
    if missing:
        ledger.merge(kpis_known_at(inputs, missing), lambda rows: rows, unseen=True)
        held = ledger.read()
    return spark.createDataFrame([], LEDGER_SCHEMA) if held is None else held.select("as_of", "kpi", "label", "value")
