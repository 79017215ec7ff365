"""Cleansing of the raw tables into typed tables.

Each cleanser is one projection (plus, for the dimension tables, one
aggregation that keeps the latest snapshot). Projections fuse into the scan's
whole-stage codegen; the aggregations use partial (map-side) aggregation, so
a hot key never piles up rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    classify_currency_as_written,
    parse_date,
    parse_money,
    parse_number,
    parse_whole,
    round_half_up,
    split_shop_name,
    trim_space,
    RATE_TYPE,
)

NOT_DEFINED = "Not_Defined"

ORDER_DATA_COLUMNS = (
    "order_date", "year", "month", "day", "shop_id", "customer_id", "product_category",
    "revenue_before_discount", "discount", "discount_currency_new",
)


def cleanse_orders(
    raw: DataFrame, keep_lineage: bool = False, keep_label: bool = False, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Raw order rows -> ``order_data``; one output row per input row.

    order_date parses in three formats; amounts become decimal(18,6);
    a NULL category becomes 'Not_Defined' (empty text and 'NaN' stay);
    ``discount_currency_new`` is the historical two-way class LKR/EUR.
    ``keep_lineage`` also carries source_file, source_row and loaded_at;
    ``keep_label`` carries the raw currency label for other policies;
    ``extra`` names further columns passed through unchanged.
    """
    cols = [
        parse_date("order_date").alias("order_date"),
        F.col("year").try_cast("int").alias("year"),
        F.col("month").try_cast("int").alias("month"),
        F.col("day").try_cast("int").alias("day"),
        F.col("shop_id").try_cast("bigint").alias("shop_id"),
        F.col("customer_id"),
        F.coalesce(F.col("product_category"), F.lit(NOT_DEFINED)).alias("product_category"),
        parse_money("revenue_before_discount").alias("revenue_before_discount"),
        parse_money("discount").alias("discount"),
        classify_currency_as_written("discount_currency").alias("discount_currency_new"),
    ]
    if keep_label:
        cols.append(F.col("discount_currency"))
    if keep_lineage:
        cols += [F.col("source_file").cast("string").alias("source_file"),
                 F.col("source_row").cast("int").alias("source_row"),
                 F.col("loaded_at")]
    cols += [F.col(c) for c in extra]
    return raw.select(*cols)


def cleanse_ad_costs(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw ad spend -> ``ad_costs``; repeats and restatements are kept. ``extra`` columns pass through."""
    return raw.select(
        parse_date("cost_date").alias("date"),
        F.col("shop_id").try_cast("bigint").alias("shop_id"),
        parse_money("advertising_costs").alias("advertising_costs_local_currency"),
        *extra,
    )


def orders_from_sheets(rows: DataFrame, keep_label: bool = False) -> DataFrame:
    """Text rows of order sheets -> ``order_data`` with the ``path`` and ``sheet_row`` of each."""
    types = {"year": "int", "month": "int", "day": "int", "shop_id": "bigint"}
    return cleanse_orders(rows.withColumns({c: parse_whole(c, t) for c, t in types.items()}), keep_label=keep_label, extra=("path", "sheet_row"))


def ad_costs_from_sheets(rows: DataFrame) -> DataFrame:
    """Text rows of ad cost sheets -> ``ad_costs`` with the ``path`` and ``sheet_row`` of each."""
    named = rows.withColumnRenamed("date", "cost_date").withColumn("shop_id", parse_whole("shop_id", "bigint"))
    return cleanse_ad_costs(named, extra=("path", "sheet_row"))


def latest_shop_rows(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """The latest snapshot row of every shop (shop_id, shop_name, local_currency, exported_at).

    ``max`` over a struct led by exported_at picks the newest row per shop
    with partial aggregation; rows equal in (shop_id, exported_at) are
    identical, so the remaining struct fields never decide.
    """
    latest = F.max(F.struct("exported_at", "shop_name", "local_currency")).alias("s")
    return raw.groupBy(*per, "shop_id").agg(latest).select(
        *per, "shop_id", "s.shop_name", "s.local_currency", "s.exported_at"
    )


def cleanse_shops(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Shop register -> ``shops``: latest snapshot (within each value of ``per``), brand and market, tidy currency."""
    latest = latest_shop_rows(raw, per)
    brand, market = split_shop_name("shop_name")
    return latest.select(
        *per,
        F.col("shop_id").cast("bigint").alias("shop_id"),
        brand.alias("shop_name"),
        market.alias("market"),
        F.upper(trim_space("local_currency")).alias("currency"),
    )


def cleanse_rates(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Raw daily rates -> ``rates`` (see :func:`latest_rates`)."""
    return latest_rates(raw, per).drop("fetched_at")


def latest_rates(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One valid, latest-fetched rate per (day, base, quote) and ``per``, with its ``fetched_at``.

    A row is valid when its date parses and its rate is a number above zero;
    invalid rows never win. Among valid rows the latest fetched_at wins, then
    the largest rate. 1 ``base`` = ``rate`` ``quote``.
    """
    typed = raw.select(
        *per,
        parse_date("rate_date").alias("rate_date"),
        F.col("base"),
        F.col("quote"),
        parse_number("rate").alias("rate_value"),
        F.col("fetched_at"),
    ).where(F.col("rate_date").isNotNull() & (F.col("rate_value") > 0))
    best = F.max(F.struct("fetched_at", "rate_value")).alias("best")
    return typed.groupBy(*per, "rate_date", "base", "quote").agg(best).select(
        *per, "rate_date", "base", "quote",
        round_half_up(F.col("best.rate_value"), 8, RATE_TYPE).alias("rate"),
        F.col("best.fetched_at").alias("fetched_at"),
    )
