"""Rate selection and money conversion.

Rates are a small, bounded dimension (days x currency pairs), joined to the
facts through :func:`tillroll.operators.joins.join_dimension`, which
broadcasts them after a size check so the large fact side never shuffles for
a conversion.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import RATE_TYPE
from tillroll.operators.joins import join_dimension

REPORTING_CURRENCY = "EUR"


def select_rates(
    rates: DataFrame,
    base: str | None = None,
    quotes: Iterable[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Rates of one base into chosen quotes within an inclusive date window.

    Any criterion left as None does not narrow the rows. Filters on a staged
    Parquet table reach the scan as pushed filters.
    """
    cond = F.lit(True)
    if base is not None:
        cond = cond & (F.col("base") == F.lit(base))
    if quotes is not None:
        cond = cond & F.col("quote").isin(list(quotes))
    if start is not None:
        cond = cond & (F.col("rate_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("rate_date") <= F.lit(end).cast("date"))
    return rates.where(cond)


def fixed_base_rates(rates: DataFrame, base: str, date_col: str) -> DataFrame:
    """(date_col, rate) of one base into the reporting currency."""
    return select_rates(rates, base, [REPORTING_CURRENCY]).select(
        F.col("rate_date").alias(date_col), F.col("rate")
    )


def eur_rates_by_currency(rates: DataFrame, currency_col: str, date_col: str, per: tuple[str, ...] = ()) -> DataFrame:
    """(currency_col, date_col, rate_to_eur) for every base quoted in euro."""
    return select_rates(rates, quotes=[REPORTING_CURRENCY]).select(
        *per,
        F.col("base").alias(currency_col),
        F.col("rate_date").alias(date_col),
        F.col("rate").alias("rate_to_eur"),
    )


def convert_discount_as_written(
    amount: Column, currency_class: Column, rate: Column, convert_local: bool
) -> Column:
    """Historical discount conversion.

    EUR rows keep their amount. LKR rows are converted at ``rate`` when
    ``convert_local`` is set (KPI 1) and are NULL otherwise (KPI 2 and 3,
    whose rule tests a currency code the cleansing never emits).
    """
    if convert_local:
        return F.when(currency_class == "LKR", amount * rate).when(currency_class == "EUR", amount)
    return F.when(currency_class == "EUR", amount)


def convert_ad_cost(amount: Column, rate: Column) -> Column:
    """Cost x rate, unconditionally."""
    return amount * rate


def attach_own_currency_rate(
    fact: DataFrame,
    rates: DataFrame,
    date_col: str,
    needs_rate: Column,
    currency_col: str = "currency",
    per: tuple[str, ...] = (),
) -> DataFrame:
    """Attach ``rate`` (decimal(14,8)) converting each row's own currency to euro.

    ``needs_rate`` marks rows that must be converted; for them the rate of
    (currency, date) is looked up, a euro currency converts at 1, and a row
    whose rate is missing (no rate that day, NULL date or NULL currency) is
    dropped. Rows that need no rate get 1. With ``per``, rates hold only for
    rows that are equal in these columns.
    """
    lookup = eur_rates_by_currency(rates, currency_col, date_col, per)
    joined = join_dimension(fact, lookup, [*per, currency_col, date_col], "left")
    is_eur = F.col(currency_col) == F.lit(REPORTING_CURRENCY)
    must_convert = needs_rate & ~F.coalesce(is_eur, F.lit(False))
    one = F.lit(1).cast(RATE_TYPE)
    rate = F.when(must_convert, F.col("rate_to_eur")).otherwise(one).cast(RATE_TYPE)
    return joined.withColumn("rate", rate).where(F.col("rate").isNotNull()).drop("rate_to_eur")
