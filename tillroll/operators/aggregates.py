"""Aggregation building blocks for the KPIs.

All sums are over exact decimals and use Spark's partial aggregation, so only
one partial row per key and partition is shuffled - a market or shop holding
a third of all rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def net_of_sums(revenue: Column, discount: Column) -> Column:
    """``sum(revenue) - sum(discount)``: NULL when either sum has no input.

    Not ``sum(revenue - discount)``: a row with a NULL discount keeps its
    revenue, and a group whose discounts are all NULL has a NULL net.
    """
    return F.sum(revenue) - F.sum(discount)


def share_with_position(
    aggregated: DataFrame, key: str, measure: str, share: str, position: str = "position"
) -> DataFrame:
    """Percent share of the total and a 1-based position by share.

    The total skips NULL measures; the share is NULL for a NULL measure or a
    zero total. Positions run by share descending, NULLs last, ties by key
    ascending in byte order. Input is already aggregated (one row per key),
    so the global window sees one row per key, not the fact rows.
    """
    whole = Window.partitionBy()
    total = F.sum(F.col(measure)).over(whole)
    ratio = F.try_divide(F.col(measure).cast("double") * F.lit(100.0), total.cast("double"))
    with_share = aggregated.withColumn(share, ratio)
    order = Window.orderBy(F.col(share).desc_nulls_last(), F.col(key).asc_nulls_first())
    return with_share.withColumn(position, F.row_number().over(order).cast("int"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast and matched on a constant key, an
    equi-join of n x 1 rows rather than a cartesian product.
    """
    key = "__one_row_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)
