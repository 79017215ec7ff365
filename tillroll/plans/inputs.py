"""Cleansed inputs derived lazily from the raw tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleanse import cleanse_ad_costs, cleanse_orders, cleanse_rates, cleanse_shops
from tillroll.operators.enrich import enrich_orders, enriched_output, orders_at_named_currency
from tillroll.sources.tables import POSITION_COLUMNS, read_table


class Inputs:
    """Typed views of the raw tables; nothing is read until an action runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str, with_position: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, with_position)

    def order_data(self) -> DataFrame:
        """The ``order_data`` table (cleansed columns only)."""
        return cleanse_orders(self.raw("order_rows"))

    def order_lines(self, with_position: bool = False) -> DataFrame:
        """Cleansed orders plus the raw currency label and file lineage
        (and each row's physical position when asked)."""
        extra = POSITION_COLUMNS if with_position else ()
        return cleanse_orders(self.raw("order_rows", with_position), keep_lineage=True, keep_label=True, extra=extra)

    def shops(self) -> DataFrame:
        return cleanse_shops(self.raw("shop_list"))

    def rates(self) -> DataFrame:
        return cleanse_rates(self.raw("fx_rates"))

    def ad_costs(self) -> DataFrame:
        return cleanse_ad_costs(self.raw("ad_spend"))

    def enriched(self, with_position: bool = False) -> DataFrame:
        """Corrected-policy euro fact with exact decimal amounts (NULL dates kept)."""
        return enrich_orders(self.order_lines(with_position), self.shops(), self.rates())

    def kpi_orders(self) -> DataFrame:
        """The orders that the corrected KPIs count, each discount converted from the currency its label names."""
        return orders_at_named_currency(self.order_lines(), self.shops(), self.rates())

    def enriched_dated(self) -> DataFrame:
        """The published euro fact: dated rows with double amounts."""
        return enriched_output(self.enriched())
