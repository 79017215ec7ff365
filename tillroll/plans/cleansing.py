"""Cleansing, de-duplication and staging jobs.

Each job reads the raw tables below ``root``, writes its cleansed table under
the shared work folder (or a folder given by the caller), replacing the
earlier version, and returns the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_date, parse_money
from tillroll.operators.cleanse import cleanse_rates as rates_from_rows
from tillroll.operators.cleanse import cleanse_shops as shops_from_register
from tillroll.operators.cleanse import ORDER_DATA_COLUMNS, ad_costs_from_sheets, orders_from_sheets
from tillroll.operators.copies import without_copies
from tillroll.plans.inputs import Inputs
from tillroll.session import output_path, work_path
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.stage import stage_path, write_and_reload, write_table
from tillroll.sources.delimited import read_register_files, read_shop_register, read_wide_rates, write_register_files
from tillroll.sources.workbooks import AD_COST_COLUMNS, ORDER_COLUMNS, decode_files, decode_workbooks, files_failed, files_read


def _out(spark: SparkSession, root: str, out: str | None, name: str) -> str:
    return out or output_path(spark, root, "tables", name)


def cleanse_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cleansed ``order_data`` table: parsed dates, decimal money, filled category, LKR/EUR class."""
    return write_and_reload(spark, Inputs(spark, root).order_data(), _out(spark, root, out, "order_data"))


def cleanse_ad_costs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cleansed ``ad_costs`` table: parsed date and decimal amount in local currency."""
    return write_and_reload(spark, Inputs(spark, root).ad_costs(), _out(spark, root, out, "ad_costs"))


def cleanse_shops(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the ``shops`` table: latest snapshot per shop, brand, market and tidy currency."""
    return write_and_reload(spark, Inputs(spark, root).shops(), _out(spark, root, out, "shops"))


def cleanse_rates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the ``rates`` table: one valid, latest-fetched rate per day, base and quote."""
    return write_and_reload(spark, Inputs(spark, root).rates(), _out(spark, root, out, "rates"))


def dedupe_orders(raw: DataFrame) -> DataFrame:
    """One row per (source_file, source_row); copies of a file row are identical."""
    return without_copies(raw.withColumn("source_file", F.col("source_file").cast("string")))


def dedupe_order_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the raw order table without rows loaded twice."""
    deduped = dedupe_orders(Inputs(spark, root).raw("order_rows"))
    return write_and_reload(spark, deduped, _out(spark, root, out, "order_rows_deduped"))


COST_KEYS = ["date", "shop_id"]


def ad_cost_entries(raw: DataFrame) -> DataFrame:
    """Raw ad spend with typed keys; rows whose date does not parse are left out."""
    return raw.select(
        parse_date("cost_date").alias("date"),
        F.col("shop_id").cast("bigint").alias("shop_id"),
        F.col("advertising_costs"),
        F.col("source_file"),
        F.col("loaded_at"),
        F.lit(False).alias("restated"),
    ).where(F.col("date").isNotNull())


def settle_ad_costs(entries: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One latest entry per (date, shop_id) and ``per``.

    The newest load wins (then the greater source file); ``restated`` tells
    whether the key ever carried more than one amount text (NULL counts as a
    value). A settled entry can be settled again with newer ones.
    """
    latest = F.max(F.struct("loaded_at", "source_file", "advertising_costs")).alias("latest")
    texts = (F.count_distinct("advertising_costs") + F.max(F.col("advertising_costs").isNull().cast("int")))
    grouped = entries.groupBy(*per, *COST_KEYS).agg(latest, (F.bool_or("restated") | (texts > 1)).alias("restated"))
    return grouped.select(*per, *COST_KEYS, "latest.advertising_costs", "latest.source_file", "latest.loaded_at", "restated")


def typed_ad_costs(settled: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    amount = parse_money("advertising_costs").alias("advertising_costs_local_currency")
    return settled.select(*per, *COST_KEYS, amount, "source_file", "loaded_at", "restated")


def latest_ad_costs(raw: DataFrame) -> DataFrame:
    """One latest ad-cost row per (date, shop_id) of the raw table."""
    return typed_ad_costs(settle_ad_costs(ad_cost_entries(raw)))


def dedupe_ad_costs_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the ad spend into the table of one latest amount per day and shop; keys without new rows stay."""
    table = KeyedTable(spark, _out(spark, root, out, "ad_costs_by_day"), COST_KEYS)
    table.merge(ad_cost_entries(Inputs(spark, root).raw("ad_spend")), settle_ad_costs)
    held = table.read()
    return latest_ad_costs(Inputs(spark, root).raw("ad_spend")) if held is None else typed_ad_costs(held)


SNAPSHOT = ["shop_id", "shop_name", "local_currency", "exported_at"]


def shop_timeline(snapshots: DataFrame) -> DataFrame:
    """Every register snapshot of every shop, and whether it ``starts`` a version.

    A version starts at a shop's first snapshot and wherever (shop_name,
    local_currency) differs from the previous snapshot, NULL equal to NULL;
    ``valid_to`` is the start of the next one.
    The window runs per shop over its snapshots only, whose number grows
    with the number of exports, not with the data.
    """
    snaps = snapshots.select(*SNAPSHOT).dropDuplicates(["shop_id", "exported_at"])
    by_time = Window.partitionBy("shop_id").orderBy("exported_at")
    same = F.col("shop_name").eqNullSafe(F.lag("shop_name").over(by_time)) & F.col("local_currency").eqNullSafe(F.lag("local_currency").over(by_time))
    marked = snaps.withColumn("starts", (F.row_number().over(by_time) == 1) | ~same)
    later = F.min(F.when(F.col("starts"), F.col("exported_at"))).over(by_time.rowsBetween(1, Window.unboundedFollowing))
    return marked.withColumn("valid_to", later)


def versions_of(timeline: DataFrame) -> DataFrame:
    return timeline.where("starts").select("shop_id", "shop_name", "local_currency", F.col("exported_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def shop_versions(raw: DataFrame) -> DataFrame:
    """Versioned shop dimension from all register snapshots."""
    return versions_of(shop_timeline(raw))


def shop_dimension_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the register's snapshots into the versioned shop dimension.

    A changed shop's current version is closed and a new one starts. Snapshots that
    change nothing stay in the table as well, so one that arrives late finds its place.
    """
    table = KeyedTable(spark, _out(spark, root, out, "shop_timeline"), ["shop_id"])
    raw = Inputs(spark, root).raw("shop_list").select(*SNAPSHOT)
    table.merge(raw.withColumns({"starts": F.lit(False), "valid_to": F.lit(None).cast("timestamp")}), shop_timeline)
    held = table.read()
    return shop_versions(raw) if held is None else versions_of(held)


def cleansed_tables(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        "order_data": inputs.order_data(),
        "ad_costs": inputs.ad_costs(),
        "shops": inputs.shops(),
        "rates": inputs.rates(),
    }


def cleanse_shop_register_file(spark: SparkSession, path: str, exported_at: str | None = None) -> DataFrame:
    """The ``shops`` table from a semicolon register export (header with a BOM and a trailing space)."""
    return shops_from_register(read_shop_register(spark, path, exported_at))


def cleanse_shop_register_csv(spark: SparkSession, root: str, files: str | None = None, out: str | None = None) -> DataFrame:
    """Export the shop register as semicolon files and build the ``shops`` table from those files alone."""
    files = files or work_path(spark, "register_files", unique=True)
    write_register_files(Inputs(spark, root).raw("shop_list"), files)
    return write_and_reload(spark, shops_from_register(read_register_files(spark, files)), _out(spark, root, out, "register_file_shops"))


def cleanse_rate_file(spark: SparkSession, path: str, base: str, fetched_at: str | None = None) -> DataFrame:
    """The ``rates`` table from a wide daily rate file of one base currency."""
    return rates_from_rows(read_wide_rates(spark, path, base, fetched_at))


def stage_cleansed_tables(spark: SparkSession, root: str, stage_dir: str | None = None) -> DataFrame:
    """Write the four cleansed tables to a staging folder and register them by name.

    Returns (table_name, row_count) with the counts of the written tables.
    The counts come from the Parquet footers of the written files.
    """
    stage_dir = stage_dir or output_path(spark, root, "stage")
    counts = []
    for name, df in cleansed_tables(Inputs(spark, root)).items():
        staged = write_and_reload(spark, df, stage_path(stage_dir, name))
        staged.createOrReplaceTempView(name)
        counts.append((name, staged.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- workbooks


def read_order_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Raw text rows of the ``order_data`` sheet of every landed workbook."""
    return decode_workbooks(Inputs(spark, root).raw("order_workbooks"), "order_data", ORDER_COLUMNS)


def read_ad_cost_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Raw text rows of the ``AdCosts`` sheet of every landed workbook."""
    return decode_workbooks(Inputs(spark, root).raw("order_workbooks"), "AdCosts", AD_COST_COLUMNS)


def decoded_sheets(spark: SparkSession, root: str, sheet: str, columns: tuple[str, ...], quarantine: str) -> DataFrame:
    """Text rows of a sheet of all landed workbooks, decoded once; unreadable files go to the ``quarantine`` table."""
    decoded = decode_files(Inputs(spark, root).raw("order_workbooks"), sheet, columns)
    decoded = write_and_reload(spark, decoded, work_path(spark, "decoded_sheets", unique=True))
    write_table(files_failed(decoded), quarantine)
    return files_read(decoded)


def cleanse_order_workbooks(spark: SparkSession, root: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Write the cleansed ``order_data`` table of all landed workbooks; ``path`` and ``sheet_row`` tell each row's origin."""
    rows = decoded_sheets(spark, root, "order_data", ORDER_COLUMNS, _out(spark, root, quarantine, "workbook_order_quarantine"))
    orders = orders_from_sheets(rows).select("path", "sheet_row", *ORDER_DATA_COLUMNS)
    return write_and_reload(spark, orders, _out(spark, root, out, "workbook_order_data"))


def cleanse_ad_cost_workbooks(spark: SparkSession, root: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Write the cleansed ``ad_costs`` table of all landed workbooks; ``path`` and ``sheet_row`` tell each row's origin."""
    rows = decoded_sheets(spark, root, "AdCosts", AD_COST_COLUMNS, _out(spark, root, quarantine, "workbook_ad_cost_quarantine"))
    costs = ad_costs_from_sheets(rows).select("path", "sheet_row", "date", "shop_id", "advertising_costs_local_currency")
    return write_and_reload(spark, costs, _out(spark, root, out, "workbook_ad_costs"))
