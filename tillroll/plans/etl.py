"""The KPI job end to end: extract, cleanse, stage, compute, write.

``run_kpi_etl`` starts from the raw tables, ``kpi_etl_from_workbooks`` from the
landed order and ad cost workbooks. Both follow the historical flow - cleanse the
inputs, compute the three KPIs, export them and lay them out as spreadsheet
grids - as Spark jobs:

1. a run works in one of two folders, the one that isn't published, and replaces
   what an earlier run left there;
2. the cleansed tables are staged, with a note of the input files they came from: a
   run after a stop takes them over if the input is still the same;
3. the KPIs are computed from the staged tables;
4. when results (one CSV per KPI) and grids are all written, one appended row names
   the folder as the published one - a failed run publishes nothing.

One run at a time may write to an output folder.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.cleanse import ad_costs_from_sheets, orders_from_sheets
from tillroll.operators.columns import blank_missing
from tillroll.plans.cleansing import cleansed_tables, decoded_sheets
from tillroll.plans.inputs import Inputs
from tillroll.plans.kpis import (
    cost_revenue_ratio_as_written,
    cost_revenue_ratio_from_enriched,
    revenue_share_as_written,
    revenue_share_from_enriched,
    total_revenue_as_written,
    total_revenue_from_enriched,
)
from tillroll.operators.enrich import orders_at_named_currency
from tillroll.plans.rates import extract_rates, quarantined_responses
from tillroll.policy import AS_WRITTEN, Policy, resolve
from tillroll.session import output_path
from tillroll.sinks.stage import read_table_if_complete, write_and_reload, write_result_csv, write_table
from tillroll.sources.tables import files_state
from tillroll.sources.workbooks import AD_COST_COLUMNS, ORDER_COLUMNS

# ---------------------------------------------------------------- report grids

GRID_TABS = {
    "cc": ("Local_Currency", "Total_Revenue_Euro"),
    "bb": ("product_category", "category_revenue", "revenue_share"),
    "aa": ("crr",),
}


def report_grid(spark: SparkSession, df: DataFrame, tab: str, order_by: list) -> DataFrame:
    """Header row 0 plus one numbered row per result row, cells as text.

    Results are small (one row per market or category), so numbering them
    with a global window is cheap.
    """
    columns = list(GRID_TABS[tab])
    header = spark.createDataFrame([(tab, 0, columns)], "tab string, row int, cells array<string>")
    numbered = df.withColumn("row", F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    text = blank_missing(numbered, columns)
    return header.unionByName(text.select(F.lit(tab).alias("tab"), "row", F.array(*columns).alias("cells")))


def kpi_grids(spark: SparkSession, k1: DataFrame, k2: DataFrame, k3: DataFrame) -> DataFrame:
    return (
        report_grid(spark, k1, "cc", [F.col("Local_Currency").asc_nulls_first()])
        .unionByName(report_grid(spark, k2, "bb", [F.col("position")]))
        .unionByName(report_grid(spark, k3, "aa", [F.lit(1)]))
    )


def kpi_report_grid(spark: SparkSession, root: str) -> DataFrame:
    """The three historical KPI results laid out as spreadsheet tabs cc, bb and aa."""
    inputs = Inputs(spark, root)
    orders, shops, rates = inputs.order_data(), inputs.shops(), inputs.rates()
    k1 = total_revenue_as_written(orders, shops, rates)
    k2 = revenue_share_as_written(orders, rates)
    k3 = cost_revenue_ratio_as_written(orders, inputs.ad_costs(), rates)
    return kpi_grids(spark, k1, k2, k3)


# ---------------------------------------------------------------- staging

STAGED_MARKER = "_staged"
STAGED = ("order_data", "ad_costs", "shops", "rates")


def tables_from_raw(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """The cleansed tables from the raw ones; rates of the stored responses are extracted into ``folder``."""
    inputs = Inputs(spark, root)
    responses = inputs.raw("rate_responses")
    write_table(extract_rates(responses), posixpath.join(folder, "extracted_rates"))
    write_table(quarantined_responses(responses), posixpath.join(folder, "rate_quarantine"))
    return cleansed_tables(inputs) | {"order_data": inputs.order_lines()}


def tables_from_workbooks(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """The cleansed tables with orders and ad costs from the landed workbooks; ``folder`` gets the unreadable ones."""
    inputs = Inputs(spark, root)
    orders = decoded_sheets(spark, root, "order_data", ORDER_COLUMNS, posixpath.join(folder, "order_quarantine"))
    costs = decoded_sheets(spark, root, "AdCosts", AD_COST_COLUMNS, posixpath.join(folder, "ad_cost_quarantine"))
    return {"order_data": orders_from_sheets(orders, keep_label=True), "ad_costs": ad_costs_from_sheets(costs), "shops": inputs.shops(), "rates": inputs.rates()}


def _stage(spark: SparkSession, root: str, source: str, run_dir: str, tables: Callable[[SparkSession, str, str], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """The cleansed tables of one run, written unless ``run_dir`` has them from the same ``source``."""
    stage_dir = posixpath.join(run_dir, "stage")
    marker = posixpath.join(stage_dir, STAGED_MARKER)
    noted = read_table_if_complete(spark, marker)
    if noted is None or noted.first().source != source:
        # From here on, until all tables are written, the folder counts as empty.
        write_table(spark.createDataFrame([("",)], "source string"), marker)
        made = tables(spark, root, run_dir)
        for name in STAGED:
            write_table(made[name], posixpath.join(stage_dir, name))
        write_table(spark.createDataFrame([(source,)], "source string"), marker)
    return {n: spark.read.parquet(posixpath.join(stage_dir, n)) for n in STAGED}


def _kpis(staged: dict[str, DataFrame], policy: Policy) -> tuple[DataFrame, DataFrame, DataFrame]:
    o, c, s, r = staged["order_data"], staged["ad_costs"], staged["shops"], staged["rates"]
    if policy.local_currency is not None:
        return (
            total_revenue_as_written(o, s, r, policy.local_currency),
            revenue_share_as_written(o, r, policy.local_currency),
            cost_revenue_ratio_as_written(o, c, r, policy.local_currency),
        )
    enriched = orders_at_named_currency(o, s, r)
    return (
        total_revenue_from_enriched(enriched),
        revenue_share_from_enriched(enriched),
        cost_revenue_ratio_from_enriched(enriched, c, s, r),
    )


def kpi_long_form(k1: DataFrame, k2: DataFrame, k3: DataFrame) -> DataFrame:
    """All KPI values as (kpi, label, value) rows."""
    return (
        k1.select(F.lit("total_revenue").alias("kpi"), F.col("Local_Currency").alias("label"),
                  F.col("Total_Revenue_Euro").alias("value"))
        .unionByName(k2.select(F.lit("category_revenue").alias("kpi"), F.col("product_category").alias("label"),
                               F.col("category_revenue").alias("value")))
        .unionByName(k2.select(F.lit("revenue_share").alias("kpi"), F.col("product_category").alias("label"),
                               F.col("revenue_share").alias("value")))
        .unionByName(k3.select(F.lit("crr").alias("kpi"), F.lit(None).cast("string").alias("label"),
                               F.col("crr").alias("value")))
    )


def published_attempt(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the last fully written run under ``out_dir``, if any."""
    ptr = read_table_if_complete(spark, posixpath.join(out_dir, "published"))
    if ptr is None:
        return None
    row = ptr.orderBy(F.col("published_at").desc()).first()
    return row["path"] if row else None


def _run(spark: SparkSession, root: str, inputs: tuple[str, ...], tables, policy: Policy | str, out_dir: str | None, job: str) -> DataFrame:
    p = resolve(policy)
    out_dir = out_dir or output_path(spark, root, job, p.name)
    folders = [posixpath.join(out_dir, name) for name in ("a", "b")]
    run_dir = folders[published_attempt(spark, out_dir) == folders[0]]
    staged = _stage(spark, root, files_state(spark, root, inputs), run_dir, tables)
    for name, df in staged.items():
        df.createOrReplaceTempView(name)

    def computed(policy: Policy) -> list[DataFrame]:
        """Each KPI once, as a small table that all outputs are made from."""
        folder = posixpath.join(run_dir, "tables", policy.name)
        return [write_and_reload(spark, k, posixpath.join(folder, str(i))) for i, k in enumerate(_kpis(staged, policy), 1)]

    k1, k2, k3 = computed(p)
    write_result_csv(k1, posixpath.join(run_dir, "total_revenue"), [F.col("Local_Currency").asc_nulls_first()])
    write_result_csv(k2, posixpath.join(run_dir, "revenue_share"), ["position"])
    write_result_csv(k3, posixpath.join(run_dir, "crr"))
    as_written = computed(AS_WRITTEN) if p is not AS_WRITTEN else (k1, k2, k3)
    write_table(kpi_grids(spark, *as_written), posixpath.join(run_dir, "grids"))
    write_table(kpi_long_form(k1, k2, k3), posixpath.join(run_dir, "kpis"))

    pointer = spark.createDataFrame([(run_dir,)], "path string").withColumn("published_at", F.current_timestamp())
    pointer.coalesce(1).write.mode("append").parquet(posixpath.join(out_dir, "published"))
    return spark.read.parquet(posixpath.join(run_dir, "kpis"))


def run_kpi_etl(spark: SparkSession, root: str, policy: Policy | str = AS_WRITTEN, out_dir: str | None = None) -> DataFrame:
    """Cleanse and stage the raw tables, compute the three KPIs under ``policy``
    and write results and report grids. Returns the published (kpi, label, value) rows.
    """
    inputs = ("order_rows", "ad_spend", "shop_list", "fx_rates", "rate_responses")
    return _run(spark, root, inputs, tables_from_raw, policy, out_dir, "kpi_etl")


def kpi_etl_from_workbooks(spark: SparkSession, root: str, policy: Policy | str = AS_WRITTEN, out_dir: str | None = None) -> DataFrame:
    """The same run with orders and ad costs taken from the landed workbooks.

    Files that can't be read are listed in quarantine tables and don't stop the others.
    """
    return _run(spark, root, ("order_workbooks", "shop_list", "fx_rates"), tables_from_workbooks, policy, out_dir, "workbook_kpi_etl")
