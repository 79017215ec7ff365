"""Structured Streaming loads: cleansed orders, daily revenue, rate and ad-cost upserts.

Every stream reads a landing table with the file source, processes what is
available (``availableNow``) and stops; run it again - or on a schedule -
and it resumes from its checkpoint. Sinks are exactly-once: the file sink
for appends, and for upserts and running totals an idempotent per-batch log
(:mod:`tillroll.streaming.upsert_log`) written from ``foreachBatch``.

Order rows are compared with the keys that earlier batches wrote, so each file
row counts once however late and in whatever order its files land. Nothing is
kept in streaming state.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleanse import cleanse_orders
from tillroll.operators.copies import ORDER_KEYS, without_copies
from tillroll.operators.enrich import enrich_orders
from tillroll.operators.joins import checked_broadcast
from tillroll.plans.inputs import Inputs
from tillroll.plans.rates import latest_candidates, quarantined_responses, rate_candidates
from tillroll.functions.parsing import parse_date, parse_money, utc_date
from tillroll.session import output_path
from tillroll.sources.tables import read_table_stream
from tillroll.streaming.upsert_log import BATCH_COL, latest_per_key, read_log, write_batch

# Files per micro-batch, so a large backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def _home(spark: SparkSession, name: str, root: str, home: str | None) -> str:
    """Target and checkpoint folder of one stream over one source root."""
    if home:
        return home
    return output_path(spark, root, "streams", name)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- cleansed orders


def unseen_rows(batch: DataFrame, log_dir: str, batch_id: int) -> DataFrame:
    """Rows of the batch whose (source_file, source_row) no other batch in the log has, each once.

    Only the keys of the files in the batch are read from the log; a replayed
    batch isn't compared with its own earlier attempt.
    """
    rows = without_copies(batch)
    log = read_log(batch.sparkSession, log_dir)
    if log is None:
        return rows
    files = checked_broadcast(batch.select("source_file").distinct())
    seen = log.where(F.col(BATCH_COL) != batch_id).join(files, "source_file", "left_semi").select(*ORDER_KEYS)
    return rows.join(seen, ORDER_KEYS, "left_anti")


def stream_cleanse_orders(
    spark: SparkSession, root: str, home: str | None = None, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Cleanse order rows as files land, appending each file row once to the cleansed table."""
    home = _home(spark, "cleanse_orders", root, home)
    stream = read_table_stream(spark, root, "order_rows", max_files)
    target = posixpath.join(home, "order_data")

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(cleanse_orders(unseen_rows(batch, target, batch_id), keep_lineage=True), target, batch_id)

    _run(stream.writeStream.foreachBatch(append), posixpath.join(home, "_checkpoint"))
    log = read_log(spark, target)
    return spark.createDataFrame([], cleanse_orders(stream, keep_lineage=True).schema) if log is None else log.drop(BATCH_COL)


# ---------------------------------------------------------------- daily revenue


def stream_daily_revenue_by_market(
    spark: SparkSession, root: str, home: str | None = None, max_late_days: int = 30,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep daily net revenue per market current as order files land.

    Rows are enriched against static shop and rate tables (broadcast), each
    file row counts once, and rows loaded more than ``max_late_days`` after
    their order day are dropped. Each micro-batch adds its partial totals to
    the log; the current totals are the sums over the log.
    """
    home = _home(spark, "daily_revenue", root, home)
    inputs = Inputs(spark, root)
    shops, rates = inputs.shops(), inputs.rates()
    orders = read_table_stream(spark, root, "order_rows", max_files)
    log_dir, keys_dir = posixpath.join(home, "partials"), posixpath.join(home, "keys")

    def add_partials(batch: DataFrame, batch_id: int) -> None:
        new = unseen_rows(batch, keys_dir, batch_id)
        add_totals(cleanse_orders(new, keep_lineage=True, keep_label=True), batch_id)
        write_batch(new.select(*ORDER_KEYS), keys_dir, batch_id)

    def add_totals(new: DataFrame, batch_id: int) -> None:
        fact = enrich_orders(new, shops, rates).where(F.col("order_date").isNotNull())
        on_time = fact.where(F.datediff(utc_date("loaded_at"), F.col("order_date")) <= max_late_days)
        partial = on_time.groupBy("order_date", "market").agg(
            F.count(F.lit(1)).alias("order_rows"), F.sum("net_eur").alias("net")
        )
        write_batch(partial, log_dir, batch_id)

    _run(orders.writeStream.foreachBatch(add_partials), posixpath.join(home, "_checkpoint"))
    log = read_log(spark, log_dir)
    if log is None:
        return spark.createDataFrame([], "order_date date, market string, order_rows bigint, net_eur double")
    return log.groupBy("order_date", "market").agg(
        F.sum("order_rows").cast("bigint").alias("order_rows"), F.sum("net").cast("double").alias("net_eur")
    )


# ---------------------------------------------------------------- rate upsert

RATE_KEYS = ["rate_date", "base", "quote"]


def stream_rate_upsert(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Upsert rates from incoming service responses; a later fetch (then larger response id) wins.

    Unusable responses go to a quarantine log with their reason.
    """
    home = _home(spark, "rate_upsert", root, home)
    responses = read_table_stream(spark, root, "rate_responses", MAX_FILES_PER_TRIGGER)
    log_dir = posixpath.join(home, "rates_log")
    quarantine_dir = posixpath.join(home, "quarantine")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the micro-batch; keep it for their duration only.
        batch.persist()
        try:
            write_batch(quarantined_responses(batch), quarantine_dir, batch_id)
            cands = rate_candidates(batch)
            best = F.max(F.struct("fetched_at", "response_id", "rate_value")).alias("b")
            per_key = cands.groupBy(*RATE_KEYS).agg(best).select(
                *RATE_KEYS, "b.fetched_at", "b.response_id", "b.rate_value"
            )
            write_batch(per_key, log_dir, batch_id)
        finally:
            batch.unpersist()

    _run(responses.writeStream.foreachBatch(upsert), posixpath.join(home, "_checkpoint"))
    log = read_log(spark, log_dir)
    if log is None:
        return spark.createDataFrame([], "rate_date date, base string, quote string, rate decimal(14,8), fetched_at timestamp")
    current = latest_per_key(log, RATE_KEYS, ["fetched_at", "response_id"], RATE_KEYS + ["fetched_at", "response_id", "rate_value"])
    return latest_candidates(current)


# ---------------------------------------------------------------- ad-cost upsert

COST_KEYS = ["date", "shop_id"]


def stream_ad_cost_upsert(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Upsert ad-cost rows by (date, shop_id); a later load (then greater source file) replaces the amount."""
    home = _home(spark, "ad_cost_upsert", root, home)
    costs = read_table_stream(spark, root, "ad_spend", MAX_FILES_PER_TRIGGER)
    log_dir = posixpath.join(home, "costs_log")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        typed = batch.select(
            parse_date("cost_date").alias("date"), F.col("shop_id").cast("bigint").alias("shop_id"),
            "advertising_costs", "source_file", "loaded_at",
        ).where(F.col("date").isNotNull())
        best = F.max(F.struct("loaded_at", "source_file", "advertising_costs")).alias("b")
        per_key = typed.groupBy(*COST_KEYS).agg(best).select(
            *COST_KEYS, "b.loaded_at", "b.source_file", "b.advertising_costs"
        )
        write_batch(per_key, log_dir, batch_id)

    _run(costs.writeStream.foreachBatch(upsert), posixpath.join(home, "_checkpoint"))
    log = read_log(spark, log_dir)
    if log is None:
        return spark.createDataFrame(
            [], "date date, shop_id bigint, advertising_costs_local_currency decimal(18,6), source_file string, loaded_at timestamp"
        )
    current = latest_per_key(
        log, COST_KEYS, ["loaded_at", "source_file", "advertising_costs"],
        COST_KEYS + ["loaded_at", "source_file", "advertising_costs"],
    )
    return current.select(
        "date", "shop_id", parse_money("advertising_costs").alias("advertising_costs_local_currency"),
        "source_file", "loaded_at",
    )
