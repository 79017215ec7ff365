"""An idempotent upsert log for streaming and incremental loads.

Each micro-batch (or load batch) writes its rows into its own partition of a
Parquet log, replacing that partition if the batch is replayed after a
failure, so a batch lands exactly once. The current table is the log
reduced to the newest entry per key, computed with a partially aggregated
``max`` over a struct ordered by (batch, ordering columns).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.stage import read_table_if_complete

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one batch into its own partition of the log, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(posixpath.join(log_dir, f"{BATCH_COL}={batch_id}"))


def latest_per_key(log: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Newest row per key: largest ``order`` tuple wins (put the batch id first to make later batches win)."""
    value_cols = [c for c in columns if c not in keys]
    best = F.max(F.struct(*order, *[c for c in value_cols if c not in order])).alias("best")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in value_cols])


def read_log(spark: SparkSession, log_dir: str) -> DataFrame | None:
    return read_table_if_complete(spark, log_dir)
