"""File-by-file loading of order rows into the cleansed order table.

The table holds one row for each (source_file, source_row), the one with the
latest ``loaded_at``. It is merged in atomic steps (:mod:`tillroll.sinks.keyed`): rows of
files that were never loaded are added, and only the parts of files seen before
are rewritten. Files are noted before their rows are added and loads after they
are in, so a run can stop anywhere: the next one repeats what isn't noted. A file is
merged whenever it lands, in any order of load times, and merging one again
changes nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleanse import ORDER_DATA_COLUMNS, cleanse_orders
from tillroll.operators.copies import ORDER_KEYS, settle_copies
from tillroll.plans.inputs import Inputs
from tillroll.session import output_path, shared_root
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.stage import read_table_if_complete
from tillroll.streaming.upsert_log import latest_per_key

LOAD = ["source_file", "loaded_at"]
COLUMNS = [*ORDER_DATA_COLUMNS, *ORDER_KEYS, "loaded_at"]


def order_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, posixpath.join(target, "orders"), ["source_file"])


def pending_rows(spark: SparkSession, raw: DataFrame, target: str, max_loads: int | None = None) -> DataFrame:
    """Raw rows of the loads that aren't in the table yet; with ``max_loads``, of that many load times, the oldest first."""
    done = read_table_if_complete(spark, posixpath.join(target, "_loads"))
    pending = raw if done is None else raw.join(done.distinct(), LOAD, "left_anti")
    if max_loads is not None:
        times = pending.select("loaded_at").distinct().orderBy("loaded_at").limit(max_loads)
        pending = pending.join(F.broadcast(times), "loaded_at", "left_semi")
    return pending


def merge_rows(spark: SparkSession, rows: DataFrame, target: str) -> bool:
    """Merge raw order rows into the table; False when there are none."""
    shared_root(spark)
    noted = posixpath.join(target, "_files")
    seen = read_table_if_complete(spark, noted)
    table = order_table(spark, target)

    new = cleanse_orders(rows, keep_lineage=True).select(*COLUMNS)

    def latest(every: DataFrame) -> DataFrame:
        return latest_per_key(every, ORDER_KEYS, ["loaded_at"], COLUMNS)

    known = False
    fresh = new
    if seen is not None:
        seen = seen.distinct().checkpoint()
        known = table.merge(new.join(seen, "source_file", "left_semi"), latest)
        fresh = new.join(seen, "source_file", "left_anti")
    fresh.select("source_file").distinct().write.mode("append").parquet(noted)
    added = table.merge(fresh, lambda every: settle_copies(every, latest), unseen=True)
    if not known and not added:
        return False
    new.select(*LOAD).distinct().write.mode("append").parquet(posixpath.join(target, "_loads"))
    return True


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The table as it is: one row per (source_file, source_row)."""
    return order_table(spark, target).read().select(*COLUMNS)


def incremental_order_upsert(
    spark: SparkSession, root: str, target: str | None = None, max_loads: int | None = None
) -> DataFrame:
    """Load order files into the cleansed order table until none is pending; return the table."""
    target = target or output_path(spark, root, "incremental", "order_data")
    raw = Inputs(spark, root).raw("order_rows")
    while merge_rows(spark, pending_rows(spark, raw, target, max_loads), target):
        if max_loads is None:
            break
    return current_orders(spark, target)
