"""Tables that are merged by key, each merge in one atomic step.

Such a table is divided into parts by a hash of some of its key columns. A merge reads the
parts that the new rows belong to, settles every key there and writes these
parts anew, into a folder of its own. Only then one appended file says that the folder
holds them from now on. Readers see the table as it was before or after; a
merge that stopped leaves a folder that nobody reads, and can be repeated.

One writer at a time may merge into a table. Replaced folders are left alone, as
somebody may still be reading them.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_root
from tillroll.sinks.stage import read_table_if_complete

PART = "key_part"
PARTS = 64


class KeyedTable:
    """The table in folder ``path``, divided by the columns ``by``, which must be part of its key."""

    def __init__(self, spark: SparkSession, path: str, by: list[str], parts: int = PARTS):
        self.spark, self.path, self.by, self.parts = spark, path, by, parts

    def _log(self) -> list:
        """(step, part, folder, whole) of all merges; a row for each part that one wrote."""
        log = read_table_if_complete(self.spark, posixpath.join(self.path, "steps"))
        return log.collect() if log is not None else []

    def read(self, parts: set[int] | None = None) -> DataFrame | None:
        """The table, or only the given parts; None where there is nothing yet."""
        rows = [r for r in self._log() if parts is None or r.part in parts]
        since = {}
        for r in rows:
            if r.whole:
                since[r.part] = max(r.step, since.get(r.part, 0))
        live = [posixpath.join(self.path, "data", r.folder, f"{PART}={r.part}") for r in rows if r.step >= since.get(r.part, 0)]
        return self.spark.read.parquet(*live) if live else None

    def merge(self, rows: DataFrame, settle: Callable[[DataFrame], DataFrame], unseen: bool = False) -> bool:
        """Merge ``rows``; False when there are none.

        ``settle`` gets old and new rows of some keys and returns what is to stay, one row
        per key. With ``unseen``, the table has none of the keys, and the rows are added to their parts.
        """
        shared_root(self.spark)
        part = F.pmod(F.xxhash64(*self.by), F.lit(self.parts)).cast("int")
        if not unseen:
            rows = rows.checkpoint()
            parts = {r[0] for r in rows.select(part).distinct().collect()}
            if not parts:
                return False
            old = self.read(parts)
            rows = rows if old is None else rows.unionByName(old)
        folder = uuid.uuid4().hex
        path = posixpath.join(self.path, "data", folder)
        # Brings the rows of a part together, but divides large parts among several tasks.
        settle(rows).withColumn(PART, part).hint("rebalance", F.col(PART)).write.partitionBy(PART).parquet(path)
        if unseen:
            written = read_table_if_complete(self.spark, path)
            parts = set() if written is None else {r[0] for r in written.select(PART).distinct().collect()}
            if not parts:
                return False
        self._publish(folder, parts, not unseen)
        return True

    def _publish(self, folder: str, parts: set[int], whole: bool) -> None:
        step = max((r.step for r in self._log()), default=0) + 1
        rows = self.spark.createDataFrame([(step, p, folder, whole) for p in sorted(parts)], "step long, part int, folder string, whole boolean")
        rows.coalesce(1).write.mode("append").parquet(posixpath.join(self.path, "steps"))
