"""File rows that were loaded more than once.

Most files are loaded once, so looking for copies by shuffling every row moves
the whole table for little. Here a compact note of which rows of a file there are
tells where copies lie, and only the rows around them are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import fits_broadcast
from tillroll.session import shared_root

ORDER_KEYS = ["source_file", "source_row"]
# 64 neighbouring rows of a file, one bit of a long each.
_BLOCK_BITS = 6


def blocks_with_copies(rows: DataFrame) -> DataFrame:
    """The blocks ``(in_file, block)`` of 64 file rows in which a row occurs more than once, or has no number."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.col("source_row"), F.lit(64)).cast("int"))
    noted = rows.groupBy(F.col("source_file").alias("in_file"), F.shiftright("source_row", _BLOCK_BITS).alias("block")).agg(F.count("*").alias("n"), F.bit_or(bit).alias("seen"))
    return noted.where(F.col("n") > F.coalesce(F.bit_count("seen"), F.lit(0))).select("in_file", "block")


def settle_copies(rows: DataFrame, settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each (source_file, source_row) of ``rows`` once.

    ``settle`` gets rows with the same columns and returns one row per key. It sees
    all rows that have a copy, and few others unless copies are all over the table.
    ``rows`` are read more than once.
    """
    shared_root(rows.sparkSession)
    copied = blocks_with_copies(rows).checkpoint()
    if copied.isEmpty():
        return rows
    if not fits_broadcast(copied):
        return settle(rows)
    here = F.col("source_file").eqNullSafe(F.col("in_file")) & F.shiftright("source_row", _BLOCK_BITS).eqNullSafe(F.col("block"))
    near = F.broadcast(copied)
    return rows.join(near, here, "left_anti").unionByName(settle(rows.join(near, here, "left_semi")))


def without_copies(rows: DataFrame) -> DataFrame:
    """One row per (source_file, source_row); copies of a file row are identical."""
    return settle_copies(rows, lambda some: some.dropDuplicates(ORDER_KEYS))
