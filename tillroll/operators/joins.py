"""Join helpers with a checked broadcast.

Dimension sides (shops, rates) are broadcast only after measuring them with a
bounded action: if a side is within the bounds of rows and bytes it is hinted
for a broadcast hash join, otherwise the join is left to Spark's shuffle join,
so a dimension that outgrows memory degrades to a sort-merge join instead of
failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a side may hold and still be broadcast: rows, and bytes of its values as text.
DEFAULT_BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` is within both bounds, as its input is now (reads at most max_rows + 1 rows)."""
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))
    rows, found = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and (found or 0) <= BROADCAST_BYTES


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it fits the bound, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when small."""
    return fact.join(checked_broadcast(dim, max_rows), on, how)
