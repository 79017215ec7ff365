"""Writers for staged tables and KPI results.

Staged tables are Parquet folders. Overwriting one deletes the old files
before the new ones appear, so tables that others read meanwhile are written
to a fresh folder and published by a pointer. KPI results are aggregated (a handful of rows) and
are written as one CSV file with a header, in a stated row order.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_table_if_complete(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The committed table at ``path``, or None when it is absent or was never committed."""
    try:
        df = spark.read.format(fmt).load(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back (lineage cut)."""
    write_table(df, path)
    return spark.read.parquet(path)


def write_result_csv(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Write an aggregated result as one CSV file with a header, rows in ``order_by`` order.

    Only for results whose size is bounded by their keys (KPI outputs): the
    rows pass through one task so the file keeps their order.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.mode("overwrite").option("header", "true").csv(path)


def stage_path(stage_dir: str, name: str) -> str:
    return posixpath.join(stage_dir.rstrip("/"), name)


def load_stage(spark: SparkSession, stage_dir: str, names: tuple[str, ...], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read staged tables and register each under its name for SQL.

    CSV stages are read with a header, values as text.
    """
    tables = {}
    for name in names:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true")
        df = reader.load(stage_path(stage_dir, name))
        df.createOrReplaceTempView(name)
        tables[name] = df
    return tables
