"""Raw table access.

Raw tables are Parquet datasets named after the table under one root folder
(``<root>/order_rows.parquet`` and so on). Reads are lazy: Catalyst prunes
columns and pushes filters into the Parquet scan of whatever job uses them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("order_rows", "ad_spend", "shop_list", "fx_rates", "rate_responses", "order_workbooks")


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


# Columns naming a row's physical position: its file and its index in that file.
POSITION_COLUMNS = ("row_file", "row_index")


def read_table(spark: SparkSession, root: str, name: str, with_position: bool = False) -> DataFrame:
    """Read one raw table from ``root`` as its files are now.

    ``with_position`` adds ``row_file`` and ``row_index`` from the Parquet
    reader's file metadata: a stable identity for every physical row, copies
    included, that needs no shuffle to compute.
    """
    path = table_path(root, name)
    df = spark.read.parquet(path)
    if with_position:
        df = df.select("*", F.col("_metadata.file_name").alias("row_file"), F.col("_metadata.row_index").alias("row_index"))
    return df


def files_state(spark: SparkSession, root: str, names: tuple[str, ...]) -> str:
    """A digest of which files the named tables have, their sizes and times; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(root, n) for n in names])
    digest = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)"))
    return "{}:{}".format(*files.agg(F.count("*"), digest).first())


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system Spark resolves it to."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream of the files landing in it.

    A table stored as a folder is streamed as that folder; a table stored as
    a single file is streamed from its parent folder, restricted to its name.
    The schema is taken from the table as it is now, so no inference runs
    per micro-batch.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, file_name = posixpath.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(parent)
