"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the ``docs`` of the next one. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import benchmark_passages
from tillroll.llm.language_id import UNKNOWN, identify, language_profiles
from tillroll.llm.line_dedup import without_repeated_lines
from tillroll.llm.mixing import copies_to_take
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.session import work_path
from tillroll.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Texts whose n-grams rank like those of no known language. Prose in a known one scores above 0.4.
LEAST_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents in a language that the labels know."""
    found = identify(docs, language_profiles(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*COLUMNS)


def fresh_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that an earlier line equals or resembles, and the documents of which nothing is left."""
    cut = without_repeated_lines(docs)
    cut = cut.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row of those that repeat id and text."""
    # Documents without an id come last in the order; their texts tell them apart.
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 1).bitwiseOR(F.lit(1 << 62))
    rows = docs.withColumn("row", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("row"))
    first = groups.agg(F.max(F.expr("doc_id = component_id")).alias("first"), (F.count("*") > 1).alias("repeated")).where("first").drop("first").checkpoint()
    kept = rows.join(first, "row")
    return kept.where("NOT repeated").union(kept.where("repeated").dropDuplicates(["row", "text"])).select(*COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, or what the removal of repeated lines left of one."""
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    leaks = benchmark_passages(rows.select(F.col("row").alias("doc_id"), "text"), spark.read.parquet(table_path(root, "benchmark")))
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(*COLUMNS)


def training_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their weights; ``copy`` numbers the repeats."""
    # An id can be missing or stand for several texts; with the text it is unique.
    row = F.concat_ws(":", F.col("doc_id").cast("string"), F.md5("text"))
    copies = copies_to_take(docs.withColumn("doc_id", row), [3, 1, 2], share=1.0).where("copies > 0").select(F.col("doc_id").alias("row"), "copies")
    return docs.withColumn("row", row).join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS, "copy")


STAGES = [
    ("language ID", known_language),
    ("line dedup", fresh_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", training_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; their outputs stay in the shared work folder."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = work_path(spark, "corpus_pipeline", unique=True)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
