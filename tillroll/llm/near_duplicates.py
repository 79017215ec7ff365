"""Near-duplicate documents: a Jaccard join on word shingles through signature trees.

1. One pass over the texts gives each document a fingerprint of its shingle
   set and a few dozen band keys, each made of ``ROWS`` minimum hashes.
2. Documents with equal sets fall into one class; the smallest id stands for it.
3. Classes that share a band key belong to one neighbourhood. Two sets at the
   threshold share no key with a chance below ``MISS``, about that of a
   collision of their hashes.
4. A neighbourhood's sets are joined exactly, by dual traversal of signature
   trees. One too large for a task is cut into parts, and every two parts
   meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.graph import components
from tillroll.llm.hashing import BASE, blocks, mix, shingles
from tillroll.llm.signature_tree import linked
from tillroll.session import shared_root
from tillroll.sources.tables import table_path

ROWS = 4
MISS = 1e-10
# Shingles that a task holds of one part of a neighbourhood: 16 MB of hashes.
PART_SHINGLES = 2_000_000


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, bands)`` for each row of ``(doc_id, text)``."""
    bands = band_count(percent)
    factors = np.random.default_rng(11).integers(1, 1 << 62, ROWS * bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    turns = BASE ** np.arange(1, ROWS + 1, dtype=np.uint64)

    def keys(tokens: np.ndarray) -> np.ndarray:
        low = np.full(ROWS * bands, np.iinfo(np.uint64).max, np.uint64)
        for k in range(0, len(tokens), 2048):
            np.minimum(low, (tokens[k : k + 2048, None] * factors).min(0), out=low)
        return mix((low.reshape(bands, ROWS) * turns).sum(1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = list(shingles(block, size))
                marks = np.array([(s.sum(dtype=np.uint64), mix(s ^ BASE).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                flat = np.concatenate([keys(s) if len(s) else np.zeros(0, np.uint64) for s in sets]).view(np.int64)
                ends = np.concatenate([[0], np.cumsum([bands * (len(s) > 0) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(marks[:, 0]), pa.array(marks[:, 1]), pa.ListArray.from_arrays(ends, flat)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose sets of word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Takes ``doc_id`` (a distinct integer) and ``text``, ignoring other
    columns. A-Z count as a-z; words end at ASCII white space. A text with
    fewer than ``size`` words has one shingle, the whole sequence; a null or
    empty text has none and is linked with nothing. Rows whose ``doc_id`` is
    null are left out; rows that repeat a ``doc_id`` are one document if
    their texts agree, and otherwise each text keeps its row.

    Returns ``(doc_id, n_shingles, component_id)``, one row per input row,
    where ``component_id`` is the smallest id that links lead to.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signed = signatures(texts, size, percent).checkpoint()

    mark = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*mark).agg(F.min("doc_id").alias("first_id"))
    placed = signed.select("doc_id", *mark).join(classes, mark, "left")

    heads = signed.join(classes, mark).where("doc_id = first_id").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = heads.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high")
    near = components(heads.join(shared, "band").select("doc_id", "low"))

    groups = near.select(F.col("node").alias("doc_id"), "root").union(near.select("root", "root").distinct())
    members = groups.join(signed.select("doc_id", "n_shingles").distinct(), "doc_id")
    parts = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    members = members.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    # Part p meets every part q in the task (smaller, larger); a neighbourhood of one part has one task.
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda q: F.struct(F.least("part", q).alias("p"), F.greatest("part", q).alias("q")))
    tasks = members.select("doc_id", "root", F.explode(others).alias("task"))

    def join_sets(table: pa.Table) -> pa.Table:
        sets = [s for block in blocks(table["text"]) for s in shingles(block, size)]
        ids = table["doc_id"].to_numpy()
        kept = np.array([k for k, s in enumerate(sets) if len(s)], np.int64)
        first = linked([sets[k] for k in kept], percent) if len(kept) else kept
        return pa.table({"doc_id": ids[kept], "other_id": ids[kept][first]})

    links = texts.join(tasks.hint("shuffle_hash"), "doc_id").groupBy("root", "task").applyInArrow(join_sets, "doc_id long, other_id long")
    found = components(links).select(F.col("node").alias("first_id"), "root")
    return placed.join(found, "first_id", "left").select("doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of the documents that share at least 85 % of their four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(root, "documents")), size=4, percent=85)
