"""Exact removal of long repeated passages, with longest-previous-factor arrays.

A suffix array over a whole corpus fits no machine, so the corpus is first
split such that equal strings always meet. Every string of ``length`` bytes is
anchored at the smallest hash of the shorter strings in it; neighbouring
strings mostly share an anchor and travel as one run.

1. Runs whose anchor occurs once hold nothing repeated and end here.
2. Runs with equal bytes are copies as a whole; the first stands for them.
3. Different runs under one anchor are compared byte for byte: suffix order,
   then the nearest neighbours with a smaller position, give each string its
   longest earlier match.
4. A passage that very many documents hold, each with other text around it,
   has too many different runs under one anchor for that. They are split by
   longer anchors, and where even those are crowded, string by string: equal
   strings are then found by their hashes in a grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hashing import Block, anchored_runs, blocks, range_hash
from tillroll.llm.suffixes import prefix_ranks, previous_factors
from tillroll.operators.joins import checked_broadcast
from tillroll.session import shared_root
from tillroll.sources.tables import table_path

# Strings compared in one suffix array.
BUCKET_STRINGS = 200_000
# An anchor with more different runs than this is split by longer anchors, and one of those into single strings.
CROWDED = 1000


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, strings, anchor, content)`` for every run of the texts, in bytes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                first, last, anchor = anchored_runs(block, length, length // 3)
                row = np.searchsorted(block.ends, first, "right") - 1
                content = range_hash(block.prefix(), first, last + length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + block.first)), pa.array((first - block.ends[row]).astype(np.int32)),
                     pa.array((last - first + 1).astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    ["doc_id", "start", "strings", "anchor", "content"])

    return docs.mapInArrow(find, "doc_id long, start int, strings int, anchor long, content long")


def crowded(runs: DataFrame) -> DataFrame:
    """Each ``anchor`` with more rows than one suffix array should take."""
    return runs.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor")


def pieces(texts: DataFrame, runs: DataFrame, length: int, gram: int | None = None) -> DataFrame:
    """``(anchor, doc_id, start, piece, copied)``: the bytes of the runs, split anew by anchors of ``gram`` bytes if given."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings", "anchor", "copied")).alias("runs"))
    schema = pa.schema({"anchor": pa.int64(), "doc_id": pa.int64(), "start": pa.int32(), "piece": pa.binary(), "copied": pa.bool_()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text.encode()
                for r in found:
                    piece = text[r["start"] : r["start"] + r["strings"] + length - 1]
                    parts = [(0, r["strings"] - 1, r["anchor"])]
                    if gram:
                        first, last, anchor = anchored_runs(Block(0, np.frombuffer(piece, np.uint8), np.array([0, len(piece)])), length, gram)
                        parts = zip(first.tolist(), last.tolist(), anchor.view(np.int64).tolist(), strict=True)
                    out += [(a, doc, r["start"] + i, piece[i : j + length], r["copied"]) for i, j, a in parts]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)

    # Where the ids are few enough for a broadcast, the other texts needn't move.
    asked = texts.join(checked_broadcast(runs.select("doc_id").distinct()), "doc_id", "left_semi")
    return asked.join(wanted.hint("shuffle_hash"), "doc_id").mapInArrow(cut, "anchor long, doc_id long, start int, piece binary, copied boolean")


def matches_in_buckets(found: DataFrame, buckets: int, length: int, keep_first: bool) -> DataFrame:
    """``(doc_id, start, end)`` of the repeated strings in ``pieces``, by one suffix array for each bucket of anchors."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc, start, copied = (table[c].to_numpy() for c in ("doc_id", "start", "copied"))
        block = next(blocks(table["piece"], 1 << 62))
        n = np.diff(block.ends) - length + 1
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = block.ends[row] + offset
        # Rows are in order of place, and runs of a document don't overlap in their starts.
        place = np.arange(len(row))
        ranks = prefix_ranks(block.data, length)
        hit = previous_factors(ranks, at, place, length) >= length
        if not keep_first:
            hit |= previous_factors(ranks, at, -place, length) >= length
            hit &= ~copied[row]
        edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        first, last = edge[::2], edge[1::2] - 1
        # A range of hits may span several rows; cut it at their borders.
        border = np.flatnonzero(offset == 0)
        inner = border[hit[border] & (border > 0)] if len(border) else border
        first, last = np.union1d(first, inner), np.union1d(last, inner[hit[inner - 1]] - 1)
        return pa.table({"doc_id": doc[row[first]], "start": (start[row[first]] + offset[first]).astype(np.int32), "end": (start[row[last]] + offset[last] + length).astype(np.int32)})

    return found.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket")).applyInArrow(compare, "doc_id long, start int, end int")


def matches_by_hash(found: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same as ``matches_in_buckets``, for anchors with any number of pieces: equal strings have equal anchors and hashes."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(3)):
                n = np.diff(block.ends) - length + 1
                row = np.repeat(np.arange(len(n)), n)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                at = block.ends[row] + offset
                own = pa.array(row + block.first)
                start = batch.column(2).take(own).to_numpy() + offset
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), pa.array(range_hash(block.prefix(), at, at + length).view(np.int64)), batch.column(1).take(own), pa.array(start.astype(np.int32)), batch.column(4).take(own)],
                    ["anchor", "string", "doc_id", "start", "copied"])

    strings = found.mapInArrow(single, "anchor long, string long, doc_id long, start int, copied boolean")
    place = F.struct("doc_id", "start")
    repeated = strings.groupBy("anchor", "string").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n").checkpoint()
    hits = strings.join(checked_broadcast(repeated), ["anchor", "string"]).where(place != F.col("first") if keep_first else ~F.col("copied"))
    return hits.select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_strings(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Byte ranges of the texts that are covered by repeated strings of ``length`` bytes.

    Takes ``doc_id`` (a distinct integer) and ``text``; a null or short text
    has no range. Strings never cross documents, may overlap and may repeat
    within one document. With ``keep_first`` a string counts if it also
    starts earlier (in the order of doc_id, then position), otherwise if it
    starts anywhere else. Returns ``(doc_id, start, end)``; ranges of a document
    can overlap. Rows that repeat a ``doc_id`` count as further copies and
    share their ranges.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    runs = anchors(texts, length)
    shared = runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed")).where("n > 1").drop("n")
    runs = runs.join(shared, "anchor").checkpoint()

    place = F.struct("doc_id", "start", "strings")
    kinds = runs.groupBy("anchor", "content", "mixed").agg(F.count("*").alias("n"), F.min(place).alias("first")).checkpoint()
    whole = runs.join(kinds.where("n > 1").select("anchor", "content", "first"), ["anchor", "content"])
    if keep_first:
        whole = whole.where(place != F.col("first"))
    whole = whole.select("doc_id", "start", (F.col("start") + F.col("strings") + (length - 1)).alias("end"))

    mixed = kinds.where("mixed").select("anchor", "first.*", (F.col("n") > 1).alias("copied"))
    buckets = (mixed.agg(F.sum("strings")).first()[0] or 0) // BUCKET_STRINGS + 1
    crowds = crowded(mixed).checkpoint()
    if crowds.isEmpty():
        return whole.union(matches_in_buckets(pieces(texts, mixed, length), buckets, length, keep_first))
    crowds = checked_broadcast(crowds)
    split = pieces(texts, mixed.join(crowds, "anchor", "left_semi"), length, length * 4 // 5).checkpoint()
    still = checked_broadcast(crowded(split).checkpoint())
    few = pieces(texts, mixed.join(crowds, "anchor", "left_anti"), length).union(split.join(still, "anchor", "left_anti").select(split.columns))
    many = split.join(still, "anchor", "left_semi").select(split.columns)
    return whole.union(matches_in_buckets(few, buckets, length, keep_first)).union(matches_by_hash(many, length, keep_first))


def cut_passages(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove byte ranges ``(doc_id, start, end)`` from the texts.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each input row;
    ``kept`` holds the remaining bytes end to end, ``n_spans`` counts the
    separate runs that went. A null text is empty.
    """
    spans = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")).checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows = []
                for k, found in enumerate(batch.column(2).slice(block.first, len(block)).to_pylist()):
                    text = block.data[block.ends[k] : block.ends[k + 1]]
                    if found:
                        steps = np.zeros(len(text) + 1, np.int64)
                        found = np.minimum([(s["start"], s["end"]) for s in found], len(text))
                        np.add.at(steps, found[:, 0], 1)
                        np.add.at(steps, found[:, 1], -1)
                        gone = np.cumsum(steps[:-1]) > 0
                        rows.append((len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()), text[~gone].tobytes()))
                    else:
                        rows.append((len(text), 0, 0, text.tobytes()))
                n, removed, runs, kept = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cut_ids = checked_broadcast(spans.select("doc_id"))
    whole = texts.join(cut_ids, "doc_id", "left_anti").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    rows = texts.join(cut_ids, "doc_id", "left_semi").join(spans.hint("shuffle_hash"), "doc_id").union(whole)
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Size and digest of every document after all strings of 200 bytes that occur more than once are gone."""
    docs = spark.read.parquet(table_path(root, "documents"))
    kept = cut_passages(docs, repeated_strings(docs, 200, keep_first=False))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
