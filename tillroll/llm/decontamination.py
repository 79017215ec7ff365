"""Benchmark passages in documents, found by the q-gram lemma.

A passage of ``m`` characters with at most ``k`` edits shares at least
``m - q + 1 - k q`` strings of ``q`` characters with the benchmark item, and all
of them lie on neighbouring diagonals (place in the document less place in
the item). Only diagonal bands with that many are aligned.

A document may hold an item in part: a quotation, or what is left of it after
repeated lines were removed. So each item is also cut into short parts, which
are searched for in the same way; enough of them make a find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hashing import SPACES, blocks
from tillroll.sources.tables import table_path

Q = 8
# Benchmark characters that one pass over the documents looks for; their index takes about 60 bytes each.
PASS_CHARS = 4_000_000
# Least bytes of a part of an item: some five words, which prose seldom repeats by chance.
PART = 24


def folded(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals of Latin-1 in lower case."""
    accented = np.append(False, data[:-1] == 0xC3) & (data >= 0x80) & (data <= 0x9E)
    return np.where((data >= 65) & (data <= 90) | accented, data + np.uint8(32), data)


def codes(text: np.ndarray) -> np.ndarray:
    """Every eight consecutive bytes as one number."""
    code = text.astype(np.uint64)
    for k in (1, 2, 4):
        code = code[:-k] | code[k:] << np.uint64(8 * k)
    return code


def squeezed(text: str) -> np.ndarray:
    data = folded(np.frombuffer(text.encode(), np.uint8))
    return data[~SPACES[data]]


class Benchmark:
    """Items without white space and case, then their parts, with an index of the q-grams of both."""

    def __init__(self, rows: list[tuple[int, str]], rate: float):
        items = [(i, t) for i, t in ((i, squeezed(t)) for i, t in rows) if len(t) >= Q]
        self.ids, self.texts = [i for i, _ in items], [t for _, t in items]
        # The item that each text belongs to; an item belongs to itself.
        self.owner = list(range(len(items)))
        for k, (_, t) in enumerate(items):
            if len(t) >= 2 * PART:
                parts = np.array_split(t, len(t) // PART)
                self.texts += parts
                self.owner += [k] * len(parts)
        size = np.array([len(t) for t in self.texts], np.int64)
        # No more edits than leave one q-gram untouched.
        self.budget = np.minimum((size * rate).astype(np.int64), (size - Q) // Q)
        # Parts must keep half of their q-grams, or common words alone would call for an alignment.
        self.budget[len(items) :] = np.minimum(self.budget[len(items) :], (size[len(items) :] - Q) // (2 * Q))
        self.least = size - Q + 1 - self.budget * Q
        grams = [codes(t) for t in self.texts]
        code = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(code, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.codes, self.first, self.count = np.unique(code[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.slot(self.codes)] = True

    @staticmethod
    def slot(code: np.ndarray) -> np.ndarray:
        return (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def regions(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, first and last diagonal of each band with enough common q-grams."""
        if len(text) < Q or not len(self.codes):
            return
        code = codes(text)
        at = np.flatnonzero(self.seen[self.slot(code)])
        gram = np.searchsorted(self.codes, code[at])
        gram[gram == len(self.codes)] = 0
        true = self.codes[gram] == code[at]
        at, gram = at[true], gram[true]
        if len(at) < self.least.min():
            return
        n = self.count[gram]
        hit = np.repeat(self.first[gram] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = self.item[hit]
        width = 2 * self.budget[item] + 1
        diagonal = np.repeat(at, n) - self.place[hit] + (1 << 20)
        band = diagonal // width
        # Bands are two widths long and overlap by one, so some band holds the whole region.
        key, total = np.unique(np.concatenate([item << 40 | band, item << 40 | (band - 1)]), return_counts=True)
        for k in key[total >= self.least[key >> 40]].tolist():
            i, b = k >> 40, k & ((1 << 40) - 1)
            w = int(2 * self.budget[i] + 1)
            yield i, b * w - (1 << 20), (b + 2) * w - 1 - (1 << 20)


def banded_edits(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits between the whole item and a part of the text within the diagonals, and where that part ends."""
    width = high - low + 1
    padded = np.full(len(item) + width, -1, np.int64)
    a, b = max(0, low), min(len(text), low + len(padded))
    padded[a - low : b - low] = text[a:b]
    step, cost = np.arange(width), np.zeros(width, np.int64)
    for j, c in enumerate(item):
        skip = np.append(cost[1:], 1 << 30) + 1
        cost = np.minimum(cost + (padded[j : j + width] != c), skip)
        cost = np.minimum.accumulate(cost - step) + step
    best = int(cost.argmin())
    return int(cost[best]), min(len(text), max(0, low + len(item) + best))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, rate: float = 0.1, share: float = 0.5) -> DataFrame:
    """Find the benchmark items that documents hold with few edits, whole or in good part.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; case of Latin letters and ASCII white space don't count. An item may differ
    in ``rate`` of its characters (counted as UTF-8 bytes), a short one in
    fewer. Of an item that isn't there as a whole, parts of 24 to 47 characters
    with an edit or two at most must make up ``share`` of it; then ``start`` and ``end``
    enclose them all, and what is missing counts as edits. Items with under eight characters are too short to tell and, like
    null texts, are never found. Returns ``(doc_id, item_id, start, end, edits)`` with
    the closest place of each item in each row, in bytes of its text.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    passes = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_CHARS + 1)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, start long, end long, edits int"

    def finder(known):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Benchmark(known.value, rate)
            for batch in batches:
                rows = []
                for block in blocks(batch.column(1)):
                    data = folded(block.data)
                    solid = np.flatnonzero(~SPACES[data])
                    cuts = np.searchsorted(solid, block.ends)
                    for k in range(len(block)):
                        place = solid[cuts[k] : cuts[k + 1]]
                        text, best = data[place], {}
                        for item, low, high in index.regions(text):
                            edits, end = banded_edits(index.texts[item], text, low, high)
                            if edits <= index.budget[item] and (item not in best or (edits, end) < best[item][:2]):
                                best[item] = edits, end, low, high
                        held = {}
                        for item in best:
                            owner = index.owner[item]
                            if item == owner or owner not in best:
                                held.setdefault(owner, []).append(item)
                        for owner, found in held.items():
                            size = len(index.texts[owner])
                            missing = size - sum(len(index.texts[item]) for item in found)
                            if size - missing < share * size:
                                continue
                            starts = []
                            for item in found:
                                # The same alignment backwards from the end gives the start.
                                end, budget = best[item][1], int(index.budget[item])
                                back = banded_edits(index.texts[item][::-1], text[:end][::-1], -budget, budget)[1]
                                starts.append(max(0, end - max(back, len(index.texts[item]) - budget)))
                            start, end = min(starts), max(best[item][1] for item in found)
                            edits = missing + sum(best[item][0] for item in found)
                            rows.append((batch.column(0)[block.first + k].as_py(), index.ids[owner], int(place[start] - block.ends[k]), int(place[end - 1] - block.ends[k] + 1), edits))
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.int32()], strict=True)], ["doc_id", "item_id", "start", "end", "edits"])

        return find

    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        known = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in part.collect()])
        hits = texts.mapInArrow(finder(known), schema)
        found = hits if found is None else found.union(hits)
    return found


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item or a good part of one, with the item and its place."""
    docs, benchmark = (spark.read.parquet(table_path(root, t)) for t in ("documents", "benchmark"))
    return benchmark_passages(docs, benchmark)
