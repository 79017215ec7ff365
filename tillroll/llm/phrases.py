"""Word collocations: phrases whose words meet far more often than chance has it.

Phrases are counted in hash tries (:class:`PhraseTrie`), one in each task, and
Spark adds up what the tasks found. A phrase is never more frequent than its
parts, so there are three passes over the texts:

1. single words are counted;
2. pairs of frequent words are counted by short keys, in sorted runs that
   take three bytes a pair;
3. phrases whose pairs may all be frequent are counted by their text.

What is frequent is kept in a bit map of fixed size. Keys or bits that phrases
share cost some needless counting in the last pass, but no phrase is lost.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.hashing import BASE, Block, blocks, mix, range_hash, words
from tillroll.session import shared_root
from tillroll.sources.tables import table_path

# Phrases end at these characters, words at spaces and tabs too.
BREAKS = b".,;:!?\n\x0b\x0c\r"
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[9] = 32
FOLDED[list(BREAKS)] = 10

# A container with more phrases than this bursts; a trie with more spills.
BURST = 100_000
SPILL = 1_000_000
FANOUT = 16
MAP_BITS = 26
# Pairs that a task sorts at once, in a run or when it merges runs.
RUN = 1 << 22
SALTS = 64
# Exact beyond 64 bits.
SCORE = "(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(16, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"


class Text:
    """The words of a block of texts, with ids for words and phrases."""

    def __init__(self, block: Block):
        data = FOLDED[block.data]
        folded = Block(block.first, data, block.ends)
        self.data = data.tobytes()
        self.start, self.end, self.rows = words(folded)
        self.ids = range_hash(folded.prefix(), self.start, self.end)
        piece = np.cumsum(data == 10)[self.start] if len(self.start) else self.start
        self.row = np.repeat(np.arange(len(block)), np.diff(self.rows))
        # Whether the next word continues the phrase, and whether just one space lies between.
        self.joined = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])
        self.spaced = self.start[1:] - self.end[:-1] == 1

    def phrases(self, size: int) -> np.ndarray:
        """First words of all phrases of ``size`` words."""
        fits = np.ones(max(0, len(self.start) - size + 1), bool)
        for k in range(size - 1):
            fits &= self.joined[k : k + len(fits)]
        return np.flatnonzero(fits)

    def keys(self, size: int, salt: np.ndarray) -> np.ndarray:
        """Hashes of all runs of ``size`` words, which start with their place in the bit map; ``salt`` tells the languages of the rows apart."""
        key = salt[self.row[: max(0, len(self.ids) - size + 1)]]
        for k in range(size):
            key = key * BASE + self.ids[k : k + len(key)]
        return mix(key)

    def texts(self, first: np.ndarray, size: int) -> np.ndarray:
        """The phrases of ``size`` words from the words ``first`` on, with single spaces."""
        data, last = self.data, first + size - 1
        out = np.empty(len(first), object)
        out[:] = [data[s:e] for s, e in zip(self.start[first].tolist(), self.end[last].tolist())]
        if size > 1:
            even = np.ones(len(first), bool)
            for k in range(size - 1):
                even &= self.spaced[first + k]
            for i in np.flatnonzero(~even):
                out[i] = b" ".join(out[i].split())
        return out


def word_ids(phrases: list[bytes], level: int) -> np.ndarray:
    """Id of word number ``level`` of every phrase, of its last word if it has fewer."""
    found = []
    for block in blocks(pa.array(phrases, pa.binary())):
        text = Text(block)
        found.append(text.ids[np.minimum(text.rows[:-1] + level, text.rows[1:] - 1)])
    return np.concatenate(found)


class PhraseTrie:
    """Counts phrases in hash containers below a shallow trie of word ids.

    The root tells phrases apart by language and first word. A container that
    outgrows ``BURST`` becomes a node with a container for each group of ids
    of the next word. When the trie holds more than ``SPILL`` phrases, its
    largest subtree leaves as a sorted run and starts afresh.
    """

    def __init__(self):
        self.subtrees: dict[tuple[str, int], Counter | list] = {}
        self.sizes: dict[tuple[str, int], int] = {}

    def add(self, lang: str, phrases: np.ndarray, ids: np.ndarray) -> None:
        """Count ``phrases``, whose first words have the ``ids``."""
        group = (ids % np.uint64(FANOUT)).astype(np.int64)
        for g in np.unique(group).tolist():
            key = lang, g
            self.subtrees[key] = self._count(self.subtrees.get(key, Counter()), phrases[group == g], 1)
            self.sizes[key] = sum(len(c) for c in self._containers(self.subtrees[key]))

    def _count(self, node: Counter | list, phrases: np.ndarray, level: int) -> Counter | list:
        if isinstance(node, list):
            for g, part in self._split(phrases, level):
                node[g] = self._count(node[g], part, level + 1)
            return node
        node.update(phrases.tolist())
        if len(node) <= BURST or level > 2:
            return node
        held = np.empty(len(node), object)
        held[:] = list(node)
        children = [Counter() for _ in range(FANOUT)]
        for g, part in self._split(held, level):
            children[g] = Counter({p: node[p] for p in part})
        return children

    @staticmethod
    def _split(phrases: np.ndarray, level: int) -> Iterator[tuple[int, np.ndarray]]:
        if len(phrases):
            # Other bits than the level above took, as short phrases have no further word.
            group = (word_ids(phrases.tolist(), level) >> np.uint64(8 * level)) % np.uint64(FANOUT)
            for g in np.unique(group):
                yield int(g), phrases[group == g]

    def _containers(self, node: Counter | list) -> Iterator[Counter]:
        if isinstance(node, list):
            for child in node:
                yield from self._containers(child)
        else:
            yield node

    def runs(self, most: int = SPILL) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the largest subtrees, until no more than ``most`` phrases are left."""
        while self.sizes and (most == 0 or sum(self.sizes.values()) > most):
            key = max(self.sizes, key=self.sizes.get)
            del self.sizes[key]
            for part in self._containers(self.subtrees.pop(key)):
                run = sorted(part.items())
                texts = pa.array([p for p, _ in run], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([key[0]] * len(run), pa.string()), texts, pa.array([n for _, n in run], pa.int64())], ["lang", "phrase", "count"])


def salts(langs: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(lang.encode()) for lang in langs], np.uint64)


def coded_languages(batch: pa.RecordBatch, block: Block) -> tuple[list[str], np.ndarray]:
    coded = batch.column(0).slice(block.first, len(block)).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


def count_phrases(texts: DataFrame, sizes: range, known: np.ndarray | None = None, known_size: int = 0) -> DataFrame:
    """``(lang, phrase, count)`` of the phrases of ``(lang, text)`` whose size is in ``sizes``.

    With ``known``, a bit map of phrases of ``known_size`` words, only those are
    counted whose parts of that size are all in it. Phrases of single
    words come with the empty phrase, which stands for all words.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(known) if known is not None else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, total = PhraseTrie(), Counter()
        for batch in batches:
            for block in blocks(batch.column(1)):
                text = Text(block)
                langs, code = coded_languages(batch, block)
                if frequent is not None:
                    fits = is_set(frequent.value, text.keys(known_size, salts(langs)[code]))
                for size in sizes:
                    first = text.phrases(size)
                    if frequent is not None:
                        may = np.ones(len(first), bool)
                        for k in range(size - known_size + 1):
                            may &= fits[first + k]
                        first = first[may]
                    phrases, of = text.texts(first, size), code[text.row[first]]
                    for c in np.unique(of).tolist():
                        trie.add(langs[c], phrases[of == c], text.ids[first[of == c]])
                        if size == 1:
                            total[langs[c]] += int((of == c).sum())
                yield from trie.runs()
        yield from trie.runs(0)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([""] * len(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["lang", "phrase", "count"])

    found = texts.mapInArrow(count, "lang string, phrase string, count long")
    return found.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - MAP_BITS)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def bit_map(keys: DataFrame) -> np.ndarray:
    """A map of 2**MAP_BITS bits with those of ``key`` set, which are hashes as signed integers."""
    place = F.shiftrightunsigned("key", 64 - MAP_BITS)
    bit = F.expr(f"shiftleft(1, CAST(shiftrightunsigned(key, {64 - MAP_BITS}) & 7 AS INT))")
    found = keys.groupBy(F.shiftright(place, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    out[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return out


def word_keys(words: DataFrame) -> DataFrame:
    """``key`` of each single word of ``(lang, phrase)``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                langs, code = coded_languages(batch, block)
                yield pa.RecordBatch.from_arrays([pa.array(Text(block).keys(1, salts(langs)[code]).view(np.int64))], ["key"])

    return words.select("lang", "phrase").mapInArrow(hashed, "key long")


def packed(keys: np.ndarray) -> bytes:
    """Ascending 32-bit keys as steps, first all lowest bytes, then the others, which are mostly 0 and compress well."""
    steps = np.diff(keys, prepend=np.uint32(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.uint32)


def frequent_pairs(texts: DataFrame, words: np.ndarray, total: int, least: int) -> DataFrame:
    """``key`` of every pair of words that may occur ``least`` times, of ``total`` words; ``words`` is the map of frequent ones.

    A pair is known by 32 bits of its hash and its part of the hash range. There
    are so many parts that each has about ``RUN`` pairs, a thousandth of
    the keys it could hold.
    """
    bits = np.uint64((total // RUN).bit_length())
    frequent = texts.sparkSession.sparkContext.broadcast(words)

    def sorted_run(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        part = (keys >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        low, counts = keys.astype(np.uint32), np.minimum(counts, min(least, 255)).astype(np.uint8)
        ends = np.append(starts[1:], len(keys))
        rows = [(packed(low[a:b]), counts[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
        return pa.RecordBatch.from_arrays([pa.array(part[starts]), pa.array([k for k, _ in rows], pa.binary()), pa.array([c for _, c in rows], pa.binary())], ["part", "keys", "counts"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            for block in blocks(batch.column(1)):
                text = Text(block)
                langs, code = coded_languages(batch, block)
                salt = salts(langs)[code]
                known, first = is_set(frequent.value, text.keys(1, salt)), text.phrases(2)
                held.append(text.keys(2, salt)[first[known[first] & known[first + 1]]] >> (np.uint64(32) - bits))
                if sum(map(len, held)) > RUN:
                    yield sorted_run(held)
                    held = held[:1]
        yield sorted_run(held)

    def merge(part: pa.Table) -> pa.Table:
        keys = np.concatenate([unpacked(k.as_py()) for k in part["keys"]])
        counts = np.concatenate([np.frombuffer(c.as_py(), np.uint8) for c in part["counts"]])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        # Counts of a run end at 255, which is enough for its pair to go on.
        found = keys[starts][np.add.reduceat(counts[order].astype(np.int64), starts) >= min(least, 255)].astype(np.uint64)
        whole = np.uint64(part["part"][0].as_py()) << np.uint64(32) | found
        return pa.table({"key": (whole << (np.uint64(32) - bits)).view(np.int64)})

    return texts.mapInArrow(runs, "part long, keys binary, counts binary").groupBy("part").applyInArrow(merge, "key long")


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """``(lang, phrase, size, count)`` of all phrases that occur ``least`` times; the empty phrase counts all words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    single = count_phrases(texts, range(1, 2)).where((F.col("count") >= least) | (F.col("phrase") == "")).checkpoint()
    total = single.where("phrase = ''").agg(F.sum("count")).first()[0] or 0
    pairs = frequent_pairs(texts, bit_map(word_keys(single.where("phrase != ''"))), total, least)
    longer = count_phrases(texts, range(2, longest + 1), bit_map(pairs), 2).where((F.col("count") >= least) & (F.col("phrase") != ""))
    return single.union(longer).withColumn("size", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))).checkpoint()


def collocations(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more, scored by how much their parts attract each other.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``, a null text has
    no words. A-Z count as a-z. Words end at spaces and tabs, phrases at
    ``. , ; : ! ?`` and line ends too. Each language is counted by itself, and
    repeated rows count each time.

    A phrase cut in two parts with the counts ``l`` and ``r`` has the score
    ``floor(1000 * a * n / (l * r))``, where ``a`` is its own count and ``n``
    that of all words; the cut with the lowest score counts, the earliest of
    several. Phrases that only occur inside one longer phrase are left out.
    Returns ``(lang, phrase, a, l, r, n, score)``.
    """
    shared_root(docs.sparkSession)
    counts = frequent_phrases(docs, least, longest)
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))

    word = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(word, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(word, F.lit(2), F.col("size") - 1), " "))
    around = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
    around = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    # A phrase within a longer one of the same count is also within one that has just one word more.
    free = found.join(around, ["lang", "phrase"], "left").where("around IS NULL OR around < a").drop("around")

    cuts = free.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.array_join(F.slice(word, F.lit(1), F.col("k")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice(word, F.col("k") + 1, F.col("size") - F.col("k")), " "))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]).join(totals, "lang")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str, most: int = 2000) -> DataFrame:
    """The ``most`` strongest collocations of every language."""
    found = collocations(spark.read.parquet(table_path(root, "documents")).select("text", "lang"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each part of a language, so that no task sorts all of its phrases.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most).drop("rank")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
