"""Spelling variants: words that differ from a more frequent one by a single character.

Of two words one edit apart, one half is the same: either half of a word is
looked up exactly, and the rest with one error allowed. The words that may match
meet in Spark by that half. There, an FM index of the vocabulary, its words
divided by delimiters, gives every stretch of characters as an interval of
suffix ranks, and all lookups of a bucket narrow their intervals together.
Words are indexed both ways round, so the exact half always comes first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import checked_broadcast
from tillroll.session import shared_root

SHORTEST = 7
# Words a task counts before it passes them on, words of one bucket, and lookups made at once.
HELD_WORDS = 500_000
BUCKET_WORDS = 100_000
LOOKUPS = 5_000
DELIMITER = 0


def word_counts(texts: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``(word, n)``: how often each run of Latin letters with ``shortest`` characters or more occurs in ``text``.

    Letters are A-Z, a-z and the characters from U+00C0 to U+00FF; A-Z count as a-z.
    """
    # All letters fit in one byte of Latin-1, and lower() of bytes changes A-Z only.
    word = re.compile(rb"[a-z\xc0-\xff]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def held() -> pa.RecordBatch:
            run = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
            found.clear()
            return run

        for batch in batches:
            for text in batch.column(0):
                found.update(word.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(found) > HELD_WORDS:
                    yield held()
        yield held()

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SuffixIndex:
    """An FM index of distinct words, given in sorted order as arrays of character codes above ``DELIMITER``."""

    def __init__(self, words: list[np.ndarray]):
        ends = np.cumsum([len(w) + 1 for w in words])
        text = np.full(ends[-1] + 1, DELIMITER, np.int64)
        for w, e in zip(words, ends.tolist()):
            text[e - 1 - len(w) : e - 1] = w
        # The end counts as the greatest character, so that equal endings stand in the order of their words.
        text[-1] = last = 1 << 20
        order, span = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
        longest = max(len(w) for w in words) + 1
        while span < longest and order.max() < len(text) - 1:
            after = np.concatenate([order[span:], np.zeros(span, np.int64)])
            order = np.unique(order * len(text) + after, return_inverse=True)[1].astype(np.int64)
            span *= 2
        # Beyond a word's delimiter, its place in the vocabulary decides.
        ranked = np.lexsort((np.arange(len(text)), order))
        # The first word has a delimiter in front of it too, and the end none.
        before = text[ranked - 1]
        before[ranked == 0], before[-1] = DELIMITER, last
        self.size = len(text)
        self.words = len(words)
        self.symbols = np.unique(text[:-1])[1:]
        self.steps = np.sort(before * self.size + np.arange(self.size))

    def extend(self, low: np.ndarray, high: np.ndarray, c: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes in ``low:high`` with ``c`` put in front."""
        return np.searchsorted(self.steps, c * self.size + low), np.searchsorted(self.steps, c * self.size + high)

    def near(self, words: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``words`` and the number of an indexed word that is one edit away.

        All rows have one length. Their last ``exact`` characters match as they are.
        """
        rows = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.words, np.int64)
        changed = [np.zeros(0, np.int64)] * 3
        for i in range(words.shape[1] - 1, -2, -1):
            alive = low < high
            rows, low, high = rows[alive], low[alive], high[alive]
            if i < words.shape[1] - exact:
                # One more character in the indexed word.
                lows, highs = self.extend(low[:, None], high[:, None], self.symbols)
                more = lows < highs
                of = np.nonzero(more)
                found = rows[of[0]], lows[more], highs[more]
                if i < 0:
                    changed = [np.concatenate(p) for p in zip(changed, found)]
                    break
                own = words[found[0], i] == self.symbols[of[1]]
                changed = [np.concatenate(p) for p in zip(changed, found)]
                a, b = self.extend(changed[1], changed[2], words[changed[0], i])
                kept = a < b
                # Another character in place of this one, or none.
                changed = [np.concatenate(p) for p in zip((changed[0][kept], a[kept], b[kept]), [f[~own] for f in found], (rows, low, high))]
            elif i < 0:
                break
            low, high = self.extend(low, high, words[rows, i])
        row, low, high = changed
        # A delimiter in front makes it a whole word; its rank is the word's number.
        low, high = self.extend(low, high, DELIMITER)
        whole = low < high
        pairs = np.unique(row[whole] * self.words + low[whole])
        return pairs // self.words, pairs % self.words


def codes(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("latin-1"), np.uint8).astype(np.int64)


def near_words(bucket: pa.Table) -> pa.Table:
    """``(word, near, near_n)`` for the bucket's lookups; words have their exact half last."""
    known = dict(zip(bucket["word"].to_pylist(), bucket["n"].to_pylist()))
    listed = sorted(known)
    index = SuffixIndex([codes(w) for w in listed])
    sought = bucket.filter(bucket["lookup"])
    words, exact = sought["word"].to_pylist(), sought["exact"].to_numpy()
    shapes: dict[tuple[int, int], list[str]] = {}
    for w, e in set(zip(words, exact.tolist())):
        shapes.setdefault((len(w), e), []).append(w)
    out = {"word": [], "near": [], "near_n": []}
    for (length, e), group in shapes.items():
        for k in range(0, len(group), LOOKUPS):
            part = group[k : k + LOOKUPS]
            row, found = index.near(np.array([codes(w) for w in part]).reshape(len(part), length), e)
            out["word"] += [part[r] for r in row.tolist()]
            out["near"] += [listed[f] for f in found.tolist()]
            out["near_n"] += [known[listed[f]] for f in found.tolist()]
    return pa.table({"word": pa.array(out["word"], pa.string()), "near": pa.array(out["near"], pa.string()), "near_n": pa.array(out["near_n"], pa.int64())})


def one_edit_apart(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two words of ``(word, n)`` that are one edit apart, both ways round.

    Words are distinct, have two characters at least, and all of them fit in Latin-1.
    """
    shared_root(words.sparkSession)
    size = F.char_length("word")
    sides = []
    for turned in (False, True):
        # With the word turned round, its first half is the exact one.
        word = F.reverse("word") if turned else F.col("word")
        exact = (lambda m: F.floor(m / 2)) if turned else (lambda m: F.ceil(m / 2))
        # A word is found by those that are one shorter, as long, or one longer.
        kept = F.array_distinct(F.array(exact(size - 1), exact(size), exact(size + 1)))
        rows = words.select(word.alias("word"), "n", exact(size).alias("own"), F.explode(kept).alias("exact"))
        sides.append(rows.select(F.lit(turned).alias("turned"), "word", "n", F.col("exact").cast("int"), (F.col("own") == F.col("exact")).alias("lookup")))
    half = F.expr("right(word, exact)")
    rows = sides[0].union(sides[1]).withColumn("key", F.xxhash64("turned", half)).checkpoint()

    # A half that very many words have is dealt over several buckets, and looked up in all of them.
    crowded = rows.groupBy("key").count().where(F.col("count") > BUCKET_WORDS).select("key", F.ceil(F.col("count") / BUCKET_WORDS).alias("parts"))
    rows = rows.join(checked_broadcast(crowded), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    places = F.when(F.col("lookup"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    rows = rows.select("*", F.explode(places).alias("part"), own.alias("own"))
    buckets = rows.count() // BUCKET_WORDS + 1
    bucket = F.pmod(F.xxhash64("key", "part"), F.lit(buckets))
    found = rows.withColumn("bucket", bucket).groupBy("turned", "bucket").applyInArrow(_bucket_pairs, "turned boolean, word string, near string, near_n long")
    plain = [F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return found.select(*plain, "near_n").distinct()


def _bucket_pairs(bucket: pa.Table) -> pa.Table:
    found = near_words(bucket)
    return found.add_column(0, "turned", pa.array([bucket["turned"][0].as_py()] * len(found), pa.bool_()))


def spelling_variants(docs: DataFrame, least: int = 2, ratio: int = 10, shortest: int = SHORTEST) -> DataFrame:
    """Lead every word to the spelling that is likely meant.

    ``docs`` has ``text``; a null one has no words. Words are runs of Latin letters
    (see :func:`word_counts`) that occur ``least`` times or more. Two are near if one
    inserted, deleted or replaced character makes them equal. A word's form is the
    near word with the largest count (the first in code-point order of several), if
    that is ``ratio`` times its own or more.

    Returns ``(word, form, root, n, n_near, form_n)``: ``root`` follows the forms
    from the word to the last, and is the word itself if there is none.
    """
    shared_root(docs.sparkSession)
    words = word_counts(docs, shortest).where(F.col("n") >= least).checkpoint()
    near = one_edit_apart(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(near, "word", "left")
    leads = -F.col("best.less") >= ratio * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")).checkpoint()

    # Counts grow along the forms, so there are no circles; each pass doubles the steps taken.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
