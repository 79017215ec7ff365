"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import spelling

rng = random.Random(8)


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts, ratio):
    words = sorted(counts)
    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(around[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(around[w]), counts[form[w]] if form[w] else None))
    return out


def slipped(word):
    i = rng.randrange(len(word) + 1)
    return rng.choice([word[:i] + rng.choice("abéÿ") + word[i:], word[:i] + word[i + 1 :], word[:i] + rng.choice("abÀ") + word[i + 1 :]])


@pytest.fixture(scope="module")
def texts():
    base = ["".join(rng.choices("abcé", k=rng.randint(7, 11))) for _ in range(25)] + ["aaaaaaa", "aaaaaaaa", "abababab", "x" * 300]
    words = []
    for k, w in enumerate(base):
        words += [w] * rng.choice([2, 30, 400])
        for _ in range(6):
            v = slipped(w)
            words += [v] * rng.choice([1, 2, 3, 25])
            words += [slipped(v)] * 2
    rng.shuffle(words)
    made = [rng.choice([" ", ", ", "\n", "-", "7", "Ω"]).join(words[i : i + 50]) for i in range(0, len(words), 50)]
    return [*made, made[0].upper(), None, "", "short ones", "\U0001f600ABABABAB\U0001f600", made[1]]


@pytest.mark.parametrize("bucket", [spelling.BUCKET_WORDS, 40])
def test_variants_equal_a_comparison_of_all_words(spark, texts, bucket, monkeypatch):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket)
    counts = Counter()
    for t in texts:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string").repartition(3)
    got = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert got == expected(counts, 10)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_index_finds_every_word_one_edit_away():
    words = sorted({"".join(rng.choices("ab", k=rng.randint(2, 7))) for _ in range(150)})
    index = spelling.SuffixIndex([spelling.codes(w) for w in words])
    for w in words:
        exact = -(-len(w) // 2)
        row, found = index.near(np.array([spelling.codes(w)]), exact)
        ends = {words[f] for f in found}
        want = {v for v in words if near(w, v) and v.endswith(w[-exact:])}
        # A word may also match with the edit right at the border of the two halves.
        assert want <= ends <= {v for v in words if near(w, v)}
