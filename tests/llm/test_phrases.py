"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tillroll.llm import phrases

rng = random.Random(5)


@pytest.fixture(scope="module")
def rows():
    common = ["the", "of", "Été", "über", "a", "b", "New", "york", "x y"]
    texts = []
    for _ in range(60):
        words = rng.choices(common, k=rng.randint(1, 80))
        for _ in range(rng.randint(0, 6)):
            words.insert(rng.randint(0, len(words)), rng.choice(["New York city", "new\tyork", "red  hot chili pepper", "a. b", "x,y", "...", "\x0b"]))
        texts.append((rng.choice(["en", "fr", None, "und"]), " ".join(words)))
    odd = [("en", None), (None, None), ("en", ""), ("fr", " \t\n "), ("en", "alone"), ("en", "the of " * 3000), ("en", "the of " * 10), ("en", "the of " * 10)]
    return texts + odd


def expected(rows, least, longest):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    held = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    out = set()
    for (lang, *words), a in held.items():
        size = len(words)
        inside = any(q[0] == lang and len(q) - 1 > size and b >= a and any(list(q[i : i + size]) == words for i in range(1, len(q) - size + 1)) for q, b in held.items())
        if not inside:
            cuts = [(int(Fraction(1000 * a * total[lang], counts[lang, *words[:k]] * counts[lang, *words[k:]])), k) for k in range(1, size)]
            score, k = min(cuts)
            out.add((lang, " ".join(words), a, counts[lang, *words[:k]], counts[lang, *words[k:]], total[lang], score))
    return out


@pytest.mark.parametrize("least, longest", [(3, 5), (20, 3)])
def test_collocations_equal_plain_counts(spark, rows, least, longest):
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "lang string, text string, count int, phrase string").repartition(3)
    assert {tuple(r) for r in phrases.collocations(docs, least, longest).collect()} == expected(rows, least, longest)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_containers_burst_and_spill_without_losing_counts(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 5)
    trie, want, got = phrases.PhraseTrie(), Counter(), Counter()
    for _ in range(20):
        texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 3))).encode() for _ in range(50)]
        for lang in ("en", "fr"):
            held = phrases.np.array(texts, object)
            trie.add(lang, held, phrases.word_ids(texts, 0))
            want.update((lang, t.decode()) for t in texts)
        for run in [*trie.runs(100)]:
            assert run["phrase"].to_pylist() == sorted(run["phrase"].to_pylist())
            got.update({(r["lang"], r["phrase"]): r["count"] for r in run.to_pylist()})
    assert any(isinstance(node, list) for node in trie.subtrees.values())
    for run in trie.runs(0):
        got.update({(r["lang"], r["phrase"]): r["count"] for r in run.to_pylist()})
    assert got == want


def test_pairs_survive_packing_and_merging(spark, rows, monkeypatch):
    keys = phrases.np.unique(phrases.np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=phrases.np.uint32))
    assert (phrases.unpacked(phrases.packed(keys)) == keys).all()
    # Many parts, and several runs from each task.
    monkeypatch.setattr(phrases, "RUN", 64)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert {tuple(r) for r in phrases.collocations(docs, 3).collect()} == expected(rows, 3, 5)
    assert {tuple(r) for r in phrases.collocations(docs, 300).collect()} == expected(rows, 300, 5)


def test_scores_stay_exact_beyond_64_bits(spark):
    a, n, l, r = 10**12, 10**15 - 1, 10**12 + 7, 3 * 10**12
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    score = row.selectExpr(phrases.SCORE).first()[0]
    assert score == 1000 * a * n // (l * r)
