"""The text operators against plain computations on small invented rows, odd ones included."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import decontamination, graph, language_id, line_dedup, mixing, near_duplicates, product_search, repeated_passages, surrogates, url_rules

rng = random.Random(3)


def prose(words, letters="aeiornst"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def changed(text, words):
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), words):
        parts[i] = prose(1)
    return " ".join(parts)


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared and repeated passages, null, empty, blank, short and long ones."""
    base = [prose(rng.randint(60, 200)) for _ in range(12)]
    texts = [*base, base[0], base[0].upper(), *(changed(base[k], 1 + k % 4) for k in range(8)), *(changed(base[1], 2) for _ in range(12))]
    texts += [base[2] + "\n" + prose(30), prose(20) + "\n" + base[2], "ab " * 400, prose(6000), None, "", " \n\t ", "one", "one", "One two", "é" * 150]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names the operators use themselves."""
    table = [(i, t, "s", 7, 8, 9) for i, t in rows]
    return spark.createDataFrame(table, "doc_id long, text string, source string, root int, mark int, bands int").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (30, 1), (30, 1)]
    found = {r.node: r.root for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 31)} | {k: 100 for k in range(101, 140)}


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, rows, empty):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split() if (text or "").isascii() else (text or "").split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_large_neighbourhoods_are_joined_in_parts(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicate_groups(docs, 4, 85).collect()}
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 300)
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(docs, 4, 85).collect()} == whole


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_passages_equal_a_search_for_every_string(docs, rows, empty, keep_first, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", 3)
    size, seen = 50, Counter()
    data = {i: (t or "").encode() for i, t in rows}
    total = Counter(d[k : k + size] for d in data.values() for k in range(len(d) - size + 1))
    want = {}
    for i, d in sorted(data.items()):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - size + 1):
            if seen[d[k : k + size]] if keep_first else total[d[k : k + size]] > 1:
                gone[k : k + size] = True
            seen[d[k : k + size]] += 1
        want[i] = (len(d), int(gone.sum()), bytes(np.frombuffer(d, np.uint8)[~gone]))
    cut = repeated_passages.cut_passages(docs, repeated_passages.repeated_strings(docs, size, keep_first))
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in cut.collect()} == want
    assert repeated_passages.repeated_strings(empty, size).count() == 0


def test_no_suffix_array_takes_all_surroundings_of_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", 20)
    largest, compare = [], repeated_passages.matches_in_buckets

    def watched(found, *args):
        largest.append(found.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0)
        return compare(found, *args)

    monkeypatch.setattr(repeated_passages, "matches_in_buckets", watched)
    passage = prose(60)[:180]
    # The passage is shorter than a string, so only the two documents that agree on more than it repeat anything.
    texts = [prose(40) + passage + prose(40) for _ in range(100)]
    texts += [prose(40) + "same before " + passage + " same after" + prose(40) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_passages.repeated_strings(docs, 200, keep_first=False).collect()
    assert {texts[r.doc_id][r.start : r.end] in texts[201 - r.doc_id] for r in found} == {True}
    assert {r.doc_id for r in found} == {100, 101}
    assert max(largest) <= 20


def test_repeated_lines_equal_a_comparison_of_all_pairs(spark, empty):
    base = [prose(rng.randint(5, 40)) for _ in range(20)]
    pool = [*base, *(changed(b, 1) for b in base), *(b + " more" for b in base), "", " \t", "short line", "Short  line", "short", "All rights reserved.", base[0].upper()]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(40)] + [(90, None), (91, "")]
    kept, want = [], {}
    for i, text in rows:
        left = []
        for line in (text or "").split("\n"):
            w = line.lower().split()
            s = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
            if not s or not any(10 * len(s & t) >= 8 * len(s | t) for t in kept):
                left.append(line)
            if s:
                kept.append(s)
        want[i] = None if text is None else "\n".join(left)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines_removed", F.lit("old"))
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()} == want
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_each_line_is_tidied_once(spark, capsys):
    line_dedup.lines(spark.createDataFrame([(1, "One  line\n\t\nand another")], "doc_id long, text string")).explain()
    assert capsys.readouterr().out.count("regexp_replace") == 1


def test_lines_that_quote_one_passage_are_told_apart_without_python_workers(spark, monkeypatch):
    passage = prose(12)
    quotes = [f"{prose(10)} {passage} {prose(10)}" for _ in range(3 * line_dedup.FEW)]
    docs = spark.createDataFrame(list(enumerate([*quotes, quotes[3] + " more", "new " + quotes[5], prose(30)])), "doc_id long, text string")
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.delattr(type(docs), name)
    found = {(r.doc_id, r.line_no) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(len(quotes), 0), (len(quotes) + 1, 0)}


def test_mix_meets_its_targets(spark, empty):
    rows = [(i, prose(rng.randint(1, 60)), rng.choice(["a", "b", "c", None])) for i in range(900)] + [(1000, None, "a"), (1001, "", "z"), (5, "same id", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    taken = mixing.copies_to_take(docs, [3, 1, 2], share=1.5).collect()
    assert sorted(r.doc_id for r in taken) == sorted(r[0] for r in rows)
    for source in ("a", "b", "c", "z", None):
        own = [r for r in taken if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 60
        assert all(0 <= r.copies <= 2 for r in own)
    sizes = {r.source: (r.source_size, r.target) for r in taken}
    assert math.isclose(sum(t for _, t in sizes.values()), 1.5 * sum(s for s, _ in sizes.values()))
    assert sorted(map(str, taken)) == sorted(map(str, mixing.copies_to_take(docs.repartition(2), [3, 1, 2], share=1.5).collect()))
    assert mixing.copies_to_take(empty, [1]).count() == 0


def test_benchmark_passages_with_edits(spark, empty):
    items = [(k, prose(30).capitalize()) for k in range(6)] + [(7, "tiny"), (8, None), (9, "")]
    hidden = {1: items[0][1], 2: items[1][1].upper(), 3: changed(items[2][1], 1), 4: items[3][1].replace(" ", "\n"), 5: changed(items[4][1], 20)}
    docs = spark.createDataFrame([(i, f"{prose(80)} {t} {prose(50)}") for i, t in hidden.items()] + [(10, prose(300)), (11, None), (12, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 2), (4, 3)}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert next(texts[1].encode()[r.start : r.end].decode() for r in found if r.doc_id == 1) == items[0][1]
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).count() == decontamination.benchmark_passages(empty, benchmark).count() == 0


def test_benchmark_items_held_in_part(spark):
    items = [[prose(9) for _ in range(5)] for _ in range(4)]
    benchmark = spark.createDataFrame([(k, "\n".join(lines)) for k, lines in enumerate(items)], "item_id long, text string")
    # Without a line in the middle, without the last line, with one line only.
    held = {1: items[0][:2] + items[0][3:], 2: items[1][:4], 3: items[2][:1], 4: items[3]}
    docs = spark.createDataFrame([(i, "\n".join([prose(80), *lines, prose(50)])) for i, lines in held.items()], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (4, 3)}
    assert found[4, 3].edits == 0 < found[1, 0].edits
    text = docs.where("doc_id = 1").first().text
    assert text[found[1, 0].start : found[1, 0].end] in "\n".join(held[1])


def test_pipeline_keeps_one_of_repeated_rows_and_those_without_id(spark):
    a, b, c, d = (prose(40) for _ in range(4))
    rows = [(1, a), (1, a), (1, a), (2, b), (None, c), (None, c), (None, d), (None, b)]
    docs = spark.createDataFrame([(i, t, "xa", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").checkpoint()
    want = Counter([(1, a), (2, b), (None, c), (None, d)])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").checkpoint()
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == want
    assert Counter((r.doc_id, r.text) for r in corpus_pipeline.training_mix(spark, kept, "").collect()) == want


def test_languages_of_held_out_texts(spark):
    letters = {"xa": "aeioutnsr", "xb": "aeoukzwyj", "xc": "бвгдеикл"}
    rows = [(lang, prose(40, letters[lang])) for lang in letters for _ in range(30)]
    profiles = language_id.language_profiles(spark.createDataFrame([*rows, (None, "text"), ("xa", None)], "lang string, text string"))
    fresh = [(lang, prose(25, letters[lang])) for lang in letters for _ in range(10)] + [("und", None), ("und", ""), ("und", "12 !?")]
    got = language_id.identify(spark.createDataFrame(fresh, "lang string, text string").withColumn("score", F.lit("old")), profiles).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language_id.identify(spark.createDataFrame(fresh, "lang string, text string"), profiles.limit(0)).collect()} == {"und"}


def test_largest_products_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(product_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(product_search, "LEAF", 16)
    values = np.random.default_rng(1).integers(-6, 6, (900, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    table = spark.createDataFrame([*rows, (2000, None), (2001, [1, None, 1, 1, 1]), (2002, [])], "vec_id long, vector array<long>")
    got = sorted(map(tuple, product_search.largest_products(table.where("vec_id % 90 = 0"), table, 4).collect()))
    want = []
    for q in range(0, 900, 90):
        best = sorted((-int(values[q] @ values[i]), i) for i in range(900) if i != q)[:4]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want


def test_url_rules_in_the_array_and_by_join(spark, monkeypatch):
    urls = ["http://A.Example.net/en/1?x", "https://example.net/de", "http://example.com/de/#a", "http://x.org/fr/", "http://net", "//none", None, "", "http://notnet.com/", "a://b.net/?q=://c.org/fr/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, Rule string")
    rules = spark.createDataFrame([*url_rules.PUBLISHING_RULES, (None, "block"), ("net/", "block")], "rule string, verdict string")
    want = ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None, "net/"]
    for most in (10, 1):
        monkeypatch.setattr(url_rules, "ARRAY_RULES", most)
        got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
        known = dict(url_rules.PUBLISHING_RULES)
        assert got == {i: (r, known.get(r, "allow")) for i, r in enumerate(want)}
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules, "digests", lambda keys: np.array([len(k) for k in keys], np.uint64))
    data, order = url_rules.DigestArray.pack(["ab", "cd", "e"])
    (tmp_path / "array").write_bytes(data)
    places = url_rules.DigestArray(str(tmp_path / "array")).find(["cd", "xy", "e", "ab", "long"])
    assert [order[p] if p >= 0 else None for p in places] == [1, None, 2, 0, None]


def test_surrogates_keep_kind_and_identity(spark):
    # Invented personal data.
    text = "Mrs Anna Smith, anna.7@mail.example.com, +1 (212) 555-0187, 10.20.30.40, 4111111111111111, key 0123456789abcdef0123456789abcdef. Mr Иван Петров: 123-45-6789."
    originals = [text[a:b] for a, b, _ in surrogates.entities(text)]
    docs = spark.createDataFrame([(1, text), (2, "Again: 10.20.30.40 and 10.20.30.41."), (3, None), (4, ""), (5, "In 2030 we sold 1,250 lamps at 12.50.")], "doc_id long, text string")
    replaced = surrogates.replace_entities(docs, "key").cache()
    got = {r.doc_id: r for r in replaced.collect()}
    assert [e.kind for e in got[1].entities] == ["person", "email", "phone", "ip", "card", "secret", "person", "national_id"]
    assert not any(o in got[1].text for o in originals)
    new = {e.kind: e.surrogate for e in got[1].entities[1:]}
    assert surrogates.passes_luhn(new["card"]) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new["phone"]) and re.fullmatch(r"Mr [А-Яа-я]+ [А-Яа-я]+", new["person"])
    assert got[1].entities[0].surrogate.split()[1] in surrogates.GIVEN_NAMES[0]
    assert got[2].entities[0].surrogate == new["ip"] != got[2].entities[1].surrogate
    assert got[3].text is None and got[4].text == "" and got[5].text == docs.where("doc_id = 5").first().text
    assert surrogates.surrogate_clashes(replaced).count() == 0


def test_surrogates_are_one_to_one():
    keyed = surrogates.Permutation(b"k")
    assert len({keyed(i, 1000, "t") for i in range(1000)}) == 1000
    assert len({keyed.text(f"{i:03}", "t") for i in range(1000)}) == 1000
