"""Chat formatting: exact round trips and attachment records. All turns are made up for the test."""

import hashlib
import random

import pytest

from tillroll.llm import chat

rng = random.Random(4)
PIECES = [*chat.CHAT.controls(), "<", "[", "\\", "<\\", "|im_end|>", "/s>", "\n", "é\U0001f600", "words here", "<\\\\s>", "$1"]


def test_every_text_survives_formatting(spark):
    turns = {}
    for conv in range(60):
        turns[conv] = [(t, rng.choice(["user", "assistant", "tool", "<s>", "", "a\nb"]), "".join(rng.choices(PIECES, k=rng.randint(0, 12)))) for t in range(rng.randint(1, 7))]
    turns[60] = [(0, "assistant", "long " * 50_000)]
    rows = [(c, *t, "x") for c, all_ in turns.items() for t in all_]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, parts string").repartition(4)
    got = {r.conv_id: r for r in chat.formatting_digests(df).collect()}
    assert got.keys() == turns.keys()
    for c, all_ in turns.items():
        told = "".join(f"{role}\n{text}\n" for _, role, text in all_)
        learnt = "".join(text for _, role, text in all_ if role == "assistant")
        assert got[c].n_turns == len(all_)
        assert got[c].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    df = df.drop("parts").withColumn("parts", chat.text_part(df["text"]))
    for r in chat.format_conversations(df).collect():
        n = r.n_turns
        assert [r.formatted.count(m) for m in (chat.CHAT.begin, chat.CHAT.middle, chat.CHAT.end)] == [n] * 3
        assert not any(m in r.formatted for m in chat.CHAT.reserved)
        assert r.formatted == "".join(s.text for s in r.segments)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(None, 0, None, None), (1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, None, "assistant", "first")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    read = chat.format_conversations(df.select("conv_id", "turn", "role", chat.text_part(df["text"]).alias("parts")))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in read.select("conv_id", chat.read_turns(read["formatted"]).alias("turns")).collect()}
    assert got == {None: [("", "")], 1: [("assistant", "first"), ("user", "a"), ("user", "a"), ("user", "b")]}
    assert chat.formatting_digests(df.limit(0)).count() == 0


def test_parts_become_placeholders_in_order(spark):
    def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
        return kind, text, uri, width, height, seconds, pages

    rows = [
        (1, 0, "user", [part("text", "Look: "), part("image", uri="a.png", width=57, height=28), part("text", " and hear <|image|>"), part("audio", uri="b.wav", seconds=1.5)]),
        (1, 1, "assistant", [part("text", "Fine.")]),
        (1, 2, "user", [part("document", uri="c.pdf", pages=3), part("image", uri="d.png")]),
        (2, 0, "user", None),
    ]
    df = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    out = {r.conv_id: r for r in chat.format_conversations(df).collect()}
    assert out[1].formatted == (
        "<|im_start|>user<|im_sep|>Look: <|image|> and hear <\\|image|><|audio|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Fine.<|im_end|><|im_start|>user<|im_sep|><|document|><|image|><|im_end|>")
    assert [tuple(a) for a in out[1].attachments] == [(0, 1, "image", "a.png", 3), (0, 3, "audio", "b.wav", 38), (2, 0, "document", "c.pdf", 768), (2, 1, "image", "d.png", None)]
    assert [s.text for s in out[1].segments if s.trained] == ["Fine."]
    assert out[2].attachments == [] and out[2].n_turns == 1
    with pytest.raises(Exception, match="no such kind"):
        chat.format_conversations(spark.createDataFrame([(1, 0, "user", [part("video")])], df.schema)).collect()
