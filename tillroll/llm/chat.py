"""Conversations as training text: turns of typed content parts under a chat template.

A visitor goes through the parts of every turn in order. Text is taken over,
with a backslash put into whatever would read as a control string, so nothing
that somebody wrote can open or close a turn. An image, a recording or a document
leaves a placeholder, and a record of where it belongs and how many tokens the
model's encoder will put there. The result is a list of segments, which tell the text to
learn from apart; joined, they are the formatted conversation. Everything is a
DataFrame expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a part can hold: text, or where the content lies and what its size in tokens depends on.
PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


def image_tokens(part: Column, patch: int = 28) -> Column:
    """One token for every started square of ``patch`` pixels."""
    return F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch)


def audio_tokens(part: Column, per_second: int = 25) -> Column:
    return F.ceil(part["seconds"] * per_second)


def document_tokens(part: Column, per_page: int = 256) -> Column:
    return (part["pages"] * per_page).cast("long")


@dataclass(frozen=True)
class Template:
    """Control strings of a chat format.

    A turn is ``begin``, the role, ``middle``, the content and ``end``. ``attachments`` has
    the placeholder of each kind of part and its token count. ``reserved`` are control
    strings of other formats that texts must not hold either.
    """

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    attachments: dict[str, tuple[str, Callable[[Column], Column]]] = field(default_factory=lambda: {
        "image": ("<|image|>", image_tokens),
        "audio": ("<|audio|>", audio_tokens),
        "document": ("<|document|>", document_tokens),
    })
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def controls(self) -> list[str]:
        return [self.begin, self.middle, self.end, *[mark for mark, _ in self.attachments.values()], *self.reserved]

    def _pattern(self, slashes: str) -> str:
        first = {c[0] for c in self.controls()}
        if any(f in c[1:] for f in first for c in self.controls()):
            raise ValueError("a control string may not contain the first character of one")
        rest = "|".join(re.escape(c[1:]) for c in self.controls())
        return f"([{re.escape(''.join(sorted(first)))}]){slashes}((?:{rest}))"

    def escape(self, text: Column) -> Column:
        """``text`` with one more backslash after the first character of every control string."""
        return F.regexp_replace(text, self._pattern(r"(\\*)"), r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\(\\*)"), "$1$2$3")


CHAT = Template()


def text_part(text: Column) -> Column:
    """A list of parts that holds nothing but ``text``."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast("array<struct<kind: string, text: string>>")


def visit(template: Template, part: Column, kinds: set[str]) -> Column:
    """What a part leaves in the text: itself, or the placeholder of its kind. Unknown kinds raise an error."""
    text = F.coalesce(template.escape(part["text"]), F.lit(""))
    left = F.when(part["kind"] == "text", text)
    if "uri" in kinds:
        for kind, (mark, _) in template.attachments.items():
            left = left.when(part["kind"] == kind, F.lit(mark))
    unknown = F.raise_error(F.concat(F.lit("no such kind of part: "), F.coalesce(part["kind"], F.lit("null"))))
    return left.otherwise(unknown.cast("string"))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format each conversation of ``(conv_id, turn, role, parts)``.

    ``parts`` is an array of structs with the fields of ``PART``, or only ``kind``
    and ``text``; a null array, a null text and a null role are empty. Turns stand in the
    order of ``turn``, equal ones in that of role and content; repeated rows are
    repeated turns. Returns for each ``conv_id``, null being one as well:

    * ``segments``: array of ``(text, trained)``; the text of the trained role's parts is
      trained on, one segment a turn, and nothing else.
    * ``attachments``: array of ``(turn, part, kind, uri, tokens)`` in the order of
      their placeholders, with turns and parts counted from 0.
    * ``formatted``: all segments joined.
    * ``n_turns``.
    """
    fields = set(turns.schema["parts"].dataType.elementType.names)
    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    content = F.array_join(F.transform(parts, lambda p: visit(template, p, fields)), "")
    attached = F.array().cast("array<struct<part: int, kind: string, uri: string, tokens: bigint>>")
    if "uri" in fields:
        def reference(p: Column, i: Column) -> Column:
            tokens = F.lit(None).cast("long")
            for kind, (_, size) in template.attachments.items():
                tokens = F.when(p["kind"] == kind, size(p).cast("long")).otherwise(tokens)
            return F.struct(i.cast("int").alias("part"), p["kind"].alias("kind"), p["uri"].alias("uri"), tokens.alias("tokens"))

        attached = F.filter(F.transform(parts, reference), lambda a: a["kind"] != "text")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"), attached.alias("attached"))
    held = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.begin), template.escape(t["role"]), F.lit(template.middle))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("trained")),
            F.struct(t["content"].alias("text"), (t["role"] == template.trained_role).alias("trained")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("trained")),
        )

    def references(t: Column, i: Column) -> Column:
        return F.transform(t["attached"], lambda a: F.struct(i.cast("int").alias("turn"), a["part"].alias("part"), a["kind"].alias("kind"), a["uri"].alias("uri"), a["tokens"].alias("tokens")))

    out = held.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), F.flatten(F.transform("turns", references)).alias("attachments"), F.size("turns").cast("long").alias("n_turns"))
    return out.select("conv_id", "segments", "attachments", F.array_join("segments.text", "").alias("formatted"), "n_turns")


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The ``(role, content)`` of every turn of a formatted conversation, placeholders included."""
    turns = F.split(formatted, re.escape(template.end))
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def read(turn: Column) -> Column:
        halves = F.split(F.substr(turn, F.lit(len(template.begin) + 1)), re.escape(template.middle))
        return F.struct(template.unescape(halves[0]).alias("role"), template.unescape(halves[1]).alias("content"))

    return F.transform(turns, read)


def trained_texts(segments: Column, template: Template = CHAT) -> Column:
    """The texts to learn from, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: template.unescape(s["text"]))


def formatting_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Digests of what can be read back from each formatted conversation, to compare with the source.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``turns_sha256`` covers role and text of each turn,
    each with a line feed after it; ``loss_chars`` and ``loss_sha256`` cover the texts to learn from, end to end.
    """
    out = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")), template)
    told = F.array_join(F.transform(read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n"))), "")
    read = out.select("conv_id", "n_turns", told.alias("told"), F.array_join(trained_texts(F.col("segments"), template), "").alias("learnt"), "formatted")
    return read.select(
        "conv_id", "n_turns", F.sha2("told", 256).alias("turns_sha256"), F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"))
