"""Personal data and secrets replaced by keyed surrogates of the same kind.

Every replacement is a permutation of all texts of one format, chosen by a
secret key: letters become letters of the same script and case, digits become
digits, card numbers keep their check digit, given names stay within their
gender. What is replaced is an entity's plain form, without spaces, brackets or
case; its own way of writing is then put back. Names are replaced word by word.
So one original has one surrogate in the whole corpus, however it is written,
two originals never share one, and no table of replacements has to be kept.
"""

from __future__ import annotations

import hmac
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path

# Letters that may replace each other; vowels and consonants apart, so that names can be read aloud.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    # Hebrew, Arabic, Devanagari, Hiragana, Katakana, Hangul and Han letters.
    *("".join(map(chr, range(a, b))) for a, b in [(0x5D0, 0x5EB), (0x641, 0x64B), (0x915, 0x93A), (0x3042, 0x3094), (0x30A2, 0x30F4), (0xAC00, 0xD7A4), (0x4E00, 0x9FA6)]),
]
HEX = "0123456789abcdef"
# Common given names, by gender and script.
GIVEN_NAMES = [
    "Alice Anna Barbara Carmen Charlotte Claire Elena Emma Eva Julia Laura Linda Lucia Maria Marie Mary Paula Sarah Sophie Susan".split(),
    "Andreas Antonio Carlos Daniel David Hans James John Jose Louis Lukas Mark Michael Paul Peter Pierre Robert Stefan Thomas William".split(),
    "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
]
GENDER = {name.lower(): names for names in GIVEN_NAMES for name in names}
TITLES = "Mrs Ms Miss Frau Mme Madame Señora Sra Mr Herr Monsieur Señor Sr".split()
# Country codes of one and two digits; all others have three.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

PART = r"[^\W\d_a-zà-ÿа-яα-ω][^\W\d_]+"
NAME = rf"(?:[A-Z]['’])?{PART}(?:-{PART})*"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![\w-])(?=[A-Za-z_-]*\d)(?=[\d_-]*[A-Za-z])[A-Za-z0-9_-]{20,}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w-])",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "person": rf"(?<!\w)(?:(?:{'|'.join(TITLES)})\.? {NAME}(?: {NAME})?|(?:(?:{'|'.join(sum(GIVEN_NAMES, []))}) )+{NAME})",
}
# What a text must hold for a pattern to be worth a search.
HINTS = {"email": "@", "person": None} | dict.fromkeys(("secret", "iban", "ip", "card", "phone", "national_id"), r"\d")
ORDER = ["email", "iban", "secret", "ip", "card", "phone", "national_id", "person"]
# Characters that only set out an entity.
LAYOUT = {"iban": " ", "card": " -", "phone": " .()-", "national_id": "-"}


class Permutation:
    """A keyed one-to-one map of ``range(size)`` onto itself: Feistel rounds, repeated until inside the range."""

    def __init__(self, key: bytes):
        self.key = key

    def _turn(self, value: int, half: int, tweak: str) -> int:
        left, right = value >> half, value & ((1 << half) - 1)
        for step in range(6):
            mark = hmac.digest(self.key, f"{tweak}|{step}|{half}|{right}".encode(), "sha256")
            stream = int.from_bytes(mark * (half // 256 + 1), "big") if half > 256 else int.from_bytes(mark, "big")
            left, right = right, left ^ (stream & ((1 << half) - 1))
        return left << half | right

    def __call__(self, value: int, size: int, tweak: str) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        value = self._turn(value, half, f"{tweak}|{size}")
        while value >= size:
            value = self._turn(value, half, f"{tweak}|{size}")
        return value

    def text(self, text: str, kind: str, alphabets: list[str] = ALPHABETS, fits: Callable[[str], bool] = lambda _: True) -> str:
        """A text with the same kind of character at each place; of those that ``fits`` holds for, if it holds for ``text``."""
        sets = [next((a for a in alphabets if c in a), c) for c in text]
        size, value = 1, 0
        for c, letters in zip(text, sets, strict=True):
            size, value = size * len(letters), value * len(letters) + letters.index(c)
        shape = f"{kind}|{'|'.join(letters[0] for letters in sets)}"
        while True:
            value = self(value, size, shape)
            rest, out = value, []
            for letters in reversed(sets):
                rest, k = divmod(rest, len(letters))
                out.append(letters[k])
            if fits(found := "".join(reversed(out))):
                return found


def passes_luhn(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdecimal()]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def plain(text: str, kind: str) -> str:
    """An entity without its layout: equal for all ways to write the same one."""
    if kind == "secret":
        return text
    if kind == "ip":
        return ".".join(str(int(n)) for n in text.split("."))
    if kind == "person":
        text = " ".join(re.findall(r"[^\W\d_]+", text[title_length(text) :]))
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in text if c not in LAYOUT.get(kind, ""))


def title_length(person: str) -> int:
    title = person.partition(" ")[0]
    return len(title) + 1 if title.rstrip(".") in TITLES and title != person else 0


def written_like(new: str, text: str, layout: str = "") -> str:
    """The plain form ``new`` with the layout and the capitals of ``text``."""
    letters = iter(new)
    return "".join(c if c in layout else n.upper() if c.isupper() and len((n := next(letters)).upper()) == 1 else n if c.isupper() else next(letters) for c in text)


def name_surrogate(word: str, keyed: Permutation) -> str:
    """One word of a name: a listed given name becomes one of the same gender, any other word an unlisted one."""
    listed = GENDER.get(word.lower())
    if listed:
        new = listed[keyed([n.lower() for n in listed].index(word.lower()), len(listed), listed[0])]
        return new.upper() if word.isupper() else new
    return written_like(keyed.text(plain(word, "word"), "name", fits=lambda t: t not in GENDER), word)


def surrogate(text: str, kind: str, keyed: Permutation) -> str:
    """The replacement of one entity."""
    if kind == "person":
        title = title_length(text)
        return text[:title] + re.sub(r"[^\W\d_]+", lambda m: name_surrogate(m[0], keyed), text[title:])
    bare = plain(text, kind)
    if kind == "secret":
        in_hex = set(text) <= set(HEX)
        return keyed.text(text, kind, [HEX] if in_hex else ALPHABETS, lambda t: (set(t) <= set(HEX)) == in_hex)
    if kind == "ip":
        value = keyed(int.from_bytes(bytes(map(int, bare.split(".")))), 1 << 32, kind)
        return ".".join(map(str, value.to_bytes(4)))
    if kind == "email":
        name, _, domain = bare.rpartition("@")
        site, _, top = domain.rpartition(".")
        new = f"{keyed.text(name, 'mailbox')}@{keyed.text(site, 'site')}.{top}"
    elif kind == "iban":
        # Wrong check digits stay wrong by as much.
        account = keyed.text(bare[4:], kind)
        check = int(bare[2:4]) - iban_check(bare[:2], bare[4:]) + iban_check(bare[:2], account)
        new = f"{bare[:2]}{check % 100:02}{account}"
    elif kind == "card":
        new = bare[0] + keyed.text(bare[1:], kind + bare[0], fits=lambda t, valid=passes_luhn(bare): passes_luhn(bare[0] + t) == valid)
    elif kind == "phone" and bare[0] == "+":
        country = re.match(COUNTRY, bare)[0]
        new = country + keyed.text(bare[len(country) :], kind)
    else:
        new = keyed.text(bare, kind)
    return written_like(new, text, LAYOUT.get(kind, ""))


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every entity; where two overlap, the one of the earlier kind in ``ORDER``.

    A person is found by a title or a listed given name. The words of such a
    name are then persons wherever they stand alone in the text with a capital,
    unless the text also has them in lower case, as an ordinary word.
    """
    found: list[tuple[int, int, str]] = []

    def add(start: int, end: int, kind: str) -> None:
        k = bisect_left(found, (start,))
        if (k == 0 or found[k - 1][1] <= start) and (k == len(found) or found[k][0] >= end):
            found.insert(k, (start, end, kind))

    digit = re.search(r"\d", text) is not None
    for kind in ORDER:
        if HINTS[kind] == "@" and "@" not in text or HINTS[kind] == r"\d" and not digit:
            continue
        for m in COMPILED[kind].finditer(text):
            add(*m.span(), kind)
    names = {w for a, b, kind in found if kind == "person" for w in re.findall(PART, text[a + title_length(text[a:b]) : b])}
    if names:
        words = set(re.findall(r"[^\W\d_]+", text))
        names = {w.lower() for w in names if w.lower() == w or w.lower() not in words}
        for m in re.finditer(rf"(?<!\w){PART}(?!\w)", text):
            if m[0].lower() in names:
                add(*m.span(), "person")
    return found


COMPILED = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data and secrets in ``text``.

    Returns all columns of ``docs`` with the new ``text``, then ``entities``: an
    array of ``(kind, start, surrogate, mark)`` with the place in the new
    text and a keyed digest of the original, the same for all ways to write
    it. A column of that name is replaced. A null text stays null, with no
    entities; a text without entities stays as it is.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed = Permutation(key.encode())
        for batch in batches:
            texts, lists = [], []
            for text in batch.column(at).to_pylist():
                out, size, end, listed = [], 0, 0, []
                for a, b, kind in entities(text or ""):
                    original = text[a:b]
                    new = surrogate(original, kind, keyed)
                    mark = hmac.digest(key.encode(), f"{kind}|{plain(original, kind)}".encode(), "sha256").hex()[:32]
                    out += [text[end:a], new]
                    size += a - end
                    listed.append({"kind": kind, "start": size, "surrogate": new, "mark": mark})
                    size, end = size + len(new), b
                texts.append(text if text is None else "".join([*out, text[end:]]))
                lists.append(listed)
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.string())
            kinds = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "surrogate": pa.string(), "mark": pa.string()}))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lists, kinds)], [*batch.schema.names, "entities"])

    docs = docs.drop("entities")
    at = docs.columns.index("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(replace, f"{schema}, entities array<struct<kind: string, start: int, surrogate: string, mark: string>>")


def surrogate_clashes(replaced: DataFrame) -> DataFrame:
    """``(kind, surrogate)`` that stand for more than one original in the whole corpus; empty if all is well.

    Surrogates are compared without their layout, as originals are.
    """
    found = replaced.select(F.explode("entities").alias("e")).select("e.*")
    bare = F.when(F.col("kind").isin(*LAYOUT), F.regexp_replace("surrogate", "[ .()-]", "")).otherwise(F.col("surrogate"))
    found = found.withColumn("surrogate", F.when(F.col("kind") == "secret", bare).otherwise(F.lower(bare))).groupBy("kind", "surrogate")
    return found.agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low != high").drop("low", "high")


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data and secrets replaced, and what was found in it.

    The key is the setting ``spark.tillroll.surrogate.key``; without it, a
    fixed one serves, which hides nothing from readers of this code. All
    surrogates are compared first, and the job ends if two originals share one.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    replaced = replace_entities(docs, spark.conf.get("spark.tillroll.surrogate.key", "not a secret"))
    clash = surrogate_clashes(replaced).first()
    if clash:
        raise ValueError(f"two originals of kind {clash.kind} share a surrogate")
    return replaced.select("doc_id", "text", F.size("entities").alias("n_entities"), F.array_sort(F.array_distinct("entities.kind")).alias("kinds"))
