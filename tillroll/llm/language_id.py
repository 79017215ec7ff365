"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A document's
own list is compared with each profile by how far every n-gram is out of
place; one that a profile lacks counts as the full length of the list.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path

PROFILE = 400
UNKNOWN = "und"


@functools.cache
def letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.int64)


def grams(text: str) -> np.ndarray:
    """All 1- to 3-grams of the lower-cased words, 21 bits a letter; 0 stands for a word's border."""
    code = letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    code = code[(code > 0) | np.append(code[1:] > 0, False) | np.append(False, code[:-1] > 0)]
    one, two = code[code > 0], (code[:-1] << 21 | code[1:])
    three = (two[:-1] << 21 | code[2:])[code[1:-1] > 0]
    return np.concatenate([one, two[two > 0], three])


def ranked(text: str) -> np.ndarray:
    """The text's most frequent n-grams, the most frequent first."""
    gram, n = np.unique(grams(text), return_counts=True)
    return gram[np.argsort(-n, kind="stable")[:PROFILE]]


def language_profiles(labelled: DataFrame) -> DataFrame:
    """``(lang, gram, place)``: the profile of every language in ``(lang, text)``, counted over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts.setdefault(lang, []).append(np.stack(np.unique(grams(text), return_counts=True)))
            for lang, found in texts.items():
                every = np.concatenate(found, 1)
                gram, at = np.unique(every[0], return_inverse=True)
                n = np.bincount(at, every[1], len(gram)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])

    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    totals = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return totals.select("lang", "gram", place.alias("place")).where(F.col("place") < PROFILE)


def identify(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, from its whole ``text`` alone.

    ``score`` is 1 for a text that ranks its n-grams as the profile does and
    0 for one that shares none with it. A text that is null or has no letter
    gets ``und`` and 0, and so does every text if there are no profiles.
    Equally close languages: the first by name. Columns of ``docs`` named
    like the new ones are replaced.
    """
    # 400 rows a language, and languages are few.
    listed = profiles.collect()
    langs = sorted({r.lang for r in listed})
    known = np.unique(np.array([r.gram for r in listed], np.int64))
    places = np.full((len(known) + 1, len(langs)), -1)
    for r in listed:
        places[np.searchsorted(known, r.gram), langs.index(r.lang)] = r.place
    known = np.append(known, -1)
    order = known[:-1]

    def judge(text: str | None) -> tuple[str, float]:
        top = ranked(text or "")
        if not len(top) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(order, top)
        at[known[at] != top] = len(order)
        there = places[at]
        off = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(top))[:, None])).sum(0)
        best = int(off.argmin())
        return langs[best], 1 - float(off[best]) / (PROFILE * len(top))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        return pd.DataFrame([judge(t) for t in texts], columns=["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score", "_found")
    return kept.withColumn("_found", predict("text")).select(*kept.columns, "_found.*")


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(table_path(root, "documents")).withColumn("held_out", held_out(F.col("doc_id")))
    profiles = language_profiles(docs.where("NOT held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), profiles).select("doc_id", "held_out", "lang_pred", "score")
