"""URL rules looked up in a sorted digest array.

A rule is a host and the start of a path, such as ``example.net/en/``; it fits
the host, all its subdomains and every path that starts alike. The array
holds the 64-bit xxhash of each rule in order, followed by the rules
themselves. Tasks memory-map it, so the workers of a machine share one copy,
probe it with a vectorised binary search and compare the stored text, which
makes equal digests harmless.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import work_path
from tillroll.sources.tables import table_path

# Rules that the array takes; about 50 MB. A longer list is joined instead.
ARRAY_RULES = 1_000_000

PUBLISHING_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digests(keys: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))


class DigestArray:
    """Layout: the count, the sorted digests, the end of each text, the texts; numbers take 8 bytes."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.int64)[0])
        self.digests = data[8 : 8 + 8 * n].view(np.uint64)
        self.ends = data[8 + 8 * n : 16 + 16 * n].view(np.int64)
        self.texts = data[16 + 16 * n :]

    @staticmethod
    def pack(keys: list[str]) -> tuple[bytes, list[int]]:
        """The array's bytes, and for each of its places the position in ``keys``."""
        found = digests(keys)
        order = np.argsort(found, kind="stable")
        texts = [keys[i].encode() for i in order]
        ends = np.cumsum([0, *map(len, texts)], dtype=np.int64)
        return np.int64(len(keys)).tobytes() + found[order].tobytes() + ends.tobytes() + b"".join(texts), order.tolist()

    def find(self, keys: list[str]) -> np.ndarray:
        """The place of each key, or -1."""
        wanted = digests(keys)
        place = np.searchsorted(self.digests, wanted)
        out = np.full(len(keys), -1, np.int64)
        for i in np.flatnonzero(np.append(self.digests, 0)[place] == wanted):
            at, text = int(place[i]), keys[i].encode()
            while at < len(self.digests) and self.digests[at] == wanted[i]:
                if self.texts[self.ends[at] : self.ends[at + 1]].tobytes() == text:
                    out[i] = at
                    break
                at += 1
        return out


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _share(spark: SparkSession, data: bytes) -> str:
    """Hand a file to all executors, by way of the shared folder. Returns its name."""
    name = f"rules-{hashlib.sha256(data).hexdigest()[:24]}"
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext
    path = jvm.org.apache.hadoop.fs.Path(posixpath.join(work_path(spark, "url_rules", unique=True), name))
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    out.write(data)
    out.close()
    if not any(posixpath.basename(f) == name for f in sc.listFiles):
        sc.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give every row of ``pages`` the verdict of the longest rule that fits its ``url``.

    ``rules`` has ``rule`` (host, lower-case, then the start of the path) and
    ``verdict``; repeated rules keep their smallest verdict, null rules are
    ignored. Of two fitting rules of one length, the longer host wins. A null
    url, or one without ``://``, has an empty host and path, which no rule
    fits. Returns the columns of ``pages`` without any named alike, then
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.
    """
    spark = pages.sparkSession
    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    slash = F.instr("rule", "/")
    lengths = rules.select(F.when(slash > 0, F.length("rule") - slash + 1).otherwise(0).alias("n")).distinct()
    lengths = sorted((r.n for r in lengths.collect()), reverse=True)

    made = ["host", "path", "rule", "verdict"]
    kept = [pages[c] for c in pages.columns if c.lower() not in made]
    judged = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    keys = F.when(F.col("host") != "", keys).otherwise(F.array().cast("array<string>"))

    listed = rules.limit(ARRAY_RULES + 1).collect()
    if len(listed) > ARRAY_RULES:
        number = F.monotonically_increasing_id()
        rows = judged.withColumn("_keys", keys).withColumn("_row", number).checkpoint()
        best = (rows.select("_row", F.posexplode("_keys").alias("_at", "rule")).join(rules, "rule").groupBy("_row")
                .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), -F.col("_at"))).alias("best")))
        return rows.join(best, "_row", "left").drop("_row", "_keys").select("*", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")).drop("best")

    data, order = DigestArray.pack([r.rule for r in listed])
    name, verdicts = _share(spark, data), [listed[i].verdict for i in order]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = DigestArray(SparkFiles.get(name))
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            flat = lists.flatten().to_pylist()
            rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            rule, verdict = [None] * len(lists), [default] * len(lists)
            place = array.find(flat)
            for i in np.flatnonzero(place >= 0):
                if rule[rows[i]] is None or len(flat[i]) > len(rule[rows[i]]):
                    rule[rows[i]], verdict[rows[i]] = flat[i], verdicts[place[i]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rule, pa.string()), pa.array(verdict, pa.string())], [*batch.schema.names[:-1], "rule", "verdict"])

    schema = T.StructType([*judged.schema, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    return judged.withColumn("_keys", keys).mapInArrow(probe, schema)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and publishing verdict of every page address."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(PUBLISHING_RULES, "rule string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
