"""Near-duplicate lines, by an exact set-similarity join written in DataFrame functions.

A line is its set of five-word shingles. In any fixed order of all shingles,
two lines as similar as asked must share some of their first few (the prefix
filter). That is used twice:

1. In an order that is cheap to make, by the shingles' first words. With one word more
   than needed, similar lines share ``MEET`` such shingles. Lines that share enough
   rare ones are compared at once.
2. In the order of rarity, for lines that share mostly frequent shingles, such as a
   passage that many lines quote. It is counted exactly over these lines. A
   shingle of one line only is the rarest and meets nobody, so lines of a
   large family that are each too different from the others form no pairs.

Pairs of the second kind must also be of about one size (the length filter) and have enough
shingles that can be common (the positional filter). What passes is compared
in full.

Equal lines are merged first and are one line with several places. A line too short for a shingle
resembles only its equals, so that is all it is compared with. Of the lines that share a rare
shingle, all are first compared with the earliest, which settles the bulk of a
large family without pairing its members; only those it doesn't match are
compared with the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import checked_broadcast
from tillroll.session import shared_root
from tillroll.sources.tables import table_path

SHINGLE = 5
MEET = 2
# Lines with a common key that are paired at once; larger groups are ordered by rarity first.
FEW = 8
# White space within a line, besides the space itself.
BLANKS = "\t\r\x0b\x0c"


def pieces(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line)`` for every line as it is written."""
    return docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def tidied(found: DataFrame) -> DataFrame:
    """The rows whose ``line`` has words, with it in lower case and with single spaces; ``a`` and ``b`` are its hashes."""
    rest = [c for c in found.columns if c != "line"]
    blank = F.contains("line", F.lit(BLANKS[0]))
    for c in BLANKS[1:]:
        blank |= F.contains("line", F.lit(c))
    even = F.when(blank, F.translate("line", BLANKS, " " * len(BLANKS))).otherwise(F.col("line"))
    # A filter on the tidy lines would make Spark tidy each of them twice.
    trimmed = found.where(F.ltrim("line", F.lit(" " + BLANKS)) != "").select(*rest, F.trim(F.lower(even)).alias("line"))
    single = F.when(F.contains("line", F.lit("  ")), F.regexp_replace("line", " +", " ")).otherwise(F.col("line"))
    return trimmed.select(*rest, single.alias("line")).select(*rest, F.xxhash64("line").alias("a"), F.hash("line").alias("b"), "line")


def lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, a, b, line)`` for every line with words, tidied."""
    return tidied(pieces(docs))


def words(line: Column) -> Column:
    """Hashes of the words of a line with single spaces."""
    return F.transform(F.split(line, " "), lambda w: F.xxhash64(w))


def shingles(line: Column) -> Column:
    """Distinct hashes of the five-word shingles of a line with single spaces."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(line) - SHINGLE), lambda i: F.xxhash64(*[F.get(line, i + k) for k in range(SHINGLE)])))


def prefix_size(n: Column, percent: int) -> Column:
    """Of ``n`` shingles in a fixed order, how many must be searched for one that a similar line has too."""
    return (n - F.ceil(n * percent / 100) + 1).cast("int")


def keys(docs: DataFrame, percent: int) -> DataFrame:
    """``(least, a, key)``: the shingles of every line that start with one of its first words in a fixed order.

    Similar lines share ``least`` of them, or more. Of ``n`` shingles, at most ``n * (100 - percent) / 100`` are
    missing in a similar line, and so are no more of the words that start them. With ``MEET`` words more, ``MEET`` are
    shared. Long words come first, as they are rare.
    """
    rank = F.transform(F.split("line", " "), lambda w: F.call_function("shiftrightunsigned", F.xxhash64(w), F.least(F.octet_length(w) * 2, F.lit(32))))
    found = lines(docs).select("a", rank.alias("words"))
    found = found.select("a", "words", F.slice("words", F.lit(1), F.greatest(F.size("words") - (SHINGLE - 1), F.lit(0))).alias("starts"))
    found = found.select("*", F.sort_array(F.array_distinct("starts")).alias("order"), F.floor(F.size("starts") * (100 - percent) / 100).cast("int").alias("missing"))
    last = F.coalesce(F.get("order", F.col("missing") + (MEET - 1)), F.lit((1 << 63) - 1))
    least = F.greatest(F.lit(1), F.least(F.lit(MEET), F.size("order") - F.col("missing")))
    each = found.select("a", "words", last.alias("last"), least.alias("least"), F.posexplode_outer("starts").alias("at", "word")).where("word <= last")
    # 48 bits tell shingles apart well enough here, and take less room on disk.
    return each.select("least", "a", F.shiftrightunsigned(F.xxhash64(*[F.get("words", F.col("at") + k) for k in range(SHINGLE)]), 16).alias("key"))


def meetings(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, c)`` of lines that share enough keys, and ``a`` of the crowded lines.

    Keys of more than ``FEW`` lines form no pairs. A line is crowded if such keys alone could be
    all that it must share. So similar lines are a pair, or both are crowded.
    """
    # A window moves the keys once; the rows of a frequent one spill.
    same = Window.partitionBy("key")
    met = keys(docs, percent).withColumn("low", F.min("a").over(same)).withColumn("high", F.max("a").over(same)).where("low < high")
    met = met.select("key", "a", "least").distinct().withColumn("lines", F.count("*").over(same)).checkpoint()
    frequent = met.where(F.col("lines") > FEW).groupBy("a").agg(F.count("*").alias("frequent"), F.max("least").alias("least")).checkpoint()
    groups = met.where(F.col("lines") <= FEW).groupBy("key").agg(F.collect_list(F.struct("a", "least")).alias("group"))
    pairs = groups.select("group", F.explode("group").alias("one")).select("one", F.explode("group").alias("other")).where("one.a < other.a")
    pairs = pairs.groupBy(F.col("one.a").alias("a"), F.col("other.a").alias("c")).agg(F.count("*").alias("keys"), F.max(F.greatest("one.least", "other.least")).alias("least"))
    more = checked_broadcast(frequent.select("a", "frequent"))
    pairs = pairs.join(more, "a", "left").join(more.select(F.col("a").alias("c"), F.col("frequent").alias("others")), "c", "left")
    enough = F.col("keys") + F.least(F.coalesce("frequent", F.lit(0)), F.coalesce("others", F.lit(0))) >= F.col("least")
    return pairs.where(enough).select("a", "c").checkpoint(), frequent.where("frequent >= least").select("a")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` of the later line of each pair ``(a, c)`` that is similar indeed; ``sets`` has the lines' places and shingles ``s``."""
    one = sets.select("a", F.struct("doc_id", "line_no", "a", "b").alias("one"), "s")
    other = sets.select(F.col("a").alias("c"), F.struct("doc_id", "line_no", "a", "b").alias("other"), F.col("s").alias("t"))
    both = pairs.join(one, "a").join(other, "c").select(F.greatest("one", "other").alias("later"), "s", "t")
    both = both.select("later", (F.size("s") + F.size("t")).alias("n"), F.size(F.array_intersect("s", "t")).alias("common"))
    similar = F.max(F.col("common") * (100 + percent) >= F.col("n") * percent)
    return both.groupBy("later.a", "later.b").agg(similar.alias("similar")).where("similar").select("a", "b")


def resembling(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` of each line that resembles an earlier one; ``sets`` has ``(a, b, doc_id, line_no, s)`` for each different line, repeated or not."""
    # A window counts the shingles with one move of them; the rows of a frequent one spill.
    each = sets.select("a", F.explode("s").alias("key")).withColumn("count", F.count("*").over(Window.partitionBy("key")))
    ranked = each.where("count > 1").groupBy("a").agg(F.sort_array(F.collect_set(F.struct(F.col("count").cast("int").alias("count"), "key"))).alias("shared"))
    sized = sets.select("a", "b", "doc_id", "line_no", F.size("s").alias("n")).distinct().join(ranked, "a")
    # The line's own shingles come first in its order, then the shared ones by rarity.
    own = F.col("n") - F.size("shared")
    reach = F.greatest(prefix_size(F.col("n"), percent) - own, F.lit(0))
    line = F.struct("doc_id", "line_no", "a", "b", "n", F.size("shared").alias("shared"))
    keys = sized.select(line.alias("line"), F.posexplode(F.slice("shared", F.lit(1), reach)).alias("at", "token"))
    keys = keys.select("line", "at", F.col("token.key").alias("key")).checkpoint()
    heads = keys.groupBy("key").agg(F.min(F.struct("line", "at")).alias("head"), F.count("*").alias("lines")).where("lines > 1").checkpoint()

    need = F.ceil((F.col("line.n") + F.col("other.n")) * percent / (100 + percent))
    # Shared shingles before the common one may be common too; after it, what the shorter rest allows.
    rest = F.least(F.col("line.shared") - F.col("at"), F.col("other.shared") - F.col("other_at"))
    possible = (F.least("at", "other_at") + rest >= need) & (F.least("line.n", "other.n") * 100 >= F.greatest("line.n", "other.n") * percent)

    def similar(pairs: DataFrame) -> DataFrame:
        """``(a, b)`` of the later lines of those pairs that are similar indeed."""
        both = pairs.select("line.a", "line.b", F.col("other.a").alias("c"), F.col("other.b").alias("d"), need.alias("need")).distinct()
        both = both.join(sets.select("a", "b", "s"), ["a", "b"]).join(sets.select(F.col("a").alias("c"), F.col("b").alias("d"), F.col("s").alias("t")), ["c", "d"])
        return both.where(F.size(F.array_intersect("s", "t")) >= F.col("need")).select("a", "b").distinct()

    later = keys.join(checked_broadcast(heads), "key").where("line != head.line").select("key", "line", "at", "head", "lines").checkpoint()
    near = similar(later.select("line", "at", F.col("head.line").alias("other"), F.col("head.at").alias("other_at")).where(possible)).checkpoint()
    later = later.where("lines > 2").select("key", "line", "at", "line.a", "line.b")
    others = later.select(F.col("key").alias("other_key"), F.col("line").alias("other"), F.col("at").alias("other_at"))
    left = later.join(checked_broadcast(near), ["a", "b"], "left_anti")
    return near.union(similar(left.join(others, (F.col("key") == F.col("other_key")) & (F.col("other") < F.col("line")) & possible))).distinct()


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, line_no)`` of every line that equals or resembles an earlier one.

    ``docs`` has ``doc_id`` and ``text``; lines end at line feeds and count from
    0. Earlier means a smaller id, or a smaller number in one document. Lines
    resemble each other if the Jaccard similarity of their sets of five-word
    shingles is at least ``percent`` / 100, whatever the case of their letters.
    Lines of one to four words are listed if an earlier one has the same words.
    Lines without words are never listed, nor are those of rows without an id or text. Rows that repeat an id count
    as one document, whose equal lines of one number are one line.
    """
    shared_root(docs.sparkSession)
    places = lines(docs).select("doc_id", "line_no", "a", "b").checkpoint()
    first = places.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line_no")).alias("place"), F.count("*").alias("times")).select("a", "b", "place.*", "times").checkpoint()
    pairs, crowded = meetings(docs, percent)
    concerned = pairs.select(F.explode(F.array("a", "c")).alias("a")).union(crowded).distinct()
    meeting = first.drop("times").join(concerned, "a", "left_semi").checkpoint()

    texts = docs.select("doc_id", "text").join(checked_broadcast(meeting.select("doc_id").distinct()), "doc_id", "left_semi")
    met = checked_broadcast(meeting.select("doc_id", "line_no", F.col("a").alias("met_a"), F.col("b").alias("met_b")))
    full = tidied(pieces(texts).join(met, ["doc_id", "line_no"])).withColumn("words", words(F.col("line")))
    # A line can be in many pairs, so its shingles are made once and kept.
    sets = full.select("a", "b", "doc_id", "line_no", "met_a", "met_b", shingles(F.col("words")).alias("s")).checkpoint()
    # Another text under the same id may have another line here; its hashes differ.
    sets = sets.where("a = met_a AND b = met_b").select("a", "b", "doc_id", "line_no", "s")
    among = sets.join(checked_broadcast(crowded), "a", "left_semi").checkpoint()

    near = similar_pairs(pairs, sets, percent).union(resembling(among, percent)).distinct().withColumn("near", F.lit(True))
    verdict = first.join(near, ["a", "b"], "left").where("times > 1 OR near")
    verdict = verdict.select("a", "b", F.when(F.col("near").isNull(), F.struct("doc_id", "line_no")).alias("kept")).checkpoint()
    return places.join(checked_broadcast(verdict), ["a", "b"]).where("kept IS NULL OR struct(doc_id, line_no) != kept").select("doc_id", "line_no")


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove from every ``text`` the lines that equal or resemble an earlier one.

    Returns the columns of ``docs`` with the new ``text``, and ``lines_removed``
    (a column of that name is replaced). All rows stay; a null text stays null.
    """
    gone = repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone")).withColumnRenamed("doc_id", "_id").checkpoint()
    rows = docs.drop("lines_removed").join(checked_broadcast(gone), F.col("doc_id") == F.col("_id"), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    columns = [F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else rows[c] for c in rows.columns if c not in ("_id", "_gone")]
    return rows.select(*columns, F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document, or an earlier part of it, has already."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "text", "lines_removed")
