"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target in words. All its documents are taken equally often
on average, a fraction of a copy included. Dependent rounding turns the
fractions into whole copies: two documents pass words between them, at random
but without bias, until one of them is in or out; the other goes on to the
next. So the words taken never move by more than one document from the target.
Groups of documents are rounded side by side and leave one undecided document
each; those meet in the next layer of a tree, down to one for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import shared_root
from tillroll.sources.tables import table_path

GROUP = 200


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, documents, target)`` for the sources of ``(source, size)``.

    The sources take turns with ``weights``, in code point order with null
    last. ``share`` times all sizes is divided by weight; no target exceeds
    ``most`` times the source's size, and what is above goes to the others by
    weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.when(F.col("size") > 0, 1).otherwise(0)).alias("documents"))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    # From the source that fills up first: the level at which what is left fits the rest, and the first source that stays below it.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, every = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    open_level = F.min(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(every)["level"]
    target = F.least("limit", F.coalesce(open_level * F.col("weight"), "limit"))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _meet(state: Column, new: Column) -> Column:
    """Pass words between the undecided document and the next one until one of them is in or out."""
    old = state["open"]
    mass, room = old["size"] * old["part"], old["size"] * (1 - old["part"])
    new_mass, new_room = new["size"] * new["part"], new["size"] * (1 - new["part"])
    up, down = F.least(room, new_mass), F.least(mass, new_room)
    rises = new["chance"] * (up + down) < down
    old_done = F.when(rises, room <= new_mass).otherwise(mass <= new_room)
    part = (F.when(old_done & rises, (new_mass - room) / new["size"]).when(old_done, (new_mass + mass) / new["size"])
            .when(rises, (mass + new_mass) / old["size"]).otherwise((mass - new_room) / old["size"]))
    open_ = F.when(old_done, new).otherwise(old)
    done = F.struct(F.when(old_done, old["doc_id"]).otherwise(new["doc_id"]).alias("doc_id"), F.when(old_done, old["size"]).otherwise(new["size"]).alias("size"), (old_done == rises).alias("taken"))
    return F.struct(F.struct(open_["size"].alias("size"), open_["chance"].alias("chance"), open_["doc_id"].alias("doc_id"), part.alias("part")).alias("open"), F.array_append(state["done"], done).alias("done"))


def copies_to_take(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; null sources are one
    source, a null text has no words. Returns ``(doc_id, source, size,
    source_size, target, copies)`` for every row, with at most ``most`` copies,
    rounded up. Documents without words get none. Reruns agree, since chances come
    from ``seed`` and the id; rows that repeat an id are rounded one by one.
    """
    shared_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sized, weights, share, most).withColumnRenamed("source", "_source").checkpoint()
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    times = F.col("target") / F.col("source_size")
    rows = rows.withColumn("whole", F.when(F.col("size") > 0, F.floor(times)).otherwise(0)).withColumn("part", F.when(F.col("size") > 0, times - F.floor(times)).otherwise(0.0))

    of_source = ["source", "source_size", "target", "whole"]
    result = rows.where("part = 0").select("doc_id", "size", *of_source, F.lit(False).alias("taken"))
    left, most_rows = rows.where("part > 0"), targets.agg(F.max("documents")).first()[0] or 0
    groups, layer = F.ceil(F.col("documents") / GROUP), 0
    while True:
        chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(layer), "source", "doc_id"), F.lit(1 << 52)) / float(1 << 52)
        unit = F.struct(F.col("size").cast("double").alias("size"), chance.alias("chance"), "doc_id", "part")
        group = F.pmod(F.xxhash64(F.lit(seed), F.lit(layer), "doc_id", "size"), groups)
        units = left.groupBy(*of_source, "documents", group.alias("group")).agg(F.reverse(F.array_sort(F.collect_list(unit))).alias("units"))
        first = F.col("units")[0]
        none = F.array().cast(f"array<struct<doc_id: {sized.schema['doc_id'].dataType.simpleString()}, size: double, taken: boolean>>")
        met = units.select(*of_source, "documents", F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(0))), F.struct(first.alias("open"), none.alias("done")), _meet).alias("s")).checkpoint()
        result = result.union(met.select(*of_source, F.explode("s.done").alias("d")).select("d.doc_id", F.col("d.size").cast("long"), *of_source, "d.taken"))
        left = met.select("s.open.doc_id", "s.open.size", *of_source, "documents", "s.open.part", "s.open.chance")
        if most_rows <= GROUP:
            break
        most_rows, layer = -(-most_rows // GROUP), layer + 1
        groups = F.ceil(F.col("documents") / float(GROUP ** (layer + 1)))
        left = left.drop("chance")
    # A source's last document is in with the part that is left to it.
    last = F.pmod(F.xxhash64(F.lit(seed), F.lit(-1), "source", "doc_id"), F.lit(1 << 52)) / float(1 << 52) < F.col("part")
    result = result.union(left.select("doc_id", F.col("size").cast("long"), *of_source, last))
    return result.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("taken").cast("int")).alias("copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document, with source weights 3, 1, 2 in turn."""
    taken = copies_to_take(spark.read.parquet(table_path(root, "documents")), [3, 1, 2], share=1.5)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
