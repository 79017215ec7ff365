"""Exact search for the largest inner products, by branch and bound in ball trees.

Candidates are dealt into shards, each with a ball tree. No vector of a ball
with centre ``c`` and radius ``r`` has a product with ``q`` above
``q.c + |q| r``, so a search visits the balls with the highest bound first and
leaves out those below the query's current k-th score. The first shard's k-th
scores are shared with all others before they start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_root
from tillroll.sources.tables import table_path

SHARD_ROWS = 10_000
QUERY_ROWS = 4_000
LEAF = 256
LOWEST = np.iinfo(np.int64).min


class Ball:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.parts = ids, vectors, []
        self.centre = vectors.mean(0)
        self.radius = float(np.sqrt(((vectors - self.centre) ** 2).sum(1).max()))
        if len(ids) > LEAF:
            order = np.argsort(vectors[:, np.argmax(np.ptp(vectors, axis=0))], kind="stable")
            self.parts = [Ball(ids[half], vectors[half]) for half in np.array_split(order, 2)]
            self.ids = self.vectors = None


class Search:
    """The ``k`` best candidates of a block of queries; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors**2).sum(1))
        self.scores = np.full((len(ids), k), LOWEST)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.floor = floor

    def visit(self, ball: Ball, rows: np.ndarray) -> None:
        bound = self.queries[rows] @ ball.centre + self.norms[rows] * ball.radius
        # Rounding may not cost a hit that ties with the k-th score.
        rows = rows[bound * (1 + 1e-9 * np.sign(bound)) + 1 >= np.maximum(self.floor[rows], self.scores[rows, -1])]
        if not len(rows):
            return
        if ball.parts:
            for part in sorted(ball.parts, key=lambda b: -float((self.queries[rows] @ b.centre + self.norms[rows] * b.radius).sum())):
                self.visit(part, rows)
            return
        found = products(self.queries[rows], ball.vectors)
        found[self.query_ids[rows, None] == ball.ids[None, :]] = LOWEST
        scores = np.hstack([self.scores[rows], found])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ball.ids, found.shape)])
        best = np.lexsort((ids, ~scores), axis=1)[:, : self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles hold them unless the vectors are huge."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def largest_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, over all candidates.

    Both tables have ``vec_id`` (distinct) and ``vector`` (whole numbers).
    Rows with a null id, a null or empty vector or a null component take no
    part; vectors are compared with those of their own length; a query is not
    its own candidate. Returns ``(query_id, rank, vec_id, score)``; equal
    scores are ranked by ``vec_id``.
    """
    shared_root(queries.sparkSession)
    usable = "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)"
    queries, candidates = (
        t.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")).where(usable).withColumn("n", F.size("vector"))
        for t in (queries, candidates))
    shards, blocks = (-(-t.count() // rows) or 1 for t, rows in ((candidates, SHARD_ROWS), (queries, QUERY_ROWS)))
    candidates = candidates.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asked) or not len(shard):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        run = Search(asked["vec_id"].to_numpy(), matrix(asked), asked["floor"].to_numpy(), k)
        run.visit(Ball(shard["vec_id"].to_numpy(), matrix(shard)), np.arange(len(asked)))
        row, place = np.nonzero(run.scores > LOWEST)
        return pa.table({"query_id": run.query_ids[row], "vec_id": run.ids[row, place], "score": run.scores[row, place]})

    def over(asked: DataFrame, first: int, last: int) -> DataFrame:
        asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
        shard = candidates.where(F.col("shard").between(first, last)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        key = ["n", "shard", "block"]
        return asked.groupBy(*key).cogroup(shard.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score long")

    found = over(queries.withColumn("floor", F.lit(LOWEST)), 0, 0)
    if shards > 1:
        found = found.checkpoint()
        floor = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("low"))
        asked = queries.join(floor, F.col("vec_id") == F.col("query_id"), "left").withColumn("floor", F.coalesce("low", F.lit(LOWEST))).drop("query_id", "low")
        found = found.union(over(asked, 1, shards - 1))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.low")).alias("score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five closest vectors of every fiftieth embedding, by the product of components in steps of 1/256."""
    table = spark.read.parquet(table_path(root, "embeddings")).where("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    vectors = table.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return largest_products(vectors.where("vec_id % 50 = 0"), vectors, 5)
