"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_root


def components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge table with the smallest node it is connected to.

    ``edges`` has two columns of one ordered type; direction, repeats and
    self-links don't matter. Returns ``(node, root)`` for all nodes but the
    roots themselves; rows with a null end are ignored.

    Every pass re-links each node to the smallest neighbour, first its larger
    neighbours and then the smaller ones, until only stars are left. A node
    with very many edges is only ever seen through a minimum (summed before
    the shuffle) and a join that Spark may split. Passes are cut with
    ``checkpoint()``, so a lost executor repeats one pass at most.
    """
    shared_root(edges.sparkSession)
    a, b = edges.columns
    links = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )
    while not _only_stars(links):
        both = links.union(links.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        large = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        parent = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(parent, "node").select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("root").alias("node"), "low"))).alias("e"))
        links = small.select("e.node", F.col("e.low").alias("root")).where("node != root").distinct().checkpoint()
    return links


def _only_stars(links: DataFrame) -> bool:
    """True when every node has one root and no root has a root itself."""
    roles = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("root", F.lit(0), F.lit(1)))
    seen = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 OR (up > 0 AND down > 0)").isEmpty()
