"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``: any order).

    Returns ``node`` and ``component`` for every node with a link to another one. Each round
    points the larger neighbours of a node to its smallest neighbour, then the smaller ones
    too, until all nodes point straight to the smallest of their component. The smallest
    neighbours are aggregated before the shuffle, and Spark can split the joins, so that a
    node with very many links does not burden one task.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b"))
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct(a.alias("a"), F.col("least").alias("b")), F.struct(b.alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = stored(smaller.select("e.*").where(a != b).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(a.alias("node"), b.alias("component")).union(
                edges.select(b.alias("node"), b.alias("component")).distinct())
        seen = state
