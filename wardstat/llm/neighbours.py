"""Approximate nearest neighbours: an NN-descent graph and greedy search over it.

The graph starts from vectors that fall on the same side of random planes. Each round joins
every vector's neighbours and those it is a neighbour of, who compare with each other and
keep the nearest: a neighbour of a neighbour is likely a neighbour. Searches walk the graph
from the nearest vectors known so far until a round finds nothing nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from wardstat.llm.storage import read, stored
from wardstat.llm.vectors import matrix, runs, unit, usable

NEIGHBOURS = 24
ROUNDS = 4
# Most vectors that compare with each other at a time; a larger group is dealt into several.
GROUP = 400
# Vectors a search keeps in view, and how often it may walk on.
BEAM = 160
STEPS = 8
EDGES = "node long, near long, score float"


def _nearest_in_groups(members: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest vectors of each member of a ``group`` (with ``node`` and ``unit``)."""

    def nearest(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(rows, "group", GROUP):
            nodes, first = np.unique(run["node"].to_numpy(), return_index=True)
            if len(nodes) < 2:
                continue
            data = run["unit"].combine_chunks()
            vectors = np.stack([np.frombuffer(data[int(i)].as_py(), np.float32) for i in first])
            scores = vectors @ vectors.T
            np.fill_diagonal(scores, -2)
            k = min(keep, len(nodes) - 1)
            best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(nodes, k)), pa.array(nodes[best].ravel()), pa.array(np.take_along_axis(scores, best, axis=1).ravel())],
                names=["node", "near", "score"])

    return members.repartition("group").sortWithinPartitions("group").mapInArrow(nearest, EDGES)


def _best(edges: DataFrame, keep: int) -> DataFrame:
    best = W.Window.partitionBy("node").orderBy(F.desc("score"), "near")
    return edges.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep).drop("rank")


def neighbour_graph(units: DataFrame) -> DataFrame:
    """NN-descent: ``near`` and ``score`` of the nearest vectors found for each ``node``.

    ``units`` has ``node`` and ``unit``, a vector of length 1 as 32-bit floats.
    """
    planes = max(0, int(np.ceil(np.log2(max(1, units.count()) / (GROUP / 2)))))

    def sides(seed: int) -> DataFrame:
        def side(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                if batch.num_rows:
                    vectors = np.stack([np.frombuffer(v, np.float32) for v in batch["unit"].to_pylist()])
                    turned = vectors @ np.random.default_rng(seed).normal(size=(vectors.shape[1], planes))
                    group = (turned > 0) @ (1 << np.arange(planes)) if planes else np.zeros(len(vectors))
                    yield pa.RecordBatch.from_arrays([pa.array(group.astype(np.int64)), batch["node"], batch["unit"]], names=["group", "node", "unit"])

        return _nearest_in_groups(units.mapInArrow(side, "group long, node long, unit binary"), NEIGHBOURS)

    graph = stored(_best(sides(1).union(sides(2)), NEIGHBOURS), "neighbours")
    for _ in range(ROUNDS):
        met = graph.select(F.col("node").alias("group"), F.col("near").alias("node")).union(
            graph.select(F.col("near").alias("group"), "node")).union(graph.select(F.col("node").alias("group"), "node")).distinct()
        found = _nearest_in_groups(met.join(units, "node"), NEIGHBOURS // 2)
        graph = stored(_best(graph.union(found), NEIGHBOURS), "neighbours")
    return graph


def search(graph: DataFrame, units: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """Greedy search from each of ``queries`` (``query``: a node of the graph).

    Returns ``query``, ``near`` and ``score`` for the ``beam`` nearest vectors met on the way.
    """
    links = graph.select("node", "near").union(graph.select("near", "node")).distinct()
    links = stored(links.select(F.col("node").alias("at"), F.col("near").alias("next")), "graph-links")
    asked = queries.join(units, queries["query"] == units["node"]).select("query", F.col("unit").alias("wanted"))

    def scored(pairs: DataFrame) -> DataFrame:
        def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.float32).reshape(batch.num_rows, -1) if batch.num_rows
                        else np.empty((0, 1), np.float32) for c in ("wanted", "unit"))
                yield pa.RecordBatch.from_arrays([batch["query"], batch["near"], pa.array((a * b).sum(axis=1))], names=["query", "near", "score"])

        joined = pairs.join(asked, "query").join(units.withColumnRenamed("node", "near"), "near")
        return joined.select("query", "near", "wanted", "unit").mapInArrow(score, "query long, near long, score float")

    nearest = W.Window.partitionBy("query").orderBy(F.desc("score"), "near")
    # A query starts at itself; "open" marks vectors whose neighbours are still unseen.
    view = queries.select("query", F.col("query").alias("near"), F.lit(2.0).cast("float").alias("score"), F.lit(True).alias("open"))
    for _ in range(STEPS):
        fresh = view.where("open").join(links, F.col("near") == F.col("at")).select("query", F.col("next").alias("near")).distinct()
        fresh = scored(fresh.join(view.select("query", "near"), ["query", "near"], "left_anti")).withColumn("open", F.lit(True))
        view = stored(view.withColumn("open", F.lit(False)).union(fresh).withColumn("rank", F.row_number().over(nearest))
                      .where(F.col("rank") <= beam).drop("rank"), "search")
        if view.where("open").isEmpty():
            break
    return view.select("query", "near", "score")


def nearest_neighbours(vectors: DataFrame, wanted: object, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest cosine to each row that meets the condition ``wanted``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine of the original vectors in double precision; ties go
    to the smaller ``vec_id``, and a row isn't its own neighbour. Vectors that are NULL, zero
    or hold NULL or non-finite components take no part, and only vectors of the most common
    length do. Equal vectors are one node of the graph.
    """
    rows = usable(vectors.select("vec_id", "embedding"))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("embedding") == (length["length"] if length else 0))
    classes = rows.groupBy("embedding").agg(F.min("vec_id").alias("node"))

    def to_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data = unit(matrix(batch["embedding"])).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch["node"], pa.array([v.tobytes() for v in data], pa.binary()), batch["embedding"]], names=["node", "unit", "embedding"])

    kind = classes.schema["embedding"].dataType.simpleString()
    nodes = stored(classes.mapInArrow(to_units, f"node long, unit binary, embedding {kind}"), "units")
    units = nodes.select("node", "unit")
    members = stored(rows.join(nodes.select("node", "embedding"), "embedding").select("vec_id", "node"), "members")
    asked = members.where(wanted).withColumnRenamed("vec_id", "query_id")
    found = search(neighbour_graph(units), units, asked.select(F.col("node").alias("query")).distinct())

    # Of equal vectors, the k + 1 smallest ids are enough for any query.
    few = members.withColumn("n", F.row_number().over(W.Window.partitionBy("node").orderBy("vec_id"))).where(F.col("n") <= k + 1).drop("n")
    closest = W.Window.partitionBy("query").orderBy(F.desc("score"), "near")
    found = found.withColumn("n", F.row_number().over(closest)).where(F.col("n") <= 4 * k + 4)
    pairs = found.join(nodes.select(F.col("node").alias("query"), F.col("embedding").alias("a")), "query").join(
        nodes.select(F.col("node").alias("near"), F.col("embedding").alias("b")), "near")
    product = lambda x, y: F.aggregate(F.zip_with(x, y, lambda u, v: u.cast("double") * v.cast("double")), F.lit(0.0), lambda s, v: s + v)
    exact = pairs.select("query", "near", (product("a", "b") / (F.sqrt(product("a", "a")) * F.sqrt(product("b", "b")))).alias("score"))
    ranked = asked.join(exact, asked["node"] == exact["query"]).select("query_id", "near", "score").join(
        few, F.col("near") == few["node"]).where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(W.Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return ranked.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
