"""Near-duplicate embeddings through cross-polytope hashing.

A vector is rotated pseudo-randomly (sign flips and fast Hadamard transforms) and hashed to
the axis it lies closest to. Two such hashes make a bucket; every vector also goes to the
bucket of its second choice. Vectors that meet in a bucket are compared exactly, and each
pair counts only in the first bucket that both share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.components import connected_components
from wardstat.llm.storage import read, stored
from wardstat.llm.vectors import matrix, runs, unit, usable

TABLES = 10
PROBES = 3
# A bucket with more vectors is cut into blocks, which are compared two by two.
BLOCK_VECTORS = 1500


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Applies a pseudo-random rotation to rows, padded with zeros to a power of two."""
    wide = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), wide))
    out[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    for _ in range(3):
        out *= random.choice([-1.0, 1.0], wide)
        step = 1
        while step < wide:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), wide)
            step *= 2
        out /= np.sqrt(wide)
    return out


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers of each row: for every table the nearest one, then the next best."""
    found = []
    for table in range(TABLES):
        best, cost = [], []
        for k in (0, 1):
            turned = rotate(vectors, 2 * table + k)
            order = np.argsort(-np.abs(turned), axis=1)[:, :2]
            value = np.take_along_axis(turned, order, axis=1)
            best.append(2 * order + (value > 0))
            cost.append(np.abs(value[:, 0]) - np.abs(value[:, 1]))
        first = cost[0] <= cost[1]  # the hash that is less sure changes first
        choices = [(0, 0), (1, 0), (0, 1)]
        for a, b in choices[:PROBES]:
            i, j = np.where(first, a, b), np.where(first, b, a)
            rows = np.arange(len(vectors))
            found.append((table << 48) + (best[0][rows, i] << 24) + best[1][rows, j])
    return np.stack(found, axis=1).astype(np.int64)


def links_in_block(keys: np.ndarray, counts: np.ndarray, vectors: np.ndarray, found: np.ndarray, block: np.ndarray,
                   bucket: int, least: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Linked vectors of each row that belong to ``bucket``, and links that connect them all."""
    links, total, group = [], np.zeros(len(keys), np.int64), np.arange(len(keys))
    tables = found.reshape(len(keys), TABLES, PROBES)
    two = len(set(block.tolist())) > 1
    for i in range(len(keys) - 1):
        near = np.flatnonzero(vectors[i + 1 :] @ vectors[i] >= least) + i + 1
        if two:
            near = near[block[near] != block[i]]
        if not len(near):
            continue
        common = np.where(tables[near][:, :, :, None] == tables[i][None, :, None, :], tables[near][:, :, :, None], np.iinfo(np.int64).max)
        near = near[common.reshape(len(near), -1).min(axis=1) == bucket]
        total[i] += counts[near].sum()
        total[near] += counts[i]
        for j in near[group[near] != group[i]]:
            if group[j] != group[i]:
                links.append((int(keys[i]), int(keys[j])))
                group[group == group[j]] = group[i]
    return total, links


def similar_vectors(vectors: DataFrame, least: float, within: str | None = None) -> DataFrame:
    """Links vectors whose cosine is at least ``least``, if their column ``within`` is equal.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns for every row ``vec_id``, ``n_links``
    (other rows linked directly), ``component_id`` (the smallest ``vec_id`` that links lead to,
    its own included) and ``kept``, which is true for that one. Vectors that are NULL, zero or
    hold NULL or non-finite components link with nothing, nor does a NULL in ``within``.
    Equal vectors are compared once; vectors of different lengths never link.
    """
    label = F.col(within).cast("string") if within else F.lit("")
    rows = vectors.select("vec_id", label.alias("label"), "embedding")
    key = F.xxhash64("label", "embedding")
    classes = usable(rows.where("label is not null")).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("n"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = np.diff(whole["embedding"].offsets.to_numpy())
            for size in np.unique(sizes):
                batch = whole.filter(pa.array(sizes == size))
                found = buckets(unit(matrix(batch["embedding"])))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "buckets"])

    nodes = stored(classes.mapInArrow(hashed, "label string, embedding array<float>, node long, n long, buckets array<long>"
                                      .replace("array<float>", classes.schema["embedding"].dataType.simpleString())), "vectors")
    spread = nodes.select("node", F.explode("buckets").alias("bucket"), F.xxhash64("label", F.size("embedding")).alias("apart"))
    full = spread.groupBy("apart", "bucket").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    tiles = spread.join(full, ["apart", "bucket"]).withColumn("block", block).select(
        "node", "apart", "bucket", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    tile = F.xxhash64("apart", "bucket", F.least("block", "other"), F.greatest("block", "other"))
    tiles = tiles.select("node", "bucket", "block", (F.col("block") == F.col("other")).alias("inner"), tile.alias("tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "tile", 1 << 30):
            run = run.combine_chunks()
            keys, counts, block = (run[c].to_numpy() for c in ("node", "n", "block"))
            found = run["buckets"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
            total, links = links_in_block(keys, counts, unit(matrix(run["embedding"].combine_chunks())), found, block, int(run["bucket"][0].as_py()), least)
            some = np.flatnonzero(total)
            nodes = np.concatenate([keys[some], np.array([a for a, _ in links], np.int64)])
            linked = pa.array([None] * len(some) + [b for _, b in links], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(nodes), linked, pa.array(np.concatenate([total[some], np.zeros(len(links), np.int64)]))],
                                             names=["node", "linked", "total"])

    compared = stored(tiles.join(nodes.drop("label"), "node").repartition("tile").sortWithinPartitions("tile").mapInArrow(
        compare, "node long, linked long, total long"), "vector-links")
    totals = compared.groupBy("node").agg(F.sum("total").alias("total"))
    components = connected_components(compared.where("linked is not null").select(F.col("node").alias("a"), F.col("linked").alias("b")))
    of_class = nodes.join(totals, "node", "left").join(components, "node", "left").select(
        key.alias("class"), (F.coalesce("total", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    usable_rows = usable(rows.where("label is not null")).select("vec_id", key.alias("class")).join(of_class, "class")
    unlinked = rows.select("vec_id").join(usable_rows.select("vec_id"), "vec_id", "left_anti")
    return usable_rows.select("vec_id", "n_links", F.col("component").alias("component_id")).union(
        unlinked.select("vec_id", F.lit(0).cast("long"), "vec_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups embeddings of the same label with a cosine of 0.93 or more."""
    return similar_vectors(read(spark, tables_dir, "embeddings"), 0.93, within="label")
