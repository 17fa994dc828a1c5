"""Exact Jaccard join of documents on their word shingles.

Two documents link when the sets of their distinct shingles are similar enough. The join
loses no link and needs no pair list:

1. Documents with equal sets form a class and go on as one.
2. Sets fall into size bands. A band deals the shingles into so many parts that two similar
   sets must agree on whole parts. Each set names as many of its parts, largest first, as it
   takes to be sure of a common one, and sets that name the same part join a cluster.
3. A cluster is cut into tiles by size. In a tile, hashed bitmaps bound the overlap of two
   sets from above; only pairs that may still link get an exact intersection, and only
   while they aren't connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from wardstat.llm.components import connected_components
from wardstat.llm.storage import read, split_by_keys, stored
from wardstat.llm.words import batches, hash_words, mix, shingles

# Shingles in a block of a tile, and bits of the bitmap that stands for a set.
BLOCK_SHINGLES = 300_000
BITMAP_BITS = 2048


@lru_cache(maxsize=64)
def _bands(agree: int, of: int) -> np.ndarray:
    """First set size of each band. Similar sets lie in the same or in adjacent bands."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(max(first[-1] + 1, -(-first[-1] * of**4 // agree**4)))
    return np.array(first)


def _most_apart(a: int, b: int, agree: int, of: int) -> int:
    """The most shingles by which linked sets of sizes ``a`` and ``b`` can differ."""
    return (a + b) * (of - agree) // (of + agree)


def part_names(shingle_set: np.ndarray, agree: int, of: int) -> np.ndarray:
    """The parts by which a set of distinct shingles finds every set it may link with."""
    n, bands = len(shingle_set), _bands(agree, of)
    band, partner, names = int(np.searchsorted(bands, n, "right")), n * of // agree, []
    for k in (band, band + 1):
        largest = int(bands[k]) - 1
        if k > band and partner < bands[band]:
            break
        parts = _most_apart(largest, largest, agree, of) + 1
        parts += parts // 3 if parts > 1 else 0  # spare ones, so that small parts go unnamed
        part = (shingle_set % np.uint64(parts)).astype(np.int64)
        total = np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
        np.add.at(total, part, mix(shingle_set))
        total = mix(total)
        order = np.lexsort((total, -np.bincount(part, minlength=parts)))
        names.append(total[order[: _most_apart(n, min(partner, largest), agree, of) + 1]])
    return np.concatenate(names)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    words = hash_words(batch["text"])
    for a, b in zip(words.rows[:-1], words.rows[1:], strict=True):
        yield np.unique(shingles(words.hashes[a:b], size))


def _key(shingle_set: np.ndarray) -> int:
    """Names a set by its content."""
    return int(mix(np.array([len(shingle_set)], np.uint64) + mix(shingle_set).sum(dtype=np.uint64)).view(np.int64)[0])


def _described(docs: DataFrame, size: int, agree: int, of: int) -> DataFrame:
    def describe(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named: set[int] = set()
        for batch in batches(rows, "text"):
            counts, keys, names = [], [], []
            for found in _sets(batch, size):
                key = _key(found) if len(found) else None
                counts.append(len(found))
                keys.append(key)
                names.append(None if key is None or key in named else part_names(found, agree, of).view(np.int64))
                named.add(key)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                pa.array(names, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set", "parts"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set long, parts array<long>")


def _tiled(members: DataFrame, agree: int, of: int) -> DataFrame:
    """Gives each member (``cluster``, ``set``, ``n_shingles``) the ``tiles`` it is compared in."""
    cell = F.floor(F.log("n_shingles") / F.lit(1.001 * np.log(of / agree)))
    whole = members.groupBy("cluster").agg(F.sum("n_shingles").alias("all"))
    members = members.join(whole, "cluster").withColumn(
        "cell", F.when(F.col("all") > BLOCK_SHINGLES, cell).otherwise(F.lit(-9)))
    order = W.Window.partitionBy("cluster").orderBy("cell")
    blocks = members.groupBy("cluster", "cell").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    beside = lambda step: F.when(
        F.lag("cell", -step).over(order) == F.col("cell") + step, F.lag("blocks", -step).over(order)).otherwise(0)
    blocks = blocks.withColumns({"below": beside(-1), "above": beside(1)})
    numbers = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).otherwise(F.array().cast("array<long>"))
    block = F.pmod(F.xxhash64("set"), F.col("blocks"))
    tile = lambda cell, i, j, wide: F.xxhash64("cluster", cell, i, j, F.lit(wide))
    return members.join(blocks, ["cluster", "cell"]).withColumn("block", block).select("set", "n_shingles", F.concat(
        F.transform(numbers("blocks"), lambda j: tile(F.col("cell"), F.least("block", j), F.greatest("block", j), 0)),
        F.transform(numbers("above"), lambda j: tile(F.col("cell"), F.col("block"), j, 1)),
        F.transform(numbers("below"), lambda j: tile(F.col("cell") - 1, j, F.col("block"), 1)),
    ).alias("tiles"))


def links_in_tile(keys: np.ndarray, sets: list[np.ndarray], agree: int, of: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile which links connect."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    keys, sets = keys[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    # A bit tells whether an odd number of shingles fall on it, so no more bits than
    # shingles can differ between two sets.
    bits = np.stack([np.packbits(np.bincount((s % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS) % 2 == 1)
                     for s in sets]).view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        end = int(np.searchsorted(sizes, sizes[i] * of // agree, "right"))
        apart = np.bitwise_count(bits[i + 1 : end] ^ bits[i]).sum(axis=1, dtype=np.int64)
        for j in np.flatnonzero(apart * (of + agree) <= (sizes[i] + sizes[i + 1 : end]) * (of - agree)) + i + 1:
            if group[i] == group[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if of * common >= agree * (sizes[i] + sizes[j] - common):
                links.append((int(keys[i]), int(keys[j])))
                group[group == group[j]] = group[i]
    return links


def _links(docs: DataFrame, members: DataFrame, size: int, agree: int, of: int) -> DataFrame:
    """Links between the classes of each cluster. ``members``: doc_id, set, tiles."""

    def gather(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            found = list(_sets(batch, size))
            same = pa.array([len(s) > 0 and _key(s) == k for s, k in zip(found, batch["set"].to_pylist(), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["set"], batch["tiles"], pa.array([s.tobytes() for s in found], pa.binary())],
                names=["set", "tiles", "shingles"]).filter(same)

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, {}
        def links() -> pa.RecordBatch:
            found = links_in_tile(np.array(list(held)), list(held.values()), agree, of) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
        for batch in rows:
            for at, key, data in zip(*(batch[c].to_pylist() for c in ("tile", "set", "shingles")), strict=True):
                if at != tile:
                    yield links()
                    tile, held = at, {}
                held[key] = np.frombuffer(data, np.uint64)
        yield links()

    texts, _ = split_by_keys(docs.select("doc_id", "text"), members, "doc_id")
    sets = texts.join(members, "doc_id").select("text", "set", "tiles").mapInArrow(
        gather, "set long, tiles array<long>, shingles binary")
    tiles = sets.select(F.explode("tiles").alias("tile"), "set", "shingles")
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, agree: int = 4, of: int = 5) -> DataFrame:
    """Groups documents whose sets of ``words``-word shingles have a similarity of ``agree / of``.

    Returns ``doc_id``, ``n_shingles`` (the size of the set) and ``component_id``: the
    smallest ``doc_id`` that links lead to, the document's own included. A text shorter than
    a shingle counts as one. Documents without words have no shingles and link with nothing.
    Rows that repeat a ``doc_id`` are each compared by their own text; a row without a
    ``doc_id`` gets the component of its text. Only ``doc_id`` and ``text`` are read.
    """
    described = stored(_described(docs, words, agree, of), "sets")
    classes = described.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    parts = described.where("parts is not null").select("set", F.explode("parts").alias("part"))
    first = F.min("set").over(W.Window.partitionBy("part"))
    clusters = connected_components(parts.select(F.col("set").alias("a"), first.alias("b")))
    members = clusters.select(F.col("node").alias("set"), F.col("component").alias("cluster")).join(classes, "set")
    members = stored(members.where("doc_id is not null"), "members")
    tiled = _tiled(members, agree, of).join(members.select("set", "doc_id"), "set").select("doc_id", "set", "tiles")
    linked = stored(connected_components(_links(docs, tiled, words, agree, of)), "linked")
    named = linked.join(members, linked["node"] == members["set"]).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = classes.join(linked.withColumnRenamed("node", "set"), "set", "left").join(named, "component", "left").select(
        "set", F.coalesce("component_id", "doc_id").alias("component_id"))
    return described.select("doc_id", "n_shingles", "set").join(of_class, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents that share 85 % of their four-word shingles."""
    return similar_documents(read(spark, tables_dir, "documents"), words=4, agree=85, of=100)
