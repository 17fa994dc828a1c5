"""Documents that hold passages of benchmark items, found by winnowed fingerprints.

Of the word runs in every window of ``span`` words only the one with the smallest hash is kept, in
items and documents alike, so that a shared window always shares its kept run, the fingerprint:

1. Items become fingerprints, each with the windows that it stands for.
2. A bitmap of fixed size marks the fingerprints of all items. Documents are read once and keep
   only what it knows, which is little more than the real hits.
3. Spark joins both sides by fingerprint. A hit is extended to its windows, which must be equal as
   well, and overlapping windows become one span. With the window in the join key, a common
   fingerprint pairs no more rows than a rare one.

Items with fewer than ``span`` words are matched whole: there every run of their length is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from wardstat.llm.storage import read, stored
from wardstat.llm.words import batches, hash_words, runs_at, shingles

# Letters, digits and everything beyond ASCII make words; all other characters part them.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
# The bitmap of known fingerprints has this many groups of 32 bits.
BITMAP_GROUPS = 1 << 20

_WINDOW = T.StructType([T.StructField("print", T.LongType()), T.StructField("window", T.LongType()),
                        T.StructField("start", T.LongType()), T.StructField("size", T.IntegerType())])


def _known(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    group = bitmap[((prints >> np.uint64(5)) % np.uint64(BITMAP_GROUPS)).astype(np.int64)]
    return (group >> (prints & np.uint64(31)).astype(np.uint32)) & 1 == 1


def winnowed(hashes: np.ndarray, rows: np.ndarray, span: int, bitmap: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Row, first word, fingerprint and hash of every window of ``span`` words.

    The words of row ``i`` are ``hashes[rows[i]:rows[i + 1]]``. A window's fingerprint is the last
    smallest of its runs of half its length. With ``bitmap``, only known fingerprints are returned.
    """
    size = (span + 1) // 2
    most = span - size  # runs of a window beside its fingerprint
    runs = shingles(hashes, size) if len(hashes) >= size else hashes[:0]
    row_of = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[: len(runs)]
    inside = np.arange(size, len(runs) + size) <= rows[1:][row_of]
    at = np.flatnonzero(inside if bitmap is None else inside & _known(bitmap, runs))
    first, last = rows[row_of[at]], rows[row_of[at] + 1] - size
    left, right = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for k in range(1, most + 1):
        before, after = np.maximum(at - k, 0), np.minimum(at + k, len(runs) - 1)
        left += (left == k - 1) & (at - k >= first) & (runs[before] >= runs[at])
        right += (right == k - 1) & (at + k <= last) & (runs[after] > runs[at])
    count = np.maximum(left + right - most + 1, 0)
    ends = np.cumsum(count)
    start = np.repeat(at - left, count) + np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)
    row = row_of[np.repeat(at, count)]
    return row, start - rows[row], runs[np.repeat(at, count)], runs_at(hashes, start, span)


def _whole_runs(hashes: np.ndarray, rows: np.ndarray, size: int, bitmap: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Like :func:`winnowed`, for items of ``size`` words: every known run, or whole rows only."""
    length = np.diff(rows)
    if bitmap is None:
        start = rows[:-1][length == size]
    else:
        runs = shingles(hashes, size) if len(hashes) >= size else hashes[:0]
        row_of = np.repeat(np.arange(len(length)), length)[: len(runs)]
        start = np.flatnonzero((np.arange(size, len(runs) + size) <= rows[1:][row_of]) & _known(bitmap, runs))
    row = np.searchsorted(rows, start, "right") - 1
    value = runs_at(hashes, start, size)
    return row, start - rows[row], value, value


def _with_windows(texts: DataFrame, span: int, short: list[int], bitmap: np.ndarray | None) -> DataFrame:
    """Replaces ``text`` by ``n_words`` and its ``windows``; with ``bitmap``, by the known ones."""
    kept = [f for f in texts.schema.fields if f.name != "text"]

    def work(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text", 4 << 20):
            words = hash_words(batch["text"], WORD_BYTES)
            found = [(*winnowed(words.hashes, words.rows, span, bitmap), span)]
            found += [(*_whole_runs(words.hashes, words.rows, size, bitmap), size) for size in short]
            row, start, value, window = (np.concatenate(x) for x in list(zip(*found, strict=True))[:4])
            size = np.repeat([f[4] for f in found], [len(f[0]) for f in found])
            order = np.argsort(row, kind="stable")
            windows = pa.StructArray.from_arrays(
                [pa.array(value[order].view(np.int64)), pa.array(window[order].view(np.int64)), pa.array(start[order], pa.int64()),
                 pa.array(size[order], pa.int32())], names=_WINDOW.names)
            ends = pa.array(np.searchsorted(row[order], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), pa.array(np.diff(words.rows), pa.int64()), pa.ListArray.from_arrays(ends, windows)],
                names=[*(f.name for f in kept), "n_words", "windows"])

    return texts.mapInArrow(work, T.StructType([*kept, T.StructField("n_words", T.LongType()),
                                                T.StructField("windows", T.ArrayType(_WINDOW))]))


def _bitmap(prints: DataFrame) -> np.ndarray:
    """Marks the fingerprints of a table; its size is fixed, whatever their number."""
    bit = F.expr("shiftleft(1L, CAST(print & 31 AS INT))")
    groups = prints.groupBy(F.pmod(F.shiftrightunsigned("print", 5), F.lit(BITMAP_GROUPS)).alias("place")).agg(
        F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_GROUPS, np.uint32)
    bitmap[groups["place"].to_numpy()] = groups["bits"].to_numpy().astype(np.uint32)
    return bitmap


def benchmark_overlap(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """Finds the words of ``docs`` (``text``) that lie in passages of ``items`` (``item_id``, ``text``).

    A passage is ``span`` consecutive words of an item, or a whole item of fewer words. Returns every
    row of ``docs`` without its text, and with

    - ``n_words``, and ``n_hit``: how many of them lie in a passage;
    - ``spans``: the hit places as ``start`` and ``end`` word numbers, merged and in order;
    - ``item_ids``: the ids of all items with a passage in the document, in ascending order as texts.

    NULL, empty and wordless texts have no passages and no hits. Rows with equal ids count each for
    itself; items without an id cause hits but aren't listed. Existing columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "n_words", "n_hit", "spans", "item_ids")]
    prints = stored(_with_windows(items.select("item_id", "text"), span, list(range(1, span)), None)
                    .select("item_id", F.inline("windows")).drop("start").distinct(), "item-windows")
    short = [r["size"] for r in prints.where(F.col("size") < span).select("size").distinct().collect()]

    texts = docs.select(F.struct(*kept).alias("row"), "text")
    texts = stored(_with_windows(texts, span, short, _bitmap(prints)).withColumn("key", F.monotonically_increasing_id()), "documents")

    window = ["print", "window", "size"]
    hits = stored(texts.select("key", F.inline("windows")).join(prints.select(window).distinct(), window), "hits")
    end = F.col("start") + F.col("size")
    in_order = W.Window.partitionBy("key").orderBy("start", "size")
    before = F.max(end).over(in_order.rowsBetween(W.Window.unboundedPreceding, -1))
    spans = (
        hits.select("key", "start", "size", end.alias("end"), F.when(F.col("start") <= before, 0).otherwise(1).alias("opens"))
        .withColumn("span", F.sum("opens").over(in_order.rowsBetween(W.Window.unboundedPreceding, 0)))
        .groupBy("key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    found = hits.select("key", *window).distinct().join(prints, window).groupBy("key").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    result = texts.select("key", "row", "n_words").join(spans, "key", "left").join(found, "key", "left")
    return result.select(
        *(F.col("row")[c].alias(c) for c in kept), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of ten words of the benchmark, and of which items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read(spark, tables_dir, "benchmark").select("item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
