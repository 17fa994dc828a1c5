"""Packs tokenized documents into fixed-length training sequences with best-two-fit.

Documents of the same length are interchangeable, so the packing is planned on the number
of documents of each length, a table no longer than a sequence whatever the corpus size.
Each task numbers its own documents of a length while it tokenizes them; the numbers of
earlier tasks are added and the places looked up in the plan, so no token ids are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from wardstat.llm.storage import read, stored
from wardstat.llm.tokens import count_up, encoder, load_tokenizer, tokenizer_path
from wardstat.llm.words import batches

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("task", T.IntegerType()),
    T.StructField("number", T.LongType()),
])
PLAN = "length int, first long, last long, per_sequence long, first_sequence long, first_offset long"


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, in pieces of at most ``size``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a NULL text is
    empty. Only documents longer than ``size`` are cut: their first piece takes what full
    pieces leave over. ``ids`` holds little-endian unsigned 32-bit integers. ``tokenizer``
    is the path of a tokenizers file. ``number`` counts the pieces of a length in a ``task``.
    """
    tokenizer_json = load_tokenizer(tokenizer)

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer_json).encode, TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches(rows, "text"):
            ids, ends = encode(batch["text"], end_id)
            whole = np.diff(ends)
            first = (whole - 1) % size + 1
            count = (whole - first) // size + 1
            row = np.repeat(np.arange(len(whole)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = np.where(piece > 0, first[row] + (piece - 1) * size, 0)
            length = np.where(piece > 0, size, first[row])
            order = np.argsort(length, kind="stable")
            number, many = np.empty(len(length), np.int64), np.bincount(length, minlength=size + 1)
            number[order] = count_up(many) + np.repeat(seen, many)
            seen += many
            bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int64) * 4
            data = pa.Array.from_buffers(pa.large_binary(), len(row), [
                None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()).take(pa.array(row)), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()), data.cast(pa.binary()),
                pa.array(np.full(len(row), task), pa.int32()), pa.array(number),
            ], names=PIECES.names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plans sequences of ``size`` for ``counts`` pieces of each length.

    A sequence is filled greedily with the longest pieces that fit. Then its smallest
    piece gives way to the two unplaced pieces that fill the widened gap best, if they
    fill it better than that piece did. As many sequences as the counts allow get the same
    lengths. A row says that pieces number ``first`` to ``last`` of ``length`` go to
    sequences from ``first_sequence`` on, ``per_sequence`` to each, from ``first_offset``.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, sequence, plan = np.zeros_like(left), 0, []
    while left.any():
        gap, chosen, free = size, [], left.copy()
        while gap and len(fits := np.flatnonzero(free[: gap + 1])):
            chosen.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= int(fits[-1])
        if gap:
            smallest, room, best = chosen[-1], gap + chosen[-1], (0, 0)
            lengths = np.flatnonzero(free[:room])
            for a in lengths[::-1]:
                if 2 * a < sum(best):
                    break
                partner = lengths[: np.searchsorted(lengths, min(a, room - a), "right")]
                if len(partner) and partner[-1] == a and free[a] < 2:
                    partner = partner[:-1]
                if len(partner) and a + partner[-1] > sum(best):
                    best = (int(a), int(partner[-1]))
            if sum(best) > smallest:
                chosen = [*chosen[:-1], *best]
        each = {length: chosen.count(length) for length in sorted(set(chosen), reverse=True)}
        times = int(min(left[length] // n for length, n in each.items()))
        offset = 0
        for length, n in each.items():
            at = int(used[length])
            plan.append((length, at, at + n * times - 1, n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return plan


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``size``.

    ``pieces`` should be a stored table, as it is read twice. Its ``task`` and ``number`` tell
    pieces of one length apart and are left out of the result; other columns stay. Offsets in
    a sequence run from 0 without gaps. Pieces outside that range of lengths are an error, and an
    empty table gives an empty one.
    """
    spark = pieces.sparkSession
    counts = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("_n")), "piece-counts")
    of_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(length is None or not 1 <= length <= size for length in of_length):
        raise ValueError(f"pieces must have 1 to {size} tokens")
    earlier = F.sum("_n").over(W.Window.partitionBy("length").orderBy("task")) - F.col("_n")
    numbered = pieces.join(counts.select("length", "task", earlier.alias("_before")), ["length", "task"])
    numbered = numbered.withColumn("_number", F.col("number") + F.col("_before"))
    plan = spark.createDataFrame(plan_sequences(of_length, size), PLAN).withColumnRenamed("length", "_length")
    place = F.col("_number") - F.col("first")
    return (
        numbered.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & F.col("_number").between(F.col("first"), F.col("last")))
        .select(
            *(c for c in pieces.columns if c not in ("task", "number")),
            (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and all its ``ids`` in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(
        F.unhex(F.array_join(F.transform(parts, lambda part: part["ids"]), "")).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str, size: int = 1024, end_id: int = 2,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, told by a checksum of its ids."""
    packed = pack_documents(read(spark, tables_dir, "documents"), size, end_id, tokenizer_dir)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_documents(docs: DataFrame, size: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenizes and packs ``docs``: the ``ids`` of each piece and their place in a sequence."""
    pieces = tokenized_pieces(docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id, size)
    return pack(stored(pieces, "pieces"), size)
