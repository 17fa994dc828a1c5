"""Token files: documents as token ids in grammar-compressed shards.

A token file is a Parquet table with one row per shard, so that any file system Spark
writes to can hold it and half-written tasks leave nothing behind. A shard holds whole
documents in ascending ``doc_id``:

- ``part``, ``shard``: the range of documents a task wrote, and the shard's number in it;
- ``n_tokens``: ids in the shard, end ids included;
- ``base``: symbols below it are token ids, symbol ``base + i`` stands for pair ``i``;
- ``rules``: the pairs, two symbols each;
- ``sizes``: how many ids each pair stands for;
- ``symbols``: the compressed documents, one after the other;
- ``doc_ids`` (64 bits; ``doc_nulls`` marks missing ones) and ``doc_ends`` (64 bits): each
  document's id and the end of its symbols. No pair spans two documents, so a document can
  be read without the rest of its shard.

Numbers are little-endian and unsigned, of 32 bits unless stated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from wardstat.llm.storage import read, shared_folder
from wardstat.llm.tokens import encoder, load_tokenizer, tokenizer_path
from wardstat.llm.words import batches

SHARDS = T.StructType(
    [T.StructField("part", T.IntegerType()), T.StructField("shard", T.IntegerType()),
     T.StructField("n_tokens", T.LongType()), T.StructField("base", T.LongType())]
    + [T.StructField(name, T.BinaryType()) for name in
       ("rules", "sizes", "symbols", "doc_ids", "doc_nulls", "doc_ends")]
)
DOCUMENTS = "part int, shard int, place int, doc_id long, start long, n_tokens long, ids binary"

# A pair gets a rule if it occurs this often in a shard; a pass replaces all such pairs.
LEAST_COUNT = 16
PASSES = 12
_BUCKETS = 1 << 20


def _pairs(symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that start a frequent pair, the pair of each, and the frequent pairs."""
    key = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    bucket = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).view(np.int64)
    inside = ~last[:-1]
    often = np.bincount(bucket[inside], minlength=_BUCKETS) >= LEAST_COUNT
    at = np.flatnonzero(inside & often[bucket])
    coded = pa.array(key[at]).dictionary_encode()
    pairs, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    kept = np.flatnonzero(np.bincount(which, minlength=len(pairs)) >= LEAST_COUNT)
    kept = kept[np.argsort(pairs[kept])]
    number = np.full(len(pairs), -1)
    number[kept] = np.arange(len(kept))
    number = number[which]
    return at[number >= 0], number[number >= 0], pairs[kept]


def compress(ids: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray | int]:
    """Replaces frequent pairs of symbols by new symbols until few frequent ones are left.

    ``ends`` holds the end of each document in ``ids``; no pair spans two documents. Where
    frequent pairs overlap, the more frequent one is replaced.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    base = int(symbols.max(initial=0)) + 1
    rules, sizes = np.empty((0, 2), np.uint32), np.empty(0, np.uint32)
    for _ in range(PASSES):
        if len(symbols) < 2:
            break
        at, pair, pairs = _pairs(symbols, last)
        if not len(pairs):
            break
        count = np.bincount(pair, minlength=len(pairs))
        # In a run of one symbol the same pair starts everywhere; take every second place.
        new_run = np.ones(len(at), bool)
        new_run[1:] = (at[1:] != at[:-1] + 1) | (pair[1:] != pair[:-1])
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        second = (np.arange(len(at)) - run_start) % 2 == 1
        at, pair = at[~second], pair[~second]
        # A place wins over its neighbours if its pair is more frequent.
        rank = np.zeros(len(symbols) + 2, np.int64)
        rank[at + 1] = count[pair] * len(pairs) + len(pairs) - pair
        here = rank[at + 1]
        wins = (here > rank[at]) & (here >= rank[at + 2])
        at, pair = at[wins], pair[wins]
        wanted = np.bincount(pair, minlength=len(pairs)) > 0
        used, pair = np.flatnonzero(wanted), (np.cumsum(wanted) - 1)[pair]
        if not len(used):
            break
        left, right = (pairs[used] >> np.uint64(32)).astype(np.uint32), pairs[used].astype(np.uint32)
        known = np.concatenate([np.ones(base, np.uint32), sizes])
        symbols[at] = (base + len(rules) + pair).astype(np.uint32)
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules = np.concatenate([rules, np.stack([left, right], axis=1)])
        sizes = np.concatenate([sizes, known[left] + known[right]])
    return {"base": base, "rules": rules, "sizes": sizes, "symbols": symbols, "doc_ends": np.flatnonzero(last) + 1}


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= base)):
        pair = rules[symbols[at] - base]
        width = np.ones(len(symbols), np.int64)
        width[at] = 2
        to = np.cumsum(width) - width
        wider = np.empty(int(width.sum()), np.uint32)
        wider[to] = symbols
        wider[to[at]], wider[to[at] + 1] = pair[:, 0], pair[:, 1]
        symbols = wider
    return symbols


def read_document(shard: dict, place: int) -> np.ndarray:
    """Decodes one document of a shard row without touching the other documents."""
    ends = np.frombuffer(shard["doc_ends"], "<u8")
    symbols = np.frombuffer(shard["symbols"], "<u4")[int(ends[place - 1]) if place else 0 : int(ends[place])]
    return expand(symbols, shard["base"], np.frombuffer(shard["rules"], "<u4").reshape(-1, 2))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_tokens: int = 1 << 20) -> None:
    """Encodes ``docs`` (``doc_id``, ``text``) and writes them as token files to ``path``.

    Every document is followed by ``end_id``; a NULL or empty text is just that. Shards
    get whole documents, ``shard_tokens`` ids or more only for the last one's sake. A NULL
    ``doc_id`` sorts first, repeated ones are kept as they are, other columns are ignored.
    """
    tokenizer_json = load_tokenizer(tokenizer)

    def shard_rows(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer_json).encode
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def shard() -> pa.RecordBatch:
            sizes = np.concatenate([np.diff(ends) for _, ends, _ in held])
            made = compress(np.concatenate([ids for ids, _, _ in held]), np.cumsum(sizes))
            keys = pa.concat_arrays([keys for _, _, keys in held])
            made |= {"doc_ids": keys.fill_null(0).to_numpy(), "doc_nulls": keys.is_null().to_numpy(zero_copy_only=False)}
            wide = {"doc_ids": "<i8", "doc_ends": "<u8", "doc_nulls": "u1"}
            data = [pa.array([made[f.name].astype(wide.get(f.name, "<u4")).tobytes()], pa.binary()) for f in SHARDS[4:]]
            first = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([int(sizes.sum())], pa.int64()), pa.array([made["base"]], pa.int64())]
            return pa.RecordBatch.from_arrays([*first, *data], names=SHARDS.names)

        for batch in batches(rows, "text", most=4 << 20):
            ids, ends = encode(batch["text"], end_id)
            held.append((ids, ends, batch["doc_id"].cast(pa.int64())))
            if sum(len(x) for x, _, _ in held) >= shard_tokens:
                yield shard()
                number += 1
                held.clear()
        if held:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shard_rows, SHARDS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads token files back, one row per document.

    ``start`` counts the ids before the document in its shard, ``place`` the documents, and
    ``ids`` holds its token ids as little-endian unsigned 32-bit integers.
    """

    def documents(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for shard in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                rules, symbols = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), np.frombuffer(shard["symbols"], "<u4")
                sizes = np.concatenate([np.ones(shard["base"], np.int64), np.frombuffer(shard["sizes"], "<u4")])
                ends = np.cumsum(sizes[symbols])[np.frombuffer(shard["doc_ends"], "<u8").astype(np.int64) - 1]
                starts = np.concatenate([[0], ends[:-1]])
                keys = pa.array(np.frombuffer(shard["doc_ids"], "<i8"), mask=np.frombuffer(shard["doc_nulls"], "u1").astype(bool))
                ids = expand(symbols, shard["base"], rules)
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends, strict=True)]
                n = len(texts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, shard["part"], np.int32)), pa.array(np.full(n, shard["shard"], np.int32)),
                    pa.array(np.arange(n, dtype=np.int32)), keys, pa.array(starts), pa.array(ends - starts),
                    pa.array(texts, pa.binary()),
                ], names=["part", "shard", "place", "doc_id", "start", "n_tokens", "ids"])

    return spark.read.schema(SHARDS).parquet(path).mapInArrow(documents, DOCUMENTS)


def with_corpus_start(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """Makes ``start`` count the ids before each document in all of the token files."""
    shards = spark.read.schema(SHARDS).parquet(path).select("part", "shard", "n_tokens")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before_part = parts.select("part", (F.sum("n").over(W.Window.orderBy("part")) - F.col("n")).alias("before_part"))
    earlier = F.sum("n_tokens").over(W.Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    before = shards.withColumn("before", earlier).join(before_part, "part").drop("n_tokens")
    return documents.join(before, ["part", "shard"]).withColumn("start", F.col("start") + F.col("before") + F.col("before_part"))


def token_file_contents(spark: SparkSession, tables_dir: str, end_id: int = 1, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and lists what the files hold, by checksum."""
    path = shared_folder(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id)
    held = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_corpus_start(spark, path, held).select("doc_id", "start", "n_tokens", "ids_crc32")
