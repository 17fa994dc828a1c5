"""Word n-gram language model with deleted interpolation.

The probability of a word after another mixes the maximum-likelihood estimates of the word
pair and of the word alone with a share for unknown words. The mixture depends on how often
the first word was seen; its weights come from expectation-maximisation on counts from which
each token itself is deleted.

Documents travel in blocks, as numbers. A block sends the hashes of its distinct words and
pairs to the tasks that count them over the corpus, and is stored once with the counts that
come back. So only distinct words and pairs move, whatever word is common, and learning the
weights and scoring read the stored counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.storage import read, stored
from wardstat.llm.toxicity import held_out
from wardstat.llm.vectors import runs
from wardstat.llm.words import batches, hash_words, mix

BLOCK_BYTES = 12 << 20
# Hash of the end of a text, which also stands before its first word.
END = np.uint64(0x5851F42D4C957F2D)
FREQUENCIES = 40
# Blocks for which there is one counting task, so that its share of the corpus fits in memory.
BLOCKS_PER_TASK = 3
SEEN = "doc_ids array<long>, learn binary, ends binary, word binary, pair binary, known long, learned long"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed: all lowest bytes first, then all second ones and so on."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Rising unsigned 64-bit numbers, as steps."""
    return _pack(np.diff(keys, prepend=np.uint64(0)).view(np.int64))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data).view(np.uint64), dtype=np.uint64)


def _coded(docs: DataFrame) -> DataFrame:
    """Blocks of documents (``doc_id``, ``text``, ``learn``): distinct word hashes and their numbers."""

    def code(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text", most=BLOCK_BYTES):
            words = hash_words(batch["text"])
            ends = words.rows[1:] + np.arange(1, len(words.rows))
            hashes = np.full(int(ends[-1]), END)
            inside = np.ones(len(hashes), bool)
            inside[ends - 1] = False
            hashes[inside] = words.hashes
            vocabulary, codes = np.unique(hashes, return_inverse=True)
            learn = batch["learn"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                *(pa.array([x], pa.binary()) for x in (_pack(learn), _pack(ends), _pack_keys(vocabulary), _pack(codes)))],
                names=["doc_ids", "learn", "ends", "vocabulary", "codes"])

    return docs.mapInArrow(code, "doc_ids array<long>, learn binary, ends binary, vocabulary binary, codes binary").withColumn(
        "block", F.monotonically_increasing_id())


class Block:
    """A block's tokens, and its distinct words and pairs with the numbers of them that the tokens have."""

    def __init__(self, row: dict):
        self.ends, codes = _unpack(row["ends"]), _unpack(row["codes"])
        self.learned = np.repeat(_unpack(row["learn"]), np.diff(self.ends, prepend=0)).astype(bool)
        words = _unpack_keys(row["vocabulary"])
        hashes = words[codes]
        before = np.concatenate([[END], hashes[:-1]])
        pairs, pair_codes = np.unique(mix(before * np.uint64(3) + hashes), return_inverse=True)
        self.keys, self.codes = (words, pairs), (codes, pair_codes)


def _counts(blocks: DataFrame, tasks: int) -> DataFrame:
    """Corpus counts of each block's words and pairs; ``task`` is even for words and odd for pairs.

    A counting task gets a range of the hashes. ``known`` adds up to the number of distinct words.
    """
    bounds = np.array([(i << 64) // tasks for i in range(1, tasks)], np.uint64)

    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in rows for r in batch.to_pylist()):
            found = Block(row)
            for kind, (keys, codes) in enumerate(zip(found.keys, found.codes, strict=True)):
                counts = np.bincount(codes[found.learned], minlength=len(keys))
                cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
                sent = [(2 * i + kind, row["block"], _pack_keys(keys[a:b]), _pack(counts[a:b]))
                        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*sent, strict=True)], names=["task", "block", "keys", "counts"])

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(rows, "task", 1 << 30):
            sent, n = [_unpack_keys(x) for x in run["keys"].to_pylist()], run.num_rows
            keys, which = np.unique(np.concatenate(sent), return_inverse=True)
            # Sums of whole numbers below 2**53 are exact in doubles.
            total = np.bincount(which, np.concatenate([_unpack(x) for x in run["counts"].to_pylist()]), len(keys)).astype(np.int64)
            cuts = np.cumsum([0, *map(len, sent)])
            known = 0 if run["task"][0].as_py() % 2 else int((total > 0).sum())
            yield pa.RecordBatch.from_arrays([
                run["task"].combine_chunks(), run["block"].combine_chunks(),
                pa.array([_pack(total[which[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                pa.array([known] + [0] * (n - 1), pa.int64())], names=["task", "block", "counts", "known"])

    sent = blocks.mapInArrow(send, "task long, block long, keys binary, counts binary")
    return sent.repartition(tasks, "task").sortWithinPartitions("task").mapInArrow(count, "task long, block long, counts binary, known long")


def _seen(block: pa.Table, answers: pa.Table) -> pa.Table:
    """A block with the corpus counts of each token's word and pair."""
    row, answers = block.to_pylist()[0], answers.sort_by("task").to_pylist()
    found = Block(row)
    word, pair = (np.concatenate([_unpack(r["counts"]) for r in answers if r["task"] % 2 == kind])[found.codes[kind]] for kind in (0, 1))
    return pa.table({
        "doc_ids": pa.array([row["doc_ids"]], pa.list_(pa.int64())), "learn": [row["learn"]], "ends": [row["ends"]], "word": [_pack(word)], "pair": [_pack(pair)],
        "known": pa.array([sum(r["known"] for r in answers)], pa.int64()), "learned": pa.array([int(found.learned.sum())], pa.int64())})


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the texts of a block end, and counts of each token's word, the word before and the pair."""
    word = _unpack(row["word"])
    # Before the first word of a text stands the end of another, also for the first text.
    return _unpack(row["ends"]), word, np.concatenate([word[-1:], word[:-1]]), _unpack(row["pair"])


def _frequency(count: np.ndarray) -> np.ndarray:
    """Bucket of a context: 0 if it was never seen, else one more than the power of two below."""
    return np.where(count > 0, np.log2(np.maximum(count, 1)).astype(np.int64) + 1, 0)


def fit_weights(events: list[tuple[int, float, float, int, int]], steps: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, unknown) of each context frequency by expectation-maximisation.

    An event has the context's frequency bucket, the two estimates, whether the word is
    unknown, and how often it occurred. One event of each kind is added to every bucket.
    """
    weights = np.full((FREQUENCIES, 3), 1 / 3)
    for bucket in range(FREQUENCIES):
        own = np.array([e[1:] for e in events if e[0] == bucket], np.float64).reshape(-1, 4)
        for _ in range(steps):
            parts = own[:, :3] * weights[bucket]
            share = parts / np.maximum(parts.sum(axis=1, keepdims=True), 1e-300)
            got = (share * own[:, 3:]).sum(axis=0) + [float(bucket > 0), 1, 1]
            weights[bucket] = got / got.sum()
    return weights


def score_texts(docs: DataFrame, learn: object) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``).

    The model learns from rows that meet the condition ``learn``. Each text is its words,
    A-Z lower-cased, and one end. Unknown words count as one word. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (words
    alone, with half a count added to each) and ``score``. A NULL or empty text is only an end.
    Every row is scored by its own text, also where ``doc_id`` is missing or repeated.
    """
    blocks = stored(_coded(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))), "lm-blocks")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = _counts(blocks, max(partitions, blocks.count() // BLOCKS_PER_TASK, 1))
    seen = stored(blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_seen, SEEN), "lm-counts")
    types, tokens = (n or 0 for n in seen.agg(F.sum("known"), F.sum("learned")).first())

    def events(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log = lambda a, b: np.where(a > 0, np.round(20 * np.log10(np.maximum(a, 1) / np.maximum(b, 1))), 1).astype(np.int64)
        for row in (r for batch in rows for r in batch.to_pylist()):
            ends, *found = _tokens(row)
            learned = np.repeat(_unpack(row["learn"]), np.diff(ends, prepend=0)).astype(bool)
            word, before, pair = (x[learned] - 1 for x in found)  # without the token itself
            # One number for the three parts: buckets are below 40, logarithms between -400 and 1.
            kinds, times = np.unique((_frequency(before) * 1000 - log(pair, before)) * 1000 - log(word, np.int64(tokens - 1)), return_counts=True)
            rest, word = np.divmod(kinds + 1001, 1000)
            bucket, pair = np.divmod(rest, 1000)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, 1 - pair, 1 - word, times)], names=["bucket", "pair", "word", "n"])

    # Counts are rounded to few kinds of events, so the table stays small whatever the corpus size.
    kinds = seen.select("learn", "ends", "word", "pair").mapInArrow(events, "bucket long, pair long, word long, n long").groupBy(
        "bucket", "pair", "word").agg(F.sum("n").alias("n")).collect()
    estimate = lambda log: 0.0 if log == 1 else 10 ** (log / 20)
    weights = fit_weights([(r["bucket"], estimate(r["pair"]), estimate(r["word"]), int(r["word"] == 1), r["n"]) for r in kinds])

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in rows for r in batch.to_pylist()):
            ends, word, before, pair = _tokens(row)
            starts, mixed = np.concatenate([[0], ends[:-1]]), weights[_frequency(before)]
            chance = mixed[:, 0] * pair / np.maximum(before, 1) + mixed[:, 1] * word / max(tokens, 1) + mixed[:, 2] * (word == 0)
            base = np.log10((word + 0.5) / (tokens + 0.5 * (types + 1)))
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(ends - starts), pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return seen.select("doc_ids", "ends", "word", "pair").mapInArrow(score, SCORES).withColumn("train_tokens", F.lit(tokens).cast("long")).select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents with a model learned from four fifths of them."""
    scored = score_texts(read(spark, tables_dir, "documents"), ~held_out("doc_id", 5))
    return scored.select("doc_id", held_out("doc_id", 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
