"""Toxicity of texts by compression distance.

One zstandard dictionary holds the words and word beginnings that set toxic texts apart, another the
common words of ordinary texts. How many more bytes of a word the toxic dictionary saves tells how toxic the word is.
A text is scored by its most toxic stretch, not by its average, so that one insult counts as much in
a long text as in a short one. The threshold for words and the scores of stretches are calibrated on
labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardstat.llm.storage import read, stored
from wardstat.llm.words import batches

# Bytes that follow every word and end both dictionaries: zstandard looks for no matches in
# the last bytes of its input and stores very short inputs as they are.
CARRIER = bytes([*range(33, 65), *range(91, 97), *range(123, 127)])
# Ordinary-looking shares of saved bytes from which a word may count as toxic.
WORD_THRESHOLDS = (0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7)
# Words in a stretch.
STRETCH = 50
# A telling word is in at least this many texts of its class, is this many times as frequent there as
# in other texts, and lies this many standard deviations above chance. Texts in which it follows
# the same word count once, so that copies of a text don't make its words telling.
LEAST_TEXTS, LEAST_RATIO, LEAST_DEVIATIONS = 5, 4, 5
DICTIONARY_WORDS = 4000
# Characters of the shortest beginning of a word, and beginnings of each word, that are considered.
SHORTEST, MOST_BEGINNINGS = 4, 8
CACHED_WORDS = 600_000


@dataclass
class ToxicityModel:
    """Dictionaries and calibration: texts with ``words[i]`` toxic words in a stretch have ``scores[i]``."""

    toxic: bytes
    ordinary: bytes
    threshold: float
    words: list[int]
    scores: list[float]


def _words(text: pa.Array) -> pa.ListArray:
    return pc.utf8_split_whitespace(pc.utf8_lower(text.cast(pa.large_string()).fill_null("")))


class WindowSavings:
    """Share of its bytes that the toxic dictionary saves on each word, kept for later words."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        import zstandard

        def compressor(data: bytes) -> zstandard.ZstdCompressor:
            trained = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(level=3, dict_data=trained, write_content_size=False, write_dict_id=False)

        self.toxic, self.ordinary = compressor(toxic), compressor(ordinary)
        self.words, self.saved = pa.array([], pa.large_string()), np.empty(0)

    def _saved(self, word: str) -> float:
        window = f" {word} ".encode()
        data = window + CARRIER
        return (len(self.ordinary.compress(data)) - len(self.toxic.compress(data))) / len(window)

    def of(self, words: pa.Array) -> np.ndarray:
        """The savings of each of ``words``."""
        coded = words.dictionary_encode()
        known = pc.index_in(coded.dictionary, self.words)
        if known.null_count:
            if len(self.words) + known.null_count > CACHED_WORDS:
                self.words, self.saved = self.words[:0], self.saved[:0]
                known = pc.index_in(coded.dictionary, self.words)
            new = coded.dictionary.filter(pc.is_null(known))
            self.words = pa.concat_arrays([self.words, new])
            self.saved = np.concatenate([self.saved, [self._saved(word) for word in new.to_pylist()]])
            known = pc.index_in(coded.dictionary, self.words)
        return self.saved[known.to_numpy()[coded.indices.to_numpy()]] if len(words) else np.empty(0)


def toxic_stretches(text: pa.Array, savings: WindowSavings, thresholds: tuple[float, ...]) -> np.ndarray:
    """The most toxic words in any stretch of each text, one row per threshold."""
    words = _words(text)
    ends = words.offsets.to_numpy().astype(np.int64)
    ends -= ends[0]
    saved, out = savings.of(words.flatten()), np.zeros((len(thresholds), len(text)), np.int64)
    for most, threshold in zip(out, thresholds, strict=True):
        at = np.flatnonzero(saved >= threshold)
        row = np.searchsorted(ends, at, "right") - 1
        stretch_end = np.minimum(at + STRETCH, ends[row + 1])
        np.maximum.at(most, row, np.searchsorted(at, stretch_end) - np.arange(len(at)))
    return out


def _dictionary(words: list[str]) -> bytes:
    """The words in the given order; zstandard finds the last ones at the lowest cost."""
    return "".join(f" {word}" for word in words).encode()[-(1 << 16):] + b" " + CARRIER


def _rising(values: np.ndarray, labels: np.ndarray) -> tuple[list[int], list[float]]:
    """Isotonic regression: values from which the share of toxic texts is at least a score."""
    base, blocks = float(labels.mean()), []
    for value in np.unique(values):
        here = labels[values == value]
        blocks.append([value, float(here.sum()), len(here)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            _, toxic, n = blocks.pop()
            blocks[-1][1] += toxic
            blocks[-1][2] += n
    # Few texts weigh less, but more toxic ones never score lower.
    scores = np.maximum.accumulate([(toxic + base) / (n + 1) for _, toxic, n in blocks])
    return [int(b[0]) for b in blocks], scores.tolist()


def _telling_words(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words that set toxic texts apart, and the most common words of ordinary ones, rising by frequency."""
    words = F.split(F.lower("text"), r"\s+")
    pairs = F.zip_with(F.array_prepend(F.slice(words, 1, F.size(words) - 1), F.lit("")), words, lambda a, b: F.struct(a.alias("before"), b.alias("word")))
    contexts = sample.select("toxic", F.xxhash64("text").alias("of"), F.inline(pairs)).where("word != ''")
    # Insults are inflected and compounded, so a word counts for each of its beginnings too.
    beginnings = F.transform(F.sequence(F.lit(SHORTEST), F.greatest(F.length("word"), F.lit(SHORTEST))), lambda n: F.substring(F.col("word"), F.lit(1), n))
    contexts = contexts.select("toxic", "of", "before", F.explode(F.slice(beginnings, 1, MOST_BEGINNINGS)).alias("word"))
    contexts = contexts.groupBy("toxic", "word", "of").agg(F.min("before").alias("before")).drop("of").distinct()
    counts = stored(contexts.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("own"), F.count_if(F.col("toxic") == 0).alias("other")), "word-counts")
    total = counts.agg(F.sum("own"), F.sum("other")).first()
    own, other = (n or 0 for n in total)
    share = own / max(own + other, 1)
    expected = (F.col("own") + F.col("other")) * share
    telling = counts.where(
        (F.col("own") >= LEAST_TEXTS) & (F.col("own") * other >= LEAST_RATIO * own * (F.col("other") + 0.5))
        & (F.col("own") - expected >= LEAST_DEVIATIONS * F.sqrt(expected * (1 - share))))
    toxic = [r["word"] for r in telling.orderBy(F.desc("own"), "word").limit(DICTIONARY_WORDS).collect()]
    common = [r["word"] for r in counts.where("other > 0").orderBy(F.desc("other"), "word").limit(DICTIONARY_WORDS).collect()]
    known = set(toxic)
    return toxic[::-1], [word for word in common[::-1] if word not in known]


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: object = None, per_class: int = 4000,
                   most_chars: int = 50_000) -> ToxicityModel:
    """Learns from a bounded sample of labelled texts: ``per_class`` of each class at most.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); ``learn`` is a condition on ``doc_id`` that a text must
    meet to be learned from. The sample takes the smallest hashes of ``doc_id``, and no texts of
    over ``most_chars``. Half of it makes the dictionaries, the other half the scores. Without texts of
    both classes in each half, every text gets the share of toxic ones.
    """
    known = labels.select("doc_id", "toxic").where(F.lit(True) if learn is None else learn)
    picked = None
    for label in (0, 1):
        some = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = some if picked is None else picked.union(some)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    sample = stored(docs.select("doc_id", "text").where(F.length("text") <= most_chars).join(F.broadcast(picked), "doc_id")
                    .select("text", F.col("toxic").cast("int").alias("toxic"), half.alias("half")), "labelled-texts")
    sizes = {(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    if len(sizes) < 4:
        share = (sum(n for (_, toxic), n in sizes.items() if toxic) + 0.5) / (sum(sizes.values()) + 1)
        return ToxicityModel(CARRIER, CARRIER, 1.0, [0], [share])
    toxic, ordinary = map(_dictionary, _telling_words(sample.where("half = 0")))

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = WindowSavings(toxic, ordinary)
        for batch in batches(rows, "text"):
            found = toxic_stretches(batch["text"], savings, WORD_THRESHOLDS)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found.T.tolist(), pa.list_(pa.int64()))], names=["toxic", "found"])

    rated = sample.where("half = 1").select("text", "toxic").mapInArrow(count, "toxic int, found array<bigint>").toArrow()
    labels_, found = rated["toxic"].to_numpy(), np.array(rated["found"].to_pylist()).T
    best = None
    for threshold, words in zip(WORD_THRESHOLDS, found, strict=True):
        steps, scores = _rising(words, labels_)
        p = np.array(scores)[np.searchsorted(steps, words, "right") - 1]
        fit = float(np.log(np.where(labels_ == 1, p, 1 - p)).sum())
        if best is None or fit > best[0]:
            best = fit, threshold, steps, scores
    return ToxicityModel(toxic, ordinary, *best[1:])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is more toxic) to every row of ``docs``, from ``text`` alone.

    The whole text counts. NULL and empty texts get the score of texts without toxic words.
    An existing column ``score`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != "score"]

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = WindowSavings(model.toxic, model.ordinary)
        for batch in batches(rows, "text"):
            words = toxic_stretches(batch["text"], savings, (model.threshold,))[0]
            found = np.array(model.scores)[np.maximum(np.searchsorted(model.words, words, "right") - 1, 0)]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(found)], names=[*(f.name for f in kept), "score"])

    return docs.select(*(f.name for f in kept)).mapInArrow(score, StructType([*kept, StructField("score", DoubleType())]))


def held_out(doc_id: object, folds: int) -> object:
    """Whether a document is kept from learning: the crc32 of its id leaves 1 over ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = learn_toxicity(docs, read(spark, tables_dir, "labels"), ~held_out("doc_id", 3))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 3).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
