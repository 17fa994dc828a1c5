"""Passages that repeat across documents, found through compact windows of min-hashes.

A text is a sequence of word shingles. For one hash function, all its subsequences whose
smallest hash is the same shingle form a compact window (first, smallest, last), a node of
the text's Cartesian tree. Only nodes as wide as a passage matter, a few for each passage's
length of text. A repeated passage has the same smallest shingle in each copy, so documents
meet at equal shingles. Each is first compared with its nearest neighbours there, by what
surrounds the shingle. Windows that this leaves unmatched are compared with all earlier
documents at their shingle, as copies that differ a little need not match their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from wardstat.llm.storage import read, split_by_keys, stored
from wardstat.llm.vectors import runs
from wardstat.llm.words import Words, batches, hash_words, mix, shingles

SHINGLE_WORDS = 5
HASHES = 4
# Documents on each side of a comparison at one shingle; larger groups are split.
BLOCK_DOCUMENTS = 4096
WINDOWS = "doc_id long, token long, text_key long, before int, after int, hash int, at int, first int, last int"
SPANS = "doc_id long, text_key long, first_word int, last_word int, source_doc_id long"
STRETCHES = pa.schema([("pair", pa.int64()), ("late", pa.bool_()), ("doc_id", pa.int64()), ("text_key", pa.int64()),
                       ("first", pa.int32()), ("shingles", pa.binary())])
_SEEDS = mix(np.arange(1, 65, dtype=np.uint64))


def _half(hashes: np.ndarray) -> np.ndarray:
    """The upper half of 64-bit hashes, in the same order."""
    return (hashes.view(np.int64) >> 32).astype(np.int32)


def wide_nodes(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the Cartesian tree of ``values`` that span at least ``width`` places.

    Returns the place of each node's smallest value and the first and last place it spans.
    Equal values count as larger the further right they stand. Of very large values, only
    the bits that fit a 64-bit integer beside the place are compared.
    """
    n = len(values)
    if n < width:
        none = np.empty(0, np.int64)
        return none, none, none
    # Smallest place of every run of ``width``, by doubling the runs. The low bits hold the place.
    bits = n.bit_length()
    spare = max(int(values.max()).bit_length() + bits - 63, 0)
    packed = (values >> np.uint64(spare)).astype(np.int64) << bits | np.arange(n)
    low, run = packed, 1
    while run * 2 <= width:
        low = np.minimum(low[:-run], low[run:])
        run *= 2
    if run < width:
        low = np.minimum(low[: n - width + 1], low[width - run :])
    at = low & ((1 << bits) - 1)
    at = at[np.concatenate([[True], at[1:] != at[:-1]])]
    # All ancestors of a wide node are wide, so its bounds lie next to other wide nodes.
    first, last, open_nodes = np.zeros(len(at), np.int64), np.full(len(at), n - 1), []
    value = packed[at].tolist()
    for i, v in enumerate(value):
        while open_nodes and value[open_nodes[-1]] > v:
            last[open_nodes.pop()] = at[i] - 1
        if open_nodes:
            first[i] = at[open_nodes[-1]] + 1
        open_nodes.append(i)
    return at, first, last


def _text_keys(words: Words) -> np.ndarray:
    """A number for the word sequence of each row, to tell rows that share a ``doc_id`` apart."""
    place = np.arange(len(words.hashes)) - np.repeat(words.rows[:-1], np.diff(words.rows))
    total = np.cumsum(np.concatenate([[np.uint64(0)], mix(words.hashes) * (place * 2 + 1).astype(np.uint64)]), dtype=np.uint64)
    return mix(total[words.rows[1:]] - total[words.rows[:-1]]).view(np.int64)


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """Compact windows of every document; ``before`` and ``after`` are shingles half a passage away."""
    half = width // 2

    def windows(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text", most=1 << 20):
            words, found = hash_words(batch["text"]), []
            tokens = shingles(words.hashes, SHINGLE_WORDS)
            if len(words.hashes) < width + SHINGLE_WORDS - 1:
                continue
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.rows))
            # Shingles that run into the next text get the smallest value, so no other node spans them.
            inside = row[: len(tokens)] == row[SHINGLE_WORDS - 1 :]
            ids, keys = batch["doc_id"].cast(pa.int64()).fill_null(0).to_numpy(), _text_keys(words)
            named = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            for k in range(HASHES):
                at, first, last = wide_nodes(np.where(inside, mix(tokens ^ _SEEDS[k]) | np.uint64(1 << 40), 0), width)
                own = inside[at] & named[row[at]]
                at, first, last = at[own], first[own], last[own]
                text = row[at]
                start, end = words.rows[text], words.rows[text + 1] - SHINGLE_WORDS
                token, before, after = tokens[at], tokens[np.maximum(at - half, start)], tokens[np.minimum(at + half, end)]
                # Lines that a text repeats give equal windows again and again: one spans them all.
                _, one, which = np.unique(mix(mix(token + before) ^ mix(after)) + mix(text), return_index=True, return_inverse=True)
                low, high = (first - start)[one], (last - start)[one]
                np.minimum.at(low, which, first - start)
                np.maximum.at(high, which, last - start)
                found.append((ids[text[one]], token[one].view(np.int64), keys[text[one]], _half(before[one]), _half(after[one]), np.full(len(one), k), (at - start)[one], low, high))
            if found:
                columns = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.array(c, pa.int64() if i < 3 else pa.int32()) for i, c in enumerate(columns)],
                    names=[f.split()[0] for f in WINDOWS.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(windows, WINDOWS)


def _shared(windows: DataFrame) -> DataFrame:
    """Windows whose shingle several documents have, with their neighbours (``others``) there.

    The neighbours are the windows before it in the order of what precedes and of what
    follows, so that copies of the same passage stand together. ``lowest`` is the earliest
    document that has the shingle.
    """
    at_token = W.Window.partitionBy("hash", "token")
    shared = windows.withColumn("lowest", F.min("doc_id").over(at_token)).withColumn("highest", F.max("doc_id").over(at_token))
    shared = shared.where("lowest < highest").drop("highest")
    own = F.struct("doc_id", "text_key", "first", "last")
    # Both orders in one pass over the windows, which are then made and shuffled only once.
    others = F.array(*(F.lag(own).over(at_token.orderBy(context, "doc_id", "first")) for context in ("before", "after")))
    return shared.withColumn("others", others).drop("before", "after")


def _pairs(shared: DataFrame, enough: int) -> DataFrame:
    """Neighbours to compare, and the stretch of each that enough hash functions support."""
    own = F.struct("doc_id", "text_key", "first", "last")
    pairs = shared.select("doc_id", "text_key", "first", "last", "hash", F.explode("others").alias("o"))
    later = F.col("doc_id") > F.col("o.doc_id")
    pairs = pairs.where(F.col("o").isNotNull() & (F.col("doc_id") != F.col("o.doc_id"))).select(
        "hash", F.when(later, own).otherwise(F.col("o")).alias("late"), F.when(later, F.col("o")).otherwise(own).alias("early"))
    return pairs.groupBy(*(F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("late", "early") for c in ("doc_id", "text_key"))).agg(
        F.count_distinct("hash").alias("hashes"),
        *(f(f"{s}.{c}").alias(f"{s}_{c}") for s in ("late", "early") for f, c in ((F.min, "first"), (F.max, "last"))),
    ).where(F.col("hashes") >= enough).drop("hashes")


def _groups(shared: DataFrame, spans: DataFrame) -> DataFrame:
    """Sides to compare (``pair``, ``late``) for windows that no span of ``spans`` covers.

    Each such window meets every earlier text that has its shingle. Equal texts count once,
    as the earliest of them. Both sides are split into blocks, and each two blocks meet once.
    """
    key = ["hash", "token"]
    covering = spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first_word", "last_word")).alias("spans"))
    covered = F.exists("spans", lambda s: F.col("at").between(s["first_word"], s["last_word"] - SHINGLE_WORDS + 1))
    late = shared.where("doc_id > lowest").join(covering, ["doc_id", "text_key"], "left").where(~F.coalesce(covered, F.lit(False)))
    late = stored(late.select(*key, "doc_id", "text_key", "first", "last"), "open-windows")
    early = shared.join(late.select(*key).distinct(), key, "left_semi").groupBy(*key, "text_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("first").alias("first"), F.max("last").alias("last"))
    blocks = lambda side, name: side.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias(name))
    sizes = blocks(late, "late_blocks").join(blocks(early, "early_blocks"), key)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("doc_id"), F.col(f"{own}_blocks"))
        pair = lambda j: F.xxhash64(*key, *((block, j) if own == "late" else (j, block)))
        return side.join(sizes, key).select(
            "doc_id", "text_key", "first", "last", "token", F.lit(own == "late").alias("late"),
            F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1), pair)).alias("pair"))

    return dealt(late, "late", "early").unionByName(dealt(early, "early", "late"))


class Earlier:
    """Stretches of earlier documents, looked up by their shingles."""

    def __init__(self, stretches: list[np.ndarray]):
        values = np.concatenate(stretches)
        order = np.argsort(values, kind="stable")
        self.sizes = np.array([len(s) for s in stretches])
        self.values, self.owners = values[order], np.repeat(np.arange(len(stretches)), self.sizes)[order]

    def matches(self, late: np.ndarray, among: int, width: int, agree: float) -> list[int]:
        """The first of the stretches below ``among`` that has each repeated passage of ``late``."""
        if among <= 1:
            return [0] * among
        low, high = (np.searchsorted(self.values, late, side) for side in ("left", "right"))
        n = high - low
        place, owner = np.repeat(np.arange(len(late)), n), self.owners[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        # Few stretches have enough in common at all; only for them does it matter where.
        likely = np.bincount(owner, minlength=len(self.sizes))[:among] >= agree * width
        row, kept = np.cumsum(likely) - 1, np.append(likely, np.zeros(len(self.sizes) - among, bool))[owner]
        common = np.zeros((likely.sum(), len(late) + 1), np.int32)
        common[row[owner[kept]], place[kept] + 1] = 1
        if not len(common):
            return []
        total = common.cumsum(axis=1)
        enough = total[:, width:] - total[:, :-width] >= agree * width
        return np.flatnonzero(likely)[np.unique(enough.argmax(axis=0)[enough.any(axis=0)])].tolist()


def around(places: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Stretches that hold every passage of ``width`` with one of ``places`` (rising) in it.

    Long ones are cut into pieces that overlap by almost a passage, so that none is lost.
    """
    cuts = np.flatnonzero(np.diff(places) >= width) + 1
    found = []
    for run in np.split(places, cuts) if len(places) else []:
        first, end = max(int(run[0]) - width + 1, 0), int(run[-1]) + width
        found += [(a, min(a + 20 * width, end)) for a in range(first, max(end - width + 1, first + 1), 19 * width)]
    return found


def matching_spans(late: np.ndarray, early: np.ndarray, width: int, agree: float) -> list[tuple[int, int]]:
    """Stretches of at least ``width`` shingles of ``late`` of which ``agree`` are in ``early``."""
    common = np.isin(late, early)
    if common.sum() < agree * width:
        return []
    total = np.concatenate([[0], np.cumsum(common)])
    start = np.flatnonzero((total[width:] - total[:-width] >= agree * width) & common[: len(common) - width + 1])
    spans: list[tuple[int, int]] = []
    for a in start.tolist():
        b = a + width
        while not common[b - 1]:
            b -= 1
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], b))
        else:
            spans.append((a, b))
    return spans


def repeated_passages(docs: DataFrame, words: int = 50, agree: float = 0.8, enough: int = 2) -> DataFrame:
    """Passages of ``words`` words or more that an earlier document (a smaller ``doc_id``) has too.

    A passage counts if ``agree`` of its five-word shingles stand in the other document.
    Returns ``doc_id``, ``first_word`` and ``last_word`` (from 0) and ``source_doc_id``, the
    earlier document; ``text_key`` tells rows that repeat a ``doc_id`` apart. Spans of one
    document don't overlap. Repeats inside a document don't count. Rows without ``doc_id``,
    without text or with fewer words have none. Only ``doc_id`` and ``text`` are read.
    """
    width = words - SHINGLE_WORDS + 1
    shared = stored(_shared(_windows(docs, width)), "passage-windows")
    pairs = stored(_pairs(shared, enough).withColumn("pair", F.monotonically_increasing_id()), "passage-pairs")
    sides = pairs.select(F.explode(F.array(*(
        F.struct(*(F.col(f"{s}_{c}").alias(c) for c in ("doc_id", "text_key", "first", "last")), F.lit(None).cast("long").alias("token"),
                 F.lit(s == "late").alias("late"), "pair") for s in ("late", "early")))).alias("s")).select("s.*")

    def stretches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text", most=1 << 20):
            words = hash_words(batch["text"])
            for i, (a, b, key) in enumerate(zip(words.rows[:-1], words.rows[1:], _text_keys(words), strict=True)):
                tokens = shingles(words.hashes[a:b], SHINGLE_WORDS)
                # Half of each hash is enough to compare two stretches.
                short = (tokens >> np.uint64(32)).astype(np.uint32)
                doc, found = batch["doc_id"][i].as_py(), []
                for s in batch["sides"][i].as_py():
                    if s["text_key"] != key:
                        continue
                    cut = [(s["first"], short[s["first"] : s["last"] + 1])]
                    if s["token"] is not None:
                        at = np.flatnonzero(tokens[s["first"] : s["last"] + 1].view(np.int64) == s["token"]) + s["first"]
                        cut = [(first, short[first:end]) for first, end in around(at, width)]
                        if not s["late"]:
                            cut = [(0, np.unique(np.concatenate([x for _, x in cut])))]
                    found += [{"pair": s["pair"], "late": s["late"], "doc_id": doc, "text_key": key, "first": first, "shingles": x.tobytes()} for first, x in cut]
                for at in range(0, len(found), 200):
                    yield pa.RecordBatch.from_pylist(found[at : at + 200], STRETCHES)

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(rows, "pair", 1 << 30):
            data, ids = [np.frombuffer(x, np.uint32) for x in group["shingles"].to_pylist()], group["doc_id"].to_numpy()
            n = int(np.searchsorted(group["late"].to_numpy(), True))
            if not 0 < n < len(data):
                continue
            found, earlier = [], Earlier(data[:n])
            for i, key, first in zip(range(n, len(data)), group["text_key"][n:].to_pylist(), group["first"][n:].to_pylist(), strict=True):
                for j in earlier.matches(data[i], int(np.searchsorted(ids[:n], ids[i])), width, agree):
                    found += [(ids[i], key, first + a, first + b + SHINGLE_WORDS - 2, ids[j]) for a, b in matching_spans(data[i], data[j], width, agree)]
            yield pa.RecordBatch.from_arrays([
                pa.array([f[k] for f in found], pa.int64() if k in (0, 1, 4) else pa.int32()) for k in range(5)],
                names=[f.split()[0] for f in SPANS.split(", ")])

    def compared(sides: DataFrame) -> DataFrame:
        sides = stored(sides, "passage-sides")
        wanted = sides.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "first", "last", "token", "late", "pair")).alias("sides"))
        texts, _ = split_by_keys(docs.select("doc_id", "text"), sides, "doc_id")
        both = texts.join(wanted, "doc_id").mapInArrow(
            stretches, "pair long, late boolean, doc_id long, text_key long, first int, shingles binary")
        return both.repartition("pair").sortWithinPartitions("pair", "late", "doc_id").mapInArrow(compare, SPANS)

    near = stored(compared(sides), "passage-spans")
    spans = near.union(compared(_groups(shared, near)))
    # Overlapping spans of a document become one.
    of_doc = W.Window.partitionBy("doc_id", "text_key").orderBy("first_word", "last_word")
    reached = F.max("last_word").over(of_doc.rowsBetween(W.Window.unboundedPreceding, -1))
    starts = F.when(reached >= F.col("first_word"), 0).otherwise(1)
    merged = spans.withColumn("starts", starts).withColumn("run", F.sum("starts").over(of_doc))
    return merged.groupBy("doc_id", "text_key", "run").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.min("source_doc_id").alias("source_doc_id")).drop("run")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the words of ``passages`` cut from ``text``; all other columns stay.

    A document that is nothing but repeated passages keeps an empty text. ``n_chars``, if
    there is one, is counted anew for texts that changed.
    """
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "first_word", "last_word")).alias("_spans"))
    touched, whole = split_by_keys(docs, passages, "doc_id")
    names = docs.columns

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            words, texts = hash_words(batch["text"]), batch["text"].to_pylist()
            keys = _text_keys(words)
            spans = batch["_spans"].to_pylist()
            changed = [i for i, s in enumerate(spans) if s]
            for i in changed:
                a, data, at, kept = words.rows[i], (texts[i] or "").encode(), 0, []
                for first, last in sorted((s["first_word"], s["last_word"]) for s in spans[i] if s["text_key"] == keys[i]):
                    kept.append(data[at : words.starts[a + first]])
                    at = int(words.ends[a + last])
                texts[i] = b"".join([*kept, data[at:]]).decode() if kept else texts[i]
            columns = {name: batch[name] for name in names} | {"text": pa.array(texts, batch["text"].type)}
            if "n_chars" in columns and changed:
                counts = batch["n_chars"].to_pylist()
                for i in changed:
                    counts[i] = len(texts[i] or "")
                columns["n_chars"] = pa.array(counts, batch["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    touched = touched.join(spans, "doc_id", "left").select(*names, "_spans")
    return touched.mapInArrow(cut, T.StructType(docs.schema.fields)).union(whole)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of all documents that an earlier document has too."""
    return repeated_passages(read(spark, tables_dir, "documents")).drop("text_key")
