"""Which tokens of two tokenizers stand for the same text, and how often across the corpus.

Both tokenizations of a text are cut where a token of each ends at the same byte, and tokens are linked
where their bytes overlap. Counting how many documents hold each linked pair of ids takes three steps:

1. The distinct pairs of the corpus get a minimal perfect hash: each pair has its own place in a
   dense vector. Its key is stored at that place, so that other pairs are told apart.
2. Every task counts its documents in such a vector. The vectors are cut into chunks and summed in
   a tree of Spark tasks.
3. Documents are aligned again, from the ids that the first step stored, and look their pairs up.

Pairs are dealt into rounds by their first id, so that no vector outgrows a task however many pairs there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.llm.storage import read, stored
from wardstat.llm.tokens import ByteLevelEncoder, WordTable, byte_level_tokens, count_up, load_tokenizer, tokenizer_path
from wardstat.llm.words import batches, mix, text_bytes

# Pairs counted in one round; their table takes about 16 bytes each in every task.
ROUND_PAIRS = 1 << 22
# Counters in a chunk of a vector, and vectors that one task adds up.
CHUNK, FAN = 1 << 16, 64
# Tokens aligned at a time.
BATCH_IDS = 2_000_000

_PARTIAL = T.StructType([T.StructField("chunk", T.IntegerType()), T.StructField("branch", T.IntegerType()),
                         T.StructField("counts", T.BinaryType())])
_COLUMNS = [*(T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
            T.StructField("groups", T.StringType())]
_ENCODERS: dict[str, PairEncoder] = {}


class PairHash:
    """A minimal perfect hash of distinct pairs: ``find`` gives 0 to n - 1, or -1 for other pairs.

    Each level marks the slots that exactly one of its keys falls into; the other keys go on to the
    next level. A key's place is the number of marks before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys, place = [], np.empty(len(keys), np.uint32), 0
        while len(keys):
            slots = 2 * len(keys) + 64 - 2 * len(keys) % 64
            slot = self._slot(keys, len(self.levels), slots)
            single = np.bincount(slot, minlength=slots) == 1
            bits = np.packbits(single, bitorder="little").view("<u8")
            before = place + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.levels.append((bits, before, slots))
            settled = single[slot]
            self.keys[self._rank(slot[settled], bits, before)] = keys[settled]
            keys, place = keys[~settled], int(before[-1])

    @staticmethod
    def _slot(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((level + 1) << 32)) % np.uint64(slots)).astype(np.int64)

    @staticmethod
    def _rank(slot: np.ndarray, bits: np.ndarray, before: np.ndarray) -> np.ndarray:
        lower = bits[slot >> 6] & ((np.uint64(1) << (slot & 63).astype(np.uint64)) - np.uint64(1))
        return before[slot >> 6] + np.bitwise_count(lower)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        place, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before, slots) in enumerate(self.levels):
            slot = self._slot(keys[left], level, slots)
            marked = (bits[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1
            place[left[marked]] = self._rank(slot[marked], bits, before)
            left = left[~marked]
        place[self.keys[place] != keys] = -1
        return place


class PairEncoder(WordTable):
    """Encodes texts behind a space with two tokenizers, each distinct word once.

    ``a`` is the text of a byte-level BPE file, ``b`` the bytes of a SentencePiece BPE model, which puts
    the space there itself. Both end a token where a word ends.
    """

    def __init__(self, a: str, b: bytes):
        import sentencepiece

        super().__init__()
        tokens = byte_level_tokens(a)
        if tokens is None:
            raise ValueError("the first tokenizer must be a byte-level BPE")
        self.encode_a = ByteLevelEncoder(tokens)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=b)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces) or max(len(tokens), len(pieces)) > 1 << 16:
            raise ValueError("the second tokenizer must not merge words, and ids must fit into 16 bits")
        spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.spelled = [pa.array(side, pa.large_binary()) for side in (tokens, spelled)]
        self.lengths = [np.array([len(t) for t in side]) for side in (tokens, spelled)]
        self.ids, self.ends = [np.empty(0, np.uint16)] * 2, [np.zeros(1, np.int64)] * 2
        self.exact = np.empty(0, dtype=bool)

    def keep(self, n: int) -> None:
        super().keep(n)
        self.exact, self.ends = self.exact[:n], [ends[: n + 1] for ends in self.ends]
        self.ids = [ids[: ends[-1]] for ids, ends in zip(self.ids, self.ends, strict=True)]

    def encode_b(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode_a``: the ids of all words, and how many each has."""
        flat, offsets = text_bytes(words)
        ids = np.array(self.model.encode(flat[1:].tobytes().decode()), np.uint32)
        ends = np.concatenate([[0], np.cumsum(self.lengths[1][ids])])
        last = np.minimum(np.searchsorted(ends, offsets), len(ends) - 1)
        if (ends[last] == offsets).all():
            return ids, np.diff(last)
        # Some word isn't spelled as written, which moves the ends of later ones.
        found = self.model.encode([word[1:] for word in words.to_pylist()], num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def learn(self, words: pa.Array) -> None:
        flat, offsets = text_bytes(words)
        exact = np.ones(len(words), dtype=bool)
        for side, (ids, sizes) in enumerate((self.encode_a(words), self.encode_b(words))):
            joined, ends = _flat(self.spelled[side].take(pa.array(ids)))
            bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
            same = np.diff(bounds) == np.diff(offsets)
            if same.all():
                same[np.searchsorted(offsets, np.flatnonzero(joined != flat), "right") - 1] = False
            else:
                for i in np.flatnonzero(same):
                    same[i] = (joined[bounds[i] : bounds[i + 1]] == flat[offsets[i] : offsets[i + 1]]).all()
            exact &= same
            self.ids[side] = np.concatenate([self.ids[side], ids.astype(np.uint16)])
            self.ends[side] = np.concatenate([self.ends[side], self.ends[side][-1] + np.cumsum(sizes)])
        self.exact = np.concatenate([self.exact, exact])

    def encode(self, text: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all rows and the first of each row; none for inexact rows."""
        text = text.cast(pa.large_string()).fill_null("")
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        spaced = pc.if_else(pc.equal(text, nothing), nothing, pc.binary_join_element_wise(nothing, text, space))
        place, rows = self.places(spaced)
        row = np.repeat(np.arange(len(text)), np.diff(rows))
        bad = np.zeros(len(text), dtype=bool)
        bad[row[~self.exact[place]]] = True
        place, row = place[~bad[row]], row[~bad[row]]
        first, sides = np.searchsorted(row, np.arange(len(text) + 1)), []
        for ids, ends in zip(self.ids, self.ends, strict=True):
            size = ends[place + 1] - ends[place]
            sides.append((ids[np.repeat(ends[place], size) + count_up(size)], np.concatenate([[0], np.cumsum(size)])[first]))
        return sides


class Alignment:
    """Aligned tokens of many rows: ``a`` and ``b`` are the ids of all rows, each with its first id per row.

    ``links`` holds the overlapping pairs in order, an id of ``a`` in its upper 16 bits.
    """

    def __init__(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], lengths: list[np.ndarray]):
        self.a, self.b = a[0], b[0]
        self.ends = [np.cumsum(lengths[0][a[0]]), np.cumsum(lengths[1][b[0]])]
        is_end = np.zeros((2, int(self.ends[0][-1]) + 1 if len(self.a) else 1), dtype=bool)
        for side, ends in enumerate(self.ends):
            is_end[side, ends] = True
        # The token that a byte's left neighbour belongs to has as many ends before it.
        token_a, token_b = (np.cumsum(side) - side for side in is_end)
        # Between two ends of either side lies exactly one overlapping pair; a common end ends a group.
        cuts = np.flatnonzero(is_end[0] | is_end[1])
        self.links = self.a[token_a[cuts]].astype(np.uint32) << np.uint32(16) | self.b[token_b[cuts]]
        common = is_end[0] & is_end[1]
        group_ends = np.flatnonzero(common)
        self.group_of = np.cumsum(common) - common
        self.last_a, self.last_b = token_a[group_ends], token_b[group_ends]
        row_starts = np.concatenate([[0], self.ends[0]])[a[1]]
        self.rows_a, self.rows_b = a[1], b[1]
        self.link_rows, self.group_rows = (np.searchsorted(places, row_starts, "right") for places in (cuts, group_ends))

    def sums(self, of_link: np.ndarray) -> np.ndarray:
        """Adds up a number of each link over every row."""
        return np.diff(np.concatenate([[0], np.cumsum(of_link, dtype=np.int64)])[self.link_rows])

    def texts(self, written: pa.Array) -> pa.Array:
        """The groups of each row as text. ``written`` spells ids, see :func:`_written_ids`."""
        text_a, text_b = self.a.astype(np.int64), self.b.astype(np.int64)
        text_a[self.last_a] += 1 << 16
        text_b[self.last_b] += 2 << 16
        order = np.empty(len(self.a) + len(self.b), np.int64)
        before = np.concatenate([[0], self.last_b + 1])
        if len(order):
            order[np.arange(len(self.a)) + before[self.group_of[self.ends[0]]]] = text_a
            order[np.arange(len(self.b)) + self.last_a[self.group_of[self.ends[1]]] + 1] = text_b
        joined, ends = _flat(written.take(pa.array(order)))
        data = np.ascontiguousarray(joined) if len(joined) else np.zeros(1, np.uint8)
        bounds = ends[self.rows_a + self.rows_b].astype(np.int64)
        texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        return pc.utf8_rtrim(texts, ";")


def _written_ids() -> pa.Array:
    """Each id as text with what can follow it: another id of its group, the other side, the next group."""
    return pa.array([f"{i}{end}" for end in ",|;" for i in range(1 << 16)], pa.large_string())


def _flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat bytes of a large binary or text column, and where each value starts."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return (flat[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(offsets) else (flat, np.zeros(1, np.int64))


def _encoded(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """Replaces ``text`` by its ids under both tokenizers, of 16 bits each."""
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def work(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hashlib.sha256(a.encode() + b).hexdigest()
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = PairEncoder(a, b)
        for batch in batches(rows, "text"):
            sides = [pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(first * 2), pa.py_buffer(ids.astype("<u2"))])
                     .cast(pa.binary()) for ids, first in _ENCODERS[key].encode(batch["text"])]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *sides], names=[*(f.name for f in kept), "_a", "_b"])

    return docs.mapInArrow(work, T.StructType([*kept, T.StructField("_a", T.BinaryType()), T.StructField("_b", T.BinaryType())]))


def _alignments(rows: Iterator[pa.RecordBatch], lengths: list[np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Aligns stored ids, a few million at a time."""
    for batch in rows:
        a, b = ((flat.view("<u2"), first // 2) for flat, first in (_flat(batch[name].cast(pa.large_binary())) for name in ("_a", "_b")))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(a[1], a[1][at] + BATCH_IDS, "right")) - 1)
            yield batch.slice(at, end - at), Alignment(*((ids[first[at] : first[end]], first[at : end + 1] - first[at]) for ids, first in (a, b)), lengths)
            at = end


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _distinct_pairs(encoded: DataFrame, lengths: list[np.ndarray]) -> DataFrame:
    """Every pair of ids that some row links."""

    def work(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty(0, np.uint32)
        for _, aligned in _alignments(rows, lengths):
            found = _distinct(np.concatenate([found, _distinct(aligned.links)]))
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], names=["pair"])

    return encoded.select("_a", "_b").mapInArrow(work, "pair long").distinct()


def _tree_sum(partials: DataFrame, size: int) -> np.ndarray:
    """Adds up chunks of dense vectors, at most ``FAN`` branches a task."""
    def work(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in rows:
            for chunk, branch, counts in zip(*(batch[name].to_pylist() for name in _PARTIAL.names), strict=True):
                key = chunk, branch // FAN
                sums[key] = sums.get(key, 0) + np.frombuffer(counts, "<i8")
        for (chunk, branch), counts in sums.items():
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "branch": [branch], "counts": [counts.tobytes()]}, schema=_ARROW_PARTIAL)

    while True:
        branches = partials.agg(F.max("branch")).first()[0] or 0
        partials = stored(partials.repartition("chunk", F.floor(F.col("branch") / FAN)).mapInArrow(work, _PARTIAL), "count-sums")
        if branches < FAN:
            break
    total = np.zeros(size, np.int64)
    for r in partials.collect():
        total[r["chunk"] * CHUNK : (r["chunk"] + 1) * CHUNK] = np.frombuffer(r["counts"], "<i8")
    return total


_ARROW_PARTIAL = pa.schema([("chunk", pa.int32()), ("branch", pa.int32()), ("counts", pa.binary())])


def _document_counts(encoded: DataFrame, lengths: list[np.ndarray], index: PairHash) -> np.ndarray:
    """How many rows hold each pair of ``index``, by the pair's place."""
    shared = encoded.sparkSession.sparkContext.broadcast(index)

    def work(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value
        counts = np.zeros(len(pairs.keys), np.int64)
        for _, aligned in _alignments(rows, lengths):
            row = np.repeat(np.arange(len(aligned.link_rows) - 1, dtype=np.uint64), np.diff(aligned.link_rows))
            # A row counts once for each of its pairs.
            held = _distinct(row << np.uint64(32) | aligned.links)
            place = pairs.find((held & np.uint64(0xFFFFFFFF)).astype(np.uint32))
            counts += np.bincount(place[place >= 0], minlength=len(counts))
        for chunk, at in enumerate(range(0, len(counts), CHUNK)):
            part = counts[at : at + CHUNK]
            if part.any():
                yield pa.RecordBatch.from_pydict(
                    {"chunk": [chunk], "branch": [TaskContext.get().partitionId()], "counts": [part.tobytes()]}, schema=_ARROW_PARTIAL)

    counts = _tree_sum(stored(encoded.select("_a", "_b").mapInArrow(work, _PARTIAL), "counts"), len(index.keys))
    shared.unpersist()
    return counts


def _looked_up(encoded: DataFrame, lengths: list[np.ndarray], index: PairHash, counts: np.ndarray) -> DataFrame:
    """Aligns the rows again and adds the counts of the pairs in ``index`` to those of earlier rounds."""
    highest = np.zeros(1 << 16, np.int64)
    np.maximum.at(highest, index.keys >> 16, counts)
    shared = encoded.sparkSession.sparkContext.broadcast((index, counts, highest))
    names = [f.name for f in _COLUMNS]
    kept = [f for f in encoded.schema.fields if f.name not in names]

    def work(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (pairs, counts, highest), written = shared.value, _written_ids()
        for batch, aligned in _alignments(rows, lengths):
            place = pairs.find(aligned.links)
            count = np.where(place >= 0, counts[place], 0) if len(counts) else np.zeros(len(place), np.int64)
            best = (place >= 0) & (count == highest[aligned.links >> 16])
            sums = [np.diff(first) for first in (aligned.rows_a, aligned.rows_b, aligned.group_rows, aligned.link_rows)]
            for name, of_link in (("n_best", best), ("count_sum", count)):
                earlier = batch[name].to_numpy() if name in batch.schema.names else 0
                sums.append(aligned.sums(of_link) + earlier)
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), *(pa.array(x, pa.int64()) for x in sums), aligned.texts(written).cast(pa.string())],
                names=[*(f.name for f in kept), *names])

    return encoded.mapInArrow(work, T.StructType([*kept, *_COLUMNS]))


def align_tokens(docs: DataFrame, a: str, b: str, round_pairs: int = ROUND_PAIRS) -> DataFrame:
    """Aligns the tokens of two tokenizers in every row of ``docs``, and returns it without ``text``.

    ``a`` is the path of a byte-level BPE tokenizers file and encodes the text behind a space; ``b`` is that
    of a SentencePiece BPE model, which puts the space there itself. Adds

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups that end at common bytes, and overlapping pairs;
    - ``count_sum``: over the links, the number of rows of ``docs`` that hold the link's pair of ids;
    - ``n_best``: links whose count is the highest that their first id has in the corpus, ties included;
    - ``groups``: the ids of each group, such as ``5,7|9;3|2``.

    NULL and empty texts, and texts whose tokens don't spell them exactly, have no tokens: their numbers
    are 0 and ``groups`` is empty. Rows with equal ids count each for itself. Existing columns of these names
    are replaced. Texts are read once; their ids are read three times, and twice more for every
    ``round_pairs`` further pairs.
    """
    a_file = load_tokenizer(a)
    with open(b, "rb") as file:
        b_file = file.read()
    added = [f.name for f in _COLUMNS]
    kept = [c for c in docs.columns if c not in added and c != "text"]
    rows = stored(_encoded(docs.select(*kept, "text"), a_file, b_file), "token-ids")
    lengths = PairEncoder(a_file, b_file).lengths
    pairs = stored(_distinct_pairs(rows, lengths), "pairs")
    rounds = max(1, -(-pairs.count() // round_pairs))
    for number in range(rounds):
        # All pairs of a first id fall into one round, which thus knows its highest count.
        keys = pairs.where(F.shiftright("pair", 16) % rounds == number)
        index = PairHash(np.sort(keys.toArrow()["pair"].to_numpy()).astype(np.uint32))
        counts = _document_counts(rows, lengths, index)
        rows = _looked_up(rows, lengths, index, counts)
        if number + 1 < rounds:
            rows = stored(rows, "aligned")
    return rows.select(*kept, *added)


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, with the groups as a checksum."""
    found = align_tokens(read(spark, tables_dir, "documents").select("doc_id", "text"),
                         tokenizer_path("byte_bpe_50k.json", tokenizer_dir), tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", checksum.alias("groups_sha256"))
