"""SentencePiece encoding and decoding over a lattice of pieces.

Tasks encode each distinct word once. A join of the word's characters with the pieces, one
character further at a time, gives the edges of its lattice, and one fold over these edges
finds its pieces. The models here are BPE models, whose pieces come from merges and not from
the path with the best total score. So the fold takes the edges by rank and merges where an
edge spans exactly two pieces. It does so for many words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.storage import read
from wardstat.llm.tokens import WordEncoder, count_up, tokenizer_path
from wardstat.llm.words import batches, text_bytes

SPACE = "▁"
# Bytes of words whose lattice is held at a time.
_LATTICE_BYTES = 1 << 20

_ENCODERS: dict[int, PieceEncoder] = {}


def load_pieces(path: str) -> list[tuple[str, int]]:
    """Pieces of a SentencePiece BPE model by id, each with its merge rank (lower goes first).

    Special and unused pieces have rank -1, byte pieces -2; neither stands for text.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    return [(model.id_to_piece(i), -1 if special(i) else -2 if model.is_byte(i) else int(-model.get_score(i)))
            for i in range(model.get_piece_size())]


class PieceEncoder(WordEncoder):
    """Encodes texts, given behind a space, with the pieces of a SentencePiece BPE model."""

    def __init__(self, pieces: list[tuple[str, int]]):
        super().__init__()
        # Beginnings of pieces are numbered; a step leads from one to the next by a character.
        steps: dict[int, int] = {}
        piece_at = {}
        for i, (piece, rank) in enumerate(pieces):
            if rank >= 0:
                node = 0
                for c in piece:
                    node = steps.setdefault(node << 21 | ord(c), len(steps) + 1)
                piece_at[node] = i
        self.steps = pa.array(steps.keys(), pa.int64())
        self.piece = np.full(len(steps) + 1, -1, np.int64)
        self.piece[list(piece_at)] = list(piece_at.values())
        # Ranks without gaps, so that they stay small.
        self.rank = np.unique([rank for _, rank in pieces], return_inverse=True)[1]
        self.byte_id = next((i for i, (_, rank) in enumerate(pieces) if rank == -2), None)
        self.unknown = [piece for piece, _ in pieces].index("<unk>")

    def lattice(self, chars: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Edges of each length in turn: first character, the one after the last, and piece.

        ``ends`` tells for each character where its word ends.
        """
        first, node, last = np.arange(len(chars)), np.zeros(len(chars), np.int64), np.arange(len(chars))
        while len(first):
            step = pc.index_in(pa.array(node << 21 | chars[last]), self.steps)
            on = step.is_valid().to_numpy(zero_copy_only=False)
            first, last, node = first[on], last[on] + 1, step.drop_null().to_numpy().astype(np.int64) + 1
            piece = self.piece[node]
            yield first[piece >= 0], last[piece >= 0], piece[piece >= 0]
            inside = last < ends[first]
            first, last, node = first[inside], last[inside], node[inside]

    def fold(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces start, and the piece at each start; -1 for a character without one."""
        n, edges = len(chars), list(self.lattice(chars, ends))
        found = np.full(n, -1, np.int64)
        if edges:
            found[edges[0][0]] = edges[0][2]
        starts, after = np.ones(n + 1, dtype=bool), np.minimum(np.arange(1, n + 2), n)
        if len(edges) < 2:
            return np.flatnonzero(starts[:n]), found
        first, last, piece = (np.concatenate(part) for part in zip(*edges[1:], strict=True))
        # Characters that no edge connects belong to different parts, which are folded side by side.
        over = np.cumsum(np.bincount(first + 1, minlength=n + 1) - np.bincount(last, minlength=n + 1))
        part = np.cumsum(over == 0)[first]
        # Runs of spaces have equal ranks; they grow from the left, and the shortest edge goes first.
        order = np.lexsort((last, part * len(self.rank) + self.rank[piece]))
        first, last, piece, part = first[order], last[order], piece[order], part[order]
        begin = np.flatnonzero(np.diff(part, prepend=-1))
        size = np.diff(begin, append=len(part))
        largest = np.argsort(-size, kind="stable")
        begin, left = begin[largest], np.searchsorted(-size[largest], -np.arange(size.max(initial=0)), "left")
        for k, parts in enumerate(left):
            edge = begin[:parts] + k
            a, b = first[edge], last[edge]
            middle = after[a]
            merged = starts[a] & (middle < b) & (after[middle] == b)
            a = a[merged]
            starts[middle[merged]] = False
            after[a], found[a] = b[merged], piece[edge[merged]]
        at = np.flatnonzero(starts[:n])
        return at, found[at]

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for batch in batches([pa.RecordBatch.from_arrays([words], ["word"])], "word", _LATTICE_BYTES):
            flat, offsets = text_bytes(pc.replace_substring(batch["word"], " ", SPACE))
            chars = np.frombuffer(flat.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.int64)
            byte = np.append(np.flatnonzero(flat & 0xC0 != 0x80), len(flat))
            word = np.searchsorted(byte, offsets)
            at, piece = self.fold(chars, np.repeat(word[1:], np.diff(word)))
            # A character without a piece is spelled by its bytes.
            size = np.ones(len(at), np.int64)
            spelled = piece < 0
            if self.byte_id is None:
                piece[spelled] = self.unknown
            else:
                size[spelled] = (byte[at + 1] - byte[at])[spelled]
            out = np.repeat(piece, size)
            if self.byte_id is not None:
                out[out < 0] = self.byte_id + flat[np.repeat(byte[at[spelled]], size[spelled]) + count_up(size[spelled])]
            before = np.concatenate([[0], np.cumsum(size)])
            ids.append(out.astype(np.uint32))
            sizes.append(np.diff(before[np.searchsorted(at, word)]))
        return np.concatenate(ids), np.concatenate(sizes)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of every text: ``doc_id``, ``text_hash`` and ``ids`` (little-endian 32-bit integers).

    Equals what the model at path ``model`` gives for the whole text. NULL and empty texts
    have no ids. Every row gives one row, also where ``doc_id`` is missing or repeated;
    ``text_hash`` (xxhash64, NULL as empty) tells which text it was. Only ``doc_id`` and
    ``text`` are read.
    """
    pieces = load_pieces(model)

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tuple(pieces))
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = PieceEncoder(pieces)
        for batch in batches(rows, "text", most=4 << 20):
            text = batch["text"].cast(pa.large_string()).fill_null("")
            ids, ends = _ENCODERS[key].encode(pc.replace_substring_regex(text, r"\A(?s:(.))", r" \1"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], _as_binary(ids.astype("<u4"), 4 * ends)], names=["doc_id", "text_hash", "ids"])

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return docs.mapInArrow(encode, "doc_id long, text_hash long, ids binary")


def _as_binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``data``, cut at ``ends``."""
    whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    return whole.cast(pa.binary())


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """Turns ``ids`` back into ``text``; other columns stay. Special pieces have no text."""
    pieces = load_pieces(model)
    data = [b"" if r == -1 else bytes([int(p[3:5], 16)]) if r == -2 else p.replace(SPACE, " ").encode() for p, r in pieces]
    names = [c for c in encoded.columns if c != "ids"]

    def decode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(data, pa.large_binary())
        for batch in rows:
            ids = batch["ids"].cast(pa.large_binary()).fill_null(b"")
            sizes = pc.binary_length(ids).to_numpy() // 4
            said = spelled.take(pa.array(np.frombuffer(b"".join(ids.to_pylist()), "<u4")))
            starts = np.frombuffer(said.buffers()[1], np.int64)
            texts = _as_binary(said.buffers()[2], starts[np.concatenate([[0], np.cumsum(sizes)])])
            try:
                text = texts.cast(pa.string())
            except pa.ArrowInvalid:  # some ids don't spell whole characters
                text = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pc.replace_substring_regex(text, r"\A ", "")], names=[*names, "text"])

    return encoded.mapInArrow(decode, encoded.drop("ids").withColumn("text", F.lit("")).schema)


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes all documents, decodes them again and compares each text with the original."""
    docs, model = read(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    told = encode_documents(docs, model).select("doc_id", F.floor(F.length("ids") / 4).alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "text_hash", "ids")
    same = F.xxhash64("text") == F.col("text_hash")
    return decode_documents(told, model).select("doc_id", "n_pieces", "ids_crc32", same.alias("same_text"))
