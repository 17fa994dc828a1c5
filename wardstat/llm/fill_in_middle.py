"""Fill-in-the-middle training texts: a text's middle is moved to its end, behind markers.

A text is cut at two units, characters or words. A Fenwick tree over fixed blocks of the text's
bytes stores how many units and how many code points each block holds. A binary descent of the
tree finds the block of a cut, and only that block is then searched for the exact place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.llm.storage import read
from wardstat.llm.words import batches, text_bytes, word_starts

# Bytes of text in a block of the tree.
BLOCK = 256
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_COLUMNS = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
            T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
            T.StructField("output", T.StringType())]


class TextBlocks:
    """Places in a run of UTF-8 bytes, found by the number of units that start before them."""

    def __init__(self, flat: np.ndarray, unit_starts: np.ndarray):
        self.unit_starts, self.code_points = unit_starts, (flat & 0xC0) != 0x80
        blocks = -(-len(flat) // BLOCK)
        counts = np.zeros((blocks + 1, 2), np.int64)
        if blocks:
            at = np.arange(blocks) * BLOCK
            counts[1:, 0] = np.add.reduceat(self.unit_starts, at, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self.code_points, at, dtype=np.int64)
        # Node i holds the sums of the last (i & -i) blocks up to block i.
        total = np.cumsum(counts, axis=0)
        node = np.arange(blocks + 1)
        self.tree = total - total[node - (node & -node)]

    def find(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte at which each of ``units`` (numbered from 0) starts, and the code points before it."""
        block, before = np.zeros(len(units), np.int64), np.zeros((len(units), 2), np.int64)
        step = 1 << max(len(self.tree) - 1, 1).bit_length()
        while step:
            ahead = np.minimum(block + step, len(self.tree) - 1)
            taken = (block + step < len(self.tree)) & (before[:, 0] + self.tree[ahead, 0] <= units)
            before[taken] += self.tree[ahead[taken]]
            block[taken] += step
            step >>= 1
        places, points = np.empty(len(units), np.int64), before[:, 1]
        for i, (start, left) in enumerate(zip(block * BLOCK, units - before[:, 0], strict=True)):
            inside = np.flatnonzero(self.unit_starts[start : start + BLOCK])[left]
            places[i] = start + inside
            points[i] += np.count_nonzero(self.code_points[start : start + inside])
        return places, points


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   unit: str = "character", markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> DataFrame:
    """Adds a fill-in-the-middle ``output`` to every row of ``docs``, cut by ``doc_id`` and ``seed``.

    - ``n``: units of the text. It is cut after two drawn numbers of units into prefix, middle and
      suffix; any of them may be empty.
    - ``form``: ``psm`` for ``<P>prefix<S>suffix<M>middle``, ``spm`` for
      ``<S>suffix<P>prefix<M>middle``, ``plain`` for the unchanged text. Empty texts and texts that
      hold a marker stay plain, and ``plain_percent`` of the others.
    - ``prefix_chars``, ``middle_chars``: code points, NULL if plain.

    ``unit`` is ``character`` (a code point) or ``word`` (a word with the white space after it; a
    cut before the first word is the text's start). A NULL text counts as empty, a missing
    ``doc_id`` as an empty one, and rows with equal ids are cut alike. Existing columns of these
    names are replaced.
    """
    if unit not in ("character", "word"):
        raise ValueError(f"unit must be 'character' or 'word', not {unit!r}")
    added = {f.name for f in _COLUMNS}
    kept = [f for f in docs.schema.fields if f.name not in added]
    p, s, m = (marker.encode() for marker in markers)

    def cut(batch: pa.RecordBatch) -> list[tuple]:
        flat, offsets = text_bytes(batch["text"])
        starts = (flat & 0xC0) != 0x80 if unit == "character" else word_starts(flat, offsets)
        blocks = TextBlocks(flat, starts)
        filled = np.flatnonzero(np.diff(offsets))
        units = np.zeros(len(offsets), np.int64)
        points = np.zeros(len(offsets), np.int64)
        if len(filled):
            units[filled + 1] = np.add.reduceat(starts, offsets[filled], dtype=np.int64)
            points[filled + 1] = np.add.reduceat(blocks.code_points, offsets[filled], dtype=np.int64)
        units, points = np.cumsum(units), np.cumsum(points)
        rows, wanted = [], []
        for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
            text, n = flat[offsets[i] : offsets[i + 1]].tobytes(), int(units[i + 1] - units[i])
            h = _draws(doc_id, seed)
            if not text or h[2] % 100 >= 100 - plain_percent or p in text or s in text or m in text:
                rows.append((n, "plain", text, None))
                continue
            after = sorted((h[0] % (n + 1), h[1] % (n + 1)))
            rows.append((n, "spm" if h[3] % 100 < suffix_first_percent else "psm", text, after))
            wanted += [units[i] + k for k in after if 0 < k < n]
        found = iter(zip(*blocks.find(np.array(wanted, np.int64)), strict=True))
        out = []
        for i, (n, form, text, after) in enumerate(rows):
            if after is None:
                out.append((n, form, None, None, text))
                continue
            ends = {0: (0, 0), n: (len(text), int(points[i + 1] - points[i]))}
            (a, a_points), (b, b_points) = (
                ends[k] if k in ends else tuple(int(x - y) for x, y in zip(next(found), (offsets[i], points[i]), strict=True))
                for k in after)
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            parts = [p, prefix, s, suffix, m, middle] if form == "psm" else [s, suffix, p, prefix, m, middle]
            out.append((n, form, a_points, b_points - a_points, b"".join(parts)))
        return out

    def work(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, "text"):
            n, form, prefix, middle, output = zip(*cut(batch), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                names=[*(f.name for f in kept), *(f.name for f in _COLUMNS)])

    return docs.select(*(f.name for f in kept)).mapInArrow(work, T.StructType([*kept, *_COLUMNS]))


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    p, s, m = markers

    def between(a: str, b: str) -> Column:
        return F.substring_index(F.substring_index(output, a, -1), b, 1)

    middle = F.substring_index(output, m, -1)
    return (F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
            .when(form == "spm", F.concat(between(p, m), middle, between(s, p))).otherwise(output))


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle texts of all documents as checksums, with those of the texts restored from them."""
    made = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
