"""Word hashes of whole Arrow text columns, computed on the UTF-8 bytes with numpy.

A word is a run of bytes other than space and the control characters 9 to 13; A-Z are
lower-cased first. Working on the flat byte buffer keeps memory in proportion to a small
slice of it, however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a slice ends at white space or at the end of a text.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a text column: those of row ``i`` are ``rows[i]:rows[i + 1]``."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # first byte, counted from the start of the row's text
    ends: np.ndarray  # byte after the last
    rows: np.ndarray


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat UTF-8 bytes of a text column and the offset of each row; NULL is empty."""
    text = text.cast(pa.large_string()).fill_null("")
    if text.offset:
        text = pa.concat_arrays([text])
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    data = text.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def _slices(flat: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(flat):
        end = min(at + SLICE_BYTES, len(flat))
        while end < len(flat):
            later = flat[end : end + 4096]
            row_end = offsets[np.searchsorted(offsets, end)]
            space = np.flatnonzero(~_IS_WORD[later])
            stop = min(end + space[0] if len(space) else len(flat), row_end)
            if stop <= end + len(later):
                end = stop
                break
            end += len(later)
        yield at, int(end)
        at = int(end)


def word_starts(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the first byte of every word in the flat bytes of a text column."""
    first = _IS_WORD[flat]
    first[1:] &= ~first[:-1]
    cut = offsets[offsets < len(flat)]
    first[cut] = _IS_WORD[flat[cut]]
    return first


def hash_words(text: pa.Array, is_word: np.ndarray = _IS_WORD) -> Words:
    """Hashes every word of every row. NULL and empty texts have no words.

    ``is_word`` tells for each of the 256 bytes whether it belongs to a word. White space never does.
    """
    flat, offsets = text_bytes(text)
    hashes, starts, ends = [], [], []
    for a, b in _slices(flat, offsets):
        x = _LOWER[flat[a:b]]
        word = is_word[x]
        first = word.copy()
        first[1:] &= ~word[:-1]
        cut = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
        first[cut[cut < b - a]] = word[cut[cut < b - a]]
        begin = np.flatnonzero(first)
        if not len(begin):
            continue
        before = np.cumsum(word, dtype=np.int64)
        index = before[begin] - 1  # of each word's first byte among the word bytes
        length = np.diff(index, append=before[-1])
        value = x[word].astype(np.uint64)
        value += np.uint64(1)
        place = np.arange(len(value)) - np.repeat(index, length)
        value *= np.multiply.accumulate(np.full(int(length.max()), _BASE, np.uint64))[place]
        hashes.append(mix(np.add.reduceat(value, index)))
        starts.append(begin + a)
        ends.append(begin + a + length)
    if not hashes:
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    start, end = np.concatenate(starts), np.concatenate(ends)
    rows = np.searchsorted(start, offsets)
    shift = np.repeat(offsets[:-1], np.diff(rows))
    return Words(np.concatenate(hashes), start - shift, end - shift, rows)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, in order; of the whole text if it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out *= _BASE
        out += hashes[k : len(hashes) - size + 1 + k]
    return mix(out)


def runs_at(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The hashes that :func:`shingles` gives for the runs of ``size`` words at ``starts``."""
    out = np.full(len(starts), size, np.uint64)
    for k in range(size):
        out *= _BASE
        out += hashes[starts + k]
    return mix(out)


def batches(rows: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that a piece has about ``most`` bytes of text, or one row."""
    for batch in rows:
        _, offsets = text_bytes(batch[column])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
