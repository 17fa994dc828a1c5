"""Token ids of whole texts, each distinct word encoded once.

Byte-level, word-level and SentencePiece BPE tokenizers never let a token run over the single space
before a word, so a text can be cut there, its distinct pieces encoded, and their ids put
together again. The result equals encoding the text in one call.
"""

from __future__ import annotations

import json
import os
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardstat.llm.words import text_bytes

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Words that a worker remembers. Frequent words come early; later ones are learned for a batch only.
CACHED_WORDS = 600_000

# A text is cut at a space between two of these bytes. A word can start with a printable ASCII
# character or with a multi-byte one whose first byte starts no white space and no U+2581.
_BEFORE = np.ones(256, dtype=bool)
_BEFORE[[32, 0x81]] = False
_AFTER = np.zeros(256, dtype=bool)
_AFTER[[*range(33, 127), *range(0xC3, 0xF5)]] = True
_AFTER[[0xE1, 0xE2, 0xE3]] = False
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True

# How byte-level BPE splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# How word-level BPE does; its tokens never hold letters or digits together with other characters, but for "'s" and the like.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

_ENCODERS: dict[int, TextEncoder] = {}


def load_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once on Spark's driver and sent with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_level_tokens(tokenizer_json: str) -> list[bytes] | None:
    """The bytes of each id of a byte-level BPE tokenizer; None for tokenizers of another kind.

    Such a vocabulary writes printable Latin-1 characters as themselves and the other bytes as the
    characters from U+0100 on. Its ids must follow the order of its merges.
    """
    file = json.loads(tokenizer_json)
    model, split = file["model"], file.get("pre_tokenizer") or {}
    if (file.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or model.get("ignore_merges")):
        return None
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocab = model["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    special = {t["id"] for t in file.get("added_tokens", ())}
    if any(a >= b for a, b in zip(merged, merged[1:])) or (merged and merged[0] < 256):
        return None
    tokens = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        tokens[i] = b"" if i in special else bytes(byte_of[c] for c in token)
    return tokens


def splits_at_marks(tokenizer_json: str) -> bool:
    """Whether a tokenizer splits texts by ``WORD_PATTERN`` and changes single characters at most before."""
    file = json.loads(tokenizer_json)
    first = ((file.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    normalizer = file.get("normalizer") or {}
    steps = normalizer.get("normalizers", [normalizer] if normalizer else [])
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    return ((first.get("pattern") or {}).get("Regex") == WORD_PATTERN and first.get("behavior") == "Removed" and first.get("invert") is True
            and all(step == spaces or step["type"] in ("NFC", "Lowercase") for step in steps))


class ByteLevelEncoder:
    """Byte-level BPE of many words in one call."""

    def __init__(self, tokens: list[bytes]):
        import tiktoken

        ranks = {token: i for i, token in enumerate(tokens) if token}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.array([len(token) for token in tokens])

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words``, one word after the other, and how many each has.

        Words that start with a space are encoded together: that is where a text can be cut.
        """
        flat, offsets = text_bytes(words)
        filled = np.diff(offsets) > 0
        alone = np.zeros(len(words), dtype=bool)
        alone[filled] = (flat[offsets[:-1][filled]] != 32)
        alone[1:] |= alone[:-1]  # what follows could belong to a word without a space
        starts = np.flatnonzero(alone | (np.arange(len(words)) == 0))
        ids, sizes = [], np.zeros(len(words), np.int64)
        for a, b in zip(starts, [*starts[1:], len(words)], strict=True):
            found = np.asarray(self.encoding.encode_to_numpy(flat[offsets[a] : offsets[b]].tobytes().decode()), np.uint32)
            ends = np.searchsorted(np.cumsum(self.lengths[found]), offsets[a + 1 : b + 1] - offsets[a], "right")
            sizes[a:b] = np.diff(ends, prepend=0)
            ids.append(found)
        return np.concatenate(ids) if ids else np.empty(0, np.uint32), sizes


class WordTable:
    """Cuts texts into words and remembers what subclasses learn about each distinct one."""

    def __init__(self) -> None:
        self.words = pa.array([], pa.large_string())

    def keep(self, n: int) -> None:
        """Forgets all but the first ``n`` words."""
        self.words = self.words[:n]

    def learn(self, words: pa.Array) -> None:
        """Adds what is to be known about new words, in their order."""
        raise NotImplementedError

    def cuts(self, flat: np.ndarray) -> np.ndarray:
        """Marks the bytes before which a text is cut, and its end."""
        cut = np.zeros(len(flat) + 1, dtype=bool)
        cut[1:-2] = (flat[1:-1] == 32) & _BEFORE[flat[:-2]] & _AFTER[flat[2:]]
        return cut

    def places(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word of ``text`` in the table, and the first word of every row."""
        flat, offsets = text_bytes(text)
        cut = self.cuts(flat)
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        data = flat if len(flat) else np.zeros(1, np.uint8)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data)))
        if len(self.words) > CACHED_WORDS:
            self.keep(CACHED_WORDS)
        coded = words.dictionary_encode()
        known = pc.index_in(coded.dictionary, self.words)
        place = known.fill_null(0).to_numpy().astype(np.int64)
        if known.null_count:
            new = pc.is_null(known)
            place[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(known.null_count)
            fresh = coded.dictionary.filter(new)
            self.learn(fresh)
            self.words = pa.concat_arrays([self.words, fresh])
        return place[coded.indices.to_numpy()], np.searchsorted(cuts, offsets)


class WordEncoder(WordTable):
    """Remembers the ids of each distinct word and puts texts together from them."""

    def __init__(self) -> None:
        super().__init__()
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def keep(self, n: int) -> None:
        super().keep(n)
        self.ends = self.ends[: n + 1]
        self.ids = self.ids[: self.ends[-1]]

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words``, one word after the other, and how many each has."""
        raise NotImplementedError

    def learn(self, words: pa.Array) -> None:
        ids, sizes = self.ids_of(words)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, text: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, each followed by ``end_id`` if there is one, and the offset of each row."""
        place, rows = self.places(text)
        begin, size = self.ends[place], self.ends[place + 1] - self.ends[place]
        before = np.concatenate([[0], np.cumsum(size)])
        found = self.ids[np.repeat(begin, size) + count_up(size)]
        if end_id is None:
            return found, before[rows]
        # A row's ids come after those of earlier rows and their end ids.
        ends = before[rows] + np.arange(len(rows))
        out = np.full(int(ends[-1]), end_id, np.uint32)
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        out[np.repeat(before[:-1] + row, size) + count_up(size)] = found
        return out, ends


class PartEncoder(WordEncoder):
    """Encodes words for a tokenizer that splits by ``WORD_PATTERN``: "word" and "word," share a part.

    Words are cut between letters or digits and ASCII marks or white space. Beyond ASCII only the letters
    from U+00C0 to U+00FF are told from marks; there is no cut beside other characters.
    """

    # Stands between parts that are encoded in one call.
    BETWEEN = "\x01"

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.between = tokenizer.encode(self.BETWEEN, add_special_tokens=False).ids

    def cuts(self, flat: np.ndarray) -> np.ndarray:
        letter = _LETTER[flat]
        accented = np.flatnonzero(flat[:-1] == 0xC3)
        accented = accented[(flat[accented + 1] != 0x97) & (flat[accented + 1] != 0xB7)]
        letter[accented] = letter[accented + 1] = True
        mark = (flat < 128) & ~letter
        cut = np.zeros(len(flat) + 1, dtype=bool)
        cut[1:-1] = (letter[:-1] & mark[1:]) | (mark[:-1] & (flat[:-1] != ord("'")) & letter[1:])
        return cut

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = words.to_pylist()
        if len(self.between) == 1:
            joined = [f" {self.BETWEEN} ".join([*parts[i : i + 128], ""]) for i in range(0, len(parts), 128)]
            ids, _ = library_ids(self.tokenizer, joined)
            ends = np.flatnonzero(ids == self.between[0])
            if len(ends) == len(parts):  # else a part holds that character itself
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return library_ids(self.tokenizer, parts)


class TextEncoder(WordEncoder):
    """Encodes text columns; special tokens written out in a text are ordinary text."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        tokens = byte_level_tokens(tokenizer_json)
        self.byte_level = ByteLevelEncoder(tokens) if tokens else None
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.parts = PartEncoder(self.tokenizer) if splits_at_marks(tokenizer_json) else None

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.byte_level:
            return self.byte_level(words)
        if self.parts:
            ids, ends = self.parts.encode(words)
            return ids, np.diff(ends)
        return library_ids(self.tokenizer, words.to_pylist())


def library_ids(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of ``texts``, one text after the other, and how many each has."""
    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


def count_up(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


def encoder(tokenizer_json: str) -> TextEncoder:
    """This worker's encoder for a tokenizer; it keeps the words it has seen."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]
