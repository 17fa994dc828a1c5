"""Aligned tokens against a plain Python version on whole texts. All texts are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from wardstat.llm.token_alignment import PairHash, align_tokens
from wardstat.llm.tokens import byte_level_tokens, load_tokenizer, tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = ["The quick  brown fox,\n  and  a dog.", "", None, "héé 漢字 😀 don't", "word " * 2000, "x" * 400, " <|endoftext|> <s> ", "a\x00b c",
         " ", "  two", "a▁b", "in ▁ it", "Relational tokenization misaligns", "The quick brown fox", "misaligns The fox ", "　wide space "]


def plain_version(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    first, tokens = Tokenizer.from_file(tokenizer_path(A)), byte_level_tokens(load_tokenizer(tokenizer_path(A)))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(B))
    spell = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows, counts = [], Counter()
    for text in texts:
        a, b = [], []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            if not b"".join(tokens[i] for i in a) == b"".join(map(spell, b)) == (" " + text).encode():
                a, b = [], []
        ends_a, ends_b = (np.cumsum([len(t) for t in side]).tolist() for side in ([tokens[i] for i in a], [spell(i) for i in b]))
        links = [(x, y) for x, e, s in zip(a, ends_a, [0, *ends_a]) for y, f, t in zip(b, ends_b, [0, *ends_b]) if s < f and t < e]
        groups, at = [], [0, 0]
        for end in sorted(set(ends_a) & set(ends_b)):
            to = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(f"{','.join(map(str, a[at[0]:to[0]]))}|{','.join(map(str, b[at[1]:to[1]]))}")
            at = to
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
        counts.update(set(links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(n_a, n_b, n, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), groups)
            for n_a, n_b, n, links, groups in rows]


@pytest.mark.parametrize("round_pairs", [1 << 20, 40])
def test_equals_the_plain_version(spark, round_pairs):
    texts = [t if t is None or len(t) < 3000 else t[:600] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    found = align_tokens(docs, tokenizer_path(A), tokenizer_path(B), round_pairs).orderBy("doc_id").collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert [tuple(r[n] for n in names) for r in found] == plain_version(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "")], "doc_id long, text string")
    assert align_tokens(docs.limit(0), tokenizer_path(A), tokenizer_path(B)).collect() == []
    assert align_tokens(docs, tokenizer_path(A), tokenizer_path(B)).first()["n_links"] == 0


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000])
def test_pair_hash_is_minimal_and_perfect(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 32, n + n // 10, dtype=np.uint64))[:n].astype(np.uint32)
    index = PairHash(keys)
    assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
    others = np.setdiff1d(np.arange(3000, dtype=np.uint32), keys)
    assert (index.find(others) == -1).all()
