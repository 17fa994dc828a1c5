"""Benchmark passages in documents against a brute-force search. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from wardstat.llm.benchmark_overlap import benchmark_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, span):
    out = []
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            other = words(item)
            size = min(span, len(other))
            windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids.add(item_id)
        out.append((doc_id, len(own), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("span", [10, 4, 7])
def test_equals_brute_force(spark, span):
    draw = random.Random(span)
    some = lambda n: " ".join(draw.choice(["a", "B", "é", "x1"]) for _ in range(n))
    # Few different words, so that windows repeat within and across texts.
    items = [(i, some(draw.choice([1, 2, 3, 6, 9, 10, 11, 40]) + 8 * (i % 3))) for i in range(12)]
    items += [(20, None), (21, " ., "), (22, items[0][1].upper()), (None, some(30)), (3, some(12))]
    docs = [(i, some(draw.choice([0, 1, 9, 10, 60, 200]))) for i in range(60)] + [(60, None), (61, "-"), (5, some(50)), (None, some(50))]
    docs += [(62, "before, " + items[1][1] + "! after"), (63, " ".join(["a"] * 3000))]
    found = benchmark_overlap(spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, spans string"),
                              spark.createDataFrame(items, "item_id long, text string"), span).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in found), key=str) == brute_force(docs, items, span)
    for r in found:
        assert sum(s["end"] - s["start"] for s in r["spans"]) == r["n_hit"]
        assert all(a["end"] < b["start"] for a, b in zip(r["spans"], r["spans"][1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert benchmark_overlap(docs.limit(0), items).collect() == []
    assert [(r["n_words"], r["n_hit"]) for r in benchmark_overlap(docs, items.limit(0)).collect()] == [(2, 0)]
    assert [(r["n_words"], r["n_hit"]) for r in benchmark_overlap(docs, items).collect()] == [(2, 2)]
