"""Fill-in-the-middle texts against a plain Python version. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm.fill_in_middle import TextBlocks, fill_in_middle, restored_text

DOCS = "doc_id long, text string, form string, extra int"


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    parts = text[:a], text[b:], text[a:b]
    output = "<S>{1}<P>{0}<M>{2}" if h[3] % 100 < 20 else "<P>{0}<S>{1}<M>{2}"
    return n, "spm" if h[3] % 100 < 20 else "psm", a, b - a, output.replace("{0}", parts[0]).replace("{1}", parts[1]).replace("{2}", parts[2])


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    letters = "ab é\n中😀<>PSM"
    rows = [(i, "".join(draw.choice(letters) for _ in range(draw.choice([0, 1, 2, 30, 300, 3000])))) for i in range(300)]
    rows += [(300, None), (301, "with <S> inside"), (None, "no id"), (5, "again"), (5, "again"), (302, "é中" * 200_000)]
    return spark.createDataFrame([(*r, "own", 7) for r in rows], DOCS)


def test_matches_the_plain_version_and_restores_every_text(docs):
    made = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(made) == docs.count() and {r["form"] for r in made} == {"plain", "psm", "spm"}
    expected = sorted((plain_version(r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    assert sorted(((r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in made), key=str) == expected
    assert all(r["restored"] == (r["text"] or "") and r["extra"] == 7 for r in made)


def test_words_are_never_cut(spark):
    rows = [(i, " one  two\nthree é中 four ") for i in range(60)] + [(60, "   ")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), unit="word", plain_percent=0)
    made = made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert all(r["restored"] == r["text"] for r in made)
    assert {r["n"] for r in made} == {5, 0}
    starts = {0, 1, 6, 10, 16, 19, len(rows[0][1])}
    assert {r["prefix_chars"] for r in made if r["n"]} <= starts
    assert {r["prefix_chars"] + r["middle_chars"] for r in made if r["n"]} <= starts


def test_empty_tables(spark, docs):
    assert fill_in_middle(docs.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 255, 256, 257, 5000])
def test_blocks_find_every_unit(size):
    flat = np.frombuffer(("aé中" * size).encode()[: size * 3 - size * 3 % 6], np.uint8)
    starts = (flat & 0xC0) != 0x80
    places, points = TextBlocks(flat, starts).find(np.arange(starts.sum()))
    assert places.tolist() == np.flatnonzero(starts).tolist() and points.tolist() == list(range(starts.sum()))
