"""Document operators on small tables, against brute force, with odd rows. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from wardstat.llm.language_model import score_texts
from wardstat.llm.main_text import extract_main_text, learn_weights
from wardstat.llm.repeated_passages import repeated_passages, wide_nodes, without_passages
from wardstat.llm.similar_documents import part_names, similar_documents
from wardstat.llm.toxicity import learn_toxicity, score_toxicity
from wardstat.llm.words import hash_words

DOCS = "doc_id long, text string, tiles string, score string"


def invented(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(4)) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = invented(1, 200), invented(2, 60)
    edited = [*base[:100], "changed", *base[101:]]
    rows = [(1, " ".join(base)), (2, " ".join(edited).upper()), (3, " ".join(base)), (4, " ".join(invented(3, 90) + passage)),
            (5, " ".join(passage + invented(4, 90))), (6, None), (7, ""), (8, " \n\t "), (9, "one"), (10, "One"), (11, "x" * 5000), (None, " ".join(base)),
            (12, " ".join(invented(5, 120))), (12, " ".join(invented(5, 120)))]
    return spark.createDataFrame([(*r, "own", None) for r in rows], DOCS)


def test_word_hashes_follow_the_word_rule():
    texts = ["Ab cD\x0bab", None, "", " x\t", "É é the\nThe", "last"]
    found = hash_words(pa.array(texts))
    lower = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    assert np.diff(found.rows).tolist() == [len(w) for w in lower]
    names = {}
    for word, value in zip([w for words in lower for w in words], found.hashes, strict=True):
        assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_similar_documents(spark, docs):
    rows = similar_documents(docs).collect()
    assert len(rows) == 14
    found = {r["doc_id"]: r["component_id"] for r in rows}
    assert [found[i] for i in (1, 2, 3, None)] == [1, 1, 1, 1]
    assert [found[i] for i in (4, 5, 6, 7, 8, 9, 10, 11, 12)] == [4, 5, 6, 7, 8, 9, 9, 11, 12]
    assert {r["n_shingles"] for r in rows if r["doc_id"] in (6, 7, 8)} == {0}
    assert similar_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize("size", [3, 7, 20, 100, 900])
def test_similar_sets_share_a_named_part(size):
    draw = np.random.default_rng(size)
    for _ in range(200):
        own = np.unique(draw.integers(0, 1 << 62, size).astype(np.uint64))
        other = np.unique(np.concatenate([own[: len(own) - draw.integers(0, size // 8 + 1)], draw.integers(0, 1 << 62, draw.integers(0, size // 8 + 1)).astype(np.uint64)]))
        common = len(np.intersect1d(own, other))
        if 100 * common >= 85 * (len(own) + len(other) - common):
            assert set(part_names(own, 85, 100)) & set(part_names(other, 85, 100))


def test_repeated_passages_are_found_and_cut(spark, docs):
    passages = repeated_passages(docs)
    found = {r["doc_id"]: r for r in passages.collect()}
    assert {2, 3, 5} <= set(found) and not {1, 4, 6, 7, 9, 11} & set(found)
    assert found[5]["source_doc_id"] == 4 and found[5]["first_word"] == 0 and 58 <= found[5]["last_word"] <= 60
    cut = without_passages(docs, passages)
    assert cut.columns == docs.columns and cut.count() == 14
    kept = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert kept[6] is None and kept[3].strip() == "" and len(kept[5].split()) in (89, 90, 91)


def test_slightly_different_copies_find_the_earlier_document_they_match(spark):
    # One made-up passage in many texts, with another word changed in each.
    passage, draw, rows = invented(8, 50), random.Random(9), []
    for i in range(200):
        at = draw.randrange(50)
        rows.append((i, " ".join([*invented(1000 + i, 20), *passage[:at], f"changed{i}", *passage[at + 1 :], *invented(2000 + i, 20)])))
    parts = [[" ".join(words[k : k + 5]) for k in range(len(words) - 4)] for words in (text.split() for _, text in rows)]
    sets, expected = [set(p) for p in parts], set()
    for i, own in enumerate(parts):
        for other in sets[:i]:
            common = np.cumsum([0, *(s in other for s in own)])
            if (common[46:] - common[:-46]).max() >= 0.8 * 46:
                expected.add(i)
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(expected) > 150 and {r["doc_id"] for r in found} == expected
    assert all(r["source_doc_id"] < r["doc_id"] for r in found)


def test_wide_nodes_are_those_of_the_cartesian_tree():
    draw = np.random.default_rng(5)
    for n, width in ((200, 10), (50, 50), (30, 1), (9, 10)):
        values = draw.integers(0, 60, n).astype(np.uint64)
        expected, todo = set(), [(0, n - 1)]
        while todo:
            a, b = todo.pop()
            if b - a + 1 >= width:
                at = min(range(a, b + 1), key=lambda i: (values[i], i))
                expected.add((at, a, b))
                todo += [(a, at - 1), (at + 1, b)]
        assert set(zip(*(x.tolist() for x in wide_nodes(values, width)), strict=True)) == expected


def test_toxicity_separates_held_out_texts(spark):
    # Stand-ins for insults; the texts are made up for the test.
    bad = ["grumblewort", "snarkfish", "blatherskite"]
    text = lambda i, toxic: " ".join(invented(i, 60) + (random.Random(i).sample(bad, 1 + i % 3) if toxic else [])).title()
    known = spark.createDataFrame([(i, text(i, i % 4 < 2)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(400)], "doc_id long, toxic int")
    model = learn_toxicity(known, labels)
    long = [*invented(900, 20_000), bad[1], *invented(901, 20_000)]
    rows = [(i, text(i, i % 2), "own", None) for i in range(300, 340)]
    rows += [(1, None, "own", None), (2, "", "own", None), (3, " ".join(invented(902, 40_000)), "own", None), (341, " ".join(long), "own", None)]
    scored = score_toxicity(spark.createDataFrame(rows, DOCS), model).collect()
    assert len(scored) == len(rows) and all((r["score"] >= 0.7) == (r["doc_id"] >= 300 and r["doc_id"] % 2 == 1) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in scored) and model.scores == sorted(model.scores)
    assert learn_toxicity(known.limit(0), labels).scores == [0.5]
    assert score_toxicity(known.limit(0), model).collect() == []


def test_tags_without_an_end_leave_later_text_in(spark):
    # Made-up pages: something odd stands between a title with a paragraph and the next paragraph.
    odd = ['<hr class="share">', '<p class="notice">Notice', '<svg viewBox="0"/>', "<svg-icon></svg-icon>", '<div class="ad-box"><p>Buy</div>',
           '<ul class="post-comments"><li>One<li>Two</ul>', '<div class="comment-list">Nice</div>', '<div class="cookie-notice">Agree</div>',
           '<div class="nav-menu"><a>Home</a></div>', "<svg><title>x</title><text>y</text></svg>", "<button>Send</button>", '<div class="share">Share']
    page = "<body><header>Site</header><article><header><h1>Title</h1></header><p>First words here.</p>{}{}</article><footer>End</footer></body>"
    rows = [(i, "u", page.format(x, "</div><p>More words here.</p>" if x.endswith("Share") else "<p>More words here.</p>")) for i, x in enumerate(odd)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(pages, learn_weights(pages)).collect()}
    assert texts == {i: "Title\nFirst words here.\nMore words here." for i in range(len(odd))}


def test_language_model_prefers_texts_like_those_it_learned(spark):
    from pyspark.sql import functions as F

    words = invented(7, 12)
    line = " ".join(words)
    rows = [(i, line) for i in range(20)] + [(100, line), (101, " ".join(reversed(words))), (102, None), (103, "unheard")]
    scored = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert scored[100]["score"] > scored[101]["score"] and scored[100]["score"] > scored[100]["base_score"]
    assert (scored[102]["n_tokens"], scored[103]["n_known"], scored[100]["train_tokens"]) == (1, 1, 20 * 13)


def test_word_counts_equal_brute_force(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    # Made-up texts: few words in many texts, with odd rows, repeated and missing ids and a very long text.
    some = invented(8, 40)
    texts = [" ".join(random.Random(i).choices(some, k=i % 23)).upper() for i in range(60)] + [None, "", " \t\n", "é É\x0bx", "ab " * 200_000]
    rows = [(i // 2, text) for i, text in enumerate(texts)] + [(None, "ab cd")]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for _, t in rows]
    counts = Counter(w for (i, _), found in zip(rows, tokens, strict=True) if i is not None and i % 3 for w in found)
    n, v = sum(counts.values()), len(counts)
    expected = [(-1 if i is None else i, len(found), sum(counts[w] > 0 for w in found), n, sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in found))
                for (i, _), found in zip(rows, tokens, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    scored = score_texts(docs, F.col("doc_id") % 3 != 0).fillna(-1, ["doc_id"]).collect()
    found = sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in scored)
    assert [r[:4] for r in found] == [r[:4] for r in sorted(expected)]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in sorted(expected)], rel=1e-9)
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in scored)
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_mixture_weights_count_every_block(spark):
    from pyspark.sql import functions as F

    # Made-up texts of two kinds: most repeat a line, a few mix its words.
    line = invented(7, 30)
    rows = [(i, " ".join(line if i % 10 else random.Random(i).sample(line, 30))) for i in range(80)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = ({r["doc_id"]: r["score"] for r in score_texts(texts.repartition(n, "doc_id"), F.lit(True)).collect()} for n in (1, 40))
    assert one == pytest.approx(many, rel=1e-9)


def test_page_and_article_classes_leave_their_text_in(spark):
    # Made-up pages, whose classes describe the page.
    text = '<h1>Title</h1><p>Some words inside.</p><div class="wide sidebar"><p>Other pages</p></div>'
    pages = [f'<body class="has-sidebar"><article class="post comments-open">{text}</article></body>', f'<html class="banner"><body class="sidebar"><main id="share">{text}</main></body></html>',
             f'<body><div class="no-ads" data-id="menu" title="class=ad">{text}</div></body>']
    table = spark.createDataFrame([(i, "u", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    assert {r["text"] for r in extract_main_text(table, learn_weights(table)).collect()} == {"Title\nSome words inside."}


def test_main_text_of_pages(spark):
    # Made-up pages: one marks its article, one doesn't, the others are empty.
    article = '<nav><a>Home</a></nav><div class="ad">Buy now</div><article><h1>A &amp; B</h1><p>First\n  part<br>here.<p>Next.</article><footer>c</footer>'
    plain = '<header>Site</header><h2>Title</h2><p>Some words <i>in</i>side.</p><div class="comments"><p>I like it</p></div><form><p>Send</p></form>'
    pages = spark.createDataFrame([(1, "u", article, 0), (2, None, plain, 0), (3, "u", None, 0), (4, "u", "", 0)], "page_id long, url string, html string, text int")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(pages, learn_weights(pages)).collect()}
    assert texts == {1: "A & B\nFirst part here.\nNext.", 2: "Title\nSome words inside.", 3: "", 4: ""}
