"""Main text of web pages as the maximum-scoring stretch of their markup.

A page is a sequence of words and tags. Words score by the element they stand in and tags by
their name, with weights learned from pages that mark their content with ``<article>`` or
``<main>``: what is usual inside scores high, what is usual outside scores low. One scan
finds the stretch with the largest sum.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.storage import read, stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|iframe|textarea|title)(?![\w-]).*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|[^<]+|<", re.I | re.S)
# Elements that don't start a new block of text.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements that stand in a line of text like a word, though they can hold other elements.
EMBEDDED = frozenset("audio button canvas math noscript object picture select svg template video".split())
# Elements without content or closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next one of these begins, unless a list or table begins between them.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th", "tr"), "th": ("td", "th", "tr")}
MARKED = frozenset(["article", "main"])
# Elements, and names of a class, id or role, that are never main text even inside of it.
LEFT_OUT = frozenset("nav footer aside form button select dialog menu svg noscript template".split())
_PART = r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|menu|nav\w*|newsletter|notice|promo\w*|related|share|sidebar|social|sponsor\w*"
_PLACE = r"area|article|bar|block|bottom|box|buttons?|container|content|footer|form|group|header|inner|items?|left|links?|list|main|page|panel|posts?|right|section|site|slot|top|unit|widget|wrap(?:per)?"
# A name such as "comments" or "post-comments", but not "comments-open" or "no-ads".
LEFT_OUT_NAME = re.compile(rf"(?:(?:{_PLACE})[-_]+)*(?:{_PART})(?:[-_]+(?:{_PLACE}|{_PART}|\d+))*", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Elements that hold the whole page or its content: their names describe the page, not a part to leave out.
WHOLE = frozenset("html body main article".split())
# Pages that each element counts for before any are seen: inside and outside of main text.
PRIOR = defaultdict(lambda: (1.0, 1.0), {name: (6.0, 1.0) for name in "p h1 h2 h3 blockquote pre article main".split()}
                    | {name: (1.0, 6.0) for name in "nav footer aside form header body head a ul".split()})


def _named_left_out(attributes: str) -> bool:
    """Whether a whole name in a tag's class, id or role marks the element as left out."""
    return any(LEFT_OUT_NAME.fullmatch(name) for key, *values in ATTRIBUTE.findall(attributes)
               if key.lower() in ("class", "id", "role") for name in "".join(values).split())


def parse(html: str) -> Iterator[tuple[str, str, str, bool]]:
    """Yields (kind, element, text, left out) for each ``word`` stretch, ``open`` and ``close`` tag.

    An element without a closing tag ends where HTML ends it, at the latest with the one it stands in.
    """
    stack, left_out = [("body", False)], 0

    def close(names: tuple[str, ...], up_to: tuple[str, ...] = ()) -> None:
        nonlocal left_out
        for at in range(len(stack) - 1, 0, -1):
            if stack[at][0] in up_to:
                return
            if stack[at][0] in names:
                left_out -= sum(flag for _, flag in stack[at:])
                del stack[at:]
                return

    for found in TOKEN.finditer(html):
        name = (found[3] or "").lower()
        if not name:
            if found[0][0] != "<" or found[0] == "<":
                yield "word", stack[-1][0], unescape(found[0]), left_out > 0
            continue
        inline = name in INLINE or name in EMBEDDED or "-" in name
        if found[2]:
            yield "close", "span" if inline and name != "br" else name, "", left_out > 0
            if name not in INLINE:
                close((name,))
            continue
        if not inline and stack[-1][0] == "p":
            close(("p",))
        if name in ENDED_BY:
            close(ENDED_BY[name], ("ul", "ol", "dl", "table"))
        if name == "header" and any(outer in MARKED for outer, _ in stack):
            name = "section"  # of the article, not of the page
        if name not in VOID and not found[4].endswith("/") and (name in EMBEDDED or name not in INLINE):
            flag = name in LEFT_OUT or name not in WHOLE and _named_left_out(found[4])
            if flag or not inline:
                stack.append((name, flag))
                left_out += flag
        yield "open", "span" if inline and name != "br" else name, "", left_out > 0


def main_text(html: str | None, weights: dict[tuple[str, str], float]) -> str:
    """The main text of a page, a line for each block; empty if there is none."""
    tokens = list(parse(html or ""))
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, (kind, name, text, left_out) in enumerate(tokens):
        if kind == "word":
            n = len(text.split())
            total += n * (-1.0 if left_out else weights.get((kind, name), 0.1))
        elif not left_out:
            total += min(0.0, weights.get(("tag", name), 0.0)) - 0.01
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    blocks = [""]
    for kind, name, text, left_out in tokens[slice(*region)]:
        if kind == "word":
            blocks[-1] += "" if left_out else text
        elif name == "br":
            blocks[-1] += " "
        elif name not in INLINE:
            blocks.append("")
    return "\n".join(block for block in (" ".join(b.split()) for b in blocks) if block)


def learn_weights(pages: DataFrame) -> dict[tuple[str, str], float]:
    """Log odds of standing inside main text, for words by element and for tags by name.

    Counts all pages of ``pages`` that have an ``<article>`` or ``<main>``. Elements on fewer
    than one in a thousand of them keep the weight of their prior.
    """

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
        for batch in rows:
            for html in batch["html"].to_pylist():
                tokens, inside, here = list(parse(html or "")), 0, set()
                if not any(name in MARKED for _, name, _, _ in tokens):
                    continue
                for kind, name, text, left_out in tokens:
                    if name in MARKED and kind != "word":
                        inside += 1 if kind == "open" else -1
                    elif kind != "word" or text.strip():
                        here.add(("word" if kind == "word" else "tag", name, inside > 0 and not left_out))
                for kind, name, within in here | {("page", "", True)}:
                    seen[kind, name][0 if within else 1] += 1
        keys = list(seen)
        yield pa.RecordBatch.from_arrays([
            pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
            pa.array([seen[k][0] for k in keys], pa.int64()), pa.array([seen[k][1] for k in keys], pa.int64())],
            names=["kind", "name", "inside", "outside"])

    counts = stored(pages.select("html").mapInArrow(count, "kind string, name string, inside long, outside long").groupBy(
        "kind", "name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")), "tag-counts")
    n = counts.where("kind = 'page'").agg(F.max("inside")).first()[0] or 0
    weights = {(kind, name): _log_odds(name, 0, 0) for name in PRIOR for kind in ("word", "tag")}
    for r in counts.where((F.col("kind") != "page") & (F.col("inside") + F.col("outside") >= max(1, n / 1000))).collect() if n else []:
        weights[r["kind"], r["name"]] = _log_odds(r["name"], r["inside"], r["outside"])
    return weights


def _log_odds(name: str, inside: int, outside: int) -> float:
    from math import log

    prior = PRIOR.get(name, (1.0, 1.0))
    return log((inside + prior[0]) / (outside + prior[1]))


def extract_main_text(pages: DataFrame, weights: dict[tuple[str, str], float]) -> DataFrame:
    """Adds ``text`` to every row of ``pages`` (``page_id``, ``url``, ``html``); other columns go.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are lines. A NULL or empty page, or one without main text, has an empty text.
    """

    def extract(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [main_text(html, weights).encode("utf-8", "replace").decode() for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read(spark, tables_dir, "pages")
    return extract_main_text(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
