"""Main text of web pages by the best-scoring contiguous region.

A page is a sequence of words and tags. Words score positive and tags negative, and one
linear scan finds the stretch with the highest total: the article, with few tags among many
words. How much each tag costs is learned from labelled pages, those that mark their content
with an ``article`` or ``main`` element; the scan itself doesn't need such markup. Elements
that declare themselves to be something else (menus, adverts, forms, reader comments, ...)
are left out before the scan, so one in the middle of an article doesn't end it.

An article may begin or end with a list, a table or a few short lines, whose many tags cost more
than their words earn. So the region found is widened to the whole content element it lies in or,
on a page without one, to the whole element around it, if that consists mostly of the region.

Defined results: a null or empty page, or one without words, gives an empty text. Unclosed
tags, comments and scripts end with the page at the latest. Repeated rows give the same text
each; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# At most this many labelled pages are read to learn the weights.
LABELLED_PAGES = 1000
DEFAULT_TAG = -0.5  # of a tag that no labelled page has
WORD_LIMITS = 0.5, 2.0
# An element around the region belongs to the article if the region has at least this part of its words.
MOSTLY = 0.6

CONTENT = {"article", "main"}
# Elements whose text is never part of an article.
BOILERPLATE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
# The same, said by a class or role, or by an id outside the content; an article's own sections
# have ids such as "search". Outside the content, a word of a class is enough.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
# Tags that don't interrupt a line of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "html", "body"}  # often without an end tag

# A head needs no rule of its own: without these elements it has no text, and it may lack its end tag.
_NO_TEXT = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^<>]*/>"
    # Formulas are text; their tags and their sources in other notations aren't.
    r"|</?(?:math|semantics|none|m(?:i|n|o|s|text|space|row|frac|sqrt|root|style|error|padded|phantom|fenced|enclose|sub|sup|subsup"
    r"|under|over|underover|multiscripts|prescripts|table|tr|labeledtr|td|action))(?=[\s/>])[^<>]*>"
    r"|<(script|style|noscript|template|svg|annotation-xml|annotation|iframe|object|title)(?=[\s/>])[^<>]*>.*?(?:</\1\s*>|\Z)",
    re.I | re.S,
)
_TOKEN = re.compile(
    r"""<(/?)([a-z][^\s/<>]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+)>"""  # a tag, > allowed in quotes
    r"""|<(/?)([a-z][^\s/<>]*)([^<>]*+)>|<[!?/][^<>]*+>|([^<]++|<)""",
    re.I,
)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)


def _is_boilerplate(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in BOILERPLATE or (tag == "header" and not in_content):
        return True
    if not attributes or tag in CONTENT or tag in ("html", "body"):
        return False
    if _HIDDEN.search(attributes):
        return True
    if tag in HEADINGS:
        return False
    for kind, *values in _NAMED.findall(attributes):
        kind, names = kind.lower(), "".join(values).lower()
        if in_content and kind == "id":
            continue
        words = names.split() if in_content or kind == "id" else re.split(r"[\s_-]+", names)
        if not BOILERPLATE_NAMES.isdisjoint(words):
            return True
    return False


def scan(page: str) -> Iterator[tuple[str, str, bool, bool, int]]:
    """The page's parts in order: ("", text) or (tag, ""), whether boilerplate, whether in content, open elements."""
    skipped = content = 0
    stack: list[tuple[str, int, int]] = []  # open elements, with the two states before each
    for m in _TOKEN.finditer(_NO_TEXT.sub(" ", page)):
        text = m[7]
        if text is not None:
            yield "", text, skipped > 0, content > 0, len(stack)
            continue
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            before = skipped
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    _, skipped, content = stack[depth]
                    del stack[depth:]
                    break
            yield "/" + tag, "", before > 0, content > 0, len(stack)
            continue
        if tag in CONTENT:
            skipped = 0  # whatever was left open before it
        inside = content > 0
        if tag not in _VOID and tag not in INLINE and tag not in _UNCLOSED:
            stack.append((tag, skipped, content))
            skipped += _is_boilerplate(tag, m[3] or m[6] or "", inside)
            content += tag in CONTENT
        yield tag, "", skipped > 0, inside, len(stack)


def learn_weights(pages: Iterable[str]) -> dict[str, float]:
    """Log-likelihood ratios of a word ("") and of each tag between content and the rest.

    Words are held positive and tags negative, whatever the pages say.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        for tag, text, _, content, _ in scan(page):
            (inside if content else outside)[tag] += len(text.split()) if not tag else 1
    kinds = inside.keys() | outside.keys()
    a, b = sum(inside.values()) + len(kinds), sum(outside.values()) + len(kinds)
    ratio = {k: math.log((inside[k] + 1) / a) - math.log((outside[k] + 1) / b) for k in kinds}
    weights = {k: min(-0.05, max(-8.0, r)) for k, r in ratio.items()}
    weights[""] = min(WORD_LIMITS[1], max(WORD_LIMITS[0], ratio.get("", 1.0)))
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and end of the contiguous stretch with the highest sum; the first one of equals, (0, 0) if none is positive."""
    best = total = 0.0
    start = first = last = 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, first, last = total, start, i + 1
    return first, last


def _stretch(inside: list[bool], first: int, last: int) -> tuple[int, int]:
    """The region extended over all neighbours that are ``inside`` too."""
    while first and inside[first - 1]:
        first -= 1
    while last < len(inside) and inside[last]:
        last += 1
    return first, last


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best region, or of the element around it; blocks are joined by one space."""
    parts = [(tag, unescape(text), content, depth) for tag, text, skipped, content, depth in scan(page or "") if not skipped]
    words = [0 if tag else len(text.split()) for tag, text, _, _ in parts]
    word = weights.get("", 1.0)
    first, last = best_region([weights.get(p[0], DEFAULT_TAG) if p[0] else word * n for p, n in zip(parts, words)])
    content = [p[2] for p in parts]
    if any(content[first:last]):
        marked = [i for i in range(first, last) if content[i]]
        first, last = _stretch(content, marked[0], marked[-1] + 1)
    elif first < last and (depth := min(p[3] for p in parts[first:last])):
        around = _stretch([p[3] >= depth for p in parts], first, last)
        if sum(words[first:last]) >= MOSTLY * sum(words[slice(*around)]):
            first, last = around
    return " ".join("".join(p[1] if not p[0] or p[0].lstrip("/") in INLINE else " " for p in parts[first:last]).split())


def extract_text(pages: DataFrame, weights: dict[str, float], html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text in ``out`` in place of the html."""
    rest = [c for c in pages.columns if c not in (html, out)]
    kinds = pages.select(*rest, F.lit("").alias(out)).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(page.as_py(), weights) for page in batch.column(len(rest))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(rest)], texts], [*rest, out])

    return pages.select(*rest, html).mapInArrow(extract, kinds)


def labelled_pages(pages: DataFrame, html: str = "html", limit: int = LABELLED_PAGES) -> list[str]:
    """Up to ``limit`` pages that mark their content; the same ones whatever the partitions."""
    marked = pages.where(F.col(html).rlike("(?i)<(article|main)[ >]")).select(F.xxhash64(html).alias("order"), html)
    # Hashes first, so that no task sends more pages than are used.
    chosen = [row[0] for row in marked.select("order").orderBy("order").limit(limit).collect()]
    if not chosen:
        return []
    return [row[1] for row in marked.where(F.col("order") <= chosen[-1]).orderBy("order", html).limit(limit).collect()]


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    texts = extract_text(pages, learn_weights(labelled_pages(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
