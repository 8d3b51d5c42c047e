"""Main text of web pages, as the part of highest score.

A page is read as a row of words and tags. Words score for the article and tags
against it; what an enclosing element is called changes both, by weights
learned from pages that mark their article. One scan finds the contiguous part
of the highest sum, and its words outside menus, notices and the like are the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import arrays
from .documents import read_table

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-z][\w:-]*)((?:"[^"]*"|'[^']*'|[^<>"'])*)>|<[!?/][^>]*>|[^<]+|<""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that continue a line; any other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags that running text is full of; they count less against it.
TEXT = frozenset("p br h1 h2 h3 h4 h5 h6 blockquote".split())
#: Elements whose name tells what they hold.
SECTIONS = frozenset("article main nav header footer aside form menu dialog button select".split())
ARTICLE = frozenset(("article", "main", ".articlebody"))
#: Usual names of what surrounds an article, counted as seen this often outside one before any page is read.
OUTSIDE = frozenset("""nav header footer aside form menu dialog button select .ad .ads .advert .advertisement .banner .breadcrumb .breadcrumbs .comment .comments
    .consent .cookie .cookies .footer .menu .nav .navbar .navigation .newsletter .notice .popup .promo .related .share .sidebar .social .sponsored .subscribe .toolbar .widget""".split())
BELIEF = 1000


def pieces_of(html: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """Text and tag names of a page in order, each with the names of the elements around it."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    around: tuple[str, ...] = ()
    for token in _TOKEN.finditer(html):
        name = token[3]
        if name:
            name = name.lower()
            if token[2]:
                if any(open_ == name for open_, _ in stack):
                    while stack.pop()[0] != name:
                        pass
                around = stack[-1][1] if stack else ()
            elif name not in EMPTY and not token[4].endswith("/"):
                values = [m[1] or m[2] or m[3] or "" for m in _NAMED.finditer(token[4])]
                own = {f".{part.lower()}" for v in values for part in (*_PART.findall(v), *re.sub(r"[^\w\s]", "", v).split())}
                if own or name in SECTIONS:
                    around = tuple(dict.fromkeys((*around, *((name,) if name in SECTIONS else ()), *sorted(own))))
                    stack.append((name, around))
                elif name not in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and name not in INLINE:
                    stack.append((name, around))
            yield "", name, around
        elif token[0][0] != "<" or token[0] == "<":
            yield token[0], "", around


def weights(pages: Iterable[str | None]) -> dict[str, float]:
    """Log odds of each element name to hold words of the article, from pages that mark theirs."""
    inside, outside = Counter(), Counter(dict.fromkeys(OUTSIDE, BELIEF))
    inside.update(dict.fromkeys(ARTICLE, BELIEF))
    for html in pages:
        found = [(len(text.split()), around) for text, _, around in pieces_of(html or "") if text]
        if any(ARTICLE & {*around} for _, around in found):
            for n, around in found:
                for name in around:
                    (inside if ARTICLE & {*around} else outside)[name] += n
    return {name: log((inside[name] + 1) / (outside[name] + 1)) for name in inside | outside}


def main_text(html: str, known: dict[str, float]) -> str:
    """The text of the best part of the page; white space becomes one space, and blocks are joined by one."""
    best = total = 0.0
    start, chosen, kept = 0, (0, 0), []
    for text, tag, around in pieces_of(html):
        odds = [known.get(name, 0.0) for name in around]
        dropped = min(odds, default=0) < -1
        sure = not dropped and max(odds, default=0) > 1
        if tag:
            score = 0.0 if sure or dropped or tag in INLINE else -0.25 if tag in TEXT else -1.0
            kept.append("" if tag in INLINE else " ")
        else:
            score = -0.01 if dropped else len(text.split()) * (10.0 if sure else 1.0)
            kept.append("" if dropped else unescape(text))
        if total <= 0:
            total, start = 0.0, len(kept) - 1
        total += score
        if total > best:
            best, chosen = total, (start, len(kept))
    return " ".join("".join(kept[chosen[0]:chosen[1]]).split())


def with_main_text(pages: DataFrame, labelled: int = 300) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row; a null or empty page has an empty text.

    Weights come from up to ``labelled`` pages that mark their article, chosen
    by a hash of ``page_id``; the usual names of page parts count besides.
    """
    sample = pages.where("html rlike '(?i)<(article|main)[ >]'").orderBy(F.xxhash64("page_id", "url")).select(F.substring("html", 1, 1 << 20).alias("html")).limit(labelled)
    known = weights(r["html"] for r in sample.collect())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in arrays.pieces(batch, "html", 8 << 20):
                texts = pa.array([main_text(h or "", known) for h in piece.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), texts], names=["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page and its length in code points."""
    return with_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
