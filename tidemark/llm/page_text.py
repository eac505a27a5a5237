"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of tags and words.  Labelled pages tell how much more
often each kind stands inside the main text than outside, which becomes its
score: words of paragraphs gain, tags and words of menus or footers lose.  One
scan finds the run with the highest sum; what is marked as a notice, form,
advert or comment within that run is left out of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read

#: Weights are learnt from at most so many pages whose main text is marked as an article.
MAX_LABELLED = 2_000

#: Every match takes in all that it looked at, so that broken markup costs no more than other text.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|iframe|title)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|(?=<)|\Z)|<[!?][^>]*+(?:>|\Z)|[^<]+|<""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_APART = frozenset("aside button dialog footer form header menu nav noscript select svg template".split())
_APART_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
                         "menu nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social sponsored "
                         "subscribe toolbar widget".split())
#: These hold the page or its article, whatever they are called.
_NEVER_APART = frozenset("html body main article".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: The kind of a header within an article.
_OWN_HEADER = "article.header"
#: A form around one of these is a wrapper of the page.
_PAGE_PARTS = frozenset("main article nav header footer".split())


def _named_apart(attributes: str) -> bool:
    """Whether a class, id or role consists of such names only: "cookie-notice" does, "no-sidebar" does not."""
    return any(_APART_NAMES.issuperset(re.findall(r"[^_-]+", x) or [""]) for found in _NAMES.findall(attributes) for x in "".join(found).lower().split())


class _Element(NamedTuple):
    name: str
    kind: str
    block: str  # kind of the nearest element that is not inline
    part: int  # number of the innermost part that may be set apart, 0 for none
    form: int


class _Part:
    """An element that is set apart from the article if its markup bears that out."""

    def __init__(self, kind: str, parent: int):
        self.kind, self.parent = kind, parent
        self.ended = self.wraps_page = False
        self.paragraph_letters = 0


def tokens_of(html: str) -> list[tuple[str, str | None, bool]]:
    """Kind, text (None for a tag) and whether it stands in a part set apart from the article.

    Not set apart are elements that only the end of the article or page ends,
    as their end tag is missing; forms that hold parts of a page or most
    letters of its paragraphs; and headings in the header of an article, whose
    tags count as the article's.
    """
    root = _Element("", "", "", 0, 0)
    open_, count, parts, tokens, letters = [root], Counter(), [_Part("", 0)], [], 0

    def close(name: str, by: str) -> _Element:
        while True:
            last = open_.pop()
            count[last.name] -= 1
            if last.part > open_[-1].part:
                parts[last.part].ended |= last.name == name or by not in _NEVER_APART
            if last.name == name:
                return last

    for m in _TOKEN.finditer(html):
        name, inside = (m[3] or "").lower(), open_[-1]
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                tokens.append(("in " + inside.block, m[0], inside.part))
                if inside.block.partition(".")[0] == "p":
                    letters += len(m[0])
                    parts[inside.form].paragraph_letters += len(m[0])
            continue
        names = sorted({x for found in _NAMES.findall(m[4]) for x in re.split(r"[\s_-]+", "".join(found).lower()) if x})
        kind = _OWN_HEADER if name == "header" and count["article"] > 0 else ".".join([name, *names])
        if m[2]:
            closed = close(name, name) if count[name] > 0 else root
            tokens.append(("/" + (_OWN_HEADER if closed.kind == _OWN_HEADER else name), None, 0))
            continue
        if name not in _INLINE and any(x.name == "p" for x in open_[-4:]):
            close("p", name)
            inside = open_[-1]
        tokens.append((kind, None, 0))
        if name in _PAGE_PARTS:
            parts[inside.form].wraps_page = True
        if name not in _VOID and not m[4].endswith("/"):
            part, form = inside.part, inside.form
            if name in _APART or name not in _NEVER_APART and _named_apart(m[4]):
                parts.append(_Part(kind, part))
                part = len(parts) - 1
                form = part if name == "form" else form
            elif name in _HEADINGS and parts[part].kind == _OWN_HEADER:
                part = parts[part].parent
            open_.append(_Element(name, kind, inside.block if name in _INLINE else kind, part, form))
            count[name] += 1

    apart = [False]
    for x in parts[1:]:
        wrapper = x.kind.partition(".")[0] == "form" and (x.wraps_page or 2 * x.paragraph_letters > letters)
        apart.append(apart[x.parent] or x.ended and not wrapper)
    return [(kind, text, apart[part]) for kind, text, part in tokens]


def _labelled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for html in batch["html"].to_pylist():
            into = outside
            for kind, text, _ in tokens_of(html):
                if kind.partition(".")[0] == "article":
                    into = inside
                into[kind] += 1 if text is None else len(text.split())
                if kind == "/article":
                    into = outside
    kinds = list({*inside, *outside})
    yield pa.record_batch({"kind": pa.array(kinds, pa.string()), "inside": pa.array([inside[k] for k in kinds], pa.int64()),
                           "outside": pa.array([outside[k] for k in kinds], pa.int64())})


def learnt_weights(pages: DataFrame) -> dict[str, float]:
    """A score for each kind of tag, and of word by the element it stands in, from pages that mark their article.

    Scores are log-odds of standing inside it, between -4 and 4.
    """
    drawn_by, marked = F.xxhash64("page_id"), F.lower("html").contains("</article")
    last = pages.where(marked).select(drawn_by.alias("draw")).orderBy("draw").limit(MAX_LABELLED).agg(F.max("draw")).first()[0]
    if last is None:
        return {}
    counts = (pages.where((drawn_by <= last) & marked).select("html").mapInArrow(_labelled_counts, "kind string, inside long, outside long")
              .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")))
    return {r["kind"]: max(-4.0, min(4.0, math.log((r["inside"] + 0.5) / (r["outside"] + 0.5)))) for r in counts.collect()}


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The text of the best-scoring run: blocks in page order, one space between them and for white space in them.

    Kinds without a weight count by their tag alone, or else +1 for a word and -1 for a tag.
    """
    tokens = tokens_of(html or "")
    best, span, total, begin = 0.0, (0, 0), 0.0, 0
    for i, (kind, text, apart) in enumerate(tokens):
        each = weights.get(kind, weights.get(kind.partition(".")[0], -1.0 if text is None else 1.0))
        if total <= 0:
            total, begin = 0.0, i
        total += each if text is None else (min(each, -0.5) if apart else each) * len(text.split())
        if total > best:
            best, span = total, (begin, i + 1)
    parts = []
    for kind, text, apart in tokens[slice(*span)]:
        if text is None:
            if kind.strip("/").partition(".")[0] not in _INLINE:
                parts.append(" ")
        elif not apart:
            parts.append(unescape(text))
    return " ".join("".join(parts).split())


def extracted(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``; a null or empty page has an empty text."""
    @F.pandas_udf("string")
    def text_of(html):
        return html.map(lambda x: main_text(x, weights)).astype(object)

    return (pages.select("page_id", "url", text_of(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    pages = read(spark, data_dir, "pages")
    return extracted(pages, learnt_weights(pages))
