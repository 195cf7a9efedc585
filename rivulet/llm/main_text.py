"""The main text of web pages by composite text density.

Each block element gets a density: characters per tag, damped where much of
the text stands in links. The element whose children's densities sum up
highest holds the article. Parts of it that are less dense than the thinnest
element on the way from there up to the body are kept only as part of it, so
nothing inside the article is lost.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.sources.tables import read_table

# Elements that end the line of text they stand in.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text never belongs to the article.
DROPPED = frozenset("aside button dialog footer form head menu nav search select".split())
# Words of a class, id or role that mark such parts.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer gdpr menu modal nav navbar navigation newsletter notice popup promo promoted related reply "
    "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# What a start tag closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>""",
    re.IGNORECASE | re.DOTALL,
)
MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


class Element:
    """A block element: its text lines, in order with its child elements."""

    __slots__ = ("name", "parent", "parts", "dropped", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: Element | None, dropped: bool) -> None:
        self.name, self.parent, self.parts, self.dropped = name, parent, [], dropped
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _is_dropped(name: str, more: str, parent: Element) -> bool:
    if name in DROPPED:
        return True
    if name == "header" and not _inside(parent, ("article", "main")):
        return True
    if name in ("html", "body", "article", "main"):
        return False
    marks = re.sub(r"\b(has|with|no)-\w+", "", " ".join(MARKED.findall(more)).lower())
    return bool(marks) and not MARKS.isdisjoint(re.split(r"[^a-z]+", marks))


def _inside(element: Element | None, names: tuple[str, ...]) -> Element | None:
    while element is not None and element.name not in names:
        element = element.parent
    return element


def parse(html: str) -> tuple[Element, list[Element]]:
    """The tree of block elements, and all of them with parents first."""
    root = here = Element("", None, False)
    elements = [root]
    line: list[str] = []
    linked = 0  # whether the text stands in a link

    def flush() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            here.parts.append(text)

    def add(text: str) -> None:
        if text:
            line.append(text)
            if linked:
                here.link_chars += len(text) - text.count(" ")

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() < at:
            continue  # within a skipped element
        add(html[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            linked = int(not token["end"])
            here.link_tags += linked
        elif name == "br":
            line.append(" ")
        elif name in BLOCKS or name in DROPPED:
            flush()
            linked = 0
            if token["end"]:
                closed = here
                while closed.parent is not None and closed.name != name:
                    closed = closed.parent
                here = closed.parent or here
                continue
            closes = CLOSES.get(name, set()) | {"p"}
            outer = here
            while outer.name in closes:
                outer = outer.parent
            if name not in VOID:
                here = Element(name, outer, outer.dropped or _is_dropped(name, token["more"] or "", outer))
                outer.parts.append(here)
                elements.append(here)
            else:
                here = outer
        elif not token["end"] and name not in VOID and _is_dropped(name, token["more"] or "", here) and not here.dropped:
            at = _skip(html, name, at)
    add(html[at:])
    flush()
    return root, elements


def _skip(html: str, name: str, at: int) -> int:
    """Where an inline element that is dropped ends."""
    end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
    return end.start() if end else at


def _measure(elements: list[Element]) -> None:
    """Densities from the leaves up. Dropped elements count as absent."""
    for element in reversed(elements):
        if element.dropped:
            continue
        element.chars += sum(len(part) - part.count(" ") for part in element.parts if isinstance(part, str))
        element.tags += 1
        if element.parent is not None:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(element.parent, name, getattr(element.parent, name) + getattr(element, name))
    body = elements[0]
    share = body.link_chars / max(1, body.chars)
    for element in elements:
        if element.dropped or not element.chars:
            continue
        chars, linked = element.chars, element.link_chars
        base = 1 + math.log(linked * chars / max(1, chars - linked) + share * chars + math.e)
        plain = chars / max(1, linked) * element.tags / max(1, element.link_tags)
        element.density = chars / element.tags * max(0.0, math.log(plain, base))
        if element.parent is not None:
            element.parent.total += element.density


def main_text(html: str | None) -> str:
    """The article of one page: a line for each block of text."""
    root, elements = parse(html or "")
    _measure(elements)
    best = max((e for e in elements if not e.dropped), key=lambda e: e.total or e.density)
    if not best.total and best.parent is not None:
        best = best.parent  # a lone paragraph stands with what surrounds it
    article = _inside(best, ("article", "main"))
    least, above = best.density, best
    while above is not None:
        least, above = min(least, above.density), above.parent
    if article is not None:
        kept = [article]
    elif best.parent is None:
        kept = [best]
    else:
        beside = [e for e in best.parent.parts if isinstance(e, Element) and not e.dropped]
        kept = [e for e in beside if e is best or e.density >= least > 0]
    return "\n".join(line for element in kept for line in _lines(element))


def _lines(element: Element) -> Iterator[str]:
    stack = [iter(element.parts)]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
        elif isinstance(part, str):
            yield part
        elif not part.dropped:
            stack.append(iter(part.parts))


def extract_main_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The columns ``keep`` and ``text`` for each row of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments,
    scripts and styles are left out. Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by a line
    break. Null or empty pages give an empty text; pages of any length are
    read whole. Other columns are ignored.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[keep].assign(text=[main_text(x) for x in frame["raw html"]])

    own = pages.select(*keep, F.col(html).alias("raw html"))
    schema = ", ".join(f"`{c}` {own.schema[c].dataType.simpleString()}" for c in keep)
    return own.mapInPandas(run, f"{schema}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its URL and length."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))
