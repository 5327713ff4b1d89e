"""The main text of web pages by tag-path ratios.

Every piece of text hangs from the root by a path of tags. Paragraphs of an article share
one path and hold much text and punctuation, while menus and footers hold many short
pieces with little punctuation. Per path the text length and the punctuation of a piece are
averaged, smoothed over neighbouring pieces, multiplied and compared with the page's
average. The pieces above it are content, and the innermost element that holds them all and their
headline is the article. An element whose class name speaks of a sidebar, comments or the like is left out, and so are forms and
articles within an article, which are reader comments, unless they hold the page's main content.

Reading a page takes time in proportion to its length, however its tags are nested or broken.
"""

from __future__ import annotations

import functools
import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|\Z)|<[!?][^>]*>?"
    # A tag that is never closed ends where the next one begins, so that every tag is read once.
    r"|<(?P<close>/)?(?P<name>[a-zA-Z][^\s/<>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)[^<>]*+>?",
    re.S,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?。，；：！？、]")
# Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that stay within a line of text; all others end a block.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that never hold the article's text.
_ASIDE = {
    "head", "nav", "footer", "aside", "script", "style", "noscript", "template", "iframe", "button", "select", "textarea",
    "svg", "canvas", "object", "menu", "dialog", "title",
}
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|sidebar|side|menu|nav\w*|"
    r"breadcrumbs?|footer|masthead|comments?|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|"
    r"signup|login|search|pagination|pager|toolbar|widget|complementary|contentinfo|navigation|responses|reactions)(?:$|[\s_-])",
    re.I,
)
# A single paragraph of an article may well be about a search or a social matter, so fewer names count.
_ASIDE_PARAGRAPHS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|newsletter|subscribe|signup|share|sharing)(?:$|[\s_-])", re.I)
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_MARKS = _HEADINGS | {"article", "main"}
# What a new element of this kind closes when it is still open.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "html", "blockquote", "main"}


@dataclass(slots=True)
class Piece:
    """A run of text within one block, with its tag path, the innermost block element and the innermost aside around it."""

    path: int
    holder: int
    aside: int
    block: int
    text: str


@dataclass(slots=True)
class _Open:
    tag: str
    number: int
    path: int
    holder: int
    aside: int
    hidden: bool  # of a kind that never holds an article, or within one


@functools.lru_cache(maxsize=1000)
def _kinds(tag: str) -> tuple[str, ...]:
    """What an open element is found by: its tag, and whether it is a block or a scope."""
    return (tag,) + ("any block",) * (tag not in _INLINE) + ("any scope",) * (tag in _SCOPES)


class Page:
    """The texts of a page outside elements that never hold an article, in page order.

    Elements are numbered as they open, from 1; 0 is the page. So an element holds the numbers from its own to
    ``last``. ``above`` and ``around`` lead from an element to the block element and to the aside around it.
    An aside is an element whose name or place says that it does not hold the article.
    """

    def __init__(self, html_text: str) -> None:
        self.pieces: list[Piece] = []
        self.above, self.around, self.last = [0], [0], [0]
        self.marks: list[frozenset[str]] = [frozenset()]  # per path its headings, articles and main elements
        self._paths: dict[tuple[int, str], int] = {}
        self._stack = [_Open("", 0, 0, 0, 0, False)]
        # Where in the stack each tag is open, and blocks and scopes of any tag.
        self._places: dict[str, list[int]] = defaultdict(list)
        self._block = 0
        self._read(html_text)
        self._cut(1)
        self.last[0] = len(self.above) - 1

    def holds(self, element: int, piece: Piece) -> bool:
        return element <= piece.holder <= self.last[element]

    def _read(self, page: str) -> None:
        at = 0
        while at < len(page):
            tag = _TAG.search(page, at)
            self._text(html.unescape(page[at : tag.start() if tag else None]))
            if not tag:
                break
            at = tag.end()
            if tag["cdata"] is not None:
                self._text(tag["cdata"])
            if tag["name"] is None:
                continue
            name = tag["name"].lower()
            if name == "br":
                self._text(" ")
                continue
            self._block += name not in _INLINE
            if tag["close"]:
                self._close(name)
            elif name in _RAW:
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif name not in _VOID:
                self._open(name, tag["rest"])

    def _text(self, raw: str) -> None:
        top = self._stack[-1]
        if raw and not top.hidden:
            self.pieces.append(Piece(top.path, top.holder, top.aside, self._block, raw))

    def _cut(self, place: int) -> None:
        """Close all elements from a place in the stack on."""
        while len(self._stack) > place:
            gone = self._stack.pop()
            self.last[gone.number] = len(self.above) - 1
            for kind in _kinds(gone.tag):
                self._places[kind].pop()

    def _close(self, name: str) -> None:
        places, blocks = self._places[name], self._places["any block"]
        if places and not (name in _INLINE and blocks and blocks[-1] > places[-1]):
            self._cut(places[-1])

    def _open(self, name: str, attributes: str) -> None:
        scope = (self._places["any scope"] or [0])[-1]
        closed = _CLOSES.get(name, set()) | ({"p"} if name not in _INLINE else set())
        ended = [places[i] for places in map(self._places.__getitem__, closed) if (i := bisect_right(places, scope)) < len(places)]
        if ended:
            self._cut(min(ended))
        top, number = self._stack[-1], len(self.above)
        within = self._places["article"] or self._places["main"]
        hidden = top.hidden or name in _ASIDE or (name == "header" and not within)
        new = _Open(name, number, top.path, top.holder, top.aside, hidden)
        if name not in _INLINE:
            new.holder = number
            new.path = self._paths.setdefault((top.path, name), len(self.marks))
            if new.path == len(self.marks):
                self.marks.append(self.marks[top.path] | {name} if name in _MARKS else self.marks[top.path])
        if self._is_aside(name, attributes):
            new.aside = number
        self.above.append(top.holder)
        self.around.append(top.aside)
        self.last.append(number)
        for kind in _kinds(name):
            self._places[kind].append(len(self._stack))
        self._stack.append(new)

    def _is_aside(self, name: str, attributes: str) -> bool:
        if name == "form" or (name == "article" and self._places["article"]):
            return True
        if name in ("html", "body", "article", "main"):
            return False
        if not attributes:
            return False
        named = _HUMP.sub("-", " ".join("".join(m) for m in _ATTRIBUTE.findall(attributes)))
        return bool(named and (_ASIDE_PARAGRAPHS if name == "p" else _ASIDE_NAMES).search(named))


def content_scores(found: list[Piece]) -> np.ndarray:
    """For each piece the fused ratio of its path; above 1 where it is content."""
    sizes = np.array([len(" ".join(p.text.split())) for p in found], float)
    marks = np.array([len(_PUNCTUATION.findall(p.text)) for p in found], float)
    totals: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for piece, size, mark in zip(found, sizes, marks):
        if size:
            for i, x in enumerate((size, mark, 1)):
                totals[piece.path][i] += x
    ratio = np.array([[totals[p.path][i] / max(1, totals[p.path][2]) for i in (0, 1)] for p in found])
    kernel = np.array([0.25, 0.5, 0.25])
    edge = np.vstack((ratio[:1], ratio, ratio[-1:]))
    smooth = sum(k * edge[i : i + len(ratio)] for i, k in enumerate(kernel))
    fused = smooth[:, 0] * (1 + smooth[:, 1])
    weighed = sizes > 0
    level = fused[weighed].mean() if weighed.any() else 1.0
    return np.where(weighed, fused / max(level, 1e-9), 0)


def _content(found: list[Piece]) -> list[Piece]:
    scores = content_scores(found)
    least = min(1.0, scores.max())
    return [p for p, score in zip(found, scores) if score >= least]


def _without_asides(page: Page) -> list[Piece]:
    """The pieces outside asides, unless such an element holds the main content.

    It does with more than half of the content, if it also holds a headline, or if the rest of the page has
    neither a headline or article nor much content. Long comments and advertisements beside a short
    article stay out.
    """
    found = page.pieces
    asides = sorted({p.aside for p in found} - {0})
    if not asides:
        return found
    held: dict[int, int] = defaultdict(int)
    for piece in _content(found):
        held[piece.aside] += len(piece.text.strip())
    total = sum(held.values())
    headed = {p.aside for p in found if "h1" in page.marks[p.path]}
    article = any(p.text.strip() and not p.aside and not page.marks[p.path].isdisjoint({"h1", "main", "article"}) for p in found)
    # What an aside holds, the asides around it hold too; inner ones have higher numbers.
    every = set(asides)
    for aside in asides:
        while (aside := page.around[aside]) and aside not in every:
            every.add(aside)
    for aside in sorted(every, reverse=True):
        held[page.around[aside]] += held[aside]
        if aside in headed:
            headed.add(page.around[aside])
    kept = {0}
    for aside in sorted(every):
        n = held[aside]
        if page.around[aside] in kept and 2 * n > total and (aside in headed or (n >= 0.9 * total and not article)):
            kept.add(aside)
    return [p for p in found if p.aside in kept]


def _headline(page: Page, found: list[Piece], before: int) -> list[Piece]:
    """The last first-level heading before a block, or else the last heading of any level."""
    headings = [p for p in found if p.block < before and p.text.strip() and not page.marks[p.path].isdisjoint(_HEADINGS)]
    return ([p for p in headings if "h1" in page.marks[p.path]] or headings)[-1:]


def _article(page: Page, found: list[Piece], content: list[Piece]) -> int:
    """The innermost element that holds all content; a single paragraph is none, so it must hold other elements with text."""
    outer: set[int] = set()
    for piece in found:
        element = piece.holder
        while element and (element := page.above[element]) not in outer:
            outer.add(element)
    first, last = min(p.holder for p in content), max(p.holder for p in content)
    element = first
    while element and (element not in outer or page.last[element] < last):
        element = page.above[element]
    return element


def main_text(html_text: str | None) -> str:
    """The blocks of the article, joined by line feeds; empty when the page has no text.

    The article is the innermost element that holds all content and the headline before it.
    """
    page = Page(html_text or "")
    found = _without_asides(page)
    content = [p for p in _content(found) if p.text.strip()] if found else []
    content += _headline(page, found, content[0].block) if content else []
    if not content:
        return ""
    article = _article(page, found, content)
    blocks: dict[int, list[str]] = defaultdict(list)
    for piece in found:
        if page.holds(article, piece):
            blocks[piece.block].append(piece.text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (code points).

    ``pages`` has page_id, url and html; other columns are ignored. The whole page is read. Null,
    empty and textless pages give an empty text. Broken markup is read as far as it makes sense:
    unclosed elements end with what holds them.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                texts = [main_text(h) for h in part.column(2).to_pylist()]
                yield pa.record_batch(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        rows, "page_id long, url string, text string, n_chars long"
    )
