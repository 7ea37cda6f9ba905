"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read into blocks of text. A classifier gives each block a cost for being called content and
one for being called boilerplate, from the elements it lies in, its length and its links. Neighbouring
blocks, and blocks close to each other in the document tree, pay for getting different labels. The
labelling of least total cost is a minimum cut: costs are the capacities of edges to a source and a
sink, smoothness those between blocks, and the maximum flow separates the two sides.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.frames import map_arrow

# a quote counts only after an equals sign; each character can match in one way, so no tag is read twice
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>", re.S)
_CUT_OFF = re.compile(r"<(?:[a-zA-Z/?]|!(?!--))[^>]*\Z")
_ATTRIBUTE = re.compile(r"(class|id|role|style|hidden|aria-hidden|type)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>\"']+))?", re.I)
_TOKENS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

UNSEEN = frozenset("script style noscript template iframe title textarea svg object canvas audio video math".split())
RAW = frozenset("script style title textarea iframe".split())  # without an end tag, these take the rest of the page
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_SAME = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
                  "th": ("tr", "table"), "option": ("select",)}

# Elements, roles and name parts that mark text around an article
FRAME_ELEMENTS = frozenset("nav footer aside menu dialog button select fieldset".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar".split())
FRAME_NAMES = frozenset("""ad ads advert advertisement advertisements advertising adverts adsense sponsor sponsored promo promotion promoted
    banner sidebar nav navbar navigation menu breadcrumb breadcrumbs footer masthead comment comments disqus respond replies reply
    discussion notice notices cookie cookies consent gdpr popup modal overlay newsletter subscribe subscription signup social share
    sharing related recommended recommendations widget toolbar pagination pager copyright disclaimer alert login search legal skip
    header topbar""".split())
ARTICLE_NAMES = frozenset("article content main post entry story body text page layout wrapper container has with without".split())

FRAME_COST, ARTICLE_GAIN, NEIGHBOUR, SIBLING = 12.0, 4.0, 0.7, 0.5


@dataclass
class Element:
    tag: str
    number: int
    framed: bool = False
    article: bool = False
    unseen: bool = False
    form: bool = False  # framed for being a form, or for lying in one, and for nothing else


@dataclass
class Block:
    text: str
    parent: int
    framed: bool
    article: bool
    heading: bool
    linked: float


@dataclass
class _Reader:
    """Text blocks of a page in order; open elements are kept on a stack."""

    open: list[Element] = field(default_factory=lambda: [Element("", 0)])
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    elements: int = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = next(e for e in reversed(self.open) if e.tag not in INLINE and e.tag not in CLOSED_BY_BLOCK)
            inner = self.open[-1]
            self.blocks.append(Block(text, around.number, inner.framed, inner.article,
                                     any(e.tag in CLOSED_BY_BLOCK and e.tag != "p" for e in self.open), min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def say(self, text: str) -> None:
        if text and not self.open[-1].unseen:
            text = html.unescape(text)
            self.parts.append(text)
            if any(e.tag == "a" for e in self.open[-4:]):
                self.linked += len(text.strip())

    def begin(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            for at in range(len(self.open) - 1, 0, -1):  # a block ends an open paragraph or heading
                if self.open[at].tag in CLOSED_BY_BLOCK:
                    del self.open[at:]
                    break
                if self.open[at].tag not in INLINE:
                    break
            stops = CLOSED_BY_SAME.get(tag)
            if stops:
                for at in range(len(self.open) - 1, 0, -1):
                    if self.open[at].tag == tag or tag in ("dt", "dd") and self.open[at].tag in ("dt", "dd"):
                        del self.open[at:]
                        break
                    if self.open[at].tag in stops:
                        break
        if tag in VOID:
            return
        self.elements += 1
        if tag in ("article", "main", "h1"):  # some sites put the whole page into a form
            for element in self.open:
                element.framed, element.form = element.framed and not element.form, False
        above = self.open[-1]
        marked = above.framed and not above.form or _frames(tag, attributes, above)
        form = not marked and (above.form or tag == "form")
        self.open.append(Element(tag, self.elements, marked or form,
                                 above.article or tag in ("article", "main") or "main" in _roles(attributes), above.unseen, form))

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at].tag not in INLINE:
                return


def _roles(attributes: str) -> set[str]:
    return {v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes) if k.lower() == "role"} if "role" in attributes else set()


def _frames(tag: str, attributes: str, above: Element) -> bool:
    """Whether an element's own name, role or class marks it as no part of an article."""
    if tag in FRAME_ELEMENTS or tag == "header" and not above.article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name == "role" and value.lower() in FRAME_ROLES:
            return True
        if name in ("class", "id"):
            for word in value.split():
                if word.startswith(("category-", "tag-")):  # what an article is about
                    continue
                parts = {p.lower() for p in _TOKENS.findall(word)}
                if parts & FRAME_NAMES and not parts & ARTICLE_NAMES and not (parts & {"header", "banner"} and above.article):
                    return True
                if parts & {"comment", "comments", "ad", "ads", "sidebar", "related"} and not parts & {"has", "with", "without", "layout", "wrapper", "container", "page"}:
                    return True
    return False


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in page order, with white space inside a block as one space."""
    page = _CUT_OFF.sub("", page) if page.rfind("<") > page.rfind(">") else page
    reader, at = _Reader(), 0
    unclosed: set[str] = set()  # elements with no end tag in the rest of the page
    while match := _MARKUP.search(page, at):
        reader.say(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if tag and match[1]:
            reader.end(tag)
        elif tag in UNSEEN:
            if tag in unclosed or tag in ("svg", "math") and match[3].endswith("/"):
                continue
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if close or tag in RAW:
                at = close.end() if close else len(page)
            else:
                unclosed.add(tag)
        elif tag:
            reader.begin(tag, match[3])
    reader.say(page[at:])
    reader.flush()
    return reader.blocks


def content_score(block: Block) -> float:
    """How much cheaper it is to call a block content than boilerplate."""
    score = min(len(block.text) / 80, 3.0) + 0.1 - 3.0 * block.linked
    if block.article:
        score = max(score, -1.0) + ARTICLE_GAIN
    if block.heading:
        score += 0.5
    return score - FRAME_COST * block.framed


def content(found: list[Block]) -> list[bool]:
    """The labelling of least cost: True for content."""
    cut = _Cut(len(found) + 2)
    source, sink = len(found), len(found) + 1
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        score = content_score(block)
        cut.join(source, i, max(score, 0.0), 0.0)
        cut.join(i, sink, max(-score, 0.0), 0.0)
        if i:
            cut.join(i - 1, i, NEIGHBOUR, NEIGHBOUR)
        if block.parent in last:
            cut.join(last[block.parent], i, SIBLING, SIBLING)
        last[block.parent] = i
    return cut.source_side(source, sink)[:len(found)]


class _Cut:
    """Maximum flow by shortest augmenting paths in level graphs."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[float] = []

    def join(self, a: int, b: int, forth: float, back: float) -> None:
        if forth or back:
            self.edges[a].append(len(self.to))
            self.edges[b].append(len(self.to) + 1)
            self.to += [b, a]
            self.room += [forth, back]

    def _levels(self, source: int) -> list[int]:
        level = [-1] * len(self.edges)
        level[source] = 0
        queue = [source]
        for node in queue:
            for edge in self.edges[node]:
                if self.room[edge] > 1e-9 and level[self.to[edge]] < 0:
                    level[self.to[edge]] = level[node] + 1
                    queue.append(self.to[edge])
        return level

    def source_side(self, source: int, sink: int) -> list[bool]:
        while (level := self._levels(source))[sink] >= 0:
            left = [iter(own) for own in self.edges]
            path: list[int] = []
            node = source
            while True:
                if node == sink:
                    flow = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= flow
                        self.room[e ^ 1] += flow
                    full = next(n for n, e in enumerate(path) if self.room[e] <= 1e-9)
                    node = self.to[path[full] ^ 1]
                    del path[full:]
                    continue
                edge = next((e for e in left[node] if self.room[e] > 1e-9 and level[self.to[e]] == level[node] + 1), None)
                if edge is not None:
                    path.append(edge)
                    node = self.to[edge]
                elif path:
                    node = self.to[path.pop() ^ 1]
                else:
                    break
        return [n >= 0 for n in level]


def main_text(page: str | None) -> str:
    """Content blocks joined by line ends; an empty string for null, empty or framed-only pages."""
    found = blocks(page or "")
    return "\n".join(b.text for b, kept in zip(found, content(found)) if kept)


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))

    return (pages.select("page_id", "url", "html").transform(map_arrow, extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
