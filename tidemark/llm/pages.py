"""The main text of web pages, separated from menus, adverts and notices by a minimum cut.

A page becomes blocks of text in page order.  Each has two costs: that of calling it content
and that of calling it boilerplate.  They are judged from its text (length, sentences, share of links)
and from the names of the elements around it.  Neighbouring blocks, and blocks in the same element,
cost extra if they are labelled differently, more so the closer they stand in the tree.  The cheapest
labelling is a minimum cut of that graph, so a short line inside an article stays with it and a long
advert inside a menu goes with that.

An element that holds nearly all text of a page doesn't make its parts boilerplate, such as a form around
everything.  Scripts, styles, comments, input fields and the head never count as text.
References are decoded, white space inside a block becomes one space, ``<br>`` included, and unclosed elements end where
HTML ends them.  Null or empty pages, and those without content, give an empty text; repeated
rows give equal ones.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose text is never shown as part of the page, or only inside an input field.
HIDDEN = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button", "datalist", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that stand within a line; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "ruby", "rt", "rp",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img"}
# An element in the first set ends an open one that its second set names.
CLOSES = [({"li"}, {"li"}), ({"dt", "dd"}, {"dt", "dd"}), ({"tr"}, {"tr", "td", "th"}), ({"td", "th"}, {"td", "th"}), ({"option"}, {"option"})]
# Where an unclosed element of ``CLOSES`` may stand at most.
SCOPES = {"ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "body", "article", "section", "nav", "div"}

# Elements nested deeper than this stand beside each other, as in browsers.
DEEPEST = 512

# Words in the names of elements (tag, class, id, role) around boilerplate and around content.
BOILERPLATE_NAMES = {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "footer", "aside", "sidebar", "widget", "ad", "ads", "advert", "adverts", "advertisement",
                     "sponsor", "sponsored", "promo", "promotion", "banner", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "dialog", "newsletter",
                     "subscribe", "subscription", "signup", "login", "search", "form", "share", "sharing", "social", "related", "recommended", "comment", "comments", "reply",
                     "replies", "respond", "discussion", "disqus", "pagination", "pager", "toolbar", "copyright", "legal", "contentinfo", "complementary"}
PAGE_HEADER_NAMES = {"header", "masthead", "topbar"}
CONTENT_NAMES = {"article", "main", "content", "post", "entry", "story", "body", "text"}

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE = re.compile(r"[.!?…。！？][\"'”’»)\]]*(?:\s|$)")


class Element:
    __slots__ = ("tag", "names", "parent", "depth", "length")

    def __init__(self, tag: str, names: frozenset[str], parent: Element | None):
        self.tag, self.names, self.parent, self.length = tag, names, parent, 0
        self.depth = parent.depth + 1 if parent else 0


class Block:
    __slots__ = ("text", "element", "linked")

    def __init__(self, text: str, element: Element, linked: int):
        self.text, self.element, self.linked = text, element, linked


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("", frozenset(), None)
        self.blocks: list[Block] = []
        self.hidden = self.links = self.linked = 0
        self.pieces: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, self.at, min(self.linked, len(text))))
            element = self.at
            while element:
                element.length += len(text)
                element = element.parent
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden += 1
        elif self.hidden and tag == "body":
            self.hidden = 0
        if self.hidden:
            return
        if tag == "a":
            self.links = 1
        if tag == "br":
            self.pieces.append(" ")
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        if self.at.tag == "p":
            self.at = self.at.parent
        for opening, open_ in CLOSES:
            if tag in opening:
                element = self.at
                while element.parent and element.tag not in open_ and element.tag not in SCOPES:
                    element = element.parent
                if element.tag in open_:
                    self.at = element.parent
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        inside = self.at if self.at.depth < DEEPEST else self.at.parent
        self.at = Element(tag, frozenset([tag, *(n.lower() for n in _NAME.findall(named))]), inside)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.hidden = max(self.hidden - 1, 0)
            return
        if self.hidden:
            return
        if tag == "a":
            self.links = 0
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        element = self.at
        while element.parent and element.tag != tag:
            element = element.parent
        if element.parent:
            self.at = element.parent

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data.strip())


def read_blocks(html: str) -> tuple[list[Block], Element]:
    """The page's blocks of text, in order, and the element that holds them all."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks, reader.root


def label_costs(block: Block, whole: int) -> tuple[int, int]:
    """The cost of calling ``block`` boilerplate and that of calling it content; ``whole``: length of all text."""
    keep = drop = 0
    names: set[str] = set()
    element = block.element
    while element:
        if element.tag not in ("html", "body"):
            all_of_it = element.length > 0.9 * whole and element.tag not in ("nav", "footer", "aside")
            names |= element.names & CONTENT_NAMES if all_of_it else element.names
        element = element.parent
    if names & BOILERPLATE_NAMES:
        drop += 40
    elif names & CONTENT_NAMES:
        keep += 20
    elif names & PAGE_HEADER_NAMES:
        drop += 20
    if 2 * block.linked > len(block.text):
        drop += 12
    sentences = len(_SENTENCE.findall(block.text))
    keep += min(len(block.text) // 40, 8) + min(2 * sentences, 6)
    if not sentences:
        drop += 4
    if "©" in block.text or "all rights reserved" in block.text.lower():
        drop += 10
    return keep, drop


def _distance(a: Element, b: Element) -> int:
    """Steps between two elements of the tree."""
    steps = 0
    while a is not b:
        if a.depth < b.depth:
            a, b = b, a
        a, steps = a.parent, steps + 1
    return steps


class Graph:
    """Edges with capacities, and the side of a minimum cut that node 0 is on (Dinic's algorithm)."""

    def __init__(self, size: int):
        self.edges: list[list[int]] = [[] for _ in range(size)]
        self.to: list[int] = []
        self.room: list[int] = []

    def join(self, a: int, b: int, there: int, back: int = 0) -> None:
        for start, end, room in ((a, b, there), (b, a, back)):
            self.edges[start].append(len(self.to))
            self.to.append(end)
            self.room.append(room)

    def levels(self) -> list[int]:
        level = [-1] * len(self.edges)
        level[0] = 0
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for e in self.edges[node]:
                if self.room[e] and level[self.to[e]] < 0:
                    level[self.to[e]] = level[node] + 1
                    queue.append(self.to[e])
        return level

    def source_side(self, sink: int) -> list[bool]:
        to, room, edges = self.to, self.room, self.edges
        while (level := self.levels())[sink] >= 0:
            next_edge, path, node = [0] * len(edges), [], 0
            while True:
                if node == sink:
                    flow = min(room[e] for e in path)
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    first_full = next(i for i, e in enumerate(path) if not room[e])
                    node = to[path[first_full] ^ 1]
                    del path[first_full:]
                while next_edge[node] < len(edges[node]):
                    e = edges[node][next_edge[node]]
                    if room[e] and level[to[e]] == level[node] + 1:
                        path.append(e)
                        node = to[e]
                        break
                    next_edge[node] += 1
                else:
                    if not path:
                        break
                    node = to[path.pop() ^ 1]
                    next_edge[node] += 1
        return [depth >= 0 for depth in level]


def main_blocks(blocks: list[Block], root: Element) -> list[Block]:
    """The blocks on the content side of the minimum cut."""
    elements: dict[int, int] = {}
    for b in blocks:
        elements.setdefault(id(b.element), 1 + len(blocks) + len(elements))
        if b.element.parent:
            elements.setdefault(id(b.element.parent), 1 + len(blocks) + len(elements))
    sink = 1 + len(blocks) + len(elements)
    graph, before, linked = Graph(sink + 1), None, set()
    for n, b in enumerate(blocks, 1):
        keep, drop = label_costs(b, root.length)
        # What both sides cost alike can't change the cut.
        graph.join(0, n, max(keep - drop, 0))
        graph.join(n, sink, max(drop - keep, 0))
        element = elements[id(b.element)]
        graph.join(n, element, 6, 6)
        if b.element.parent and element not in linked:
            linked.add(element)
            graph.join(element, elements[id(b.element.parent)], 6, 6)
        if before:
            tie = 8 // (1 + _distance(before.element, b.element))
            graph.join(n - 1, n, tie, tie)
        before = b
    content = graph.source_side(sink)
    return [b for n, b in enumerate(blocks, 1) if content[n]]


def main_text(html: str | None) -> str:
    """The page's content, one line per block."""
    return "\n".join(b.text for b in main_blocks(*read_blocks(html or "")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(html) for html in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
