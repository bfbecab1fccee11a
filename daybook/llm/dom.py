"""Parse a possibly malformed HTML page into the nodes and text blocks of a style tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML elements grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = set(
    "button iframe noscript object script select style svg template textarea title".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var".split()
)
_PROSE_TAGS = set("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
_CONTENT_TAGS = {"article", "main"}
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer menu nav navbar navigation newsletter notice popup "
    "promo related share sidebar sponsor sponsored".split()
)
# Prefixes of names that describe content, not boilerplate, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

ROOT = 0


class Block(NamedTuple):
    node: int
    text: str
    is_furniture: bool


@dataclass(slots=True)
class Node:
    """A position in the layout; ``style`` lists the labels of its child elements on this page."""

    parent: int | None
    is_content: bool
    style: list[str] = field(default_factory=list)


@dataclass(slots=True)
class _Element:
    tag: str
    node: int
    is_unseen: bool
    is_furniture: bool
    in_content: bool
    # Stack depth of the nearest block element, and the count of each label seen within it.
    block: int
    siblings: dict[str, int]


def digest(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text, seed) >> 1


class Page(HTMLParser):
    """A parsed page with ``nodes`` by ID (parents first) and text ``blocks`` in document order.

    A node's ID is a hash of its label path (tag, class and index among same-label siblings), so a
    layout position has the same ID on every page. Sibling paragraphs without a class share a node.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes = {ROOT: Node(None, False)}
        self.blocks: list[Block] = []
        self._open = [_Element("", ROOT, False, False, False, 0, {})]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        attributes = dict(attrs)
        is_hidden = tag in _IGNORED_TAGS or "hidden" in attributes
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            while self._open[self._open[-1].block].tag in (
                "p",
                "head",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_to(self._open[-1].block)
        parent = self._open[-1]
        is_boilerplate = _is_boilerplate(tag, attributes, parent.in_content)
        element = _Element(
            tag,
            parent.node,
            parent.is_unseen or is_hidden,
            (parent.is_furniture or is_boilerplate) and tag != "main",
            parent.in_content or tag in _CONTENT_TAGS,
            parent.block,
            parent.siblings,
        )
        if not element.is_unseen and (tag not in _INLINE_TAGS or is_boilerplate):
            self._end_block()
            element.node = self._place(
                element, attributes.get("class") or "", is_boilerplate
            )
            element.block, element.siblings = len(self._open), {}
        elif is_hidden:
            element.block = len(self._open)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.handle_data(" " if tag in ("br", "p") else "")
            return
        # A misplaced inline end tag must not close the enclosing block.
        min_depth = self._open[-1].block if tag in _INLINE_TAGS else 1
        for depth in range(len(self._open) - 1, min_depth - 1, -1):
            if self._open[depth].tag == tag:
                self._close_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _place(self, element: _Element, classes: str, is_boilerplate: bool) -> int:
        label = f"{element.tag}.{classes}"
        if classes or element.tag not in _PROSE_TAGS:
            # Strip digits from classes such as "post-123": they identify the page, not its layout.
            label = element.tag + "." + re.sub(r"\d+", "", classes)
            element.siblings[label] = element.siblings.get(label, 0) + 1
            label = f"{label}#{element.siblings[label]}"
        self.nodes[element.node].style.append(label)
        node_id = digest(label, element.node)
        if node_id not in self.nodes:
            inherits_content = self.nodes[element.node].is_content and not classes
            is_content = (
                element.tag in _CONTENT_TAGS or inherits_content
            ) and not is_boilerplate
            self.nodes[node_id] = Node(element.node, is_content)
        return node_id

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].node != self._open[-2].node:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        text, self._text = " ".join("".join(self._text).split()), []
        if text:
            self.blocks.append(
                Block(self._open[-1].node, text, self._open[-1].is_furniture)
            )


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_content: bool
) -> bool:
    """Detect boilerplate elements. Headers within content are exempt, as they hold the title."""
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_content):
        return True
    if not attributes or tag in ("body", "html"):
        return False
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    for words in (re.findall("[a-z]+", name) for name in names.lower().split()):
        if words and words[0] not in _QUALIFIERS:
            if _BOILERPLATE_WORDS.intersection(words) or (
                words[-1] == "header" and not in_content
            ):
                return True
    return False
