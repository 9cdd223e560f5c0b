"""Parse HTML into elements and text nodes in a single linear-time pass, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple


def _tag_set(tags: str) -> frozenset[str]:
    return frozenset(tags.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _tag_set(
    "p pre li dt dd caption figcaption address summary legend"
)
BLOCK_TAGS = PARAGRAPH_TAGS | _tag_set(
    "article aside blockquote center details dialog dir div dl fieldset figure footer form header hgroup hr main menu "
    "nav ol search section table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_IMPLICIT_TAGS = _tag_set("html head body")
_RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noembed|noframes|noscript"

# Start tag -> (open tags it implicitly closes, scope boundary tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    "tr": (["tr"], ["table"]),
}

# Every alternative can also terminate at end of input, so unterminated markup is never rescanned.
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | ({_RAW_TEXT_TAGS})(?=[\s>])(?![^>]*["'\s]/>) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
            | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
            | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Truncates numeric character references: eight digits already exceed the Unicode range, and int() rejects thousands.
_LONG_CHARACTER_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element. ``block`` is its nearest block-level ancestor or itself; ``linked`` is true within a link."""

    __slots__ = ("attributes", "block", "depth", "linked", "parent", "tag")

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = parent.block if parent and tag not in BLOCK_TAGS else self
        self.linked = (tag == "a" and "href" in attributes) or bool(
            parent and parent.linked
        )


class TextNode(NamedTuple):
    """Decoded ``text`` directly inside ``element``. Nodes on the same ``line`` have no block boundary between them."""

    line: int
    element: Element
    text: str


class Page:
    """A parsed page: ``elements`` in pre-order starting with ``body``, and text nodes (``pieces``) in document order."""

    def __init__(self, markup: str) -> None:
        self.body = Element("body", {}, None)
        self.elements, self.pieces = [self.body], []
        self._open = self.elements[:]
        self._depths = defaultdict(list)
        self._line = 0
        self._after_break = False
        leading_text, *parts = _MARKUP.split(markup.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for closing, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if tag and (tag := tag.lower()) not in _IMPLICIT_TAGS:
                if tag == "br":
                    self._break_line()
                elif closing:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)

    def totals(self, values: Iterable[tuple[Element, int]]) -> Mapping[Element, int]:
        """Sum ``values`` over each element's subtree, including the element itself."""
        totals = defaultdict(int)
        for element, value in values:
            totals[element] += value
        for element in self.elements[:0:-1]:
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def within(self, roots: set[Element]) -> set[Element]:
        """Return ``roots`` and all their descendants."""
        subtree_elements = set()
        for element in self.elements:
            if element.parent in subtree_elements or element in roots:
                subtree_elements.add(element)
        return subtree_elements

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHARACTER_NUMBER.sub(r"&#\1", text))
        if text:
            self.pieces.append(TextNode(self._line, self._open[-1], text))
            self._after_break &= text.isspace()

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        self._line += self._after_break
        self._add_text(" ")
        self._after_break = True

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self._close_from(depth)
        if tag in BLOCK_TAGS:
            block = self._open[-1].block
            if block.tag == "p" or (
                block.tag in HEADING_TAGS and tag in PARAGRAPH_TAGS
            ):
                self._close_from(block.depth)
            self._line += 1
        if tag not in _VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            element = Element(
                tag, _parse_attributes(attributes) if attributes else {}, self._open[-1]
            )
            self.elements.append(element)
            self._depths[tag].append(element.depth)
            self._open.append(element)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Its scope is limited to the current table, or to the current block for formatting tags."""
        if tag == self._open[-1].tag:
            self._close_last()
        else:
            depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
            scope_depth = (
                self._innermost(["table"])
                if tag in BLOCK_TAGS or tag == "a"
                else self._open[-1].block.depth
            )
            if depth >= max(scope_depth, 1):
                self._close_from(depth)
        self._line += tag == "p"

    def _innermost(self, tags: list[str] | frozenset[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._close_last()

    def _close_last(self) -> None:
        tag = self._open.pop().tag
        self._depths[tag].pop()
        self._line += tag in BLOCK_TAGS


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }


def around(elements: Iterable[Element]) -> set[Element]:
    """Return ``elements`` and all their ancestors."""
    visited = set()
    for element in elements:
        visit_new_ancestors(element, visited)
    return visited


def visit_new_ancestors(element: Element, visited: set[Element]) -> list[Element]:
    """Add an element and its ancestors to ``visited``, and return those that were not already in it."""
    newly_visited = []
    while element and element not in visited:
        visited.add(element)
        newly_visited.append(element)
        element = element.parent
    return newly_visited
