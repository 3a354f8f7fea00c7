"""Split an HTML page into blocks: runs of text between block tags, each with its tag path."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from slopewise.llm.webpages import markup

TAG_BITS = {tag: 1 << index for index, tag in enumerate(markup.BLOCK_TAGS)}
REGION_BITS = {region: 1 << index for index, region in enumerate(markup.REGION_WORDS)}

_WORD_BITS = {
    word + plural: REGION_BITS[region]
    for region, words in markup.REGION_WORDS.items()
    for word in words
    for plural in ("", "s")
}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Every alternative can terminate at end of input, so malformed markup never causes rescanning.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(markup.NON_CONTENT_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """An open block element. Its bitmasks include its ancestors, avoiding a walk up the tree."""

    __slots__ = (
        "tag",
        "parent",
        "depth",
        "tags",
        "regions",
        "nearest_region",
        "is_hidden",
        "n_chars",
        "n_link_chars",
        "n_blocks",
    )

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        region_mask, is_hidden = (
            _read_attributes(attributes) if attributes else (0, False)
        )
        region_mask |= REGION_BITS.get(markup.REGION_TAGS.get(tag), 0)
        self.tag, self.parent = tag, parent
        self.depth = 0
        self.tags = TAG_BITS.get(tag, 0)
        self.is_hidden = is_hidden
        self.regions = self.nearest_region = (
            0 if tag in ("html", "body") else region_mask
        )
        self.n_chars = self.n_link_chars = self.n_blocks = 0
        if parent:
            self.depth = parent.depth + 1
            self.tags |= parent.tags
            self.regions |= parent.regions
            self.nearest_region = self.nearest_region or parent.nearest_region
            self.is_hidden |= parent.is_hidden


class Block(NamedTuple):
    """A leaf text block.

    ``n_closed`` and ``n_opened`` count the levels up and then down from the previous block.
    """

    text: str
    element: Element
    link_share: float
    n_closed: int
    n_opened: int


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    A single ``<br>`` becomes a space, and two in a row end the block. Unmatched end tags are
    ignored, and unclosed elements are closed at the end of the page.
    """
    parser = _PageParser()
    parts = iter(_MARKUP.split(html))
    parser.add_text(next(parts))
    for _, slash, tag, attributes, text in zip(*[parts] * 5):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


def _read_attributes(attributes: str) -> tuple[int, bool]:
    region_mask, is_hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(value):
                region_mask |= _WORD_BITS.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            is_hidden = True
    return region_mask, is_hidden


class _PageParser:
    def __init__(self) -> None:
        self._top = Element("", "", None)
        self._open = Counter()
        self._blocks, self._pending = [], []
        self._in_link = False
        self._after_break = False
        self._n_link_chars = 0
        self._last_depth = self._lowest_depth = 0

    def add_text(self, text: str) -> None:
        if not self._top.is_hidden:
            self._pending.append(_decode_entities(text))
            self._n_link_chars += len(text) * self._in_link
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in TAG_BITS:
            self._end_block()
            while self._top.tag == "p" or self._top.tag in markup.IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
            self._push(tag, attributes)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pending.append(" ")
            self._after_break = True
        elif tag not in markup.VOID_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            may_be_hidden = "hidden" in attributes or "none" in attributes
            if self._open[tag] or (may_be_hidden and _read_attributes(attributes)[1]):
                self._push(tag, attributes)

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            if tag in TAG_BITS:
                self._end_block()
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> list[Block]:
        self._end_block()
        while self._top.parent:
            self._pop()
        return self._blocks

    def _push(self, tag: str, attributes: str) -> None:
        self._top = Element(tag, attributes, self._top)
        self._open[tag] += 1

    def _pop(self) -> str:
        closed = self._top
        self._top = parent = closed.parent
        parent.n_chars += closed.n_chars
        parent.n_link_chars += closed.n_link_chars
        parent.n_blocks += closed.n_blocks
        self._open[closed.tag] -= 1
        self._lowest_depth = min(self._lowest_depth, parent.depth)
        return closed.tag

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            element = self._top
            n_link_chars = min(self._n_link_chars, len(text))
            depth_deltas = (
                self._last_depth - self._lowest_depth,
                element.depth - self._lowest_depth,
            )
            self._blocks.append(
                Block(text, element, n_link_chars / len(text), *depth_deltas)
            )
            element.n_chars += len(text)
            element.n_link_chars += n_link_chars
            element.n_blocks += 1
            self._last_depth = self._lowest_depth = element.depth
        self._pending, self._n_link_chars = [], 0


def _decode_entities(text: str) -> str:
    """Decode HTML entities, mapping huge numeric ones to U+FFFD to avoid Python's digit limit."""
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text) if "&#" in text else text)
