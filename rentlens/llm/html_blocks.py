"""Split possibly malformed HTML into leaf blocks of visible text with their tag paths."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav"
    " ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, and document-level elements whose names do not distinguish individual blocks.
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_INVISIBLE_TAGS = frozenset({"audio", "canvas", "object", "svg", "template", "video"})
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(iframe|noscript|script|style|textarea|title)(?=[\s/>])"
    rf"{_ATTRIBUTES}>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?"
    r"|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_PATH_TOKENS = 96


class Block(NamedTuple):
    """A text block. ``path`` holds the tags (as <tag>) and class/id/role tokens of its ancestors.
    ``shape`` holds layout features such as its tag, size, link density and relative position.
    """

    text: str
    path: tuple[str, ...]
    shape: tuple[str, ...]


@dataclass(slots=True)
class _Element:
    tag: str
    path: tuple[str, ...]
    box: "_Element | None" = None
    depth: int = 0
    in_link: bool = False
    hidden: bool = False
    # Number of non-link characters in this element's blocks and those of its children.
    prose: int = 0

    @property
    def block(self) -> "_Element":
        """This element if it is block-level, otherwise its nearest block ancestor (``box``)."""
        return self if self.box is None or _starts_block(self.tag) else self.box


@dataclass(slots=True)
class _Leaf:
    element: _Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def split_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed."""
    stack = [_Element("", ())]
    open_tags = Counter()
    leaves = []
    leaf = None
    title = ""

    def pop_until_closed(element_tag: str) -> None:
        while True:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == element_tag:
                return

    tokens = iter(_MARKUP.split(html.removeprefix("﻿")) + [None] * _MARKUP.groups)
    for text, raw_tag, raw_text, slash, tag, attributes in zip(
        *[tokens] * (_MARKUP.groups + 1)
    ):
        if text and not stack[-1].hidden and (leaf or not text.isspace()):
            if leaf is None:
                leaves.append(leaf := _Leaf(stack[-1]))
            elif not text.isspace():
                leaf.element = leaf.element.block
            leaf.parts.append(unescape(text))
            leaf.linked += stack[-1].in_link * len(leaf.parts[-1].strip())
        if raw_tag and raw_tag.lower() == "title":
            title = title or " ".join(unescape(raw_text).split())
        if not tag:
            continue
        tag = tag.lower()
        if _starts_block(tag) or tag in ("br", "hr"):
            leaf = None
        if slash and open_tags[tag]:
            if _starts_block(tag) or _is_open_inline(stack, tag):
                pop_until_closed(tag)
        elif not slash and tag not in _UNTRACKED_TAGS:
            tags_to_close = _CLOSED_BY.get(tag, ())
            while tag in _BLOCK_TAGS and (
                (block_tag := stack[-1].block.tag) == "p" or block_tag in tags_to_close
            ):
                pop_until_closed(block_tag)
            if _starts_block(tag) or tag == "a" or not attributes.endswith("/"):
                stack.append(_create_child_element(stack[-1], tag, attributes))
                open_tags[tag] += 1
    return _build_blocks(leaves, title)


def _starts_block(tag: str) -> bool:
    return tag in _BLOCK_TAGS or "-" in tag


def _is_open_inline(stack: list[_Element], tag: str) -> bool:
    """Check that ``tag`` is open in the current block, so a stray end tag cannot close blocks."""
    inline_elements = stack[
        max(stack[-1].block.depth + 1, len(stack) - _MAX_PATH_TOKENS) :
    ]
    return any(element.tag == tag for element in inline_elements)


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    name_tokens, hidden = _parse_attributes(attributes)
    path = tuple(dict.fromkeys((*parent.path, f"<{tag}>", *name_tokens)))[
        -_MAX_PATH_TOKENS:
    ]
    hidden = hidden or parent.hidden or tag in _INVISIBLE_TAGS
    return _Element(
        tag, path, parent.block, parent.depth + 1, parent.in_link or tag == "a", hidden
    )


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the tokens in an element's class, id and role, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(
        [values.get("class", ""), values.get("id", ""), values.get("role", "")]
    )
    hidden = (
        "hidden" in values or _HIDING_STYLE.search(values.get("style", "")) is not None
    )
    return [part.lower() for part in _NAME_PART.findall(names)], hidden


def _build_blocks(leaves: list[_Leaf], title: str) -> list[Block]:
    texts = [" ".join("".join(leaf.parts).split()) for leaf in leaves]
    non_empty = [(leaf, text) for leaf, text in zip(leaves, texts) if text]
    total_prose_chars = 1
    for leaf, text in non_empty:
        block = leaf.element.block
        prose_chars = max(len(text) - leaf.linked, 0)
        total_prose_chars += prose_chars
        for element in filter(None, (block, block.box)):
            element.prose += prose_chars

    blocks, previous = [], _Element("", ())
    for leaf, text in non_empty:
        block = leaf.element.block
        shape = (
            f"leaf:{block.tag}",
            f"size:{min(len(text).bit_length(), 9)}",
            f"links:{min(3 * leaf.linked // len(text), 2)}",
            f"share:{5 * (block.box or block).prose // total_prose_chars}",
            f"sibling:{block.box is previous.box}",
            f"step:{max(-2, min(block.depth - previous.depth, 2))}",
            f"title:{len(text) > 8 and text in title}",
        )
        blocks.append(Block(text, leaf.element.path, shape))
        previous = block
    return blocks
