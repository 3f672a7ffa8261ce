"""Lenient, linear-time HTML parser that accepts any string and builds a tree of block elements with text leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements by category: block, void (no end tag), raw text (content is not markup),
# and ignored (content is not rendered as text).
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open blocks that a start tag implicitly closes, in addition to <p>.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _CELL_TAGS | {"tr"},
}

# Matches a tag with its attributes, a comment, or a declaration. Each may be truncated at the end of the input.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NON_TEXT_INPUT = re.compile(
    r"""type\s*+=\s*+["']?(?:checkbox|hidden|radio)""", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text node if ``text`` is set. ``names`` holds its class, id and role attributes."""

    tag: str
    parent: Node | None
    number: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    has_input: bool = False
    children: list[Node] = field(default_factory=list, repr=False)


class Page(NamedTuple):
    """A parsed page: its title and all nodes in document order, starting with the root."""

    title: str
    nodes: list[Node]


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, with the context inherited by the text inside it."""

    tag: str
    block: Node
    inline_names: str
    in_link: bool
    unseen: bool


def parse(html: str) -> Page:
    """Parse HTML with browser-like error recovery, skipping text in scripts, styles, controls and hidden elements."""
    builder, title, position = _TreeBuilder(), "", 0
    while match := _MARKUP.search(html, position):
        builder.add_text(html[position : match.start()])
        position, (closing, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            if tag == "title" and not title:
                title = " ".join(
                    _decode_entities(html[position : end_match.start()]).split()
                )
            position = end_match.end()
        elif tag:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.end_run()
    return Page(title, builder.nodes)


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("root", None, 0)]
        self._open = [_OpenElement("", self.nodes[0], "", False, False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[tuple[str, _OpenElement]] = []

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            self._run.append((_decode_entities(text), self._open[-1]))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
            if open_tag in HEADINGS and (tag == "p" or tag in HEADINGS):
                self.end(open_tag)
            self.end_run()
        elif tag == "a" and self._open[-1].tag == "a":
            self.end("a")
        elif tag == "br":
            self.add_text(" ")
        elif tag == "input" and not _NON_TEXT_INPUT.search(attributes):
            self._open[-1].block.has_input = True
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return

        values = (
            {name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
            if attributes
            else {}
        )
        values = {name.lower(): value for name, value in values.items()}
        names = " ".join(
            values[name]
            for name in ("class", "id", "role", "itemprop", "aria-label")
            if name in values
        )
        parent = self._open[-1]
        hidden = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or "hidden" in values
            or _HIDDEN_STYLE.search(values.get("style", ""))
        )
        in_link = parent.in_link or tag == "a" and "href" in values
        if tag in _BLOCK_TAGS:
            self._open.append(
                _OpenElement(
                    tag,
                    self._add_node(tag, parent.block, names),
                    "",
                    in_link,
                    bool(hidden),
                )
            )
        else:
            self._open.append(
                _OpenElement(
                    tag,
                    parent.block,
                    names or parent.inline_names,
                    in_link,
                    bool(hidden),
                )
            )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self.end_run()
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_run(self) -> None:
        if not self._run:
            return
        run, self._run = self._run, []
        if text := " ".join("".join(part for part, _ in run).split()):
            names = {
                context.inline_names for part, context in run if not part.isspace()
            }
            leaf = self._add_node(
                "text", run[0][1].block, names.pop() if len(names) == 1 else ""
            )
            leaf.text = text
            leaf.link_chars = sum(
                len(" ".join(part.split())) for part, context in run if context.in_link
            )

    def _add_node(self, tag: str, parent: Node, names: str) -> Node:
        node = Node(tag, parent, len(self.nodes), names)
        self.nodes.append(node)
        parent.children.append(node)
        return node
