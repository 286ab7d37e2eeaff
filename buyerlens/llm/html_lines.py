"""Parse possibly malformed HTML into text lines annotated with their enclosing elements."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML tags grouped by their effect on text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)

# Elements whose end tag is ignored inside a block that was opened after them.
_FORMATTING_TAGS = frozenset(
    "b big code em font i mark s small span strong sub sup u".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's lines from ``start`` to ``stop`` (exclusive)."""

    tag: str
    markup: str
    parent: "Element | None"
    start: int
    stop: int = 0
    is_block: bool = True

    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(self.markup)
        }


class Line(NamedTuple):
    """Text between two block boundaries, stored as (innermost element, text) fragments."""

    block: Element
    fragments: list[tuple[Element, str]]


@dataclass
class Outline:
    """A parsed page: its title, its elements in document order, and its text lines."""

    title: str = ""
    elements: list[Element] = field(default_factory=list)
    lines: list[Line] = field(default_factory=list)


def parse_outline(page: str) -> Outline:
    """Parse an HTML page, skipping scripts, styles and comments and decoding character references."""
    builder, pos = _OutlineBuilder(), 0
    while match := _MARKUP_PATTERN.search(page, pos):
        builder.add_text(page[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, markup = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BREAK_TAGS:
            builder.end_line()
        elif is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS and not markup.endswith("/"):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                page, pos
            )
            start = pos
            pos = end_match.start() if end_match else len(page)
            if tag == "title":
                builder.outline.title = builder.outline.title or page[start:pos]
        elif tag in BLOCK_TAGS or not (
            tag in _VOID_TAGS or tag == "head" or _is_self_closing(tag, markup)
        ):
            builder.open(tag, markup)
    builder.add_text(page[pos:])
    return builder.finish()


class _OutlineBuilder:
    """Tracks the stack of open elements and infers omitted end tags."""

    def __init__(self) -> None:
        root = Element("html", "", None, 0)
        self.outline = Outline(elements=[root])
        self._open = [root]
        self._blocks = [root]
        self._fragments = []
        # Maps each tag to the enclosing blocks of its currently open elements.
        self._opened_in = defaultdict(list)

    def add_text(self, text: str) -> None:
        if text and (self._fragments or not text.isspace()):
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._fragments.append((self._open[-1], text))

    def end_line(self) -> None:
        if self._fragments:
            self.outline.lines.append(Line(self._blocks[-1], self._fragments))
            self._fragments = []

    def open(self, tag: str, markup: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_line()
            while self._is_ended(self._blocks[-1].tag, tag):
                self.close(self._blocks[-1].tag)
        elif tag in _IMPLIED_END_TAGS and self._is_open_in_block(tag):
            self.close(tag)
        element = Element(
            tag, markup, self._open[-1], len(self.outline.lines), 0, is_block
        )
        self.outline.elements.append(element)
        self._open.append(element)
        self._opened_in[tag].append(self._blocks[-1])
        if is_block:
            self._blocks.append(element)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        elif tag in _FORMATTING_TAGS and not self._is_open_in_block(tag):
            return
        while self._opened_in[tag] and self._pop().tag != tag:
            pass

    def finish(self) -> Outline:
        self.end_line()
        for element in self._open:
            element.stop = len(self.outline.lines)
        return self.outline

    def _is_open_in_block(self, tag: str) -> bool:
        return self._opened_in[tag][-1:] == self._blocks[-1:]

    def _pop(self) -> Element:
        element = self._open.pop()
        if element.is_block:
            self.end_line()
            self._blocks.pop()
        element.stop = len(self.outline.lines)
        self._opened_in[element.tag].pop()
        return element

    @staticmethod
    def _is_ended(tag: str, next_tag: str) -> bool:
        return (
            tag == "p"
            or (tag in HEADING_TAGS and next_tag == "p")
            or tag in _IMPLIED_END_TAGS.get(next_tag, ())
        )


def _is_self_closing(tag: str, markup: str) -> bool:
    """Check for a trailing slash, except on ``<a>``, where it more likely ends an unquoted URL."""
    return markup.endswith("/") and tag != "a"
