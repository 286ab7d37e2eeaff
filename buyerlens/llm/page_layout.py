"""Classify a page's lines as boilerplate or main content using its HTML markup."""

import re
from collections import Counter
from collections.abc import Collection
from itertools import accumulate
from typing import NamedTuple

from buyerlens.llm.html_lines import HEADING_TAGS, Element, Line, parse_outline

# Tags, ARIA roles and class/id tokens that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disqus foot footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
_ARTICLE_WORDS = frozenset({"article", "content", "entry", "post", "story"})

# Opening lines that identify a container as boilerplate.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"\W*(?:(?:\d+ |readers?'? )?(?:comments?|replies)|\d+ responses?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement|sponsored)[\W\d]*",
    re.IGNORECASE,
)
_MAX_CAPTION_CHARS = 60

# Opening lines that identify a container as a user comment.
_COMMENT_AUTHOR_PATTERN = re.compile(
    r"(?:anonymous|reader|visitor)[\W\d]*", re.IGNORECASE
)

# Class name tokens after a qualifier ("has-sidebar", "tag-social") do not identify the element.
_QUALIFIERS = frozenset("category has is no tag with without".split())

# Elements that are parts of an article rather than its container.
_ARTICLE_PART_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure header hgroup li ol p pre section ul".split()
)
_CELL_TAGS = frozenset({"td", "th"})
_TEXT_TAGS = _ARTICLE_PART_TAGS | _CELL_TAGS

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Lines above this link density are treated as navigation, unless they are article prose.
_MAX_LINK_DENSITY = 2 / 3


class ElementContext(NamedTuple):
    """Context that an element inherits from its ancestors."""

    furniture: bool = False
    linked: bool = False
    in_header: bool = False
    article: Element | None = None
    main: Element | None = None
    cell: Element | None = None
    n_sections: int = 0


class Page:
    """A parsed HTML page. ``texts`` holds one string per line, empty for boilerplate lines."""

    def __init__(self, markup: str) -> None:
        outline = parse_outline(markup)
        self.title = outline.title
        self._root = outline.elements[0]
        self._lines = outline.lines
        line_lengths = (
            sum(len(text) for _, text in line.fragments) for line in self._lines
        )
        self._chars_before = [0, *accumulate(line_lengths)]
        self._headlines_before = [
            0,
            *accumulate(line.block.tag == "h1" for line in self._lines),
        ]
        self._places = {None: ElementContext()}
        for element in outline.elements:
            self._places[element] = self._place_of(
                element, self._places[element.parent]
            )
        self.texts = [self._text_of(line) for line in self._lines]

    def in_article(self, line_idx: int) -> bool:
        """Return whether the line is inside an element marked up as an article."""
        return self._place_at(line_idx).article is not None

    def is_plain_prose(self, line_idx: int) -> bool:
        """Return whether the line is a paragraph or heading with no attributes."""
        block = self._lines[line_idx].block
        return (block.tag == "p" or block.tag in HEADING_TAGS) and not block.markup

    def headlines(self) -> list[str]:
        lines = zip(self._lines, self.texts)
        return [text for line, text in lines if text and line.block.tag == "h1"]

    def main_text(self, excluded_lines: Collection[int] = ()) -> str:
        """Return the page text without ``excluded_lines`` or boilerplate detected from markup.

        An article can span any number of containers of any size, so ambiguous lines are kept.
        """
        line_indices = [
            idx
            for idx, text in enumerate(self.texts)
            if text and idx not in excluded_lines
        ]
        for rule in (self._teasers, self._comments, self._side_labels, self._strays):
            boilerplate_lines = rule(line_indices)
            line_indices = [idx for idx in line_indices if idx not in boilerplate_lines]
        return "\n".join(self.texts[idx] for idx in line_indices)

    def _teasers(self, line_indices: list[int]) -> set[int]:
        """Find lines of single-paragraph articles in deeper sections than those with a headline."""
        articles = {
            idx: article
            for idx in line_indices
            if (article := self._place_at(idx).article)
        }
        depths = {
            article: self._places[article].n_sections for article in articles.values()
        }
        headline_depths = (
            depths[article]
            for idx, article in articles.items()
            if self._is_headline(idx)
        )
        max_depth = max(headline_depths, default=max(depths.values(), default=0))
        line_counts = Counter(
            article
            for idx, article in articles.items()
            if self._lines[idx].block.tag not in HEADING_TAGS
        )
        teasers = {
            article
            for article, depth in depths.items()
            if depth > max_depth and line_counts[article] <= 1
        }
        return {idx for idx, article in articles.items() if article in teasers}

    def _comments(self, line_indices: list[int]) -> set[int]:
        """Find lines in a trailing container that holds only user comments."""
        comment_line_counts = Counter()
        for idx in line_indices[1:]:
            block = self._lines[idx].block
            starts_container = block.start == idx and _is_container(block)
            if starts_container and _COMMENT_AUTHOR_PATTERN.fullmatch(self.texts[idx]):
                comment_line_counts[block.parent] += block.stop - block.start
        threads = (
            parent
            for parent, count in comment_line_counts.items()
            if count == parent.stop - parent.start
        )
        start = min(
            (thread.start for thread in threads if thread.stop > line_indices[-1]),
            default=len(self.texts),
        )
        return {
            idx for idx in line_indices if idx >= start and not self._is_declared(idx)
        }

    def _side_labels(self, line_indices: list[int]) -> set[int]:
        """Find lines in label-only cells beside the main content cell of a layout table."""
        cells = {
            self._place_at(idx).cell for idx in line_indices if self._is_headline(idx)
        }
        rows = {cell.parent for cell in cells if cell and _is_container(cell)}

        def is_label(line_idx: int) -> bool:
            block = self._lines[line_idx].block
            text = self.texts[line_idx]
            is_side_cell = (
                block.parent in rows
                and block.tag in _CELL_TAGS
                and not _is_container(block)
            )
            return (
                is_side_cell
                and len(text) <= _MAX_CAPTION_CHARS
                and text[-1] not in ".!?"
            )

        return {
            idx for idx in line_indices if is_label(idx) and not self._is_declared(idx)
        }

    def _strays(self, line_indices: list[int]) -> set[int]:
        """Find lines before and after the article/main elements, if all are standalone lines."""
        content_positions = [
            pos for pos, idx in enumerate(line_indices) if self._is_declared(idx)
        ]
        if not content_positions:
            return set()
        has_headline = any(
            self._is_headline(line_indices[pos]) for pos in content_positions
        )

        def are_standalone_lines(indices: list[int]) -> bool:
            blocks = {self._lines[idx].block for idx in indices}
            if len(blocks) < len(indices) or any(
                block.tag in _TEXT_TAGS for block in blocks
            ):
                return False
            # If the article/main elements have no headline, even one long line may be the article.
            n_long = sum(len(self.texts[idx]) > _MAX_CAPTION_CHARS for idx in indices)
            return n_long <= (1 if has_headline else 0)

        outer_lines = (
            line_indices[: content_positions[0]],
            line_indices[content_positions[-1] + 1 :],
        )
        return (
            set().union(*outer_lines)
            if all(map(are_standalone_lines, outer_lines))
            else set()
        )

    def _is_declared(self, line_idx: int) -> bool:
        context = self._place_at(line_idx)
        return bool(context.article or context.main)

    def _is_headline(self, line_idx: int) -> bool:
        return self._lines[line_idx].block.tag == "h1"

    def _place_at(self, line_idx: int) -> ElementContext:
        return self._places[self._lines[line_idx].block]

    def _place_of(
        self, element: Element, parent_context: ElementContext
    ) -> ElementContext:
        tag = element.tag
        if (
            parent_context.furniture
            or tag in ("html", "body")
            or (tag == "p" and not element.markup)
        ):
            return parent_context
        attributes = element.attributes() if element.markup else {}
        role = attributes.get("role", "").lower()
        name_tokens = _extract_name_tokens(attributes)
        if (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or _is_hidden(attributes)
        ):
            return ElementContext(furniture=True)
        if "main" in (tag, role):
            return parent_context._replace(main=parent_context.main or element)
        is_likely_boilerplate = (
            tag == "form"
            or name_tokens & _BOILERPLATE_WORDS
            or self._has_caption(element)
        )
        if is_likely_boilerplate and not self._wraps_page(element):
            return ElementContext(furniture=True)
        if (tag == "header" or name_tokens & _HEADER_WORDS) and not self._wraps_page(
            element
        ):
            in_content = (
                parent_context.article
                or parent_context.main
                or name_tokens & _ARTICLE_WORDS
                or tag in HEADING_TAGS
            )
            return (
                parent_context._replace(in_header=True)
                if in_content
                else ElementContext(furniture=True)
            )
        if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
            return parent_context._replace(article=parent_context.article or element)
        if tag == "section":
            return parent_context._replace(n_sections=parent_context.n_sections + 1)
        if tag in _CELL_TAGS:
            return parent_context._replace(cell=element)
        return (
            parent_context._replace(linked=True)
            if "href" in attributes
            else parent_context
        )

    def _has_caption(self, element: Element) -> bool:
        """Return whether a container starts with its own boilerplate caption, e.g. "3 comments"."""
        if not element.is_block or element.stop - element.start < 2:
            return False
        block, fragments = self._lines[element.start]
        n_chars = (
            self._chars_before[element.start + 1] - self._chars_before[element.start]
        )
        belongs_to_element = block is element or (
            block.parent is element and block.tag in HEADING_TAGS
        )
        if not belongs_to_element or n_chars > _MAX_CAPTION_CHARS:
            return False
        return bool(
            _BOILERPLATE_CAPTION_PATTERN.fullmatch(
                "".join(text for _, text in fragments)
            )
        )

    def _wraps_page(self, element: Element) -> bool:
        """Return whether the element wraps the main content and so is not boilerplate.

        This applies to non-header elements that have a headline and either are an article or hold
        most of the page's text.
        """
        n_chars = self._chars_before[element.stop] - self._chars_before[element.start]
        has_headline = (
            self._headlines_before[element.stop] > self._headlines_before[element.start]
        )
        is_main_content = (
            element.tag == "article" or 2 * n_chars > self._chars_before[-1]
        )
        return has_headline and is_main_content and element.tag != "header"

    def _text_of(self, line: Line) -> str:
        context = self._places[line.block]
        tag = line.block.tag
        if context.furniture or (context.in_header and tag not in HEADING_TAGS):
            return ""
        content_fragments, n_link_chars = [], 0
        for element, fragment in line.fragments:
            if not self._places[element].furniture:
                content_fragments.append(fragment)
                if self._places[element].linked:
                    n_link_chars += sum(map(str.isalnum, fragment))
        text = " ".join("".join(content_fragments).split())
        is_prose = tag == "h1" or (
            context.article and (tag == "p" or tag in HEADING_TAGS)
        )
        if (
            n_link_chars
            and not is_prose
            and n_link_chars > _MAX_LINK_DENSITY * sum(map(str.isalnum, text))
        ):
            return ""
        return text


def _is_container(element: Element) -> bool:
    return (
        element.is_block
        and element.tag not in _ARTICLE_PART_TAGS
        and element.stop - element.start > 1
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return (
        bool(style_match)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    tokens = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        for token in map(str.lower, _NAME_TOKEN_PATTERN.findall(name)):
            if token in _QUALIFIERS:
                break
            tokens.add(token)
    return tokens
