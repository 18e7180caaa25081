"""Parse an HTML page into text blocks and their enclosing elements. Malformed markup never raises an error."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

# Tag names, grouped by their role in the HTML standard.
_NON_RENDERED_TAGS = "script style title textarea noscript template iframe svg".split()
_BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
_CONTROL_TAGS = frozenset("button select label".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("p li dt dd td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_GROUPING_TAGS = "address article blockquote caption center details div dl fieldset figcaption figure main ol pre section"
_BLOCK_TAGS = frozenset(
    [
        *_GROUPING_TAGS.split(),
        "summary",
        "table",
        "ul",
        *_BOILERPLATE_TAGS,
        *_IMPLICITLY_CLOSED_TAGS,
        *HEADING_TAGS,
    ]
)
_VOID_AND_DOCUMENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)

# Common class, id and role keywords that indicate boilerplate or main content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_QUALIFIERS = frozenset("has no with without tag category".split())

_ATTRIBUTES_REGEX = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_REGEX = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<unshown>{"|".join(_NON_RENDERED_TAGS)})(?![\w-]){_ATTRIBUTES_REGEX}(?<!/)>.*?(?:</(?P=unshown)\s*>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s<>/]*+)(?P<attributes>{_ATTRIBUTES_REGEX})(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_REGEX = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART_REGEX = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_REGEX = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_REGEX = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the blocks from index ``first`` to ``stop`` (exclusive).

    Based on the markup, ``is_furniture`` flags boilerplate (menus, ads, comments) and ``is_content`` flags main content.
    """

    tag: str
    parent: Element | None
    depth: int
    is_furniture: bool
    is_content: bool
    first: int
    stop: int = 0

    def encloses(self, other: Element) -> bool:
        """Return whether this element contains all the blocks of ``other``."""
        return self.first <= other.first and other.stop <= self.stop

    def lineage(self) -> list[Element]:
        """Return this element and its ancestors, innermost first."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


@dataclass(slots=True)
class Block:
    """Unescaped, whitespace-normalized text between block boundaries. ``link_chars`` counts characters inside links."""

    text: str
    link_chars: int
    element: Element


class Page:
    """A parsed page, with its text ``blocks`` and the ``elements`` under its ``root``, both in document order."""

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self.root = self._current = self._holder = Element(
            "", None, 0, False, False, first=0
        )
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

        source = _OVERSIZED_CHAR_REF_REGEX.sub("�", source)
        offset = 0
        for markup in _MARKUP_REGEX.finditer(source):
            if offset < markup.start():
                self._add_text(source[offset : markup.start()])
            offset = markup.end()
            if markup["slash"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(source[offset:])
        self._close(self.root.tag)
        self._spread_furniture()

    def weigher(self, with_furniture: bool = False) -> Callable[[Element], float]:
        """Return a function that computes an element's fraction of the page's non-link text."""
        flagged_blocks = (
            (with_furniture or not block.element.is_furniture, block)
            for block in self.blocks
        )
        cumulative_chars = [
            0,
            *accumulate(
                included * (len(block.text) - block.link_chars)
                for included, block in flagged_blocks
            ),
        ]
        return lambda element: (
            cumulative_chars[element.stop] - cumulative_chars[element.first]
        ) / max(cumulative_chars[-1], 1)

    @cached_property
    def fullest_container(self) -> Element:
        """The element whose direct children contain the most text, excluding links and boilerplate."""
        char_counts: Counter[Element] = Counter()
        for block in self.blocks:
            if not block.element.is_furniture:
                char_counts[block.element.parent or self.root] += (
                    len(block.text) - block.link_chars
                )
        return max(char_counts, key=char_counts.get, default=self.root)

    def _spread_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting wrappers around an ``h1`` and most of the text."""
        text_fraction = self.weigher(with_furniture=True)
        cumulative_h1s = [
            0,
            *accumulate(block.element.tag == "h1" for block in self.blocks),
        ]
        for element in self.elements:
            is_wrapper = (
                cumulative_h1s[element.first] < cumulative_h1s[element.stop]
                and text_fraction(element) > 0.5
            )
            is_wrapper = is_wrapper and element.tag not in ("h1", "header")
            element.is_furniture = (
                element.parent.is_furniture or element.is_furniture and not is_wrapper
            )

    def _add_text(self, source: str) -> None:
        if self._current.parent and self._current.tag not in _BLOCK_TAGS:
            return
        text = html.unescape(source)
        self._holder = self._current
        self._pieces.append(text)
        self._after_break = self._after_break and not text.strip()
        if self._in_link:
            self._link_chars += len(" ".join(text.split()))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            if (
                self._current.tag == "p"
                or tag == self._current.tag
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self._close(self._current.tag)
            self._end_block()
            self._enter(tag, *_parse_attributes(attributes))
        elif tag not in _VOID_AND_DOCUMENT_TAGS and not attributes.endswith("/"):
            # Track inline elements only when their text is excluded. They never end the enclosing block.
            keywords, is_hidden = _parse_attributes(attributes)
            if (
                is_hidden
                or tag in _CONTROL_TAGS
                or self._open[tag]
                or keywords & _BOILERPLATE_NAMES
                and not self._open["pre"]
            ):
                self._enter(tag, keywords, is_hidden)

    def _enter(self, tag: str, keywords: set[str], is_hidden: bool) -> None:
        parent = self._current
        is_boilerplate = (
            is_hidden
            or tag not in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or bool(keywords & _BOILERPLATE_NAMES)
        )
        is_content = tag in ("article", "main") or bool(keywords & _CONTENT_NAMES)
        self._current = Element(
            tag, parent, parent.depth + 1, is_boilerplate, is_content, len(self.blocks)
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            closed, self._current = self._current, self._current.parent
            if closed is self._holder:
                self._end_block()
            closed.stop = len(self.blocks)
            self._open[closed.tag] -= 1
            self._in_link = (
                self._in_link and not closed.is_furniture and closed.tag != "li"
            )
            if closed.tag == tag:
                return

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._link_chars, self._holder))
            self._pieces, self._link_chars, self._after_break = [], 0, False


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id, role and itemprop, and whether the element is hidden.

    Qualified names are ignored, so ``has-sidebar`` does not mark an element as a sidebar.
    """
    keywords: set[str] = set()
    is_hidden = False
    for name, value in _ATTRIBUTE_REGEX.findall(attributes):
        name = name.lower()
        is_hidden = (
            is_hidden
            or name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE_REGEX.search(value))
        )
        if name in ("class", "id", "role", "itemprop"):
            for token in value.split():
                parts = {part.lower() for part in _NAME_PART_REGEX.findall(token)}
                keywords |= set() if parts & _QUALIFIERS else parts
    return keywords, is_hidden
