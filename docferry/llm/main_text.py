"""Extract the main text of web pages with two-pass, rule-based block classification, after Pomikálek's thesis (2011).

The first pass classifies each block independently by link density, length and stop-word density. The second assigns
each ambiguous block the label of its nearest classified neighbour. Both passes are first restricted using markup that
identifies the article or marks boilerplate such as menus, adverts and comments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.frames import column
from docferry.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from docferry.llm.stop_words import STOP_WORDS
from docferry.llm.tasks import Columns, expand_struct, make_text_udf


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification.

    Attributes:
        max_link_density: Blocks with a higher fraction of link characters are boilerplate.
        min_stop_word_density: Minimum fraction of words in ``stop_words`` for a block to count as prose.
        short_chars: Shorter blocks carry too little signal and are ambiguous.
        long_chars: Minimum length for prose to be content. Inside a detected article element, ``short_chars`` is enough.
    """

    max_link_density: float = 0.5
    min_stop_word_density: float = 0.15
    short_chars: int = 70
    long_chars: int = 200
    stop_words: frozenset[str] = STOP_WORDS

    def first_pass(self, block: Block, min_content_chars: int) -> bool | None:
        """Classify a block as content (True), boilerplate (False) or ambiguous (None)."""
        if block.link_chars > self.max_link_density * len(block.text):
            return False
        if len(block.text) < min_content_chars:
            return None
        words = block.text.lower().split()
        return (
            sum(map(self.stop_words.__contains__, words))
            >= self.min_stop_word_density * len(words)
            or None
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with ``text``: the article's blocks in page order, one per line. Needs no shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null or empty HTML and
    pages without an article produce an empty string. There is no length or depth limit, and malformed pages are parsed
    on a best-effort basis. Each input row produces one output row. Other columns are preserved, except that an
    existing ``text`` column is overwritten.
    """

    def extract(html_batch: pa.Array) -> Columns:
        return {
            "text": [main_text(html or "", rules) for html in html_batch.to_pylist()]
        }

    passthrough_cols = [
        column(name) for name in pages.columns if name.lower() not in ("html", "text")
    ]
    return pages.select(
        *passthrough_cols,
        expand_struct(make_text_udf(extract, "text string")(F.make_valid_utf8("html"))),
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    article = _find_article_element(page)
    has_article = article is not page.root
    min_content_chars = rules.short_chars if has_article else rules.long_chars
    labels: dict[int, bool | None] = {}
    for index in range(article.first, article.stop):
        block = page.blocks[index]
        if block.element.tag == "h1" and (
            has_article or not block.element.is_furniture
        ):
            labels[index] = True
        elif not block.element.is_furniture:
            labels[index] = rules.first_pass(block, min_content_chars)
        elif not has_article:
            labels[index] = False
    return "\n".join(
        page.blocks[index].text
        for index in _select_content_blocks(page.blocks, labels, article, has_article)
    )


def _find_article_element(page: Page) -> Element:
    """Return the innermost element known to contain the article, falling back to the root.

    Prefer an ``article`` element with the headline or over a third of the page's text. Otherwise, use the smallest
    element containing the headline and the main paragraph container, or a content element with most of the text.
    """
    text_fraction = page.weigher()
    content = [
        element
        for element in page.elements
        if element.is_content and not element.is_furniture
    ]
    headlines = [block.element for block in page.blocks if block.element.tag == "h1"]
    headline = next(
        (el for el in headlines if not el.is_furniture),
        headlines[-1] if headlines else page.root,
    )
    # A headline in a header may be the site's name, unless that header is itself part of the content.
    ancestors = [
        el
        for el in headline.lineage()[1:-1]
        if el.is_content or not headline.is_furniture
    ]
    ancestors = [el for el in ancestors if not el.is_furniture]

    articles = [el for el in ancestors if el.tag == "article"]
    if articles := articles or [
        el for el in content if el.tag == "article" and text_fraction(el) > 1 / 3
    ]:
        return max(articles, key=text_fraction)
    candidates = [
        el
        for el in ancestors
        if text_fraction(el) > 0.5 or el.encloses(page.fullest_container)
    ]
    candidates = candidates or [
        el for el in content if text_fraction(el) > 0.5 and el.tag != "p"
    ]
    return max(candidates, key=lambda element: element.depth, default=page.root)


def _select_content_blocks(
    blocks: Sequence[Block],
    labels: dict[int, bool | None],
    article: Element,
    has_article: bool,
) -> list[int]:
    """Return the content block indices. Article boundaries count as content, and page boundaries as boilerplate."""
    selected: list[int] = []
    pending: list[int] = []
    prev_index = None
    for index, label in [*labels.items(), (None, has_article)]:
        if label is None:
            pending.append(index)
            continue
        neighbours = [
            (neighbour, labels.get(neighbour, has_article))
            for neighbour in (prev_index, index)
        ]
        selected += [
            i
            for i in pending
            if _infer_label_from_neighbours(blocks, i, neighbours, article, has_article)
        ]
        selected += [index] if label and index is not None else []
        prev_index, pending = index, []
    return selected


def _infer_label_from_neighbours(
    blocks: Sequence[Block],
    index: int,
    neighbours: list[tuple[int | None, bool]],
    article: Element,
    has_article: bool,
) -> bool:
    """Return the label of the closer neighbour, ranked by common ancestor depth and then by matching tag.

    Headings are grouped with the content that follows them. On a tie, the block is content only inside a detected
    article element. Without one, a content neighbour counts only for blocks in its own container.
    """
    element = blocks[index].element
    (_, prev_label), (_, next_label) = neighbours
    if prev_label == next_label or element.tag in HEADING_TAGS and next_label:
        return next_label

    def score_proximity(neighbour: int | None, is_content: bool) -> tuple[int, bool]:
        if neighbour is None:
            return article.depth, False
        ancestor = element
        while not ancestor.first <= neighbour < ancestor.stop:
            ancestor = ancestor.parent
        neighbour_element = blocks[neighbour].element
        is_outside_container = (
            is_content
            and not has_article
            and ancestor.depth < neighbour_element.depth - 1
        )
        return (
            -1 if is_outside_container else ancestor.depth
        ), neighbour_element.tag == element.tag

    prev_proximity, next_proximity = (
        score_proximity(*neighbour) for neighbour in neighbours
    )
    if prev_proximity == next_proximity:
        return has_article and not (
            element.tag in HEADING_TAGS and neighbours[1][0] == index + 1
        )
    return prev_label if prev_proximity > next_proximity else next_label
