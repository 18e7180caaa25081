"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docferry.frames import create_local_dataframe
from docferry.llm.main_text import extract_main_text, main_text
from docferry.llm.queries import page_texts
from tests.llm.support import prose
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows

BLOCKS = [
    "A title",
    prose(90, 1),
    "Short.",
    "A heading",
    prose(70, 2),
    "1 | 2 | " * 40 + "3",
    "The end.",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}<h2>{}</h2><p>{}</p><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
UNTITLED_ARTICLE = ARTICLE.replace("h1>", "h2>")
MENU = "<ul>" + "<li><a href='/x'>Some page</a>" * 6 + "</ul>"
UNRELATED_PARAGRAPH = f"<p>{prose(60, 3)}</p>"

LAYOUTS = {
    "elements": f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}</article>"
    f"<section>{UNRELATED_PARAGRAPH}</section></main><aside>{UNRELATED_PARAGRAPH}</aside><form>{UNRELATED_PARAGRAPH}</form><footer>{UNRELATED_PARAGRAPH}</footer>",
    "names": f'<div id="cookieBanner">{UNRELATED_PARAGRAPH}</div><div class="page has-sidebar"><div class="post-body">{UNTITLED_ARTICLE}'
    f'</div><div class="user_comments">{UNRELATED_PARAGRAPH * 9}</div><div role=complementary>{UNRELATED_PARAGRAPH}</div></div>',
    "headline": f"<div>{MENU}</div><div><div>Buy now</div><div>{ARTICLE}</div><div>{UNRELATED_PARAGRAPH}</div></div><div>©</div>",
    "long debate": f"<div><div>{ARTICLE}</div><div>{f'<div>{UNRELATED_PARAGRAPH}</div>' * 20}</div></div>",
    "no hints": f"<div>Welcome</div>{MENU}<div>{UNTITLED_ARTICLE}</div><div>Buy now</div>{MENU}<div>© Somebody</div>",
    "table": f"<table><tr><td>{MENU}<td>{UNTITLED_ARTICLE}<td>Buy now</table>",
    "inserts": "<article>"
    + ARTICLE.replace(
        "<h2>",
        f"<div class='ad'>{UNRELATED_PARAGRAPH}</div><p hidden>x</p><script>'</p>'</script><h2>",
    )
    + f"<div><h3>More</h3>{MENU}</div><section id=comments><article>{UNRELATED_PARAGRAPH}</article></section></article>",
    "wrappers": f'<form><div class="layout sidebar-left"><nav>{UNRELATED_PARAGRAPH}</nav><div>{ARTICLE}</div></div></form>',
    "site name": f"<div><header><h1>Site</h1></header><div>Buy now</div><div id=content>{UNTITLED_ARTICLE}</div></div>",
    "own header": "<header><h1>Site</h1></header><div class=post><div class=post-header>"
    + ARTICLE.replace("</h1>", "</h1><p>By somebody</div><div class=post-content>"),
    "teasers": f"<article><h2>Teaser</h2><p>More inside</article><div>{ARTICLE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a &amp;\n\t&lt;b&gt; &#233;&#x1F4E6;&nbsp;&copy &am &amp;lt; ",
            "a & <b> é📦 © &am &lt;",
        ),
        (
            "<p>un<b>bro</b><button>Like</button>ken<br>line<br> <BR/>next",
            "unbroken line\nnext",
        ),
        (
            "<p title='a > b'>1 < 2 <!-- <p>no --> and <a href=x>so</a> on</i></div>",
            "1 < 2 and so on",
        ),
        (
            "<header><h1>Title</h1><p>By somebody</header><p>Text<script>never closed",
            "Title\nText",
        ),
        (
            "<p>Text<svg/> goes <span style='display: none'>not </span>on<img src='cut",
            "Text goes on",
        ),
    ],
)
def test_extracts_text_from_article_markup(markup, text):
    assert main_text(f"<article>{markup}") == text


def test_classifies_long_blocks_by_stop_words():
    assert (
        main_text(f"<div>{'keyword ' * 60}</div>{MENU}<div>{BLOCKS[1]}</div>")
        == BLOCKS[1]
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <article> </article> <h1> <li> <a href> </a> <nav> <br> <!-- --> < > ' = &# x".split()


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, " ", "<span class=ad>", "</span>", BLOCKS[1]])
    )
)
def test_accepts_malformed_markup_and_normalizes_whitespace(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_pages_and_conflicting_columns(spark):
    nested_page = "<div>" * 20_000 + f"<p>{BLOCKS[1]}"
    long_page = "<article>" + "<p>Line" * 50_000
    cases = {
        None: "",
        "": "",
        MENU: "",
        "<a " * 50_000: "",
        "&#" + "9" * 5000: "",
        nested_page: BLOCKS[1],
    }
    cases[long_page] = "\n".join(["Line"] * 50_000)
    rows = [(None, "mine", markup) for markup in cases] * 2
    pages = create_local_dataframe(spark, rows, "page_id int, text string, html string")
    assert_rows_equal(
        extract_main_text(pages), [(None, text) for text in cases.values()] * 2
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_text_from_sample_data_without_shuffle(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = page_texts(spark, sample_dir)
    assert_rows_equal(result, expected)
    assert "Exchange" not in get_physical_plan(result)
