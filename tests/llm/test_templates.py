"""Tests for main text extraction. All sites, articles and reader comments are synthetic."""

import html
import itertools
import re

import pytest

from forecourt.llm import jobs
from forecourt.llm.page_tree import PageTree, extract_article_text
from forecourt.llm.tables import SCHEMAS
from forecourt.llm.templates import extract_main_text
from tests.llm.support import random_words, text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, read_rows

# This markup has no semantic hints, so only repetition across pages identifies it as boilerplate.
MASTHEAD = '<div class="a1"><div>The Daily Example</div><div>All the news that we could invent</div></div>'
TERMS = "<p>By reading on you accept our terms.</p>"


def run_extraction(spark, rows):
    return extract_main_text(
        with_conflicting_columns(make_df(spark, SCHEMAS["pages"], rows))
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>e &amp;lt; &#233;&nbsp;f</p>1 < 2",
            "ab c d e &lt; é f 1 < 2",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c --><P title='>'>x</P></div></i>",
            "x",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><main><p>a</p><aside>s</aside><p>b</p></main><div>z</div>",
            "a b",
        ),
        (
            '<article><header><h1>T</h1>By A</header>x <span class="ad">a<span>b</span>c</span>y</article>',
            "T x y",
        ),
        (
            '<div><p>body</p><form>f</form><div id="readerComments"><article>a long reply</article></div></div>',
            "body",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>whole page</p></div><p hidden>h</p></form>',
            "T whole page",
        ),
        (
            "<article>a much longer teaser</article><article><h1>T</h1><p><a href=u>link</a></p></article>",
            "T link",
        ),
        (
            "<ul><li><a href=1>Home</a><li><a href=2>More</a></ul><p>See <a href=3>this</a> now.",
            "See this now.",
        ),
        (
            "<div><div><h1>T</h1></div><table><tr><td>a<td>b<tr><td>cells</table></div><div>Ann</div>",
            "T a b cells",
        ),
        (
            "<div id=x><h2>T</h2><p>first<p>second</div><div>"
            + "<div><p>my view</div>" * 3,
            "T first second",
        ),
        (
            "<div id=x><p>part one<p>of two</div><div id=y>buy</div><div id=x><p>end</div>",
            "part one of two end",
        ),
        (
            "<table><tr><td>aside<td><h1>T</h1>first<br><br>second</table>",
            "T first second",
        ),
        (
            "<main><div><h1>T</h1><p>one<p>two</div><div><div><p>reply</div></div></main>",
            "T one two",
        ),
        (
            "<div><a href=1>Up</a> &middot; <a href=2>On</a> | <a href=3>In</a></div><p>text",
            "text",
        ),
        (
            "<article><h1>T</h1><p>post</p><section><article><p>reply</p></article></section></article>",
            "T post",
        ),
        ("<div>" * 50_000 + "deep<a href='never closed", "deep"),
    ],
    ids=itertools.count(),
)
def test_extracts_article_text_using_markup_only(page, expected):
    assert extract_article_text(PageTree(page), {}) == (expected, 0)


def test_extracts_exact_article_text_from_sample_data(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        article_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        article_text = text(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], article_text, len(article_text)))
    assert_same_rows(
        jobs.page_main_texts(spark, data_dir).drop("template_chars"), expected
    )


def test_removes_template_subtrees_only_on_sites_where_they_repeat(spark, as_if_large):
    rows, expected = [], []
    for page_id in range(300):
        # A third of the pages republish the same article, and a quarter quote the same sentence.
        paragraphs = [
            text(random_words(page_id % 3 and page_id, 30)),
            *["As they say."] * (page_id % 4 == 0),
        ]
        article_html = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        page_html = f'{MASTHEAD}<div>{article_html}{TERMS}</div><div class="ad">offer {page_id}</div>'
        rows.append(
            (
                page_id,
                f"https://{'News' if page_id % 2 else 'news'}.example:{page_id}/",
                page_html,
            )
        )
        expected.append((page_id, text(paragraphs), True))
    rows.append((-1, "https://other.example/", f"<div><p>Own.</p>{TERMS}</div>"))
    expected.append((-1, "Own. By reading on you accept our terms.", False))
    assert_same_rows(
        run_extraction(spark, rows).selectExpr("page_id", "text", "template_chars > 0"),
        expected,
    )


def test_handles_null_malformed_large_and_duplicate_pages(spark):
    long_text = text(random_words(1, 300_000))
    rows = [
        (1, None, "<p>no url</p>"),
        (2, "http://a.example", None),
        (3, "nonsense", ""),
        (None, "//b", f"<p>{long_text}"),
    ]
    rows += [(4, "http://c.example", "<div>one page, stored nine times</div>")] * 9
    assert_same_rows(
        run_extraction(spark, rows).select("page_id", "text"),
        [
            (1, "no url"),
            (2, ""),
            (3, ""),
            (None, long_text),
            *[(4, "one page, stored nine times")] * 9,
        ],
    )
