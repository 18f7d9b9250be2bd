"""Test main-text extraction from HTML. All pages here are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import html_extraction, queries
from tallyhouse.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    score_blocks,
)
from tests.support import to_multiset, fetch_duckdb_rows, make_df

FIRST_PARAGRAPH = "The mill opened in spring, long after the thaw. Nobody came, at first; then everybody did."
SECOND_PARAGRAPH = "By autumn, the wheel turned day and night. The miller, who slept little, hired two hands."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Later</h2><ul><li>flour<li>bran</ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = "\n\n".join(
    ["The mill", FIRST_PARAGRAPH, "Later", "flour", "bran", SECOND_PARAGRAPH]
)
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a rather long title.</a>" * 6
    + "</ul>"
)
COMMENTS_HTML = (
    "<div><p>Ann</p><p>Nice piece, thanks. I liked it, and I will come back.</p></div>"
    * 3
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav>
        <main><article><header><h1>The mill</h1><p>By Bo</p></header>{BODY}<aside>{FIRST_PARAGRAPH}</aside>
        <article>{SECOND_PARAGRAPH}</article></article><section>{COMMENTS_HTML}</section></main>
        <form><p>Sign up, please.</p></form><footer>{FIRST_PARAGRAPH}</footer>""",
    "named": f"""<body class="page sidebar-left"><div id=cookieNotice>{FIRST_PARAGRAPH}</div>
        <div class="post"><h1>The mill</h1><div class="ad-slot">Buy now!</div>
        <div class="entry">{BODY}</div><div id="comments">{COMMENTS_HTML * 9}</div></div>
        <div class="sidebar">{BODY}</div>""",
    "nameless": f"""<div>{LINKS}</div><div>We use cookies.</div>
        <div><div><h1>The mill</h1>{BODY}</div><div><h3>About</h3><p>Mills, mostly.</p></div></div>
        <div>{COMMENTS_HTML}</div><div>© Us</div>""",
    "table": f"<table><tr><td>{LINKS}<td><h1>The mill</h1>{BODY}<tr><td>All rights kept.</table>",
    "heading apart": f"""<div class=a><div class=t><h1>The mill</h1><p>May 1</p></div>
        <div class=b>{BODY}</div></div>""",
    "all in a form": f"<form><div class=menu>{LINKS}</div><div><h1>The mill</h1>{BODY}</form>",
    "meaningless names": f"""<div class=c1>{LINKS}</div><div class=c2><h1>The mill</h1>
        <div class=c3>Buy flour, now!</div>{BODY}<div class=c4><h2>Say</h2>{COMMENTS_HTML * 3}</div></div>
        <div class=c5><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div role=alert>{FIRST_PARAGRAPH}</div>""",
    "chapters": f"""<div><div class=post-header><h1>The mill</h1></div><p>{FIRST_PARAGRAPH}</p>
        <div><h2>Later</h2><ul><li>flour<li>bran</ul><p>{SECOND_PARAGRAPH}</p></div></div><div>© Us</div>""",
    "boxed paragraphs": f"""<div class=x><h1>The mill</h1><div class=p>{FIRST_PARAGRAPH}</div><h2>Later</h2>
        <div><ul><li>flour<li>bran</ul></div><div class=p>{SECOND_PARAGRAPH}</div></div>{COMMENTS_HTML}""",
    "a class per paragraph": f"""<article><h1>The mill</h1><div class=k1>{FIRST_PARAGRAPH}</div><h2>Later</h2>
        <div class=k2>flour</div><div class=k3>bran</div><div class=k4>{SECOND_PARAGRAPH}</div></article>""",
    "misleading wrapper": f"""<div class=sidebar-right><article class=comments-open>
        <h1>The mill</h1>{BODY}</article></div><div>{COMMENTS_HTML * 9}</div>""",
    "bare": f"<h1>The mill</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><head><title>Mills</title></head>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


def renamed(markup):
    """Replace each unquoted class and id value with an opaque name."""
    index_by_name = {}
    attr_pattern = re.compile(r"(class|id)=([\w-]+)")
    return attr_pattern.sub(
        lambda match: f"{match[1]}=x{index_by_name.setdefault(match[2], len(index_by_name))}",
        markup,
    )


def extract_text_blocks(markup):
    return "\n\n".join(filter(None, re.split("<[^>]*>", markup)))


COMMENT_TEXT = "Nice piece, thanks. I will come back."
CONTENT_SECTIONS = [
    f"<section id=side-effects><h2>Side effects</h2><p>{SECOND_PARAGRAPH}</p></section>",
    "<section id=related-work><h2>Related work</h2><p>There is little.</p></section>",
    f"<h2 id=social-history>Social history</h2><p>{SECOND_PARAGRAPH}</p>",
    f"<h2><a class=header href='#a'>Later</a></h2><p>{SECOND_PARAGRAPH}</p>",
    "<table><tr class=header><th>Sacks</th><th>Year</th></tr><tr><td>9</td><td>1801</td></table>",
    "<h2>Sources</h2><ul><li><a href='/a'>Mills of old</a><li><a href='/b'>Flour</a></ul>",
    "<div>So it goes</div>",
    "<div class=highlight><pre>grind(corn)</pre></div>",
    f"<section class=history><h2>History</h2><p>{SECOND_PARAGRAPH}</p><ul><li>bran</ul></section>",
]
BOILERPLATE_SECTIONS = [
    f"<section><h2>Comments</h2>{COMMENTS_HTML * 30}</section>",
    f"<section><h3>Two thoughts</h3><div>{COMMENT_TEXT}</div><div>{COMMENT_TEXT}</div></section>",
    f"<div class=responses><h2>Responses</h2><p>{COMMENT_TEXT}</p><p>Me too!</p></div>",
    f"<h2>Kommentare</h2><div class=kommentare>{COMMENTS_HTML}</div>",
    f"<ol>{f'<li><b>Ann</b><p>{COMMENT_TEXT}</p></li>' * 3}</ol>",
    "<div class=werbung>Buy flour, now!</div>",
    "<div class=werbung><p>Fine flour at half the price, only today!</p></div>",
    f"<div>{LINKS}</div>",
]


@pytest.mark.parametrize("names", [str, renamed])
@pytest.mark.parametrize("part", CONTENT_SECTIONS + BOILERPLATE_SECTIONS)
def test_separates_content_from_boilerplate_regardless_of_class_or_id(names, part):
    intro = f"<h1>The mill</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
    expected = extract_text_blocks(intro + part if part in CONTENT_SECTIONS else intro)
    assert (
        extract_page_text(names(f"<div>{LINKS}</div><article>{intro}{part}</article>"))
        == expected
    )


@pytest.mark.parametrize("names", [str, renamed])
@pytest.mark.parametrize(
    "story",
    [
        f"<article><header><h1>The mill</h1><p>{SECOND_PARAGRAPH}</p></header>{BODY}</article>",
        f"<h1>The mill</h1><article id=cookie-recipe>{BODY}</article>",
        f"<div class=content-sidebar-wrap><div class=post><h2>The mill</h2>{BODY}</div></div>",
        f"<div class=sidebar>{f'<p>{FIRST_PARAGRAPH}</p>' * 25}</div>",
    ],
)
def test_keeps_article_with_misleading_tag_class_or_id(names, story):
    assert extract_page_text(
        names(f"<div>{LINKS}</div>{story}<div>© Us</div>")
    ) == extract_text_blocks(story)


@pytest.mark.parametrize("name", ["cookie-notice", "cookie-bar"])
def test_page_with_only_cookie_notice_returns_empty_text(name):
    assert (
        extract_page_text(
            f"<body><div class={name}><p>We use cookies, to be kind.</p></div>"
        )
        == ""
    )


def test_tag_path_scores_match_reference_formula(monkeypatch):
    def compute_ratio(*texts):
        punctuation_count = sum(
            character in ".,;!" for text in texts for character in text
        )
        return math.sqrt(
            sum(map(len, texts)) / len(texts) * (1 + punctuation_count / len(texts))
        )

    def score(proximity, *texts):
        return proximity * (
            0.5
            + 0.5
            * compute_ratio(*texts)
            / compute_ratio(FIRST_PARAGRAPH, SECOND_PARAGRAPH)
        )

    page = f"""<article><p>{FIRST_PARAGRAPH}</p><div>Aha</div><div class=a><p>One, two.<p>Three!</div>
        <p>{SECOND_PARAGRAPH}</p><div class=b>{COMMENT_TEXT}</div></article><footer>{FIRST_PARAGRAPH}</footer>"""
    nested_scores = [score(0.7, "One, two.", "Three!")] * 2
    expected = [
        1,
        score(0.95, "Aha"),
        *nested_scores,
        1,
        score(0.52, COMMENT_TEXT),
        score(0.019, FIRST_PARAGRAPH),
    ]
    assert [block_score for _, block_score in score_blocks(page)] == pytest.approx(
        expected
    )
    monkeypatch.setattr(html_extraction, "THRESHOLD", 0)
    assert extract_page_text(page).count("\n\n") == len(expected) - 1


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a&amp;amp;b &lt;i&gt; &#233;&#xE9;&eacute;\n\t c&nbsp;d",
            "a&amp;b <i> ééé c d",
        ),
        (
            "<p><b>un</b>closed<br>line<p>next<br> <br>block",
            "unclosed line\n\nnext\n\nblock",
        ),
        (
            '<script>t = "</p>x"</SCRIPT ><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<p>seen<span hidden>a</span><i style='display: none'>b</i><span class=ad>c</span></u>",
            "seen",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<p>cut off<a href='", "cut off"),
    ],
)
def test_handles_malformed_and_edge_case_markup(markup, text):
    assert extract_page_text(markup) == text


@pytest.mark.parametrize("unit", ["<div>", "<b>", "<a ", "</i>", "<!--", "9", "<p x='"])
def test_pathological_pages_take_linear_time(unit):
    assert extract_page_text("<p>start &#" + unit * 100_000).startswith("start")


@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^>]*>|[^<]+", "".join(LAYOUTS.values()))),
        max_size=40,
    )
)
def test_random_markup_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )


def test_extract_main_text_returns_one_row_per_input_row():
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 30_000
    rows = [
        (1, None),
        (None, ""),
        (2, "<p>é\U0001f600"),
        (2, "<p>é\U0001f600"),
        (3, long_page),
    ]
    pages_df = make_df("page_id long, html string", rows)
    pages_df = pages_df.withColumns({"text": F.lit(0), "n_chars": F.lit("many")})
    expected_lengths = [
        (1, 0),
        (None, 0),
        (2, 2),
        (2, 2),
        (3, 30_000 * (len(FIRST_PARAGRAPH) + 2) - 2),
    ]
    assert to_multiset(
        extract_main_text(pages_df), "page_id", "n_chars"
    ) == to_multiset(expected_lengths)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, markup in fetch_duckdb_rows(
        "SELECT page_id, url, html FROM pages", sample
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_texts(spark, sample)) == to_multiset(expected)
