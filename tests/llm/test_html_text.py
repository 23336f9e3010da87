"""Tests for main-text extraction on synthetic pages with various layouts."""

import math
import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import html_text, queries
from tillhouse.llm.html_text import (
    FULL_RATIO,
    classify_content_lines,
    extract_text,
    extract_main_text,
    smoothed,
    upper_cluster,
)

FIRST_PARAGRAPH = "The river rose in the night. " * 8 + "All left."
SECOND_PARAGRAPH = "By morning it had fallen again. " * 6 + "All came back."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><p>No.</p><p>{SECOND_PARAGRAPH}</p><ul><li>Sand<li>Bags</ul>"
ARTICLE_BODY_HTML = ARTICLE_HTML.removeprefix("<h1>Flood</h1>")
WIDGET_HTML = (
    "".join(
        f"<div><i></i><span>{day}</span> <b>21</b></div>"
        for day in ("Mon", "Tue", "Wed")
    )
    + "<hr>"
)
EXPECTED_TEXT = "\n\n".join(
    ["Flood", FIRST_PARAGRAPH, "Later", "No.", SECOND_PARAGRAPH, "Sand", "Bags"]
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENT_TEXT = "I was there and it was quite different. " * 20
BOILERPLATE_HTML = f'<div class="ad">{COMMENT_TEXT}</div><form>Mail</form>'
MALFORMED_HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> </div> <div> <svg> <nav> <a> <article> <h1> <![x < &# word".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer>",
    "named": f'<div id="topMenu">{NAV_LINKS_HTML}</div><div class="post">{ARTICLE_HTML}</div><div class="side-widget">{COMMENT_TEXT}</div>',
    "anonymous": f'<div class="a">{NAV_LINKS_HTML}</div><div class="b">{ARTICLE_HTML}</div><div class="c">{NAV_LINKS_HTML}Imprint</div>',
    "flat": f"{NAV_LINKS_HTML}{ARTICLE_HTML}<div>Imprint</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}<p>Imprint</table>",
    "comments": f'<main><article>{ARTICLE_HTML}</article><div id="comments"><article><p>{COMMENT_TEXT}</article></div></main>',
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><section><h3>Readers</h3><p>{COMMENT_TEXT}</p></section>",
    "bare boxes": f"<div><h1>Site</h1></div><div>{FIRST_PARAGRAPH}</div><div>{ARTICLE_HTML}</div><div><p>{COMMENT_TEXT}</div>",
    "scrambled names": f'<div class="ad3f">{ARTICLE_HTML}</div><div>'
    + f'<div class="q7"><b>A</b><p>{COMMENT_TEXT}</div>' * 3,
    "boxed paragraphs": f"<div>{NAV_LINKS_HTML}</div><div>"
    + ARTICLE_HTML.replace("p>", "div>")
    + "</div><div>Imprint</div>",
    "inserts": "<article>"
    + ARTICLE_HTML.replace("<h2>", f"{BOILERPLATE_HTML}<h2>")
    + "</article>",
    "wrapper": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><aside>{COMMENT_TEXT}</aside></div></form>',
    "title apart": f"<div><h1>Flood</h1></div><div class='body'>{ARTICLE_BODY_HTML}</div>",
    "hidden": f'<div hidden>{COMMENT_TEXT}</div><div>{ARTICLE_HTML}<p style="display: none">x</p><script>"</p>"</script></div>',
    "tagged": f'<article class="post tag-cookies">{ARTICLE_HTML}</article><div id="comments">'
    + f"<p>{COMMENT_TEXT}" * 500,
    "outweighed": f'<div class="cookies-recipe">{ARTICLE_HTML}</div><div>'
    + f'<div class="q7"><p>{COMMENT_TEXT}</div>' * 500,
    "flagged": f'<h1>Flood</h1><article class="post has-comments">{ARTICLE_BODY_HTML}</article><div>'
    + f"<p>{COMMENT_TEXT}" * 50,
    "section names": "<article>"
    + ARTICLE_HTML.replace("<h2>", '<section id="related-work"><h2>')
    + "</section></article>",
    "link names": "<article>"
    + ARTICLE_HTML.replace("All left", '<a class="related-link" href="/">All</a> left'),
    "two articles": "<main><h1>Flood</h1><article>"
    + ARTICLE_BODY_HTML.replace("<h2>", "</article><article><h2>")
    + "</main>",
    "teasers": f"<article>{ARTICLE_HTML}</article>"
    + f'<article><h2><a href="/">More</a></h2><p>{COMMENT_TEXT}</article>' * 3,
    "open anchor": f'<a name="top"><div>{ARTICLE_HTML}</div>',
    "open link": f'<a href="/">Home<article>{ARTICLE_HTML}</article>',
    "counted comments": f"<main><div>{ARTICLE_HTML}</div><section><h2>3 Comments</h2>"
    + f"<div><p>{COMMENT_TEXT}</div>" * 3,
    "unnamed widget": f"<article>{ARTICLE_HTML}{WIDGET_HTML}</article>",
    "styled line": "<div>"
    + ARTICLE_HTML.replace("<p>No.</p>", "<div><span><b><i>No.</i></b></span></div>")
    + "</div>",
    "line among menus": f"{ARTICLE_HTML}{NAV_LINKS_HTML}<p>Closed on Sundays.</p>{NAV_LINKS_HTML}",
    "cut off": f"<nav>{NAV_LINKS_HTML}</nav><article><b>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_main_text(
            f"<html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "lead, body",
    [(FIRST_PARAGRAPH, SECOND_PARAGRAPH), (SECOND_PARAGRAPH, FIRST_PARAGRAPH)],
    ids=["long lead", "long body"],
)
@pytest.mark.parametrize(
    "layout",
    [
        "<main>{title}{lead}{body}</main><div class='z'><p>{other}</p></div>",
        "<div>{links}</div><div>{title}{lead}<div class='ad'>{other}</div>{body}<div>Imprint</div></div>",
        "{title}{lead}{body}<div class='y'>{links}</div><div class='z'><p>{other}</p></div>",
        "<main><section>{title}{lead}</section><div>{links}</div><div><div>{body}</div></div></main>",
        "<div>{title}{lead}</div><div class='columns'>{body}<aside>{other}</aside></div>",
    ],
    ids=["main", "wrapped", "flat", "nested", "columns"],
)
def test_extracts_full_article_across_containers_with_different_classes(
    layout, lead, body
):
    containers = {
        "lead": f"<div class='lead'><p>{lead}</div>",
        "body": f"<div class='body'><h2>Later</h2><p>{body}</div>",
    }
    page = layout.format(
        title="<h1>Flood</h1>",
        links=NAV_LINKS_HTML,
        other=COMMENT_TEXT[:120],
        **containers,
    )
    assert extract_main_text(f"<html><body>{page}") == "\n\n".join(
        ["Flood", lead, "Later", body]
    )


@pytest.mark.parametrize(
    ("step", "switched_off", "spoilt"),
    [
        ("smoothed", lambda ratios: ratios, {"styled line"}),
        (
            "upper_cluster",
            lambda values: values >= 0,
            {"unnamed widget", "line among menus"},
        ),
    ],
)
def test_disabling_smoothing_or_clustering_breaks_dependent_layouts(
    monkeypatch, step, switched_off, spoilt
):
    monkeypatch.setattr(html_text, step, switched_off)
    assert spoilt <= {
        name
        for name, page in LAYOUTS.items()
        if extract_main_text(f"<html><body>{page}") != EXPECTED_TEXT
    }


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_trailing_source_list(tag):
    sources = '<h2>Sources</h2><ol><li><a href="/a">The gauge</a><li><a href="/b">The mayor</a></ol>'
    assert (
        extract_main_text(
            f"{NAV_LINKS_HTML}<{tag}>{ARTICLE_HTML}{sources}</{tag}>{NAV_LINKS_HTML}"
        )
        == f"{EXPECTED_TEXT}\n\nSources\n\nThe gauge\n\nThe mayor"
    )


def test_boilerplate_class_only_lowers_weight_and_first_region_wins_ties():
    penalized_html = f'<div class="cookie-recipes"><p>{COMMENT_TEXT}</div>'
    assert (
        extract_main_text(f"{NAV_LINKS_HTML}{penalized_html}") == COMMENT_TEXT.strip()
    )
    assert (
        extract_main_text(
            f"{penalized_html}{NAV_LINKS_HTML}<div><p>{FIRST_PARAGRAPH}</div>"
        )
        == FIRST_PARAGRAPH
    )
    assert (
        extract_main_text(
            f"<div><p>{FIRST_PARAGRAPH}</div><div><p>{FIRST_PARAGRAPH.upper()}</div>"
        )
        == FIRST_PARAGRAPH
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.sampled_from([1, 1, 0.05, 0])),
        min_size=1,
        max_size=30,
    )
)
def test_classify_content_lines_matches_reference_implementation(lines):
    kernel = {offset: math.exp(-(offset**2) / 2) for offset in range(-3, 4)}
    values = []
    for line_index, (line_ratio, weight) in enumerate(lines):
        weighted_sum = sum(
            kernel.get(n - line_index, 0) * w * min(ratio, FULL_RATIO)
            for n, (ratio, w) in enumerate(lines)
        )
        values.append(
            math.sqrt(weight * weighted_sum / sum(kernel.values())) if line_ratio else 0
        )

    def squared_error(threshold):
        upper = [value for value in values if value >= threshold]
        return sum(
            (value - (sum(upper) / len(upper) if value >= threshold else 0)) ** 2
            for value in values
        )

    threshold = min(values, key=squared_error) - 1e-9
    expected = [value >= threshold and value > 0 for value in values]
    assert classify_content_lines(*np.array(lines, float).T).tolist() == expected


def test_page_texts_match_article_element_of_generated_pages(spark, sample):
    def extract_article_text(html):
        inner_html = html.partition("<article>")[2].partition("</article>")[0]
        blocks = re.split("</?p>|</?h1>", inner_html.replace("<br>", " "))
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read_table(spark, sample, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, sample).collect()
    } == expected


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> Fish &amp;\n\t<b>ch</b>ips&#33;<br>See <a href='/'>this</a>.<br><br>&lt;p&gt;<!-- no -->"
    assert extract_main_text(page) == "Fish & chips! See this.\n\n<p>"


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = np.array([2.0, 0, 3, 0, 0, 0, 200, 1, 150, 0, 0, 0, 4])
    assert upper_cluster(np.sqrt(smoothed(ratios)))[ratios > 0].tolist() == [
        False,
        False,
        True,
        True,
        True,
        False,
    ]


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_parses_malformed_html_without_error(fragments):
    assert extract_main_text("".join(fragments)).count("word") <= fragments.count(
        "word"
    )


def test_handles_edge_case_rows(spark):
    large_page = "<article>" + "<div>" * 3_000 + f"<p>{FIRST_PARAGRAPH}" * 10_000
    pages = [None, "", "<nav>Home</nav>", "plain 🙂", "plain 🙂", large_page]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [(None, html) for html in pages], "text string, html string"
        )
    )
    expected_texts = [
        "",
        "",
        "",
        "plain 🙂",
        "plain 🙂",
        "\n\n".join([FIRST_PARAGRAPH] * 10_000),
    ]
    assert [(row.text, row.n_chars) for row in extract_text(df).collect()] == [
        (text, len(text)) for text in expected_texts
    ]
    assert extract_text(df.limit(0)).collect() == []
