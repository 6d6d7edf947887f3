"""Tests for separating article text from boilerplate, including layouts unseen in training."""

import html
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from baseload.llm import queries
from baseload.llm.decision_tree import fit_tree
from baseload.llm.html_blocks import Page
from baseload.llm.labelled_pages import generate_labelled_pages
from baseload.llm.main_text import (
    default_block_tree,
    extract_main_text,
    extract_page_texts,
    train_block_tree,
)
from tests.llm.corpus import (
    count_row_occurrences,
    generate_prose,
    read_sample_rows,
    with_extra_columns,
)

TITLE, FIRST, SHORT, LAST = ARTICLE = [
    "The old mill reopens",
    " ".join(generate_prose(1, 70).split()),
    "Nobody objected.",
    " ".join(generate_prose(2, 45).split()),
]
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">Local news</a><li><a href="/b">Sport</a></ul>'
# The reader comments are synthetic test data.
COMMENT = f"<p>{generate_prose(3, 150)}</p>"
LAYOUTS = {
    "elements": f"""<header><h1>The Valley Post</h1></header><nav>{MENU}</nav><main><article>{BODY}
        <footer>Filed under mills.</footer></article>
        <section id="comments"><article>{COMMENT}</article></section></main>
        <aside><p>{generate_prose(4, 60)}</p></aside><footer>All rights reserved.</footer>""",
    "classes": f"""<div id="topNav">{MENU}</div><div class="cookie-bar">{generate_prose(5, 40)}</div>
        <div class="content-sidebar-wrap"><div class="text">{BODY}</div>
        <div class="sidebar"><p>{generate_prose(4, 30)}</p></div></div>
        <div class="comment">Well said.</div>""",
    "plain": f"""<div>{MENU}</div><div>We use cookies to improve this site.</div><div>{BODY}</div>
        <div><h3>Comments</h3><div>{COMMENT}</div></div>
        <div>Copyright 2020 The Valley Post.</div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">The Valley Post</a><tr><td>{MENU}<td>{BODY}
        <tr><td>Copyright 2020</table>""",
    "classes of traits": f"""<nav>{MENU}</nav><h1>{TITLE}</h1><div class="text with-ads tag-social">
        <p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p></div>""",
    "linked title": f"<nav>{MENU}</nav><article>{BODY.replace(TITLE, f'<a href=/>{TITLE}</a>')}",
    "page in a form": f"<form><div>{MENU}</div><div>{BODY}</div><div>Imprint</div></form>",
    "insets": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad">Buy now.</div><p>{SHORT}<p hidden>Unseen.
        <form><p>Sign up for our letter today.</p><button>Go</button></form>
        <span class="share">Share <b>this</b></span><p>{LAST}</article>""",
}
TAG_SOUP = """<p> </p> <a> </a> <td> <tr> <li> <nav> <article> </article> <h1> <div> </div> <svg/>
    <!-- < > = " x &#"""


def extract_page_text(page: str) -> str:
    return extract_page_texts([Page(page)], default_block_tree())[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(f"<html><body class='has-sidebar'>{LAYOUTS[layout]}").split(
            "\n"
        )
        == ARTICLE
    )


def test_extracts_short_article_without_headline():
    sections = [
        MENU,
        generate_prose(5, 30),
        f"<p>{SHORT}</p><p>{LAST}</p>",
        generate_prose(6, 30),
        generate_prose(7, 30),
    ]
    assert (
        extract_page_text("".join(f"<div>{section}</div>" for section in sections))
        == f"{SHORT}\n{LAST}"
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x41; \n\t c </p>", ["a &lt; b éA c"]),
        (
            "<P>un<B>bro</B>ken<br>word<P>1 < 2 and 3 > 2",
            ["unbroken word", "1 < 2 and 3 > 2"],
        ),
        ('<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        (
            "<p title='a > b'>yes<svg><text>no</text></svg><select><option>no</select>",
            ["yes"],
        ),
        ("<b><p>one</b> two</p></div></span>three<p", ["one two", "three"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [block.text for block in Page(page).blocks] == blocks


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP.split())))
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text(" ".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "part", ["<div>x", "<b>x", "</i>", "<a b='", "<!--", "<nav>x", "<", "<p>x"]
)
def test_processes_pathological_html_in_linear_time(part):
    start_time = time.process_time()
    extract_page_text(part * 50_000)
    assert time.process_time() - start_time < 15


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(0, 10, (400, 3)).astype(float)
    labels = (features[:, 0] > 6) | (features[:, 2] < 2)
    assert np.array_equal(
        fit_tree(features[:300], labels[:300]).predict(features[300:]), labels[300:]
    )


def test_exact_match_rate_on_held_out_pages():
    held_out = [
        pair for pair in generate_labelled_pages(300, seed=99) if "<hr>" not in pair[0]
    ]
    assert np.mean([extract_page_text(page) == text for page, text in held_out]) > 0.95


def test_weighted_jaccard_similarity_on_unstructured_held_out_pages():
    held_out = [
        pair for pair in generate_labelled_pages(300, seed=99) if "<hr>" in pair[0]
    ]
    actual, expected = (
        {(n, line) for n, text in enumerate(texts) for line in text.split("\n")}
        for texts in (
            [extract_page_text(page) for page, _ in held_out],
            [text for _, text in held_out],
        )
    )
    intersection_chars, union_chars = (
        sum(len(line) for _, line in s) for s in (actual & expected, actual | expected)
    )
    assert intersection_chars > 0.85 * union_chars


def test_trains_block_tree_on_custom_labels(spark):
    page = f"<nav>{MENU}</nav><article>{BODY}</article>"
    rows = [(page, "Home\nLocal news\nSport")] * 3 + [(None, "x"), (page, None)]
    labelled_df = spark.createDataFrame(rows, "html string, main_text string")
    assert extract_page_texts([Page(page)], train_block_tree(labelled_df)) == [
        "Home\nLocal news\nSport"
    ]
    assert train_block_tree(labelled_df.limit(0)).verdict


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 3000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}"),
        (None, BODY),
        (None, BODY),
        (4, long_page),
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    assert count_row_occurrences(extract_main_text(pages_df), "page_id", "text") == {
        **{(page_id, ""): 1 for page_id in (1, 2, 3)},
        (None, "\n".join(ARTICLE)): 2,
        (4, "\n".join([FIRST] * 3000)): 1,
    }
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_texts_query_extracts_sample_articles(spark, large_dir):
    expected = {}
    for page_id, url, page in read_sample_rows(
        large_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page_id, url, text, len(text)] = 1
    assert count_row_occurrences(queries.page_texts(spark, large_dir)) == expected
