"""Tests for main-text extraction. All pages, user comments and malformed markup are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revwatch.llm.corpus import read_corpus
from revwatch.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    run_main_text,
)
from revwatch.llm.html_blocks import split_blocks
from revwatch.llm.min_cut import solve_min_cut
from revwatch.llm.page_labelling import extract_main_blocks
from tests.compare import create_df, get_query_plan, collect_sorted_rows
from tests.llm.corpora import prose

PAGES_SCHEMA = "page_id long, html string"
FIRST, SECOND, OTHER = (f"{prose(seed, 40)}." for seed in range(3))
MENU = "<a href='/'>Home</a> | <a href='/news'>All the news</a> | <a href='/about'>About us</a>"
ARTICLE = f"<h1>Title</h1><p>{FIRST}<p>Yes<h2>Part two</h2><ul><li>eggs<li>milk</ul><p>{SECOND}</p>"

LAYOUTS = {
    "landmarks": f"""
        <header><h1>Site</h1><p>{OTHER}</header><nav>{MENU}</nav><main><article>{ARTICLE}
        <aside><article><p>{OTHER}</article></aside><form><p>{OTHER}</form></article>
        <section id=comments><article><p>{OTHER * 5}</article></section></main><footer>{OTHER}""",
    "classes": f"""
        <body class="nav-open"><div class="cookieBanner">{OTHER}</div><div class="page has-sidebar">
        <div class="post-body">{ARTICLE}<div class="ad-slot">{OTHER}</div></div>
        <div id="sidebar"><p>{OTHER}</div></div>""",
    "bare divs": f"""
        <div><div>{MENU}</div><div>Sign up today.</div></div><div><div>{ARTICLE}</div>
        <div><p><a href=/x>{OTHER}</a></div></div><div>© Example · Imprint</div>""",
    "article in main": f"<main><article>{ARTICLE}</article><div><p>{OTHER}</div></main>",
    "misleading name": f"<div class=content>Sign up.</div><div class=text-with-ads>{ARTICLE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>© Example</table>",
    "page-wide form": f"<form><div class=menu>{MENU}</div><div>{ARTICLE}</div></form>",
    "unclosed menu": f"<nav>{MENU}<article>{ARTICLE}</article><div>{OTHER[:90]}</div>",
    "article header": "<article>"
    + ARTICLE.replace(
        "<h1>Title</h1>", "<header><h1><a href=/>Title</a></h1><p>By Ann</header>"
    )
    + f"<ul><li>{MENU}</ul></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    expected = ["Title", FIRST, "Yes", "Part two", "eggs", "milk", SECOND]
    assert extract_main_blocks(LAYOUTS[layout], PRIOR_WEIGHTS) == expected


def test_extracts_article_without_headline_inside_form():
    page = f"<form>{MENU}<article><p>{FIRST}</article><p>Send</form>"
    assert extract_main_blocks(page, PRIOR_WEIGHTS) == [FIRST]


def test_classifies_ambiguous_block_by_its_neighbours():
    ambiguous = "<p>See <a href=/>the list</a></p>"
    link = "<p><a href=/>Home</a></p>"
    between_paragraphs = f"<div><p>{FIRST}</p>{ambiguous}<p>{SECOND}</p></div>"
    between_links = f"<div><p>{FIRST}</p>{link}{ambiguous}{link}<p>{SECOND}</p></div>"
    assert extract_main_blocks(between_paragraphs, PRIOR_WEIGHTS) == [
        FIRST,
        "See the list",
        SECOND,
    ]
    assert extract_main_blocks(between_links, PRIOR_WEIGHTS) == [FIRST, SECOND]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a &amp;lt; &#233;&nbsp;\n b<i>c</i> 1 < 2", ["a &lt; é bc 1 < 2"]),
        ("<p title='a > b'>x<br>y<br> <br>z", ["x y", "z"]),
        (
            "<script>a = '</p><p>b'</SCRIPT><!-- <p>c --><style>d</style>e<title>f",
            ["e"],
        ),
        (
            "<p>a<span class=ad>b</span><button>c</button>d<div hidden><p>e</div>f",
            ["ad", "f"],
        ),
        ("<b><p>a</b>b<p>c</b></i></div><svg/>d<a href", ["ab", "cd"]),
        ("<p hidden>a<p>b<div style='display: none'>c", ["b"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["� A"]),
    ],
    ids=range(7),
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)[0]] == blocks


TAGS = "p div a b h1 h2 li td tr head body svg nav article script br".split()
HTML_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{} hidden>")
]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<", "<!--", "&#", "'", "word ", "Text."]),
        max_size=40,
    )
)
def test_malformed_html_yields_non_empty_trimmed_blocks(fragments):
    blocks = extract_main_blocks("".join(fragments), PRIOR_WEIGHTS)
    assert all(block and block == block.strip() for block in blocks)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 9)), max_size=12
    ),
)
def test_min_cut_matches_brute_force(terminals, edges):
    def cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(value)
            for value, label in zip(terminals, labels)
            if (value > 0) != label
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    assert cost(solve_min_cut(terminals, edges)) == min(
        map(cost, product((False, True), repeat=6))
    )


def test_extraction_handles_edge_cases(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    nested_page = "<div>" * 20_000 + FIRST
    expected = {None: "", "": "", f"<nav>{MENU}": "", FIRST: FIRST, nested_page: FIRST}
    expected[long_page] = "\n".join([FIRST] * 5000)
    rows = [(page_id, page) for page in expected for page_id in (None, 1, 1)]
    pages = create_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "0 AS text", "'mine' AS features"
    )
    actual = (
        extract_main_text(pages, fit_block_classifier(pages)).drop("html").collect()
    )
    assert Counter(actual) == Counter(
        (page_id, expected[page], "mine", len(expected[page])) for page_id, page in rows
    )


def test_empty_input(spark):
    pages = create_df(spark, [], PAGES_SCHEMA)
    assert fit_block_classifier(pages) == PRIOR_WEIGHTS
    assert extract_main_text(pages).collect() == []


def extract_article_text(page: str) -> str:
    parts = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    blocks = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
    )
    return "\n".join(filter(None, blocks))


def test_extracts_sample_articles_without_shuffle(spark, sample_dir):
    pages = read_corpus(spark, sample_dir, "pages")
    result = run_main_text(spark, sample_dir)
    articles = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in collect_sorted_rows(pages)
    ]
    assert collect_sorted_rows(result) == [(*row, len(row[2])) for row in articles]
    assert "Exchange" not in get_query_plan(result)


def test_classifier_handles_held_out_pages_without_semantic_tags(
    spark, small_dir, sample_dir
):
    weights = fit_block_classifier(
        read_corpus(spark, small_dir, "pages"), sample_pages=30
    )
    assert weights != PRIOR_WEIGHTS
    error_chars = total_chars = 0
    for _, _, page in read_corpus(spark, sample_dir, "pages").collect():
        stripped_page = re.sub("(</?)(?:nav|article|footer)>", r"\1div>", page).replace(
            ' class="ad"', ""
        )
        expected = Counter(extract_article_text(page).split("\n"))
        actual = Counter(extract_main_blocks(stripped_page, weights))
        error_chars += sum(
            map(len, ((expected - actual) + (actual - expected)).elements())
        )
        total_chars += sum(map(len, expected.elements()))
    assert error_chars < total_chars / 100
