"""Tests for main-text extraction on held-out, hand-written and malformed pages. All pages are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from residua.llm import queries
from residua.llm.dom import parse_pages
from residua.llm.main_text import (
    decode,
    fit_extractor,
    extract_main_texts,
    with_main_text,
)
from residua.llm.page_examples import example_page, generate_example_pages
from tests.llm import page_layouts
from tests.llm.support import read_table_rows, with_clashing_columns

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower road was closed. Crews worked until noon."
SECOND_PARAGRAPH = "Residents were asked to boil their water. The council meets again on Monday, weather permitting."
COMMENT_TEXT = "I have lived here for years, and this happens every spring. Nobody ever does anything about it."
ARTICLE_HTML = (
    f"<h1>River closes road</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p>"
)
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
MARKUP_FRAGMENTS = [
    *"<p> </p> <div> </div> <li> <a> </a> <svg> <td> <tr/> </> <![ <! < & x . </i>".split(),
    "<i class=ad>",
    " ",
]
LAYOUTS = [
    f"<header><h1><a href=/>Gazette</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>Comments</h2>{f'<article><p>{COMMENT_TEXT}</p></article>' * 9}</section></main>"
    f"<aside><p>{COMMENT_TEXT}</aside><footer>{COMMENT_TEXT}</footer>",
    f"<div class=cookieBanner>{COMMENT_TEXT}</div><div id=top-menu>{NAV_LINKS_HTML}</div><div class='page has-sidebar'>"
    f"<div class=post>{ARTICLE_HTML}<div class=ad-slot>{COMMENT_TEXT}</div></div></div><form><p>{COMMENT_TEXT}</p><input></form>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><div>&copy; Gazette <a href=/i>Imprint</a></div>",
    f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{NAV_LINKS_HTML}</div>",
    f"<body class=comments-open><form id=page><nav>{NAV_LINKS_HTML}</nav><div id=content>{ARTICLE_HTML}</div></form>",
    f"<title>Gazette</title><script>let p = '<p>{COMMENT_TEXT}</p>'</script>{ARTICLE_HTML}<div hidden>{COMMENT_TEXT}</div>",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_example_pages(spark))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_optimal_selection_without_orphan_nodes(nodes):
    parents = [draw % (node + 1) - 1 for node, (draw, _) in enumerate(nodes)]
    odds = [value for _, value in nodes]
    score_by_mask = {
        mask: sum(value for value, is_selected in zip(odds, mask) if is_selected)
        for mask in product((False, True), repeat=len(nodes))
        if all(
            parent < 0 or mask[parent]
            for parent, is_selected in zip(parents, mask)
            if is_selected
        )
    }
    assert score_by_mask[tuple(decode(parents, odds))] == max(score_by_mask.values())


def test_blocks_are_decoded_and_normalised():
    page = "<p>a &amp;\n <b>b</b>c<br>d&nbsp;&#233;<!-- x --><p> </p></span><li>one<li><i>two<![x]></ul>"
    assert [text for text in parse_pages([page]).text if text] == [
        "a & bc d é",
        "one",
        "two",
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_parses_to_nested_ranges(model, parts):
    nodes = parse_pages(["".join(parts)])
    assert all(
        parent < node < nodes.end[node] <= nodes.end[parent]
        for node, parent in enumerate(nodes.parent)
        if node
    )
    assert len(extract_main_texts(["".join(parts)], model)) == 1


@pytest.mark.parametrize("index", range(len(LAYOUTS)))
def test_hand_written_layouts(model, index):
    assert extract_main_texts([LAYOUTS[index]], model) == [
        f"River closes road\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize("layout", page_layouts.LAYOUTS)
def test_exact_match_rate_by_layout(model, layout):
    pages, expected_texts = zip(
        *(page_layouts.render_layout(layout, seed) for seed in range(1000, 1200))
    )
    assert sum(
        map(str.__eq__, extract_main_texts(list(pages), model), expected_texts)
    ) >= 0.9 * len(pages)


def block_precision_and_recall(model, examples):
    pages, expected_texts = zip(*examples)
    predicted, expected = (
        {
            (page_index, block)
            for page_index, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in (extract_main_texts(list(pages), model), expected_texts)
    )
    return len(predicted & expected) / len(predicted), len(predicted & expected) / len(
        expected
    )


def test_held_out_precision_and_recall(model):
    assert (
        min(
            block_precision_and_recall(
                model, map(example_page, range(10**6, 10**6 + 300))
            )
        )
        > 0.96
    )


def test_precision_and_recall_on_unseen_layouts(model):
    examples = (
        page_layouts.render_layout(layout, seed)
        for layout in page_layouts.UNSEEN_LAYOUTS
        for seed in range(100)
    )
    assert min(block_precision_and_recall(model, examples)) >= 0.95


def test_inline_element_with_class_is_removable_child_of_its_block():
    nodes = parse_pages(
        ["<p>One<span class=ad> two <b>2</b></span>, three <i class=share>four</i></p>"]
    )
    assert (nodes.parent[2:], nodes.text[2:]) == (
        [1, 2, 2],
        ["One, three", "two 2", "four"],
    )
    assert [
        nodes.block_text(2, inline_nodes) for inline_nodes in ([3, 4], [4], [])
    ] == [
        "One two 2, three four",
        "One, three four",
        "One, three",
    ]


def test_removes_inline_ads_but_preserves_code_comments(model):
    code = "<pre><code>x = 1 <span class='token comment'># the first value</span></code></pre>"
    page = f"<article>{ARTICLE_HTML}{code}<p>{FIRST_PARAGRAPH} <span class=advert>Buy boots now!</span> {SECOND_PARAGRAPH}</p></article>"
    assert extract_main_texts([page], model)[0].split("\n\n")[3:] == [
        "x = 1 # the first value",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ]


def test_edge_case_pages(spark, model):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 15_000}</article>"
    rows = [
        (1, None),
        (None, ""),
        (2, LAYOUTS[0]),
        (2, LAYOUTS[0]),
        (3, long_page),
        (4, "<div>" * 20_000),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, html string").selectExpr(
            "*", "1 text"
        )
    )
    article = extract_main_texts([LAYOUTS[0]], model)[0]
    texts = [row.text for row in with_main_text(pages, model).collect()]
    assert (
        texts[:4] == ["", "", article, article]
        and texts[4].split("\n\n") == [FIRST_PARAGRAPH] * 15_000
        and texts[5] == ""
    )
    assert with_main_text(pages.limit(0), model).isEmpty()


def test_extracts_article_from_each_sample_page(spark, sample_dir):
    def extract_article(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)
