"""Tests for extracting links from HTML. All pages, including the malformed ones, are synthetic."""

import random
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import col

from residua.functions.links import parse_printed_links, url_segment
from residua.functions.markup import (
    decode_references,
    escape_html,
    page_links,
    shows_links,
)
from tests.support import create_df

ANCHOR = '<a class="look_for_me" href="/yes">'

LINK_EXTRACTION_CASES = {
    None: [],
    "": [],
    ANCHOR * 2: ["/yes", "/yes"],
    "<A HREF='/a' CLASS='x\tlook_for_me\ny'>": ["/a"],
    "<a class=look_for_me href=/a/b>": ["/a/b"],
    '<a\nhref = " /padded "\nclass = " look_for_me "/>': [" /padded "],
    '<a class="look_for_me"href="/tight">': ["/tight"],
    '<a title="a > b" class="look_for_me" href="/a>b">': ["/a>b"],
    """<a title='href="/no"' data-href="/no" class="look_for_me" href="it's">""": [
        "it's"
    ],
    '<a class="look_for_me" href=""><a class="look_for_me" href><a href= class=x>': [
        "",
        "",
    ],
    '<a class="look_for_me">none</a>' + ANCHOR: ["/yes"],
    '<a class="look_for_me" href="/first" href="/second">': ["/first"],
    '<a class="look_for_me_too" href="/no"><a class="not-look_for_me" href="/no">': [],
    '<a class="LOOK_FOR_ME" href="/no"><a data-class="look_for_me" href="/no">': [],
    '<area class="look_for_me" href="/no"><abbr class="look_for_me" href="/no">': [],
    f"<!-- {ANCHOR} -- > -->{ANCHOR}<!-->{ANCHOR}": ["/yes", "/yes"],
    f"<SCRIPT type='a>b'>if (a<b) write('</b>{ANCHOR}')</Script >{ANCHOR}": ["/yes"],
    f"<style>/* {ANCHOR} */</style><styles>{ANCHOR}": ["/yes"],
    f"<!-- <script> -->{ANCHOR}<img alt='<!--'>{ANCHOR}": ["/yes", "/yes"],
    f"<img alt='{ANCHOR}'>": [],
    f"1 < 2 <3 <{ANCHOR}": ["/yes"],
    f"{ANCHOR}<!-- never closed {ANCHOR}": ["/yes"],
    f"{ANCHOR}<script>never closed {ANCHOR}": ["/yes"],
    f'{ANCHOR}<a class="look_for_me" href="/cut': ["/yes"],
    f'</p title="> <a class=look_for_me href=/no>">{ANCHOR}': ["/yes"],
    f"<?php echo '{ANCHOR}' ?><![CDATA[ > {ANCHOR} ]]><!DOCTYPE html></>{ANCHOR}": [
        "/yes"
    ],
    '<a class="x&#32;look_for_me" href="/a"><a class=look&lowbar;for&#x5F;me&Tab;x href=/b>': [
        "/a",
        "/b",
    ],
    '<a class="x&#320;look_for_me" href="/no"><a class="look_for_me&amp;" href="/no">': [],
    '<a class=x look_for_me href="/no"><a class="x" look_for_me href="/no">': [],
}

HTML_ENTITY_CASES = {
    "a&amp;b&amp;amp;": "a&b&amp;",
    "&#39;&#x27;&#X27;&apos;&#0000039": "'''''",
    "&eacute;&sol;&#x1F331;&#128;": "é/\U0001f331€",
    "?a=1&copy=2&copyright&copy &nope; & &#;": "?a=1&copy=2&copyright© &nope; & &#;",
    "&#0;&#xD800;&#x110000;&#99999999999999999999;&#xFFFFFFFFFFFFFFFFFF;": "\N{REPLACEMENT CHARACTER}"
    * 5,
}


def apply_to_texts(spark, function, texts) -> dict:
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function(col("text"))).collect())


class LinkCollector(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.links = []
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        values = dict(attributes)
        if (
            tag == "a"
            and "href" in values
            and "look_for_me" in (values.get("class") or "").split()
        ):
            self.links.append(values["href"])


def generate_random_page(rng: random.Random) -> str:
    def render_attribute(name: str, value: str) -> str:
        quote = rng.choice(
            ['"', "'"] + ([""] if value and not set(value) & set(" \t>") else [])
        )
        return (
            rng.choice([name, name.upper()])
            + rng.choice(["=", " = "])
            + quote
            + value
            + quote
        )

    def generate_element() -> str:
        attributes = [
            render_attribute(
                "class",
                rng.choice(
                    [
                        "look_for_me",
                        "x look_for_me",
                        "look_for_me\tx",
                        "look_for_mex",
                        "",
                    ]
                ),
            ),
            render_attribute(
                "href",
                rng.choice(
                    [f"/p{rng.randrange(99)}", "a&amp;b", "", " x>y ", "&#233;"]
                ),
            ),
            render_attribute("title", rng.choice(["<a>", "class=look_for_me href=no"])),
            "hidden",
        ]
        sampled_attributes = rng.sample(attributes, rng.randint(1, 4))
        return (
            "<"
            + rng.choice([" ", "\n"]).join(
                [rng.choice(["a", "A", "a", "area"]), *sampled_attributes]
            )
            + ">"
        )

    wrappers = [
        "{}",
        "{}text</a>",
        "<li>{}",
        "<!-- {} -->",
        "<script>{}</script>",
        "<style>{}</style>",
    ]
    return "".join(
        rng.choice(wrappers).format(generate_element())
        for _ in range(rng.randrange(12))
    )


def test_link_extraction_edge_cases(spark):
    assert (
        apply_to_texts(spark, page_links, LINK_EXTRACTION_CASES)
        == LINK_EXTRACTION_CASES
    )
    assert apply_to_texts(spark, shows_links, LINK_EXTRACTION_CASES) == {
        page: bool(links) for page, links in LINK_EXTRACTION_CASES.items()
    }


def test_link_extraction_matches_html_parser_on_random_pages(spark):
    rng = random.Random(5)
    pages = [generate_random_page(rng) for _ in range(1500)]
    assert apply_to_texts(spark, page_links, pages) == {
        page: LinkCollector(page).links for page in pages
    }


def test_large_pages_are_fully_parsed(spark):
    pages = [
        "<p class='x'>text</p>" * 100_000 + ANCHOR,
        "<!--"
        + "- " * 200_000
        + "--><script>"
        + "<b>" * 200_000
        + "</script>"
        + ANCHOR,
        "<a "
        + "x=1 " * 100_000
        + 'class="'
        + "y " * 100_000
        + 'look_for_me" href="/yes">',
    ]
    assert list(apply_to_texts(spark, page_links, pages).values()) == [["/yes"]] * 3


def test_custom_css_class_is_matched_literally(spark):
    page = '<a class="p.1" href="/yes"><a class="px1" href="/no">'
    assert apply_to_texts(spark, lambda text: page_links(text, "p.1"), [page]) == {
        page: ["/yes"]
    }
    with pytest.raises(ValueError, match="single CSS class"):
        page_links(col("text"), "two classes")


def test_decodes_character_references(spark):
    assert (
        apply_to_texts(spark, decode_references, HTML_ENTITY_CASES) == HTML_ENTITY_CASES
    )


def test_escape_html_replaces_exactly_four_characters(spark):
    assert list(apply_to_texts(spark, escape_html, ["""&lt;<>"'%s"""]).values()) == [
        "&amp;lt;&lt;&gt;&quot;'%s"
    ]


def test_product_name_is_fifth_url_segment(spark):
    expected = {
        "https://shop.example/product/p1/x/y": "p1",
        "/x": None,
        "////": "",
        "a/b/c/d/e": "e",
        "": None,
    }
    assert apply_to_texts(spark, url_segment, expected) == expected


def test_stringified_link_lists_are_parsed_without_cleanup(spark):
    expected = {
        "[]": [],
        "": [],
        None: None,
        """['a', "it's", 'a', 'b, c']\n""": ["a", '"its"', "a", "b", "c\n"],
    }
    assert apply_to_texts(spark, parse_printed_links, expected) == expected
