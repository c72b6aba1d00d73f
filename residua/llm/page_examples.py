"""Synthetic labelled pages for training the main-text model when no annotated crawl is available.

Each page is a generated article in a random layout. Markup style varies by page: some use semantic tags,
some only class names, and some unnamed blocks. Many also have misleading names, where the classes or ids
of article elements contain keywords that normally indicate boilerplate.
"""

from collections.abc import Callable, Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from residua.llm import filler
from residua.llm.dom import COMMON_ROLE_WORDS, LAYOUT_WORDS, ROLE_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Each style is (probability of a semantic tag, probability of a descriptive class name when there is no such tag).
_MARKUP_STYLES = ((1, 1), (1, 0), (0.6, 0.7), (0, 1), (0, 0.6), (0, 0), (0, 0))
_BOILERPLATE_WORDS = [
    word
    for role, words in ROLE_WORDS.items()
    if role != "content"
    for word in words.split()
]

# Class name templates for a role keyword: descriptive ones, then misleading ones for the article and its wrappers.
_DESCRIPTIVE_NAME_TEMPLATES = (
    *(
        "{word}",
        "{word}",
        "{word}",
        "{layout}-{word}",
        "{word}-{layout}",
        "{word} {other}",
    ),
    *("{other}-{word}", "{word}__{other}", "{content}-{word}", "{word}-{content}"),
)
_STATE_NAME_TEMPLATES = (
    "{word}",
    "{other}-{word}",
    "{other} {other}-{word}",
    "{word}-{other}",
)
_WRAPPER_NAME_TEMPLATES = (
    "{content}-{word}-{layout}",
    "{layout} {other}-{word}",
    "{other}-{word}",
    "{word}-{layout}",
)


class _PageGenerator:
    """Generates one HTML page and records the article's text blocks in ``main_text``."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._semantic, self._named = self._random.choice(_MARKUP_STYLES)
        self._prose_tags = self._random.choice(("p", "p", "p p div -"))
        self._misleading = self._random.choice((0, 0, 0.3, 0.6))
        self._has_classes = self._chance(0.6)
        self._n_block_wrappers = self._random.choice((0, 0, 0, 0, 0, 0, 0, 1, 2, 3))
        self.main_text: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._chance(probability) else ""

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _tagged(self, tags: str, inner_html: str) -> str:
        tag = self._random.choice(tags.split())
        return inner_html if tag == "-" else f"<{tag}>{inner_html}</{tag}>"

    def _name(self, templates: Sequence[str], words: Sequence[str]) -> str:
        word, layout, content = map(
            self._random.choice, (words, LAYOUT_WORDS, ROLE_WORDS["content"].split())
        )
        filler_word = filler.words(self._random, 1, 1)
        return self._random.choice(templates).format(
            word=word, layout=layout, content=content, other=filler_word
        )

    def _box(
        self,
        role: str,
        inner_html: str,
        tag: str | None = None,
        always_named: bool = False,
    ) -> str:
        tag = (
            (tag or _SEMANTIC_TAGS.get(role)) if self._chance(self._semantic) else None
        )
        name = filler.words(self._random, 1, 1) * self._has_classes
        if self._chance(0.3 if tag else max(self._named, always_named)):
            name = self._name(_DESCRIPTIVE_NAME_TEMPLATES, ROLE_WORDS[role].split())
        if role == "content" and self._chance(
            self._misleading * (0.8 if tag or self._named else 0.1)
        ):
            name += " " + self._name(_STATE_NAME_TEMPLATES, _BOILERPLATE_WORDS)
        tag = tag or self._random.choice(("div", "div", "div", "section"))
        attribute = "id" if " " not in name and self._chance(0.25) else "class"
        return (
            f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'
            if name
            else self._tagged(tag, inner_html)
        )

    def _wrapper(self, tags: str, inner_html: str) -> str:
        """Wrap article content in a layout-only element, which may get a misleading boilerplate class name."""
        if self._chance(0.4 * self._misleading):
            return f'<div class="{self._name(_WRAPPER_NAME_TEMPLATES, _BOILERPLATE_WORDS)}">{inner_html}</div>'
        return self._tagged(tags, inner_html)

    def _with_topic(self, element: str) -> str:
        """Randomly give an article heading or section a topic id that happens to contain a role keyword."""
        if not self._chance(0.3 + self._misleading):
            return element
        templates, words = ("{word}",), COMMON_ROLE_WORDS
        if self._chance(0.5):
            templates = ("{other}-{word}", "{word}-{other}", "{other}_{word}_{other}")
            words = self._random.choice((COMMON_ROLE_WORDS, _BOILERPLATE_WORDS))
        return element.replace(">", f' id="{self._name(templates, words)}">', 1)

    def _prose(self, max_sentences: int) -> str:
        return self._tagged(
            self._prose_tags,
            filler.generate_sentences(self._random, 1, max_sentences) + " ",
        )

    def _caption(self) -> str:
        return self._tagged("h2 h3 h4 div", filler.words(self._random, 1, 3))

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{filler.words(self._random, 1, max_words)}</a> '

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.3):
            return self._tagged(
                "div p -", self._several(2, 7, lambda: self._link(max_words) + "| ")
            )
        return self._tagged(
            "ul", self._several(2, 8, lambda: self._tagged("li", self._link(max_words)))
        )

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _header(self) -> str:
        title = self._tagged(
            "div div p h1",
            self._random.choice((self._link(), filler.words(self._random, 1, 3))),
        )
        return self._box(
            "header",
            title
            + self._maybe(0.3, lambda: self._prose(1))
            + self._maybe(0.6, self._menu),
        )

    def _footer(self) -> str:
        footer_text = self._maybe(
            0.6, lambda: self._several(1, 2, lambda: self._prose(3))
        )
        footer_text = (
            footer_text
            or f"{'&copy; ' * self._chance(0.6)}{filler.words(self._random, 2, 12)} "
        )
        footer_text += self._maybe(0.4, self._link)
        return self._box("footer", self._maybe(0.5, self._links) + footer_text)

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            return self._tagged(card_tag, self._link(7) + self._prose(3))

        card_tag = self._random.choice(("div", "div", "li", "-"))
        body = self._several(
            1,
            4,
            self._random.choice(
                (render_teaser, lambda: self._links(7), lambda: self._prose(5))
            ),
        )
        return self._box("sidebar", self._maybe(0.7, self._caption) + body)

    def _interruption(self, is_in_article: bool = False) -> str:
        role = self._random.choice(
            ("notice", "advert", "advert", "form", "extras", "sidebar")
        )
        if self._chance(0.2 * self._named):
            tag = self._random.choice(("p", "span"))
            class_name = self._random.choice(ROLE_WORDS[role].split())
            return f'<{tag} class="{class_name}">{filler.generate_sentences(self._random, 1, 3)}</{tag}>'
        if self._chance(0.25):
            return self._box(role, self._maybe(0.5, self._caption) + self._links(6))
        button = "<button>OK</button>" * (
            role in ("notice", "form") and self._chance(0.6)
        )
        body = self._maybe(0.15, self._caption) + self._several(
            1, 1 + self._chance(0.3), lambda: self._prose(6)
        )
        return self._box(
            role,
            body + self._maybe(0.4, self._link) + button,
            always_named=is_in_article,
        )

    def _comments(self) -> str:
        tag = self._random.choice(("div", "div", "article", "li"))
        is_named = self._chance(0.5)

        def render_comment() -> str:
            author = self._tagged(
                "div p b b",
                self._random.choice((self._link(), filler.words(self._random, 1, 3))),
            )
            body = self._maybe(0.8, lambda: author) + self._several(
                1, 2, lambda: self._prose(6)
            )
            return (
                self._box("comments", body, tag)
                if is_named
                else self._tagged(tag, body)
            )

        return self._box(
            "comments",
            self._maybe(0.7, self._caption) + self._several(1, 7, render_comment),
        )

    def _inline(self, tags: str, class_name: str, inner_html: str) -> str:
        return self._tagged(tags, inner_html).replace(">", f' class="{class_name}">', 1)

    def _main_block(self, tags: str, text: str) -> str:
        self.main_text.append(text)
        words, is_code = text.split(), tags == "pre"
        if len(words) > 3 and self._chance(0.3 + is_code):
            start = self._random.randrange(not is_code, len(words) - 2)
            end = self._random.randint(start + 1, len(words) if is_code else start + 3)
            markup = self._tagged("a a b em", phrase := " ".join(words[start:end]))
            if is_code:
                markup = self._inline(
                    "span",
                    self._name(_STATE_NAME_TEMPLATES, _BOILERPLATE_WORDS),
                    phrase,
                )
            elif self._chance(self._misleading):
                markup = self._inline(
                    "a span",
                    self._name(_STATE_NAME_TEMPLATES[1:], COMMON_ROLE_WORDS),
                    phrase,
                )
            words[start:end] = [markup]
        if len(words) > 3 and not is_code and self._chance(0.04):
            role = self._random.choice(("advert", "advert", "notice", "extras"))
            boilerplate = self._random.choice(
                (self._link(4), filler.generate_sentences(self._random, 1, 2))
            )
            position = self._random.choice(
                (0, len(words), self._random.randrange(len(words)))
            )
            words.insert(
                position,
                self._inline(
                    "span",
                    self._name(
                        _DESCRIPTIVE_NAME_TEMPLATES[:6], ROLE_WORDS[role].split()
                    ),
                    boilerplate,
                ),
            )
        return self._tagged(tags, " ".join(words))

    def _phrase(self, tags: str, max_words: int = 9) -> str:
        return self._main_block(
            tags, filler.words(self._random, 1, max_words).capitalize()
        )

    def _passage(self, paragraph_tag: str) -> str:
        def render_paragraph(tags: str = paragraph_tag) -> str:
            return self._main_block(
                tags,
                filler.generate_sentences(
                    self._random, 1, self._random.choice((1, 4, 12))
                ),
            )

        def render_table_row() -> str:
            return self._tagged(
                "tr", self._several(2, 3, lambda: self._phrase("td", 3))
            )

        block_renderers = (
            *[lambda: self._with_topic(self._phrase("h2 h3"))] * 2,
            lambda: self._tagged(
                "ul ol", self._several(2, 5, lambda: self._phrase("li"))
            ),
            lambda: self._tagged("table", self._several(1, 3, render_table_row)),
            lambda: self._tagged("blockquote", render_paragraph("p -")),
            lambda: self._tagged("figure", self._phrase("figcaption")),
            lambda: render_paragraph("pre"),
            *[lambda: self._interruption(is_in_article=True)] * 2,
        )
        blocks = (
            self._maybe(0.3, self._random.choice(block_renderers)),
            render_paragraph(),
        )
        depth = self._n_block_wrappers
        return "".join(
            "<div>" * depth + block + "</div>" * depth for block in blocks if block
        )

    def _article(self) -> str:
        def render_headline() -> str:
            text = filler.generate_sentences(self._random, 1, 2)[:70].strip()
            return self._main_block(
                "h1 h1 h1 h1 h2", text if self._chance(0.4) else text.rstrip(".,")
            )

        def render_section() -> str:
            return self._several(
                1,
                self._random.choice((1, 3, 6, 10)),
                lambda: self._passage(paragraph_tag),
            )

        def render_boilerplate() -> str:
            return self._interruption(is_in_article=True)

        def render_wrapped_section() -> str:
            return self._maybe(0.4, render_boilerplate) + self._tagged(
                "section div", render_section()
            )

        def render_titled_section() -> str:
            return self._with_topic(
                self._tagged(
                    "section section div", self._phrase("h2 h3", 4) + render_section()
                )
            )

        paragraph_tag = self._random.choice(("p", "p", "p", "p", "div"))
        header = self._maybe(0.9, render_headline)
        header += self._maybe(
            0.2,
            lambda: self._box(
                "extras", self._link() + self._prose(1), always_named=True
            ),
        )
        header = (
            self._box("header", header)
            if self._chance(0.25)
            else self._tagged("div - -", header)
        )
        if not self._semantic and self._chance(0.25):
            intro = self._tagged("div", header + render_section())
            return self._tagged(
                "div - -",
                intro + render_boilerplate() + self._tagged("div", render_section()),
            )
        if self._chance(0.25):
            header = (
                self._tagged("div", header + render_section())
                if self._chance(0.5)
                else header
            )
            body = self._several(1, 3, render_wrapped_section)
        else:
            body = render_section()
        body += self._maybe(
            0.25,
            lambda: self._several(1, 2, render_titled_section)
            + self._maybe(0.3, render_section),
        )
        body = self._wrapper("div - - -", body)
        body = self._box("content", body) if self._chance(0.4) else body
        footer = self._maybe(0.15 * self._named, self._footer) + self._maybe(
            0.15 * self._named, self._comments
        )
        if self._chance(0.15):
            return header + self._wrapper(
                "div - -", self._box("content", body + footer, "article")
            )
        return (
            self._box("content", header + body + footer, "article")
            if self._chance(0.85)
            else header + body + footer
        )

    def html(self) -> str:
        """Render the full page. A small fraction of pages have no article, or contain only the article."""
        if self._chance(0.06):
            return self._article()
        content = self._maybe(0.15, self._menu) + self._maybe(0.95, self._article)
        if content.endswith("</article>") and self._chance(0.25):
            content += self._maybe(0.7, self._interruption) + self._tagged(
                "div", self._prose(6)
            )
        content += self._maybe(0.2, self._sidebar) + self._maybe(0.35, self._comments)
        content = (
            self._box("content", content, "main") if self._chance(0.4) else content
        )
        columns = (
            self._maybe(0.2, self._sidebar),
            content,
            self._maybe(0.3, self._sidebar),
        )
        top = [self._maybe(0.6, self._header), self._maybe(0.6, self._menu)]
        top.insert(self._random.choice((0, 2)), self._maybe(0.5, self._interruption))
        bottom = self._maybe(0.3, self._interruption), self._maybe(0.9, self._footer)
        if not self._semantic and self._chance(0.15):
            title = filler.words(self._random, 1, 3)
            footer_text = filler.words(self._random, 1, 9)
            rows = (
                [title],
                [self._links(), *columns],
                [self._random.choice((footer_text, bottom[1]))],
            )
            return "<table>" + "".join(
                "<tr><td>" + "<td>".join(filter(None, cells)) for cells in rows
            )
        content = self._wrapper("div - -", "".join(columns))
        return self._tagged(
            "form" if self._chance(0.04) else "div - -",
            "".join([*top, content, *bottom]),
        )


def example_page(seed: int) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.html(), "\n\n".join(generator.main_text)


def generate_example_pages(spark: SparkSession, n_pages: int = 3000) -> DataFrame:
    """Generate a DataFrame of ``html`` and ``text`` for ``fit_extractor``. Deterministic for a given ``n_pages``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, texts = zip(*map(example_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": pages, "text": texts})

    return spark.range(n_pages).mapInArrow(generate_batches, "html string, text string")
