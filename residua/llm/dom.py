"""Parse the block structure of HTML pages into flat lists of nodes, in document order.

A node is a block-level element, a text block, or a run: a span within a text block whose inline element has a
boilerplate name. Other inline markup is merged into the surrounding text.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from functools import reduce
from html.parser import HTMLParser
from itertools import groupby
from operator import attrgetter, or_
from typing import NamedTuple

# Keywords in tag names and in class, id and role attributes that suggest an element's role.
ROLE_WORDS = {
    "content": "article main content post entry story text prose articlebody",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar toc skip",
    "header": "header masthead banner topbar logo",
    "footer": "footer contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side complementary widget related recommended popular trending rail",
    "notice": "dialog alert notice cookie cookies consent gdpr popup modal overlay disclaimer paywall notification",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form": "form search login signup subscribe subscription newsletter",
    "comments": "comment comments reply replies respond responses discussion disqus feedback",
    "extras": "share sharing social tags byline meta",
}
TAG_GROUPS = {
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p",
    "list": "ul ol dl li dt dd menu",
    "table": "table thead tbody tfoot tr td th caption",
    "insert": "blockquote pre figure figcaption details summary",
    "article": "article main",
    "landmark": "nav aside header footer form dialog search",
    "container": "div section center address fieldset legend",
}
# Ambiguous role keywords that could also be a heading's topic, and keywords that only describe layout.
COMMON_ROLE_WORDS = (
    "navigation menu skip logo copyright legal side popular rail dialog alert notice cookies consent notification "
    "advertising promotion form search subscription reply responses discussion feedback share sharing social tags meta"
).split()
LAYOUT_WORDS = (
    "site page body box block area slot unit bar list item links section wrap wrapper container inner "
    "top bottom left right primary secondary inline"
).split()
# Additional node flags and their descriptions.
MARKER_FLAGS = {
    "declared": "a tag or the role attribute states a boilerplate role",
    "plain_name": "a boilerplate name has only role and layout words",
    "plain_content": "a name has only content and layout words",
    "jargon": "a boilerplate word is no everyday word",
    "in_class": "a boilerplate word stands elsewhere than in the id, which may be a link target",
    "control": "holds a field or a button",
    "text": "a block of text",
    "run": "a run within a block",
    "mid_sentence": "a run that continues a sentence",
    "code": "a run in program text",
}
FLAG_NAMES = (*ROLE_WORDS, *TAG_GROUPS, *MARKER_FLAGS)
FLAGS = {name: 1 << bit for bit, name in enumerate(FLAG_NAMES)}
BOILERPLATE_MASK = sum(FLAGS[role] for role in ROLE_WORDS if role != "content")

_WORD_FLAGS = dict.fromkeys(LAYOUT_WORDS, 0) | {
    word: FLAGS[role]
    | FLAGS["jargon"] * (role != "content" and word not in COMMON_ROLE_WORDS)
    for role, words in ROLE_WORDS.items()
    for word in words.split()
}
_BLOCK_FLAGS = {
    tag: FLAGS[name]
    | _WORD_FLAGS.get(tag, 0)
    | FLAGS["declared"] * (name == "landmark")
    for name, tags in TAG_GROUPS.items()
    for tag in tags.split()
}
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WHITE_SPACE = re.compile(r"\s{2,}|[^\S ]")

# Elements that render no body text, and elements with no content of their own.
_SKIPPED_CONTENT_TAGS = frozenset(
    "title script style noscript template svg iframe canvas video audio select textarea button".split()
)
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("input button select textarea".split())
# The open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}


@dataclass
class Nodes:
    """Columnar storage for the nodes of several pages.

    A node's subtree is the index range from the node to its ``end``; roots have no parent. A block's ``text``
    excludes its runs, which are stored as its children. ``twin`` is the index of the first node with the same
    path of tags and classes from the root.
    """

    parent: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    flags: list[int] = field(default_factory=list)
    twin: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    # Maps each block with runs to its ordered (owner node, text fragment) pairs.
    pieces: dict[int, list[tuple[int, str]]] = field(default_factory=dict)
    _paths: dict[tuple[int, str], int] = field(default_factory=dict)

    def add(
        self,
        parent: int,
        flags: int,
        selector: str = "",
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a leaf node and return its index."""
        node = len(self.parent)
        self.parent.append(parent)
        self.end.append(node + 1)
        self.flags.append(flags)
        self.twin.append(
            self._paths.setdefault((self.twin[parent], selector), node)
            if parent >= 0
            else node
        )
        self.text.append(text)
        self.link_chars.append(link_chars)
        return node

    def block_text(self, node: int, runs: Container[int]) -> str:
        """Return a text block's text, including only the runs in ``runs``. Other nodes give an empty string."""
        if node in self.pieces:
            return _normalize_whitespace(
                text
                for owner, text in self.pieces[node]
                if owner == node or owner in runs
            )
        return self.text[node] if self.flags[node] & FLAGS["text"] else ""


def _normalize_whitespace(fragments: Iterable[str]) -> str:
    return _WHITE_SPACE.sub(" ", "".join(fragments)).strip()


def _parse_name_flags(name: str) -> int:
    word_flags = [
        _WORD_FLAGS.get(word.lower()) for word in _ATTRIBUTE_WORD.findall(name)
    ]
    flags = reduce(or_, filter(None, word_flags), 0)
    is_plain = flags and None not in word_flags
    return (
        flags | FLAGS["plain_name" if flags & BOILERPLATE_MASK else "plain_content"]
        if is_plain
        else flags
    )


def _parse_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the flags derived from an element's attributes and whether the element is hidden."""
    flags, is_hidden = 0, False
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            attr_flags = reduce(or_, map(_parse_name_flags, (value or "").split()), 0)
            if attr_flags & BOILERPLATE_MASK and name != "id":
                attr_flags |= FLAGS["declared" if name == "role" else "in_class"]
            flags |= attr_flags
        elif name == "hidden" or (
            name == "style" and _HIDING_STYLE.search(value or "")
        ):
            is_hidden = True
    return flags, is_hidden


class _TextFragment(NamedTuple):
    """Character data with the flags of its enclosing inline elements and its run ID (0 outside a run)."""

    text: str
    link_chars: int
    flags: int
    run: int


class _PageParser(HTMLParser):
    """Parses one page into ``nodes``. Unclosed elements end with their parent; unmatched end tags are ignored."""

    def __init__(self, nodes: Nodes):
        super().__init__()
        self._nodes = nodes
        # Stack of open elements: (tag, own or enclosing block node, inline flags, whether its content is skipped).
        self._open = [("", nodes.add(-1, 0), 0, False)]
        self._n_open = Counter()
        self._block_tags = [""]
        self._pieces: list[_TextFragment] = []
        self._n_runs = 0

    def _add_text(self, parent: int, flags: int, fragments: list[_TextFragment]) -> int:
        text = _normalize_whitespace([frag.text for frag in fragments])
        link_chars = sum(frag.link_chars for frag in fragments)
        return self._nodes.add(parent, flags, "", text, link_chars)

    def _add_runs(self, block: int, fragments: list[_TextFragment]) -> None:
        segments = self._nodes.pieces[block] = []
        last_character = "."
        for run, group in groupby(fragments, attrgetter("run")):
            group = list(group)
            flags = (
                FLAGS["run"]
                | group[0].flags
                | FLAGS["mid_sentence"] * (last_character not in ".!?")
            )
            segments.append(
                (
                    self._add_text(block, flags, group) if run else block,
                    "".join(frag.text for frag in group),
                )
            )
            last_character = segments[-1][1].rstrip()[-1:] or last_character
        self._nodes.end[block] = len(self._nodes.end)

    def _end_text(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if len({frag.run for frag in fragments if not frag.text.isspace()}) == 1:
            self._add_text(
                self._open[-1][1], FLAGS["text"] | fragments[0].flags, fragments
            )
        else:
            non_run_fragments = [frag for frag in fragments if not frag.run]
            self._add_runs(
                self._add_text(self._open[-1][1], FLAGS["text"], non_run_fragments),
                fragments,
            )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node, _, is_skipped = self._open[-1]
            if closed_tag in _BLOCK_FLAGS or not closed_tag:
                self._block_tags.pop()
                if not is_skipped:
                    self._end_text()
                    self._nodes.end[node] = len(self._nodes.end)
            self._open.pop()
            self._n_open[closed_tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self._nodes.flags[self._open[-1][1]] |= FLAGS["control"]
        if tag in _IGNORED_TAGS:
            return
        if tag == "br":
            return self.handle_data(" ")
        if tag == "hr":
            return self._end_text()
        if tag in _BLOCK_FLAGS:
            while self._block_tags[-1] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._block_tags[-1])
        _, node, inline_flags, is_skipped = self._open[-1]
        flags, is_hidden = _parse_attributes(attrs)
        is_skipped = is_skipped or is_hidden or tag in _SKIPPED_CONTENT_TAGS
        if tag in _BLOCK_FLAGS:
            self._block_tags.append(tag)
            if not is_skipped:
                self._end_text()
                selector = f"{tag} {dict(attrs).get('class')}"
                node = self._nodes.add(
                    node, _BLOCK_FLAGS[tag] | flags | inline_flags, selector
                )
                flags = 0
                inline_flags = 0
        elif flags & BOILERPLATE_MASK and not inline_flags & BOILERPLATE_MASK:
            self._n_runs += 1
            flags |= FLAGS["code"] * bool(self._n_open["code"] or self._n_open["pre"])
        self._open.append((tag, node, inline_flags | flags, is_skipped))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        _, _, inline_flags, is_skipped = self._open[-1]
        visible_chars = len(data.strip())
        if not is_skipped and (visible_chars or (data and self._pieces)):
            run = self._n_runs if inline_flags & BOILERPLATE_MASK else 0
            self._pieces.append(
                _TextFragment(
                    data, visible_chars if self._n_open["a"] else 0, inline_flags, run
                )
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close("")


def parse_pages(pages: list[str | None]) -> Nodes:
    """Parse HTML pages, tolerating malformed markup. Every page gets a root node, even if null or empty."""
    nodes = Nodes()
    for html in pages:
        parser = _PageParser(nodes)
        parser.feed((html or "").removeprefix("\N{BYTE ORDER MARK}"))
        parser.close()
    return nodes
