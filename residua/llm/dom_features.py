"""DOM node features for the main-text extraction model, vectorized over a batch of pages.

Subtrees are contiguous node ranges, so sums over descendants and over ancestors are both prefix sums.
"""

import numpy as np

from residua.llm.dom import (
    BOILERPLATE_MASK,
    FLAG_NAMES,
    FLAGS,
    ROLE_WORDS,
    TAG_GROUPS,
    Nodes,
)

# Blocks shorter than this are more likely to be names or captions than sentences.
_LABEL_CHARS = 25


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _TreeIndex:
    """Vectorized aggregations and lookups over the nodes of several pages. A root is treated as its own parent."""

    def __init__(self, nodes: Nodes):
        self.index = np.arange(len(nodes.end))
        self.end = np.array(nodes.end)
        self.twin = np.array(nodes.twin)
        self.is_root = np.array(nodes.parent) < 0
        self.parent = np.where(self.is_root, self.index, nodes.parent)
        self.root = np.maximum.accumulate(np.where(self.is_root, self.index, 0))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node in its page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(self.parent, values * ~self.is_root, len(values))

    def of_twins(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that share each node's path of tags and classes."""
        return np.bincount(self.twin, values, len(values))[self.twin]

    def first(self, is_marked: np.ndarray) -> np.ndarray:
        """Return the first marked node in each node's subtree, falling back to the node itself."""
        next_marked = np.minimum.accumulate(
            np.where(is_marked, self.index, len(is_marked))[::-1]
        )[::-1]
        return np.where(next_marked < self.end, next_marked, self.index)

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's closest marked ancestor, including itself, falling back to its root."""
        ancestor = np.where(is_marked, self.index, self.parent)
        while ((next_ancestor := ancestor[ancestor]) != ancestor).any():
            ancestor = next_ancestor
        return ancestor

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return the node with the highest value in each node's page, breaking ties by document order."""
        return np.lexsort([-values, self.root])[self.root]


def _sum_between_subtrees(
    trees: _TreeIndex, values: np.ndarray, node_a: np.ndarray, node_b: np.ndarray
) -> np.ndarray:
    """Sum ``values`` over the nodes between two subtrees. The result is 0 if one contains the other."""
    prefix_sums = np.r_[0, np.cumsum(values)]
    return np.maximum(
        prefix_sums[np.maximum(node_a, node_b)]
        - prefix_sums[trees.end[np.minimum(node_a, node_b)]],
        0,
    )


class NodeFeatures:
    """Per-node features for a batch of pages.

    Many features depend on which elements are asides, meaning boilerplate that is named as such. Names can be
    misleading, as in ``<section id="discussion">``, so the caller supplies the aside mask. ``presumed_asides``
    is a heuristic initial estimate of it.
    """

    def __init__(self, nodes: Nodes):
        self._trees = trees = _TreeIndex(nodes)
        flags = np.array(nodes.flags)
        self._has = has = {
            name: (flags & FLAGS[name] > 0).astype(np.int64) for name in FLAG_NAMES
        }
        self._own_chars = np.fromiter(map(len, nodes.text), np.int64)
        self._own_links = np.minimum(nodes.link_chars, self._own_chars)
        self._own_prose = self._own_chars - self._own_links
        self._chars, self._prose = trees.below(self._own_chars), trees.below(
            self._own_prose
        )
        self._blocks = trees.below(has["text"])
        self._titles = trees.below(has["title"])
        self._link_density = _safe_ratio(self._chars - self._prose, self._chars)
        self._prose_share = _safe_ratio(self._prose, self._prose[trees.root])
        self._stop_density = _safe_ratio(
            trees.below([t.count(".") + t.count(",") for t in nodes.text]), self._chars
        )
        self._label_share = _safe_ratio(
            trees.below(has["text"] * (self._chars < _LABEL_CHARS)), self._blocks
        )
        self._n_signs = trees.below(["©" in text for text in nodes.text]) + trees.below(
            has["control"]
        )
        self._opens_with_heading = trees.above(has["heading"])[trees.first(has["text"])]
        # A block's container is its nearest ancestor that has several blocks or is an article, skipping wrappers.
        self._holder = trees.nearest((self._blocks > 1) | (has["article"] > 0))

        self.is_named = flags & BOILERPLATE_MASK > 0
        contains_article = (
            (self._prose_share > 0.5)
            & (self._titles > 0)
            & (self._blocks > self._titles)
        )
        has_boilerplate_name = (
            has["declared"] | has["jargon"] | has["in_class"] & has["plain_name"]
        )
        self.presumed_asides = (
            has_boilerplate_name > has["plain_content"]
        ) & ~contains_article

    def _held(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._holder, values, len(values)).astype(np.int64)

    def _markup(self) -> list[np.ndarray]:
        """Compute attribute token, subtree density, depth and sibling features."""
        trees = self._trees
        has = self._has
        chars = self._chars
        prose = self._prose
        parent = trees.parent
        root = trees.root
        ones = np.ones(len(chars))
        n_articles = trees.below(has["article"])
        n_content = trees.below(has["plain_content"])
        chars_before = trees.before(self._own_chars)
        return [
            *has.values(),
            *(trees.above(has[name]) for name in TAG_GROUPS),
            self.is_named,
            np.log1p(chars),
            np.log1p(self._blocks),
            np.log1p(_safe_ratio(chars, self._blocks)),
            *(
                self._link_density[nodes]
                for nodes in (trees.index, parent, parent[parent])
            ),
            self._stop_density,
            self._label_share,
            self._n_signs,
            self._opens_with_heading,
            self._prose_share,
            _safe_ratio(prose, prose[parent]),
            _safe_ratio(self._held(self._own_prose), prose),
            _safe_ratio(trees.below(self.is_named) - self.is_named, self._blocks),
            *(
                self._titles,
                self._titles[parent],
                n_articles,
                n_articles[root],
                n_content,
                n_content[root],
            ),
            trees.above(ones),
            trees.of_twins(ones),
            trees.of_twins(~self.is_named),
            trees.of_children(ones)[parent],
            trees.of_children(has["paragraph"])[parent],
            _safe_ratio(chars_before - chars_before[parent], chars[parent]),
            _safe_ratio(chars_before, chars[root]),
        ]

    def _layout(self, is_aside: np.ndarray) -> list[np.ndarray]:
        """Compute each node's position features relative to the asides, the headline and the main content node."""
        trees = self._trees
        has = self._has
        chars = self._chars
        titles = self._titles
        parent = trees.parent
        root = trees.root
        depth = trees.above(np.ones(len(chars)))
        aside = trees.nearest(is_aside)
        content = trees.nearest((has["content"] > 0) & ~is_aside)
        in_aside = is_aside[aside]
        body_chars = self._own_chars * ~in_aside
        body_prose = self._own_prose * ~in_aside
        body_share = _safe_ratio(trees.below(body_prose), trees.below(body_prose)[root])
        body_titles = (
            has["title"] * ~(in_aside & (content == root)) * (self._link_density < 1)
        )
        link_chars_before = trees.before(
            self._own_links * (self._own_prose < self._own_links) * ~in_aside
        )

        # An article's body directly follows its headline, regardless of wrapper elements.
        headline = np.maximum.accumulate(np.where(body_titles > 0, trees.index, root))
        headline_gap = np.where(
            headline != root,
            np.log1p(_sum_between_subtrees(trees, body_chars, headline, trees.index)),
            -1,
        )
        # The main content node is the container with the most prose in its own blocks, boosted if next to the headline.
        container_prose = self._held(body_prose)
        main = trees.best(
            container_prose
            * np.where((headline_gap == 0) | (trees.below(body_titles) > 0), 3, 1)
        )
        contains_main = (trees.index <= main) & (main < trees.end)
        # A branch is a maximal subtree that excludes the main content node. Its nodes tend to have the same label.
        branch = trees.nearest(contains_main[parent])
        common_ancestor = trees.nearest(contains_main)
        # The rest of a split article is structured like the main content and separated from it only by ads or similar.
        # Comments and teasers instead come in many small wrappers, each with a name or a link.
        paragraph_share = _safe_ratio(
            trees.below(body_prose * has["paragraph"][parent]), trees.below(body_prose)
        )
        concentration = _safe_ratio(
            trees.below(container_prose**2), trees.below(container_prose) ** 2
        )
        branch_features = (
            *(
                self._link_density,
                self._label_share,
                self._stop_density,
                self._n_signs,
                self._opens_with_heading,
            ),
            *(
                titles,
                paragraph_share,
                concentration,
                headline_gap,
                np.log1p(chars),
                trees.of_twins(contains_main),
            ),
            np.log1p(chars[root] - trees.before(self._own_chars) - chars),
        )
        return [
            *(
                trees.above(has[role] * is_aside)
                for role in ROLE_WORDS
                if role != "content"
            ),
            is_aside,
            in_aside,
            *(
                np.where(in_aside, values[aside], -1)
                for values in (self._prose_share, titles, headline_gap)
            ),
            np.where(content != root, body_share[content], -1),
            body_share,
            np.log1p(trees.below(body_prose)[root]),
            np.where(
                trees.below(body_titles)[root] > 0,
                trees.before(body_titles) + trees.below(body_titles),
                -1,
            ),
            (main <= trees.index) & (trees.index < trees.end[main]),
            contains_main,
            trees.index >= trees.end[main],
            *(
                depth - depth[main],
                depth[main] - depth[common_ancestor],
                depth - depth[branch],
            ),
            *(values[branch] for values in branch_features),
            paragraph_share[branch] - paragraph_share[main],
            self._label_share[main],
            np.log1p(self._blocks[main]),
            headline_gap,
            headline_gap[main],
            np.where(contains_main | (parent[branch] == main), headline_gap[main], 99),
            np.log1p(_sum_between_subtrees(trees, body_chars, branch, main)),
            np.log1p(
                _sum_between_subtrees(trees, self._own_chars * in_aside, branch, main)
            ),
            _sum_between_subtrees(trees, has["advert"] * is_aside, branch, main),
            trees.above(has["article"])[main]
            - trees.above(has["article"] * contains_main),
            np.log1p(abs(link_chars_before - link_chars_before[main])),
            np.where(
                content[main] != root, trees.above(has["content"] * contains_main), -1
            ),
            np.where(
                titles[root] > 0,
                trees.above(contains_main * (titles > 0))[main]
                - depth[common_ancestor],
                -9,
            ),
        ]

    def matrix(self, is_aside: np.ndarray) -> np.ndarray:
        """Return the feature matrix, with one row per node."""
        return np.stack([*self._markup(), *self._layout(is_aside)], dtype=np.float32).T
