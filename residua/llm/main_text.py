"""Main text extraction from web pages using boosted trees over DOM nodes.

The first forest classifies whether each element with a boilerplate-like name is actually boilerplate. With
confirmed boilerplate excluded, the second forest predicts the log-odds that each node's subtree contains main
text. Decoding then selects the most likely set of nodes that includes every selected node's parent. As a result,
dropping a comment section drops its paragraphs, and a low-scoring wrapper is kept if it contains the article.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from residua.llm.boosting import Forest, to_feature_lists, fit_on_sample
from residua.llm.dom import Nodes, parse_pages
from residua.llm.dom_features import NodeFeatures
from residua.llm.frames import bounded_sample
from residua.llm.texts import SLICE_BYTES, byte_lengths, slice_bounds, text_udf
from residua.scratch import materialize

BLOCK_SEPARATOR = "\n\n"

_FOREST_PARAMS = {
    "n_trees": 70,
    "depth": 6,
    "learning_rate": 0.25,
    "feature_share": 0.4,
    "row_share": 0.2,
}


@dataclass(frozen=True)
class Extractor:
    """Two-stage model: ``names`` classifies elements with boilerplate-like names, then ``nodes`` scores all nodes."""

    names: Forest
    nodes: Forest


def _page_ranges(nodes: Nodes) -> list[range]:
    roots = [node for node, parent in enumerate(nodes.parent) if parent < 0]
    return [range(*bounds) for bounds in pairwise([*roots, len(nodes.parent)])]


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximizes total ``log_odds`` while including every selected node's parent.

    Parents must precede their children, and a root has parent -1.
    """
    gains = list(log_odds)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] >= 0:
            gains[parents[node]] += gains[node]
    is_selected = []
    for parent, gain in zip(parents, gains):
        is_selected.append(gain > 0 and (parent < 0 or is_selected[parent]))
    return is_selected


def _extract_features(
    nodes: Nodes, names: Forest | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and features of all nodes, or only those with boilerplate-like names if ``names`` is None."""
    features = NodeFeatures(nodes)
    matrix = features.matrix(features.presumed_asides)
    named_indices = np.flatnonzero(features.is_named)
    if names is None:
        return named_indices, matrix[named_indices]
    is_boilerplate = features.is_named.copy()
    is_boilerplate[named_indices] = names.margins(matrix[named_indices]) < 0
    return np.arange(len(matrix)), (
        matrix
        if (is_boilerplate == features.presumed_asides).all()
        else features.matrix(is_boilerplate)
    )


def _find_main_nodes(nodes: Nodes, page: range, text: str) -> Iterator[int]:
    """Yield the block nodes and text runs of a page that match blocks in its annotated main ``text``."""
    target_blocks = set(text.split(BLOCK_SEPARATOR)) - {""}
    for node in page:
        matched_runs = [
            run
            for run, _ in nodes.pieces.get(node, ())
            if run != node and nodes.text[run] in text
        ]
        yield from next(
            (
                [node, *runs]
                for runs in (matched_runs, [])
                if nodes.block_text(node, runs) in target_blocks
            ),
            [],
        )


def _label_nodes(
    names: Forest | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_bounds(byte_lengths(batch["html"]), SLICE_BYTES):
            pages, texts, page_hashes = batch[start:end].to_pydict().values()
            nodes = parse_pages(pages)
            is_main, sample_keys = np.zeros((2, len(nodes.end)), np.int64)
            for page, text, page_hash in zip(_page_ranges(nodes), texts, page_hashes):
                is_main[list(_find_main_nodes(nodes, page, text or ""))] = 1
                sample_keys[page] = page_hash ^ np.arange(len(page))
            prefix_sums, (indices, features) = np.r_[
                0, np.cumsum(is_main)
            ], _extract_features(nodes, names)
            labels = (prefix_sums[nodes.end] > prefix_sums[:-1]).astype(np.int32)
            yield pa.record_batch(
                {
                    "draw": sample_keys[indices],
                    "features": to_feature_lists(features),
                    "label": labels[indices],
                }
            )


def fit_extractor(annotated: DataFrame, max_training_rows: int = 80_000) -> Extractor:
    """Train an extractor on rows of ``html`` and its main ``text``, such as those from ``generate_example_pages``.

    Each forest is trained on a sample of at most ``max_training_rows`` nodes.
    """
    pages = materialize(
        annotated.select("html", "text", xxhash64("html").alias("draw"))
    )

    def fit(names: Forest | None) -> Forest:
        nodes = pages.mapInArrow(
            partial(_label_nodes, names),
            "draw bigint, features array<float>, label int",
        )
        return fit_on_sample(
            bounded_sample(materialize(nodes), ["draw"], max_training_rows),
            **_FOREST_PARAMS,
        )

    name_forest = fit(None)
    return Extractor(name_forest, fit(name_forest))


def extract_main_texts(pages: list[str | None], model: Extractor) -> list[str]:
    """Return the main text of each page."""
    nodes = parse_pages(pages)
    is_selected = decode(
        nodes.parent,
        model.nodes.margins(_extract_features(nodes, model.names)[1]).tolist(),
    )
    selected = set(np.flatnonzero(is_selected).tolist())
    blocks_by_page = (
        [nodes.block_text(node, selected) for node in page if node in selected]
        for page in _page_ranges(nodes)
    )
    return [BLOCK_SEPARATOR.join(filter(None, blocks)) for blocks in blocks_by_page]


def with_main_text(
    pages: DataFrame, model: Extractor, output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the main text of ``html``, as blocks in page order separated by blank lines.

    Character references are decoded, and whitespace and ``<br>`` within a block collapse to a single space.
    A null, empty or boilerplate-only page yields an empty string. Pages are parsed in full regardless of
    length, nesting depth or malformed markup, and independently, without a shuffle. All rows and other
    columns are preserved. Empty input produces empty output.
    """
    extract_udf = text_udf(
        lambda html: pa.array(extract_main_texts(html.to_pylist(), model), pa.string()),
        "string",
    )
    return pages.withColumn(output_col, extract_udf("html"))
