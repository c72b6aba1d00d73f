"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

A forest is fitted on a bounded sample and takes only a few kilobytes, so it is serialized in the task
closure. Splits and leaf values follow Chen and Guestrin, "XGBoost" (KDD 2016).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

N_BINS = 64
_ROWS_PER_PASS = 1024


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row, with the children of node ``i`` at ``2i`` and ``2i + 1``.

    A row goes right if its ``feature`` exceeds the ``threshold``. The second half of ``value`` holds the leaves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row. Traversal is vectorized over rows and trees at each level."""
        n_trees, n_nodes = self.value.shape
        tree_offsets = np.arange(n_trees) * n_nodes
        margins = np.empty(len(features))
        for start in range(0, len(features), _ROWS_PER_PASS):
            rows = np.ascontiguousarray(
                features[start : start + _ROWS_PER_PASS], dtype=np.float32
            )
            row_offsets = np.arange(len(rows))[:, None] * rows.shape[1]
            nodes = np.ones((len(rows), n_trees), dtype=np.intp)
            for _ in range(n_nodes.bit_length() - 2):
                indices = tree_offsets + nodes
                nodes = 2 * nodes + (
                    rows.take(row_offsets + self.feature.take(indices))
                    > self.threshold.take(indices)
                )
            margins[start : start + len(rows)] = self.bias + self.value.take(
                tree_offsets + nodes
            ).sum(axis=1)
        return margins

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return _sigmoid(self.margins(features))


def _bin_edges(features: np.ndarray) -> np.ndarray:
    """Compute each feature's upper bin edges: quantiles, plus uniform edges to cover gaps between the classes."""
    steps = np.linspace(0, 1, N_BINS // 2 + 1)[:-1]
    low, high = np.quantile(features, [0.002, 0.998], axis=0)
    uniform_edges = low + steps[1:, None] * (high - low)
    edges = np.vstack(
        [np.quantile(features, steps, axis=0), uniform_edges, np.full_like(low, np.inf)]
    )
    return np.sort(edges.T.astype(np.float32), axis=1)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node in a level, return the best feature (a row index into ``bins``) and the left child's last bin."""
    histogram_indices = nodes * N_BINS + bins

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [np.bincount(row, weights, n_nodes * N_BINS) for row in histogram_indices]
        )
        return (
            histograms.reshape(len(bins), n_nodes, N_BINS).swapaxes(0, 1).cumsum(axis=2)
        )

    g_left = build_cumulative_histograms(gradients)
    h_left = build_cumulative_histograms(hessians)
    g_right = g_left[..., -1:] - g_left
    h_right = h_left[..., -1:] - h_left
    gains = g_left**2 / (h_left + ridge) + g_right**2 / (h_right + ridge)
    best_features = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(n_nodes), best_features]
    # Empty bins tie on gain; take the midpoint for the widest margin. The last bin means no split.
    first = gains.argmax(axis=1)
    last = N_BINS - 1 - gains[:, ::-1].argmax(axis=1)
    return best_features, np.where(last == N_BINS - 1, last, (first + last) // 2)


def _sample_rows(
    gradients: np.ndarray, fraction: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample row indices by gradient magnitude, with inverse-probability weights that keep sums unbiased."""
    magnitudes = np.abs(gradients) + 1e-9
    probabilities = np.minimum(
        fraction * (0.8 * magnitudes / magnitudes.mean() + 0.2), 1
    )
    sampled = np.flatnonzero(rng.random(len(probabilities)) < probabilities)
    return sampled, 1 / probabilities[sampled]


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.25,
    feature_share: float = 0.5,
    ridge: float = 1.0,
    row_share: float = 1.0,
) -> Forest:
    """Fit trees to 0/1 ``labels`` with logistic loss, each on a random subset of ``features``, which must be finite.

    If ``row_share`` is below 1, each tree finds its splits on roughly that fraction of the rows, favouring
    those with large gradients. Training is deterministic for the same input.
    With empty input, the forest always predicts 0.5.
    """
    shape = (n_trees if len(labels) else 0, 2 ** (depth + 1))
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        np.zeros(shape, np.intp), np.zeros(shape, np.float32), np.zeros(shape), bias
    )
    if not len(labels):
        return forest

    features = features.astype(np.float32)
    edges = _bin_edges(features)
    bins = np.stack([np.searchsorted(*pair) for pair in zip(edges, features.T)]).astype(
        np.uint8
    )
    margins = np.full(len(labels), bias)
    rows = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        predictions = _sigmoid(margins)
        gradients = labels - predictions
        hessians = predictions * (1 - predictions)
        candidate_features = rng.permutation(len(bins))[
            : int(np.ceil(feature_share * len(bins)))
        ]
        nodes = np.zeros(len(labels), np.intp)
        sampled, weights = (
            _sample_rows(gradients, row_share, rng) if row_share < 1 else (rows, 1)
        )
        sampled_bins = bins[candidate_features].take(sampled, axis=1)
        grad_stats = (weights * gradients[sampled], weights * hessians[sampled])
        for width in 2 ** np.arange(depth):
            best_features, split_bins = _find_best_splits(
                sampled_bins, nodes[sampled], width, *grad_stats, ridge
            )
            forest.feature[tree, width : 2 * width] = split_features = (
                candidate_features[best_features]
            )
            forest.threshold[tree, width : 2 * width] = edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (bins[split_features[nodes], rows] > split_bins[nodes])
        leaf_values = np.bincount(nodes, gradients, 2**depth) / (
            np.bincount(nodes, hessians, 2**depth) + ridge
        )
        forest.value[tree, 2**depth :] = learning_rate * leaf_values
        margins += learning_rate * leaf_values[nodes]
    return forest


def to_feature_lists(features: np.ndarray) -> pa.Array:
    """Convert a feature matrix to an ``array<float>`` column."""
    offsets = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
    return pa.ListArray.from_arrays(offsets, features.astype(np.float32).ravel())


def to_feature_matrix(feature_lists: pa.Array) -> np.ndarray:
    """Convert an ``array<float>`` column to a feature matrix. Inverse of ``to_feature_lists``."""
    values = feature_lists.flatten().to_numpy()
    return values.reshape(len(feature_lists), len(values) // max(len(feature_lists), 1))


def fit_on_sample(sample: DataFrame, **hyperparams) -> Forest:
    """Collect a sample's ``features`` and ``label`` to the driver and fit a forest. The caller must bound the sample size."""
    table = sample.select("features", "label").toArrow()
    features = to_feature_matrix(table["features"].combine_chunks())
    labels = table["label"].to_numpy().astype(np.float64)
    order = np.lexsort([labels, *features.T])
    return fit_forest(features[order], labels[order], **hyperparams)
