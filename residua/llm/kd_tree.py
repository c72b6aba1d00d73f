"""KD-tree for maximum inner product search over one shard of integer vectors.

The distance between a point and a query is their negated inner product. Within a bounding box, it is
minimized at the corner selected by the signs of the query, which gives an exact lower bound.
"""

import numpy as np

LEAF_SIZE = 256
MAX_DISTANCE = int(np.iinfo(np.int64).max)


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the distance matrix of shape (queries, points), clipped to the int64 range."""
    distances = -queries @ points.T
    return (
        np.clip(distances, -MAX_DISTANCE, MAX_DISTANCE)
        if distances.dtype == object
        else distances
    ).astype(np.int64)


class _NearestNeighbors:
    """Tracks the top-k (distance, id) pairs per query, with the kth pair as an upper bound for new candidates."""

    def __init__(self, k: int, upper_bounds: np.ndarray):
        self._k, self._kth = k, upper_bounds
        self._pairs = np.full((2, upper_bounds.shape[1], k), MAX_DISTANCE)
        self._n_met = np.zeros(upper_bounds.shape[1], np.int64)

    def admits(
        self, rows: np.ndarray, distances: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (distance, id) pairs that do not exceed their query's upper bound."""
        kth_distance, kth_id = self._kth[:, rows, None]
        return (distances < kth_distance) | (
            (distances == kth_distance) & (ids <= kth_id)
        )

    def add(
        self,
        rows: np.ndarray,
        distances: np.ndarray,
        ids: np.ndarray,
        is_accepted: np.ndarray,
    ) -> None:
        """Merge the accepted candidates and tighten the upper bound of each query that has ``k`` neighbors."""
        has_candidates = is_accepted.any(axis=1)
        rows, distances, is_accepted = (
            rows[has_candidates],
            distances[has_candidates],
            is_accepted[has_candidates],
        )
        candidates = [
            np.where(is_accepted, values, MAX_DISTANCE) for values in (distances, ids)
        ]
        pairs = np.concatenate([self._pairs[:, rows], candidates], axis=2)
        self._pairs[:, rows] = np.take_along_axis(
            pairs, np.lexsort(pairs[::-1])[None, :, : self._k], axis=2
        )
        self._n_met[rows] += is_accepted.sum(axis=1)
        full_rows = rows[self._n_met[rows] >= self._k]
        self._kth[:, full_rows] = self._pairs[:, full_rows, -1]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, distances and ids of all stored neighbors."""
        rows, positions = np.nonzero(np.arange(self._k) < self._n_met[:, None])
        return rows, *self._pairs[:, rows, positions]


class KDTree:
    """KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node.

    ``points`` must hold integer values in a dtype that represents their inner products with the queries exactly.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        nodes, boxes = [np.arange(len(ids))], []
        self._first_child: dict[int, int] = {}
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for node, indices in enumerate(nodes):
            node_points = points[indices]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            boxes.append(np.concatenate([low, high]))
            if len(indices) <= leaf_size:
                self._leaves[node] = ids[indices], node_points
            else:
                self._first_child[node] = len(nodes)
                nodes += np.array_split(
                    indices[
                        np.argsort(node_points[:, (high - low).argmax()], kind="stable")
                    ],
                    2,
                )
        self._boxes = np.stack(boxes)
        self._lowest_id = np.array([ids[indices].min() for indices in nodes])

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        upper_bounds: np.ndarray | None = None,
        skip_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, distances and ids of each query's ``k`` nearest neighbors, sorted by (distance, id).

        ``upper_bounds`` has a row of distances and a row of ids, giving the largest pair each query may return.
        The search is best-first: in each step, every query visits its best pending node, until none is within
        its current upper bound. Queries that visit the same node are batched into one matrix product.
        """
        neighbors = _NearestNeighbors(
            k,
            (
                np.full((2, len(queries)), MAX_DISTANCE)
                if upper_bounds is None
                else upper_bounds.copy()
            ),
        )
        corner_weights = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        lower_bounds = np.zeros((len(queries), len(self._boxes)), np.int64)
        is_pending = np.zeros(lower_bounds.shape, bool)

        def enqueue(rows: np.ndarray, nodes: slice) -> None:
            lower_bounds[rows, nodes], is_pending[rows, nodes] = (
                _pairwise_distances(corner_weights[rows], self._boxes[nodes]),
                True,
            )

        def visit(rows: np.ndarray, node: int) -> None:
            is_pending[rows, node] = False
            if node in self._first_child:
                return enqueue(
                    rows, slice(self._first_child[node], self._first_child[node] + 2)
                )
            ids, points = self._leaves[node]
            distances = _pairwise_distances(queries[rows], points)
            is_candidate = skip_ids is None or ids != skip_ids[rows, None]
            neighbors.add(
                rows,
                distances,
                ids,
                neighbors.admits(rows, distances, ids) & is_candidate,
            )

        active_rows = np.arange(len(queries))
        enqueue(active_rows, slice(0, 1))
        while len(active_rows):
            is_eligible = is_pending[active_rows] & neighbors.admits(
                active_rows, lower_bounds[active_rows], self._lowest_id
            )
            best_bound = lower_bounds[active_rows].min(
                axis=1, where=is_eligible, initial=MAX_DISTANCE, keepdims=True
            )
            best_node = (
                is_eligible & (lower_bounds[active_rows] == best_bound)
            ).argmax(axis=1)
            is_active = is_eligible.any(axis=1)
            active_rows = active_rows[is_active]
            best_node = best_node[is_active]
            for node in np.unique(best_node).tolist():
                visit(active_rows[best_node == node], node)
        return neighbors.found()
