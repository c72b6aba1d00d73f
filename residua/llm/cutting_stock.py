"""The cutting-stock problem over a histogram of sizes, solved by column generation.

See Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). Runtime
depends only on the number of distinct sizes, not on the number of items.
"""

import numpy as np

_EPSILON = 1e-7
_SMOOTHING = 0.9


def price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming.

    ``sizes`` must be sorted in ascending order. A pattern is a row of item counts, one per size.
    """
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    n_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for budget in range(sizes[0], capacity + 1):
        candidate_values = (
            values[budget - sizes[: n_fitting[budget]]] + prices[: n_fitting[budget]]
        )
        item = candidate_values.argmax()
        if candidate_values[item] > 0:
            values[budget], patterns[budget] = (
                candidate_values[item],
                patterns[budget - sizes[item]],
            )
            patterns[budget, item] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Fill one bin with the largest available items that fit."""
    pattern = np.zeros_like(sizes)
    remaining_capacity = capacity
    while len(
        candidates := np.flatnonzero(
            (available > pattern) & (sizes <= remaining_capacity)
        )
    ):
        item = candidates[-1]
        pattern[item] = min(available[item], remaining_capacity // sizes[item])
        remaining_capacity -= pattern[item] * sizes[item]
    return pattern


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a basis of greedy patterns and the inverse of the matrix that has them as columns.

    Each pattern is used until one size is exhausted, so the basis is feasible and triangular, and each pattern
    adds one elimination step to the inverse. ``np.linalg.inv`` is avoided because some OpenBLAS builds deadlock
    in it after a fork, and starting Spark forks the process.
    """
    basis = np.zeros((len(sizes), len(sizes)))
    inverse = np.eye(len(sizes))
    remaining = demand.copy()
    is_active = np.ones(len(sizes), bool)
    while is_active.any():
        pattern = _build_greedy_pattern(
            sizes, is_active * np.ceil(remaining.clip(1)), capacity
        )
        support = np.flatnonzero(pattern)
        exhausted = support[(remaining[support] / pattern[support]).argmin()]
        remaining -= remaining[exhausted] / pattern[exhausted] * pattern
        pivot_row = inverse[exhausted] / pattern[exhausted]
        inverse[support] -= np.outer(pattern[support], pivot_row)
        basis[exhausted], inverse[exhausted], is_active[exhausted] = (
            pattern,
            pivot_row,
            False,
        )
    return basis, inverse


def _improve_basis(
    basis: np.ndarray, inverse: np.ndarray, demand: np.ndarray, columns: np.ndarray
) -> bool:
    """Pivot ``columns`` into the basis in place while any reduces the bin count. Return whether the basis changed."""
    uses = inverse @ demand
    prices = inverse.sum(axis=0)
    has_changed = False
    # Down-weight patterns made of low-demand sizes: they save few bins regardless of their reduced cost.
    weights = 1 / np.sqrt(columns**2 @ (1 / demand))
    while (gains := columns @ prices - 1).max() > _EPSILON:
        entering = np.where(gains > _EPSILON, gains * weights, 0).argmax()
        support = np.flatnonzero(columns[entering])
        direction = inverse[:, support] @ columns[entering, support]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[(uses[candidates] / direction[candidates]).argmin()]
        step = uses[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        uses -= step * direction
        prices -= gains[entering] * pivot_row
        basis[leaving], inverse[leaving], uses[leaving], has_changed = (
            columns[entering],
            pivot_row,
            step,
            True,
        )
    return has_changed


def solve_lp_relaxation(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, tolerance: float = 2e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional use counts that pack exactly ``counts`` items into the fewest bins.

    The revised simplex method keeps one pattern per size. It stops when the dual bound shows the solution is
    within half a bin plus ``tolerance`` of the optimum. Dual prices are smoothed toward the best dual solution
    so far (Wentges, 1997), falling back to the basis's own prices when that finds no improving column.
    """
    # Perturb the demand to break ties between leaving patterns and prevent cycling.
    demand = counts * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    basis, inverse = _build_initial_basis(sizes, demand, capacity)
    best_dual = sizes / capacity
    smoothing = _SMOOTHING
    while True:
        prices = smoothing * best_dual + (1 - smoothing) * inverse.sum(axis=0)
        columns = price_patterns(sizes, prices, capacity)
        best_dual = max(best_dual, prices / (columns @ prices).max(), key=demand.dot)
        has_changed = _improve_basis(basis, inverse, demand, columns)
        if (inverse @ demand).sum() <= best_dual @ demand * (
            1 + tolerance
        ) + 0.5 or not (has_changed or smoothing):
            return basis.astype(np.int64), inverse @ counts
        smoothing = _SMOOTHING if has_changed else 0


def _max_pattern_uses(pattern: np.ndarray, counts: np.ndarray) -> int:
    return int((counts[pattern > 0] // pattern[pattern > 0]).min())


def solve_cutting_stock(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer use counts that pack exactly ``counts`` items of the ascending ``sizes``.

    The LP solution is rounded down. The remainder, less than one bin per size, is packed greedily.
    """
    if not len(sizes):
        return []
    plan, remaining = [], counts.copy()
    for pattern, fractional_uses in zip(*solve_lp_relaxation(sizes, counts, capacity)):
        if (
            uses := min(
                int(fractional_uses + _EPSILON), _max_pattern_uses(pattern, remaining)
            )
        ) > 0:
            plan.append((pattern, uses))
            remaining -= uses * pattern
    while remaining.any():
        pattern = _build_greedy_pattern(sizes, remaining, capacity)
        plan.append((pattern, uses := _max_pattern_uses(pattern, remaining)))
        remaining -= uses * pattern
    return plan
