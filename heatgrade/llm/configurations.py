"""Configuration LP that minimises the number of sequences needed to pack pieces of a few sizes.

A configuration specifies how many pieces of each size share one sequence. There are too many to
enumerate, so the simplex method uses column generation with a knapsack pricing problem (Gilmore
and Gomory, "A linear programming approach to the cutting-stock problem", 1961).
"""

from collections.abc import Mapping

import numpy as np

# Stop once no configuration can reduce the number of sequences by more than this fraction.
TOLERANCE = 1e-4

_EPSILON = 1e-9


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], float]]:
    """Return at most one configuration per size, each as (sizes in descending order, frequency)."""
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    demands = np.array([demand[size] for size in sizes], float)
    # Perturb the demands: equal values cause degenerate pivots, which can make the simplex cycle.
    perturbed = demands / demands.mean() + np.random.default_rng(0).uniform(
        1e-7, 2e-7, len(sizes)
    )
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    lower_bound = perturbed @ sizes / capacity
    candidates = basis.astype(float)
    while (solution := inverse @ perturbed).sum() > lower_bound * (1 + TOLERANCE):
        dual_prices = inverse.sum(axis=0)
        if (candidates @ dual_prices).max() <= 1 + TOLERANCE / 2:
            candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
            lower_bound = max(
                lower_bound, solution.sum() / (candidates @ dual_prices).max()
            )
            continue
        entering = candidates[(candidates @ dual_prices).argmax()]
        direction = inverse @ entering
        leaving = np.where(
            direction > _EPSILON, solution / np.maximum(direction, _EPSILON), np.inf
        ).argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering
    frequencies = np.linalg.solve(basis, demands).round(6)
    return sorted(
        (
            (sizes.repeat(counts).tolist(), n)
            for counts, n in zip(basis.T, frequencies)
            if n > 0
        ),
        reverse=True,
    )


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the piece counts of the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for size_index in np.flatnonzero(dual_prices > _EPSILON):
        size = sizes[size_index]
        price = dual_prices[size_index]
        # Binary decomposition: bundles of 1, 2, 4, ... pieces can form any piece count.
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            last_added[size:][candidate_value > best_value[size:]] = size_index
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
            size, price = 2 * size, 2 * price
    counts = np.eye(len(sizes))
    remaining = capacity - sizes
    while len(unfinished := np.flatnonzero(last_added[remaining] >= 0)):
        size_indices = last_added[remaining[unfinished]]
        counts[unfinished, size_indices] += 1
        remaining[unfinished] -= sizes[size_indices]
    return counts
