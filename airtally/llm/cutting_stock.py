"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, Operations Research 1961).

A pattern specifies how many items of each size go in one bin. A linear program chooses how often to use each pattern, a
knapsack subproblem over its dual prices finds improving patterns, and the fractional solution is then rounded. The
running time depends only on the capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

# The sizes of the items in one bin, largest first.
Pattern = tuple[int, ...]

_TOLERANCE = 1e-9


def plan_bins(
    demand: Mapping[int, int], capacity: int, gap: float = 1e-4
) -> dict[Pattern, int]:
    """Return the number of bins per pattern, such that exactly `demand[size]` items of each size are packed."""
    sizes = np.array(sorted(demand, reverse=True), np.int64)
    remaining = np.array([demand[size] for size in sizes.tolist()], np.int64)
    plan: Counter[Pattern] = Counter()

    def allocate_bins(pattern: np.ndarray, num_bins: float) -> None:
        num_bins = int(
            min(num_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if num_bins > 0:
            plan[tuple(sizes.repeat(pattern).tolist())] += num_bins
            remaining[:] -= num_bins * pattern

    if len(sizes):
        patterns, usage = solve_relaxation(sizes, remaining, capacity, gap)
        for pattern, num_bins in zip(patterns, usage, strict=True):
            allocate_bins(pattern, num_bins)
        for idx in np.argsort(-(usage % 1), kind="stable")[
            : np.count_nonzero(usage % 1 > 0.5)
        ]:
            allocate_bins(patterns[idx], 1)
    while remaining.any():
        allocate_bins(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return dict(plan)


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to within the relative optimality `gap`.

    Returns the patterns (one row of item counts each) and their fractional usage. Uses the revised simplex method,
    starting from a basis of single-size patterns. The demand is perturbed to avoid degenerate pivots.
    """
    if sizes.min() < 1 or sizes.max() > capacity:
        raise ValueError("every size must be from 1 to the capacity")
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(sizes))
    usage = basis_inverse @ perturbed_demand
    dual_prices = basis_inverse.sum(axis=0)
    lower_bound = sizes @ perturbed_demand / capacity
    while True:
        candidates = find_best_patterns(sizes, dual_prices, capacity).astype(np.float64)
        gains = candidates @ dual_prices - 1
        lower_bound = max(lower_bound, usage.sum() / (1 + gains.max()))
        if usage.sum() <= lower_bound * (1 + gap + _TOLERANCE):
            return basis, usage
        gain_threshold = gains.max() / 4
        while gains[entering := gains.argmax()] > gain_threshold:
            direction = basis_inverse @ candidates[entering]
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (usage[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = usage[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(direction)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            usage = np.maximum(usage - step * direction, 0)
            basis[leaving], basis_inverse[leaving], usage[leaving] = (
                candidates[entering],
                pivot_row,
                step,
            )
            dual_prices = dual_prices - gains[entering] * pivot_row
            gains = candidates @ dual_prices - 1


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(dual_prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, np.int64)
    for free_capacity in range(1, capacity + 1):
        candidate_values = (
            price_by_size[free_capacity:0:-1] + best_value[:free_capacity]
        )
        last_size[free_capacity] = free_capacity - candidate_values.argmax()
        best_value[free_capacity] = candidate_values[
            free_capacity - last_size[free_capacity]
        ]
    counts = np.zeros((len(sizes), capacity + 1), np.int64)
    pattern_indices = np.arange(len(sizes))
    free_capacity = capacity - sizes
    while free_capacity.any():
        counts[pattern_indices, last_size[free_capacity]] += (
            price_by_size[last_size[free_capacity]] > 0
        )
        free_capacity = free_capacity - last_size[free_capacity]
    return counts[:, sizes] + np.eye(len(sizes), dtype=np.int64)


def _build_greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily build a pattern from the few items that remain after rounding."""
    pattern = np.zeros_like(remaining)
    for idx in np.flatnonzero(remaining).tolist():
        pattern[idx] = min(remaining[idx], capacity // sizes[idx])
        capacity -= pattern[idx] * sizes[idx]
    return pattern
