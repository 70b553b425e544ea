"""Solve the cutting-stock problem by column generation on a histogram of item sizes.

See Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem", 1961. Runtime depends on the
number of distinct sizes, not on the number of items of each size.
"""

from collections import Counter

import numpy as np

# Stop once the LP solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4
MAX_PRICING_ROUNDS = 2_000
_PIVOTS_PER_PRICING = 16
_EPSILON = 1e-9

Pattern = tuple[tuple[int, int], ...]


def plan_bins(demand: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of bins for each pattern of (size, count) pairs, so that demand is met exactly.

    Fractional bin counts from the LP relaxation are rounded down, then rounded up while enough items remain. The
    remainder, less than one bin per size, is packed using first-fit decreasing.
    """
    if not demand:
        return {}
    sizes, remaining = (
        np.array(column, np.int64)
        for column in zip(*sorted(demand.items()), strict=True)
    )
    patterns, bin_counts = solve_lp_relaxation(sizes, remaining, capacity)
    plan = Counter()

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        used = np.flatnonzero(pattern)
        n_bins = min(max_bins, int((remaining[used] // pattern[used]).min()))
        if n_bins > 0:
            remaining[used] -= n_bins * pattern[used]
            plan[
                tuple(zip(sizes[used].tolist(), pattern[used].tolist(), strict=True))
            ] += n_bins

    floor_counts = np.floor(bin_counts + 1e-6)
    for pattern, n_bins in zip(patterns, floor_counts, strict=True):
        allocate_bins(pattern, int(n_bins))
    for index in np.argsort(floor_counts - bin_counts, kind="stable"):
        if bin_counts[index] - floor_counts[index] > 1e-6:
            allocate_bins(patterns[index], 1)
    while remaining.any():
        allocate_bins(
            _fill_largest_first(sizes, remaining, capacity), int(remaining.max())
        )
    return dict(plan)


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional bin counts that minimize the total number of bins.

    Uses the revised simplex method, starting with one pattern per size. A pattern enters the basis if its value at
    the current dual prices exceeds the cost of one bin. ``sizes`` must be sorted in ascending order.
    """
    basis = np.diag(np.minimum(capacity // sizes, demand))
    inverse = np.diag(1 / basis.diagonal())
    bin_counts = inverse @ demand
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        prices = inverse.sum(axis=0)
        columns = _solve_pricing_knapsack(sizes, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (columns @ prices).max())
        if bin_counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            column_values = columns @ inverse.sum(axis=0)
            if column_values.max() <= 1 + _EPSILON:
                break
            _pivot(basis, inverse, bin_counts, columns[column_values.argmax()])
    return basis, bin_counts


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for sub_capacity in range(sizes[0], capacity + 1):
        n_feasible = np.searchsorted(sizes, sub_capacity, side="right")
        candidates = prices[:n_feasible] + values[sub_capacity - sizes[:n_feasible]]
        best = candidates.argmax()
        if candidates[best] > 0:
            values[sub_capacity], patterns[sub_capacity] = (
                candidates[best],
                patterns[sub_capacity - sizes[best]],
            )
            patterns[sub_capacity, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _pivot(
    basis: np.ndarray, inverse: np.ndarray, bin_counts: np.ndarray, entering: np.ndarray
) -> None:
    direction = inverse @ entering
    ratios = np.divide(
        bin_counts,
        direction,
        out=np.full(len(bin_counts), np.inf),
        where=direction > 1e-7,
    )
    leaving = ratios.argmin()
    pivot_row = inverse[leaving] / direction[leaving]
    inverse -= np.outer(direction, pivot_row)
    np.maximum(bin_counts - ratios[leaving] * direction, 0, out=bin_counts)
    basis[leaving], inverse[leaving], bin_counts[leaving] = (
        entering,
        pivot_row,
        ratios[leaving],
    )


def _fill_largest_first(
    sizes: np.ndarray, remaining: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    for index in np.flatnonzero(remaining)[::-1]:
        pattern[index] = min(remaining[index], free_capacity // sizes[index])
        free_capacity -= pattern[index] * sizes[index]
    return pattern
