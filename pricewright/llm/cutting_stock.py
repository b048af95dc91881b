"""Cutting-stock solver that packs a histogram of lengths into as few sequences as possible, using few patterns.

A pattern specifies how many items of each size go into one sequence. Runtime depends on the number of distinct
sizes and on the capacity, not on the number of items.
"""

import numpy as np

EPSILON = 1e-9
# Column generation stops once the possible saving is provably below one sequence or this fraction of the total.
OPTIMALITY_GAP = 1e-4
# It also stops after this many pricing iterations. Every basis is feasible, so stopping early only adds padding.
MAX_PRICING_ITERATIONS = 500


def merge_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round ascending lengths up to at most `max_classes` sizes, greedily choosing the merge with the least padding."""
    sizes, demand = lengths, counts.copy()
    while len(sizes) > max_classes:
        merge_idx = np.argmin(demand[:-1] * np.diff(sizes))
        demand[merge_idx + 1] += demand[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        demand = np.delete(demand, merge_idx)
    return sizes, demand


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a pattern-by-size matrix and each pattern's use count, which together meet `demand` exactly.

    The LP relaxation's solution is rounded down, and the few remaining items are packed greedily.
    With few items, rounding can lose more than the LP gains; the fully greedy solution is then returned instead.
    """
    greedy_patterns, greedy_uses = first_fit_decreasing(sizes, demand, capacity)
    if not len(sizes):
        return greedy_patterns, greedy_uses
    patterns, fractional_uses = solve_lp_relaxation(
        sizes, demand, capacity, greedy_patterns
    )
    remaining = demand.copy()
    uses = np.floor(fractional_uses + 1e-6).astype(np.int64)
    for i, pattern in enumerate(patterns):
        uses[i] = min(uses[i], _max_pattern_uses(pattern, remaining))
        remaining -= uses[i] * pattern
    residual_patterns, residual_uses = first_fit_decreasing(sizes, remaining, capacity)
    if uses.sum() + residual_uses.sum() > greedy_uses.sum():
        return greedy_patterns, greedy_uses
    return np.vstack([patterns[uses > 0], residual_patterns]), np.append(
        uses[uses > 0], residual_uses
    )


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, initial_patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their fractional use counts, using the revised simplex method with column generation.

    The LP starts with one single-size pattern per size, plus `initial_patterns`. A knapsack over the dual prices
    then finds patterns with negative reduced cost, i.e. whose value exceeds their cost of one sequence.
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / (capacity // sizes))
    columns = initial_patterns.astype(float)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_ITERATIONS):
        fractional_uses, dual_prices = _improve_basis(basis, basis_inv, columns, demand)
        new_columns = solve_pricing_problem(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound,
            fractional_uses.sum() / max((new_columns @ dual_prices).max(), 1),
        )
        if fractional_uses.sum() <= max(
            lower_bound * (1 + OPTIMALITY_GAP), np.ceil(lower_bound - EPSILON)
        ):
            break
        top_indices = np.argsort(-(columns @ dual_prices), kind="stable")[
            : 3 * len(sizes)
        ]
        columns = np.vstack([columns[top_indices], new_columns])
    return basis.astype(np.int64), fractional_uses


def solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for i, (size, price) in enumerate(zip(sizes.tolist(), dual_prices.tolist())):
        # Binary decomposition: adding 1, 2, 4, ... items at a time covers every possible count.
        while size <= capacity and price > best_value[size] - EPSILON:
            candidate_value = best_value[:-size] + price
            improved = np.flatnonzero(
                candidate_value > best_value[size:] + EPSILON**1.5
            )
            best_value[improved + size], last_added[improved + size] = (
                candidate_value[improved],
                i,
            )
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(active := np.flatnonzero(last_added[free_capacity] >= 0)):
        size_indices = last_added[free_capacity[active]]
        patterns[active, size_indices] += 1
        free_capacity[active] -= sizes[size_indices]
    return patterns


def first_fit_decreasing(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily build patterns from the largest items that fit, reusing each as often as the remaining demand allows."""
    remaining, patterns, uses = demand.copy(), [], []
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_capacity = capacity
        while len(
            candidates := np.flatnonzero(
                (remaining > pattern) & (sizes <= free_capacity)
            )
        ):
            largest_idx = candidates[-1]
            pattern[largest_idx] = min(
                remaining[largest_idx], free_capacity // sizes[largest_idx]
            )
            free_capacity -= pattern[largest_idx] * sizes[largest_idx]
        patterns.append(pattern)
        uses.append(_max_pattern_uses(pattern, remaining))
        remaining -= uses[-1] * pattern
    return np.array(patterns, np.int64).reshape(len(uses), len(sizes)), np.array(
        uses, np.int64
    )


def _improve_basis(
    basis: np.ndarray, basis_inv: np.ndarray, columns: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot `columns` with negative reduced cost into the rows of `basis`; return the use counts and dual prices.

    `basis` and `basis_inv`, the inverse of its transpose, are updated in place.
    """
    # One Newton step corrects the rounding error accumulated by earlier pivots.
    basis_inv += basis_inv @ (np.eye(len(basis)) - basis.T @ basis_inv)
    fractional_uses = np.maximum(basis_inv @ demand, 0)
    for _ in range(2 * len(columns)):
        column_values = columns @ basis_inv.sum(axis=0)
        entering = column_values.argmax()
        if column_values[entering] <= 1 + EPSILON:
            break
        direction = basis_inv @ columns[entering]
        candidates = np.flatnonzero(direction > 1e-7)
        # Adding EPSILON breaks ratio-test ties in favour of the largest pivot, which is the most numerically stable.
        leaving = candidates[
            np.argmin((fractional_uses[candidates] + EPSILON) / direction[candidates])
        ]
        step = fractional_uses[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        fractional_uses = np.maximum(fractional_uses - step * direction, 0)
        basis_inv -= np.outer(direction, pivot_row)
        basis[leaving], fractional_uses[leaving], basis_inv[leaving] = (
            columns[entering],
            step,
            pivot_row,
        )
    return fractional_uses, basis_inv.sum(axis=0)


def _max_pattern_uses(pattern: np.ndarray, remaining: np.ndarray) -> int:
    return int((remaining[pattern > 0] // pattern[pattern > 0]).min())
