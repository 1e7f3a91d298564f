"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

A pattern gives the number of items of each size in one bin. The linear program (LP) minimizes the
number of bins subject to meeting demand. There are too many patterns to enumerate, so a knapsack
subproblem over the dual prices generates candidates to enter the basis.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = 1e-7
_PIVOTS_PER_SIZE = 30


class Pattern(NamedTuple):
    sizes: tuple[int, ...]
    repeats: int


def assign_size_classes(demand: dict[int, int], max_classes: int) -> dict[int, int]:
    """Map each size to one of at most `max_classes` size classes by rounding up.

    Greedily merges the class that adds the least padding into the next larger one, so frequent sizes stay exact.
    """
    sizes = sorted(demand)
    class_sizes = np.array(sizes, np.int64)
    counts = np.array([demand[size] for size in sizes], np.int64)
    while len(class_sizes) > max_classes:
        cheapest = (counts[:-1] * np.diff(class_sizes)).argmin()
        counts[cheapest + 1] += counts[cheapest]
        class_sizes = np.delete(class_sizes, cheapest)
        counts = np.delete(counts, cheapest)
    return dict(
        zip(sizes, class_sizes[class_sizes.searchsorted(sizes)].tolist(), strict=True)
    )


def solve_cutting_stock(
    demand: dict[int, int], capacity: int, gap: float = 1e-6
) -> list[Pattern]:
    """Return patterns that pack exactly `demand[size]` items of each size.

    Solves the LP relaxation to the relative optimality gap `gap` and rounds the solution down.
    The residual demand, less than one bin per size, is packed greedily, largest first.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    counts = np.array([demand[size] for size in sizes])
    patterns, amounts = solve_relaxation(sizes, counts, capacity, gap)
    plan, remaining = [], counts.copy()

    def add_pattern(pattern: np.ndarray, max_repeats: float) -> None:
        if repeats := int(
            min(max_repeats, *(remaining[pattern > 0] // pattern[pattern > 0]))
        ):
            plan.append(Pattern(tuple(np.repeat(sizes, pattern).tolist()), repeats))
            remaining[:] -= repeats * pattern

    for pattern, amount in zip(patterns, amounts, strict=True):
        add_pattern(pattern, amount + 0.01)
    while remaining.any():
        add_pattern(_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex. Return the basis (one pattern per row) and each pattern's amount.

    Stops within `gap` or one bin of a lower bound, or after `_PIVOTS_PER_SIZE` pivots per size, when gains
    are negligible. Every basis is feasible, so stopping early adds padding but never drops an item.
    """
    # Perturb the demand to avoid ties in the ratio test, which could cause cycling.
    surplus = 1e-3 * np.sqrt(np.linspace(0.1, 1, len(sizes)))
    demand = demand + surplus
    surplus_bins = sizes @ surplus / capacity
    patterns, amounts, inverse = _initial_basis(sizes, demand, capacity)
    prices = inverse.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    pivots_left = _PIVOTS_PER_SIZE * len(sizes)
    while pivots_left:
        candidates = _best_patterns(sizes, prices, capacity)
        candidate_ids, items = np.nonzero(candidates)
        counts = candidates[candidate_ids, items]
        lower_bound = max(
            lower_bound,
            amounts.sum() / np.bincount(candidate_ids, counts * prices[items]).max(),
        )
        if amounts.sum() <= max(
            lower_bound * (1 + gap), np.ceil(lower_bound - surplus_bins)
        ):
            break
        while (
            pivots_left
            and (values := np.bincount(candidate_ids, counts * prices[items])).max()
            > 1 + gap / 2
        ):
            pivots_left -= 1
            entering = candidates[values.argmax()]
            used = np.flatnonzero(entering)
            direction = (inverse[:, used] * entering[used]).sum(axis=1)
            eligible_rows = np.flatnonzero(direction > _EPSILON)
            row = eligible_rows[
                (amounts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step = amounts[row] / direction[row]
            pivot = inverse[row] / direction[row]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot)
            amounts = np.maximum(amounts - step * direction, 0)
            prices += (1 - values.max()) * pivot
            patterns[row], amounts[row], inverse[row] = entering, step, pivot
    return patterns, amounts


def _initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a feasible basis from largest-first patterns, repeating each until one of its sizes is exhausted.

    No later pattern contains that size, so the basis is triangular and can be inverted by substitution.
    `np.linalg.inv` is avoided because it can hang in a process that has started Spark.
    """
    patterns = np.zeros((len(sizes), len(sizes)), np.int64)
    amounts = np.zeros(len(sizes))
    remaining = demand.copy()
    is_active = np.ones(len(sizes), bool)
    inverse = np.zeros(patterns.shape)
    for row in range(len(sizes)):
        patterns[row] = pattern = _greedy_pattern(
            sizes, np.maximum(remaining, 1).astype(np.int64) * is_active, capacity
        )
        used = np.flatnonzero(pattern)
        bottleneck = used[(remaining[used] / pattern[used]).argmin()]
        amounts[row], is_active[bottleneck] = (
            remaining[bottleneck] / pattern[bottleneck],
            False,
        )
        remaining = np.maximum(remaining - amounts[row] * pattern, 0)
        prev_rows = np.flatnonzero(patterns[:row, bottleneck])
        inverse[row] = (
            -(patterns[prev_rows, bottleneck, None] * inverse[prev_rows]).sum(axis=0)
            / pattern[bottleneck]
        )
        inverse[row, bottleneck] = 1 / pattern[bottleneck]
    return patterns, amounts, inverse


def _greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(sizes)
    free_space = capacity
    while (fits := (pattern < available) & (sizes <= free_space)).any():
        item = fits.argmax()
        pattern[item] = min(free_space // sizes[item], available[item])
        free_space -= pattern[item] * sizes[item]
    return pattern


def _best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, using knapsack dynamic programming.

    Each item is tried in quantities of 1, 2, 4 and so on (binary splitting), unless dominated by smaller items.
    """
    value = np.zeros(capacity + 1)
    last_item, last_quantity = np.zeros((2, capacity + 1), np.int64)
    for item in sizes.argsort():
        quantity = 1
        while (weight := quantity * sizes[item]) <= capacity and quantity * prices[
            item
        ] > value[weight]:
            new_value = value[:-weight] + quantity * prices[item]
            (base,) = np.nonzero(new_value > value[weight:])
            (
                value[base + weight],
                last_item[base + weight],
                last_quantity[base + weight],
            ) = (new_value[base], item, quantity)
            quantity *= 2
    counts = np.eye(len(sizes))
    rows = np.arange(len(sizes))
    free_space = capacity - sizes
    while (quantities := last_quantity[free_space]).any():
        counts[rows, last_item[free_space]] += quantities
        free_space = free_space - quantities * sizes[last_item[free_space]]
    return counts
