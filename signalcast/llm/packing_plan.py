"""Bin packing by linear grouping, based on Fernandez de la Vega and Lueker (1981).

All functions operate on the length histogram and on runs of identically packed sequences, so time and memory
scale with the sequence capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

MAX_PIVOTS_PER_SIZE = 30
EPSILON = 1e-9


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences: ``contents`` as (length, multiplicity) pairs, and ``room`` unused tokens."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()


def group_linearly(
    histogram: np.ndarray, shortest: int, n_groups: int
) -> dict[int, deque[list[int]]]:
    """Partition pieces of at least ``shortest`` tokens into equal-count groups, in descending length order.

    Returns a mapping from each rounded size (a group's maximum length) to the [length, count] entries rounded up
    to it. No rounding is needed if there are at most ``n_groups`` distinct lengths.
    """
    lengths = (shortest + np.flatnonzero(histogram[shortest:])).tolist()[::-1]
    if len(lengths) <= n_groups:
        return {length: deque([[length, int(histogram[length])]]) for length in lengths}
    group_size = -(-int(histogram[shortest:].sum()) // n_groups)
    groups: dict[int, deque[list[int]]] = {}
    free_slots = 0
    for length in lengths:
        remaining = int(histogram[length])
        while remaining:
            if not free_slots:
                members = groups.setdefault(length, deque())
                free_slots = group_size
            n_assigned = min(remaining, free_slots)
            members.append([length, n_assigned])
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack, returning the piece count per size that maximizes a sequence's total price."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in np.argsort(sizes):
        size, price = sizes[index], prices[index]
        if price <= best_value[size] + EPSILON:
            continue
        for start in range(size, capacity + 1, size):
            span = slice(start, min(start + size, capacity + 1))
            candidate_value = best_value[span.start - size : span.stop - size] + price
            last_item[span][candidate_value > best_value[span]] = index
            np.maximum(best_value[span], candidate_value, out=best_value[span])
    configuration = np.zeros(len(sizes), np.int64)
    while last_item[capacity] >= 0:
        configuration[last_item[capacity]] += 1
        capacity -= sizes[last_item[capacity]]
    return configuration


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (one per row) and fractional counts that cover ``demands`` with the fewest sequences.

    Uses the simplex method with column generation and knapsack pricing (Gilmore and Gomory, 1961).
    """
    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    demand_fractions = demands / demands.sum()
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + EPSILON:
            break
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > EPSILON)
        leaving = candidate_rows[
            np.argmin(
                (basis_inverse[candidate_rows] @ demand_fractions)
                / direction[candidate_rows]
            )
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], configurations[leaving] = pivot_row, entering
    return configurations, np.maximum(basis_inverse @ demands, 0)


def _substitute_pieces(
    pattern: Pattern, members: deque[list[int]]
) -> Iterator[Pattern]:
    """Assign one of a group's unrounded pieces to each sequence, splitting the pattern where the length changes."""
    remaining = pattern.count
    while remaining and members:
        length, available = members[0]
        n_assigned = min(remaining, available)
        yield Pattern(
            pattern.room - length, n_assigned, (*pattern.contents, (length, 1))
        )
        remaining, members[0][1] = remaining - n_assigned, available - n_assigned
        if n_assigned == available:
            members.popleft()
    if remaining and pattern.contents:
        yield pattern._replace(count=remaining)


def _pack_large(histogram: np.ndarray, shortest: int, n_groups: int) -> list[Pattern]:
    capacity = len(histogram) - 1
    groups = group_linearly(histogram[:-1], shortest, n_groups)
    if not groups:
        return []
    sizes = np.array(list(groups))
    demands = np.array(
        [sum(count for _, count in members) for members in groups.values()]
    )
    packed = []
    for configuration, fractional_count in zip(
        *optimise_configurations(sizes, demands, capacity)
    ):
        patterns = [Pattern(capacity, int(fractional_count + 1e-6))]
        for size in np.repeat(sizes, configuration):
            patterns = [
                part
                for pattern in patterns
                for part in _substitute_pieces(pattern, groups[size])
            ]
        packed += patterns
    return packed


def best_fit(patterns: Sequence[Pattern], histogram: np.ndarray) -> list[Pattern]:
    """Pack the pieces not yet in ``patterns`` using best-fit decreasing."""
    capacity = len(histogram) - 1
    unassigned = histogram.tolist()
    by_free_space = sorted(patterns)
    for pattern in patterns:
        for length, multiplicity in pattern.contents:
            unassigned[length] -= multiplicity * pattern.count
    for length in range(capacity, 0, -1):
        while remaining := unassigned[length]:
            index = bisect_left(by_free_space, (length,))
            free_space, count, contents = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else Pattern(capacity, remaining)
            )
            multiplicity = min(free_space // length, remaining)
            n_used = min(count, remaining // multiplicity)
            insort(
                by_free_space,
                Pattern(
                    free_space - multiplicity * length,
                    n_used,
                    (*contents, (length, multiplicity)),
                ),
            )
            if contents and n_used < count:
                insort(by_free_space, Pattern(free_space, count - n_used, contents))
            unassigned[length] -= n_used * multiplicity
    return by_free_space


def plan_packing(
    histogram: np.ndarray, large_shares: Sequence[float], n_groups: int
) -> list[Pattern]:
    """Return patterns containing exactly ``histogram[length]`` pieces of each length. The last index is the capacity.

    A piece is large if it exceeds a given fraction of the capacity. The best fraction depends on the length
    distribution, so each value in ``large_shares`` is tried. Full-capacity pieces, and those left over after
    rounding down the fractional solution, are packed with the small pieces.
    """
    capacity = len(histogram) - 1
    large_piece_plans = (
        _pack_large(histogram, int(fraction * capacity) + 1, n_groups)
        for fraction in large_shares
    )
    plans = (best_fit(patterns, histogram) for patterns in large_piece_plans)
    return min(plans, key=lambda patterns: sum(pattern.count for pattern in patterns))
