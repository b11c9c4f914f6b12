"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981).

Large lengths are rounded up to a few sizes, and a linear programme finds the best sequence configurations for those
sizes. The actual items are then assigned to the resulting slots, and small items fill the gaps using best fit.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np

# Column generation stops once no configuration can reduce the sequence count by more than this fraction.
_TOLERANCE = 1e-3
_EPSILON = 1e-9


class _SortedMultimap:
    """A multimap with sorted integer keys that supports popping a value by floor or ceiling key."""

    def __init__(self) -> None:
        self._numbers: list[int] = []
        self._things: dict[int, list[int]] = defaultdict(list)

    def put(self, key: int, value: int) -> None:
        if not self._things[key]:
            insort(self._numbers, key)
        self._things[key].append(value)

    def take_at_most(self, limit: int) -> int | None:
        return self._take(bisect_right(self._numbers, limit) - 1)

    def take_at_least(self, limit: int) -> int | None:
        return self._take(bisect_left(self._numbers, limit))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._numbers):
            return None
        values = self._things[self._numbers[index]]
        if len(values) == 1:
            del self._numbers[index]
        return values.pop()


def pack_lengths(
    lengths: np.ndarray, capacity: int, large_fraction: float, n_groups: int
) -> list[list[int]]:
    """Pack items into sequences of at most ``capacity``, returned as lists of indices into ``lengths``.

    Lengths above ``large_fraction`` of the capacity are considered large and are rounded up within ``n_groups`` groups.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    large = longest_first[lengths[longest_first] > large_fraction * capacity]
    sequences = []
    if len(large):
        sizes, demands = round_up_lengths(lengths[large], n_groups)
        sequences = _fill_configurations(
            solve_cutting_stock(sizes, demands, capacity),
            large,
            lengths.tolist(),
            capacity,
        )
    packed = [item for sequence in sequences for item in sequence]
    return _pack_best_fit(
        sequences,
        longest_first[~np.isin(longest_first, packed)],
        lengths.tolist(),
        capacity,
    )


def round_up_lengths(
    lengths_desc: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split descending lengths into equal groups, round up to each group's maximum, and return the sizes and counts."""
    groups = np.array_split(lengths_desc, min(n_groups, len(lengths_desc)))
    return np.unique(
        np.concatenate([np.full(len(group), group[0]) for group in groups]),
        return_counts=True,
    )


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[list[int]]:
    """Return the sizes in each sequence of a near-optimal packing, longest first. Fractional sequences are dropped.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961): a knapsack subproblem finds the most
    valuable configuration at the current dual prices.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly to prevent cycling.
    perturbed_demands = demands + np.random.default_rng(0).uniform(0, 1e-5, len(sizes))
    while True:
        dual_prices = basis_inv.sum(axis=0)
        configuration = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ configuration <= 1 + _TOLERANCE:
            break
        direction = basis_inv @ configuration
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[
            np.argmin(
                (basis_inv @ perturbed_demands)[candidates] / direction[candidates]
            )
        ]
        basis[:, leaving] = configuration
        basis_inv = np.linalg.inv(basis)
    multiplicities = np.floor(basis_inv @ demands + 1e-3).astype(int)
    return [
        np.repeat(sizes, counts)[::-1].tolist()
        for counts, n in zip(basis.T, multiplicities)
        for _ in range(n)
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the count of each size. ``sizes`` must be ascending."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(residuals >= 0, best_value[residuals] + prices, 0)
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    counts = np.zeros(len(sizes), int)
    remaining = capacity
    while last_item[remaining] >= 0:
        counts[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return counts


def _fill_configurations(
    configurations: list[list[int]],
    large_items: np.ndarray,
    lengths: list[int],
    capacity: int,
) -> list[list[int]]:
    """Fill each slot with the longest item that fits its size plus any slack, recovering capacity lost to rounding."""
    unassigned = _SortedMultimap()
    for item in large_items[::-1].tolist():
        unassigned.put(lengths[item], item)
    sequences = []
    for sizes in configurations:
        sequence, available = [], capacity - sum(sizes)
        for size in sizes:
            available += size
            if (item := unassigned.take_at_most(available)) is not None:
                sequence.append(item)
                available -= lengths[item]
        if sequence:
            sequences.append(sequence)
    return sequences


def _pack_best_fit(
    sequences: list[list[int]], items: np.ndarray, lengths: list[int], capacity: int
) -> list[list[int]]:
    """Add each item to the sequence where it leaves the least free capacity, or to a new sequence if none fits."""
    remaining = [
        capacity - sum(lengths[item] for item in sequence) for sequence in sequences
    ]
    by_free_space = _SortedMultimap()
    for index, free_space in enumerate(remaining):
        by_free_space.put(free_space, index)
    for item in items.tolist():
        if (index := by_free_space.take_at_least(lengths[item])) is None:
            index = len(sequences)
            sequences.append([])
            remaining.append(capacity)
        sequences[index].append(item)
        remaining[index] -= lengths[item]
        by_free_space.put(remaining[index], index)
    return sequences
