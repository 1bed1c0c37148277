"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed on a histogram of lengths.

The histogram has one entry per length, and sequences with identical layouts are run-length encoded. Running time and
plan size are therefore bounded by the sequence capacity, regardless of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# A piece is small if it takes at most this fraction of the sequence capacity.
SMALL_PIECE_FRACTION = 1 / 4
# Column generation stops within this relative gap of the optimal sequence count for the rounded lengths.
_TOLERANCE = 1e-4


class Slot(NamedTuple):
    """Placement of equal-length ``pieces`` from ``first_rank`` on, ``per_sequence`` back to back from ``offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _Run(NamedTuple):
    """A range of consecutive sequences with the same layout."""

    room: int
    first: int
    count: int

    def split(self, count: int) -> tuple["_Run", "_Run"]:
        return _Run(self.room, self.first, count), _Run(
            self.room, self.first + count, self.count - count
        )


def plan_slots(
    histogram: Mapping[int, int], capacity: int, num_groups: int
) -> list[Slot]:
    """Assign every piece to a slot. Ranks within each length and sequence numbers are zero-based.

    Large pieces are split into ``num_groups`` equal-count groups and rounded up to each group's maximum length. A
    linear program packs the rounded sizes, actual lengths are substituted back, and the remaining pieces are placed
    by best fit. Pieces that leave space only for small ones skip the linear program and are also placed by best fit.
    """
    cutoff = int(capacity * SMALL_PIECE_FRACTION)
    by_size = linear_groups(
        {n: count for n, count in histogram.items() if cutoff < n < capacity - cutoff},
        num_groups,
    )
    sizes = np.array(sorted(by_size), int)
    sequences = _OpenSequences(capacity)
    for pattern, count in solve_cutting_stock(
        sizes, np.array([by_size[n].total() for n in sizes]), capacity
    ):
        sequences.substitute(
            [by_size[size] for size in sizes.repeat(pattern)[::-1]], count
        )
    for length in sorted(histogram, reverse=True):
        sequences.best_fit(length, histogram[length] - sequences.placed[length])
    return sequences.slots


def linear_groups(histogram: Mapping[int, int], num_groups: int) -> dict[int, Counter]:
    """Split pieces into equal-count groups, longest first, and return their histograms keyed by maximum length."""
    per_group = -(-sum(histogram.values()) // num_groups)
    by_size = {}
    free_slots = 0
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            if not free_slots:
                group = by_size.setdefault(length, Counter())
                free_slots = per_group
            assigned = min(remaining, free_slots)
            group[length] += assigned
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return by_size


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return packing patterns (piece counts per size) and the number of sequences to build from each.

    Solves the cutting-stock LP with the simplex method, generating columns from a knapsack subproblem (Gilmore and
    Gomory, 1961). Counts are rounded down, which leaves less than one sequence of unassigned pieces per size.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to prevent cycling, since equal demands would make most pivots degenerate.
    counts = inverse @ (
        demands * (1 + np.random.default_rng(0).uniform(1e-8, 1e-6, len(sizes)))
    )
    while True:
        prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        if (candidates @ prices).max() <= 1 + _TOLERANCE:
            return [
                (pattern, int(count))
                for pattern, count in zip(basis, counts, strict=True)
                if count >= 1
            ]
        while (values := candidates @ prices).max() > 1 + _TOLERANCE:
            entering = candidates[values.argmax()]
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                (counts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = counts[leaving] / direction[leaving]
            nonzero = np.abs(direction) > 1e-12
            inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
            counts -= direction * step
            prices -= (values.max() - 1) * pivot_row
            basis[leaving], inverse[leaving], counts[leaving] = (
                entering,
                pivot_row,
                step,
            )


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value pattern that contains it. ``sizes`` must be sorted ascending."""
    best_value = np.zeros(capacity + 1)
    best_item = np.zeros(capacity + 1, int)
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities], best_item[capacities] = values.max(axis=1).clip(
            0
        ), values.argmax(axis=1)
    patterns = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(rows := np.flatnonzero(best_value[capacities] > 0)):
        patterns[rows, best_item[capacities[rows]]] += 1
        capacities[rows] -= sizes[best_item[capacities[rows]]]
    return patterns


class _OpenSequences:
    """Tracks open sequences, as runs sorted by remaining capacity, and the slots assigned to them."""

    def __init__(self, capacity: int):
        self.slots: list[Slot] = []
        self.placed: Counter = Counter()
        self._capacity, self._opened = capacity, 0
        self._runs: list[_Run] = []

    def substitute(self, pattern_groups: list[Counter], count: int) -> None:
        """Open sequences and fill each with the longest remaining piece from every group in the pattern."""
        occurrences = Counter(map(id, pattern_groups))
        runs = [
            self._open(
                min(
                    count,
                    *(
                        group.total() // occurrences[id(group)]
                        for group in pattern_groups
                    ),
                )
            )
        ]
        for group in pattern_groups:
            pending, runs = runs, []
            for run in pending:
                while run.count:
                    length = max(+group)
                    assigned, run = run.split(min(run.count, group[length]))
                    group[length] -= assigned.count
                    runs.append(self._put(assigned, length, 1))
        for run in runs:
            insort(self._runs, run)

    def best_fit(self, length: int, num_pieces: int) -> None:
        """Place each piece in the fullest sequence that fits it, opening a new sequence if none does."""
        while num_pieces:
            index = bisect_left(self._runs, (length,))
            sequences_needed = -(-num_pieces // (self._capacity // length))
            run = (
                self._runs.pop(index)
                if index < len(self._runs)
                else self._open(sequences_needed)
            )
            per_sequence = min(run.room // length, num_pieces)
            assigned, remainder = run.split(min(run.count, num_pieces // per_sequence))
            num_pieces -= assigned.count * per_sequence
            insort(self._runs, self._put(assigned, length, per_sequence))
            if remainder.count:
                insort(self._runs, remainder)

    def _open(self, count: int) -> _Run:
        self._opened += count
        return _Run(self._capacity, self._opened - count, count)

    def _put(self, run: _Run, length: int, per_sequence: int) -> _Run:
        pieces = run.count * per_sequence
        self.slots.append(
            Slot(
                length,
                self.placed[length],
                pieces,
                run.first,
                per_sequence,
                self._capacity - run.room,
            )
        )
        self.placed[length] += pieces
        return run._replace(room=run.room - length * per_sequence)
