"""Plan a bin packing from a histogram of item lengths, using linear grouping.

Follows Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved within 1 + epsilon in Linear
Time" (1981). Identically packed sequences are processed as a single run, so runtime and plan size
depend on the capacity and the number of groups, but not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The capacity is discretised into at most this many steps when optimising configurations.
_GRID_SIZE = 1024
_PIVOTS_PER_SIZE = 20
_TOLERANCE = 1e-7


class Placement(NamedTuple):
    """Assigns ``count`` equal-length items, starting at ``first_rank``, to consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 2048,
    small_share: float = 0.25,
) -> list[Placement]:
    """Return placements for all items in a histogram of lengths (1 to ``capacity``) to counts.

    Items of up to ``small_share`` of the capacity are small. The rest are sorted by descending
    length, split into ``groups`` equal-sized groups and rounded up to their group's maximum length.
    The configuration LP is solved for the rounded sizes and its slots are filled with the actual
    items. Best fit then places the small items, any left over by rounding, and any too long to
    share a sequence with another large item.
    """
    packer = _Packer(histogram, capacity)
    small_limit = capacity * small_share
    large_items = {
        length: histogram[length]
        for length in histogram
        if small_limit < length < capacity - small_limit
    }
    grid_size = min(capacity, _GRID_SIZE)
    items_by_size: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
    for max_length, length, count in _linear_groups(large_items, groups):
        items_by_size[-(-max_length * grid_size // capacity)].append((length, count))
    size_groups = list(items_by_size.values())
    demands = np.array(
        [sum(count for _, count in group) for group in size_groups], float
    )
    for slots, copies in _solve_configuration_lp(
        np.array(list(items_by_size), int), demands, grid_size
    ):
        packer.substitute([size_groups[group_idx] for group_idx in slots], copies)
    packer.best_fit_rest()
    return packer.placements


def _linear_groups(
    histogram: Mapping[int, int], groups: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (group maximum length, item length, item count) in descending order of length."""
    group_size = -(-sum(histogram.values()) // groups)
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                max_length, free_slots = length, group_size
            n_assigned = min(count, free_slots)
            yield max_length, length, n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the group indices and integer copy count of each configuration in the LP solution.

    Uses the simplex method with Gilmore-Gomory column generation. Every intermediate basis meets
    all demands, so hitting the pivot limit may use extra sequences but never drops an item.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    copies = demands / (capacity // sizes)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        used_sizes = np.flatnonzero(entering)
        direction = (basis_inv[:, used_sizes] * entering[used_sizes]).sum(axis=1)
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            np.argmin((copies[candidates] + _TOLERANCE) / direction[candidates])
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = copies[leaving] / direction[leaving]
        changed_rows = np.flatnonzero(direction)
        basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        copies = np.maximum(copies - direction * step, 0)
        basis[leaving], basis_inv[leaving], copies[leaving] = entering, pivot_row, step
    for counts, n_copies in zip(basis, (copies + 1e-4).astype(int).tolist()):
        if n_copies:
            yield np.repeat(np.arange(len(sizes)), counts), n_copies


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the optimal item count for each size."""
    # Negative remaining capacities wrap around to the -inf entries, ruling out oversized items.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_item = np.zeros(capacity + 1, int)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        candidates = best_value[capacities[:, None] - sizes] + values
        last_item[capacities] = candidates.argmax(axis=1)
        best_value[capacities] = np.maximum(
            candidates[capacities - start, last_item[capacities]], 0
        )
    counts = np.zeros(len(sizes), int)
    remaining = capacity
    while best_value[remaining] > 0:
        counts[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return counts


class _Packer:
    """Tracks the open sequences, sorted by remaining capacity, and the unplaced items."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter[int] = Counter()
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def substitute(self, slots: list[deque[tuple[int, int]]], copies: int) -> None:
        """Open copies of a configuration, and fill each slot with the next items of its group."""
        runs = [self._open(copies)]
        for group in slots:
            pending_runs, runs = runs, []
            while pending_runs and group:
                run, (length, count) = pending_runs.pop(), group.popleft()
                n_assigned = min(run.count, count)
                filled_run, *remainder = self._place(run, length, n_assigned, 1)
                runs.append(filled_run)
                pending_runs += remainder
                if count > n_assigned:
                    group.appendleft((length, count - n_assigned))
            runs += pending_runs
        self._shelve(runs)

    def best_fit_rest(self) -> None:
        """Place the remaining items using best-fit decreasing."""
        for length in sorted(self._histogram, reverse=True):
            while n_unplaced := self._histogram[length] - self._placed[length]:
                best_fit_idx = bisect_left(self._runs, (length,))
                if best_fit_idx < len(self._runs):
                    run = self._runs.pop(best_fit_idx)
                else:
                    run = self._open(max(n_unplaced // (self._capacity // length), 1))
                per_sequence = min(run.room // length, n_unplaced)
                self._shelve(
                    self._place(
                        run,
                        length,
                        min(run.count, n_unplaced // per_sequence),
                        per_sequence,
                    )
                )

    def _open(self, count: int) -> _SequenceRun:
        self._opened += count
        return _SequenceRun(self._capacity, self._opened - count, count)

    def _place(
        self, run: _SequenceRun, length: int, n_sequences: int, per_sequence: int
    ) -> list[_SequenceRun]:
        """Add items to the first ``n_sequences`` of a run. Return that part and any remainder."""
        offset = self._capacity - run.room
        count = n_sequences * per_sequence
        rank = self._placed[length]
        self.placements.append(
            Placement(length, rank, count, run.first, per_sequence, offset)
        )
        self._placed[length] += count
        filled_run = _SequenceRun(
            run.room - per_sequence * length, run.first, n_sequences
        )
        remainder = _SequenceRun(
            run.room, run.first + n_sequences, run.count - n_sequences
        )
        return [filled_run, remainder] if remainder.count else [filled_run]

    def _shelve(self, runs: list[_SequenceRun]) -> None:
        for run in runs:
            insort(self._runs, run)
