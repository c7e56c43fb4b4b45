"""Bin packing on a histogram of lengths by linear grouping (Fernandez de la Vega and Lueker, 1981).

Identical bins are run-length encoded, so time and memory depend on the capacity and not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_PIVOTS_PER_SIZE = 20
_TOLERANCE = 1e-9


class BinRun(NamedTuple):
    """A run of ``bins`` identical bins, each with ``free`` capacity left and ``contents`` as (length, count) pairs."""

    free: int
    bins: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, num_bins: int, length: int, items_per_bin: int) -> BinRun:
        """Return a run of ``num_bins`` of these bins with ``items_per_bin`` items of ``length`` added to each."""
        return BinRun(
            self.free - length * items_per_bin,
            num_bins,
            (*self.contents, (length, items_per_bin)),
        )


class SlotRange(NamedTuple):
    """Placement of same-length items ranked ``first_rank`` to ``last_rank`` in consecutive bins, ``each`` per bin."""

    length: int
    first_rank: int
    last_rank: int
    each: int
    first_bin: int
    offset: int


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 384,
    small_share: float = 0.4,
) -> list[BinRun]:
    """Compute a bin packing plan from a ``histogram`` of item counts by length.

    Items longer than ``small_share`` of the capacity are split into ``groups`` of equal cardinality and rounded up to
    their group's maximum length. A linear program chooses how many bins use each configuration of the rounded sizes,
    which are then replaced by the actual lengths. The remaining, mostly small, items are added by best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    remaining = Counter(histogram)
    large_items = {
        length: count
        for length, count in remaining.items()
        if small_share * capacity < length < capacity
    }
    queues = _linear_groups(large_items, groups)
    runs = []
    demand = [sum(count for _, count in queue) for queue in queues.values()]
    for sizes, num_bins in _solve_configuration_lp(
        np.array(list(queues), int), np.array(demand, float), capacity
    ):
        filled_runs = [BinRun(capacity, num_bins)]
        for size in sizes:
            filled_runs = [
                part
                for run in filled_runs
                for part in _assign_group_items(run, queues[size], remaining)
            ]
        runs += (run for run in filled_runs if run.contents)
    return _best_fit_decreasing(runs, remaining, capacity)


def assign_slots(runs: list[BinRun]) -> Iterator[SlotRange]:
    """Number the bins from 0 and yield the slot ranges for the items of each length."""
    next_rank, first_bin = Counter(), 0
    for run in runs:
        offset = 0
        for length, n in run.contents:
            yield SlotRange(
                length,
                next_rank[length],
                next_rank[length] + run.bins * n - 1,
                n,
                first_bin,
                offset,
            )
            next_rank[length] += run.bins * n
            offset += length * n
        first_bin += run.bins


def _linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to a queue of its actual (length, count) pairs, longest first."""
    cardinality = -(-sum(histogram.values()) // groups)
    free_slots = 0
    rounded_size = 0
    queues = {}
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                free_slots, rounded_size = cardinality, length
            num_assigned = min(free_slots, count)
            queues.setdefault(rounded_size, deque()).append((length, num_assigned))
            free_slots = free_slots - num_assigned
            count = count - num_assigned
    return queues


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield configurations and their rounded-down bin counts, using simplex with Gilmore-Gomory column generation.

    Every basis meets the demand, so stopping at the pivot limit may use extra bins but never drops an item.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        column = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ column <= 1 + 1e-6:
            break
        direction = inverse @ column
        usage = np.maximum(inverse @ demand, _TOLERANCE)
        leaving_idx = np.argmin(
            np.where(
                direction > _TOLERANCE,
                usage / np.maximum(direction, _TOLERANCE),
                np.inf,
            )
        )
        pivot_row = inverse[leaving_idx] / direction[leaving_idx]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving_idx], basis[leaving_idx] = pivot_row, column
    for column, num_bins in zip(basis, np.floor(inverse @ demand + 1e-6), strict=True):
        if num_bins > 0:
            yield np.repeat(sizes, column).tolist(), int(num_bins)


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return item counts per size for the highest-value bin (an unbounded knapsack, vectorized over capacities)."""
    # Negative capacities index into the second half of the array, which holds -inf.
    value = np.repeat([0, -np.inf], capacity + 1)
    choice = np.zeros(capacity + 1, int)
    stride = sizes.min()
    for start in range(stride, capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        candidates = value[capacities[:, None] - sizes] + dual_prices
        value[capacities], choice[capacities] = np.maximum(
            candidates.max(axis=1), 0
        ), candidates.argmax(axis=1)
    column = np.zeros(len(sizes), int)
    free_capacity = capacity
    while value[free_capacity] > 0:
        column[choice[free_capacity]] += 1
        free_capacity -= sizes[choice[free_capacity]]
    return column


def _assign_group_items(
    run: BinRun, queue: deque[tuple[int, int]], remaining: Counter
) -> Iterator[BinRun]:
    """Assign the next item in a group's queue to each bin of a run, decrementing ``remaining`` in place."""
    num_bins = run.bins
    while num_bins and queue:
        length, count = queue.popleft()
        num_assigned = min(num_bins, count)
        if num_assigned < count:
            queue.appendleft((length, count - num_assigned))
        num_bins, remaining[length] = (
            num_bins - num_assigned,
            remaining[length] - num_assigned,
        )
        yield run.adding(num_assigned, length, 1)
    if num_bins:
        yield run._replace(bins=num_bins)


def _best_fit_decreasing(
    runs: list[BinRun], histogram: Mapping[int, int], capacity: int
) -> list[BinRun]:
    """Place each item, longest first, in the fullest bin it fits in, opening a new bin if there is none."""
    runs = sorted(runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            idx = bisect_left(runs, length, key=lambda run: run.free)
            run = runs.pop(idx) if idx < len(runs) else BinRun(capacity, count)
            # The chosen bin remains the best fit for this length until no more items fit.
            items_per_bin = min(run.free // length, count)
            num_bins = min(run.bins, count // items_per_bin)
            insort(runs, run.adding(num_bins, length, items_per_bin))
            if run.contents and num_bins < run.bins:
                insort(runs, run._replace(bins=run.bins - num_bins))
            count -= num_bins * items_per_bin
    return runs
