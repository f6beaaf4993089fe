"""Plan the packing of document chunks into sequences from a histogram of chunk lengths.

This is the linear grouping scheme for bin packing of Fernandez de la Vega and Lueker (1981). Large
chunks are sorted, split into groups of equal cardinality and rounded up to their group's maximum
length. With so few distinct sizes, a linear programme finds the best mix of configurations (Gilmore
and Gomory, 1961). Actual chunks then replace the rounded ones, and small chunks fill the remaining
space by best fit.

Sequences with the same layout are processed together, so the running time and the size of the plan
depend on the capacity and the number of groups, and not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_PIVOTS_PER_SIZE = 40


class Placement(NamedTuple):
    """Equal-length chunks with consecutive ranks, assigned ``per_sequence`` to each sequence."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    first_offset: int
    per_sequence: int


class _Run(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int

    def split(self, size: int) -> tuple["_Run", "_Run"]:
        return self._replace(size=size), _Run(
            self.room, self.first + size, self.size - size
        )


def _pop_longest(length_counts: Counter, n_chunks: int) -> Iterator[tuple[int, int]]:
    """Remove up to ``n_chunks`` of the longest chunks, yielding (length, count) pairs."""
    while n_chunks and length_counts:
        length = max(length_counts)
        count = min(length_counts[length], n_chunks)
        n_chunks -= count
        length_counts[length] -= count
        if not length_counts[length]:
            del length_counts[length]
        yield length, count


def _linear_groups(large_counts: Counter, n_groups: int) -> dict[int, Counter]:
    """Split chunks into equal-count groups keyed by maximum length, merging on equal keys."""
    groups = defaultdict(Counter)
    remaining = large_counts.copy()
    cardinality = -(-large_counts.total() // n_groups)
    while remaining:
        group = dict(_pop_longest(remaining, cardinality))
        groups[max(group)].update(group)
    return groups


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return a count per size. ``sizes`` must ascend."""
    # Prune dominated sizes: those priced no higher than a smaller size.
    candidates = np.flatnonzero(
        np.append(True, prices[1:] > np.maximum.accumulate(prices)[:-1] + 1e-9)
    )
    value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    stride = sizes.min()
    for start in range(stride, capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        residuals = capacities[:, None] - sizes[candidates]
        options = np.where(
            residuals >= 0, value[residuals] + prices[candidates], -np.inf
        )
        choice[capacities], value[capacities] = candidates[
            options.argmax(axis=1)
        ], options.max(axis=1).clip(0)
    configuration = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while value[remaining] > 0:
        configuration[choice[remaining]] += 1
        remaining -= sizes[choice[remaining]]
    return configuration


def _solve_configuration_lp(
    demands: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, float]]:
    """Yield configurations and their fractional counts, minimising the number of sequences.

    Uses the simplex method with column generation. Every basis meets all demands, so reaching the
    pivot limit can waste a little space but never drops a chunk.
    """
    sizes = np.array(sorted(demands), np.int64)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal demands cause degenerate pivots; perturb them slightly to prevent cycling.
    jitter = np.random.default_rng(0).uniform(0.001, 0.01, len(sizes))
    rhs = np.array([demands[size] for size in sizes]) + jitter
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-6:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            np.argmin(inverse[candidates] @ rhs / direction[candidates])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    for configuration, fractional_count in zip(basis, inverse @ rhs, strict=True):
        yield Counter(np.repeat(sizes, configuration).tolist()), fractional_count


class _Packer:
    """Allocates sequences, assigns chunks to them and records the placements."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity, self._n_sequences = capacity, 0
        self._placed: Counter = Counter()
        self._by_room: list[_Run] = []

    def _open(self, size: int) -> _Run:
        self._n_sequences += size
        return _Run(self._capacity, self._n_sequences - size, size)

    def _put(self, run: _Run, length: int, per_sequence: int = 1) -> _Run:
        n_chunks = run.size * per_sequence
        offset = self._capacity - run.room
        rank = self._placed[length]
        self.placements.append(
            Placement(length, rank, n_chunks, run.first, offset, per_sequence)
        )
        self._placed[length] += n_chunks
        return run._replace(room=run.room - length * per_sequence)

    def _shelve(self, *runs: _Run) -> None:
        for run in runs:
            if run.size and run.room:
                insort(self._by_room, run)

    def substitute(self, slots: list[Counter], n_sequences: int) -> None:
        """Allocate sequences for one configuration and fill each slot from its group's chunks."""
        runs = [self._open(n_sequences)]
        for group in slots:
            unfilled, runs = runs, []
            for tail in unfilled:
                for length, count in _pop_longest(group, tail.size):
                    head, tail = tail.split(count)
                    runs.append(self._put(head, length))
        self._shelve(*runs)

    def best_fit(self, length: int, n_chunks: int) -> None:
        """Place each chunk in the fullest sequence it fits, allocating a new one if needed."""
        while n_chunks:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                run = self._by_room.pop(best_index)
            else:
                run = self._open(max(n_chunks // (self._capacity // length), 1))
            per_sequence = min(run.room // length, n_chunks)
            head, tail = run.split(min(n_chunks // per_sequence, run.size))
            self._shelve(self._put(head, length, per_sequence), tail)
            n_chunks -= head.size * per_sequence


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Placement]:
    """Return placements for all chunks, given a histogram of lengths from 1 to ``capacity``.

    Chunks of at most ``small_share`` of the capacity are small. Small and full-length chunks skip
    grouping and are packed by best fit, along with those left over from rounding the LP solution.
    """
    large_counts = Counter(
        {n: c for n, c in histogram.items() if small_share * capacity < n < capacity}
    )
    groups = _linear_groups(+large_counts, n_groups)
    packer = _Packer(capacity)
    demands = {size: group.total() for size, group in groups.items()}
    for configuration, fractional_count in _solve_configuration_lp(demands, capacity):
        available = min(groups[size].total() // n for size, n in configuration.items())
        if (n_sequences := min(math.floor(fractional_count + 0.1), available)) > 0:
            packer.substitute(
                [groups[size] for size in configuration.elements()], n_sequences
            )
    remaining = sum(groups.values(), Counter(histogram) - large_counts)
    for length in sorted(remaining, reverse=True):
        packer.best_fit(length, remaining[length])
    return packer.placements
