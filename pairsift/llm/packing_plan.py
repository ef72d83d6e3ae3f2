"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

Pieces are identified only by their *rank* in descending length order, and sequences with the same
layout are processed as one run. Time and memory thus scale with the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Column generation stops once the sequence count is provably within this gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 200


class Placement(NamedTuple):
    """Maps equal-length pieces from `rank` to sequences from `sequence`, `each` per sequence."""

    rank: int
    length: int
    sequence: int
    offset: int
    each: int


@dataclass(frozen=True)
class PackingPlan:
    n_sequences: int
    placements: np.ndarray

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence index and the offset within that sequence for each rank."""
        indexes = np.searchsorted(self.placements[:, 0], ranks, side="right") - 1
        rank, length, sequence, offset, each = self.placements[indexes].T
        return (
            sequence + (ranks - rank) // each,
            offset + (ranks - rank) % each * length,
        )


def plan_packing(
    counts: dict[int, int], capacity: int, small_shares: Sequence[float], n_groups: int
) -> PackingPlan:
    """Try several small-piece thresholds and return the plan with the fewest sequences."""
    lower_bound = -(-sum(length * n for length, n in counts.items()) // capacity)
    plans = []
    for small_share in small_shares:
        plans.append(linear_grouping(counts, capacity, small_share, n_groups))
        if plans[-1].n_sequences == lower_bound:
            break
    return min(plans, key=lambda plan: plan.n_sequences)


def linear_grouping(
    counts: dict[int, int], capacity: int, small_share: float, n_groups: int
) -> PackingPlan:
    """Build a packing plan for ``counts[length]`` pieces of each length.

    Pieces longer than `small_share` of the capacity are split into `n_groups` equal-sized groups
    and rounded up to their group's maximum length. The cutting-stock problem is solved for the
    rounded sizes, and the actual pieces are substituted back in. Small pieces, and those left over
    from rounding the solution down to integers, are then placed by best fit.
    """
    packer = _Packer(counts, capacity)
    first_large = counts.get(capacity, 0)
    first_small = sum(
        n for length, n in counts.items() if length > small_share * capacity
    )
    n_large = max(first_small - first_large, 0)
    edges = np.unique(
        [first_large + n_large * group // n_groups for group in range(n_groups + 1)]
    )
    next_ranks = edges[:-1].tolist()
    ends = edges[1:].tolist()
    rounded_sizes = packer.length_at(edges[:-1])
    for groups, copies in solve_cutting_stock(rounded_sizes, np.diff(edges), capacity):
        copies = min(
            copies, *((ends[g] - next_ranks[g]) // groups.count(g) for g in groups)
        )
        slots = []
        for group in groups:
            slots.append(next_ranks[group])
            next_ranks[group] += copies
        packer.substitute(slots, copies)
    unplaced = [
        (0, first_large),
        *zip(next_ranks, ends, strict=True),
        (edges[-1], packer.n_pieces),
    ]
    for start, end in unplaced:
        packer.best_fit(start, end)
    placements = np.array(sorted(packer.placements), np.int64).reshape(
        -1, len(Placement._fields)
    )
    return PackingPlan(packer.n_sequences, placements)


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each cutting pattern (groups that fit in one sequence) and its number of copies.

    Solves the LP relaxation by column generation (Gilmore and Gomory, 1961) and rounds down.
    The basis is always feasible, so stopping early only reduces packing efficiency.
    """
    if not len(sizes):
        return
    basis = [[group] for group in range(len(sizes))]
    inverse = np.eye(len(sizes))
    duals = np.ones(len(sizes))
    # Perturb the demands, since equal values cause degenerate pivots that stall the simplex method.
    usage = demands + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    for _ in range(_MAX_PRICING_ROUNDS):
        patterns = _solve_pricing_knapsack(sizes, duals, capacity)
        columns = np.array(
            [np.bincount(p, minlength=len(sizes)) for p in patterns], float
        )
        if (columns @ duals).max() <= 1 + _OPTIMALITY_GAP:
            break
        for _ in patterns:
            gains = columns @ duals - 1
            entering = gains.argmax()
            if gains[entering] <= _OPTIMALITY_GAP:
                break
            direction = inverse[:, patterns[entering]].sum(axis=1)
            eligible = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible[np.argmin(usage[eligible] / direction[eligible])]
            row = inverse[leaving] / direction[leaving]
            step = usage[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(direction)
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], row)
            usage -= step * direction
            duals -= gains[entering] * row
            basis[leaving], inverse[leaving], usage[leaving] = (
                patterns[entering],
                row,
                step,
            )
    for groups, copies in zip(basis, inverse @ demands + _TOLERANCE, strict=True):
        if copies >= 1:
            yield groups, int(copies)


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> list[list[int]]:
    """Solve an unbounded knapsack to find the highest-value pattern containing each group."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for group, size in enumerate(sizes.tolist()):
        for _ in range(capacity // size):
            candidate = value[:-size] + duals[group]
            is_better = candidate > value[size:] + _TOLERANCE
            if not is_better.any():
                break
            value[size:][is_better], choice[size:][is_better] = (
                candidate[is_better],
                group,
            )
    patterns = []
    for group, size in enumerate(sizes):
        pattern, remaining = [group], capacity - size
        while choice[remaining] >= 0:
            pattern.append(int(choice[remaining]))
            remaining -= sizes[choice[remaining]]
        patterns.append(pattern)
    return patterns


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


class _Packer:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.n_pieces = sum(counts.values())
        self.n_sequences = 0
        self.placements: list[Placement] = []
        self._lengths = np.array(sorted(counts, reverse=True), np.int64)
        self._ends = np.cumsum(
            [counts[length] for length in self._lengths], dtype=np.int64
        )
        self._runs: list[_SequenceRun] = []

    def length_at(self, ranks: np.ndarray | int) -> np.ndarray:
        return self._lengths[np.searchsorted(self._ends, ranks, side="right")]

    def substitute(self, slots: list[int], copies: int) -> None:
        """Open `copies` sequences and assign rank ``slot + i`` to the i-th one for each slot."""
        boundaries = {
            edge - slot for slot in slots for edge in self._edges(slot, slot + copies)
        }
        for start, end in pairwise(sorted(boundaries)):
            run = self._open(end - start)
            for slot in slots:
                run = self._place(slot + start, run, each=1)
            insort(self._runs, run)

    def best_fit(self, first_rank: int, end_rank: int) -> None:
        """Place each piece in the rank range into the fullest sequence that can fit it."""
        for rank, end in pairwise(self._edges(first_rank, end_rank)):
            while rank < end:
                length = int(self.length_at(rank))
                best_index = bisect_left(self._runs, (length,))
                if best_index < len(self._runs):
                    run = self._runs.pop(best_index)
                else:
                    run = self._open(max((end - rank) // (self.capacity // length), 1))
                each = min(run.room // length, end - rank)
                count = min(run.count, (end - rank) // each)
                if count < run.count:
                    insort(
                        self._runs,
                        _SequenceRun(run.room, run.first + count, run.count - count),
                    )
                insort(self._runs, self._place(rank, run._replace(count=count), each))
                rank += count * each

    def _edges(self, start: int, end: int) -> list[int]:
        """Return `start`, the intermediate ranks where the piece length changes, and `end`."""
        return [
            start,
            *self._ends[(self._ends > start) & (self._ends < end)].tolist(),
            end,
        ]

    def _open(self, count: int) -> _SequenceRun:
        self.n_sequences += count
        return _SequenceRun(self.capacity, self.n_sequences - count, count)

    def _place(self, rank: int, run: _SequenceRun, each: int) -> _SequenceRun:
        length = int(self.length_at(rank))
        self.placements.append(
            Placement(rank, length, run.first, self.capacity - run.room, each)
        )
        return run._replace(room=run.room - each * length)
