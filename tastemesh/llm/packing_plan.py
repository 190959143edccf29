"""Plan sequence packing from the length histogram alone (after Krell et al., 2021).

A pattern is a combination of up to three lengths that fills a sequence exactly. Non-negative least
squares finds how often to repeat each pattern so that the lengths used match the histogram. These
counts are rounded, and the remaining pieces are packed using best-fit decreasing. There are about
``capacity ** 2 / 12`` patterns, regardless of the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_ROUNDS = 30
_STEPS_PER_ROUND = 100

# A pattern can enter the active set only if its summed residual, in pieces, exceeds this threshold.
_MIN_GAIN = 0.05


class Run(NamedTuple):
    """Adjacent slots for pieces of one length, starting at ``offset`` in consecutive sequences.

    Pieces of that length are assigned in rank order, starting from ``first_rank``.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    offset: int
    per_sequence: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_sequences(histogram: np.ndarray) -> list[Run]:
    """Allocate one slot per piece. ``histogram`` counts pieces by length, from 0 to the capacity."""
    patterns = enumerate_full_patterns(histogram)
    counts = fit_pattern_counts(patterns, histogram)
    builder = _PlanBuilder(histogram)
    active = np.flatnonzero(counts)
    for index in active:
        builder.repeat(patterns[index], int(counts[index]))
    # Round counts up, largest fractional part first, while enough pieces remain.
    for index in active[np.argsort(-(counts[active] % 1), kind="stable")]:
        builder.repeat(patterns[index], 1)
    for length in range(len(histogram) - 1, 0, -1):
        builder.fit_best(length)
    return builder.runs


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all sorted triples of observed lengths that fill a sequence. 0 marks an unused slot."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present).astype(np.int32)
    patterns = []
    for shortest in lengths[3 * lengths <= capacity]:
        middle = lengths[(lengths >= shortest) & (shortest + 2 * lengths <= capacity)]
        longest = capacity - shortest - middle
        triples = np.column_stack(np.broadcast_arrays(shortest, middle, longest))
        patterns.append(triples[is_present[longest]])
    return np.concatenate(patterns)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern counts that minimize the squared error against the histogram.

    This is an active-set method. Each round adds the pattern with the steepest gradient for every
    length, solves for the active patterns and drops those that end at zero. Few patterns stay
    active, so the rounding error is small.
    """
    counts = np.zeros(len(patterns))
    for _ in range(_ROUNDS):
        active = np.flatnonzero(counts)
        gains = _histogram_residual(patterns[active], counts[active], histogram)[
            patterns
        ].sum(1)
        candidates = np.flatnonzero(gains > _MIN_GAIN)
        if not len(candidates):
            break
        for lengths in patterns[candidates].T:
            max_gains = np.zeros(len(histogram))
            best_patterns = np.full(len(histogram), -1)
            np.maximum.at(max_gains, lengths, gains[candidates])
            is_best = gains[candidates] == max_gains[lengths]
            best_patterns[lengths[is_best]] = candidates[is_best]
            active = np.union1d(active, best_patterns[best_patterns >= 0])
        counts[active] = _projected_gradient_descent(
            patterns[active], counts[active], histogram
        )
    return counts


def _histogram_residual(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), counts.repeat(3), len(histogram)
    )
    residual[0] = 0
    return residual


def _projected_gradient_descent(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent with a safe step size for each pattern."""
    occurrences = np.bincount(patterns.ravel(), minlength=len(histogram))
    occurrences[0] = 0
    step_sizes = 1 / occurrences[patterns].sum(1)
    lookahead = counts
    for iteration in range(_STEPS_PER_ROUND):
        gradient = _histogram_residual(patterns, lookahead, histogram)[patterns].sum(1)
        prev_counts = counts
        counts = np.maximum(lookahead + step_sizes * gradient, 0)
        lookahead = counts + iteration / (iteration + 3) * (counts - prev_counts)
    return counts


class _PlanBuilder:
    """Tracks the planned runs, unassigned pieces and sequences with remaining capacity."""

    def __init__(self, histogram: np.ndarray):
        self.runs: list[Run] = []
        self._capacity = len(histogram) - 1
        self._totals = histogram.tolist()
        self._left = list(self._totals)
        self._with_room: list[_SequenceRange] = []
        self._opened = 0

    def repeat(self, pattern: np.ndarray, count: int) -> None:
        """Fill up to ``count`` new sequences with a pattern."""
        length_counts = Counter(length for length in pattern.tolist() if length)
        count = min(
            count,
            *(
                self._left[length] // per_sequence
                for length, per_sequence in length_counts.items()
            ),
        )
        if count:
            seq_range = self._open(count)
            for length, per_sequence in length_counts.items():
                seq_range = self._fill(seq_range, length, per_sequence)

    def fit_best(self, length: int) -> None:
        """Pack the remaining pieces of this length by best fit, leaving the least free capacity."""
        while remaining := self._left[length]:
            best_fit_idx = bisect_left(self._with_room, (length,))
            if best_fit_idx < len(self._with_room):
                seq_range = self._with_room.pop(best_fit_idx)
            else:
                seq_range = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(remaining, seq_range.room // length)
            num_filled = min(seq_range.sequences, remaining // per_sequence)
            filled = self._fill(
                seq_range._replace(sequences=num_filled), length, per_sequence
            )
            unchanged = _SequenceRange(
                seq_range.room,
                seq_range.first + num_filled,
                seq_range.sequences - num_filled,
            )
            for subrange in (filled, unchanged):
                if subrange.room and subrange.sequences:
                    insort(self._with_room, subrange)

    def _open(self, num_sequences: int) -> _SequenceRange:
        self._opened += num_sequences
        return _SequenceRange(
            self._capacity, self._opened - num_sequences, num_sequences
        )

    def _fill(
        self, seq_range: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        first_rank = self._totals[length] - self._left[length]
        offset = self._capacity - seq_range.room
        self.runs.append(
            Run(
                length,
                first_rank,
                seq_range.first,
                seq_range.sequences,
                offset,
                per_sequence,
            )
        )
        self._left[length] -= per_sequence * seq_range.sequences
        return seq_range._replace(room=seq_range.room - per_sequence * length)
