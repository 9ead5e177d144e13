"""Plan sequence packing from the length histogram alone, regardless of the number of pieces.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021): enumerate
patterns of up to three lengths that fill a sequence exactly, fit each pattern's repeat count by
non-negative least squares, and round. Remaining pieces are packed with best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TRIPLES_PER_LENGTH = 12
_NUM_FIT_ITERATIONS = 600


class Slot(NamedTuple):
    """Space allocated to ``pieces`` pieces of the same ``length`` in consecutive sequences.

    Starting at ``first_sequence``, each sequence holds ``per_sequence`` of them from ``offset``.
    """

    length: int
    pieces: int
    first_sequence: int
    offset: int
    per_sequence: int


def plan_slots(histogram: np.ndarray) -> list[Slot]:
    """Pack ``histogram[n]`` pieces of each length ``n`` into sequences of ``len(histogram) - 1``."""
    patterns = enumerate_patterns(histogram)
    pattern_counts = fit_pattern_counts(patterns, histogram)
    remaining = histogram.tolist()
    slots = []
    num_sequences = 0
    # Allocate the integer part of each count first, then round up while enough pieces remain.
    integer_counts = [
        (i, int(pattern_counts[i])) for i in np.flatnonzero(pattern_counts >= 1)
    ]
    rounded_up = [
        (i, 1)
        for i in np.argsort(-(pattern_counts % 1), kind="stable")
        if pattern_counts[i] % 1 >= 0.5
    ]
    for pattern_idx, target_count in integer_counts + rounded_up:
        length_counts = Counter(filter(None, patterns[pattern_idx].tolist()))
        count = min(
            target_count,
            *(
                remaining[n] // per_sequence
                for n, per_sequence in length_counts.items()
            ),
        )
        offset = 0
        for length, per_sequence in length_counts.items() if count else ():
            slots.append(
                Slot(length, count * per_sequence, num_sequences, offset, per_sequence)
            )
            remaining[length] -= count * per_sequence
            offset += length * per_sequence
        num_sequences += count
    return sorted([*slots, *_best_fit_decreasing(remaining, num_sequences)])


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return descending triples of observed lengths (zero-padded) that fill a sequence exactly.

    All singles and pairs are included. The number of triples is quadratic in the capacity, so they
    are subsampled evenly for each longest length.
    """
    capacity = len(histogram) - 1
    is_usable = np.append(True, histogram[1:] > 0)
    patterns = [np.zeros((0, 3), np.int64)]
    for longest in np.flatnonzero(histogram)[::-1]:
        remainder = capacity - longest
        shortest = np.arange(max(0, remainder - longest), remainder // 2 + 1)
        shortest = shortest[is_usable[shortest] & is_usable[remainder - shortest]]
        stride = max(1, len(shortest) // _TRIPLES_PER_LENGTH)
        shortest = np.union1d(shortest[:1], shortest[longest % stride :: stride])
        patterns.append(
            np.column_stack(
                [np.full_like(shortest, longest), remainder - shortest, shortest]
            )
        )
    return np.concatenate(patterns)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each pattern's repeat count to the histogram by weighted non-negative least squares.

    Long pieces get more weight because they are harder to pack afterwards. The solver is accelerated
    projected gradient descent, with each pattern's step size bounded by its Hessian row sum.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2

    def to_histogram(counts: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), counts.repeat(3), len(histogram))

    def weighted_sum_per_pattern(per_length: np.ndarray) -> np.ndarray:
        return (weights * per_length)[patterns] @ np.ones(3)

    curvature = weighted_sum_per_pattern(to_histogram(np.ones(len(patterns))))
    counts = lookahead = np.zeros(len(patterns))
    for step in range(_NUM_FIT_ITERATIONS):
        updated = np.maximum(
            lookahead
            - weighted_sum_per_pattern(to_histogram(lookahead) - histogram) / curvature,
            0,
        )
        counts, lookahead = updated, updated + step / (step + 3) * (updated - counts)
    return counts


def _best_fit_decreasing(histogram: list[int], next_sequence: int) -> Iterator[Slot]:
    """Pack with best-fit decreasing, operating on runs of sequences with equal free space."""
    capacity = len(histogram) - 1
    runs = [(capacity, next_sequence, sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, first_sequence, run_length = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_used = min(run_length, remaining // per_sequence)
            yield Slot(
                length,
                num_used * per_sequence,
                first_sequence,
                capacity - free_space,
                per_sequence,
            )
            remaining -= num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, num_used))
            if num_used < run_length:
                insort(
                    runs, (free_space, first_sequence + num_used, run_length - num_used)
                )
