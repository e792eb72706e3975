"""Bin-packing planner that assigns piece lengths to sequences using only the length histogram.

Identical sequences are planned as one pattern, so run time and plan size depend on the sequence
capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

# The piece lengths in a sequence, and the number of sequences with those lengths.
PackingPattern = tuple[tuple[int, ...], int]

# Long pieces are hardest to place, so each pass packs those above the next fraction of capacity.
_PASS_THRESHOLDS = (3 / 4, 1 / 2, 1 / 3, 0)
# Gaps up to this fraction of capacity are not worth the short pieces an exact fill would consume.
_TIGHT_FIT_TOLERANCE = 1 / 32


class _ComplementIndex:
    """Hash index from a target sum to combinations of one, two or three available lengths.

    Entries are computed lazily. Available counts only decrease, so a cached entry never misses a
    valid combination.
    """

    def __init__(self, length_counts: np.ndarray):
        self.stock = length_counts
        self.entries: dict[tuple[int, int], np.ndarray] = {}

    def of(self, gap: int, size: int) -> np.ndarray:
        """Return combinations of ``size`` lengths summing to ``gap``, one per row, shortest first."""
        if (gap, size) not in self.entries:
            self.entries[gap, size] = self._combine(gap, size)
        cached = self.entries[gap, size]
        self.entries[gap, size] = cached[self.stock[cached].all(axis=1)]
        return self.entries[gap, size]

    def _combine(self, gap: int, size: int) -> np.ndarray:
        if size == 1:
            return np.array([[gap]])
        first_lengths = np.flatnonzero(self.stock[: gap // size + 1])
        if size == 2:
            return np.column_stack([first_lengths, gap - first_lengths])
        combinations = [np.empty((0, size), int)]
        for length in first_lengths:
            suffixes = self.of(gap - length, size - 1)
            combinations.append(
                np.insert(suffixes[suffixes[:, 0] >= length], 0, length, axis=1)
            )
        return np.concatenate(combinations)


def _find_exact_fills(
    index: _ComplementIndex, capacity: int, size: int, above: float
) -> Iterator[PackingPattern]:
    """Yield exact-fit patterns of one piece longer than ``above`` plus ``size`` complements.

    Decrements ``index.stock`` in place. The combination that fills the most sequences is chosen
    first to conserve rare lengths. Ties go to the most balanced one to conserve short pieces.
    """
    length_counts = index.stock
    for anchor in np.flatnonzero(length_counts[:capacity])[::-1]:
        while (
            length_counts[anchor] and anchor > above and anchor * (size + 1) >= capacity
        ):
            candidates = np.insert(
                index.of(capacity - anchor, size), 0, anchor, axis=1
            )[::-1]
            multiplicities = (candidates[:, :, None] == candidates[:, None, :]).sum(
                axis=2
            )
            max_sequences = (length_counts[candidates] // multiplicities).min(axis=1)
            if not max_sequences.any():
                break
            best_idx = max_sequences.argmax()
            np.subtract.at(length_counts, candidates[best_idx], max_sequences[best_idx])
            yield tuple(candidates[best_idx].tolist()), int(max_sequences[best_idx])


def _best_fit_decreasing(
    length_counts: np.ndarray, capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, in the sequence with the smallest gap that fits it."""
    bin_groups: list[tuple[int, tuple[int, ...], int]] = []
    for length in np.flatnonzero(length_counts)[::-1].tolist():
        remaining = int(length_counts[length])
        while remaining:
            group_idx = bisect_left(bin_groups, (length,))
            gap, lengths, count = (
                bin_groups.pop(group_idx)
                if group_idx < len(bin_groups)
                else (capacity, (), remaining)
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                bin_groups,
                (
                    gap - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < count:
                insort(bin_groups, (gap, lengths, count - num_filled))
            remaining -= per_sequence * num_filled
    return [(lengths, count) for _, lengths, count in bin_groups]


def _count_tight_fits(length_counts: np.ndarray, capacity: int) -> np.ndarray:
    """Count the pieces of each length that nearly fill a sequence, alone or in a pair."""
    tight_fit_counts = np.zeros_like(length_counts)
    for lengths, count in _best_fit_decreasing(length_counts, capacity):
        if (
            len(lengths) <= 2
            and capacity - sum(lengths) <= _TIGHT_FIT_TOLERANCE * capacity
        ):
            np.add.at(tight_fit_counts, list(lengths), count)
    return tight_fit_counts


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that exactly cover ``histogram``, a map of length to piece count.

    Gaps are filled exactly with single complements, then with pairs and triples, and the remaining
    pieces are packed by best fit. Pieces that already fit tightly are excluded from the pair and
    triple search, which conserves short pieces for the gaps that need them.
    """
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    patterns = list(
        _find_exact_fills(_ComplementIndex(length_counts), capacity, 1, above=0)
    )
    for threshold in _PASS_THRESHOLDS:
        tight_fit_counts = _count_tight_fits(length_counts, capacity)
        index = _ComplementIndex(length_counts - tight_fit_counts)
        for size in (2, 3):
            patterns += _find_exact_fills(index, capacity, size, threshold * capacity)
        length_counts = index.stock + tight_fit_counts
        for lengths, count in _best_fit_decreasing(length_counts, capacity):
            if lengths[0] > threshold * capacity:
                np.subtract.at(length_counts, list(lengths), count)
                patterns.append((lengths, count))
    return patterns


def assign_slot_runs(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Map runs of pieces, ranked by length, to their slots in the packing patterns.

    Each run is ``(length, first_rank, end_rank, per_sequence, first_sequence, first_offset)``.
    """
    slots, sequence_id = [], 0
    for lengths, count in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            slots.append((length, sequence_id, offset, per_sequence, count))
            offset += length * per_sequence
        sequence_id += count
    rank = 0
    for length, sequence_id, offset, per_sequence, count in sorted(slots):
        yield length, rank, rank + per_sequence * count, per_sequence, sequence_id, offset
        rank += per_sequence * count
