"""Plan sequence packing from a histogram of piece lengths.

A *pattern* is a combination of lengths that fills a sequence. Repeat counts come from a non-negative
least-squares fit of the patterns to the histogram (Krell et al., 2021). The counts are rounded, the
residual histogram is refitted, and any remaining pieces are packed using best-fit decreasing.

Time and memory depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

_MAX_FITS = 4
_PATTERNS_PER_LENGTH = 3

# A fit converges when a gradient step changes the repeats by at most this fraction of their total.
_TOLERANCE = 1e-4

# Maximum fraction of a sequence that a pattern may leave empty.
_MAX_WASTE = 1 / 1000


class Slot(NamedTuple):
    """Space for ``copies`` pieces of one length, starting at ``offset`` in each sequence of a run."""

    length: int
    first_sequence: int
    n_sequences: int
    offset: int
    copies: int


@dataclass
class PackingPlan:
    """Slot assignments for all pieces. Sequences with the same layout are handled as one run."""

    capacity: int
    slots: list[Slot] = field(default_factory=list)
    n_sequences: int = 0
    n_from_patterns: int = 0
    _open_runs: list[tuple[int, int, int]] = field(default_factory=list)

    def add_pattern(self, pattern: Counter[int], repeats: int) -> None:
        """Add ``repeats`` sequences that hold the lengths in ``pattern``."""
        offset = 0
        for length, copies in pattern.items():
            self.slots.append(Slot(length, self.n_sequences, repeats, offset, copies))
            offset += length * copies
        self._leave_open(self.capacity - offset, self.n_sequences, repeats)
        self.n_sequences += repeats
        self.n_from_patterns += repeats

    def add_best_fit(self, length: int, count: int) -> None:
        """Put each of ``count`` pieces into the fullest sequence that has room for it."""
        while count:
            run_index = bisect_left(self._open_runs, (length,))
            if run_index < len(self._open_runs):
                free_space, first_sequence, n_available = self._open_runs.pop(run_index)
            else:
                free_space = self.capacity
                first_sequence = self.n_sequences
                n_available = -(-count // (free_space // length))
                self.n_sequences += n_available
            copies = min(free_space // length, count)
            n_used = min(n_available, count // copies)
            self.slots.append(
                Slot(length, first_sequence, n_used, self.capacity - free_space, copies)
            )
            self._leave_open(free_space - copies * length, first_sequence, n_used)
            self._leave_open(free_space, first_sequence + n_used, n_available - n_used)
            count -= n_used * copies

    def _leave_open(self, free_space: int, first_sequence: int, count: int) -> None:
        if free_space and count:
            insort(self._open_runs, (free_space, first_sequence, count))


def plan_packing(
    histogram: np.ndarray, max_pieces: int = 6, seed: int = 0
) -> PackingPlan:
    """Build a plan for ``histogram[n]`` pieces of each length n; the last index is the capacity.

    Patterns hold up to ``max_pieces`` pieces. A refit is used only if it needs fewer sequences.
    """
    rng = np.random.default_rng(seed)
    remaining = histogram.copy()
    allocations = []
    plans = []
    for _ in range(_MAX_FITS):
        patterns = candidate_patterns(remaining, max_pieces, rng)
        allocations += _allocate_rounded_repeats(
            patterns, fit_repeats(patterns, remaining), remaining
        )
        plan = PackingPlan(len(histogram) - 1)
        for pattern, repeats in allocations:
            plan.add_pattern(pattern, repeats)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            plan.add_best_fit(length, int(remaining[length]))
        plans.append(plan)
    return min(plans, key=lambda plan: plan.n_sequences)


def candidate_patterns(
    histogram: np.ndarray, max_pieces: int, rng: np.random.Generator
) -> np.ndarray:
    """Return distinct patterns of observed lengths, one per row, sorted descending and zero-padded.

    A pattern leaves at most ``_MAX_WASTE`` of a sequence empty. All such patterns of one or two
    pieces are enumerated. There are too many longer ones, so a few are sampled per starting length:
    each is extended with lengths drawn from the histogram and completed with the best fit.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    best_fit = np.maximum.accumulate(
        np.where(histogram > 0, np.arange(capacity + 1), 0)
    )
    cumulative_counts = np.cumsum(histogram)
    patterns = np.zeros(
        (len(lengths) * (1 + _PATTERNS_PER_LENGTH), max(max_pieces, 2)), np.int64
    )
    patterns[:, 0] = np.resize(lengths, len(patterns))
    is_active = np.arange(len(patterns)) >= len(lengths)
    for position in range(1, max_pieces - 1):
        free_space = capacity - patterns.sum(axis=1)
        # Stop extending a pattern once a sampled length does not fit, to avoid overusing short pieces.
        n_eligible = (
            cumulative_counts[free_space]
            if position == 1
            else cumulative_counts[capacity - 1]
        )
        sampled_lengths = np.searchsorted(
            cumulative_counts, rng.random(len(patterns)) * n_eligible, "right"
        )
        is_active &= sampled_lengths <= free_space
        patterns[:, position] = sampled_lengths * is_active
    patterns[:, -1] = best_fit[capacity - patterns.sum(axis=1)]
    is_full = capacity - patterns.sum(axis=1) <= _MAX_WASTE * capacity
    short_patterns = np.pad(
        _short_patterns(lengths, capacity), [(0, 0), (0, patterns.shape[1] - 2)]
    )
    return np.unique(
        np.sort(np.vstack([short_patterns, patterns[is_full]]))[:, ::-1], axis=0
    )


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, tolerance: float = _TOLERANCE
) -> np.ndarray:
    """Find non-negative pattern repeat counts that minimise the squared error against the histogram.

    Error is measured in tokens, because long pieces are the hardest to place later. The solver is
    accelerated projected gradient descent, which needs only the patterns' sparse representation.
    """
    weights = np.arange(len(histogram), dtype=np.float64) ** 2

    def count_pieces(repeats: np.ndarray) -> np.ndarray:
        entry_repeats = np.repeat(repeats, patterns.shape[1])
        return np.bincount(patterns.ravel(), entry_repeats, len(histogram))

    curvature = (weights * count_pieces(np.ones(len(patterns))))[patterns].sum(axis=1)
    repeats = lookahead = np.zeros(len(patterns))
    for step in itertools.count():
        gradient = (weights * (count_pieces(lookahead) - histogram))[patterns].sum(
            axis=1
        )
        updated = np.maximum(lookahead - gradient / curvature, 0)
        if np.abs(updated - lookahead).sum() <= tolerance * updated.sum():
            return updated
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)


def _short_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return all length pairs that fill a sequence within ``_MAX_WASTE``; 0 means no second piece."""
    totals = capacity - np.arange(int(_MAX_WASTE * capacity) + 1)
    complements = (totals - lengths[:, None]).ravel()
    pairs = np.column_stack([lengths.repeat(len(totals)), complements])
    return pairs[(complements == 0) | np.isin(complements, lengths)]


def _allocate_rounded_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> list[tuple[Counter[int], int]]:
    """Allocate rounded repeats, largest first, capped by ``remaining``, which is decremented in place."""
    allocations = []
    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        pattern = Counter(filter(None, patterns[row].tolist()))
        max_repeats = min(
            int(remaining[length]) // copies for length, copies in pattern.items()
        )
        if n_repeats := min(round(repeats[row]), max_repeats):
            allocations.append((pattern, n_repeats))
            for length, copies in pattern.items():
                remaining[length] -= n_repeats * copies
    return allocations
