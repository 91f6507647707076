"""A hidden Markov model over integer symbols, with the scaled recursions of Rabiner (1989).

Sequences are split into chunks of bounded length and vectorised with one column per chunk. Chunks
are sorted longest first, so those still active at any step are the leading columns. Chunking is
exact: a first pass computes the forward and backward variables at the chunk boundaries, and the
values within each chunk are computed from those, in batches of chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from duewatch.llm import arrays

# The maximum chunk length, and how many symbols have their forward variables in memory at once.
PASSAGE_SYMBOLS = 1024
_SYMBOLS_AT_ONCE = 2**19

# Pseudocounts per symbol that smooth each state's emissions towards the overall frequencies.
_SMOOTHING = 0.5


def emission_noise(
    rng: np.random.Generator, n_symbols: int, n_states: int
) -> np.ndarray:
    """Sample multiplicative noise for the initial emissions of the next ``n_symbols`` symbols."""
    return rng.lognormal(0, 0.5, (n_symbols, n_states))


def emission_prior(frequencies: np.ndarray, n_symbols: int) -> np.ndarray:
    """Return emission pseudocounts for the given frequencies in a vocabulary of ``n_symbols``."""
    return _SMOOTHING * n_symbols * frequencies[:, None]


class SequenceChunks(NamedTuple):
    """Chunks of sequences, with one element or row per chunk in each field.

    ``entry`` is the distribution of a chunk's first state given all earlier symbols. If the
    sequence ``continues``, ``ahead`` is the scaled probability of all later symbols, by next state.
    """

    sequence: np.ndarray
    first: np.ndarray
    size: np.ndarray
    opens: np.ndarray
    continues: np.ndarray
    entry: np.ndarray
    ahead: np.ndarray

    def take(self, rows: np.ndarray) -> SequenceChunks:
        """Select the chunks at the given row indices."""
        return SequenceChunks(*(field[rows] for field in self))

    def steps(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the active chunks' symbols at each step. Chunks must be sorted longest first."""
        active_counts = np.searchsorted(
            -self.size, -np.arange(self.size.max(initial=0))
        )
        for step, n in enumerate(active_counts.tolist()):
            yield symbols[step:].take(self.first[:n])


@dataclass(frozen=True)
class HiddenMarkov:
    """HMM probabilities or expected counts, with one column per state.

    ``starts`` has a single row for the initial state. Row i of ``moves`` holds the transitions
    from state i, and row s of ``emissions`` holds the emissions of symbol s.
    """

    starts: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, n_states: int, seed: int) -> HiddenMarkov:
        """Initialise with strong self-transitions and noisy emissions, so states can specialise."""
        noise = emission_noise(np.random.default_rng(seed), len(frequencies), n_states)
        transitions = np.eye(n_states) + 0.01 / n_states
        return cls(
            np.ones((1, n_states)), transitions, frequencies[:, None] * noise
        )._normalised()

    @classmethod
    def from_rows(cls, rows: np.ndarray) -> HiddenMarkov:
        """Build a model from the stacked matrix returned by ``as_rows``."""
        return cls(*np.split(rows, [1, 1 + rows.shape[1]]))

    def as_rows(self) -> np.ndarray:
        """Stack the start, transition and emission matrices vertically."""
        return np.vstack([self.starts, self.moves, self.emissions])

    def reestimated(self, frequencies: np.ndarray) -> HiddenMarkov:
        """Run the M-step: convert these expected counts to smoothed probabilities."""
        prior = emission_prior(frequencies, len(frequencies))
        smoothed = HiddenMarkov(
            self.starts + 0.1, self.moves + 0.1, self.emissions + prior
        )
        return smoothed._normalised()

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        chunks = self._passages(symbols, offsets)
        totals = np.zeros(len(chunks.size))
        for *_, scale in self._forward(symbols, chunks):
            totals[: len(scale)] += np.log10(scale)
        return np.bincount(chunks.sequence, totals, len(offsets) - 1)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> HiddenMarkov:
        """Run the Baum-Welch E-step over complete, concatenated sequences."""
        chunks = self._passages(symbols, offsets)
        counts = HiddenMarkov.from_rows(np.zeros(self.as_rows().shape, order="F"))
        for bounds in pairwise(
            arrays.run_bounds(chunks.size.cumsum() // _SYMBOLS_AT_ONCE)
        ):
            self._count(symbols, chunks.take(np.arange(*bounds)), counts)
        return counts

    def _passages(self, symbols: np.ndarray, offsets: np.ndarray) -> SequenceChunks:
        """Build chunks with their boundary values, longest first and non-final first on ties."""
        counts = -(-np.diff(offsets) // PASSAGE_SYMBOLS)
        sequence = arrays.parent_indices(counts)
        pos = arrays.positions_in_list(counts)
        first = offsets[sequence] + pos * PASSAGE_SYMBOLS
        size = np.minimum(offsets[sequence + 1] - first, PASSAGE_SYMBOLS)
        prior = self.starts.repeat(len(first), axis=0)
        continues = pos + 1 < counts[sequence]
        backward = np.ones_like(prior)
        chunks = SequenceChunks(
            sequence, first, size, pos == 0, continues, prior, backward
        )
        order = np.lexsort([~continues, -size])

        split_rows = order[counts[sequence[order]] > 1]
        transfers = np.zeros((len(first), *self.moves.shape), prior.dtype)
        transfers[split_rows] = self._transfers(symbols, chunks.take(split_rows))
        rows_by_pos = [
            np.flatnonzero(continues & (pos == n)) for n in range(pos.max(initial=0))
        ]
        for rows in rows_by_pos:
            prior[rows + 1] = _normalize_rows(
                np.einsum("pi,pij->pj", prior[rows], transfers[rows])
            )
        for rows in reversed(rows_by_pos):
            unscaled = np.einsum("pij,pj->pi", transfers[rows + 1], backward[rows + 1])
            backward[rows] = unscaled / (unscaled * prior[rows + 1]).sum(
                axis=1, keepdims=True
            )
        return chunks.take(order)

    def _transfers(self, symbols: np.ndarray, chunks: SequenceChunks) -> np.ndarray:
        """Compute P(symbols, next state | first state) for each chunk, up to a scale factor."""
        n_states = len(self.moves)
        transitions_t = self.moves.T.copy()
        result = np.eye(n_states, dtype=transitions_t.dtype)[:, :, None].repeat(
            len(chunks.size), axis=2
        )
        active = result.copy()
        for observed in chunks.steps(symbols):
            n = len(observed)
            result[:, :, n : active.shape[2]] = active[:, :, n:]
            weighted = active[:, :, :n] * self._chances(observed)[:, None]
            active = (transitions_t @ weighted.reshape(n_states, -1)).reshape(
                n_states, n_states, n
            )
            active *= 1 / active[:, 0].sum(axis=0)
        result[:, :, : active.shape[2]] = active
        return result.T

    def _forward(
        self, symbols: np.ndarray, chunks: SequenceChunks
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's symbols, emission probabilities, forward variables and scale."""
        transitions_t = self.moves.T.copy()
        prior = chunks.entry.T
        for observed in chunks.steps(symbols):
            emission_probs = self._chances(observed)
            state_probs = emission_probs * prior[:, : len(observed)]
            scale = state_probs.sum(axis=0)
            state_probs /= scale
            yield observed, emission_probs, state_probs, scale
            prior = transitions_t @ state_probs

    def _count(
        self, symbols: np.ndarray, chunks: SequenceChunks, counts: HiddenMarkov
    ) -> None:
        steps = list(self._forward(symbols, chunks))
        transitions = np.zeros(self.moves.shape)
        next_backward = chunks.ahead[chunks.continues].T
        for _, emission_probs, state_probs, scale in reversed(steps):
            n = next_backward.shape[1]
            backward = self.moves @ next_backward
            transitions += state_probs[:, :n] @ next_backward.T
            state_probs[:, :n] *= backward
            emission_probs[:, :n] *= backward
            next_backward = emission_probs / scale
        counts.starts[0] += steps[0][2][:, chunks.opens].sum(axis=1)
        counts.moves[:] += transitions * self.moves
        observed = np.concatenate([step[0] for step in steps]).astype(np.intp)
        for state, posteriors in enumerate(
            np.concatenate([step[2] for step in steps], axis=1)
        ):
            counts.emissions[:, state] += np.bincount(
                observed, posteriors, len(self.emissions)
            )

    def _chances(self, observed: np.ndarray) -> np.ndarray:
        return self.emissions.take(observed, axis=0).T.copy()

    def _normalised(self) -> HiddenMarkov:
        emissions = self.emissions / self.emissions.sum(axis=0)
        return HiddenMarkov(
            _normalize_rows(self.starts), _normalize_rows(self.moves), emissions
        )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
