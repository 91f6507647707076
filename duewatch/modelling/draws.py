"""Vectorized implementation of the row and feature sampling in MLlib's boosted trees.

A given seed therefore produces the same ensemble whether trained by MLlib or by ``binned``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BITS = np.arange(64, dtype=np.uint64)

# Long random streams are generated in parallel lanes of 2 ** 6 values each.
_LANE_BITS = 6


def sample_seed(seed: int) -> int:
    """Derive the seed for the sample used to compute bin edges."""
    return int(_step(_initial_states([seed])).astype(np.int32)[0])


def generate_row_uniforms(seed: int, start: int, n_rows: int) -> np.ndarray:
    """Reproduce ``rand(seed)`` for ``n_rows`` rows of partition 0, from row offset ``start``."""
    lanes = _initial_states([seed])
    for bit in range(start.bit_length()):
        if start >> bit & 1:
            lanes = _jump_ahead(_JUMP_TABLES[bit], lanes)
    for bit in range(_LANE_BITS, (n_rows - 1).bit_length()):
        lanes = np.concatenate([lanes, _jump_ahead(_JUMP_TABLES[bit], lanes)])
    return _generate_uniforms(lanes, 2**_LANE_BITS).T.ravel()[:n_rows]


def generate_node_seeds(seed: int) -> Iterator[int]:
    """Yield one seed per tree node, matching ``java.util.Random.nextLong``."""
    state = seed ^ 0x5DEECE66D
    while True:
        node_seed = 0
        for _ in range(2):
            state = (state * 0x5DEECE66D + 11) % 2**48
            node_seed = (node_seed << 32) + (state >> 16) - (state >> 47 << 32)
        yield node_seed


def sample_feature_subsets(
    seeds: Sequence[int], n_features: int, size: int
) -> np.ndarray:
    """Return a reservoir sample of ``size`` feature indices for each seed."""
    reservoirs = np.tile(np.arange(size), (len(seeds), 1))
    for feature, uniforms in enumerate(
        _generate_uniforms(_initial_states(seeds), n_features - size), size
    ):
        slots = (uniforms * (feature + 1)).astype(np.intp)
        reservoirs[slots < size, slots[slots < size]] = feature
    return reservoirs


def _initial_states(seeds: Sequence[int]) -> np.ndarray:
    """Hash each seed's eight bytes into an RNG state with two chained MurmurHash3 passes."""
    words = (
        np.array([seed % 2**64 for seed in seeds], ">u8").view("<u4").reshape(-1, 2).T
    )

    def murmur3_hash(state: np.ndarray) -> np.ndarray:
        for word in words * np.uint32(0xCC9E2D51):
            state = state ^ (word << 15 | word >> 17) * np.uint32(0x1B873593)
            state = (state << 13 | state >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
        state = state ^ 8
        state = (state ^ state >> 16) * np.uint32(0x85EBCA6B)
        state = (state ^ state >> 13) * np.uint32(0xC2B2AE35)
        return state ^ state >> 16

    low_bits = murmur3_hash(np.full(len(seeds), 0x3C074A61, np.uint32))
    return murmur3_hash(low_bits).astype(np.uint64) << 32 | low_bits


def _step(states: np.ndarray) -> np.ndarray:
    """Advance the xorshift generator by one step (Marsaglia, 2003)."""
    states = states ^ states << 21
    states ^= states >> 35
    states ^= states << 4
    return states


def _generate_uniforms(states: np.ndarray, count: int) -> np.ndarray:
    random_bits = np.empty((count, len(states)), np.uint64)
    for index in range(count):
        high_states = _step(states)
        states = _step(high_states)
        random_bits[index] = (high_states & 2**26 - 1) << 27 | states & 2**27 - 1
    return random_bits.view(np.int64) * 2.0**-53


def _jump_ahead(jump_table: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Advance states by XORing the ``jump_table`` entries of their set bits (xorshift is linear)."""
    return np.bitwise_xor.reduce((states[:, None] >> _BITS & 1) * jump_table, axis=1)


def _build_jump_tables() -> np.ndarray:
    tables = [_step(_step(1 << _BITS))]
    while len(tables) < 32:
        tables.append(_jump_ahead(tables[-1], tables[-1]))
    return np.array(tables)


# Table k advances the generator by 2 ** k uniform values.
_JUMP_TABLES = _build_jump_tables()
