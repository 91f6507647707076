"""HyperMinHash sketches (Yu and Weber, 2017) of sets of 64-bit hashes.

Each set is partitioned into buckets. A register stores only the leading-zero count and next few
bits of its bucket's minimum hash: 16 bits instead of 64. Distinct minima can therefore collide, so
the Jaccard estimate subtracts the collisions expected between unrelated sets of the same sizes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from duewatch.llm import arrays

_EMPTY = 0
_NO_HASH = np.iinfo(np.uint64).max

# The upper 53 bits of a hash convert exactly to a double, whose exponent gives the leading zeros.
_HASH_BITS = 53


@dataclass(frozen=True)
class HyperMinHash:
    """Sketch configuration: ``bands`` LSH bands of ``rows`` registers each.

    With the defaults, sets with a similarity of 0.8 share no band with a probability of about 1e-8.
    """

    bands: int = 64
    rows: int = 6
    mantissa_bits: int = 10

    def __post_init__(self) -> None:
        if not 0 <= self.mantissa_bits <= 10:
            raise ValueError("a 16-bit register has room for at most 10 mantissa bits")

    @property
    def buckets(self) -> int:
        """The number of registers per set."""
        return self.bands * self.rows

    def registers(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a row of registers for each of the concatenated sets; 0 marks an empty bucket."""
        bucket = ((hashes & 0xFFFFFFFF) * self.buckets >> 32).view(np.int64)
        minima = np.full(len(sizes) * self.buckets, _NO_HASH, np.uint64)
        np.minimum.at(
            minima,
            arrays.parent_indices(sizes) * self.buckets + bucket,
            hashes * arrays.GOLDEN_GAMMA,
        )
        fraction, exponent = np.frexp(
            (minima >> 64 - _HASH_BITS | 1).astype(np.float64)
        )
        mantissa = ((2 * fraction - 1) * 2**self.mantissa_bits).astype(np.int32)
        packed = (_HASH_BITS - exponent + 1) << self.mantissa_bits | mantissa
        packed[minima == _NO_HASH] = _EMPTY
        return packed.astype(np.uint16).reshape(len(sizes), self.buckets)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Hash each band of each sketch to a key, seeded by band index to keep bands distinct."""
        bands = self._densified(registers).reshape(
            len(registers), self.bands, self.rows
        )
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        for row in range(self.rows):
            keys = arrays.mix64(keys + bands[:, :, row])
        return keys.view(np.int64)

    def zero_count_chances(self, sizes: np.ndarray) -> np.ndarray:
        """Return the probability of each leading-zero count in a register, for each set size."""
        bounds = 0.5 ** np.arange(_HASH_BITS + 1) / self.buckets
        return np.diff((1 - bounds) ** sizes[:, None], axis=1)

    def jaccard(
        self, sketch: np.ndarray, candidates: np.ndarray, same_zero_count: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard estimate and the number of buckets used for each candidate sketch.

        ``same_zero_count`` holds the products of the pairs' ``zero_count_chances``. If registers of
        unrelated sets collide with probability c, those of sets with similarity j match with
        probability j + c * (1 - j * j); the estimate solves for j given the observed match rate.
        """
        filled = sketch != _EMPTY
        matches = np.count_nonzero((candidates == sketch) & filled, axis=1)
        n_used = np.maximum(
            np.count_nonzero((candidates != _EMPTY) | filled, axis=1), 1
        )
        collision_prob = self.buckets * same_zero_count / 2**self.mantissa_bits / n_used
        excess = matches / n_used - collision_prob
        return 2 * excess / (1 + np.sqrt(1 - 4 * collision_prob * excess)), n_used

    def _densified(self, registers: np.ndarray) -> np.ndarray:
        """Fill each empty bucket from the first filled one in its probe order (Shrivastava, 2017).

        Otherwise all short texts would collide on their empty bands.
        """
        values = registers | np.arange(self.buckets, dtype=np.uint64) << 16
        sketch, bucket = np.nonzero(
            (registers == _EMPTY) & registers.any(axis=1, keepdims=True)
        )
        for probes in _densification_orders(self.buckets):
            if not len(sketch):
                break
            source = probes[bucket]
            found = registers[sketch, source] != _EMPTY
            values[sketch[found], bucket[found]] = values[sketch[found], source[found]]
            sketch, bucket = sketch[~found], bucket[~found]
        return values


@cache
def _densification_orders(buckets: int) -> np.ndarray:
    """Return a matrix whose column b is the probe order over all buckets for bucket b."""
    sort_keys = arrays.mix64(
        np.arange(1, buckets**2 + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    return np.argsort(sort_keys.reshape(buckets, buckets), axis=0)
