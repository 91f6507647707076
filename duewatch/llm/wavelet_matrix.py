"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) of one shard's token IDs.

There is one bit plane per bit of an ID, most significant first. Between planes, tokens are stably
partitioned by the current bit, zeros before ones. Rank (counting bits) maps a position to the next
plane and select (finding the k-th bit) maps it back, so neither requires decoding the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_COUNT_DTYPE = np.dtype("<u4")
_WORD_BITS = 64

# One rank count is stored per block of this many bits, a space overhead of 1/16 per plane.
_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, _WORD_BITS)
_LOW_BIT_MASKS = np.array([2**n - 1 for n in range(_WORD_BITS + 1)], _WORD_DTYPE)

# Tokens are partitioned in chunks of this size so that their indices fit in the CPU cache.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed into ``blocks`` of words. ``ones`` counts set bits before each block."""

    blocks: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack a boolean array, padding by at least one bit so that rank is defined at the end."""
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        blocks = packed.view(_WORD_DTYPE).reshape(-1, len(_WORD_STARTS))
        counts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (counts.cumsum() - counts).astype(_COUNT_DTYPE))

    @classmethod
    def from_bytes(cls, data: bytes) -> BitPlane:
        """Deserialise the output of ``to_bytes`` without copying."""
        n_blocks = len(data) // (_BLOCK_BITS // 8 + _COUNT_DTYPE.itemsize)
        words = np.frombuffer(data, _WORD_DTYPE, n_blocks * len(_WORD_STARTS))
        return cls(
            words.reshape(n_blocks, -1),
            np.frombuffer(data, _COUNT_DTYPE, offset=words.nbytes),
        )

    def to_bytes(self) -> bytes:
        """Serialise the words followed by the rank counts, all little-endian."""
        return self.blocks.tobytes() + self.ones.tobytes()

    def unpacked(self, size: int) -> np.ndarray:
        """Return the first ``size`` bits as a boolean array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offset[..., None] - _WORD_STARTS, 0, _WORD_BITS)
        ]
        return self.ones[block] + np.bitwise_count(self.blocks[block] & masks).sum(
            -1, np.int64
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self.ones if bit else np.arange(len(self.ones)) * _BLOCK_BITS - self.ones
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        word_idx, ranks = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block]
        )
        word_bytes = np.take_along_axis(words, word_idx[:, None], axis=1).view(np.uint8)
        bit_offset, _ = _locate_ranks(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), ranks
        )
        return block * _BLOCK_BITS + word_idx * _WORD_BITS + bit_offset


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``size`` tokens stored as bit ``planes``."""

    size: int
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from ``ids``, with one plane per bit of the largest ID."""
        max_id, planes = int(ids.max(initial=1)), []
        ids = ids.astype(np.min_scalar_type(max_id))
        buffer = np.empty_like(ids)
        bits = np.empty(len(ids), bool)
        for shift in reversed(range(max_id.bit_length())):
            np.not_equal(np.bitwise_and(ids, 1 << shift, out=buffer), 0, out=bits)
            planes.append(BitPlane.of(bits))
            for start, indices, dest in _iter_partition_moves(bits):
                ids[start:].take(indices, out=buffer[dest], mode="clip")
            ids, buffer = buffer, ids
        return cls(len(ids), planes)

    def decoded(self) -> np.ndarray:
        """Decode all tokens in their original order.

        Inverting each plane's permutation is much faster than calling ``access`` on every position.
        """
        ids, buffer = np.zeros(
            (2, self.size), np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            ids, buffer = buffer, ids
            buffer[self._zeros(plane) :] |= 1 << shift
            for start, indices, source in _iter_partition_moves(
                plane.unpacked(self.size)
            ):
                ids[start:][indices] = buffer[source]
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = ids << 1 | bits
            positions = self._below(plane, bits, positions)
        return ids

    def count(
        self, tokens: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each of ``tokens`` in the range ``[start, end)``."""
        lower, upper = self._gathered(tokens, start, self.size if end is None else end)
        return upper - lower

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``token`` for each zero-based k in ``ranks``."""
        positions = self._gathered(np.array([token]), 0, 0)[0] + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(token >> shift & 1)
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def _gathered(self, tokens: np.ndarray, start: int, end: int) -> np.ndarray:
        """Map ``[start, end)`` to the bounds of each token's contiguous run after the last plane."""
        bounds = np.array([[start], [end]]) * (tokens >> len(self.planes) == 0)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = self._below(plane, (tokens >> shift & 1) == 1, bounds)
        return bounds

    def _below(
        self, plane: BitPlane, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ones, positions - ones)

    def _zeros(self, plane: BitPlane) -> int:
        return self.size - int(plane.rank(np.array([self.size]))[0])


def _iter_partition_moves(bits: np.ndarray) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Yield (chunk start, indices in chunk, destination slice) for each chunk's zeros and ones."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = bits[start : start + _CHUNK_SIZE]
        for bit, (indices,) in enumerate([(~chunk).nonzero(), chunk.nonzero()]):
            yield start, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, find the first column where the cumulative count exceeds the row's rank.

    Returns the column indices and the remaining ranks within those columns.
    """
    is_before = counts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )
