"""Text batches stored in a contiguous buffer and indexed by byte or by word."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa

from duewatch.llm import arrays

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.uint8(ord(" "))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == _SPACE) | (data - np.uint8(9) < 5)


class TextUnits(ABC):
    """Texts flattened into one sequence of units; text i spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextUnits:
        """Split raw texts into units. Null text is treated as empty."""
        return cls(texts)

    @property
    def sizes(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.offsets)

    def substrings(self, starts: np.ndarray, sizes: np.ndarray | int) -> pa.Array:
        """Return the bytes of each range of units."""
        return arrays.substrings(self.data, *self.byte_ranges(starts, sizes))

    def hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each range of units."""
        return arrays.substring_hashes(self.data, *self.byte_ranges(starts, sizes))

    @abstractmethod
    def byte_ranges(
        self, starts: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert ranges of units to byte offsets and byte lengths in ``data``."""

    @abstractmethod
    def sliding_hashes(self, start: int, count: int, size: int) -> np.ndarray:
        """Hash ``count`` sliding windows of ``size`` units. The upper 32 bits are well mixed."""


class ByteUnits(TextUnits):
    """Texts represented as UTF-8 bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = arrays.flatten_strings(texts)

    def byte_ranges(self, starts, sizes):
        return starts, np.broadcast_to(sizes, starts.shape)

    def sliding_hashes(self, start, count, size):
        data = self.data[start : start + count + size - 1]
        if size < 8:
            return _combine_hashes(data, range(size), count)
        return _combine_hashes(
            arrays.sliding_uint64(data), [*range(0, size - 8, 8), size - 8], count
        )


class WordUnits(TextUnits):
    """Texts tokenized into words. The constructor requires exactly one space after every word."""

    def __init__(self, normalized_texts: pa.Array):
        self.data, byte_offsets = arrays.flatten_strings(normalized_texts)
        self.bounds = np.concatenate([[0], np.flatnonzero(self.data == _SPACE) + 1])
        self.offsets = np.searchsorted(self.bounds, byte_offsets)

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> WordUnits:
        """Normalize whitespace and tokenize. If ``lower`` is set, lowercase ASCII letters."""
        data, offsets = arrays.flatten_strings(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        offsets = offsets + np.arange(len(offsets))
        if lower:
            data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
        space_mask = is_space(data)
        np.maximum(data, space_mask.view(np.uint8) * _SPACE, out=data)
        extra_space_mask = space_mask & np.roll(space_mask, 1)
        offsets -= np.searchsorted(np.flatnonzero(extra_space_mask), offsets)
        return cls(arrays.as_binary(data[~extra_space_mask], offsets))

    def each(self) -> pa.Array:
        """Return every word, including its trailing space."""
        return arrays.as_binary(self.data, self.bounds)

    def each_hash(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return arrays.substring_hashes(
            self.data, self.bounds[:-1], np.diff(self.bounds) - 1
        )

    def byte_ranges(self, starts, sizes):
        byte_starts = self.bounds[starts]
        return byte_starts, self.bounds[starts + sizes] - byte_starts

    def sliding_hashes(self, start, count, size):
        word_hashes = self.hashes(np.arange(start, start + count + size - 1), 1)
        return _combine_hashes(word_hashes, range(size), count)


def _combine_hashes(values: np.ndarray, offsets, count: int) -> np.ndarray:
    hashes = np.zeros(count, np.uint64)
    for offset in offsets:
        hashes ^= values[offset : offset + count]
        hashes *= arrays.GOLDEN_GAMMA
    return hashes
