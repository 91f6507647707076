"""NumPy and Arrow building blocks for the work that tasks do on whole batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# The constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# An Arrow binary view holds a string of up to this many bytes itself, and points to longer ones.
_INLINE_BYTES = 12


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For lists of these sizes laid end to end, the list that each item belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_list(sizes: np.ndarray) -> np.ndarray:
    """For lists of these sizes laid end to end, each item's place in its own list."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, followed by the number of keys."""
    changes = np.ones(len(keys) + 1, bool)
    changes[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(changes)


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one contiguous array."""
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings laid end to end, and their offsets. A null is an empty string."""
    strings = to_contiguous(strings).cast(pa.large_binary())
    if strings.null_count:
        strings = strings.fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each list of fixed-width values as one binary string, without a copy."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    strings: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets that ``as_binary`` was given."""
    data, offsets = flatten_strings(strings)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary string."""
    return as_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def rows_from_binary(
    strings: pa.Array | pa.ChunkedArray, dtype, width: int
) -> np.ndarray:
    """The matrix that ``rows_as_binary`` was given."""
    return from_binary(strings, dtype)[0].reshape(len(strings), width)


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Values laid end to end as Arrow lists of these sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one Arrow list."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def rows_from_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of numbers, all of one length, as a matrix."""
    return to_contiguous(lists).flatten().to_numpy().reshape(len(lists), -1)


def zero_pad(data: np.ndarray, extra: int) -> np.ndarray:
    """A copy with zeros at the end, so that a read of fixed width may run past the last item."""
    return np.concatenate([data, np.zeros(extra, data.dtype)])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from there as one little-endian number."""
    return np.ndarray(len(data) + 1, "<u8", zero_pad(data, 8), strides=(1,))


def substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Copy ranges of bytes, which may overlap, into an Arrow array."""
    data, starts = _trim_to_ranges(data, starts, sizes)
    heads = sliding_window_view(zero_pad(data, _INLINE_BYTES), _INLINE_BYTES)[starts]
    short = np.flatnonzero(sizes <= _INLINE_BYTES)
    views = np.zeros((len(starts), 4), np.int32)
    views[:, 0], views[:, 1], views[:, 3] = sizes, heads.view(np.int32)[:, 0], starts
    inlined = heads[short] * (np.arange(_INLINE_BYTES) < sizes[short, None])
    views[short, 1:] = inlined.view(np.int32)
    buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
        pa.large_binary()
    )


def substring_hashes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each range of bytes."""
    data, starts = _trim_to_ranges(data, starts, sizes)
    blocks = sliding_uint64(data)
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long = np.flatnonzero(sizes > 8)
    n_blocks = (sizes[long] - 1) // 8
    owner = np.repeat(long, n_blocks)
    skip = 8 * positions_in_list(n_blocks) + 8
    rest = (
        blocks[starts[owner] + skip]
        & _LOW_BYTE_MASKS[np.minimum(sizes[owner] - skip, 8)]
    )
    hashes[long] += list_sums(
        mix64(rest + skip.view(np.uint64) * GOLDEN_GAMMA), sizes_to_offsets(n_blocks)
    )
    return mix64(hashes)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Number the distinct values from 0; two items get the same number only if they are equal."""
    values = (
        pa.array(values) if isinstance(values, np.ndarray) else to_contiguous(values)
    )
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def is_duplicated(numbers: np.ndarray) -> np.ndarray:
    """Which of the numbers given by ``classes`` occur more than once."""
    return np.bincount(numbers)[numbers] > 1


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Every row scaled to length 1; a row of zeros stays as it is."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def _trim_to_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Only the bytes that the ranges span, so that a few ranges of a huge text cost little."""
    first = starts.min(initial=len(data))
    return data[first : (starts + sizes).max(initial=0)], starts - first
