"""Exact inner products of integer vectors by table lookup (the method of the Four Russians).

Candidates are stored as two's complement bit planes, with eight dimensions per byte. For each group
of eight dimensions, an anchor has a lookup table of all 256 subset sums of its components. Each
candidate byte indexes that table to get a partial sum, and bit shifts apply each plane's weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from duewatch.llm import arrays

GROUP_SIZE = 8

# Number of candidates scored per batch, chosen so that the scores fit in the CPU cache.
_CANDIDATE_BATCH_SIZE = 1024


def pack(vectors: np.ndarray) -> pa.Array:
    """Pack each row into a binary string of bit planes, from least significant bit to sign bit."""
    grouped = _split_into_groups(vectors)
    n_planes = int(np.maximum(grouped, ~grouped).max()).bit_length() + 1
    planes = [
        np.packbits((grouped >> bit & 1).astype(bool), axis=2, bitorder="little")[
            :, :, 0
        ]
        for bit in range(n_planes)
    ]
    return arrays.rows_as_binary(np.hstack(planes))


def align_planes(packed: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Return packed vectors as a (plane, group, vector) byte array, sign-extending narrower ones."""
    n_groups = _n_groups(n_dims)
    data, offsets = arrays.flatten_strings(packed)
    plane_starts = offsets[:-1] // n_groups
    n_planes = np.diff(offsets) // n_groups
    plane_indices = plane_starts + np.minimum(
        np.arange(n_planes.max())[:, None], n_planes - 1
    )
    return data.reshape(-1, n_groups)[plane_indices].transpose(0, 2, 1).copy()


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build lookup tables of component subset sums, indexed by (group, bitmask, anchor)."""
    components = _split_into_groups(anchors).transpose(1, 2, 0)
    tables = np.zeros((len(components), 2**GROUP_SIZE, len(anchors)), anchors.dtype)
    for bit in range(GROUP_SIZE):
        tables[:, 2**bit : 2 ** (bit + 1)] = (
            tables[:, : 2**bit] + components[:, bit, None]
        )
    return tables


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute the (anchor, candidate) inner product matrix from the output of ``align_planes``."""
    score_bound = int(np.abs(anchors).sum(axis=1).max()) << len(planes)
    tables = subset_sums(anchors.astype(np.int32 if score_bound < 2**31 else np.int64))
    scores = np.empty((len(anchors), planes.shape[2]), np.int64)
    for start in range(0, planes.shape[2], _CANDIDATE_BATCH_SIZE):
        batch_slice = slice(start, start + _CANDIDATE_BATCH_SIZE)
        sign_plane, *lower_planes = planes[::-1, :, batch_slice]
        acc = -_add_lookups(
            np.zeros((sign_plane.shape[1], len(anchors)), tables.dtype),
            tables,
            sign_plane,
        )
        for plane in lower_planes:
            acc <<= 1
            _add_lookups(acc, tables, plane)
        scores[:, batch_slice] = acc.T
    return scores


def _add_lookups(acc: np.ndarray, tables: np.ndarray, plane: np.ndarray) -> np.ndarray:
    for table, bitmasks in zip(tables, plane):
        acc += table.take(bitmasks, axis=0)
    return acc


def _n_groups(n_dims: int) -> int:
    return max(1, -(-n_dims // GROUP_SIZE))


def _split_into_groups(vectors: np.ndarray) -> np.ndarray:
    n_vectors, n_dims = vectors.shape
    pad_width = _n_groups(n_dims) * GROUP_SIZE - n_dims
    return np.pad(vectors, [(0, 0), (0, pad_width)]).reshape(n_vectors, -1, GROUP_SIZE)
