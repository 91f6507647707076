"""An inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook. The nearest codeword in each identifies the vector's
cell in the product grid, so K codewords per half give K * K cells for 2 * K distance computations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from duewatch.llm import arrays

_LLOYD_STEPS = 10
_ROW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size; cell ``i * size + j`` pairs their codewords i and j."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_codewords: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Run k-means on each half of the sampled vectors."""
        first, second = (
            _k_means(half, n_codewords, rng)
            for half in np.array_split(sample, 2, axis=1)
        )
        return cls((first, second))

    @property
    def size(self) -> int:
        """The number of codewords per half."""
        return len(self.codebooks[0])

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors that the index was fitted on."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of each vector."""
        row_dists, col_dists = self._distances(vectors)
        return row_dists.argmin(axis=1) * self.size + col_dists.argmin(axis=1)

    def nearest_cells(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest cells, nearest first, by multi-sequence traversal.

        With both halves' codewords sorted by distance, the next cell is always the first unvisited
        one in some row. The frontier tracks these candidates, vectorized across all input vectors.
        """
        distances = self._distances(vectors)
        row_order, col_order = (
            np.argsort(half, kind="stable")[:, :k] for half in distances
        )
        row_dists, col_dists = (np.sort(half)[:, :k] for half in distances)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + col_dists[:, :1]
        next_col = np.zeros(row_dists.shape, np.int64)
        vec_idx = np.arange(len(vectors))
        visited = np.empty((len(vectors), k), np.int32)
        for step in range(k):
            row = frontier[:, : step + 1].argmin(axis=1)
            col = next_col[vec_idx, row]
            visited[:, step] = (
                row_order[vec_idx, row] * self.size + col_order[vec_idx, col]
            )
            next_col[vec_idx, row] += 1
            frontier[vec_idx, row] = (
                row_dists[vec_idx, row] + col_dists[vec_idx, col + 1]
            )
        return visited

    def steps_to(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of traversal steps from ``vector`` guaranteed to reach each cell."""
        row_dists, col_dists = (half[0] for half in self._distances(vector[None]))
        radii = row_dists[cells // self.size] + col_dists[cells % self.size] + 1e-12
        return np.searchsorted(
            np.sort(col_dists), radii[:, None] - row_dists, "right"
        ).sum(axis=1)

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        halves = np.array_split(resize_vectors(vectors, self.dimensions), 2, axis=1)
        return [
            _distances(half, codebook) for half, codebook in zip(halves, self.codebooks)
        ]


def resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Resize unit vectors to ``dimensions`` by zero-padding or summing chunks, then renormalize."""
    if vectors.shape[1] == dimensions:
        return vectors
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dimensions)))
    return arrays.normalize_rows(
        padded.reshape(len(vectors), -1, dimensions).sum(axis=1)
    )


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[
        rng.choice(len(points), min(n_clusters, len(points)), replace=False)
    ]
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    for _ in range(_LLOYD_STEPS):
        labels = np.concatenate(
            [_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=len(codebook))
        np.add.at(sums, labels, points)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook
