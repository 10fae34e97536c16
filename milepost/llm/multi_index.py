"""The inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells from one codebook per half of a vector."""

from dataclasses import dataclass

import numpy as np

_KMEANS_STEPS = 10
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. The cell id for centroids `i` and `j` is `i * len(second) + j`."""

    first: np.ndarray
    second: np.ndarray

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return the `n` nearest cells of each vector, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited one in some row of the
        grid, so only that frontier is compared rather than the whole grid.
        """
        halves = np.hsplit(vectors, [self.first.shape[1]])
        (rows, row_distances), (columns, column_distances) = (
            _nearest_centroids(half, codebook, n)
            for half, codebook in zip(halves, (self.first, self.second))
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = row_distances + column_distances[:, :1]
        next_column = np.zeros_like(rows)
        vector_idx = np.arange(len(vectors))
        cells = np.empty((len(vectors), min(n, self.n_cells)), np.int64)
        for step in range(cells.shape[1]):
            row = frontier.argmin(axis=1)
            column = next_column[vector_idx, row]
            cells[:, step] = (
                rows[vector_idx, row] * len(self.second) + columns[vector_idx, column]
            )
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, column + 1]
            )
        return cells


def fit_multi_index(
    sample: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> MultiIndex:
    """Fit a separate k-means codebook on each half of the sampled vectors' dimensions."""
    return MultiIndex(
        *(
            _kmeans(half, n_centroids, rng)
            for half in np.hsplit(sample, [sample.shape[1] // 2])
        )
    )


def min_probes_per_pair(left_cells: np.ndarray, right_cells: np.ndarray) -> np.ndarray:
    """Return the number of probes needed to find each pair, or infinity if the given nearest cells are not enough.

    The vector with the lower primary cell id must probe the other's primary cell, so each pair is compared only once.
    """
    is_left_lower = left_cells[:, :1] <= right_cells[:, :1]
    is_hit = np.where(
        is_left_lower,
        left_cells == right_cells[:, :1],
        right_cells == left_cells[:, :1],
    )
    return np.where(is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, np.inf)


def probes_for_recall(
    index: MultiIndex,
    unit_vectors: np.ndarray,
    min_cosine: float,
    target_recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probe count for `target_recall` on worst-case pairs: random neighbours exactly at `min_cosine`."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    neighbours = min_cosine * unit_vectors + np.sqrt(1 - min_cosine**2) * orthogonal
    limit, required_probes = 8, np.inf
    while required_probes == np.inf:
        limit *= 4
        probes = min_probes_per_pair(
            index.nearest_cells(unit_vectors, limit),
            index.nearest_cells(neighbours, limit),
        )
        required_probes = np.quantile(probes, target_recall, method="higher")
    return int(required_probes)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _centroid_distances(points, centroids)
    nearest = np.argsort(distances, axis=1)[:, :n]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def _kmeans(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    for _ in range(_KMEANS_STEPS):
        assignments = np.concatenate(
            [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=n_centroids)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
