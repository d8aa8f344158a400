"""Overlapping vector clusters based on an inverted multi-index (Babenko and Lempitsky, 2012).

The dimensions are split into two subspaces, each with its own k-means centroids, and a cluster is one centroid
from each. Millions of clusters therefore need only thousands of centroids to be sent to the executors and
compared with each vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa

from tickbars.llm.arrays import from_lists, lengths_to_segment_ids, concat_ranges

KMEANS_ITERATIONS = 8
ROW_BATCH_SIZE = 1024


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width``.

    Each row is scaled exactly, by a power of two, so that squaring its values cannot overflow.
    """
    offsets, values = from_lists(vectors)
    width = width or int(np.diff(offsets).max(initial=1))
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(lengths), width))
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        values.to_numpy()[concat_ranges(offsets[:-1], lengths)]
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(ROW_BATCH_SIZE, len(points), ROW_BATCH_SIZE))


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _relative_squared_distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        np.add.at(centroids, assignments, points)
        centroids /= np.bincount(assignments, minlength=len(centroids))[:, None] + 1
    return centroids


@dataclass(frozen=True)
class Clustering:
    halves: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: pa.ChunkedArray, clusters: int) -> Clustering:
        """Fit approximately ``clusters`` clusters. ``sample`` must be in random order."""
        width = int(np.median(np.diff(from_lists(sample)[0])))
        points = normalize_rows(as_matrix(sample, width + width % 2))
        return cls(
            tuple(
                _fit_kmeans(subvectors, ceil(sqrt(clusters)))
                for subvectors in np.hsplit(points, 2)
            )
        )

    @property
    def size(self) -> int:
        return len(self.halves[0]) ** 2

    def _nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        distances = [
            _relative_squared_distances(subvectors, centroids)
            for subvectors, centroids in zip(np.hsplit(points, 2), self.halves)
        ]
        first_ids, second_ids = (
            np.argsort(dists, axis=1, kind="stable")[:, :k] for dists in distances
        )
        first_dists, second_dists = (
            np.sort(dists, axis=1)[:, :k] for dists in distances
        )
        cluster_ids = (
            first_ids[:, :, None] * len(self.halves[1]) + second_ids[:, None, :]
        ).reshape(len(points), -1)
        total_dists = (first_dists[:, :, None] + second_dists[:, None, :]).reshape(
            len(points), -1
        )
        return np.take_along_axis(
            cluster_ids, np.argsort(total_dists, axis=1, kind="stable")[:, :k], axis=1
        )

    def _points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return normalize_rows(as_matrix(vectors, 2 * self.halves[0].shape[1]))

    def nearest(self, vectors: pa.Array, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest clusters, or all clusters if there are fewer than ``k``."""
        return np.vstack(
            [
                self._nearest(batch, k)
                for batch in _split_into_batches(self._points(vectors))
            ]
        )

    def meeting_rate(self, sample: pa.ChunkedArray, k: int, cosine: float) -> float:
        """Estimate recall: how often the top ``k`` clusters of a vector and a probe at similarity ``cosine`` overlap."""
        points = self._points(sample[:ROW_BATCH_SIZE])
        shifted = np.roll(points, 1, axis=0)
        orthogonal = normalize_rows(
            shifted - points * (shifted * points).sum(axis=1, keepdims=True)
        )
        point_clusters, probe_clusters = (
            self._nearest(rows, k)
            for rows in (points, cosine * points + sqrt(1 - cosine**2) * orthogonal)
        )
        return (
            (point_clusters[:, :, None] == probe_clusters[:, None, :])
            .any(axis=(1, 2))
            .mean()
        )
