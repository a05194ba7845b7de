"""Clustering of unit vectors into cells, each with a bounding cone defined by a centroid and an angular radius.

Angular distance obeys the triangle inequality, so the cosine similarity to a centroid bounds the similarity to every
vector in its cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.arrow import to_matrix
from millrace.operators.sampling import sample_n
from millrace.runtime import sum_over_tasks

_KMEANS_STEPS = 4
_MAX_COSINES_PER_BATCH = 1 << 20
# Vectors are quantized at this scale before summing, which makes the centroids independent of row order.
_QUANTIZATION_SCALE = 2**20
# Deriving the sine of a tiny angle from its cosine loses half of the precision, so bounds are padded by this much.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BoundingCones:
    """The bounding cone of each cell: its unit centroid and the cosine of its angular radius."""

    centres: np.ndarray
    least_cosines: np.ndarray

    @classmethod
    def around(cls, unit_vectors: np.ndarray, cell_starts: np.ndarray) -> BoundingCones:
        """Compute the bounding cones of cells stored contiguously, beginning at the offsets in ``cell_starts``."""
        centroids = _normalize_vectors(
            np.add.reduceat(unit_vectors, cell_starts), unit_vectors[cell_starts]
        )
        cosines = np.einsum(
            "ij,ij->i",
            unit_vectors,
            np.repeat(
                centroids, np.diff(cell_starts, append=len(unit_vectors)), axis=0
            ),
        )
        return cls(centroids, np.minimum.reduceat(cosines, cell_starts))

    def greatest_cosines(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity between each unit vector and any member of each cone."""
        return self.widened(unit_vectors @ self.centres.T)

    def widened(self, cosines: np.ndarray) -> np.ndarray:
        """Compute :meth:`greatest_cosines` from precomputed ``cosines`` to the centroids, given along the last axis."""
        boundary_cosines = cosines * self.least_cosines + _sines_from_cosines(
            cosines
        ) * _sines_from_cosines(self.least_cosines)
        return (
            np.where(cosines >= self.least_cosines, 1.0, boundary_cosines)
            + _BOUND_TOLERANCE
        )


def find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    batch_size = max(_MAX_COSINES_PER_BATCH // len(centroids), 1)
    return np.concatenate(
        [
            np.argmax(unit_vectors[i : i + batch_size] @ centroids.T, axis=1)
            for i in range(0, len(unit_vectors), batch_size)
        ]
    )


def assign_cells_locally(unit_vectors: np.ndarray, cell_size: int) -> np.ndarray:
    """Assign a cell id to each vector with in-memory spherical k-means, targeting ``cell_size`` vectors per cell."""
    unit_vectors = unit_vectors.astype(np.float32)
    centroids = unit_vectors[
        np.random.default_rng(0).permutation(len(unit_vectors))[::cell_size]
    ]
    for _ in range(_KMEANS_STEPS - 1):
        cell_ids = find_nearest_centroids(unit_vectors, centroids)
        sums = np.column_stack(
            [
                np.bincount(cell_ids, component, len(centroids))
                for component in unit_vectors.T
            ]
        )
        centroids = _normalize_vectors(sums.astype(np.float32), centroids)
    return find_nearest_centroids(unit_vectors, centroids)


def fit_centroids(items: DataFrame, n_cells: int, seed: int = 0) -> np.ndarray:
    """Fit spherical k-means on ``item_id`` and unit ``vector``, with random initialization and one pass per iteration."""
    centroids = to_matrix(
        sample_n(items, ["item_id"], n_cells, seed).toArrow()["vector"]
    ).astype(np.float64)

    def sum_vectors_by_cell(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros_like(centroids)
        for batch in batches:
            unit_vectors = to_matrix(batch["vector"])
            np.add.at(
                sums,
                find_nearest_centroids(unit_vectors, centroids),
                np.rint(unit_vectors * _QUANTIZATION_SCALE),
            )
        return sums

    for _ in range(_KMEANS_STEPS if n_cells > 1 else 0):
        sums = sum_over_tasks(
            items.select("vector"), sum_vectors_by_cell, centroids.size
        )
        centroids = _normalize_vectors(sums.reshape(centroids.shape), centroids)
    return centroids


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _sines_from_cosines(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(1 - cosines * cosines, 0))
