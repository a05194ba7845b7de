"""An inverted file (IVF) index that finds similar unit vectors without an all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import counts_to_offsets, run_starts
from millrace.operators.embeddings.cones import BoundingCones, assign_cells_locally

_COSINES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class IVFConfig:
    """IVF settings. ``n`` vectors get about ``cells_per_root * sqrt(n)`` cells, so query cost scales with ``sqrt(n)``.

    Each vector is indexed in its ``copies`` nearest cells, and each query searches its ``probes`` nearest cells.
    Increasing either improves recall. With ``cells_per_root=0`` there is one cell, and the search is exhaustive.
    """

    cells_per_root: float = 4.0
    copies: int = 12
    probes: int = 3


@dataclass(frozen=True)
class IVFIndex:
    """An IVF index. Cell ``i`` has centroid ``centres[i]`` and a list ``members[i]`` of indices into ``units``."""

    units: np.ndarray
    centres: np.ndarray
    members: list[np.ndarray]
    probes: int

    @classmethod
    def build(cls, units: np.ndarray, config: IVFConfig = IVFConfig()) -> IVFIndex:
        """Index the unit vectors in ``units``, clustering them into cells with spherical k-means."""
        if not len(units):
            return cls(units, units, [], config.probes)
        n_cells = max(config.cells_per_root * math.sqrt(len(units)), 1)
        cell_ids = assign_cells_locally(units, math.ceil(len(units) / n_cells))
        order = np.argsort(cell_ids, kind="stable")
        centroids = BoundingCones.around(
            units[order], run_starts(cell_ids[order])
        ).centres
        return cls(
            units,
            centroids,
            _build_inverted_lists(units, centroids, config.copies),
            config.probes,
        )

    def close_pairs(
        self, queries: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and vector indices for pairs in a probed cell with similarity of at least ``min_cosine``.

        A pair that shares several cells may be returned more than once.
        """
        for query_ids, member_ids in self.visits(queries):
            units = self.units.take(member_ids, axis=0).T
            batch_size = max(_COSINES_PER_BATCH // len(member_ids), 1)
            for start in range(0, len(query_ids), batch_size):
                batch_ids = query_ids[start : start + batch_size]
                rows, cols = np.divmod(
                    np.flatnonzero(
                        queries.take(batch_ids, axis=0) @ units >= min_cosine
                    ),
                    len(member_ids),
                )
                if len(rows):
                    yield batch_ids[rows], member_ids[cols]

    def visits(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and member indices of each non-empty probed cell."""
        if len(queries) and self.members:
            for query_ids, member_ids in zip(
                _build_inverted_lists(queries, self.centres, self.probes), self.members
            ):
                if len(query_ids) and len(member_ids):
                    yield query_ids, member_ids


def _build_inverted_lists(
    units: np.ndarray, centroids: np.ndarray, k: int
) -> list[np.ndarray]:
    """For each centroid, return the indices of the vectors that have it among their ``k`` nearest centroids."""
    k = min(k, len(centroids))
    batch_size = max(_COSINES_PER_BATCH // len(centroids), 1)
    nearest_cells = np.empty((len(units), k), np.min_scalar_type(len(centroids)))
    for start in range(0, len(units), batch_size):
        cosines = units[start : start + batch_size] @ centroids.T
        for rank in range(k):
            best_cells = nearest_cells[start : start + batch_size, rank] = (
                cosines.argmax(axis=1)
            )
            cosines[np.arange(len(best_cells)), best_cells] = -np.inf
    member_ids = (np.argsort(nearest_cells.ravel(), kind="stable") // k).astype(
        np.int32
    )
    return np.split(
        member_ids,
        counts_to_offsets(np.bincount(nearest_cells.ravel(), minlength=len(centroids)))[
            1:-1
        ],
    )
