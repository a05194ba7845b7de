"""Lossless prefilter for approximate matching: find positions where several seeds of one item occur close together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from millrace.llm.arrays import (
    HashIndex,
    counts_to_offsets,
    ragged_indices,
    run_offsets,
)

_HITS_AT_ONCE = 1 << 18


class SeedIndex:
    """Item ``i`` is a candidate wherever ``min_hits[i]`` of ``spans[i]`` consecutive hashes are in ``seeds[i]``."""

    def __init__(
        self,
        seeds: list[np.ndarray],
        min_hits: np.ndarray | int,
        spans: np.ndarray | int,
    ):
        seeds = [np.unique(item_seeds) for item_seeds in seeds]
        hashes = np.concatenate([np.empty(0, np.uint64), *seeds])
        order = np.argsort(hashes)
        self._index = HashIndex(hashes)
        self._bounds = run_offsets(hashes[order])
        self._items = ragged_indices(
            np.array([len(item_seeds) for item_seeds in seeds], np.int64)
        )[0][order]
        self._needed, self._spans = (
            np.full(len(seeds), value, np.int64) for value in (min_hits, spans)
        )

    def clusters(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (positions, items) for the candidate windows in ``hashes`` that start at a seed."""
        positions, keys = self._index.find(hashes)
        counts = np.diff(self._bounds)[keys]
        max_span = self._spans.max(initial=0)
        batch_bounds = run_offsets(counts_to_offsets(counts)[:-1] // _HITS_AT_ONCE)
        stride = len(hashes) + max_span
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            batch = slice(
                start, np.searchsorted(positions, positions[end - 1] + max_span)
            )
            hit_idx, posting_idx = ragged_indices(counts[batch])
            items = self._items[self._bounds[keys[batch]][hit_idx] + posting_idx]
            # Pack (item, position) into one sort key. The stride is large enough that no span crosses items.
            packed = np.sort(items * stride + positions[batch][hit_idx])
            items, hit_positions = np.divmod(packed, stride)
            last_hit = np.arange(len(packed)) + self._needed[items] - 1
            within_span = (last_hit < len(packed)) & (
                packed.take(last_hit, mode="clip") - packed < self._spans[items]
            )
            is_cluster_start = within_span & (hit_positions <= positions[end - 1])
            yield hit_positions[is_cluster_start], items[is_cluster_start]
