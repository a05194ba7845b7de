"""Vectorized upper bounds on the overlap between pairs of word spans.

The bounds prune most spurious candidates before pairwise alignment and never reject a true match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import counts_to_offsets, ragged_indices, run_offsets

_SLOTS = 1024
_CELLS_PER_BATCH = 1 << 20
_PAIRS_PER_BATCH = 4096


class WordSpans(NamedTuple):
    """Spans over an array of word hashes. Span ``i`` is ``hashes[starts[i]:ends[i]]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between(cls, hashes: np.ndarray, bounds: np.ndarray) -> WordSpans:
        """Build contiguous spans from boundary offsets."""
        return cls(hashes, bounds[:-1], bounds[1:])

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def one(self, index: int) -> np.ndarray:
        """Return the hashes of the span at ``index``."""
        return self.hashes[self.starts[index] : self.ends[index]]

    def take(self, indices: np.ndarray | slice) -> WordSpans:
        """Select the spans at ``indices``."""
        return WordSpans(self.hashes, self.starts[indices], self.ends[indices])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> WordSpans:
        """Slice each span by relative word offsets, clipped to its bounds."""
        return WordSpans(
            self.hashes,
            *(
                self.starts + np.clip(offsets, 0, self.lengths)
                for offsets in (starts, ends)
            ),
        )


def shared_words_upper_bound(a: WordSpans, b: WordSpans) -> np.ndarray:
    """Count the words of ``a`` that may occur in ``b``, per pair. This bounds the longest common subsequence."""
    shared_counts = np.zeros(len(a.starts), np.int64)
    batch_bounds = run_offsets(
        counts_to_offsets(a.lengths + b.lengths + _SLOTS)[:-1] // _CELLS_PER_BATCH
    )
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        in_b = np.zeros((end - start) * _SLOTS, bool)
        in_b[_slots(b.take(slice(start, end)))] = True
        a_slots = _slots(a.take(slice(start, end)))
        shared_counts[start:end] = np.bincount(
            a_slots[in_b[a_slots]] // _SLOTS, minlength=end - start
        )
    return shared_counts


def aligned_words_upper_bound(
    a: np.ndarray,
    i: np.ndarray,
    b: np.ndarray,
    j: np.ndarray,
    span: int,
    max_edits: int,
) -> np.ndarray:
    """Bound the matching words in an alignment through ``a[i]`` and ``b[j]`` of at most ``span`` words per sequence.

    The alignment stays within ``max_edits`` of its diagonal, so only words with a match inside that band are counted.
    """
    max_matches = np.zeros(len(i), np.int64)
    offsets = np.arange(1 - span, span)[:, None]
    for start in range(0, len(i), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        left, right = (
            words.take(pos[batch] + offsets, mode="clip").astype(np.uint16)
            for words, pos in ((a, i), (b, j))
        )
        matched = np.zeros((2, len(offsets) + 1, left.shape[1]), np.int16)
        for shift in range(-max_edits, max_edits + 1):
            left_slice, right_slice = (
                slice(max(delta, 0), len(offsets) + min(delta, 0))
                for delta in (shift, -shift)
            )
            is_equal = left[left_slice] == right[right_slice]
            matched[0, 1:][left_slice] |= is_equal
            matched[1, 1:][right_slice] |= is_equal
        prefix_sums = matched.cumsum(axis=1, dtype=np.int16)
        max_matches[batch] = (
            (prefix_sums[:, span:] - prefix_sums[:, :-span]).max(axis=1).min(axis=0)
        )
    return max_matches


def _slots(spans: WordSpans) -> np.ndarray:
    """Return each word's bitmap slot, computed from its span index and the low bits of its hash."""
    span_idx, positions = ragged_indices(spans.lengths)
    return span_idx * _SLOTS + (
        spans.hashes[spans.starts[span_idx] + positions] & (_SLOTS - 1)
    ).astype(np.int64)
