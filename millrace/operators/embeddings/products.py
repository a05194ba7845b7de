"""Multiplicative similarity (3CosMul; Levy and Goldberg, 2014), with upper bounds over bounding cones.

A term's similarity is ``(1 + cosine) / 2``. The score is the product of the positive terms' similarities divided by
the product of the negative terms' similarities, each raised to the absolute value of its weight.

Optimizing each term independently over a cone gives a loose bound, because no single vector is optimal for all terms.
The log score is therefore also bounded by a linear function: tangents bound the logarithms of the positive terms from
above, and chords bound those of the negative terms from below. This function is maximized at a single point of the
cone. The tighter of the two bounds is used.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.functions.arrow import to_matrix, to_numpy
from millrace.operators.embeddings.cones import BoundingCones
from millrace.operators.embeddings.tiles import in_slices, rough, rough_error

# Keeps the multiplicative score finite when a word is the exact opposite of a negative example.
_DIVISOR_OFFSET = 0.000001
# Below this similarity the logarithm is too steep for a linear bound to be useful.
_MIN_SIMILARITY = 1e-3
_MIN_CHORD_LENGTH = 1e-6
# Below this threshold, a qualifying product may underflow in single precision.
_MIN_APPROX_THRESHOLD = 1e-30


class CosMulScorer:
    """3CosMul scorer for queries with per-term unit vectors (``units``) and ``weights``."""

    def __init__(self, queries: pa.Table):
        weights = to_numpy(pc.list_flatten(queries["weights"]))
        self._sizes = to_numpy(pc.list_value_length(queries["weights"]))
        # Sort terms by sign so that queries with the same structure align and can be multiplied without a mask.
        sign_order = np.lexsort(
            (np.sign(weights), np.repeat(np.arange(len(queries)), self._sizes))
        )
        self._units = to_matrix(pc.list_flatten(queries["units"]))[sign_order]
        self._weights = weights[sign_order]
        self._firsts = np.cumsum(self._sizes) - self._sizes

    def scores(self, rows: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
        return self._by_size(
            rows,
            len(unit_vectors),
            lambda terms, weights: _compute_cosmul_scores(
                _compute_term_cosines(terms, unit_vectors), weights
            ),
        )

    def bounds(self, rows: np.ndarray, cones: BoundingCones) -> np.ndarray:
        return self._by_size(
            rows,
            len(cones.centres),
            lambda terms, weights: _bounds(terms, weights, cones),
        )

    def hopeless(
        self, rows: np.ndarray, thresholds: np.ndarray, blocks: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the vectors that score below every query's threshold and can be pruned.

        Similarities and thresholds are relaxed by more than the rounding error, so no qualifying vector is pruned.
        """
        is_prunable = np.ones(sum(map(len, blocks)), bool)
        error = rough_error(self._units.shape[1])
        thresholds = np.where(
            thresholds > _MIN_APPROX_THRESHOLD,
            thresholds / (1 + error * self._sizes[rows]),
            0,
        ).astype(np.float32)
        for batch_indices, terms, weights in self._alike(rows, len(blocks[0])):
            scaled_terms, weights = rough(
                0.5 * terms, 0.5 + error * np.sign(weights)
            ), weights.astype(np.float32)
            factors = (
                _compute_cosmul_factors(
                    _compute_term_cosines(scaled_terms, block), weights
                )
                for block in blocks
            )
            with np.errstate(over="ignore", invalid="ignore"):
                is_prunable &= np.concatenate(
                    [
                        (numerator < thresholds[batch_indices, None] * denominator).all(
                            axis=0
                        )
                        for numerator, denominator in factors
                    ]
                )
        return is_prunable

    def _by_size(
        self, rows: np.ndarray, width: int, score_fn: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Apply ``score_fn`` to batches of term vectors and weights, returning ``width`` values per query."""
        results = np.empty((len(rows), width))
        for batch_indices, terms, weights in self._alike(rows, width):
            results[batch_indices] = score_fn(terms, weights)
        return results

    def _alike(
        self, rows: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Batch queries by term count, yielding indices into ``rows`` and ``[query, term, :]`` vectors and weights."""
        term_counts = self._sizes[rows]
        for n_terms in np.unique(term_counts).tolist():
            group_indices = np.flatnonzero(term_counts == n_terms)
            for batch_indices in map(
                group_indices.take, in_slices(len(group_indices), n_terms * width)
            ):
                term_indices = self._firsts[rows[batch_indices], None] + np.arange(
                    n_terms
                )
                yield batch_indices, self._units[term_indices], self._weights[
                    term_indices, None
                ]


def _compute_term_cosines(terms: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
    return (terms.reshape(-1, terms.shape[2]) @ unit_vectors.T).reshape(
        *terms.shape[:2], len(unit_vectors)
    )


def _compute_cosmul_scores(cosines: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute 3CosMul scores, overwriting ``cosines`` in place."""
    similarities = np.multiply(cosines, 0.5, out=cosines)
    similarities += 0.5
    numerator, denominator = _compute_cosmul_factors(similarities, weights)
    return numerator / (denominator + _DIVISOR_OFFSET)


def _compute_cosmul_factors(
    similarities: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Raise similarities to their absolute weights in place and return the positive and negative term products."""
    if similarities.min() < 0:
        np.maximum(similarities, 0, out=similarities)
    if (np.abs(weights) != 1).any():
        similarities **= np.abs(weights)
    return _multiply_selected_terms(
        similarities, weights > 0
    ), _multiply_selected_terms(similarities, weights < 0)


def _multiply_selected_terms(factors: np.ndarray, mask: np.ndarray) -> np.ndarray:
    if not mask.any() or (mask != mask[0]).any():
        return factors.prod(axis=1, where=mask)
    return functools.reduce(
        np.multiply, (factors[:, term] for term in np.flatnonzero(mask[0]))
    )


def _bounds(terms: np.ndarray, weights: np.ndarray, cones: BoundingCones) -> np.ndarray:
    centre_cosines = _compute_term_cosines(terms, cones.centres)
    is_negative = weights < 0
    min_cosines = -cones.widened(-centre_cosines)
    max_cosines = cones.widened(centre_cosines)
    termwise_bound = _compute_cosmul_scores(
        np.where(is_negative, min_cosines, max_cosines), weights
    )

    low = np.maximum(0.5 + 0.5 * min_cosines, _MIN_SIMILARITY)
    high = np.maximum(0.5 + 0.5 * max_cosines, low + _MIN_CHORD_LENGTH)
    anchors = np.where(is_negative, low, (0.5 + 0.5 * centre_cosines + high) / 2)
    slopes = weights * np.where(
        is_negative, np.log(high / low) / (high - low), 1 / anchors
    )
    intercept = (weights * np.log(anchors) + slopes * (0.5 - anchors)).sum(axis=1)
    # The gradient points along the slope-weighted sum of the terms. Compute that sum's norm in the span of the terms.
    gradient_norm = np.linalg.norm(np.linalg.qr(terms.mT, mode="r") @ slopes, axis=1)
    gradient_cosines = np.divide(
        (slopes * centre_cosines).sum(axis=1),
        gradient_norm,
        out=np.ones_like(intercept),
        where=gradient_norm > 0,
    )
    with np.errstate(over="ignore"):
        joint_bound = np.exp(
            intercept + 0.5 * gradient_norm * cones.widened(gradient_cosines)
        )
    has_valid_chords = ~(is_negative & (low <= _MIN_SIMILARITY)).any(axis=1)
    return np.where(
        has_valid_chords, np.fmin(termwise_bound, joint_bound), termwise_bound
    )
