"""Naive Bayes log-count ratio features from hashed unigrams and bigrams (based on Wang and Manning, 2012).

A feature's weight is the log ratio of its relative frequencies in the two classes, smoothed toward 0 for rare features.
Texts are assigned to folds by content hash and scored with out-of-fold counts. This prevents label leakage from a text
or its duplicates, so a downstream classifier sees the same score distribution in training as on unlabelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.arrow import to_numpy
from millrace.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    ragged_indices,
    run_starts,
    segment_sums,
)
from millrace.llm.corpus import rebatch_by_bytes
from millrace.llm.words import Words
from millrace.runtime import sum_over_tasks

N_FOLDS = 4
N_HASH_SLOTS = 1 << 17
PRIOR_TEXTS = 2.0

# Unigrams and bigrams.
_N_FEATURE_KINDS = 2
_COUNTS_SHAPE = (2, N_FOLDS, _N_FEATURE_KINDS, N_HASH_SLOTS)


@dataclass(frozen=True)
class WordEvidence:
    """Feature ``weights[fold, kind, slot]``, fixed in size regardless of the corpus. Positive weights favour label 1."""

    weights: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> WordEvidence:
        """Fit weights from each feature's document frequency per ``label`` (0 or 1). ``text`` must be non-null."""
        counts = sum_over_tasks(
            examples.select("label", "text"),
            _count_features,
            math.prod(_COUNTS_SHAPE),
            np.float32,
        )
        counts = counts.reshape(_COUNTS_SHAPE)
        out_of_fold = np.subtract(counts.sum(axis=1, keepdims=True), counts, out=counts)
        totals = out_of_fold.sum(axis=-1, keepdims=True)
        class_priors = (totals + 1) / (totals + 1).sum(axis=0)
        out_of_fold /= PRIOR_TEXTS * class_priors
        negative_weights, positive_weights = np.log1p(out_of_fold, out=out_of_fold)
        positive_weights -= negative_weights
        return cls(positive_weights.astype(np.float32) * totals.all(axis=0))

    def weigh(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean unigram and bigram weights, indexed ``[kind, text]``. Texts with no words score 0."""
        words = Words.normalized(texts)
        totals = [
            segment_sums(self.weights.take(indices), words.bounds)
            for indices in feature_indices(words)
        ]
        return totals / np.maximum(words.counts, 1)


def feature_indices(words: Words) -> np.ndarray:
    """Return the flat weight index of each word and of the bigram ending at it, indexed ``[kind, word]``."""
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
    slots = (
        np.stack([hashes, mix64(prev_hashes * GOLDEN_RATIO + hashes)])
        & (N_HASH_SLOTS - 1)
    ).view(np.int64)
    folds = np.repeat(segment_sums(slots[0], words.bounds) % N_FOLDS, words.counts)
    return (
        folds * _N_FEATURE_KINDS + np.arange(_N_FEATURE_KINDS)[:, None]
    ) * N_HASH_SLOTS + slots


def _count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros((2, math.prod(_COUNTS_SHAPE[1:])), np.float32)
    for batch in rebatch_by_bytes(batches):
        words = Words.normalized(batch["text"])
        text_feature_keys = np.sort(
            ragged_indices(words.counts)[0] * counts.shape[1] + feature_indices(words),
            axis=None,
        )
        text_idx, feature_idx = np.divmod(
            text_feature_keys[run_starts(text_feature_keys)], counts.shape[1]
        )
        np.add.at(
            counts, (to_numpy(batch["label"])[text_idx], feature_idx), np.float32(1)
        )
    return counts
