"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Each sentence gets a logistic score from its cues, and the document score is the noisy-or of the sentence scores,
``1 - prod(1 - score)``. Labels exist only at the document level. Fitting the noisy-or to them trains the sentence
model, which can then locate the offending sentences.

Cues are the selected features: words, stems and bigrams that are significantly more frequent in toxic documents.
Spark counts them and reduces each labelled document to a bag of per-sentence cues; the weights are fitted to a
bounded sample of those bags.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import draws
from millrace.functions.arrow import to_numpy
from millrace.llm.arrays import (
    HashIndex,
    from_list_array,
    ngram_hashes,
    mix64,
    ragged_indices,
    run_offsets,
    segment_sums,
    to_list_array,
)
from millrace.llm.corpus import (
    binary_labels,
    rebatch_by_bytes,
    sample_labelled_rows,
    map_text_batches,
    replace_text,
    select_texts,
)
from millrace.llm.words import Words, is_any_of, is_whitespace
from millrace.runtime import (
    materialize_counted,
    materialize_observed,
    release,
    sum_over_tasks,
)

_STEM_BYTES = range(3, 13)
_MIN_TOXIC_DOCS = 2
_CANDIDATES_PER_PASS = 500_000
_MIN_LIFT = 3.0
_MIN_G_STATISTIC = 10.0
_STEPS, _RATE, _PENALTY = 300, 0.3, 3.0


@dataclass(frozen=True)
class _Sentences:
    """Sentence ``i`` spans ``words`` ``firsts[i]:firsts[i + 1]``; ``bounds`` holds each text's sentence offsets."""

    words: Words
    firsts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Sentences:
        """Split texts into sentences at newlines and at ``.``, ``?`` or ``!`` followed by whitespace."""
        words = Words.normalized(texts)
        is_terminator = (words.data == ord("\n")) | (
            is_any_of(words.data, ".!?") & np.roll(is_whitespace(words.data), -1)
        )
        sentence_starts = np.union1d(
            np.searchsorted(words.starts, np.flatnonzero(is_terminator)), words.bounds
        )
        return cls(
            words, sentence_starts, np.searchsorted(sentence_starts, words.bounds)
        )

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all words, stems and within-sentence bigrams, and the starting word index of each."""
        words = self.words
        word_hashes = self.words.hashes()
        word_idx, extra_bytes = ragged_indices(
            np.clip(words.ends - words.starts - _STEM_BYTES.start, 0, len(_STEM_BYTES))
        )
        starts = words.starts[word_idx]
        stem_hashes = replace(
            words, starts=starts, ends=starts + _STEM_BYTES.start + extra_bytes
        ).hashes()
        bigram_starts = np.delete(np.arange(len(word_hashes)), self.firsts[1:] - 1)
        hashes = np.concatenate(
            [word_hashes, ~stem_hashes, ngram_hashes(word_hashes, 2)[bigram_starts]]
        )
        return hashes, np.concatenate(
            [np.arange(len(word_hashes)), word_idx, bigram_starts]
        )

    def cues(self, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, cue) index pairs for features found in ``index``, ordered by sentence."""
        hashes, word_idx = self.features()
        hits, cue_idx = index.find(hashes)
        pairs = np.unique(
            (np.searchsorted(self.firsts, word_idx[hits], "right") - 1) << 32 | cue_idx
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def text_of(self, sentences: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, sentences, "right") - 1

    def spans(self, sentences: np.ndarray) -> np.ndarray:
        """Return each given sentence's span, from first to last word, as code point offsets into its text."""
        words = self.words
        offsets = [
            words.starts[self.firsts[sentences]],
            words.ends[self.firsts[sentences + 1] - 1],
        ]
        offsets = np.array([words.offsets[self.text_of(sentences)], *offsets])
        offsets -= np.searchsorted(np.flatnonzero(words.data >> 6 == 2), offsets)
        return offsets[1:] - offsets[0]


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's log odds are ``bias`` plus the ``weights`` of its ``cues``, which are sorted feature hashes."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_examples: int = 30_000,
        max_occurrences: int = 2_000_000,
    ) -> ToxicityModel:
        """Train on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

        Feature selection uses the whole sample. If it contains more than ``max_occurrences`` cue occurrences, the
        weights are fitted to a subsample of complete examples with approximately that many.

        ``labels`` has ``doc_id`` and the ``label`` column. Labels other than 0 and 1 are ignored, and conflicts resolve
        to 1. Duplicate documents count once. Without toxic examples, the model predicts nothing as toxic.
        """
        sample = sample_labelled_rows(binary_labels(labels, label), max_examples)
        labelled = select_texts(docs).join(F.broadcast(sample), "doc_id").distinct()
        examples, sizes = materialize_observed(
            labelled, clean=F.expr("count_if(label = 0)"), toxic=F.sum("label")
        )
        cues = _select_features(
            examples, np.array([[sizes["clean"]], [sizes["toxic"] or 0]])
        )
        weights, bias = _fit_noisy_or(
            _build_bags(examples, cues, max_occurrences), len(cues)
        )
        release(examples)
        return cls(cues[weights > 0], weights[weights > 0], bias)

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Score documents, returning one row per input row, including duplicates and rows with a null id.

        The columns are ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``), ``n_sentences``
        and ``offending``: the sentences that individually reach the threshold, each with ``start``, exclusive ``end``
        and ``score``. Text that is null or has no words has no sentences and scores 0. Texts are scored in full
        regardless of length. All other columns are ignored, and empty input returns no rows.
        """
        index = HashIndex(self.cues)
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> dict:
            sentences = _Sentences.of(texts)
            sentence_idx, cue_idx = sentences.cues(index)
            hazards = np.logaddexp(
                0,
                bias
                + np.bincount(sentence_idx, weights[cue_idx], sentences.bounds[-1]),
            )
            sentence_scores = -np.expm1(-hazards)
            doc_scores = -np.expm1(-segment_sums(hazards, sentences.bounds))
            offending = np.flatnonzero(sentence_scores >= threshold)
            fields = [*sentences.spans(offending), sentence_scores[offending]]
            spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
            return {
                "score": doc_scores,
                "predicted": (doc_scores >= threshold).astype(np.int32),
                "n_sentences": np.diff(sentences.bounds),
                "offending": to_list_array(
                    spans, np.searchsorted(offending, sentences.bounds)
                ),
            }

        spans_type = "array<struct<start: long, end: long, score: double>>"
        schema = (
            f"score double, predicted int, n_sentences long, offending {spans_type}"
        )
        return replace_text(select_texts(docs), score_batch, schema)


def _select_features(examples: DataFrame, class_sizes: np.ndarray) -> np.ndarray:
    """Select cues by testing every feature that occurs in multiple toxic documents, a bounded number per pass."""

    def count_features(batch: pa.RecordBatch) -> dict:
        sentences = _Sentences.of(batch["text"])
        features, word_idx = sentences.features()
        _, first_per_doc = np.unique(
            features + mix64(ragged_indices(sentences.words.counts)[0])[word_idx],
            return_index=True,
        )
        distinct, counts = np.unique(features[first_per_doc], return_counts=True)
        return {"feature": distinct.view(np.int64), "docs": counts}

    doc_counts = map_text_batches(
        examples.filter("label = 1"), count_features, "feature long, docs long"
    )
    frequent = (
        doc_counts.groupBy("feature")
        .agg(F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= _MIN_TOXIC_DOCS)
    )
    frequent, n_candidates = materialize_counted(frequent.select("feature"))
    n_passes = math.ceil(n_candidates / _CANDIDATES_PER_PASS)
    cues = [np.zeros(0, np.uint64)]
    for pass_idx in range(n_passes):
        candidates = to_numpy(
            frequent.filter(F.pmod("feature", F.lit(n_passes)) == pass_idx).toArrow()[
                "feature"
            ]
        )
        cues.append(
            _filter_candidate_features(
                np.sort(candidates.view(np.uint64)), examples, class_sizes
            )
        )
    release(frequent)
    return np.sort(np.concatenate(cues))


def _filter_candidate_features(
    candidates: np.ndarray, examples: DataFrame, class_sizes: np.ndarray
) -> np.ndarray:
    """Compute per-class document frequencies for the sorted candidates and keep the significant ones."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        index = HashIndex(candidates)
        counts = np.zeros((2, len(candidates)))
        for batch in rebatch_by_bytes(batches):
            sentences = _Sentences.of(batch["text"])
            sentence_idx, cue_idx = sentences.cues(index)
            pairs = np.unique(sentences.text_of(sentence_idx) << 32 | cue_idx)
            np.add.at(
                counts, (to_numpy(batch["label"])[pairs >> 32], pairs & 0xFFFFFFFF), 1
            )
        return counts

    doc_counts = sum_over_tasks(
        examples, count_documents, 2 * len(candidates), np.float32
    ).reshape(2, -1)
    return candidates[_is_significant(doc_counts, class_sizes)]


def _is_significant(doc_counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the features that pass the G-test and meet the minimum toxic-to-clean lift."""
    observed = np.stack([doc_counts, class_sizes - doc_counts])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    statistic = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 1)
    )
    clean_rate, toxic_rate = doc_counts / np.maximum(class_sizes, 1)
    return (statistic >= _MIN_G_STATISTIC) & (toxic_rate >= _MIN_LIFT * clean_rate)


def _build_bags(
    examples: DataFrame, cues: np.ndarray, max_occurrences: int
) -> pa.Table:
    """Collect each example's ``label``, ``n_sentences``, and the ``sentences`` and ``cues`` of its cue occurrences.

    If there are more than ``max_occurrences``, examples are downsampled uniformly to about that many occurrences.
    """

    def featurize_batch(texts: pa.Array) -> dict:
        sentences = _Sentences.of(texts)
        sentence_idx, cue_idx = sentences.cues(HashIndex(cues))
        bounds = np.searchsorted(sentence_idx, sentences.bounds)
        return {
            "n_sentences": np.diff(sentences.bounds),
            "sentences": to_list_array(sentence_idx, bounds),
            "cues": to_list_array(cue_idx, bounds),
        }

    schema = "n_sentences long, sentences array<long>, cues array<long>"
    bags, metrics = materialize_observed(
        replace_text(examples, featurize_batch, schema),
        entries=F.expr("sum(size(cues))"),
    )
    collected = bags.filter(
        draws.uniform(1, "doc_id") * (metrics["entries"] or 0) <= max_occurrences
    ).toArrow()
    release(bags)
    return collected.sort_by([("doc_id", "ascending"), ("n_sentences", "ascending")])


def _fit_noisy_or(bags: pa.Table, n_cues: int) -> tuple[np.ndarray, float]:
    """Maximize the label likelihood with Adam. Weights are non-negative, with a larger L1 penalty for rarer cues.

    In terms of hazards, ``-log(1 - score)``, the noisy-or is a sum. Sentences without cues all score the same, so
    only their count per document is needed.
    """
    labels = to_numpy(bags["label"])
    n_sentences = to_numpy(bags["n_sentences"])
    if not (labels * n_sentences).any():
        return np.zeros(n_cues), -np.inf
    cue_idx, bounds = from_list_array(bags["cues"])
    doc_idx, _ = ragged_indices(np.diff(bounds))
    toxic_doc_cues = (
        np.unique((doc_idx << 32 | cue_idx)[labels[doc_idx] == 1]) & 0xFFFFFFFF
    )
    penalties = _PENALTY / np.maximum(np.bincount(toxic_doc_cues, minlength=n_cues), 1)
    runs = run_offsets(doc_idx, from_list_array(bags["sentences"])[0])
    sentence_idx = ragged_indices(np.diff(runs))[0]
    doc_idx = doc_idx[runs[:-1]]
    doc_idx, counts = np.append(
        doc_idx, np.arange(len(labels))
    ), n_sentences - np.bincount(doc_idx, minlength=len(labels))
    counts = np.append(np.ones(len(doc_idx) - len(labels)), counts)

    parameters = np.append(np.zeros(n_cues), np.log(labels.sum() / n_sentences.sum()))
    momentum, variance = np.zeros((2, n_cues + 1))
    for step in range(1, _STEPS + 1):
        hazards = np.logaddexp(
            0,
            parameters[-1]
            + np.bincount(sentence_idx, parameters[cue_idx], len(doc_idx)),
        )
        doc_scores = np.maximum(
            -np.expm1(-np.bincount(doc_idx, counts * hazards)), 1e-12
        )
        logit_grads = (1 - labels / doc_scores)[doc_idx] * counts * -np.expm1(-hazards)
        gradient = np.append(
            np.bincount(cue_idx, logit_grads[sentence_idx], n_cues) + penalties,
            logit_grads.sum(),
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        learning_rate = _RATE * (1 - step / _STEPS) / (1 - 0.9**step)
        parameters -= (
            learning_rate * momentum / np.sqrt(variance / (1 - 0.99**step) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
