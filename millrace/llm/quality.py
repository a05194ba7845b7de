"""Score document quality by combining text features and site priors with hierarchical empirical Bayes.

A logistic regression classifier scores each document from text statistics and from word weights learned on the
labelled documents (see :mod:`millrace.llm.word_evidence`).

These scores are aggregated into a Beta posterior for the fraction of good documents in each path and host. A path is
shrunk toward its host, and a host toward the whole corpus. The shrinkage strength is estimated from the between-site
variance, so a sparse site stays near its parent, and sites have no effect if they do not differ. A document's prior is
the leave-one-out posterior of its path, which is combined with its text score using Bayes' rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrow import from_matrix, to_matrix, to_numpy
from millrace.llm.arrays import ngram_hashes, ragged_indices, run_starts, segment_sums
from millrace.llm.corpus import (
    binary_labels,
    replace_text,
    text_hash,
    select_texts,
    drop_rejected,
)
from millrace.llm.word_evidence import WordEvidence
from millrace.llm.words import Words, is_any_of, is_between, is_whitespace, is_wordlike
from millrace.operators.joins import attach
from millrace.runtime import (
    core_count,
    materialize,
    materialize_counted,
    release,
    sum_over_tasks,
)

_RIDGE_PENALTY = 0.1
_MIN_SCALE = 0.05
_NEWTON_STEPS = 25
_CONVERGENCE_TOLERANCE = 1e-9
# Row limits for broadcasting or collecting a table; larger ones stay distributed. The classifier is the same either way.
_MAX_BROADCAST_LABELS = 1_000_000
_MAX_COLLECTED_EXAMPLES = 20_000
_MIN_PRIOR = 0.001
_LEAST_CORRELATION, _MOST_CORRELATION = 1e-4, 0.5


def url_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def url_section(url: Column | str) -> Column:
    """Return the first directory of a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    label: str = "quality",
    threshold: float = 0.5,
) -> DataFrame:
    """Score the quality of each row of ``docs``.

    Returns ``doc_id``, ``text_hash``, ``text_score``, ``host_prior``, ``path_prior``, ``score`` and ``kept``.
    ``text_score`` is the classifier's probability of a good document, ``score`` is the posterior, and ``kept`` is
    ``score >= threshold``. ``host`` and ``path`` are expressions over ``docs``; nulls are grouped under an empty name.

    ``labels`` has ``doc_id`` and the ``label`` column (1 is good; values other than 0 and 1 are ignored; conflicts
    resolve to 1). The classifier is fitted on all labelled rows without sampling, and the site posteriors use all
    rows. Duplicate rows each count, and rows with a null id are unlabelled. A text that is null or has no words
    scores 0. If there are no labels, every other text gets a ``text_score`` of 0.5.
    Texts are never truncated. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    site_columns = {
        name: F.coalesce(column.cast("string"), F.lit(""))
        for name, column in {"host": host, "path": path}.items()
    }
    texts = select_texts(docs, text_hash=text_hash(), **site_columns)
    doc_labels = binary_labels(labels, label)
    evidence_broadcast = docs.sparkSession.sparkContext.broadcast(
        _fit_word_evidence(docs, doc_labels)
    )
    features = replace_text(
        texts,
        lambda batch: _extract_text_features(batch, evidence_broadcast.value),
        "n_words long, features array<float>",
    )
    rows = materialize(attach(features, doc_labels, "doc_id", "left"))
    evidence_broadcast.destroy()
    examples = rows.filter("n_words > 0 AND label IS NOT NULL").select(
        "label", "features"
    )
    fits_on_driver = examples.count() <= _MAX_COLLECTED_EXAMPLES
    examples = (
        examples.toArrow()
        if fits_on_driver
        else materialize(examples).coalesce(core_count(docs.sparkSession))
    )
    log_odds, base_rate = _fit_classifier(examples)
    text_score = F.when(F.col("n_words") > 0, _sigmoid(log_odds)).otherwise(0.0)
    rows_with_priors = _with_site_priors(
        rows.withColumn("text_score", text_score), base_rate
    )
    posterior = _sigmoid(
        log_odds + _logit(F.col("path_prior")) - math.log(base_rate / (1 - base_rate))
    )
    scored = rows_with_priors.withColumn(
        "score", F.when(F.col("n_words") > 0, posterior).otherwise(0.0)
    )
    meets_threshold = (F.col("score") >= threshold).alias("kept")
    return scored.select(
        "doc_id",
        "text_hash",
        "text_score",
        "host_prior",
        "path_prior",
        "score",
        meets_threshold,
    )


def remove_low_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, **kwargs
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`score_quality`, unchanged.

    Rows with the same id and text are kept or dropped together.
    """
    return drop_rejected(
        docs, score_quality(docs, labels, host, path, **kwargs).filter("NOT kept")
    )


def _fit_word_evidence(docs: DataFrame, doc_labels: DataFrame) -> WordEvidence:
    """Count the words of all labelled rows. Small label tables are broadcast to avoid shuffling the texts."""
    doc_ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    matched_labels, n_matched = materialize_counted(
        doc_labels.join(doc_ids, "doc_id", "left_semi")
    )
    join_hint = "broadcast" if n_matched <= _MAX_BROADCAST_LABELS else "shuffle_hash"
    evidence = WordEvidence.fit(
        select_texts(docs).join(matched_labels.hint(join_hint), "doc_id")
    )
    release(matched_labels)
    return evidence


def _with_site_priors(rows: DataFrame, base_rate: float) -> DataFrame:
    """Add the leave-one-out posterior means of each row's host and path.

    A labelled document counts as one trial. An unlabelled one is weighted by the fraction of label variance that the
    classifier explains, so an uninformative classifier does not outweigh a site's labels.
    """
    has_words = F.col("n_words") > 0
    score_variance = (
        rows.filter(has_words)
        .agg(F.avg((F.col("text_score") - base_rate) ** 2))
        .first()[0]
        or 0.0
    )
    reliability = min(score_variance / (base_rate * (1 - base_rate)), 1.0)
    trials = (
        F.when(~has_words, 0.0)
        .when(F.col("label").isNotNull(), 1.0)
        .otherwise(reliability)
    )
    deviation = F.when(
        has_words, F.coalesce("label", "text_score") - base_rate
    ).otherwise(0.0)
    weighted_rows = rows.withColumns(
        {"trials": trials, "good": trials * base_rate + deviation}
    )

    def sum_counts(level: str, source_prefix: str = "") -> Iterator[Column]:
        return (
            F.sum(f"{source_prefix}{metric}").alias(f"{level}_{metric}")
            for metric in ("good", "trials")
        )

    def posterior_mean(
        level: str, prior: Column, strength: float, leave_out: bool = True
    ) -> Column:
        n_good, n_trials = (
            F.col(f"{level}_{metric}") - (F.col(metric) if leave_out else 0)
            for metric in ("good", "trials")
        )
        mean = (strength * prior + n_good) / (strength + n_trials)
        return F.least(F.greatest(mean, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))

    path_totals = materialize(
        weighted_rows.groupBy("host", "path").agg(*sum_counts("path"))
    )
    host_totals = path_totals.groupBy("host").agg(*sum_counts("host", "path_"))
    site_totals = materialize(attach(path_totals, host_totals, "host"))
    corpus_posterior = path_totals.agg(*sum_counts("all", "path_")).select(
        posterior_mean("all", F.lit(base_rate), 2.0, leave_out=False)
    )
    global_prior = F.lit(corpus_posterior.first()[0])
    host_strength = _estimate_prior_strength(host_totals, "host", global_prior)
    path_strength = _estimate_prior_strength(
        site_totals,
        "path",
        posterior_mean("host", global_prior, host_strength, leave_out=False),
    )
    host_prior = posterior_mean("host", global_prior, host_strength)
    priors = {
        "host_prior": host_prior,
        "path_prior": posterior_mean("path", host_prior, path_strength),
    }
    return attach(weighted_rows, site_totals, ["host", "path"]).withColumns(priors)


def _estimate_prior_strength(
    site_totals: DataFrame, level: str, prior: Column
) -> float:
    """Estimate the prior's effective sample size by the method of moments for the beta-binomial distribution."""
    n_good = F.col(f"{level}_good")
    n_trials = F.col(f"{level}_trials")
    variance = prior * (1 - prior)
    excess_variance = F.sum((n_good - n_trials * prior) ** 2 / n_trials - variance)
    correlation = (
        site_totals.filter(n_trials > 1)
        .agg(F.try_divide(excess_variance, F.sum((n_trials - 1) * variance)))
        .first()[0]
    )
    return 1 / min(max(correlation or 0.0, _LEAST_CORRELATION), _MOST_CORRELATION) - 1


def _fit_classifier(examples: DataFrame | pa.Table) -> tuple[Column, float]:
    """Fit a ridge logistic regression using Newton's method.

    Returns the log odds as an expression over ``features``, and the base rate of good examples.
    """
    first_row = (
        examples[:1] if isinstance(examples, pa.Table) else examples.limit(1).toArrow()
    )
    if not len(first_row):
        return F.lit(0.0), 0.5
    n_params = len(first_row["features"][0]) + 1

    def compute_moments(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        columns = np.column_stack([features, labels])
        return np.stack([(columns**power).sum(axis=0) for power in range(3)])

    counts, sums, sums_of_squares = _sum_over_batches(
        examples, compute_moments, (3, n_params)
    )
    mean = (sums / counts)[:-1]
    scale = np.sqrt(
        np.maximum((sums_of_squares / counts)[:-1] - mean**2, _MIN_SCALE**2)
    )
    weights = np.zeros(n_params)

    def compute_hessian_and_gradient(
        features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        fitted = (1 + np.tanh(design @ weights / 2)) / 2
        return np.vstack(
            [design.T * (fitted * (1 - fitted)) @ design, design.T @ (labels - fitted)]
        )

    for _ in range(_NEWTON_STEPS):
        derivatives = _sum_over_batches(
            examples, compute_hessian_and_gradient, (n_params + 1, n_params)
        )
        step = np.linalg.solve(
            derivatives[:-1] + _RIDGE_PENALTY * np.eye(n_params),
            derivatives[-1] - _RIDGE_PENALTY * weights,
        )
        weights += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    weights[:-1] /= scale
    terms = (
        F.col("features")[i] * weight for i, weight in enumerate(weights[:-1].tolist())
    )
    return sum(terms, F.lit(float(weights[-1] - mean @ weights[:-1]))), float(
        (sums[-1] + 1) / (counts[-1] + 2)
    )


def _sum_over_batches(
    examples: DataFrame | pa.Table,
    batch_fn: Callable[..., np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``batch_fn(features, labels)`` over all batches of examples."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            total += batch_fn(
                to_matrix(batch["features"]).astype(np.float64),
                to_numpy(batch["label"]),
            )
        return total

    if isinstance(examples, pa.Table):
        return sum_partition(iter(examples.combine_chunks().to_batches()))
    return sum_over_tasks(examples, sum_partition, math.prod(shape)).reshape(shape)


def _extract_text_features(texts: pa.Array, evidence: WordEvidence) -> dict:
    """Extract word weights and language-agnostic statistics that separate prose from spam, menus and repetition.

    The square root of each ratio is included as an additional feature.
    """
    words = Words.between_whitespace(texts)
    data = words.data
    n_words = np.maximum(words.counts, 1)
    hashes = words.hashes()
    wordlike_mask = is_wordlike(data)
    whitespace_mask = is_whitespace(data)
    text_idx = ragged_indices(words.counts)[0]
    n_bytes = np.maximum(segment_sums(words.ends - words.starts, words.bounds), 1)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets))

    def count_duplicates(ngrams: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(text_idx.astype(np.uint64) << 40 | ngrams >> 24)
        return words.counts - np.diff(
            np.searchsorted(run_starts(sorted_keys), words.bounds)
        )

    words_remaining = (words.bounds[text_idx + 1] - np.arange(len(text_idx))).astype(
        np.uint64
    )
    byte_stats = [
        count_bytes(is_between(data, "A", "Z")),
        count_bytes(is_between(data, "0", "9")),
        count_bytes(is_any_of(data, "!?")),
        count_bytes(~(wordlike_mask | whitespace_mask | is_any_of(data, ".,!?'\"-"))),
    ]
    word_stats = [
        count_bytes(data == ord("\n")),
        segment_sums(data[words.ends - 1] == ord("."), words.bounds),
        segment_sums(~wordlike_mask[words.starts], words.bounds),
        segment_sums(
            (hashes == np.roll(hashes, -1)) & (words_remaining > 1), words.bounds
        ),
        count_duplicates(
            np.where(
                words_remaining > 2, ngram_hashes(hashes, 3), words_remaining << 24
            )
        ),
    ]
    ratios = np.minimum(np.concatenate([byte_stats / n_bytes, word_stats / n_words]), 1)
    length_features = [np.log10(n_words) / 4, np.log10(n_bytes / n_words)]
    features = np.concatenate(
        [ratios, np.sqrt(ratios), length_features, evidence.weigh(texts)]
    ).T.astype(np.float32)
    return {"n_words": words.counts, "features": from_matrix(features)}


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
