import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.functions.arrow import from_matrix
from millrace.llm import quality, queries
from millrace.llm.quality import score_quality, url_host, url_section
from millrace.llm.word_evidence import (
    PRIOR_TEXTS,
    N_HASH_SLOTS,
    WordEvidence,
    feature_indices,
)
from millrace.llm.words import Words
from millrace.runtime import create_local_df
from tests.llm.support import (
    documents,
    generate_random_words,
    generate_random_text,
    read_table_rows,
)
from tests.support import assert_rows


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_held_out_accuracy(spark, small):
    train_labels_df = queries.read(spark, small, "labels").filter("doc_id % 2 = 0")
    scored_df = score_quality(
        queries.read(spark, small, "documents"),
        train_labels_df,
        **queries.document_site_columns(),
    )
    predictions = dict(scored_df.select("doc_id", "kept").collect())
    pairs = [
        (label, predictions[doc_id])
        for doc_id, label in read_table_rows(small, "labels", "doc_id", "quality")
        if doc_id % 2
    ]
    assert pairs.count((1, False)) <= 0.02 * pairs.count((1, True))
    assert pairs.count((0, True)) <= 0.1 * pairs.count((0, False))


def test_site_priors_rank_identical_texts_with_shrinkage_for_sparse_sites(
    spark, many_partitions
):
    labels_by_site = {
        "good.example/a": [1] * 40,
        "good.example/b": [1] * 38 + [0] * 2,
        "good.example/ads": [0] * 36 + [1] * 4,
        "good.example/new": [],
        "fine.example/a": [1] * 39 + [0],
        "spam.example/a": [0] * 39 + [1],
        "spam.example/b": [0] * 40,
        "spam.example/new": [],
        "once.example/a": [0],
        "never.example/a": [],
    }
    rows = [
        (site, label)
        for site, site_labels in labels_by_site.items()
        for label in [*site_labels, None]
    ]
    labels_df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, site string, quality int",
    )
    docs_df = labels_df.selectExpr(
        "doc_id",
        "concat('https://', site, '/page?x=1') AS url",
        "'The same text.' AS text",
    )
    scored_rows = score_quality(
        docs_df, labels_df, url_host("url"), url_section("url")
    ).collect()
    scores = {
        rows[row.doc_id][0]: row.score
        for row in scored_rows
        if rows[row.doc_id][1] is None
    }
    assert (
        scores["good.example/a"] > 0.9 > scores["good.example/new"] > 0.55
        and scores["good.example/ads"] < 0.25
    )
    assert (
        scores["spam.example/new"]
        < 0.1
        < scores["once.example/a"]
        < scores["never.example/a"]
    )
    assert scores["never.example/a"] == pytest.approx(0.5, abs=0.02)


def test_edge_case_rows_without_valid_labels(spark):
    rows = [
        (1, "Some text."),
        (1, "Some text."),
        (None, "No id"),
        (2, None),
        (3, " \n"),
        (4, generate_random_text(1, 100_000)),
    ]
    invalid_labels_df = labels(spark, [(1, None), (4, 9), (None, 0)])
    scored_df = score_quality(
        documents(spark, rows), invalid_labels_df, F.col("host"), F.col("lang")
    )
    expected = [
        (1, 0.5, True),
        (1, 0.5, True),
        (None, 0.5, True),
        (2, 0.0, False),
        (3, 0.0, False),
        (4, 0.5, True),
    ]
    assert_rows(scored_df.select("doc_id", "score", "kept"), expected)


def test_word_features_separate_texts_with_similar_statistics(spark):
    rng = random.Random(0)
    common_words = generate_random_words("common", 300)
    topics = [generate_random_words(n, 60) for n in (0, 1)]
    # Synthetic texts with the same structure: 40 nine-letter words, 20% of them from the class's topic vocabulary.
    samples = [
        rng.sample(common_words, 32) + rng.sample(topics[n % 2], 8) for n in range(600)
    ]
    rows = [
        (n, " ".join(word.ljust(9, "x") for word in rng.sample(words, 40)))
        for n, words in enumerate(samples)
    ]
    labels_df = labels(spark, [(n, n % 2) for n in range(400)])
    scored_df = score_quality(
        documents(spark, rows), labels_df, F.col("source"), F.col("lang")
    )
    assert scored_df.filter("doc_id >= 400 AND kept = (doc_id % 2 = 1)").count() >= 198


def test_word_evidence_matches_out_of_fold_counts(spark):
    rng = random.Random(1)
    vocabulary = generate_random_words(1, 8)
    unigrams = [
        rng.choices(vocabulary[n % 2 :][:7], k=rng.randint(1, 9)) for n in range(60)
    ]
    texts = [" ".join(words) for words in unigrams]
    folds = [
        feature_indices(Words.normalized(pa.array([text])))[0, 0] // (2 * N_HASH_SLOTS)
        for text in texts
    ]

    def mean_weight(features, doc_index):
        out_of_fold = [
            [n for n in range(label, 60, 2) if folds[n] != folds[doc_index]]
            for label in (0, 1)
        ]
        neg_counts, pos_counts = (
            Counter(feature for n in indices for feature in set(features[n]))
            for indices in out_of_fold
        )
        prior = (pos_counts.total() + 1) / (pos_counts.total() + neg_counts.total() + 2)
        odds = [
            (pos_counts[feature] + PRIOR_TEXTS * prior)
            / (neg_counts[feature] + PRIOR_TEXTS * (1 - prior))
            for feature in features[doc_index]
        ]
        return np.log(odds).mean() - math.log(prior / (1 - prior))

    bigrams = [list(zip([None, *words], words)) for words in unigrams]
    expected = [
        [*(mean_weight(features, n) for n in range(60)), 0]
        for features in (unigrams, bigrams)
    ]
    examples_df = create_local_df(
        spark, [(n % 2, text) for n, text in enumerate(texts)], "label int, text string"
    )
    actual = WordEvidence.fit(examples_df.repartition(3)).weigh(
        pa.array([*texts, " ?"])
    )
    assert actual == pytest.approx(np.array(expected), abs=1e-5)


def test_classifier_matches_reference_gradient_ascent(spark):
    rng = np.random.default_rng(2)
    features = (rng.normal(size=(200, 3)) * [1, 5, 0.2]).astype(np.float32)
    targets = (features[:, 0] + rng.normal(size=200) > 0.3).astype(int)
    design = np.column_stack(
        [(features - features.mean(0)) / features.std(0), np.ones(200)]
    )
    weights = np.zeros(4)
    for _ in range(5000):
        weights += 0.01 * (
            design.T @ (targets - 1 / (1 + np.exp(-design @ weights)))
            - quality._RIDGE_PENALTY * weights
        )
    examples = pa.table(
        {"doc_id": np.arange(200), "label": targets, "features": from_matrix(features)}
    )
    log_odds, _ = quality._fit_classifier(examples)
    features_df = create_local_df(
        spark, enumerate(features.tolist()), "doc_id long, features array<float>"
    )
    assert_rows(
        features_df.select("doc_id", log_odds),
        enumerate(design @ weights),
        tolerance=1e-4,
    )


def test_site_posteriors_match_reference_implementation(spark):
    rng = random.Random(3)
    rates = {"a": 0.85, "b": 0.5, "c": 0.2}
    sites = [(rng.choice("aabc"), rng.choice("xxyz")) for _ in range(300)]
    targets = [
        int(rng.random() < rates[host] - 0.2 * (path == "y")) for host, path in sites
    ]
    groups = defaultdict(list)
    for site, target in zip(sites, targets):
        for depth in range(3):
            groups[site[:depth]].append(target)

    def posterior_mean(site, prior, strength, left_out=()):
        return (strength * prior + sum(groups[site]) - sum(left_out)) / (
            strength + len(groups[site]) - len(left_out)
        )

    def estimate_prior_strength(priors):
        site_stats = [
            (sum(groups[site]), len(groups[site]), prior)
            for site, prior in priors.items()
        ]
        excess_variance = sum(
            (n_positive - n * prior) ** 2 / n - prior * (1 - prior)
            for n_positive, n, prior in site_stats
        )
        return (
            sum((n - 1) * prior * (1 - prior) for _, n, prior in site_stats)
            / excess_variance
            - 1
        )

    global_rate = posterior_mean((), (sum(targets) + 1) / 302, 2)
    host_strength = estimate_prior_strength({site[:1]: global_rate for site in sites})
    path_strength = estimate_prior_strength(
        {site: posterior_mean(site[:1], global_rate, host_strength) for site in sites}
    )
    assert 1 < host_strength < 1000 and 1 < path_strength < 1000
    host_posteriors = [
        posterior_mean(site[:1], global_rate, host_strength, [target])
        for site, target in zip(sites, targets)
    ]
    path_posteriors = [
        posterior_mean(site, prior, path_strength, [target])
        for site, target, prior in zip(sites, targets, host_posteriors)
    ]
    rows = [
        (n, *site, target, "The same text.")
        for n, (site, target) in enumerate(zip(sites, targets))
    ]
    labelled_df = create_local_df(
        spark, rows, "doc_id long, host string, path string, quality int, text string"
    )
    scored_df = score_quality(labelled_df, labelled_df, F.col("host"), F.col("path"))
    assert_rows(
        scored_df.select("doc_id", "host_prior", "path_prior"),
        zip(range(300), host_posteriors, path_posteriors),
    )


def test_training_uses_all_labelled_rows_of_large_input(spark, monkeypatch):
    original_fit, row_counts = WordEvidence.fit, []
    monkeypatch.setattr(
        WordEvidence,
        "fit",
        lambda examples: row_counts.append(examples.count()) or original_fit(examples),
    )
    original_fit_classifier = quality._fit_classifier
    fits = []
    monkeypatch.setattr(
        quality,
        "_fit_classifier",
        lambda examples: fits.append(original_fit_classifier(examples)) or fits[0],
    )
    labelled_df = spark.range(50_100).selectExpr(
        "id AS doc_id", "'one text' AS text", "int(id % 3 = 0) AS quality"
    )
    score_quality(labelled_df, labelled_df, F.lit("host"), F.lit("path"))
    assert row_counts == [50_100] and fits[0][1] == 16_701 / 50_102


def test_distributed_and_local_classifier_fits_match(spark):
    columns = (
        "array(float(sin(id)), float(id % 7), 1F) AS features",
        "int(sin(id) + cos(id * id) > 0) AS label",
    )
    examples_df = spark.range(0, 500, 1, 3).selectExpr(*columns)
    (distributed_log_odds, _), (local_log_odds, _) = map(
        quality._fit_classifier, (examples_df, examples_df.toArrow())
    )
    assert (
        examples_df.agg(F.max(F.abs(distributed_log_odds - local_log_odds))).first()[0]
        < 1e-9
    )
