import copy
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import language_model, maxent, queries, queries_sql
from millrace.llm.arrays import GOLDEN_RATIO, mix64
from millrace.llm.language_model import LanguageModel, tokenize
from millrace.llm.words import Words
from tests.llm.support import documents, generate_random_words
from tests.support import assert_matches_sql, assert_rows, get_executed_plan


def test_counts_match_sql_and_context_improves_held_out_scores(spark, small):
    scored = queries.language_model_scores(spark, small).cache()
    assert_matches_sql(scored.drop("score"), queries_sql.UNIGRAM_SCORES_SQL, small)
    score, base_score, n_tokens = (
        scored.filter("held_out")
        .groupBy()
        .sum("score", "base_score", "n_tokens")
        .first()
    )
    assert (score - base_score) / n_tokens > 0.05


def test_leaf_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(0)
    tree = maxent.ClassTree.over(rng.zipf(1.5, 300))
    weights = rng.normal(size=(1024, maxent.BRANCHING_FACTOR)).astype(np.float32)
    slots = np.array([[5, 9, leaf, 0] for leaf in range(300)]).ravel()
    scores = maxent.log_probabilities(
        tree, weights, maxent.Tokens(slots, mix64(np.arange(300)), np.arange(300), 0)
    )
    assert (10 ** scores[2::4]).sum() == pytest.approx(1, abs=1e-5)


def test_learns_skip_gram_features_regardless_of_partitioning_and_held_out_data(spark):
    rng = random.Random(1)
    fillers = generate_random_words(1, 3000)
    pairs = [("either", "or"), ("neither", "nor")]
    rows = [
        (n, f" {filler} ".join(rng.choice(pairs))) for n, filler in enumerate(fillers)
    ]
    eval_corpus = tokenize(
        documents(spark, [(1, "Either unseen or"), (2, "either unseen nor")]),
        min_shards=1,
    )

    def fit_and_score(docs):
        model = LanguageModel.fit(
            tokenize(docs, F.col("doc_id") < 0, min_shards=4), table_bits=14, waves=2
        )
        return dict(model.score(eval_corpus).select("doc_id", "score").collect())

    baseline = fit_and_score(documents(spark, rows))
    assert baseline[1] > baseline[2] + 1
    assert fit_and_score(
        documents(spark, [(-1, "either x nor " * 99), *rows[::-1]]).repartition(5)
    ) == pytest.approx(baseline)


def test_untrained_model_matches_unigram_model_on_edge_case_rows(spark):
    rows = [
        (1, "A a É"),
        (1, "A a É"),
        (None, " \t"),
        (2, None),
        (-1, "a é"),
        (-2, "a " * 300_000),
    ]
    corpus = tokenize(documents(spark, rows), F.col("doc_id") < 0, min_shards=2)
    logp_a, logp_accent, logp_eos, logp_oov = (
        math.log10(count / 14) for count in (5, 3, 5, 1)
    )
    expected = [
        *[(1, False, 4, 4, 2 * logp_a + logp_accent + logp_eos)] * 2,
        (None, False, 1, 1, logp_eos),
        (2, False, 1, 1, logp_eos),
        (-1, True, 3, 2, logp_a + logp_oov + logp_eos),
        (-2, True, 300_001, 300_001, 300_000 * logp_a + logp_eos),
    ]
    model = LanguageModel.fit(corpus, n_frequent=1, waves=0)
    assert_rows(
        model.score(corpus), [(*row, row[-1]) for row in expected], tolerance=1e-6
    )


def test_empty_table_produces_empty_model(spark):
    empty_corpus = tokenize(documents(spark, []))
    model = LanguageModel.fit(empty_corpus, table_bits=8)
    assert model.score(empty_corpus).count() == 0
    assert_rows(
        model.score(tokenize(documents(spark, [(1, "a b")]), min_shards=1)),
        [(1, False, 3, 0, 0.0, 0.0)],
    )


def test_scoring_training_corpus_does_not_reshuffle_words(spark):
    rows = [
        (1, "A a  b\n"),
        (1, "A a  b\n"),
        (None, " \t"),
        (2, None),
        (3, ""),
        (-1, "a unseen B"),
    ]
    corpus = tokenize(documents(spark, rows), F.col("doc_id") < 0, min_shards=3)
    model = LanguageModel.fit(corpus, waves=1)
    scored = model.score(corpus)
    assert get_executed_plan(scored).count("Exchange") == 1
    assert Counter(scored.collect()) == Counter(
        model.score(copy.copy(corpus)).collect()
    )
    assert_rows(
        model.vocabulary.selectExpr("string(word)", "count"),
        [("", 5), ("a", 4), ("b", 2)],
    )


def test_blocks_are_balanced_across_tasks_without_changing_weights(spark, monkeypatch):
    rng = random.Random(4)
    words = generate_random_words(4, 200)
    rows = [(n, " ".join(rng.choices(words, k=20))) for n in range(600)]
    corpus = tokenize(
        documents(spark, [*rows, *rows[:5], (None, "a b"), (7, None), (8, "")]),
        min_shards=16,
    )
    n_tasks = spark.sparkContext.accumulator(0)
    sum_squared_sizes = spark.sparkContext.accumulator(0)
    sum_over_tasks = language_model.sum_over_tasks

    def spy_sum_over_tasks(blocks, partial, *args, **kwargs):
        def record_task_size(batches):
            batches = list(batches)
            n_tasks.add(1)
            sum_squared_sizes.add(sum(map(len, batches)) ** 2)
            return partial(batches)

        return sum_over_tasks(blocks, record_task_size, *args, **kwargs)

    monkeypatch.setattr(language_model, "core_count", lambda _: 16)
    model_16_cores = LanguageModel.fit(corpus, table_bits=12, waves=1)
    monkeypatch.setattr(language_model, "core_count", lambda _: 2)
    monkeypatch.setattr(language_model, "sum_over_tasks", spy_sum_over_tasks)
    spark.conf.set("spark.sql.files.minPartitionNum", "16")
    try:
        model_2_cores = LanguageModel.fit(corpus, table_bits=12, waves=1)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert (n_tasks.value, sum_squared_sizes.value) == (4, 4 * 4**2)
    assert model_16_cores.weights.any() and np.allclose(
        model_2_cores.weights, model_16_cores.weights, rtol=1e-6, atol=1e-6
    )


def test_trained_scores_match_per_token_tree_traversal(spark):
    rng = random.Random(2)
    words = generate_random_words(2, 300)
    texts = [
        rng.choices(words, [1 / rank for rank in range(1, 301)], k=n % 12)
        for n in range(200)
    ]
    corpus = tokenize(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        F.col("doc_id") >= 150,
        min_shards=3,
    )
    model = LanguageModel.fit(corpus)
    counts = Counter(word for text in texts[:150] for word in [*text, ""])
    frequent = [word.decode() for word in model.leaves.frequent.to_pylist()]
    hashes = dict(zip(words, Words.listed(pa.array(words)).hashes().tolist()))
    assert (
        4 * counts.total()
        <= len(model.weights)
        == 64 * len(frequent)
        <= 8 * counts.total()
        and model.weights.any()
    )

    def get_class_id(word):
        return (
            frequent.index(word)
            if word in frequent
            else len(frequent) + (ord(word[-1]) if counts[word] else 256)
        )

    def hash_features(context):
        for feature, (template, levels) in enumerate(
            maxent.FEATURE_TEMPLATES.items(), 1
        ):
            for lag in template:
                feature = (
                    feature * GOLDEN_RATIO
                    + (hashes[context[-lag]] if lag <= len(context) else 0)
                ) % 2**64
            yield int(mix64(np.array([feature], np.uint64))[0]), levels

    def log_probability(word, context):
        probability = (counts[word] + 1) / (
            sum(
                n + 1
                for other, n in counts.items()
                if get_class_id(other) == get_class_id(word)
            )
            or 1
        )
        path = [
            step
            for step in model.tree.steps[
                :, model.leaves.places[get_class_id(word)]
            ].tolist()
            if step >= 0
        ]
        for level, step in enumerate(path):
            parent, branch = divmod(step, maxent.BRANCHING_FACTOR)
            rows = [
                (feature + parent) % len(model.weights)
                for feature, levels in hash_features(context)
                if level < levels
            ]
            odds = model.tree.priors[parent] * np.exp(model.weights[rows].sum(axis=0))
            probability *= float(odds[branch] / odds.sum())
        return math.log10(probability)

    expected = [
        sum(log_probability(word, text[:pos]) for pos, word in enumerate([*text, ""]))
        for text in texts
    ]
    assert_rows(
        model.score(corpus).select("doc_id", "score"),
        enumerate(expected),
        tolerance=1e-5,
    )


def test_weight_update_matches_finite_difference_gradient(monkeypatch):
    """Initial event counts are large enough that each row's learning rate stays constant over the single batch."""
    monkeypatch.setattr(maxent, "_RATE", 1e8)
    rng = np.random.default_rng(3)
    tree = maxent.ClassTree.over(rng.integers(1, 50, 100))
    tokens = maxent.Tokens(
        np.append(rng.integers(100, size=200), 0),
        mix64(np.arange(100)),
        np.arange(100),
        0,
    )
    initial_weights = rng.normal(0, 0.3, (32, maxent.BRANCHING_FACTOR)).astype(
        np.float32
    )
    event_counts = 1e8 * np.arange(1, 33)
    weights = initial_weights.copy()
    n_initial_events = event_counts.sum()
    maxent.learn(tree, weights, event_counts, tokens)

    def log_likelihood(delta):
        return maxent.log_probabilities(
            tree, initial_weights + delta.reshape(initial_weights.shape), tokens
        ).sum() * math.log(10)

    gradient = [
        (log_likelihood(delta) - log_likelihood(-delta)) / 0.04
        for delta in np.eye(initial_weights.size, dtype=np.float32) * 0.02
    ]
    assert (
        (weights - initial_weights) * event_counts[:, None] / maxent._RATE
    ).ravel() == pytest.approx(gradient, abs=2e-3)
    depths = (tree.steps >= 0).sum(axis=0)[tokens.slots]
    assert event_counts.sum() - n_initial_events == sum(
        np.minimum(depths, levels).sum() for levels in maxent.FEATURE_TEMPLATES.values()
    )
