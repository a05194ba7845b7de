import collections

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from millrace.operators.models.classifiers import VectorClassifier
from millrace.operators.text.presence import WordPresenceModel
from millrace.plans import corpus_sql, sentiment, sentiment_sql
from millrace.sources.tables import load
from tests.support import NAN, assert_matches_sql, assert_rows, get_test_id, run_sql

QUERIES = [
    (sentiment.post_lexicon_scores, sentiment_sql.LEXICON_SCORES_SQL),
    (sentiment.discriminative_vocabulary, sentiment_sql.DISCRIMINATIVE_VOCABULARY_SQL),
    (sentiment.bag_of_words_features, sentiment_sql.PRESENCE_FEATURES_SQL),
    (sentiment.bernoulli_nb_scores, sentiment_sql.BERNOULLI_SCORES_SQL),
]


@pytest.fixture(scope="module")
def one_class(make_tables):
    return make_tables(
        posts=[(1, None, "train", "pos", "good"), (2, None, "test", "neg", "good")],
        lookup_lines=[],
    )


@pytest.mark.parametrize("tables", ["small", "odd_posts", "one_class"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=get_test_id)
def test_query_matches_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_lexicon_hits_are_exact_matches_and_count_once_per_post(spark, odd_posts):
    assert_rows(
        sentiment.post_lexicon_scores(spark, odd_posts).filter("post_id = 0"),
        [(0, 2, 1)],
    )


def embedding(*leading_values):
    return [*leading_values, *[0.5] * (sentiment.EMBEDDING_DIMS - len(leading_values))]


INVALID_EMBEDDINGS = [(None, 1), ([1.0], 1), (embedding(NAN), 1), (embedding(None), 1)]


@pytest.mark.parametrize(
    "rows",
    [
        None,
        [
            (embedding(x), label)
            for x, label in [(0, -5), (2, -5), (2, 9), (4, 9), (1, None), (3, None)]
        ]
        + INVALID_EMBEDDINGS,
        [(embedding(0), 3), (embedding(1), 3)],
        [(embedding(), 1), (embedding(), 2), (embedding(9), None)],
        [(embedding(), None)],
    ],
    ids=["supplied", "odd", "one class", "constant", "unlabelled"],
)
def test_gaussian_naive_bayes_matches_sql(spark, small, make_tables, rows):
    data_dir = (
        make_tables(embeddings=[(i, *row) for i, row in enumerate(rows)])
        if rows
        else small
    )
    assert_matches_sql(
        sentiment.gaussian_nb_scores(spark, data_dir),
        sentiment_sql.GAUSSIAN_SCORES_SQL,
        data_dir,
        1e-6,
    )


def test_dense_logistic_model_matches_mllib_and_round_trips_through_save(
    spark, small, tmp_path
):
    train_df = load(spark, small, "embeddings").selectExpr(
        "vec_id", "double(label % 2) AS label", "embedding AS vector"
    )
    model = VectorClassifier.logistic(train_df)
    mllib_estimator = LogisticRegression(
        regParam=1 / train_df.count(), standardization=False, tol=1e-10
    )
    mllib_model = mllib_estimator.fit(
        train_df.withColumn("features", array_to_vector(train_df.vector))
    )
    fitted_params = model.classes.filter("label = 1").first()
    assert np.allclose(
        [fitted_params.bias, *fitted_params.weights],
        [mllib_model.intercept, *mllib_model.coefficients],
        atol=1e-4,
    )
    assert_rows(
        model.save(str(tmp_path / "model")).classify(train_df),
        model.classify(train_df).collect(),
    )


def test_bag_of_words_classifiers_match_reference_implementations(spark, small):
    results = {
        row.model: row
        for row in sentiment.sentiment_bag_of_words(spark, small).collect()
    }
    confusion_matrix = collections.Counter(
        (label, prediction)
        for _, label, _, prediction in run_sql(
            sentiment_sql.BERNOULLI_SCORES_SQL, small
        )[1]
    )
    assert results["naive_bayes"][3:7] == tuple(
        confusion_matrix[label, prediction]
        for label in ("pos", "neg")
        for prediction in ("pos", "neg")
    )

    vocabulary = [
        word
        for word, *_ in run_sql(sentiment_sql.DISCRIMINATIVE_VOCABULARY_SQL, small)[1]
    ]
    posts = run_sql(
        f"SELECT split_name, polarity, tokens FROM ({corpus_sql.TOKENIZED_POSTS_SQL}) WHERE polarity != ''",
        small,
    )[1]
    x = np.array(
        [[1.0, *(word in tokens for word in vocabulary)] for _, _, tokens in posts]
    )
    y = np.array([post[1] == "pos" for post in posts])
    splits = np.array([post[0] for post in posts])
    is_train = splits == "train"
    penalty = np.diag([0.0, *[1.0] * len(vocabulary)])
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x[is_train] @ weights))
        weights += np.linalg.solve(
            (x[is_train].T * p * (1 - p)) @ x[is_train] + penalty,
            x[is_train].T @ (y[is_train] - p) - penalty @ weights,
        )
    assert results["logistic"].tp + results["logistic"].tn == pytest.approx(
        np.sum(((x @ weights > 0) == y)[splits == "test"]), abs=1
    )


@pytest.mark.parametrize(
    "query, bar",
    [
        (sentiment.sentiment_paragraph_vectors, 0.6),
        (sentiment.sentiment_frozen_vectors, 0.65),
    ],
    ids=get_test_id,
)
def test_vector_classifiers_exceed_accuracy_threshold_on_test_split(
    spark, large, query, bar
):
    sql = f"SELECT polarity, count(*) FROM ({corpus_sql.TOKENIZED_POSTS_SQL}) WHERE split_name = 'test' GROUP BY 1"
    class_counts = dict(run_sql(sql, large)[1])
    rows = query(spark, large).collect()
    assert sorted(row[:3] for row in rows) == [
        (model, class_counts["pos"], class_counts["neg"])
        for model in ("logistic", "naive_bayes")
    ]
    assert all(
        (row.tp + row.fn, row.fp + row.tn) == (row.n_pos, row.n_neg) for row in rows
    )
    assert max(row.accuracy for row in rows) > bar


@pytest.fixture
def labelled_files(tmp_path):
    """Write synthetic reviews to the four labelled files, plus one file that is not part of the corpus."""
    corpus_dir = tmp_path / "corpus"
    corpus_dir.mkdir()
    files = {
        "train-pos.txt": "Great great film\nthis was great\n" * 3,
        "train-neg.txt": "awful film\nthis was AWFUL\nno\n" * 3,
        "test-pos.txt": "just great\n",
        "test-neg": "awful\nawful\n",
        "test-negatives.txt": "great\n",
    }
    for name, content in files.items():
        (corpus_dir / name).write_text(content)
    return str(corpus_dir)


def test_job_reads_labelled_files_and_saves_models(spark, labelled_files, tmp_path):
    sentiment.run_sentiment(
        spark, labelled_files, "bag_of_words", str(tmp_path / "out")
    )
    scores = spark.read.parquet(str(tmp_path / "out" / "scores.parquet"))
    assert_rows(
        scores,
        [(model, 1, 2, 1, 0, 0, 2, 1.0) for model in ("naive_bayes", "logistic")],
    )
    assert_rows(
        WordPresenceModel.load(
            spark, str(tmp_path / "out" / "logistic")
        ).weights.select("word"),
        [("awful",), ("great",)],
    )


@pytest.mark.parametrize(
    "method, message", [("magic", "unknown method"), ("frozen_vectors", "pretrained")]
)
def test_job_rejects_invalid_arguments(spark, method, message):
    with pytest.raises(ValueError, match=message):
        sentiment.run_sentiment(spark, "nowhere", method, "nowhere")
