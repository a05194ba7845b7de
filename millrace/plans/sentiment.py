"""Sentiment analysis of posts using lexicons, binary bag-of-words features and document embeddings."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import text, vectors
from millrace.operators.embeddings import training
from millrace.operators.embeddings.descent import Settings
from millrace.operators.models import evaluation
from millrace.operators.models.classifiers import VectorClassifier
from millrace.operators.text.documents import post_documents
from millrace.operators.text.lexicon import build_lexicon, count_lexicon_hits
from millrace.operators.text.presence import (
    WordPresenceModel,
    DiscriminativeWords,
    with_predicted_polarity,
)
from millrace.plans.corpus import CBOW, SUBSAMPLE
from millrace.runtime import (
    run_concurrently,
    materialize,
    scratch_path,
    create_local_df,
)
from millrace.sources.corpora import read_labelled_corpus
from millrace.sources.files import read_word_list
from millrace.sources.tables import is_table, load, load_list, read_table, write_tables

METHODS = ("bag_of_words", "paragraph_vectors", "frozen_vectors")
EMBEDDING_DIMS = 64

DM_SETTINGS = Settings(
    "dm",
    window=10,
    min_count=1,
    negatives=5,
    subsample=SUBSAMPLE,
    passes=15,
    rate=0.05,
    min_shard_tokens=30_000,
)
FROZEN_DBOW_SETTINGS = Settings("dbow", negatives=5, passes=5, rate=0.05)

_LABELLED = "split_name IN ('train', 'test') AND polarity IN ('pos', 'neg')"


def read_labelled_posts(spark: SparkSession, source: str) -> DataFrame:
    """Read tokenized train and test documents from a posts table or a folder containing the four labelled files."""
    if is_table(source):
        return tokenize_labelled_posts(read_table(spark, source))
    return materialize(
        read_labelled_corpus(spark, source).withColumn(
            "doc_id", F.monotonically_increasing_id()
        )
    )


def tokenize_labelled_posts(posts: DataFrame) -> DataFrame:
    """Tokenize and materialize the train and test posts that have a polarity label."""
    return materialize(
        post_documents(
            posts.filter(_LABELLED).select("post_id", "split_name", "polarity", "body")
        )
    )


def build_training_set(documents: DataFrame) -> DataFrame:
    """Return the labelled training documents with an ``is_positive`` column."""
    train = documents.filter(f"{_LABELLED} AND split_name = 'train'")
    return train.selectExpr("doc_id", "tokens", "polarity = 'pos' AS is_positive")


def evaluate_predictions(predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Compute class counts, confusion matrix counts and accuracy for each model."""
    outcomes = {
        "tp": ("pos", "pos"),
        "fn": ("pos", "neg"),
        "fp": ("neg", "pos"),
        "tn": ("neg", "neg"),
    }
    metrics = (
        df.fillna({"predicted": "neg"}).agg(
            F.lit(name).alias("model"),
            F.expr("count_if(polarity = 'pos') AS n_pos"),
            F.expr("count_if(polarity = 'neg') AS n_neg"),
            *(
                evaluation.confusion_count("polarity", "predicted", *labels).alias(key)
                for key, labels in outcomes.items()
            ),
            evaluation.accuracy("polarity", "predicted").alias("accuracy"),
        )
        for name, df in predictions.items()
    )
    return functools.reduce(DataFrame.union, metrics)


def evaluate_bag_of_words(
    documents: DataFrame, stop_words: DataFrame, output_dir: str
) -> DataFrame:
    """Fit and save both word-presence classifiers, then evaluate the saved models on the test set."""
    train = build_training_set(documents)
    test = documents.filter("split_name = 'test'")
    features = DiscriminativeWords.select(train, stop_words)
    features.words.write.parquet(f"{output_dir}/vocabulary")
    models = {
        "naive_bayes": WordPresenceModel.naive_bayes(features),
        "logistic": WordPresenceModel.logistic(features, train),
    }
    saved_models = {
        name: model.save(f"{output_dir}/{name}") for name, model in models.items()
    }
    return evaluate_predictions(
        {
            name: with_predicted_polarity(model.log_odds(test))
            for name, model in saved_models.items()
        }
    )


def evaluate_post_vectors(
    documents: DataFrame, post_vectors: DataFrame, output_dir: str
) -> DataFrame:
    """Save the post vectors, fit and save both classifiers, then evaluate the saved models on the test set."""
    spark = documents.sparkSession
    examples = documents.drop("tokens").join(post_vectors, "doc_id")
    examples.write.parquet(f"{output_dir}/post_vectors")
    examples = spark.read.schema(examples.schema).parquet(f"{output_dir}/post_vectors")
    train = examples.filter("split_name = 'train'").selectExpr(
        "polarity AS label", "vector"
    )
    trainers = {
        "naive_bayes": VectorClassifier.naive_bayes,
        "logistic": VectorClassifier.logistic,
    }

    def fit_and_predict(name: str) -> DataFrame:
        return (
            trainers[name](train)
            .save(f"{output_dir}/{name}")
            .classify(examples.filter("split_name = 'test'"))
        )

    return evaluate_predictions(
        dict(zip(trainers, run_concurrently(spark, fit_and_predict, list(trainers))))
    )


def load_lexicon(spark: SparkSession, tables: str) -> DataFrame:
    """Build the sentiment lexicon from the positive and negative word lists under ``tables``."""
    return build_lexicon(
        load_list(spark, tables, "positive"), load_list(spark, tables, "negative")
    )


def select_features(spark: SparkSession, tables: str) -> DiscriminativeWords:
    """Select discriminative words from the training posts under ``tables``."""
    documents = tokenize_labelled_posts(
        load(spark, tables, "posts").filter("split_name = 'train'")
    )
    return DiscriminativeWords.select(
        build_training_set(documents), load_list(spark, tables, "stop")
    )


def post_lexicon_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Count the positive and negative words in each post."""
    hits = count_lexicon_hits(
        load(spark, tables, "posts"), "body", load_lexicon(spark, tables), "post_id"
    )
    # Redelivered posts are exact duplicates. Dividing by their count avoids shuffling the text to deduplicate them.
    return hits.selectExpr(
        "post_id",
        "positive_hits div n_messages AS positive_hits",
        "negative_hits div n_messages AS negative_hits",
    )


def discriminative_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Return frequent words that occur in at least twice as many training posts of one polarity as of the other."""
    return select_features(spark, tables).words.toDF("word", "pos_posts", "neg_posts")


def bag_of_words_features(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each post as the vocabulary indices of the discriminative words it contains."""
    features = select_features(spark, tables)
    return features.encode(post_documents(load(spark, tables, "posts"))).select(
        F.col("doc_id").alias("post_id"),
        F.lit(features.n_words).alias("n_features"),
        F.size("present").alias("n_present"),
        text.join_as_string("present", ",").alias("present"),
    )


def bernoulli_nb_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each test post's log odds and predicted polarity using Bernoulli naive Bayes."""
    model = WordPresenceModel.naive_bayes(select_features(spark, tables))
    test = (
        load(spark, tables, "posts")
        .filter("split_name = 'test'")
        .select("post_id", "polarity", "body")
    )
    return with_predicted_polarity(
        model.log_odds(post_documents(test))
    ).withColumnRenamed("doc_id", "post_id")


def gaussian_nb_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Classify all valid embeddings using Gaussian naive Bayes fitted on the labelled subset."""
    embeddings = load(spark, tables, "embeddings").withColumnRenamed(
        "embedding", "vector"
    )
    valid = embeddings.filter(vectors.is_valid_vector("vector", EMBEDDING_DIMS))
    return (
        VectorClassifier.naive_bayes(valid.dropna(subset="label"))
        .classify(valid)
        .drop("vector")
    )


def sentiment_bag_of_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return test metrics for naive Bayes and logistic regression on binary bag-of-words features."""
    documents = tokenize_labelled_posts(load(spark, tables, "posts"))
    return evaluate_bag_of_words(
        documents, load_list(spark, tables, "stop"), scratch_path(spark, "sentiment")
    )


def sentiment_paragraph_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return test metrics for both classifiers on unsupervised distributed-memory (PV-DM) post vectors."""
    documents = tokenize_labelled_posts(load(spark, tables, "posts"))
    post_vectors = training.train(documents, DM_SETTINGS).document_vectors()
    return evaluate_post_vectors(
        documents, post_vectors, scratch_path(spark, "sentiment")
    )


def sentiment_frozen_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return test metrics for both classifiers on vectors inferred from a frozen word model trained on all posts."""
    posts = load(spark, tables, "posts")
    scratch_dir = scratch_path(spark, "sentiment")
    all_documents = materialize(post_documents(posts.drop("sent_at")))
    pretrained = training.train(all_documents, CBOW).save(f"{scratch_dir}/pretrained")
    documents = all_documents.filter(_LABELLED)
    post_vectors = training.infer_document_vectors(
        documents, pretrained, FROZEN_DBOW_SETTINGS
    )
    return evaluate_post_vectors(documents, post_vectors, scratch_dir)


def run_sentiment(
    spark: SparkSession,
    source: str,
    method: str,
    output: str,
    stop_words: str | None = None,
    pretrained: str | None = None,
) -> None:
    """Train, save and evaluate sentiment classifiers on bag_of_words, paragraph_vectors or frozen_vectors.

    Stop words default to Spark's English list. The frozen_vectors method requires a pretrained model directory.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; choose from {', '.join(METHODS)}")
    if method == "frozen_vectors" and not pretrained:
        raise ValueError("frozen_vectors needs the location of a pretrained model")
    documents = read_labelled_posts(spark, source)
    if method == "bag_of_words":
        default_stop_words = zip(StopWordsRemover.loadDefaultStopWords("english"))
        stop_words_df = (
            read_word_list(spark, stop_words)
            if stop_words
            else create_local_df(spark, default_stop_words, "entry string")
        )
        scores = evaluate_bag_of_words(documents, stop_words_df, output)
    elif method == "paragraph_vectors":
        model = training.train(documents, DM_SETTINGS).save(f"{output}/embeddings")
        scores = evaluate_post_vectors(documents, model.document_vectors(), output)
    else:
        model = training.Embeddings.load(spark, pretrained)
        post_vectors = training.infer_document_vectors(
            documents, model, FROZEN_DBOW_SETTINGS
        )
        scores = evaluate_post_vectors(documents, post_vectors, output)
    write_tables(output, scores=scores)
