"""Streaming job entry points. Without a time limit, a job stops after processing all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.text.lexicon import build_lexicon
from millrace.operators.text.presence import WordPresenceModel
from millrace.plans import ads, movies, sentiment
from millrace.runtime import scratch_path
from millrace.sources.files import read_word_list
from millrace.sources.tables import SCHEMAS
from millrace.streaming import endpoints
from millrace.streaming.ad_spend import AdSpendTracker
from millrace.streaming.sentiment import (
    IntervalHistory,
    RunningTotals,
    PredictionCounts,
)
from millrace.streaming.upsert import UpsertTable


def current_ratings(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the upsert table that stores the latest valid rating per split, user and movie."""
    schema = (
        "split_name string, user_id long, movie_id long, line_no long, rating double"
    )
    keys = ["split_name", "user_id", "movie_id"]
    return UpsertTable(
        spark, folder, schema, keys, "line_no", F.expr(movies.VALID_RATING)
    )


def stream_publish_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream posts to a file sink and return the published messages."""
    scratch_dir = scratch_path(spark, "topic")
    endpoints.publish(
        endpoints.read_table_stream(spark, tables, "posts"),
        f"{scratch_dir}/messages",
        f"{scratch_dir}/checkpoint",
    )
    return spark.read.schema(endpoints.MESSAGE_SCHEMA).parquet(
        f"{scratch_dir}/messages"
    )


def stream_sentiment_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Stream posts and return positive and negative word counts per ten-second window."""
    history = IntervalHistory(spark, scratch_path(spark, "intervals"))
    history.run(
        endpoints.read_table_stream(spark, tables, "posts"),
        sentiment.load_lexicon(spark, tables),
    )
    return history.read()


def stream_classify_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Save a naive Bayes model, classify streamed posts with the saved model, and count predictions per minute."""
    scratch_dir = scratch_path(spark, "verdicts")
    model = WordPresenceModel.naive_bayes(
        sentiment.select_features(spark, tables)
    ).save(f"{scratch_dir}/model")
    prediction_counts = PredictionCounts(spark, scratch_dir)
    prediction_counts.run(endpoints.read_table_stream(spark, tables, "posts"), model)
    return prediction_counts.read()


def _read_lexicon(spark: SparkSession, positive: str, negative: str) -> DataFrame:
    return build_lexicon(
        read_word_list(spark, positive), read_word_list(spark, negative)
    )


def run_publish_posts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    seconds: float | None = None,
) -> None:
    """Stream posts from a folder and publish them as text messages to a topic or folder."""
    endpoints.publish(endpoints.read_posts(spark, source), target, checkpoint, seconds)


def run_sentiment_intervals(
    spark: SparkSession,
    source: str,
    positive: str,
    negative: str,
    output: str,
    seconds: float | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain positive and negative word counts per ten-second window for posts from a topic or folder.

    Set ``lateness`` to a watermark delay such as '10 minutes' to bound state. Posts arriving later are dropped.
    """
    history = IntervalHistory(spark, output, lateness=lateness)
    history.run(
        endpoints.read_posts(spark, source),
        _read_lexicon(spark, positive, negative),
        seconds,
    )
    return history.read()


def run_sentiment_totals(
    spark: SparkSession,
    source: str,
    positive: str,
    negative: str,
    output: str,
    seconds: float | None = None,
) -> DataFrame:
    """Maintain running totals of positive and negative words for posts from a topic or folder."""
    totals = RunningTotals(spark, output)
    totals.run(
        endpoints.read_posts(spark, source),
        _read_lexicon(spark, positive, negative),
        seconds,
    )
    return totals.read()


def run_classify_posts(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    seconds: float | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Classify posts from a topic or folder with a saved bag-of-words model, and count predictions per minute.

    Set ``lateness`` to a watermark delay such as '1 hour' to bound state. Posts arriving later are dropped.
    """
    prediction_counts = PredictionCounts(spark, output, lateness)
    prediction_counts.run(
        endpoints.read_posts(spark, source),
        WordPresenceModel.load(spark, model),
        seconds,
    )
    return prediction_counts.read()


def run_ad_spend(
    spark: SparkSession,
    bids: str,
    source: str,
    output: str,
    policy: str = "msvv",
    seconds: float | None = None,
) -> DataFrame:
    """Allocate search queries streamed from a folder to advertisers and track their remaining budgets."""
    tracker = AdSpendTracker(ads.read_bid_lines(spark, bids), output, policy)
    tracker.run(
        endpoints.read_folder_stream(spark, source, SCHEMAS["ad_queries"]), seconds
    )
    return tracker.accounts()


def run_ratings_upsert(
    spark: SparkSession, source: str, output: str, seconds: float | None = None
) -> DataFrame:
    """Upsert ratings streamed from a folder into the current ratings table."""
    table = current_ratings(spark, output)
    table.run(
        endpoints.read_folder_stream(spark, source, SCHEMAS["movie_ratings"]), seconds
    )
    return movies.with_stars(table.read())
