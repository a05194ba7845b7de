from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.operators.text.presence import WordPresenceModel
from millrace.plans import ads, sentiment, streams, streams_sql
from millrace.runtime import create_local_df
from millrace.sources.commits import CommitLog, MergedLog, make_sum_merger
from millrace.sources.tables import SCHEMAS, load
from millrace.streaming import endpoints
from millrace.streaming.ad_spend import AdSpendTracker
from millrace.streaming.sentiment import (
    IntervalHistory,
    RunningTotals,
    PredictionCounts,
)
from millrace.streaming.upsert import UpsertTable
from tests.support import NAN, assert_matches_sql, assert_rows, get_test_id

QUERIES = [
    (streams.stream_publish_posts, streams_sql.PUBLISHED_MESSAGES_SQL),
    (streams.stream_sentiment_intervals, streams_sql.INTERVAL_HISTORY_SQL),
    (streams.stream_classify_posts, streams_sql.PREDICTION_COUNTS_SQL),
]


class RestartSimulator:
    """Run a job after appending each input batch, then delete its checkpoint commit to simulate a pre-commit crash."""

    def __init__(self, base_dir):
        self.inbox = str(base_dir / "inbox")
        self.output = str(base_dir / "out")
        self._commits = base_dir / "out" / "checkpoint" / "commits"

    def deliver(self, batches, job):
        for batch_id, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(self.inbox)
            result = job()
            (self._commits / str(batch_id)).unlink()
            (self._commits / f".{batch_id}.crc").unlink()
        return result


@pytest.fixture
def restarts(tmp_path):
    return RestartSimulator(tmp_path)


@pytest.fixture
def late_posts(spark, odd_posts):
    """Split the edge-case posts into two batches. The second contains late posts and duplicates of earlier ones."""
    rows = load(spark, odd_posts, "posts").collect()
    return [
        create_local_df(spark, batch, SCHEMAS["posts"])
        for batch in (rows[:6], rows[6:])
    ]


@pytest.fixture
def word_lists(tmp_path):
    (tmp_path / "positive.txt").write_text("good\ngood\n\nboth\n fine\n")
    (tmp_path / "negative.txt").write_text("bad\nboth\n")
    return str(tmp_path / "positive.txt"), str(tmp_path / "negative.txt")


@pytest.mark.parametrize("tables", ["small", "odd_posts"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=get_test_id)
def test_query_matches_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_restart_does_not_publish_duplicates(spark, odd_posts, late_posts, restarts):
    topic = f"{restarts.output}/topic"
    restarts.deliver(
        late_posts,
        lambda: streams.run_publish_posts(
            spark, restarts.inbox, topic, f"{restarts.output}/checkpoint"
        ),
    )
    assert_matches_sql(
        spark.read.parquet(topic), streams_sql.PUBLISHED_MESSAGES_SQL, odd_posts
    )


def test_late_posts_are_counted_in_their_event_time_window_across_restarts(
    spark, odd_posts, late_posts, word_lists, restarts
):
    history = restarts.deliver(
        late_posts,
        lambda: streams.run_sentiment_intervals(
            spark, restarts.inbox, *word_lists, restarts.output
        ),
    )
    assert_matches_sql(history, streams_sql.INTERVAL_HISTORY_SQL, odd_posts)


def test_running_totals_persist_across_restarts(
    spark, late_posts, word_lists, restarts
):
    assert_rows(
        RunningTotals(spark, restarts.output).read(), [("positive", 0), ("negative", 0)]
    )
    totals = restarts.deliver(
        late_posts,
        lambda: streams.run_sentiment_totals(
            spark, restarts.inbox, *word_lists, restarts.output
        ),
    )
    assert_rows(totals, [("positive", 11), ("negative", 9)])
    assert_rows(
        RunningTotals(spark, restarts.output).history(), [(0, 5, 6), (1, 11, 9)]
    )


def test_redelivered_posts_are_classified_once_across_restarts(
    spark, odd_posts, late_posts, restarts, tmp_path
):
    model_path = str(tmp_path / "model")
    WordPresenceModel.naive_bayes(sentiment.select_features(spark, odd_posts)).save(
        model_path
    )
    counts = restarts.deliver(
        late_posts,
        lambda: streams.run_classify_posts(
            spark, restarts.inbox, model_path, restarts.output
        ),
    )
    assert_matches_sql(counts, streams_sql.PREDICTION_COUNTS_SQL, odd_posts)
    state_dir = tmp_path / "out" / "checkpoint" / "state"
    assert list(state_dir.rglob("*.changelog")) and not list(state_dir.rglob("*.delta"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def make_posts(spark, offset_seconds):
    """Create one post per offset in seconds from a fixed start time, using the offset as the post ID."""
    start = datetime(2025, 3, 9, 2, 30)
    rows = [
        (offset, start + timedelta(seconds=offset), None, None, "good bad good")
        for offset in offset_seconds
    ]
    return create_local_df(spark, rows, SCHEMAS["posts"]).coalesce(1)


def test_watermark_bounds_state_and_counts_dropped_posts(spark, word_lists, restarts):
    """Each batch spans ten minutes. Later batches add one late post within the watermark delay and three beyond it."""
    batches = [
        range(600),
        *([*range(start, start + 600), start - 15, 1, 2, 2] for start in (600, 1200)),
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for batch in batches:
            make_posts(spark, batch).write.mode("append").parquet(restarts.inbox)
            streams.run_sentiment_intervals(
                spark, restarts.inbox, *word_lists, restarts.output, None, "1 minute"
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    window_counts = {
        datetime(2025, 3, 9, 2, 30)
        + timedelta(seconds=offset): 10
        + (offset in (580, 1180))
        for offset in range(0, 1800, 10)
    }
    history = IntervalHistory(spark, restarts.output)
    assert_rows(
        history.read(),
        [(start, count, 2 * count, count) for start, count in window_counts.items()],
    )
    assert history.n_late() == 6
    # State peaks at one batch's 60 windows plus the 7 earlier windows that the watermark has not yet passed.
    state_metrics = history.progress.read().selectExpr(
        "max(n_state_rows)", "max_by(n_state_rows, batch)", "sum(n_evicted)"
    )
    assert_rows(state_metrics, [(67, 7, 173)])


def test_watermark_evicts_old_ids_and_deduplicates_recent_posts(
    spark, odd_posts, restarts
):
    model_path = f"{restarts.output}/model"
    WordPresenceModel.naive_bayes(sentiment.select_features(spark, odd_posts)).save(
        model_path
    )
    for batch in range(600), [*range(600, 1200), 599, 3]:
        make_posts(spark, batch).write.mode("append").parquet(restarts.inbox)
        counts = streams.run_classify_posts(
            spark, restarts.inbox, model_path, restarts.output, lateness="1 minute"
        )
    assert_rows(counts.selectExpr("n_pos + n_neg"), [(60,)] * 20)
    assert (
        PredictionCounts(spark, restarts.output)
        .progress.read()
        .orderBy("batch")
        .tail(1)[0]
        .n_state_rows
        <= 121
    )


def test_timed_run_finishes_current_batch_and_reads_published_messages(
    spark, odd_posts, word_lists, tmp_path
):
    topic = str(tmp_path / "topic")
    endpoints.publish(
        endpoints.read_table_stream(spark, odd_posts, "posts"),
        topic,
        str(tmp_path / "checkpoint"),
    )
    totals = streams.run_sentiment_totals(
        spark, topic, *word_lists, str(tmp_path / "out"), seconds=0.01
    )
    assert_rows(totals, [("positive", 11), ("negative", 9)])
    assert not spark.streams.active


def test_messages_round_trip_through_kafka_records(spark, odd_posts):
    messages = endpoints.to_messages(load(spark, odd_posts, "posts"))
    records = endpoints.to_kafka_records(messages).union(
        create_local_df(spark, [(None, "foreign")], "key string, value string")
    )
    consumed_records = records.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "'posts' AS topic",
        "0 AS partition",
        "7L AS offset",
        "timestamp(60) AS timestamp",
    )
    posts = endpoints.from_kafka_records(consumed_records)
    assert_rows(posts.filter("body != 'foreign'"), messages.collect())
    assert posts.filter(
        "body = 'foreign' AND post_id IS NOT NULL"
    ).first().sent_at == datetime(1970, 1, 1, 0, 1)


def test_streaming_allocation_matches_batch_allocation(spark, tiny, restarts):
    queries = load(spark, tiny, "ad_queries")
    [median_seq] = queries.agg(F.median("seq")).first()
    batches = [
        queries.filter(F.col("seq") <= median_seq),
        queries.filter(F.col("seq") > median_seq),
    ]
    accounts = restarts.deliver(
        batches,
        lambda: streams.run_ad_spend(
            spark, f"{tiny}/ad_bids.parquet", restarts.inbox, restarts.output
        ),
    )

    decisions = ads.ad_allocate_msvv(spark, tiny)
    assert_rows(
        AdSpendTracker(load(spark, tiny, "ad_bids"), restarts.output).decisions(),
        decisions.collect(),
    )
    wins = (
        decisions.dropna()
        .groupBy("market_id", "advertiser_id")
        .agg(F.count("*"), F.sum("price_cents"))
    )
    assert_rows(
        accounts.filter("n_wins > 0").drop("budget_cents", "left_cents"), wins.collect()
    )
    assert (
        accounts.filter(
            "left_cents < 0 OR left_cents != budget_cents - spent_cents"
        ).count()
        == 0
    )


def test_upsert_ignores_stale_and_invalid_ratings(spark, restarts):
    batches = [
        [(5, 1, 2.5), (6, 2, 0.5), (9, 2, 0.0)],
        [(1, 1, 5.0), (7, 2, 4.5), (8, 1, NAN), (2, 3, None)],
    ]
    batch_dfs = [
        create_local_df(
            spark,
            [
                (line_no, "train", 1, movie_id, rating, *[None] * 6)
                for line_no, movie_id, rating in batch
            ],
            SCHEMAS["movie_ratings"],
        )
        for batch in batches
    ]
    ratings = restarts.deliver(
        batch_dfs,
        lambda: streams.run_ratings_upsert(spark, restarts.inbox, restarts.output),
    )
    assert_rows(ratings, [("train", 1, 1, 5, 2.5, 3), ("train", 1, 2, 7, 4.5, 5)])
    assert_rows(
        streams.current_ratings(spark, restarts.output).audit(), [(0, 3, 1), (1, 4, 2)]
    )


def test_snapshots_do_not_lose_out_of_order_batches(spark, tmp_path):
    schema = "key int, version int"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], "version", F.lit(True), snapshot_every=2
    )
    for batch_id in 2, 0, 1, 1, 3:
        table.merge(
            create_local_df(spark, [(-1, batch_id), (batch_id, 0)], schema), batch_id
        )
    assert [path.name[:8] for path in (tmp_path / "snapshots").iterdir()] == [
        "00000002"
    ]
    assert_rows(table.read(), [(-1, 3), (0, 0), (1, 0), (2, 0), (3, 0)])


def test_merged_log_reads_a_bounded_number_of_directories_at_any_commit(
    spark, tmp_path
):
    log = MergedLog(
        spark,
        str(tmp_path),
        "key int, n long",
        make_sum_merger("key"),
        snapshot_every=3,
    )
    for commit_id in range(11):
        log.commit(
            commit_id, create_local_df(spark, [(0, commit_id)], "key int, n long")
        )
    for before_commit in 6, 8, 11:
        assert_rows(log.read(before_commit), [(0, sum(range(before_commit)))])
        assert (
            len(
                {
                    path.rpartition("/")[0]
                    for path in log.read(before_commit).inputFiles()
                }
            )
            <= 3
        )


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), "id long")
    log.commit(0, spark.range(5))
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert log.numbers() == []
    log.commit(0, spark.range(2))
    log.commit(0, spark.range(9))
    assert_rows(log.read(), [(0,), (1,)])
