"""Sentiment analysis over a stream of posts.

Each job stores its checkpoint and results in one ``folder`` and resumes from there on restart.
By default, late posts are always counted, so state grows without bound. Setting ``lateness``, such as
``"10 minutes"``, adds a watermark with that delay behind the latest event time. State older than the watermark is evicted
and late posts for it are dropped. Runs that share a folder must either all set ``lateness`` or all omit it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ordering import keep_last
from millrace.operators.text.documents import tokenize
from millrace.operators.text.lexicon import count_lexicon_hits
from millrace.operators.text.presence import WordPresenceModel, with_predicted_polarity
from millrace.sources.commits import CommitLog, MergedLog, make_sum_merger
from millrace.streaming import endpoints
from millrace.streaming.progress import ProgressLog

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def _with_watermark(posts: DataFrame, lateness: str) -> DataFrame:
    """Add a watermarked ``instant`` column, ``sent_at`` interpreted as UTC. Spark cannot watermark TIMESTAMP_NTZ."""
    event_time = F.expr(
        f"timestamp_seconds(cast(cast(sent_at - {_EPOCH} AS INTERVAL SECOND) AS decimal(20, 6)))"
    )
    return posts.withColumn("instant", event_time).withWatermark("instant", lateness)


class IntervalHistory:
    """Count posts and their positive and negative words per tumbling window of ``sent_at``.

    State is one row per window. With ``lateness``, only windows that end after the watermark stay in state,
    and a ``progress`` log is recorded so that dropped late posts can be counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str = "10 seconds",
        lateness: str | None = None,
    ):
        self._folder = folder
        self._interval = interval
        self._lateness = lateness
        self.progress = ProgressLog(spark, folder)
        schema = "interval_start timestamp_ntz, n_posts long, positive_hits long, negative_hits long, batch long"
        self._updates = MergedLog(
            spark, folder, schema, lambda df: keep_last(df, ["interval_start"], "batch")
        )

    def run(
        self, posts: DataFrame, lexicon: DataFrame, seconds: float | None = None
    ) -> None:
        """Consume posts, committing the windows updated by each batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._updates.commit(
                batch_id,
                batch_df.withColumn("batch", F.lit(batch_id).cast("long")),
                stateful=True,
            )

        time_col = "sent_at"
        start_expr = "window.start"
        on_progress = None
        if self._lateness:
            posts = _with_watermark(
                self.progress.counting(posts.filter("sent_at IS NOT NULL")),
                self._lateness,
            )
            time_col = "instant"
            start_expr = (
                f"{_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros(window.start)"
            )
            on_progress = self.progress.record
        counts = count_lexicon_hits(
            posts, "body", lexicon, F.window(time_col, self._interval)
        ).selectExpr(
            f"{start_expr} AS interval_start",
            "n_messages AS n_posts",
            "positive_hits",
            "negative_hits",
        )
        writer = counts.writeStream.outputMode("update").foreachBatch(process_batch)
        endpoints.run(writer, f"{self._folder}/checkpoint", seconds, on_progress)

    def read(self) -> DataFrame:
        """Return the current counts for each non-empty window."""
        return self._updates.read().drop("batch")

    def n_late(self) -> int:
        """Return the number of posts dropped by the watermark. Spark's metric counts partial aggregates, not posts."""
        n_arrived = self.progress.read().agg(F.sum("n_arrived")).first()[0] or 0
        return max(n_arrived - (self.read().agg(F.sum("n_posts")).first()[0] or 0), 0)


class RunningTotals:
    """Track cumulative counts of positive and negative words. State is a single row."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._totals = CommitLog(
            spark,
            f"{folder}/totals",
            "batch long, positive_hits long, negative_hits long",
        )

    def run(
        self, posts: DataFrame, lexicon: DataFrame, seconds: float | None = None
    ) -> None:
        """Consume posts, committing the totals after every batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._totals.commit(
                batch_id,
                batch_df.withColumn("batch", F.lit(batch_id).cast("long")),
                stateful=True,
            )

        totals = count_lexicon_hits(posts, "body", lexicon)
        writer = totals.writeStream.outputMode("complete").foreachBatch(process_batch)
        endpoints.run(writer, f"{self._folder}/checkpoint", seconds)

    def history(self) -> DataFrame:
        """Return the cumulative totals as of each ``batch``."""
        return self._totals.read()

    def read(self) -> DataFrame:
        """Return the current ``total_hits`` for each ``polarity``."""
        latest_df = self._totals.read(self._totals.numbers()[-1:])
        totals = latest_df.selectExpr(
            "max(positive_hits) AS positive", "max(negative_hits) AS negative"
        ).fillna(0)
        return totals.unpivot([], None, "polarity", "total_hits")


class PredictionCounts:
    """Count the distinct posts per minute that a saved model classifies as positive or negative.

    Every post ID is kept in state on executor disk, so redelivered posts are deduplicated however late they arrive.
    With ``lateness``, an ID is evicted once the watermark passes its event time by that delay.
    """

    def __init__(self, spark: SparkSession, folder: str, lateness: str | None = None):
        self._folder, self._lateness = folder, lateness
        self.progress = ProgressLog(spark, folder)
        schema = "minute_start timestamp_ntz, n_pos long, n_neg long"
        self._counts = MergedLog(spark, folder, schema, make_sum_merger("minute_start"))

    def run(
        self, posts: DataFrame, model: WordPresenceModel, seconds: float | None = None
    ) -> None:
        """Consume posts, committing each batch's incremental counts."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            predictions = with_predicted_polarity(model.log_odds(tokenize(batch_df)))
            counts = predictions.groupBy(
                F.window("sent_at", "1 minute").start.alias("minute_start")
            ).agg(
                F.expr("count_if(predicted = 'pos') AS n_pos"),
                F.expr("count_if(predicted = 'neg') AS n_neg"),
            )
            self._counts.commit(batch_id, counts, stateful=True)

        valid_df = self.progress.counting(
            posts.select("post_id", "sent_at", "body").dropna()
        )
        if self._lateness:
            deduplicated_df = _with_watermark(
                valid_df, self._lateness
            ).dropDuplicatesWithinWatermark(["post_id"])
        else:
            deduplicated_df = valid_df.dropDuplicates(["post_id"])
        writer = deduplicated_df.writeStream.foreachBatch(process_batch)
        with endpoints.rocksdb_state_store(posts.sparkSession):
            endpoints.run(
                writer, f"{self._folder}/checkpoint", seconds, self.progress.record
            )

    def read(self) -> DataFrame:
        """Return the current counts for each minute with at least one post."""
        return self._counts.read()
