"""Streaming sources, sinks and query lifecycle helpers.

A location is either a folder of Parquet files or a Kafka topic given as ``kafka://<servers>/<topic>``. Kafka
locations require Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from millrace.functions.text import strip
from millrace.sources.tables import SCHEMAS

MESSAGE_SCHEMA = "post_id long, sent_at timestamp_ntz, message string"
# These limits cap the micro-batch size when processing a backlog. A live stream triggers once per interval.
FILES_PER_BATCH = 1000
RECORDS_PER_BATCH = 50_000_000
BATCH_INTERVAL = "10 seconds"

_KAFKA_PREFIX = "kafka://"
_POLL_SECONDS = 0.1
_REPORT_SECONDS = 5
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _parse_kafka_location(location: str) -> tuple[str, str] | None:
    """Return the bootstrap servers and topic, or None if this is not a Kafka location."""
    if not location.startswith(_KAFKA_PREFIX):
        return None
    servers, _, topic = location.removeprefix(_KAFKA_PREFIX).partition("/")
    return servers, topic


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a stored table as a stream. Using a glob lets the path match either a single file or a folder."""
    return read_folder_stream(spark, f"{tables}/{{{name}}}.parquet", SCHEMAS[name])


def to_messages(posts: DataFrame) -> DataFrame:
    """Convert each post with a non-null body to a ``message``, trimming leading and trailing whitespace."""
    return posts.filter("body IS NOT NULL").select(
        "post_id", "sent_at", strip("body").alias("message")
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Serialize messages as Kafka records, with the ID and timestamp in a JSON key and the plain text as the value."""
    return messages.selectExpr(
        "to_json(struct(post_id, string(sent_at) AS sent_at)) AS key",
        "message AS value",
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Parse Kafka records as posts. If the key has no post ID, use an offset-based hash and the broker timestamp."""
    parsed_df = records.withColumn(
        "ours", F.from_json(F.col("key").cast("string"), "post_id long, sent_at string")
    )
    key_timestamp = "try_cast(ours.sent_at AS timestamp_ntz)"
    return parsed_df.selectExpr(
        "coalesce(ours.post_id, xxhash64(topic, partition, offset)) AS post_id",
        f"IF(ours.post_id IS NULL, convert_timezone('UTC', timestamp), {key_timestamp}) AS sent_at",
        "string(value) AS body",
    )


def read_posts(
    spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``post_id``, ``sent_at`` and ``body`` from a Kafka topic or a folder of posts or messages."""
    if kafka_location := _parse_kafka_location(source):
        options = {
            "kafka.bootstrap.servers": kafka_location[0],
            "subscribe": kafka_location[1],
            "startingOffsets": "earliest",
        }
        return from_kafka_records(
            spark.readStream.load(
                format="kafka", maxOffsetsPerTrigger=RECORDS_PER_BATCH, **options
            )
        )
    stream_df = read_folder_stream(
        spark, source, f"{MESSAGE_SCHEMA}, body string", files_per_batch
    )
    return stream_df.selectExpr("post_id", "sent_at", "coalesce(body, message) AS body")


def publish(
    posts: DataFrame, sink: str, checkpoint: str, seconds: float | None = None
) -> None:
    """Publish a stream of posts as messages. Delivery is exactly-once for file sinks and at-least-once for Kafka."""
    messages = to_messages(posts)
    if kafka_location := _parse_kafka_location(sink):
        options = {
            "kafka.bootstrap.servers": kafka_location[0],
            "topic": kafka_location[1],
        }
        run(
            to_kafka_records(messages).writeStream.format("kafka").options(**options),
            checkpoint,
            seconds,
        )
    else:
        run(
            messages.writeStream.format("parquet").option("path", sink),
            checkpoint,
            seconds,
        )


@contextmanager
def rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Store state in executor-local RocksDB instead of the JVM heap for queries started in this context.

    Changelog checkpointing writes only each batch's changes. A resumed query keeps its original state store provider,
    and existing session settings are not overridden.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run(
    writer: DataStreamWriter,
    checkpoint: str,
    seconds: float | None = None,
    on_progress: Callable[[StreamingQueryProgress], None] | None = None,
) -> None:
    """Run a streaming query until the currently available input is processed, or for ``seconds`` if given.

    An in-flight batch completes before the query stops. Rerunning with the same checkpoint resumes the query.
    ``on_progress`` is called with each batch's progress shortly after the batch completes.
    """
    trigger = (
        {"availableNow": True}
        if seconds is None
        else {"processingTime": BATCH_INTERVAL}
    )
    query, last_reported_id = (
        writer.option("checkpointLocation", checkpoint).trigger(**trigger).start(),
        -1,
    )
    deadline = math.inf if seconds is None else time.monotonic() + seconds

    def report_progress() -> None:
        nonlocal last_reported_id
        for progress in query.recentProgress if on_progress else []:
            if (
                progress.batchId > last_reported_id
                and "addBatch" in progress.durationMs
            ):
                on_progress(progress)
                last_reported_id = progress.batchId

    try:
        while (remaining_seconds := deadline - time.monotonic()) > 0:
            if query.awaitTermination(
                min(max(remaining_seconds, _POLL_SECONDS), _REPORT_SECONDS)
            ):
                break
            report_progress()
        else:
            _await_current_batch(query)
    finally:
        query.stop()
    report_progress()


def _await_current_batch(query: StreamingQuery) -> None:
    def get_progress_timestamp() -> str | None:
        return query.lastProgress and query.lastProgress.timestamp

    initial_timestamp = get_progress_timestamp()
    while get_progress_timestamp() == initial_timestamp and (
        initial_timestamp is None or query.status["isDataAvailable"]
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return
