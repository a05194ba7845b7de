"""Digests of lists that may be too large to fit in a single row."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_OUTPUT_BATCH = 10_000


def digest_sorted_numbers(
    df: DataFrame, key_col: str, number_col: str, chunk_size: int = 4096
) -> DataFrame:
    """Compute the ``sha256`` of each key's ascending, comma-separated numbers. Both columns must be non-null longs.

    The numbers are sorted and serialized in parallel, in size-bounded chunks. The chunks are then hashed
    incrementally, so even a skewed key with a third of all rows is never held in memory.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
        chunks = (
            pair
            for batch in batches
            for pair in zip(batch["key"].to_pylist(), batch["listed"].to_pylist())
        )
        for key, key_chunks in itertools.groupby(chunks, lambda pair: pair[0]):
            digest = hashlib.sha256(next(key_chunks)[1])
            for _, chunk in key_chunks:
                digest.update(b"," + chunk)
            yield key, digest.hexdigest()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(iter_digests(batches), _ROWS_PER_OUTPUT_BATCH):
            yield pa.record_batch(list(zip(*rows)), ["key", "sha256"])

    pairs = df.select(key_col, number_col).toDF("key", "number")
    ordered = pairs.repartitionByRange("key", "number").sortWithinPartitions(
        "key", "number"
    )
    with_chunk_ids = ordered.withColumn(
        "piece", F.expr(f"monotonically_increasing_id() div {chunk_size}")
    )
    chunks = with_chunk_ids.groupBy("key", "piece").agg(
        F.expr("binary(array_join(sort_array(collect_list(number)), ',')) listed")
    )
    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "piece")
    return sorted_chunks.mapInArrow(
        process_partition, "key long, sha256 string"
    ).withColumnRenamed("key", key_col)
