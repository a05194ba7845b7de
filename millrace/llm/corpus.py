"""Shared helpers for the text operators: document column normalization and size-bounded batching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import draws
from millrace.functions.arrow import release_unused_memory, to_numpy
from millrace.llm.arrays import counts_to_offsets, run_offsets
from millrace.runtime import core_count, estimated_bytes

TEXT_BATCH_BYTES = 512 * 1024

_ROW_BYTES = 32
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def text_of(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash(column: str = "text") -> Column:
    """Hash a text column to distinguish rows that share an id."""
    return F.xxhash64(text_of(column))


def select_texts(docs: DataFrame, **derived_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text``, and ``derived_cols``.

    Input too small to give every core its own split is repartitioned. Larger input is not shuffled.
    """
    aliased_cols = (column.alias(name) for name, column in derived_cols.items())
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_of().alias("text"),
        *aliased_cols,
    )
    n_cores = core_count(docs.sparkSession)
    return (
        texts.repartition(n_cores)
        if estimated_bytes(docs) < n_cores * _MIN_SPLIT_BYTES
        else texts
    )


def select_turns(conversations: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, and non-null ``role`` and ``text``. Rows with a null id are dropped."""
    columns = F.col("conv_id").cast("long"), "turn", text_of("role"), text_of()
    return (
        conversations.select(*columns)
        .toDF("conv_id", "turn", "role", "text")
        .filter("conv_id IS NOT NULL")
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id`` and ``text_hash``, leaving the remaining rows unchanged."""
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("rejected.doc_id"))
    same_text = text_hash("doc.text") == F.col("rejected.text_hash")
    return docs.alias("doc").join(
        rejected.alias("rejected"), same_id & same_text, "left_anti"
    )


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Values other than 0 and 1 are ignored, and conflicts resolve to 1."""
    typed_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(column).cast("int").alias("label"),
    )
    return (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with a non-null ``label``, deterministically by ``doc_id``."""
    return (
        df.filter("label IS NOT NULL")
        .orderBy(draws.random_key(0, "doc_id"), *df.columns)
        .limit(max_rows)
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into batches of about ``target_bytes`` of ``text``, regardless of Spark's batch size.

    Texts are never split, so a batch can exceed the target by the size of its last text.
    """
    release_unused_memory()
    pending, current_id, bytes_seen = [], 0, 0
    for batch in batches:
        offsets = bytes_seen + counts_to_offsets(
            to_numpy(pc.binary_length(batch["text"])) + np.int64(_ROW_BYTES)
        )
        batch_ids = offsets[:-1] // target_bytes
        bytes_seen = offsets[-1]
        bounds = run_offsets(batch_ids)
        for start, end in zip(bounds, bounds[1:]):
            if batch_ids[start] != current_id:
                yield pa.concat_batches(pending)
                pending, current_id = [], batch_ids[start]
            pending.append(batch[start:end])
    if pending:
        yield pa.concat_batches(pending)


def map_text_batches(
    texts: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch from :func:`rebatch_by_bytes` and return the columns it produces."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            yield pa.record_batch(func(batch))

    return texts.mapInArrow(process_partition, schema)


def replace_text(
    texts: DataFrame, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Drop ``text`` and append the columns that ``func`` computes from each batch of texts."""
    passthrough_schema = texts.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def process_batch(batch: pa.RecordBatch) -> dict:
        return {name: batch[name] for name in passthrough_cols} | func(batch["text"])

    return map_text_batches(
        texts, process_batch, f"{passthrough_schema.toDDL()}, {schema}"
    )
