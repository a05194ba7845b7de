"""Dictionary-encoded block storage for operators that join data to every word in a corpus.

Exploding to one Spark row per word would shuffle several times the size of the text. Instead, each block stores a
bounded batch of documents as a dictionary of distinct text segments and one dictionary index per position. A block
emits each key once, packed into one row of arrays per hash bucket, so even very frequent words cause no skew.
The responses are joined to the stored blocks, which are bucketed and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.arrow import release_unused_memory, to_numpy
from millrace.llm.arrays import (
    counts_to_offsets,
    from_list_array,
    from_binary_array,
    run_offsets,
    segment_sums,
    to_list_array,
    to_binary_array,
)
from millrace.llm.corpus import rebatch_by_bytes
from millrace.llm.words import WHITESPACE, Words, is_whitespace
from millrace.runtime import core_count, materialize_bucketed

BLOCK_BYTES = 16 * 1024 * 1024
WORD_REQUEST_SCHEMA = "bucket long, letters binary, lengths array<int>"

_KEYS_PER_BUCKET = 500_000

Splitter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Block:
    """Dictionary-encoded documents: ``docs[i]`` has the ``dictionary`` indices ``slots[bounds[i] : bounds[i + 1]]``."""

    docs: pa.StructArray
    bounds: np.ndarray
    dictionary: pa.BinaryArray
    slots: np.ndarray

    @classmethod
    def cut(cls, batch: pa.RecordBatch, splitter: Splitter) -> Block:
        """Split texts at the segment starts marked by ``splitter``. Frequent segments get the lowest indices."""
        segments, counts = [], []
        for chunk in rebatch_by_bytes([batch]):
            data, offsets = from_binary_array(chunk["text"])
            is_start = np.append(splitter(data), True)
            is_start[offsets] = True
            segment_offsets = np.flatnonzero(is_start)
            segments.append(to_binary_array(data, segment_offsets))
            counts.append(np.diff(np.searchsorted(segment_offsets, offsets)))
        segments = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        release_unused_memory()
        frequencies = np.zeros(len(segments.dictionary), np.int64)
        np.add.at(frequencies, to_numpy(segments.indices), 1)
        order = np.argsort(-frequencies, kind="stable")
        indices = to_numpy(
            pa.array(np.argsort(order), pa.int32()).take(segments.indices)
        )
        docs = batch.drop_columns("text").to_struct_array()
        return cls(
            docs,
            counts_to_offsets(np.concatenate(counts)),
            segments.dictionary.take(order),
            indices,
        )

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        """Deserialize blocks from rows written by :meth:`to_row`."""
        for batch in batches:
            for docs, counts, data, lengths, indices, n_distinct, n_segments in zip(
                *batch.select(_STORED_COLUMNS).columns
            ):
                release_unused_memory()
                offsets = counts_to_offsets(
                    _decompress_array(lengths, n_distinct.as_py(), np.int32)
                )
                dictionary = to_binary_array(
                    _decompress_array(data, offsets[-1], np.uint8), offsets
                )
                doc_offsets = counts_to_offsets(to_numpy(counts.values))
                yield cls(
                    docs.values,
                    doc_offsets,
                    dictionary,
                    _decompress_array(indices, n_segments.as_py(), np.int32),
                )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the block to a single compressed row."""
        row_offsets = np.array([0, len(self.docs)])
        data, offsets = from_binary_array(self.dictionary)
        compressed = [
            [_compress_array(values)]
            for values in (data, np.diff(offsets).astype(np.int32), self.slots)
        ]
        sizes = [[len(self.dictionary)], [len(self.slots)]]
        return pa.record_batch(
            [
                to_list_array(self.docs, row_offsets),
                to_list_array(self.counts, row_offsets),
                *compressed,
                *sizes,
            ],
            _STORED_COLUMNS,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of segments in each document."""
        return np.diff(self.bounds)

    def parts(self, n_segments: int) -> Iterator[Block]:
        """Yield sub-blocks of whole documents that share the dictionary, each with about ``n_segments`` segments."""
        chunk_offsets = run_offsets(self.bounds[:-1] // n_segments)
        for start, end in zip(chunk_offsets, chunk_offsets[1:]):
            offsets = self.bounds[start : end + 1]
            yield Block(
                self.docs[start:end],
                offsets - offsets[0],
                self.dictionary,
                self.slots[offsets[0] : offsets[-1]],
            )

    def trimmed(self) -> tuple[Block, np.ndarray]:
        """Trim whitespace from segments and drop empty ones. Return the new block and a mask of retained segments."""
        dictionary = pc.ascii_trim(self.dictionary.cast(pa.string()), WHITESPACE).cast(
            pa.binary()
        )
        non_empty = (to_numpy(pc.binary_length(dictionary)) > 0)[self.slots]
        return (
            Block(
                self.docs,
                counts_to_offsets(segment_sums(non_empty, self.bounds)),
                dictionary,
                self.slots[non_empty],
            ),
            non_empty,
        )


_STORED_COLUMNS = [
    "docs",
    "counts",
    "letters",
    "lengths",
    "slots",
    "n_distinct",
    "n_pieces",
]


@dataclass(frozen=True)
class BlockTable:
    """A materialized table with one row per ``block``, whose input partition ID is stored in ``shard``."""

    rows: DataFrame
    n_pieces: int
    n_entries: int
    n_shards: int

    @classmethod
    def of(
        cls, texts: DataFrame, splitter: Splitter, block_bytes: int = BLOCK_BYTES
    ) -> BlockTable:
        """Materialize ``texts`` as blocks. Columns other than ``text`` become the fields of each block's ``docs``."""

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, block_bytes):
                yield Block.cut(batch, splitter).to_row()

        schema = (
            f"docs array<{texts.drop('text').schema.simpleString()}>, counts array<long>, "
            "letters binary, lengths binary, slots binary, n_distinct long, n_pieces long"
        )
        id_columns = {
            "block": F.monotonically_increasing_id(),
            "shard": F.spark_partition_id(),
        }
        blocks_df = materialize_bucketed(
            texts.mapInArrow(build_blocks, schema).withColumns(id_columns), "block"
        )
        totals = blocks_df.agg(
            F.sum("n_pieces"), F.sum("n_distinct"), F.max("shard") + 1
        ).first()
        return cls(blocks_df, *(total or 0 for total in totals))

    def map(self, func: Callable[[Block], dict], schema: str) -> DataFrame:
        """Apply ``func`` to each block and append the ``block`` ID to the columns it returns."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, block in zip(batch["block"], Block.read([batch])):
                    yield from _with_block_id(func(block), block_id).to_batches()

        return self.rows.mapInArrow(map_blocks, f"{schema}, block long")

    def join(
        self, responses: DataFrame, func: Callable[[Block, pa.Table], dict], schema: str
    ) -> DataFrame:
        """Like :meth:`map`, but also pass ``func`` the rows of ``responses`` with a matching ``block`` ID."""

        def join_block(block_row: pa.Table, block_responses: pa.Table) -> pa.Table:
            return _with_block_id(
                func(next(Block.read(block_row.to_batches())), block_responses),
                block_row["block"][0],
            )

        return (
            self.rows.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(join_block, f"{schema}, block long")
        )


def split_at_words(data: np.ndarray) -> np.ndarray:
    """Mark word starts, so that each segment is a word with its trailing whitespace."""
    is_space = is_whitespace(data)
    return np.roll(is_space, 1) & ~is_space


def choose_bucket_count(spark: SparkSession, n_keys: int) -> int:
    """Return a hash bucket count large enough to bound the keys per bucket and use all cores."""
    return max(math.ceil(n_keys / _KEYS_PER_BUCKET), 2 * core_count(spark))


def group_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> dict:
    """Group entries into one row of lists per ``bucket``. The input must be sorted by bucket."""
    offsets = run_offsets(buckets)
    list_columns = {
        name: to_list_array(values, offsets) for name, values in columns.items()
    }
    return {"bucket": buckets[offsets[:-1]].astype(np.int64)} | list_columns


def build_word_requests(words: pa.Array, n_buckets: int, **columns: np.ndarray) -> dict:
    """Group words and their ``columns`` values by hash bucket. The leading columns match ``WORD_REQUEST_SCHEMA``."""
    order, buckets = _argsort_by_bucket(words, n_buckets)
    data, offsets = from_binary_array(words.take(order))
    sorted_columns = {name: values[order] for name, values in columns.items()}
    grouped = group_by_bucket(
        buckets, lengths=np.diff(offsets).astype(np.int32), **sorted_columns
    )
    return {
        "bucket": grouped["bucket"],
        "letters": to_binary_array(data, offsets[run_offsets(buckets)]),
    } | grouped


def unpack_word_requests(requests: pa.Table) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words in a bucket's requests and the offsets that delimit each request."""
    lengths, request_offsets = from_list_array(requests["lengths"])
    return (
        to_binary_array(
            from_binary_array(requests["letters"])[0], counts_to_offsets(lengths)
        ),
        request_offsets,
    )


def get_response_indices(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Return each word's index in the responses to :func:`build_word_requests`, once they are sorted by bucket."""
    return np.argsort(_argsort_by_bucket(words, n_buckets)[0])


def _argsort_by_bucket(
    words: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    buckets = Words.listed(words).hashes() % n_buckets
    order = np.argsort(buckets, kind="stable")
    return order, buckets[order]


def _with_block_id(columns: dict, block_id: pa.Scalar) -> pa.Table:
    table = pa.table(columns)
    return table.append_column("block", pa.repeat(block_id, len(table)))


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle a numeric array (group bytes by their position in each value) and compress it with zstd."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_array(
    compressed: pa.BinaryScalar, count: int, dtype: type
) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        pa.decompress(compressed.as_buffer(), count * itemsize, "zstd"), np.uint8
    )
    return np.stack(byte_planes.reshape(itemsize, count), axis=1).ravel().view(dtype)
