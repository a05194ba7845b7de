"""Document scoring with a maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end-of-sequence (EOS) token is appended per text. All
training tokens are counted exactly, in a table that grows with the corpus. The most frequent words are leaves of the
class tree (see :mod:`millrace.llm.maxent`). Other words share one leaf per last byte, and split its probability by
count. Out-of-vocabulary words map to one additional leaf. Counts use add-one smoothing, so the untrained model is the
add-one unigram model, which is reported as a baseline.

Training makes one pass over all training tokens, split into a few rounds (``waves``). Each shard in a round updates a
local copy of the weights, and the copies are merged row by row, weighted by their event counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import draws
from millrace.functions.arrow import to_numpy
from millrace.llm import maxent
from millrace.llm.arrays import (
    from_list_array,
    from_binary_array,
    segment_sums,
    to_list_array,
)
from millrace.llm.blocks import (
    WORD_REQUEST_SCHEMA,
    Block,
    BlockTable,
    split_at_words,
    choose_bucket_count,
    get_response_indices,
    unpack_word_requests,
    build_word_requests,
)
from millrace.llm.corpus import select_texts
from millrace.llm.maxent import ClassTree, Tokens
from millrace.llm.words import Words
from millrace.runtime import core_count, materialize, sum_over_tasks, task_count
from millrace.sources.files import source_path

SHARD_BYTES = 12 * 1024 * 1024

_EOS_TOKEN = b""
_UNKNOWN = 256
_ROWS_PER_TOKEN = 4
_ROWS_PER_LEAF = 64
_BLOCKS_PER_TASK = 4
_RESPONSE_SCHEMA = "block long, bucket long, counts array<long>"


def tokenize(
    docs: DataFrame, held_out: Column | bool = False, min_shards: int = 12
) -> BlockTable:
    """Tokenize and store documents for :class:`LanguageModel`. Rows where ``held_out`` is true are excluded from training.

    Documents are sharded by content hash, so the model is independent of both the input partitioning and the
    cluster. Null text is treated as empty, and duplicate rows are each counted.
    Texts are never truncated. Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(min_shards, math.ceil(n_bytes / SHARD_BYTES))
    texts = select_texts(docs, held_out=F.coalesce(F.lit(held_out), F.lit(False)))
    keyed = texts.withColumn("key", draws.random_key(0, "doc_id", "text"))
    sharded = keyed.repartitionById(
        n_shards, F.pmod("key", F.lit(n_shards)).cast("int")
    ).sortWithinPartitions("key")
    return BlockTable.of(sharded.drop("key"), split_at_words)


class _Leaves(NamedTuple):
    """The outcomes of the class tree: the ``frequent`` words, then 256 last-byte suffixes, then the unknown word.

    ``masses`` holds their smoothed counts, and ``places`` their positions in the tree, where similar suffixes are adjacent.
    """

    frequent: pa.BinaryArray
    masses: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, frequent: pa.Table, suffix_masses: np.ndarray) -> _Leaves:
        words = frequent["word"].combine_chunks()
        word_masses = to_numpy(frequent["count"]) + 1
        rare_masses = suffix_masses.copy()
        np.subtract.at(rare_masses, _last_bytes(words), word_masses)
        masses = np.concatenate([word_masses, rare_masses, [1]])
        sort_keys = (
            [word[::-1] for word in words.to_pylist()]
            + [bytes([byte]) for byte in range(256)]
            + [b"\xff"]
        )
        used_outcomes = sorted(np.flatnonzero(masses), key=sort_keys.__getitem__)
        positions = np.full(len(masses), -1)
        positions[used_outcomes] = np.arange(len(used_outcomes))
        return cls(words, masses, positions)

    def tree(self) -> ClassTree:
        is_used = self.places >= 0
        return ClassTree.over(self.masses[is_used][np.argsort(self.places[is_used])])

    def outcomes(self, words: pa.Array, is_known: np.ndarray | bool) -> np.ndarray:
        indices = to_numpy(pc.index_in(words, self.frequent).fill_null(-1))
        return np.where(
            indices >= 0,
            indices,
            len(self.frequent) + np.where(is_known, _last_bytes(words), _UNKNOWN),
        )

    def tokens(self, text: Block, outcomes: np.ndarray, slots: np.ndarray) -> Tokens:
        return Tokens(
            slots,
            Words.listed(text.dictionary).hashes(),
            self.places[outcomes],
            int(text.slots[-1]),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``vocabulary`` holds the ``bucket``, ``word`` and ``count`` of every distinct training token.

    ``replies`` caches those counts for the words in each block of the training ``corpus``.
    """

    vocabulary: DataFrame
    n_buckets: int
    n_tokens: int
    leaves: _Leaves
    tree: ClassTree
    weights: np.ndarray
    corpus: BlockTable
    replies: DataFrame

    @classmethod
    def fit(
        cls,
        corpus: BlockTable,
        n_frequent: int | None = None,
        table_bits: int | None = None,
        waves: int = 3,
        max_table_bits: int = 20,
    ) -> LanguageModel:
        """Train on every document of a :func:`tokenize` result that is not held out.

        The top ``n_frequent`` words get their own leaves, and the weight table has ``2**table_bits`` rows of 32 bytes.
        Only those words and the weights are collected and broadcast. ``waves=0`` yields the unigram model.

        By default, both sizes are derived from the counts: about four rows per training token, and one leaf per
        64 rows. Every task holds the table in memory, so the default is capped by ``max_table_bits``. Beyond the cap,
        training still uses all tokens, but more contexts hash to the same row.
        """
        n_buckets = choose_bucket_count(corpus.rows.sparkSession, corpus.n_entries)
        vocabulary, responses = _count_words(corpus, n_buckets)
        suffix_counts = (
            vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
        )
        suffix_masses = np.zeros(256, np.int64)
        for suffix, n_occurrences, n_words in suffix_counts:
            suffix_masses[suffix] = n_occurrences + n_words
        n_tokens = sum(row[1] for row in suffix_counts)
        if table_bits is None:
            table_bits = min((_ROWS_PER_TOKEN * n_tokens).bit_length(), max_table_bits)
        if n_frequent is None:
            n_frequent = math.ceil(2**table_bits / _ROWS_PER_LEAF)
        frequent = (
            vocabulary.select("word", "count")
            .orderBy(F.desc("count"), "word")
            .limit(n_frequent)
        )
        leaves = _Leaves.of(frequent.toArrow(), suffix_masses)
        tree = leaves.tree()
        weights, event_counts = maxent.init_parameters(table_bits)
        for round_index in range(waves):
            first = round_index * corpus.n_shards // waves
            last = (round_index + 1) * corpus.n_shards // waves - 1
            shards = corpus.rows.filter(F.col("shard").between(first, last))
            weights, event_counts = _train_round(
                shards, leaves, tree, weights, event_counts
            )
        return cls(
            vocabulary.drop("ending"),
            n_buckets,
            n_tokens,
            leaves,
            tree,
            weights,
            corpus,
            responses,
        )

    def score(self, corpus: BlockTable) -> DataFrame:
        """Score each document of a :func:`tokenize` result, which need not be the training corpus.

        Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), and the log10 probability
        of the text under the unigram model (``base_score``) and this model (``score``). An empty text has one token.
        A model trained on no text scores every text as 0.
        """
        n_buckets = self.n_buckets
        leaves = self.leaves
        tree = self.tree
        broadcast_weights = corpus.rows.sparkSession.sparkContext.broadcast(
            self.weights
        )

        def score_block(block: Block, responses: pa.Table) -> dict:
            text = _with_eos_tokens(block)
            counts = from_list_array(responses.sort_by("bucket")["counts"])[0][
                get_response_indices(text.dictionary, n_buckets)
            ]
            outcomes = leaves.outcomes(text.dictionary, counts > 0)
            scores = maxent.log_probabilities(
                tree, broadcast_weights.value, leaves.tokens(text, outcomes, text.slots)
            )
            scores += np.log10((counts + 1) / leaves.masses[outcomes])[text.slots]
            return {
                "doc_id": text.docs.field("doc_id"),
                "held_out": text.docs.field("held_out"),
                "n_tokens": text.counts,
                "n_known": segment_sums((counts > 0)[text.slots], text.bounds),
                "base_score": segment_sums(
                    np.log10((counts + 1) / leaves.masses.sum())[text.slots],
                    text.bounds,
                ),
                "score": segment_sums(scores, text.bounds),
            }

        responses = (
            self.replies
            if corpus is self.corpus
            else _look_up_words(corpus, self.vocabulary, n_buckets)
        )
        schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
        return corpus.join(responses, score_block, schema).drop("block")


def _count_words(corpus: BlockTable, n_buckets: int) -> tuple[DataFrame, DataFrame]:
    """Return the materialized vocabulary and, from the same shuffle, the responses :func:`_look_up_words` would give."""

    def count_block(block: Block) -> dict:
        text = _with_eos_tokens(block)
        counts = np.bincount(_training_slots(text), minlength=len(text.dictionary))
        return build_word_requests(
            text.dictionary, n_buckets, counts=counts.astype(np.int32)
        )

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        requested_words, offsets = unpack_word_requests(requests)
        encoded = requested_words.dictionary_encode()
        words = encoded.dictionary
        indices = to_numpy(encoded.indices)
        counts = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            counts, indices, from_list_array(requests["counts"])[0].astype(np.int64)
        )
        bucket = pa.repeat(requests["bucket"][0], len(words))
        totals = pa.table(
            {
                "bucket": bucket,
                "word": words,
                "ending": _last_bytes(words),
                "count": counts,
            }
        )
        responses = _build_responses(requests, counts[indices], offsets)
        return pa.concat_tables(
            [responses, totals.filter(counts > 0)], promote_options="default"
        )

    requests = corpus.map(count_block, f"{WORD_REQUEST_SCHEMA}, counts array<int>")
    schema = f"{_RESPONSE_SCHEMA}, word binary, ending long, count long"
    aggregated = materialize(
        requests.groupBy("bucket").applyInArrow(aggregate_counts, schema)
    )
    vocabulary = aggregated.filter("block IS NULL").drop("block", "counts")
    return vocabulary, aggregated.filter("block IS NOT NULL").select(
        "block", "bucket", "counts"
    )


def _look_up_words(
    corpus: BlockTable, vocabulary: DataFrame, n_buckets: int
) -> DataFrame:
    def look_up_counts(requests: pa.Table, word_counts: pa.Table) -> pa.Table:
        words, offsets = unpack_word_requests(requests)
        counts = (
            word_counts["count"]
            .take(pc.index_in(words, word_counts["word"].combine_chunks()))
            .fill_null(0)
        )
        return _build_responses(requests, to_numpy(counts), offsets)

    requests = corpus.map(
        lambda block: build_word_requests(
            _with_eos_tokens(block).dictionary, n_buckets
        ),
        WORD_REQUEST_SCHEMA,
    )
    return (
        requests.groupBy("bucket")
        .cogroup(vocabulary.groupBy("bucket"))
        .applyInArrow(look_up_counts, _RESPONSE_SCHEMA)
    )


def _build_responses(
    requests: pa.Table, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return requests.select(["block", "bucket"]).append_column(
        "counts", to_list_array(counts, offsets)
    )


def _train_round(
    shards: DataFrame,
    leaves: _Leaves,
    tree: ClassTree,
    weights: np.ndarray,
    event_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Train every block from the same initial parameters. Updates are summed for rare rows and averaged otherwise.

    An update is as large as the model, so each task accumulates the updates of several blocks and sends them once.
    """
    spark = shards.sparkSession
    n_weights = weights.size
    n_rows = len(weights)
    initial_params = spark.sparkContext.broadcast((weights, event_counts))

    def train_block(text: Block, deltas: np.ndarray) -> None:
        local_weights, local_counts = (array.copy() for array in initial_params.value)
        tokens = leaves.tokens(
            text, leaves.outcomes(text.dictionary, True), _training_slots(text)
        )
        maxent.learn(tree, local_weights, local_counts, tokens)
        local_weights -= initial_params.value[0]
        local_weights *= local_counts.astype(np.float32)[:, None]
        deltas[:n_weights] += local_weights.ravel()
        deltas[n_weights:] += local_counts - initial_params.value[1]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        deltas = np.zeros(n_weights + n_rows, np.float32)
        for text in map(_with_eos_tokens, Block.read(batches)):
            train_block(text, deltas)
        return deltas

    blocks, n_tasks = _plan_block_tasks(shards)
    deltas = sum_over_tasks(
        blocks, train_partition, n_weights + n_rows, np.float32, max_tasks=n_tasks
    )
    initial_params.destroy()
    event_counts = event_counts + deltas[n_weights:]
    weight_updates = deltas[:n_weights].reshape(weights.shape)
    weight_updates /= event_counts[:, None]
    return np.add(weights, weight_updates, dtype=np.float32), event_counts


def _plan_block_tasks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Return the stored blocks and a task count that uses every core before assigning several blocks per task.

    Block counts are heavily skewed across hash buckets. Reading the blocks as plain files partitions them by size instead.
    """
    spark = blocks.sparkSession
    paths = sorted({path for [path] in blocks.select(source_path()).collect()})
    if len(paths) <= core_count(spark):
        return blocks, task_count(spark)
    n_tasks = max(math.ceil(len(paths) / _BLOCKS_PER_TASK), core_count(spark))
    return spark.read.schema(blocks.schema).parquet(*paths), n_tasks


def _with_eos_tokens(block: Block) -> Block:
    """Return the block's lowercased tokens with EOS after each text. EOS is the empty word, which no text can contain."""
    words, _ = block.trimmed()
    lowercased = pc.ascii_lower(words.dictionary.cast(pa.string())).cast(pa.binary())
    slots = np.insert(words.slots, words.bounds[1:], len(lowercased))
    offsets = words.bounds + np.arange(len(words.bounds))
    return Block(
        block.docs,
        offsets,
        pa.concat_arrays([lowercased, pa.array([_EOS_TOKEN])]),
        slots,
    )


def _training_slots(text: Block) -> np.ndarray:
    return text.slots[np.repeat(~to_numpy(text.docs.field("held_out")), text.counts)]


def _last_bytes(words: pa.Array) -> np.ndarray:
    """Return the last byte of each word, or 0 for the EOS token."""
    data, offsets = from_binary_array(words)
    return np.where(
        np.diff(offsets) > 0, np.append(data, np.uint8(0))[offsets[1:] - 1], 0
    ).astype(np.int64)
