"""Collocation extraction from exact n-gram counts stored as weighted automata.

1. Each corpus shard sorts its n-grams, prefixed with their language, and builds a count transducer from them.
2. The transducers are split at shared lexicographic bounds, shuffled by prefix range, and merged by a union that sums
   their weights. Bounds may fall inside a prefix, which mitigates skew by spreading a very common word or bigram
   over many ranges.
3. The candidates' subphrases are routed to their ranges, compiled into an acceptor, and composed with the counts.

No task splits an automaton into more than ``fan_out`` partial automata. Larger numbers of ranges take multiple shuffle
rounds, so the partial automata do not get smaller and more numerous as the corpus grows.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.functions.arrow import release_unused_memory
from millrace.llm.arrays import (
    counts_to_offsets,
    from_binary_array,
    ragged_indices,
    to_binary_array,
)
from millrace.llm.automata import END, Automaton, lexsort_rows, build_symbol_table
from millrace.llm.corpus import rebatch_by_bytes, map_text_batches, select_texts
from millrace.llm.words import Words, is_any_of
from millrace.operators.joins import attach
from millrace.operators.ordering import top_k_per_group, with_row_numbers
from millrace.runtime import materialize, materialize_counted, release, task_count

# BREAKS end a text segment, so no phrase spans them. SPACES only separate words.
BREAKS, SPACES = ".,;:!?\n\x0b\x0c\r", " \t"
UNKNOWN_LANGUAGE = "und"
# Range bounds are broadcast, so cap their number and the bytes per word. Neither limit affects the counts.
MAX_RANGES, _BOUND_BYTES = 1 << 22, 24

_SAMPLED_BYTES_PER_RANGE = 128 * 1024
_BYTES_PER_SAMPLE = 2048
_ARCS_PER_BATCH = 1_500_000
_PARTIAL_AUTOMATA_SCHEMA = "slot long, automaton binary"
_COUNTS_SCHEMA = "lang binary, phrase binary, count long"


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings: bytes of text per shard and per prefix range, and fan-out. They never affect results."""

    shard_bytes: int = 4 << 20
    range_bytes: int = 4 << 20
    fan_out: int = 256


@dataclass(frozen=True)
class PhraseCounts:
    """Per-language counts of frequent phrases of up to ``max_words`` words.

    ``automata`` is a materialized DataFrame with one transducer per prefix range. ``bounds`` holds the range bounds.
    """

    automata: DataFrame
    bounds: Broadcast
    max_words: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        lang: Column,
        max_words: int = 3,
        min_count: int = 1,
        layout: PartitionConfig = PartitionConfig(),
    ) -> PhraseCounts:
        """Count phrases in all documents, then keep those with a corpus-wide count of at least ``min_count``."""
        if max_words < 1 or min_count < 1 or layout.fan_out < 2:
            raise ValueError(
                "max_words and min_count must be at least 1, and fan_out at least 2"
            )
        texts = select_texts(
            docs, lang=F.coalesce(lang.cast("string"), F.lit(UNKNOWN_LANGUAGE))
        ).drop("doc_id")
        bounds = docs.sparkSession.sparkContext.broadcast(
            _sample_range_bounds(texts, max_words, layout)
        )
        span = 1
        while span * layout.fan_out <= len(bounds.value):
            span *= layout.fan_out
        partials = _build_partial_automata(
            texts, max_words, layout.shard_bytes, bounds, span
        )
        while span > 1:
            partials = _merge_and_resplit_automata(
                partials, bounds, span, span // layout.fan_out
            )
            span //= layout.fan_out

        def merge_counts(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            merged = []
            for automata in _iter_automaton_batches(batches):
                merged = [Automaton.union(merged + automata)]
            yield _serialize_automata([(key[1].as_py(), merged[0].pruned(min_count))])

        return cls(
            materialize(
                _group_by_slot(partials).applyInArrow(
                    merge_counts, _PARTIAL_AUTOMATA_SCHEMA
                )
            ),
            bounds,
            max_words,
        )

    def phrases(self) -> DataFrame:
        """Return every ``lang``, ``phrase`` and ``count``. The empty phrase holds its language's total word count."""

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for serialized in batch["automaton"]:
                    yield from _decode_phrase_counts(
                        Automaton.from_bytes(serialized.as_py())
                    )

        return _cast_counts_to_text(
            self.automata.mapInArrow(decode_batches, _COUNTS_SCHEMA)
        )

    def look_up(self, phrases: DataFrame) -> DataFrame:
        """Return the :meth:`phrases` rows for the given ``lang`` and ``phrase`` values and some of their prefixes."""
        bounds, max_words = self.bounds, self.max_words

        def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = [
                    bisect.bisect_right(bounds.value, tuple(path))
                    for path in batch["path"].to_pylist()
                ]
                yield batch.append_column("slot", pa.array(slots, pa.int64()))

        def look_up_counts(queries: pa.Table, automata: pa.Table) -> pa.Table:
            if not (len(queries) and len(automata)):
                return pa.table({})
            counts = Automaton.from_bytes(automata["automaton"][0].as_py())
            return pa.Table.from_batches(
                _decode_phrase_counts(
                    counts.compose(_build_acceptor(queries["path"], max_words + 1))
                )
            )

        path_expr = "cast(array_prepend(array_remove(split(phrase, ' '), ''), lang) AS array<binary>) AS path"
        paths = (
            phrases.select("lang", "phrase").dropna().distinct().selectExpr(path_expr)
        )
        routed_paths = paths.filter(F.size("path") <= max_words + 1).mapInArrow(
            assign_slots, "path array<binary>, slot long"
        )
        return _cast_counts_to_text(
            _group_by_slot(routed_paths)
            .cogroup(_group_by_slot(self.automata))
            .applyInArrow(look_up_counts, _COUNTS_SCHEMA)
        )


def find_collocations(
    docs: DataFrame,
    lang: Column,
    top: int = 2000,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each language's ``top`` phrases of two to ``max_words`` words that occur at least ``min_count`` times.

    The columns are ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two sides of its
    lowest-scoring split, the language's word count ``n``, and the exact ``score``, ``floor(10**6 * a * a / (l * r))``.
    If splits tie, the first is used. A phrase is dropped if a single longer candidate accounts for at least
    ``subsumption_percent`` of its occurrences. Score ties are broken by descending count, then by the phrase's bytes.

    Only ASCII letters are lowercased. Overlapping occurrences and duplicate rows, with or without an id, are all
    counted. Texts are never truncated. Null text is treated as empty, and a null language as ``und``. Other columns
    are ignored, and empty input produces no phrases.
    """
    counts = PhraseCounts.build(docs, lang, max_words, min_count, layout)
    phrases = counts.phrases().selectExpr(
        "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS n_words"
    )
    candidates = materialize(phrases.filter("n_words > 1"))
    unsubsumed = materialize(_drop_subsumed_phrases(candidates, subsumption_percent))
    side_exprs = {
        "l": "substring_index(phrase, ' ', cut)",
        "r": "substring_index(phrase, ' ', cut - n_words)",
    }
    splits = unsubsumed.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
    lookup_keys = splits.selectExpr(
        "lang", f"explode(array({', '.join(side_exprs.values())}, '')) AS part"
    )
    part_counts = materialize(counts.look_up(lookup_keys.toDF("lang", "phrase")))
    release(candidates, counts.automata)

    for name, side_expr in side_exprs.items():
        splits = attach(
            splits.withColumn("part", F.expr(side_expr)),
            part_counts.toDF("lang", "part", name),
            ["lang", "part"],
        )
    score_expr = "(cast(a AS decimal(38, 0)) * a * 1000000) div (cast(l AS decimal(38, 0)) * r) AS score"
    min_scores = splits.groupBy("lang", "phrase", "a").agg(
        F.expr(f"min(struct({score_expr}, cut, l, r)) AS weakest")
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    top_phrases = top_k_per_group(
        min_scores.select("lang", "phrase", "a", "weakest.*"),
        ["lang"],
        order,
        top,
        "rank",
    )
    with_totals = attach(
        top_phrases,
        part_counts.filter("phrase = ''").selectExpr("lang", "count AS n"),
        "lang",
    )
    return with_totals.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    with_lengths = candidates.filter("n_words > 2").selectExpr(
        "*", "explode(sequence(2, n_words - 1)) AS length"
    )
    with_starts = with_lengths.selectExpr(
        "*", "explode(sequence(1, n_words - length + 1)) AS first"
    )
    subphrases = with_starts.selectExpr(
        "lang",
        "array_join(slice(split(phrase, ' '), first, length), ' ') AS phrase",
        "a",
    )
    max_parent_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("held")
    )
    joined = candidates.join(max_parent_counts, ["lang", "phrase"], "left")
    return joined.filter(f"held IS NULL OR 100 * held < {int(percent)} * a").drop(
        "held"
    )


def _windows(
    batch: pa.RecordBatch, max_words: int
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a symbol table and label columns: each word's language and the n-gram it starts within its segment."""
    words = Words.between(pc.ascii_lower(batch["text"]), BREAKS + SPACES)
    tokens = to_binary_array(
        words.data[~is_any_of(words.data, BREAKS + SPACES)],
        counts_to_offsets(words.ends - words.starts),
    )
    symbols, labels = build_symbol_table(
        pa.concat_arrays([to_binary_array(*from_binary_array(batch["lang"])), tokens])
    )
    is_segment_start = np.zeros(len(tokens) + 1, bool)
    is_segment_start[
        np.searchsorted(words.starts, np.flatnonzero(is_any_of(words.data, BREAKS)))
    ] = True
    is_segment_start[words.bounds] = True
    columns = [np.repeat(labels[: len(batch)], words.counts), labels[len(batch) :]]
    while len(columns) <= max_words:
        columns.append(np.where(is_segment_start[1:], END, np.roll(columns[-1], -1)))
    return symbols, columns


def _sample_range_bounds(
    texts: DataFrame, max_words: int, layout: PartitionConfig
) -> list[tuple[bytes, ...]]:
    """Pick evenly spaced n-grams from a sample as range bounds. They affect load balancing, but not the counts."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = min(
        task_count(texts.sparkSession), n_bytes // _SAMPLED_BYTES_PER_RANGE
    )
    n_ranges = min(
        max(math.ceil(n_bytes / layout.range_bytes), parallelism), MAX_RANGES
    )
    if n_ranges < 2:
        return []
    bytes_per_sample = min(_BYTES_PER_SAMPLE, layout.range_bytes)

    def sample_ngrams(batch: pa.RecordBatch) -> dict:
        symbols, columns = _windows(batch, max_words)
        n_words = len(columns[0])
        n_samples = math.ceil(batch["text"].nbytes / bytes_per_sample)
        rows = np.random.default_rng(n_words).choice(
            n_words, min(n_samples, n_words), replace=False
        )
        sampled_columns = (
            symbols.take(pa.array(labels[rows], mask=labels[rows] == END)).fill_null(
                b""
            )
            for labels in columns
        )
        return {
            name: pc.binary_slice(words, 0, _BOUND_BYTES)
            for name, words in zip(label_cols, sampled_columns)
        }

    label_cols = [f"label{position}" for position in range(max_words + 1)]
    sampled_texts = texts.sample(
        min(n_ranges * _SAMPLED_BYTES_PER_RANGE / n_bytes, 1.0), seed=0
    )
    sample, sample_size = materialize_counted(
        map_text_batches(
            sampled_texts,
            sample_ngrams,
            ", ".join(f"{name} binary" for name in label_cols),
        ).distinct()
    )
    bounds = with_row_numbers(sample, label_cols, "number", start=1).filter(
        F.col("number") % (sample_size // n_ranges + 1) == 0
    )
    return sorted(zip(*bounds.select(label_cols).toArrow().to_pydict().values()))


def _build_partial_automata(
    texts: DataFrame, max_words: int, shard_bytes: int, bounds: Broadcast, span: int
) -> DataFrame:
    def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_bytes(batches, shard_bytes):
            symbols, columns = _windows(shard, max_words)
            automaton = Automaton.from_sorted(symbols, lexsort_rows(columns))
            group_starts = range(0, len(bounds.value) + 1, span)
            yield _partition_automaton(
                automaton, bounds.value, group_starts, TaskContext.get().partitionId()
            )

    return texts.mapInArrow(count_shards, _PARTIAL_AUTOMATA_SCHEMA)


def _merge_and_resplit_automata(
    partials: DataFrame, bounds: Broadcast, span: int, next_span: int
) -> DataFrame:
    """Merge partial automata that cover ``span`` ranges each, then split them into groups of ``next_span`` ranges."""

    def merge_and_split(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slot = key[1].as_py()
        first_range = slot - slot % span
        group_starts = range(
            first_range, min(first_range + span, len(bounds.value) + 1), next_span
        )
        for automata in _iter_automaton_batches(batches):
            yield _partition_automaton(
                Automaton.union(automata), bounds.value, group_starts, slot
            )

    return _group_by_slot(partials).applyInArrow(
        merge_and_split, _PARTIAL_AUTOMATA_SCHEMA
    )


def _partition_automaton(
    automaton: Automaton, bounds: Sequence[tuple], group_starts: range, source_id: int
) -> pa.RecordBatch:
    """Split an automaton by range group. A group has one ``slot`` per range, assigned to sources round-robin.

    The slot within a group depends only on ``source_id``, so a retried task routes every count to the same slot.
    """
    partials = automaton.split([bounds[start - 1] for start in group_starts[1:]])
    keyed_partials = ((group_starts[index], partial) for index, partial in partials)
    return _serialize_automata(
        (start + source_id % min(group_starts.step, group_starts.stop - start), partial)
        for start, partial in keyed_partials
    )


def _serialize_automata(automata: Iterable[tuple[int, Automaton]]) -> pa.RecordBatch:
    rows = [
        {"slot": slot, "automaton": automaton.minimized().to_bytes()}
        for slot, automaton in automata
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"slot": pa.int64(), "automaton": pa.binary()})
    )


def _iter_automaton_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[Automaton]]:
    release_unused_memory()
    pending, n_arcs = [], 0
    for batch in batches:
        for serialized in batch["automaton"]:
            pending.append(Automaton.from_bytes(serialized.as_py()))
            n_arcs += pending[-1].n_arcs
            if n_arcs >= _ARCS_PER_BATCH:
                yield pending
                pending, n_arcs = [], 0
    if pending:
        yield pending


def _group_by_slot(df: DataFrame) -> GroupedData:
    """Group by slot, assigning slots to partitions round-robin to avoid hash collisions among a few large groups."""
    n_tasks = task_count(df.sparkSession)
    with_task = df.withColumn("task", F.expr(f"int(slot % {n_tasks})"))
    return with_task.repartitionById(n_tasks, "task").groupBy("task", "slot")


def _build_acceptor(paths: pa.ChunkedArray, depth: int) -> Automaton:
    symbols, labels = build_symbol_table(
        pc.list_flatten(paths).combine_chunks().cast(pa.binary())
    )
    row, position = ragged_indices(pc.list_value_length(paths).to_numpy())
    columns = np.full((depth, len(paths)), END)
    columns[position, row] = labels
    return Automaton.from_sorted(symbols, lexsort_rows(columns))


def _decode_phrase_counts(automaton: Automaton) -> Iterator[pa.RecordBatch]:
    for (langs, *words), counts in automaton.entries():
        phrases = (
            pc.binary_join_element_wise(*words, b" ")
            if words
            else pa.repeat(b"", len(langs))
        )
        yield pa.record_batch({"lang": langs, "phrase": phrases, "count": counts})


def _cast_counts_to_text(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "string(lang) AS lang", "string(phrase) AS phrase", "count"
    )
