"""Detect quoted or paraphrased benchmark items in documents using latent semantic retrieval.

Documents and items are split into overlapping two-passage windows, which are embedded in a latent space (see
:mod:`millrace.llm.latent`). Item windows are stored in an IVF index (see :mod:`millrace.llm.cells`), and each document
window is compared by cosine similarity with those in its nearest cells. The index is broadcast in size-bounded blocks,
so the corpus is never shuffled. Each candidate is verified by the word-level longest common subsequence (LCS) of the
item and the surrounding context. A lower threshold applies if the context contains the item's answer.

Cosine similarity is unreliable for items shorter than a window, because surrounding words dilute the embedding. Such
items are also looked up by their rarest words, some of which must occur in any match, and compared with spans of
similar length. Excerpts are looked up the same way, by the short n-grams that their few edits must leave intact.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import draws
from millrace.llm.arrays import (
    counts_to_offsets,
    ngram_hashes,
    mix64,
    ragged_indices,
    run_offsets,
    run_starts,
)
from millrace.llm.cells import IVFIndex, IVFConfig
from millrace.llm.corpus import (
    rebatch_by_bytes,
    text_hash,
    text_of,
    select_texts,
    drop_rejected,
)
from millrace.llm.latent import (
    PASSAGE_WORDS,
    N_HASHED_TERMS,
    LatentSpace,
    embed,
    split_passages,
    normalize_rows,
)
from millrace.llm.seeds import SeedIndex
from millrace.llm.stretches import (
    WordSpans,
    aligned_words_upper_bound,
    shared_words_upper_bound,
)
from millrace.llm.words import Words
from millrace.runtime import materialize

LATENT = "latent"
RARE_WORDS = "rare_words"
EXCERPT = "excerpt"

_TRAILING_WORDS = 5
_CANDIDATES_PER_BATCH = 1 << 18
_SEED_WORDS = 3
_MATCH_RESULT_FIELDS = {
    "overlap": pa.float64(),
    "has_answer": pa.bool_(),
    "found_by": pa.string(),
}
_MATCH_SCHEMA = pa.schema(
    {"row": pa.int64(), "item": pa.int64()} | _MATCH_RESULT_FIELDS
)

# (text index, item index, word offset in the text at which the item would start)
Candidate = tuple[int, int, int]
IntOrArray = np.ndarray | int


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a document span to an item. Words are lowercased runs of letters and digits.

    Windows with a similarity of at least ``min_cosine`` are candidates. A candidate matches if it contains
    ``min_overlap`` of the item's words in order, or the verbatim answer and ``min_overlap_with_answer`` of the rest.

    An excerpt matches regardless of cosine similarity or item length. It contains ``min_excerpt_words`` of the item's
    words in order, making up ``min_overlap`` of it; the rest are substitutions, insertions or deletions between them.

    An item shorter than a window is a candidate, regardless of similarity, wherever the required words fall within its
    length divided by ``min_overlap``. An item with fewer than ``min_item_words`` must match verbatim and be distinctive:
    given their frequencies, its words co-occur by chance at most once in ``2**min_item_bits`` positions.

    ``searches`` selects which of the three search strategies run, and ``probing`` controls latent search recall.
    """

    min_cosine: float = 0.45
    min_overlap: float = 0.75
    min_overlap_with_answer: float = 0.5
    min_item_words: int = 6
    min_excerpt_words: int = 13
    min_item_bits: float = 32.0
    searches: tuple[str, ...] = (LATENT, RARE_WORDS, EXCERPT)
    probing: IVFConfig = IVFConfig()


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Return one row per document-item match: ``doc_id``, ``text_hash``, ``item_id``, ``overlap``, ``has_answer``.

    ``found_by`` lists the search strategies that independently found the match.
    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column. If an item has no answer, its last five
    words are used instead, as the continuation that a model would be asked for. The latent space is fitted on all
    passages, and the full corpus is scanned once per ``block_bytes`` of items.
    Null texts match nothing, null ids are preserved, and duplicate rows on either side count once.
    Texts are never truncated. Other columns are ignored regardless of name, and empty input produces no rows.
    """
    answer_col = (text_of(answer) if answer else F.lit("")).alias("answer")
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"),
        text_of().alias("text"),
        answer_col,
    )
    texts = select_texts(docs, text_hash=text_hash())
    space = LatentSpace.fit(texts, items)
    item_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer") + PASSAGE_WORDS)
    ).first()[0]
    n_blocks = math.ceil((item_bytes or 1) / block_bytes)
    blocks = (
        items.filter(
            draws.random_int_below(n_blocks, 0, *items.columns) == block
        ).distinct()
        for block in range(n_blocks)
    )
    matches = functools.reduce(
        DataFrame.union,
        (_find_matches(texts, block.toArrow(), space, criteria) for block in blocks),
    )
    max_aggs = F.max("overlap").alias("overlap"), F.max("has_answer").alias(
        "has_answer"
    )
    found_by = F.sort_array(F.collect_set("found_by")).alias("found_by")
    return matches.groupBy("doc_id", "text_hash", "item_id").agg(*max_aggs, found_by)


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and their maximum ``overlap`` for each input row.

    ``found_by`` lists the search strategies that found any match. Clean rows have empty lists and an overlap of 0.
    See :func:`find_benchmark_items` for ``options`` and edge cases.
    """
    grouped_matches = find_benchmark_items(docs, benchmark, **options).groupBy(
        F.col("doc_id").alias("found_id"), "text_hash"
    )
    doc_matches = grouped_matches.agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("found_by")))).alias(
            "found_by"
        ),
    )
    doc_keys = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("own_hash")
    )
    return doc_keys.join(
        doc_matches, F.expr("doc_id <=> found_id AND own_hash = text_hash"), "left"
    ).select(
        "doc_id",
        F.col("overlap").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        F.coalesce("found_by", F.array()).alias("found_by"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_benchmark_items` finds no match."""
    return drop_rejected(
        docs,
        materialize(
            find_benchmark_items(docs, benchmark, **options).select(
                "doc_id", "text_hash"
            )
        ),
    )


def lcs_length(a: Sequence, b: Sequence) -> int:
    """Return the longest common subsequence length. Bit-parallel, with one bit per element of ``a`` (Hyyrö, 2004)."""
    position_masks: dict = {}
    for position, element in enumerate(a):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(a)) - 1
    for mask in filter(None, map(position_masks.get, b)):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(a) - unmatched.bit_count()


def _matches_by_edits(a: list, b: list, max_edits: int) -> list[int]:
    """Return the maximum matched prefix elements for 0 to ``max_edits`` substitutions, insertions or deletions."""
    max_matches, frontier = [], {(0, 0, 0)}
    for _ in range(max_edits + 1):
        states, frontier = frontier, set()
        for i, j, matched in states:
            while i < len(a) and j < len(b) and a[i] == b[j]:
                i, j, matched = i + 1, j + 1, matched + 1
            frontier.update(
                [(i + 1, j + 1, matched), (i + 1, j, matched), (i, j + 1, matched)]
            )
        max_matches.append(max(matched for *_, matched in frontier))
    return max_matches


def _has_matching_excerpt(
    a: np.ndarray, i: int, b: np.ndarray, j: int, min_words: int, max_edits: int
) -> bool:
    """Check whether ``min_words`` words around ``a[i]`` and ``b[j]`` match within ``max_edits`` edits."""
    span = min_words + max_edits
    anchors = ((a, i), (b, j))
    forward = _matches_by_edits(
        *(words[pos:][:span].tolist() for words, pos in anchors), max_edits
    )
    backward = _matches_by_edits(
        *(words[:pos][::-1][:span].tolist() for words, pos in anchors), max_edits
    )
    return max(map(sum, zip(forward, reversed(backward)))) >= min_words


@dataclass(frozen=True)
class _Windows:
    """Word hashes for a batch of texts, with each window's ``text`` index, first word offset and unit vector."""

    words: WordSpans
    text: np.ndarray
    first_word: np.ndarray
    units: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, term_vectors: np.ndarray, min_words: int = 1
    ) -> _Windows:
        words = _hash_words(texts)
        terms, bounds = split_passages(words.hashes, words.lengths)
        embeddings = embed(terms, term_vectors)
        text_idx, window_idx = ragged_indices(
            (np.diff(bounds) - 1) * (words.lengths >= min_words)
        )
        unit_vectors = normalize_rows(
            (embeddings[:-1] + embeddings[1:])[bounds[text_idx] + window_idx]
        )
        return cls(words, text_idx, window_idx * PASSAGE_WORDS, unit_vectors)

    def seeded(
        self, seed_index: SeedIndex, ngrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, item indices and start offsets of seed clusters in ``ngrams``, in bounded batches."""
        for positions, items in seed_index.clusters(ngrams):
            text_idx = np.searchsorted(self.words.ends, positions, "right")
            yield text_idx, items, positions - self.words.starts[text_idx]


class _ExcerptIndex:
    """An index of the items' word n-grams that is guaranteed to find every excerpt."""

    def __init__(self, items: WordSpans, criteria: MatchCriteria):
        min_words = criteria.min_excerpt_words
        max_edits = max(_max_match_span(min_words, criteria) - min_words, 0)
        # Edits split an excerpt into at most ``max_edits + 1`` segments. All but a segment's last few words start an n-gram.
        ngram_size = math.ceil(min_words / (max_edits + 1))
        self._items = items
        self._length = min_words
        self._edits = max_edits
        self._size = ngram_size
        ngram_counts = (items.lengths - ngram_size + 1) * (items.lengths >= min_words)
        item, item_pos = ragged_indices(ngram_counts)
        ngrams = ngram_hashes(items.hashes, ngram_size)[items.starts[item] + item_pos]
        self._seeds = SeedIndex(
            np.split(ngrams, counts_to_offsets(ngram_counts)[1:-1]),
            min_words - (ngram_size - 1) * (max_edits + 1),
            min_words + max_edits,
        )
        keys = ngrams + mix64(item)
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._origins = item_pos[order].astype(np.int32)

    def find(self, docs: _Windows) -> Iterator[Candidate]:
        """Yield one candidate per text-item pair where the text contains an excerpt of the item."""
        matched_pairs = set()
        items = self._items
        min_words = self._length
        max_edits = self._edits
        for row, item, doc_pos, item_pos in self._anchors(docs):
            if (row, item) not in matched_pairs:
                if _has_matching_excerpt(
                    items.one(item),
                    item_pos,
                    docs.words.one(row),
                    doc_pos,
                    min_words,
                    max_edits,
                ):
                    matched_pairs.add((row, item))
                    yield row, item, doc_pos - item_pos

    def _anchors(self, docs: _Windows) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, item, doc_pos, item_pos)`` for shared n-grams around which enough words could match."""
        ngrams = ngram_hashes(docs.words.hashes, self._size)
        texts = docs.words
        items = self._items
        for rows, seed_items, positions in docs.seeded(self._seeds, ngrams):
            keys = ngrams[texts.starts[rows] + positions] + mix64(seed_items)
            starts, ends = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            batch_bounds = run_offsets(
                counts_to_offsets(ends - starts)[:-1] // _CANDIDATES_PER_BATCH
            )
            for batch_slice in map(slice, batch_bounds, batch_bounds[1:]):
                seed_idx, hit_idx = ragged_indices(
                    ends[batch_slice] - starts[batch_slice]
                )
                row, item, doc_pos, start = (
                    column[batch_slice][seed_idx]
                    for column in (rows, seed_items, positions, starts)
                )
                item_pos = self._origins[start + hit_idx]
                alignment_args = (
                    items.hashes,
                    items.starts[item] + item_pos,
                    texts.hashes,
                    texts.starts[row] + doc_pos,
                )
                may_match = (
                    aligned_words_upper_bound(
                        *alignment_args, self._length + self._edits, self._edits
                    )
                    >= self._length
                )
                yield from _iter_selected_rows(may_match, row, item, doc_pos, item_pos)


class _BenchmarkIndex:
    """An index over a block of benchmark items, built once and shared by all tasks."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: MatchCriteria):
        self._term_vectors = space.term_vectors
        self._criteria = criteria
        self._windows = _Windows.of(
            items["text"], space.term_vectors, max(criteria.min_item_words, 1)
        )
        self._items = self._windows.words
        self._given_answers = _hash_words(items["answer"])
        self._cells = IVFIndex.build(self._windows.units, criteria.probing)
        self._excerpts = _ExcerptIndex(self._items, criteria)
        thresholds, rare_words = [], []
        for item_words, n_answer_words in zip(
            map(self._items.one, range(len(items))), self._given_answers.lengths
        ):
            term_bits = space.term_bits[item_words & (N_HASHED_TERMS - 1)]
            min_matches, span = _short_item_thresholds(
                term_bits, n_answer_words > 0, criteria
            )
            thresholds.append((min_matches, span))
            # Index enough rare words that any match contains ``_SEED_WORDS`` of them, whichever words it omits.
            rare_words.append(
                ngram_hashes(item_words, 1)[
                    np.argsort(-term_bits)[
                        : min_matches and len(item_words) - min_matches + _SEED_WORDS
                    ]
                ]
            )
        self._least, self._spans = np.array(thresholds, np.int64).reshape(-1, 2).T
        self._rare_words = SeedIndex(
            rare_words, np.minimum(self._least, _SEED_WORDS), self._spans
        )

    def matches(self, texts: pa.Array) -> Iterator[dict]:
        """Yield matches, verifying each candidate against the context around the item's expected start."""
        docs = _Windows.of(texts, self._term_vectors)
        criteria = self._criteria
        strategies = {
            LATENT: self._by_cosine,
            RARE_WORDS: self._by_rare_words,
            EXCERPT: self._excerpts.find,
        }
        candidates = {
            (strategy, *candidate)
            for strategy in criteria.searches
            for candidate in strategies[strategy](docs)
        }
        for strategy, row, item, start in candidates:
            item_words = self._items.one(item)
            answer_words = self._given_answers.one(item)
            context_start, context_end = _context_bounds(
                start, len(item_words), len(answer_words)
            )
            context = docs.words.one(row)[context_start:context_end]
            n_matched = lcs_length(item_words.tolist(), context.tolist())
            has_answer = (
                answer_words if len(answer_words) else item_words[-_TRAILING_WORDS:]
            ).tobytes() in context.tobytes()
            if strategy == EXCERPT or _meets_match_threshold(
                n_matched, len(item_words), len(answer_words), has_answer, criteria
            ):
                result = {
                    "overlap": n_matched / len(item_words),
                    "has_answer": has_answer,
                    "found_by": strategy,
                }
                yield {"row": row, "item": item} | result

    def _by_cosine(self, docs: _Windows) -> Iterator[Candidate]:
        """Yield candidates by window similarity, pruning those whose context shares too few words with the item."""
        for doc_windows, item_windows in _rebatch_pairs(
            self._cells.close_pairs(docs.units, self._criteria.min_cosine)
        ):
            starts = (
                docs.first_word[doc_windows] - self._windows.first_word[item_windows]
            )
            candidates = np.stack(
                [docs.text[doc_windows], self._windows.text[item_windows], starts]
            )
            candidates = candidates[:, np.lexsort(candidates)]
            rows, items, starts = candidates[:, run_starts(*candidates)]
            item_words = self._items.take(items)
            answer_words = self._given_answers.take(items)
            contexts = docs.words.take(rows).cut(
                *_context_bounds(starts, item_words.lengths, answer_words.lengths)
            )
            max_shared = shared_words_upper_bound(item_words, contexts)
            may_match = _meets_match_threshold(
                max_shared,
                item_words.lengths,
                answer_words.lengths,
                True,
                self._criteria,
            )
            yield from _iter_selected_rows(may_match, rows, items, starts)

    def _by_rare_words(self, docs: _Windows) -> Iterator[Candidate]:
        """Yield candidates for spans that contain enough of a short item's words in order."""
        for rows, items, positions in docs.seeded(
            self._rare_words, ngram_hashes(docs.words.hashes, 1)
        ):
            thresholds = self._least[items]
            spans = self._spans[items]
            contexts = docs.words.take(rows).cut(
                positions - spans + 1, positions + spans
            )
            may_match = (
                shared_words_upper_bound(self._items.take(items), contexts)
                >= thresholds
            )
            for row, item, doc_pos, min_matches, span in _iter_selected_rows(
                may_match, rows, items, positions, thresholds, spans
            ):
                context_start = max(doc_pos - span + 1, 0)
                item_words = self._items.one(item).tolist()
                context = docs.words.one(row)[context_start : doc_pos + span].tolist()
                for start in range(
                    doc_pos - context_start + 1
                    if lcs_length(item_words, context) >= min_matches
                    else 0
                ):
                    if (
                        context[start] in item_words
                        and lcs_length(item_words, context[start : start + span])
                        >= min_matches
                    ):
                        yield row, item, context_start + start


def _hash_words(texts: pa.Array) -> WordSpans:
    words = Words.normalized(texts)
    return WordSpans.between(words.hashes(), words.bounds)


def _iter_selected_rows(mask: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    return zip(*(column[mask].tolist() for column in columns))


def _rebatch_pairs(
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Coalesce small batches of pairs into larger batches of bounded size."""
    pending, n_pairs = [], 0
    for batch in batches:
        pending.append(batch)
        n_pairs += len(batch[0])
        if n_pairs >= _CANDIDATES_PER_BATCH:
            yield np.hstack(pending)
            pending, n_pairs = [], 0
    if pending:
        yield np.hstack(pending)


def _context_bounds(
    start: IntOrArray, n_words: IntOrArray, n_answer_words: IntOrArray
) -> tuple[IntOrArray, IntOrArray]:
    """Return the start and end offsets of the context to search for an item expected at ``start`` and its answer."""
    padding = PASSAGE_WORDS + n_words // 4
    return (
        np.maximum(start - padding, 0),
        start + np.maximum(n_words, 2 * PASSAGE_WORDS) + n_answer_words + padding,
    )


def _meets_match_threshold(
    n_matched: IntOrArray,
    n_words: IntOrArray,
    n_answer_words: IntOrArray,
    has_answer: bool,
    criteria: MatchCriteria,
) -> IntOrArray:
    """Check whether ``n_matched`` words suffice. Trailing words used as the answer do not also count toward the rest."""
    n_trailing = _TRAILING_WORDS * (n_answer_words == 0)
    matches_with_answer = has_answer & (
        n_matched - n_trailing
        >= criteria.min_overlap_with_answer * (n_words - n_trailing)
    )
    return (n_matched / n_words >= criteria.min_overlap) | matches_with_answer


def _short_item_thresholds(
    term_bits: np.ndarray, has_explicit_answer: bool, criteria: MatchCriteria
) -> tuple[int, int]:
    """Return the minimum matched words and maximum span for an eligible short item, or ``(0, 0)`` for any other."""
    n_words = len(term_bits)
    n_trailing = 0 if has_explicit_answer else _TRAILING_WORDS
    if not 0 < n_words < max(2 * PASSAGE_WORDS, criteria.min_item_words):
        return 0, 0
    if n_words < criteria.min_item_words:
        return (
            (n_words, n_words) if term_bits.sum() >= criteria.min_item_bits else (0, 0)
        )
    min_matches = min(
        criteria.min_overlap * n_words,
        n_trailing + criteria.min_overlap_with_answer * (n_words - n_trailing),
    )
    return max(math.ceil(min_matches), 1), _max_match_span(n_words, criteria)


def _max_match_span(n_words: int, criteria: MatchCriteria) -> int:
    """Return the maximum span length in which ``n_words`` matched words still satisfy ``min_overlap``."""
    return int(n_words / max(criteria.min_overlap, 1 / n_words))


def _find_matches(
    texts: DataFrame, items: pa.Table, space: LatentSpace, criteria: MatchCriteria
) -> DataFrame:
    index_and_ids = (
        _BenchmarkIndex(items, space, criteria),
        items["item_id"].combine_chunks(),
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index_and_ids)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = broadcast_index.value
        for batch in rebatch_by_bytes(batches):
            matches = pa.RecordBatch.from_pylist(
                list(index.matches(batch["text"])), _MATCH_SCHEMA
            )
            columns = {
                name: batch[name].take(matches["row"])
                for name in ("doc_id", "text_hash")
            }
            columns["item_id"] = item_ids.take(matches["item"])
            yield pa.record_batch(
                columns | {name: matches[name] for name in _MATCH_RESULT_FIELDS}
            )

    schema = "doc_id long, text_hash long, item_id long, overlap double, has_answer boolean, found_by string"
    matches_df = materialize(texts.mapInArrow(search_partition, schema))
    broadcast_index.destroy()
    return matches_df
