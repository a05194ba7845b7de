"""Substring deduplication: remove passages that appear in an earlier document, using fixed-block anchors.

Any duplicate of ``window`` words must contain one of its source's non-overlapping blocks of ``ceil(window / 2)``
words. These anchors are indexed, and every n-gram of that length probes the index.

Each hit is then extended left and right. Comparing it with every indexed occurrence would be quadratic for passages
shared by many documents, so hits are not compared pairwise. Instead, each is extended to every ``window``-word span
that contains it, identical extensions are grouped, and all but the earliest document's are marked as duplicates.
Overlapping duplicates are merged into maximal spans. Text without hits skips this step. Extensions are compared by
a 64-bit hash within a bucket assigned by a second hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.functions.arrow import to_numpy
from millrace.llm.arrays import (
    HashIndex,
    counts_to_offsets,
    from_list_array,
    from_binary_array,
    ngram_hashes,
    mix64,
    ragged_indices,
    run_offsets,
    run_starts,
    segment_sums,
    to_list_array,
    to_binary_array,
)
from millrace.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockTable,
    split_at_words,
    choose_bucket_count,
    group_by_bucket,
)
from millrace.llm.corpus import select_texts
from millrace.llm.words import Words

# Anchors are shuffled as 30 hash bits plus two flags. A hash collision only costs an extension that matches nothing.
_ANCHOR_BITS = 30
_INDEXED, _RECURS = 1, 2


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES // 2
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, the maximal ``repeats`` as ``start`` and exclusive ``end`` word offsets, and the
    remaining ``text``, in which each word keeps its trailing whitespace. Null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Texts are processed in full regardless of length. All other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = BlockTable.of(select_texts(docs), split_at_words, block_bytes)
    search = _BlockSearch(
        window, choose_bucket_count(docs.sparkSession, corpus.n_pieces // 2)
    )
    probes = corpus.map(search.probes, "bucket long, anchors array<int>")
    hits = probes.groupBy("bucket").applyInArrow(
        _find_anchor_matches, "block long, bucket long, anchors array<int>"
    )
    schema = "bucket long, keys array<long>, doc_ids array<long>, starts array<int>, repeats array<int>"
    extensions = corpus.join(hits, search.extensions, schema)
    duplicates = extensions.groupBy("bucket").applyInArrow(
        _find_duplicate_extensions, "block long, starts array<int>"
    )
    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"
    return corpus.join(duplicates, search.remains, schema).drop("block")


@dataclass(frozen=True)
class _BlockSearch:
    """Deduplication stages that run on each block of documents."""

    window: int
    n_buckets: int

    @property
    def anchor(self) -> int:
        return (self.window + 1) // 2

    def probes(self, block: Block) -> dict:
        """Return the distinct anchor-length n-grams, flagging those that are indexed or recur within this block."""
        words, _ = block.trimmed()
        starts, positions = self._starts(words, self.anchor)
        packed = np.sort(
            self._anchors(_word_hashes(words))[starts] << 2
            | (positions % self.anchor == 0)
        )
        bounds = run_offsets(packed >> 2)
        distinct = packed[bounds[1:] - 1] | (np.diff(bounds) > 1) * np.uint64(_RECURS)
        return group_by_bucket(
            distinct >> (_ANCHOR_BITS + 2), anchors=distinct.astype(np.int32)
        )

    def extensions(self, block: Block, hits: pa.Table) -> dict:
        """Return each distinct extension with its earliest document in this block and its offsets in later ones."""
        words, _ = block.trimmed()
        hashes = _word_hashes(words)
        anchors = self._anchors(hashes)
        hit_anchors, bounds = from_list_array(hits["anchors"])
        hit_anchors = (
            np.repeat(to_numpy(hits["bucket"]), np.diff(bounds)) << _ANCHOR_BITS
            | hit_anchors
        )
        hit_positions = HashIndex(hit_anchors.astype(np.uint64)).find(anchors)[0]
        is_candidate = np.zeros(len(anchors), bool)
        for shift in range(self.window - self.anchor + 1):
            is_candidate[np.maximum(hit_positions - shift, 0)] = True
        starts = self._starts(words, self.window)[0]
        starts = starts[is_candidate[starts]]

        keys = ngram_hashes(hashes, self.window)[starts]
        doc_ids = _doc_ids(words)[starts]
        buckets = mix64(keys + anchors[starts]) % self.n_buckets
        order = np.lexsort((doc_ids, keys, buckets))
        order = order[run_starts(buckets[order], keys[order], doc_ids[order])]
        group_starts = run_starts(buckets[order], keys[order])
        first = order[group_starts]
        duplicates = np.delete(order, group_starts)
        starts = starts.astype(np.int32)
        rows = group_by_bucket(
            buckets[first],
            keys=keys[first].view(np.int64),
            doc_ids=doc_ids[first],
            starts=starts[first],
        )
        bounds = np.append(
            np.searchsorted(buckets[duplicates].view(np.int64), rows["bucket"]),
            len(duplicates),
        )
        return rows | {"repeats": to_list_array(starts[duplicates], bounds)}

    def remains(self, block: Block, duplicates: pa.Table) -> dict:
        """Remove all occurrences of the duplicate windows, each of which is reported only once per document."""
        words, is_word = block.trimmed()
        keys = ngram_hashes(_word_hashes(words), self.window) + mix64(_doc_ids(words))
        starts = self._starts(words, self.window)[0]
        starts = starts[
            HashIndex(keys[from_list_array(duplicates["starts"])[0]]).find(
                keys[starts]
            )[0]
        ]
        doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
        runs = run_offsets(doc_idx, np.cumsum(np.diff(starts, prepend=0) > self.window))
        doc_idx = doc_idx[runs[:-1]]
        begin = starts[runs[:-1]]
        end = starts[runs[1:] - 1] + self.window
        spans = pa.StructArray.from_arrays(
            [begin - words.bounds[doc_idx], end - words.bounds[doc_idx]],
            ["start", "end"],
        )

        span_idx, positions = ragged_indices(end - begin)
        keep_mask = np.ones(len(block.slots), bool)
        keep_mask[np.flatnonzero(is_word)[begin[span_idx] + positions]] = False
        n_kept = segment_sums(keep_mask, block.bounds)
        text_bytes, offsets = from_binary_array(
            block.dictionary.take(block.slots[keep_mask])
        )
        return {
            "doc_id": block.docs.field("doc_id"),
            "n_words": words.counts,
            "n_removed": block.counts - n_kept,
            "repeats": to_list_array(
                spans, np.searchsorted(doc_idx, np.arange(len(words.bounds)))
            ),
            "text": to_binary_array(
                text_bytes, offsets[counts_to_offsets(n_kept)]
            ).cast(pa.string()),
        }

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Return the anchor hash at each word position: the bucket number followed by ``_ANCHOR_BITS`` low bits."""
        return ngram_hashes(hashes, self.anchor) % (self.n_buckets << _ANCHOR_BITS)

    def _starts(self, words: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block-relative and document-relative starts of all ``size``-word n-grams in eligible documents."""
        eligible = to_numpy(words.docs.field("doc_id").is_valid()) & (
            words.counts >= self.window
        )
        doc_idx, positions = ragged_indices(
            np.where(eligible, words.counts - size + 1, 0)
        )
        return words.bounds.take(doc_idx) + positions, positions


def _find_anchor_matches(probes: pa.Table) -> pa.Table:
    """Return, per block, the anchors that are indexed and occur more than once in the corpus."""
    packed, bounds = from_list_array(probes["anchors"])
    packed = packed.view(np.uint32)
    sorted_packed = np.sort(packed)
    groups = run_offsets(sorted_packed >> 2)
    merged = np.bitwise_or.reduceat(sorted_packed, groups[:-1])
    is_hit = (merged & _INDEXED > 0) & ((merged & _RECURS > 0) | (np.diff(groups) > 1))
    hit_positions = HashIndex(merged[is_hit] >> 2).find(packed >> 2)[0]
    anchors = to_list_array(
        (packed[hit_positions] >> 2).view(np.int32),
        np.searchsorted(hit_positions, bounds),
    )
    return probes.select(["block", "bucket"]).append_column("anchors", anchors)


def _find_duplicate_extensions(extensions: pa.Table) -> pa.Table:
    """Return, per block, the start offsets of extensions that also appear in a document with a smaller id."""
    keys, bounds = from_list_array(extensions["keys"])
    order = np.argsort(keys)
    groups = run_offsets(keys[order])
    doc_ids = from_list_array(extensions["doc_ids"])[0][order]
    duplicates = np.sort(
        order[
            doc_ids
            > np.repeat(np.minimum.reduceat(doc_ids, groups[:-1]), np.diff(groups))
        ]
    )
    across_blocks = to_list_array(
        from_list_array(extensions["starts"])[0][duplicates],
        np.searchsorted(duplicates, bounds),
    )
    within_blocks = to_list_array(*from_list_array(extensions["repeats"]))
    return pa.concat_tables(
        pa.table({"block": extensions["block"], "starts": starts})
        for starts in (across_blocks, within_blocks)
    )


def _word_hashes(words: Block) -> np.ndarray:
    return Words.listed(words.dictionary).hashes()[words.slots]


def _doc_ids(words: Block) -> np.ndarray:
    return np.repeat(to_numpy(words.docs.field("doc_id").fill_null(0)), words.counts)
