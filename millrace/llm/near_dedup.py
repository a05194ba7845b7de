"""Cluster near-duplicate documents using Order MinHash LSH candidates verified by banded edit distance.

Exact duplicates are merged first. Texts that share an LSH band key fall into the same bucket, and buckets with the
same earliest text form a candidate group. Group sizes are not capped, and candidate pairs are never materialized:

1. Each group is verified in bounded-size tiles that all include its earliest text. A tile only aligns texts that it
   has not yet connected. This resolves small groups, and connects a large set of near duplicates in linear time.
2. If a larger group still has several clusters, the texts outside its largest cluster are tiled against all others.
   These tiles initially hold only word bitmaps, whose exact lower bound prunes most pages that merely share a
   template. Texts are joined in only for the remaining candidates. The clusters are therefore independent of group
   and tile size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import draws
from millrace.functions.arrow import from_matrix, to_numpy
from millrace.llm.copies import (
    TILE_KEYS,
    deduplicate_by_digest,
    map_tiles,
    find_component_roots,
    assign_tiles,
    with_cluster_ids,
    with_roots,
)
from millrace.llm.corpus import replace_text, text_of, select_texts
from millrace.llm.order_minhash import (
    OrderMinHash,
    edit_distance_lower_bounds,
    fold_bitmaps,
    is_within_edit_distance,
    build_word_bitmaps,
)
from millrace.llm.words import Words
from millrace.operators.joins import attach
from millrace.runtime import (
    materialize,
    materialize_counted,
    materialize_observed,
    release,
)

_CHUNK_KMERS = 400_000
_ROUNDING_TOLERANCE = 1e-9
_EDGE_SCHEMA = "src long, dst long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two texts match when ``1 - edit_distance / longer_length`` is at least ``min_alignment``.

    Edit distance is measured in lowercased words, split on ASCII whitespace. A lower ``min_alignment`` requires more
    bands. Large groups are always compared in full: ``max_spoiled`` is still accepted, but has no effect.
    """

    min_alignment: float = 0.8
    sketch: OrderMinHash = OrderMinHash()
    max_spoiled: int | None = None

    def sketches(self, texts: pa.Array) -> dict:
        """Compute the k-mer count (``n_kmers``) and LSH band keys (``bands``) of each text."""
        kmers, offsets = self.sketch.kmers(*_word_hashes(texts))
        return {
            "n_kmers": np.diff(offsets),
            "bands": from_matrix(self.sketch.band_keys(kmers, offsets)),
        }

    def spanning_links(self, tile: pa.RecordBatch) -> dict:
        """Return spanning edges for a tile's similar texts, treating texts with the same ``root`` as connected."""
        return self._links(tile, *_word_hashes(tile["text"]))

    def bitmaps(self, texts: pa.Array) -> dict:
        """Compute ``n_words`` (at least 1) and the bag-of-words ``bitmap`` of each text."""
        labelled_words, offsets = replace(self.sketch, k=1).kmers(*_word_hashes(texts))
        return {
            "n_words": np.diff(offsets),
            "bitmap": pa.array(build_word_bitmaps(labelled_words, offsets)),
        }

    def contenders(self, tile: pa.RecordBatch) -> dict:
        """Filter a tile to the rows whose :meth:`bitmaps` allow a match with a row that has a different ``root``."""
        counts, roots, bitmaps = (
            to_numpy(tile[name]) for name in ("n_words", "root", "bitmap")
        )
        widths = to_numpy(pc.binary_length(tile["bitmap"]))
        max_edits = self._limits(counts)
        is_candidate = np.zeros(len(tile), bool)
        for width in np.unique(widths):
            right_idx = np.flatnonzero(
                (widths >= width)
                & (counts - max_edits <= counts[widths == width].max())
            )
            bits = fold_bitmaps(bitmaps[right_idx], width)
            is_same_width = widths[right_idx] == width
            left_idx = right_idx[is_same_width, None]
            popcounts = bits.sum(axis=1)
            hamming = (
                popcounts[is_same_width, None]
                + popcounts
                - 2 * (bits[is_same_width] @ bits.T)
            )
            pair_mask = hamming + np.abs(
                counts[left_idx] - counts[right_idx]
            ) <= 2 * np.maximum(max_edits[left_idx], max_edits[right_idx])
            pair_mask &= roots[left_idx] != roots[right_idx]
            is_candidate[left_idx[pair_mask.any(axis=1)]] = is_candidate[
                right_idx[pair_mask.any(axis=0)]
            ] = True
        return {
            name: tile[name].filter(is_candidate)
            for name in (*TILE_KEYS, "node", "root")
        }

    def _limits(self, counts: np.ndarray) -> np.ndarray:
        return ((1 - self.min_alignment) * counts + _ROUNDING_TOLERANCE).astype(
            np.int64
        )

    def _links(
        self, tile: pa.RecordBatch, hashes: np.ndarray, counts: np.ndarray
    ) -> dict:
        """Return edges verified by edit distance. Two exact bag-of-words lower bounds prune most non-matches first."""
        labelled_words, offsets = replace(self.sketch, k=1).kmers(hashes, counts)
        words = np.split(hashes, np.cumsum(counts))
        bags = np.split(labelled_words, offsets[1:])
        max_edits = self._limits(np.maximum(counts[:, None], counts))
        pair_mask = np.triu(
            edit_distance_lower_bounds(labelled_words, offsets) <= max_edits, 1
        )

        def is_near_duplicate(a: int, b: int) -> bool:
            n_unmatched = max(counts[a], counts[b]) - len(
                np.intersect1d(bags[a], bags[b], assume_unique=True)
            )
            return n_unmatched <= max_edits[a, b] and is_within_edit_distance(
                words[a].tolist(), words[b].tolist(), int(max_edits[a, b])
            )

        roots = to_numpy(tile["root"]).copy()
        endpoint_idx = []
        for a in np.flatnonzero(pair_mask.any(axis=1)):
            for b in np.flatnonzero(pair_mask[a] & (roots != roots[a])):
                if roots[a] != roots[b] and is_near_duplicate(a, b):
                    roots[roots == roots[b]] = roots[a]
                    endpoint_idx += [a, b]
        endpoints = to_numpy(tile["node"])[endpoint_idx]
        return {"src": endpoints[0::2], "dst": endpoints[1::2]}


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_docs: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``kept`` for each input row.

    ``kept`` marks the cluster representative: the document with the smallest id, with ties between different texts
    broken by the smallest digest. Duplicate rows get the same result. Null text is treated as empty, and all texts
    without words form one cluster. Null ids sort last; a cluster with only null ids has a null ``class_id``.
    A task compares about ``2 * chunk_docs`` texts at a time, and fewer if they are long. Texts are never truncated.
    Other columns are ignored regardless of name, and empty input produces empty output.
    """
    return _assign_clusters(docs, similarity, chunk_docs).select(
        "doc_id", "class_id", "kept"
    )


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_docs: int = 512,
) -> DataFrame:
    """Keep one unchanged row of ``docs`` per :func:`cluster_near_duplicates` cluster, even if rows are duplicated."""
    representative_keys = (
        _assign_clusters(docs, similarity, chunk_docs)
        .filter("kept")
        .select(_row_key(F.col("digest")))
    )
    rows = docs.select(F.struct("*").alias("row"), _row_key(_text_digest())).join(
        representative_keys, "key", "left_semi"
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    return (
        rows.withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def remove_near_duplicates_by_original_text(
    docs: DataFrame,
    originals: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that were near duplicates of an earlier document before lines were deleted.

    Line deduplication removes exactly what a duplicate shared with its source, so clustering runs on ``originals``.
    An original has the same id as the document and contains all of its lines. Rows with no original or a null id
    are kept, and duplicate rows are kept or dropped together. The remaining rows are unchanged.
    """
    line_hashes = F.transform(F.split(text_of(), "\n"), lambda line: F.xxhash64(line))
    remaining_lines = docs.select(
        F.col("doc_id").alias("edited_id"), line_hashes.alias("left")
    ).hint("shuffle_hash")
    is_original = (F.col("doc_id") == F.col("edited_id")) & (
        F.size(F.array_except("left", line_hashes)) == 0
    )
    matched_originals = materialize(
        originals.select("doc_id", "text").join(
            remaining_lines, is_original, "left_semi"
        )
    )
    keep_flags = (
        cluster_near_duplicates(matched_originals, similarity)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
    )
    duplicate_ids = materialize(keep_flags.filter("NOT kept").select("doc_id"))
    release(matched_originals)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, chunk_docs: int
) -> DataFrame:
    texts = select_texts(docs, digest=_text_digest()).withColumnRenamed("doc_id", "id")
    sketches = materialize(
        replace_text(texts, similarity.sketches, "n_kmers long, bands array<long>")
    )
    nodes = deduplicate_by_digest(sketches, "n_kmers", "bands")
    members, n_multi_chunk_rows = _build_candidate_groups(
        nodes, F.greatest(F.col("n_kmers") / _CHUNK_KMERS, F.lit(1 / chunk_docs))
    )
    candidate_keys = nodes.join(members, "node", "left_semi").selectExpr(
        "node", "digest AS wanted", "first_id"
    )
    is_first_occurrence = (F.col("digest") == F.col("wanted")) & F.col("id").eqNullSafe(
        F.col("first_id")
    )
    candidates = texts.join(
        candidate_keys.hint("shuffle_hash"), is_first_occurrence
    ).select("node", "text")
    candidates = materialize(candidates.dropDuplicates(["node"]))

    assigned_chunk = F.array(
        draws.random_int_below(F.col("n_chunks"), 0, "group", "node")
    )
    chunks = F.when(
        F.col("node") == F.col("group"), F.expr("sequence(0L, n_chunks - 1)")
    ).otherwise(assigned_chunk)
    tiled = members.select(
        "group",
        "node",
        "n_chunks",
        F.col("node").alias("root"),
        F.explode(chunks).alias("chunk"),
    )
    tiled = tiled.join(candidates, "node")
    edges = materialize(
        map_tiles(tiled, ["group", "chunk"], similarity.spanning_links, _EDGE_SCHEMA)
    )
    roots = materialize(find_component_roots(edges))
    if n_multi_chunk_rows:
        roots = _merge_clusters_across_tiles(
            members.filter("n_chunks > 1"), candidates, roots, similarity
        )
    release(members, candidates, edges)

    digest_clusters = with_cluster_ids(nodes, roots).selectExpr(
        "digest", "class_id", "node = root AS is_root"
    )
    doc_clusters = attach(sketches.select("id", "digest"), digest_clusters, "digest")
    return doc_clusters.selectExpr(
        "id AS doc_id", "digest", "class_id", "is_root AND id <=> class_id AS kept"
    )


def _build_candidate_groups(nodes: DataFrame, load: Column) -> tuple[DataFrame, int]:
    """Return one row per ``group`` and ``node`` with ``n_chunks``, and the number of rows in multi-chunk groups."""
    node_bands = nodes.select("node", "n_kmers", F.explode("bands").alias("band"))
    buckets = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("group"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    # Force a sort-merge join: Spark sizes each bands array as one element, and would broadcast the bands of all texts.
    members = (
        attach(node_bands, buckets.hint("merge"), "band")
        .select("group", "node", "n_kmers")
        .distinct()
    )
    members = materialize(members.withColumn("load", load))
    chunk_counts = members.groupBy("group").agg(F.ceil(F.sum("load")).alias("n_chunks"))
    groups, metrics = materialize_observed(
        attach(members, chunk_counts, "group"), crowded=F.expr("count_if(n_chunks > 1)")
    )
    release(members)
    return groups, metrics["crowded"]


def _merge_clusters_across_tiles(
    large_groups: DataFrame,
    candidates: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return updated ``roots`` after comparing texts from different clusters that have not yet shared a tile."""
    large_groups = materialize(
        with_roots(large_groups, roots).select("group", "node", "root", "load")
    )
    largest_clusters = (
        large_groups.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(F.max_by("root", "count").alias("largest"))
    )
    tiled = assign_tiles(
        attach(large_groups, largest_clusters, "group"),
        F.col("root") != F.col("largest"),
        F.col("load"),
    )
    large_group_texts = candidates.join(large_groups, "node", "left_semi")
    bitmaps = materialize(
        replace_text(
            large_group_texts, similarity.bitmaps, "n_words long, bitmap binary"
        )
    )
    schema = ", ".join(f"{name} long" for name in (*TILE_KEYS, "node", "root"))
    tiled_bitmaps = tiled.select(*TILE_KEYS, "node", "root").join(
        bitmaps.hint("merge"), "node"
    )
    pruned_tiles = materialize(
        map_tiles(tiled_bitmaps, TILE_KEYS, similarity.contenders, schema)
    )
    tile_edges = map_tiles(
        pruned_tiles.join(candidates, "node"),
        TILE_KEYS,
        similarity.spanning_links,
        _EDGE_SCHEMA,
    )
    edges, n_edges = materialize_counted(tile_edges)
    release(large_groups, bitmaps, pruned_tiles)
    return find_component_roots(edges.union(roots)) if n_edges else roots


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_whitespace(pc.utf8_lower(texts))
    return words.hashes(), words.counts


def _text_digest() -> Column:
    return F.unhex(F.md5(text_of()))


def _row_key(digest: Column) -> Column:
    return F.concat_ws(":", F.col("doc_id").cast("long"), F.hex(digest)).alias("key")
