"""Near-duplicate vector detection with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function rotates a vector with three rounds of random sign flips and a fast Hadamard transform, then returns
the nearest signed axis. Several hashes combine into the vector's primary bucket in one table, and multi-probing adds
the next closest buckets. Two vectors are a candidate pair if one probes the other's primary bucket, and are linked
if their cosine similarity meets the threshold.

Exact duplicates are merged first. Buckets are split into tiles of bounded size, which emit only link counts and a
spanning forest, never the full list of pairs. A pair that collides in several buckets is counted only in the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrow import from_matrix, to_matrix, to_numpy
from millrace.llm.arrays import mix64
from millrace.llm.copies import (
    TILE_KEYS,
    deduplicate_by_digest,
    map_tiles,
    find_component_roots,
    assign_tiles,
    with_cluster_ids,
)
from millrace.operators.graph.components import least_reachable
from millrace.operators.joins import attach
from millrace.runtime import materialize, release

_ROTATIONS = 3
_MIN_WIDTH = 16
_VALUES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """Multi-probe LSH index. More ``tables`` or ``probes`` improve recall; more ``hashes`` per table shrink the buckets.

    The defaults give over 99.9% recall for pairs with a cosine similarity of 0.98.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def buckets(self, unit_vectors: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return bucket ids as ``[vector, table, probe]``, primary first. Only vectors with equal ``salts`` can collide."""
        rotated = self._rotate(unit_vectors)
        projections = np.concatenate([rotated, -rotated], axis=-1)
        n_axes = projections.shape[-1]
        axis_ids = mix64(np.arange(1, self.tables * self.hashes * n_axes + 1)).reshape(
            1, self.tables, self.hashes, n_axes
        )
        nearest = projections.argmax(axis=-1, keepdims=True)
        nearest_ids = np.take_along_axis(axis_ids, nearest, -1)
        margins = np.take_along_axis(projections, nearest, -1) - projections
        np.put_along_axis(margins, nearest, np.inf, -1)
        margins, deltas = (
            values.reshape(len(unit_vectors), self.tables, -1)
            for values in (margins, axis_ids - nearest_ids)
        )
        buckets = [nearest_ids.sum(axis=2) + salts.astype(np.uint64)[:, None, None]]
        for _ in range(1, self.probes):
            next_nearest = margins.argmin(axis=-1, keepdims=True)
            np.put_along_axis(margins, next_nearest, np.inf, -1)
            buckets.append(buckets[0] + np.take_along_axis(deltas, next_nearest, -1))
        return np.concatenate(buckets, axis=-1).view(np.int64)

    def _rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pad the vectors to a power-of-two length and return their rotations as ``[vector, table, hash, axis]``."""
        width = max(1 << (unit_vectors.shape[1] - 1).bit_length(), _MIN_WIDTH)
        signs = np.random.default_rng(self.seed).choice(
            [-1.0, 1.0], (_ROTATIONS, width, 1, self.tables, self.hashes)
        )
        rotated = np.pad(unit_vectors.T, ((0, width - unit_vectors.shape[1]), (0, 0)))[
            :, :, None, None
        ]
        for flips in signs:
            rotated = hadamard_transform(rotated * flips)
        return np.ascontiguousarray(np.moveaxis(rotated, 0, -1))


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = np.ascontiguousarray(values / np.sqrt(len(values)))
    for level in range(len(values).bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: CrossPolytopeIndex = CrossPolytopeIndex(),
    vectors_per_chunk: int = 512,
) -> DataFrame:
    """Link vectors of equal ``label`` and dimension whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id``
    (minimum id in the connected component) and ``kept`` (whether that is the row's own id). A row has no links if its
    label is null, or its ``embedding`` is null, all zeros or contains a null or non-finite value. Duplicate rows are
    linked like any identical vectors. Rows with a null id are linked too, and their ``component_id`` is null only if
    every id in the component is null.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & vector.isNotNull()
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.array(*(F.xxhash64(F.lit(seed), "label", vector) for seed in range(2))).alias(
            "digest"
        ),
        F.xxhash64("label", F.size(vector)).alias("salt"),
        "embedding",
        is_valid.alias("usable"),
    )
    nodes = deduplicate_by_digest(rows.filter("usable"), "salt", "embedding")
    edges = _find_verified_edges(nodes, min_cosine, index, vectors_per_chunk)
    roots = find_component_roots(
        edges.filter("node != linked").selectExpr("node AS src", "linked AS dst")
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clusters = with_cluster_ids(nodes, roots).join(degrees, "node", "left")
    clusters = clusters.selectExpr(
        "digest", "coalesce(n_links, 0) + copies - 1 AS n_links", "class_id"
    )
    clustered_rows = attach(rows.filter("usable"), clusters, "digest").select(
        "id", "n_links", "class_id"
    )
    result = clustered_rows.union(
        rows.filter("NOT usable").selectExpr("id", "0L", "id")
    )
    return result.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def _find_verified_edges(
    nodes: DataFrame,
    min_cosine: float,
    index: CrossPolytopeIndex,
    vectors_per_chunk: int,
) -> DataFrame:
    """Return a row per tile and ``node`` with links in it: the count ``n_links`` and its local component root ``linked``."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = to_numpy(pc.list_value_length(batch["embedding"]))
            for dim in np.unique(dims).tolist():
                dim_batch = batch.filter(dims == dim)
                slice_size = max(
                    _VALUES_PER_BATCH // (dim * index.tables * index.hashes), 1
                )
                for sub_batch in (
                    dim_batch.slice(start, slice_size)
                    for start in range(0, len(dim_batch), slice_size)
                ):
                    buckets = index.buckets(
                        _units(sub_batch), to_numpy(sub_batch["salt"])
                    ).reshape(len(sub_batch), -1)
                    yield sub_batch.append_column("buckets", from_matrix(buckets))

    def verify_tile(tile: pa.RecordBatch) -> dict:
        node, copies, chunk = (
            to_numpy(tile[name]) for name in ("node", "copies", "chunk")
        )
        bucket, row_chunk, column_chunk = (
            tile[name][0].as_py() for name in ("group", "row_chunk", "column_chunk")
        )
        unit_vectors = _units(tile)
        left = np.flatnonzero(chunk == row_chunk)
        right = np.flatnonzero(chunk == column_chunk)
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        a, b = np.nonzero(
            np.triu(is_similar, 1) if row_chunk == column_chunk else is_similar
        )
        a, b = np.where(
            node[left[a]] < node[right[b]], [left[a], right[b]], [right[b], left[a]]
        )
        buckets = to_matrix(tile["buckets"]).reshape(
            len(tile), index.tables, index.probes
        )
        is_first_collision = _first_collision_buckets(buckets, a, b) == bucket
        a = a[is_first_collision]
        b = b[is_first_collision]
        n_links = (
            np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
        ).astype(np.int64)
        roots = node[least_reachable(len(tile), a, b)]
        has_links = n_links > 0
        return {
            "node": node[has_links],
            "n_links": n_links[has_links],
            "linked": roots[has_links],
        }

    vectors = nodes.select("node", "copies", "salt", "embedding")
    indexed = materialize(
        vectors.mapInArrow(
            add_buckets, f"{vectors.schema.toDDL()}, buckets array<long>"
        )
    )
    probes = indexed.select("node", F.posexplode("buckets").alias("probe", "group"))
    tiled = assign_tiles(
        probes, F.col("probe") % index.probes == 0, F.lit(1 / vectors_per_chunk)
    ).drop("probe")
    edges = materialize(
        map_tiles(
            tiled.join(indexed, "node"),
            TILE_KEYS,
            verify_tile,
            "node long, n_links long, linked long",
        )
    )
    release(indexed)
    return edges


def _units(batch: pa.RecordBatch) -> np.ndarray:
    vectors = to_matrix(batch["embedding"]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _first_collision_buckets(
    buckets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """For each pair, return the first bucket that is one vector's primary bucket and is probed by the other."""
    first_buckets = np.zeros(len(a), np.int64)
    pending = np.arange(len(a))
    for table in buckets.swapaxes(0, 1):
        for build_side, probe_side in ((a, b), (b, a)):
            if len(pending):
                primary_buckets = table[build_side[pending], 0]
                collides = (table[probe_side[pending]] == primary_buckets[:, None]).any(
                    axis=1
                )
                first_buckets[pending[collides]], pending = (
                    primary_buckets[collides],
                    pending[~collides],
                )
    return first_buckets
