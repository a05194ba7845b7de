"""A graph partitioned into vertex blocks, whose edges and attribute vectors are stored once and never reshuffled.

Blocks exchange messages, which are compressed numeric arrays. A block receives each vertex's community assignment and
fetches each community's totals only once, regardless of how many of its edges point to that vertex or community.
Vertex ids are non-negative integers below ``2**53``. All edges of a vertex are stored in that vertex's block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.functions.arrow import (
    compress,
    decompress,
    from_matrix,
    to_matrix,
    to_numpy,
)
from millrace.runtime import core_count, materialize_bucketed

BLOCK_LINKS = 500_000
# Smaller graphs use one block per core, unless that would leave fewer edges per block than this.
MIN_EDGES_PER_BLOCK = 50_000
# Number of consecutive ids assigned to the same block. Sorted ids compress better when they are close together.
STRIPE_IDS = 4096

_MESSAGE_HEADER_FIELDS = {
    "block": pa.int32(),
    "sender": pa.int32(),
    "kind": pa.string(),
}
_MESSAGE_ARROW_SCHEMA = pa.schema(
    _MESSAGE_HEADER_FIELDS | {"shape": pa.list_(pa.int64()), "cells": pa.binary()}
)
_MESSAGE_SCHEMA = "block int, sender int, kind string, shape array<long>, cells binary"
_CANDIDATE_MOVE_COLUMNS = (
    "id",
    "size",
    "degree",
    "home",
    "home_size",
    "target",
    "target_size",
    "target_degree",
    "weight",
)
_CANDIDATE_MOVE_SCHEMA = (
    ", ".join(f"{name} long" for name in _CANDIDATE_MOVE_COLUMNS)
    + ", self_likeness double, likeness double"
)

# (destination block, message kind, payload columns)
_Message = tuple[int, str, np.ndarray]


@dataclass(frozen=True)
class _BlockPartitioner:
    """Assigns stripes of consecutive ids to ``count`` blocks in round-robin order."""

    count: int
    stripe: int

    def grouped(self, rows: DataFrame, by: str = "id") -> GroupedData:
        with_block = rows.selectExpr(
            "*", f"int(({by} div {self.stripe}) % {self.count}) AS block"
        )
        return with_block.toDF(*with_block.columns).groupBy("block")

    def divide(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Partition ``ids`` by block, returning each non-empty block with its indices into ``ids``."""
        blocks = ids.astype(np.int64) // self.stripe % self.count
        order = np.argsort(blocks, kind="stable")
        unique_blocks, starts = np.unique(blocks[order], return_index=True)
        return zip(unique_blocks.tolist(), np.split(order, starts[1:]))


@dataclass(frozen=True)
class BlockedGraph:
    """A block-partitioned graph.

    ``stored`` holds each block's vertices, edges and routing table, which lists the vertices that other blocks link to.
    """

    stored: DataFrame
    division: _BlockPartitioner
    dims: int

    @classmethod
    def build(
        cls, vertex_attrs: DataFrame, links: DataFrame, n_rows: int, dims: int
    ) -> BlockedGraph:
        """Partition and materialize a graph with about ``n_rows`` vertices and edges in total.

        ``vertex_attrs`` has ``id``, ``size``, ``degree``, ``vector`` and ``self_likeness``. Nulls are treated as zeros.
        """
        parallelism = min(
            n_rows // MIN_EDGES_PER_BLOCK, core_count(vertex_attrs.sparkSession)
        )
        partitioner = _BlockPartitioner(
            max(math.ceil(n_rows / BLOCK_LINKS), parallelism, 1), STRIPE_IDS
        )

        def pack_block(
            block: int, vertex_attrs: pa.Table, links: pa.Table
        ) -> Iterator[_Message]:
            yield block, "amounts", _with_vectors(
                vertex_attrs, dims, "id", "size", "degree", "self_likeness"
            )
            links = _columns(
                links.sort_by([("src", "ascending"), ("dst", "ascending")]),
                "src",
                "dst",
                "weight",
            )
            yield block, "links", links
            neighbor_ids = np.unique(links[1])
            yield from (
                (dst_block, "route", neighbor_ids[None, indices])
                for dst_block, indices in partitioner.divide(neighbor_ids)
            )

        messages = _exchange_messages(
            partitioner.grouped(vertex_attrs),
            partitioner.grouped(links, "src"),
            pack_block,
        )
        stored = materialize_bucketed(
            messages.repartition(partitioner.count, "block"), "block", partitioner.count
        )
        return cls(stored, partitioner, dims)

    def offers(self, places: DataFrame, totals: DataFrame) -> DataFrame:
        """Return one row per active vertex in ``places`` and candidate ``target`` community.

        The candidates are the vertex's current community (``home``), its neighbors' communities, and the community
        with the vertex's own id, if it still exists. Each row has the total edge ``weight``, the sizes and degrees of
        the vertex and the target, and the dot product of their vectors (``likeness``).
        """
        partitioner, dims = self.division, self.dims

        def request_totals(
            block: int, stored: pa.Table, updates: pa.Table
        ) -> Iterator[_Message]:
            (ids, communities, is_active), (vertex_indices, targets, weights) = (
                _resolve_neighbor_communities(stored, updates)
            )
            active_indices = np.flatnonzero(is_active)
            is_src_active = is_active[vertex_indices] > 0
            vertex_indices = np.concatenate(
                [active_indices, active_indices, vertex_indices[is_src_active]]
            )
            targets = np.concatenate(
                [
                    communities[active_indices],
                    ids[active_indices],
                    targets[is_src_active],
                ]
            )
            weights = np.concatenate(
                [np.zeros(2 * len(active_indices)), weights[is_src_active]]
            )
            target_ids, target_indices = np.unique(targets, return_inverse=True)
            pair_keys, pair_indices = np.unique(
                vertex_indices * len(target_ids) + target_indices, return_inverse=True
            )
            vertex_indices, target_indices = np.divmod(
                pair_keys, max(len(target_ids), 1)
            )
            yield block, "offers", np.stack(
                [
                    ids[vertex_indices],
                    target_ids[target_indices],
                    np.bincount(pair_indices, weights),
                ]
            )
            yield block, "homes", np.stack(
                [ids[active_indices], communities[active_indices]]
            )
            yield from (
                (dst_block, "request", target_ids[None, indices])
                for dst_block, indices in partitioner.divide(target_ids)
            )

        def send_totals(
            block: int, totals: pa.Table, messages: pa.Table
        ) -> Iterator[_Message]:
            totals = _with_vectors(totals, dims, "id", "size", "degree")
            for sender, (requested_ids,) in _decode_messages(messages, "request"):
                yield sender, "totals", totals[
                    :, _lookup_sorted_ids(totals[0], requested_ids)[0]
                ]
            yield from (
                (block, kind, payload)
                for kind in ("offers", "homes")
                for _, payload in _decode_messages(messages, kind)
            )

        def build_candidate_moves(stored: pa.Table, messages: pa.Table) -> pa.Table:
            candidates = _concat_messages(messages, "offers", 3)
            vertex_attrs, (active_ids, communities) = _concat_messages(
                stored, "amounts", 4 + dims
            ), _concat_messages(messages, "homes", 2)
            vertex_indices = np.searchsorted(vertex_attrs[0], candidates[0])
            rows_by_block = dict(partitioner.divide(candidates[1]))
            sizes, degrees, similarity = np.zeros((3, len(vertex_indices)))
            for sender, totals in _decode_messages(messages, "totals"):
                indices, found = _lookup_sorted_ids(
                    totals[0], candidates[1, rows_by_block[sender]]
                )
                rows = rows_by_block[sender][found]
                sizes[rows], degrees[rows], vertices = (
                    totals[1, indices],
                    totals[2, indices],
                    vertex_indices[rows],
                )
                similarity[rows] = sum(
                    vertex_dim[vertices] * target_dim[indices]
                    for vertex_dim, target_dim in zip(vertex_attrs[4:], totals[3:])
                )
            active_indices = np.searchsorted(active_ids, candidates[0])
            community_sizes = np.bincount(
                active_indices, sizes * (candidates[1] == communities[active_indices])
            )
            int_columns = (
                *vertex_attrs[:3, vertex_indices],
                communities[active_indices],
                community_sizes[active_indices],
                candidates[1],
                sizes,
                degrees,
                candidates[2],
            )
            columns = {
                name: column.astype(np.int64)
                for name, column in zip(
                    _CANDIDATE_MOVE_COLUMNS, int_columns, strict=True
                )
            }
            return pa.table(
                columns
                | {
                    "self_likeness": vertex_attrs[3, vertex_indices],
                    "likeness": similarity,
                }
            ).filter(sizes > 0)

        updates = self._news(
            places.selectExpr("id", "community", "is_active", "true AS is_told")
        )
        requests = _exchange_messages(
            self._blocks("links"), updates, request_totals
        ).groupBy("block")
        responses = _exchange_messages(
            partitioner.grouped(totals), requests, send_totals
        ).groupBy("block")
        return (
            self._blocks("amounts")
            .cogroup(responses)
            .applyInArrow(build_candidate_moves, _CANDIDATE_MOVE_SCHEMA)
        )

    def woken(self, places: DataFrame, proposed_moves: DataFrame) -> DataFrame:
        """Apply ``proposed_moves``, each from a ``home`` to a ``community``, to the assignments in ``places``.

        A vertex is marked active if it has a proposed move, or if a neighbor moved to a community the vertex is not in.
        """

        def activate_neighbors(stored: pa.Table, updates: pa.Table) -> pa.Table:
            (ids, communities, is_active), (vertex_indices, neighbor_communities, _) = (
                _resolve_neighbor_communities(stored, updates)
            )
            is_active[
                vertex_indices[neighbor_communities != communities[vertex_indices]]
            ] = 1
            columns = ids.astype(np.int64), communities.astype(np.int64), is_active > 0
            return pa.table(list(columns), ["id", "community", "is_active"])

        previous = places.selectExpr(
            "id", "community", "false AS is_active", "false AS is_told"
        )
        updates = self._news(
            previous.union(
                proposed_moves.selectExpr(
                    "id", "community", "true", "community != home"
                )
            )
        )
        return (
            self._blocks("links")
            .cogroup(updates)
            .applyInArrow(
                activate_neighbors, "id long, community long, is_active boolean"
            )
        )

    def with_amounts(self, moves: DataFrame) -> DataFrame:
        """Add each vertex's ``size``, ``degree`` and ``vector`` to rows of ``id``, ``home`` and ``community``."""
        dims = self.dims

        def add_vertex_attrs(stored: pa.Table, moves: pa.Table) -> pa.Table:
            vertex_attrs = _concat_messages(stored, "amounts", 4 + dims)
            matched_attrs = vertex_attrs[
                :, np.searchsorted(vertex_attrs[0], to_numpy(moves["id"]))
            ]
            attr_columns = dict(
                zip(("size", "degree"), matched_attrs[1:3].astype(np.int64))
            ) | {"vector": from_matrix(matched_attrs[4:].T)}
            return pa.table(
                {name: moves[name] for name in ("id", "home", "community")}
                | attr_columns
            )

        schema = "id long, home long, community long, size long, degree long, vector array<double>"
        return (
            self._blocks("amounts")
            .cogroup(self.division.grouped(moves))
            .applyInArrow(add_vertex_attrs, schema)
        )

    def _news(self, places: DataFrame) -> GroupedData:
        """Send each block its own community assignments, plus those of neighboring vertices flagged ``is_told``.

        Rows are deduplicated by id, preferring active rows over inactive ones.
        """

        def send_assignments(
            block: int, routes: pa.Table, places: pa.Table
        ) -> Iterator[_Message]:
            places = places.sort_by([("id", "ascending"), ("is_active", "descending")])
            assignments = _columns(places, "id", "community", "is_active", "is_told")
            assignments = assignments[
                :, np.unique(assignments[0], return_index=True)[1]
            ]
            yield block, "own", assignments[:3]
            outgoing = assignments[:2, assignments[3] > 0]
            for sender, (neighbor_ids,) in _decode_messages(routes, "route"):
                yield sender, "told", outgoing[
                    :, _lookup_sorted_ids(outgoing[0], neighbor_ids)[0]
                ]

        return _exchange_messages(
            self._blocks("route"), self.division.grouped(places), send_assignments
        ).groupBy("block")

    def _blocks(self, kind: str) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when a plan reads the stored table more than once.
        return (
            self.stored.filter(F.col("kind") == kind)
            .toDF(*self.stored.columns)
            .groupBy("block")
        )


def _exchange_messages(
    left: GroupedData,
    right: GroupedData,
    block_fn: Callable[[int, pa.Table, pa.Table], Iterable[_Message]],
) -> DataFrame:
    """Apply ``block_fn`` to each cogrouped block and return the non-empty messages it emits."""

    def process_block(
        key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table
    ) -> pa.Table:
        sender = key[0].as_py()
        messages = (
            dict(
                zip(
                    _MESSAGE_ARROW_SCHEMA.names,
                    (block, sender, kind, columns.shape, compress(columns)),
                )
            )
            for block, kind, columns in block_fn(sender, left, right)
            if columns.size
        )
        return pa.Table.from_pylist(list(messages), _MESSAGE_ARROW_SCHEMA)

    return left.cogroup(right).applyInArrow(process_block, _MESSAGE_SCHEMA)


def _decode_messages(messages: pa.Table, kind: str) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the sender and decompressed payload of each message of the given ``kind``."""
    headers = (messages[name].to_pylist() for name in ("kind", "sender", "shape"))
    for message_kind, sender, shape, payload in zip(*headers, messages["cells"]):
        if message_kind == kind:
            yield sender, decompress(payload.as_buffer(), shape, np.float64)


def _concat_messages(messages: pa.Table, kind: str, n_columns: int) -> np.ndarray:
    return np.hstack(
        [
            np.zeros((n_columns, 0)),
            *(columns for _, columns in _decode_messages(messages, kind)),
        ]
    )


def _resolve_neighbor_communities(
    stored: pa.Table, updates: pa.Table
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Join a block's edges with the community assignments in ``updates``.

    Returns the block's own assignments, and the source index, destination community and weight of each matched edge.
    """
    assignments = _concat_messages(updates, "own", 3)
    received = _concat_messages(updates, "told", 2)
    (src_ids, dst_ids, weights), received = (
        _concat_messages(stored, "links", 3),
        received[:, np.argsort(received[0])],
    )
    dst_indices, has_update = _lookup_sorted_ids(received[0], dst_ids)
    src_indices, is_assigned = _lookup_sorted_ids(assignments[0], src_ids[has_update])
    return assignments, (
        src_indices,
        received[1, dst_indices[is_assigned]],
        weights[has_update][is_assigned],
    )


def _lookup_sorted_ids(
    ids: np.ndarray, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search the sorted ``ids``, returning the match indices and a mask of which ``lookup_ids`` were found."""
    indices = np.searchsorted(ids, lookup_ids)
    found = indices < len(ids)
    found[found] = ids[indices[found]] == lookup_ids[found]
    return indices[found], found


def _columns(rows: pa.Table, *names: str) -> np.ndarray:
    return np.nan_to_num(
        np.array([to_numpy(rows[name]) for name in names], np.float64), copy=False
    )


def _with_vectors(rows: pa.Table, dims: int, *names: str) -> np.ndarray:
    """Stack the named columns followed by the components of ``vector``, sorted by ``id``."""
    rows = rows.sort_by("id")
    components = np.zeros((dims, len(rows)))
    non_null_vectors = rows["vector"].drop_null()
    if len(non_null_vectors):
        components[:, to_numpy(rows["vector"].is_valid())] = np.nan_to_num(
            to_matrix(non_null_vectors)[:, :dims].T
        )
    return np.vstack([_columns(rows, *names), components])
