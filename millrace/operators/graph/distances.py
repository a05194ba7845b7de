"""Hop distances and closeness by bit-parallel breadth-first search (Then et al., 2014).

Each source is assigned one bit of a 64-bit mask, so one pass over the edges advances 64 searches. Bit positions
are reused across components.
"""

from __future__ import annotations

import collections
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.graph.network import Adjacency, Network
from millrace.operators.graph.peeling import PeeledComponent, peel_trees_distributed
from millrace.operators.graph.simple import induced_subgraph
from millrace.operators.joins import attach
from millrace.operators.ordering import with_row_numbers
from millrace.operators.sampling import sample_n
from millrace.runtime import materialize, materialize_counted, release

# Maximum masks per vertex in one distributed BFS batch. This bounds shuffle size to a multiple of the edge count.
BLOCKS_PER_SEARCH = 16

_SOURCES_PER_PASS = 256
_MAX_BUFFERED_FRONTIERS = 8


def shortest_path_lengths(network: Network, sources: DataFrame) -> DataFrame:
    """Return the shortest distance in ``hops`` from each ``source`` (an id in ``sources``) to each reachable ``id``."""

    def compute_distances(
        graph: Adjacency, source_indices: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_into_batches(source_indices, 8):
            for hops, frontier in _bfs_local(graph, batch):
                bit, vertex = np.nonzero(
                    np.unpackbits(frontier.astype(np.uint8), axis=0, bitorder="little")
                )
                columns = [
                    graph.ids.take(vertex),
                    graph.ids.take(batch[bit]),
                    np.full(len(bit), hops, np.int32),
                ]
                yield pa.record_batch(columns, ["id", "source", "hops"])

    sources = materialize(network.vertices.join(sources, "id", "left_semi"))
    self_distances = sources.selectExpr("id", "id AS source", "0 AS hops")
    schema = f"id {network.id_type}, source {network.id_type}, hops int"
    distances = self_distances.unionByName(
        network.traverse_packed(sources, compute_distances, schema)
    )
    if network.large_edges is None:
        return distances
    seeds = _seeds(network, sources)
    bits = "explode(filter(sequence(0, 63), bit -> bit_get(mask, bit) = 1)) AS bit"
    reached = (
        bfs_distributed(network.large_edges, seeds)
        .filter("hops > 0")
        .selectExpr("id", "block", "hops", bits)
    )
    with_sources = reached.join(network.vertices, "id").join(
        seeds.selectExpr("component", "block", "bit", "id AS source"),
        ["component", "block", "bit"],
    )
    return distances.unionByName(with_sources.select("id", "source", "hops"))


def closeness(network: Network) -> DataFrame:
    """Return each ``id`` with ``n_reached``, the exact ``distance_sum`` and its reciprocal, ``closeness``.

    Pendant trees are peeled first. The cost is quadratic in the size of each component's remaining core; use
    :func:`approximate_closeness` for very large components.
    """

    def compute_sums(
        graph: Adjacency, source_indices: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        peeled = PeeledComponent.of(graph)
        sources = peeled.anchors[source_indices[peeled.is_core[source_indices]]]
        hops = _sum_distances_local(
            peeled.core, sources, np.bincount(peeled.anchors)[sources]
        )[peeled.anchors]
        hops[source_indices] += peeled.offsets[source_indices]
        yield pa.record_batch({"id": graph.ids, "hops": hops})

    partials = [
        network.traverse_packed(
            network.vertices, compute_sums, f"id {network.id_type}, hops long"
        )
    ]
    if network.large_edges is not None:
        peeled = peel_trees_distributed(network)
        core = materialize(
            peeled.groupBy("anchor", "component")
            .count()
            .toDF("id", "component", "weight")
        )
        core_sums = _sum_distances_distributed(
            network, materialize(induced_subgraph(network.large_edges, core)), core
        )
        partials.append(
            attach(peeled, core_sums.toDF("anchor", "hops"), "anchor").selectExpr(
                "id", "hops + offset"
            )
        )
    sums = network.vertices.join(_merge_partial_sums(partials), "id", "left")
    return sums.selectExpr(
        "id",
        "component_size - 1 AS n_reached",
        "coalesce(hops, 0) AS distance_sum",
        "try_divide(1, hops) AS closeness",
    )


def approximate_closeness(
    network: Network, pivots: int = 512, seed: int = 0
) -> DataFrame:
    """Return each ``id`` with its exact ``n_reached`` and estimated ``closeness``, in time linear in the edge count.

    Each vertex's mean distance is estimated from a random sample of its component (Eppstein and Wang, 2001).
    Results are exact for components with at most ``pivots`` vertices.
    """
    sample = materialize(
        sample_n(network.vertices, ["id"], pivots, seed, by=["component"])
    )
    sums = network.vertices.join(_sum_distances(network, sample), "id", "left").join(
        sample.selectExpr("id", "1 AS is_pivot"), "id", "left"
    )
    other_pivots = f"least(component_size, {pivots}) - coalesce(is_pivot, 0)"
    return sums.selectExpr(
        "id",
        "component_size - 1 AS n_reached",
        f"try_divide({other_pivots}, double(hops) * n_reached) AS closeness",
    )


def _sum_distances(network: Network, sources: DataFrame) -> DataFrame:
    """Sum the ``hops`` from each non-isolated vertex to all reachable sources."""

    def compute_sums(
        graph: Adjacency, source_indices: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "id": graph.ids,
                "hops": _sum_distances_local(
                    graph, source_indices, np.ones(len(source_indices), np.int64)
                ),
            }
        )

    partials = [
        network.traverse_packed(
            sources, compute_sums, f"id {network.id_type}, hops long"
        )
    ]
    if network.large_edges is not None:
        partials.append(
            _sum_distances_distributed(
                network, network.large_edges, sources.withColumn("weight", F.lit(1))
            )
        )
    return _merge_partial_sums(partials)


def _sum_distances_local(
    graph: Adjacency, sources: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each vertex's weighted sum of distances to the sources.

    Sources are sorted by weight so that most 64-bit blocks contain a single weight.
    """
    total = np.zeros(len(graph.ids), np.int64)
    for batch in filter(
        len, _split_into_batches(np.argsort(weights), _SOURCES_PER_PASS)
    ):
        masks = collections.Counter()
        for index, weight in enumerate(weights[batch].tolist()):
            masks[index // 64, weight] += 1 << index % 64
        for hops, frontier in _bfs_local(graph, sources[batch]):
            for (block, weight), mask in masks.items():
                total += np.int64(hops * weight) * np.bitwise_count(
                    frontier[block] & np.uint64(mask)
                )
    return total


def _sum_distances_distributed(
    network: Network, edges: DataFrame, sources: DataFrame
) -> DataFrame:
    """Sum weighted distances per vertex, running BFS on bounded source batches and aggregating incrementally."""
    seeds = _seeds(network, sources, "weight")
    masks = materialize(
        seeds.groupBy("component", "block", "weight").agg(
            F.bit_or("mask").alias("weighed")
        )
    )

    def accumulate(
        sums: DataFrame, frontiers: list[tuple[int, DataFrame]]
    ) -> DataFrame:
        reached = functools.reduce(
            DataFrame.union,
            (df.withColumn("hops", F.lit(hops)) for hops, df in frontiers),
        )
        weighted = reached.join(network.vertices, "id").join(
            masks, ["component", "block"]
        )
        return _merge_partial_sums(
            [
                sums,
                weighted.selectExpr(
                    "id", "bigint(hops) * weight * bit_count(mask & weighed)"
                ),
            ]
        )

    sums, pending = seeds.selectExpr("id", "0L AS hops"), []
    for start_block in range(
        0, seeds.agg(F.max("block")).first()[0] + 1, BLOCKS_PER_SEARCH
    ):
        batch = seeds.filter(
            F.col("block").between(start_block, start_block + BLOCKS_PER_SEARCH - 1)
        )
        for level in enumerate(_iter_frontiers(edges, batch)):
            pending.append(level)
            if len(pending) == _MAX_BUFFERED_FRONTIERS:
                to_flush, pending = pending[:-2], pending[-2:]
                previous_sums, sums = sums, materialize(accumulate(sums, to_flush))
                release(previous_sums, *(frontier for _, frontier in to_flush))
    return accumulate(sums, pending)


def _merge_partial_sums(partials: list[DataFrame]) -> DataFrame:
    return (
        functools.reduce(DataFrame.union, partials)
        .groupBy("id")
        .agg(F.sum("hops").alias("hops"))
    )


def _split_into_batches(indices: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(indices, range(batch_size, len(indices), batch_size))


def _bfs_local(
    graph: Adjacency, source_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(hops, frontier)`` for each BFS level, starting at 1 hop.

    ``frontier[block, vertex]`` is a bitmask of the sources in a block of 64 that first reach the vertex at this level.
    """
    block, bit = np.divmod(np.arange(len(source_indices)), 64)
    frontier = np.zeros((block[-1] + 1, len(graph.ids)), np.uint64)
    frontier[block, source_indices] = np.uint64(1) << bit.astype(np.uint64)
    unvisited = ~frontier
    for hops in range(1, len(graph.ids)):
        reached = [
            np.bitwise_or.reduceat(masks.take(graph.neighbors), graph.offsets[:-1])
            for masks in frontier
        ]
        frontier = np.stack(reached) & unvisited
        if not frontier.any():
            return
        unvisited &= ~frontier
        yield hops, frontier


def _seeds(network: Network, sources: DataFrame, *order_by: str) -> DataFrame:
    """Assign each source in a large component a ``block`` and ``bit`` pair that is unique within that component."""
    filtered = sources.join(network.large_components, "component", "left_semi").select(
        "id", "component", *order_by
    )
    numbered = with_row_numbers(filtered, [*order_by, "id"], "number", by=["component"])
    return materialize(
        numbered.selectExpr(
            "*",
            "number div 64 AS block",
            "int(number % 64) AS bit",
            "shiftleft(1L, bit) AS mask",
        )
    )


def bfs_distributed(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run breadth-first search with one join per hop. ``edges`` must contain both directions.

    ``seeds`` gives the ``id``, ``block`` and ``mask`` at which searches start. The result contains every
    frontier, with the same columns plus ``hops``.
    """
    levels = (
        frontier.withColumn("hops", F.lit(hops))
        for hops, frontier in enumerate(_iter_frontiers(edges, seeds))
    )
    return functools.reduce(DataFrame.union, levels)


def _iter_frontiers(edges: DataFrame, seeds: DataFrame) -> Iterator[DataFrame]:
    """Yield the BFS frontier at each level, starting with the seeds.

    In an undirected graph, BFS can only revisit vertices from its last two frontiers, so earlier ones are not read.
    """
    recent_frontiers = [seeds.select("id", "block", "mask")]
    frontier_size = 1
    while frontier_size:
        yield recent_frontiers[-1]
        out_edges = attach(
            edges, recent_frontiers[-1].withColumnRenamed("id", "src"), "src"
        )
        candidates = out_edges.selectExpr("dst AS id", "block", "mask", "0L AS seen")
        for frontier in recent_frontiers:
            candidates = candidates.union(
                frontier.selectExpr("id", "block", "0L", "mask")
            )
        newly_reached = candidates.groupBy("id", "block").agg(
            F.expr("bit_or(mask) & ~bit_or(seen) AS mask")
        )
        frontier, frontier_size = materialize_counted(newly_reached.filter("mask != 0"))
        recent_frontiers = [recent_frontiers[-1], frontier]
