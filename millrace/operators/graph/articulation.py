"""Articulation points: the vertices whose removal disconnects their component. The graph is traversed only once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.graph.components import connected_components
from millrace.operators.graph.network import Adjacency, Network
from millrace.operators.graph.trees import (
    euler_tours,
    spanning_forest,
    subtree_extremes,
)
from millrace.runtime import materialize, repartition_for_compute


def articulation_points(network: Network) -> DataFrame:
    """Return each vertex ``id`` with ``articulation``: 1 if removing it increases the component count, else 0."""

    def find_cut_vertices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for graph in map(Adjacency.unpack, batch["edges"]):
                yield pa.record_batch(
                    {"id": graph.ids.filter(_find_cut_vertices_local(graph))}
                )

    cut_vertices = repartition_for_compute(network.packed, "component").mapInArrow(
        find_cut_vertices, f"id {network.id_type}"
    )
    if network.large_edges is not None:
        cut_vertices = cut_vertices.union(
            _find_cut_vertices_distributed(
                network.large_edges, network.large_components
            )
        )
    flagged = network.vertices.join(
        cut_vertices.withColumn("articulation", F.lit(1)), "id", "left"
    )
    return flagged.selectExpr("id", "coalesce(articulation, 0) AS articulation")


def _find_cut_vertices_local(graph: Adjacency) -> list[bool]:
    """Flag the cut vertices of one packed component using DFS with low points (Hopcroft and Tarjan, 1973)."""
    offsets = graph.offsets.tolist()
    neighbors = graph.neighbors.tolist()
    n_vertices = len(graph.ids)
    depth = [0] + [None] * (n_vertices - 1)
    low_point = [0] * n_vertices
    separated_subtrees = [0] * n_vertices
    stack = [(0, iter(neighbors[: offsets[1]]))]
    while stack:
        vertex, remaining_neighbors = stack[-1]
        for neighbor in remaining_neighbors:
            if depth[neighbor] is None:
                depth[neighbor] = low_point[neighbor] = len(stack)
                stack.append(
                    (
                        neighbor,
                        iter(neighbors[offsets[neighbor] : offsets[neighbor + 1]]),
                    )
                )
                break
            low_point[vertex] = min(low_point[vertex], depth[neighbor])
        else:
            stack.pop()
            if stack:
                parent = stack[-1][0]
                low_point[parent] = min(low_point[parent], low_point[vertex])
                separated_subtrees[parent] += low_point[vertex] >= depth[parent]
    # The root has no ancestors, so it is a cut vertex only if it has at least two subtrees.
    separated_subtrees[0] -= 1
    return [count > 0 for count in separated_subtrees]


def _find_cut_vertices_distributed(
    edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the vertices in two or more biconnected components (based on Tarjan and Vishkin, 1985).

    Each spanning tree edge is identified by its child vertex. Two tree edges share a cycle if a cross edge joins their
    child vertices, or if one is the parent of the other and an edge from the child's subtree leaves the parent's
    subtree. These pairs form an auxiliary graph whose connected components are the biconnected components. No step
    requires one join per hop.
    """
    forest = materialize(spanning_forest(edges.filter("src < dst")))
    tours = euler_tours(forest, components.selectExpr("component AS id"))
    indexed_edges = edges.join(tours.selectExpr("id AS dst", "start AS reach"), "dst")
    cross_edges = (
        indexed_edges.join(tours.selectExpr("id AS src", "end"), "src")
        .filter("reach >= end")
        .select("src", "dst")
    )
    neighbor_bounds = indexed_edges.groupBy(F.col("src").alias("id")).agg(
        F.min("reach").alias("low"), F.max("reach").alias("high")
    )
    tree_edges = tours.filter("parent IS NOT NULL").select("id", "parent")
    parent_intervals = tours.selectExpr("id AS parent", "start", "end")
    subtree_bounds = tree_edges.join(
        subtree_extremes(tours, neighbor_bounds), "id"
    ).join(parent_intervals, "parent")
    auxiliary_edges = materialize(
        cross_edges.union(
            subtree_bounds.filter("low < start OR high >= end").select("id", "parent")
        )
    )
    biconnected = tree_edges.join(connected_components(auxiliary_edges), "id", "left")
    endpoints = biconnected.selectExpr(
        "explode(array(id, parent)) AS vertex", "coalesce(component, id) AS block"
    )
    flagged = endpoints.groupBy("vertex").agg(
        F.expr("min(block) != max(block) AS several")
    )
    return flagged.filter("several").selectExpr("vertex AS id")
