"""Pendant tree peeling, which reduces a graph before computing distance sums.

Every path out of a pendant tree passes through its anchor, a vertex of the remaining core. Only the core needs to be
searched, with each anchor weighted by the number of vertices it represents. A vertex's distance sum is its anchor's
weighted sum plus an offset: the total depth of all peeled vertices, plus ``n - 2 * s`` for each edge on the path down
from the anchor, where ``n`` is the component size and ``s`` is the size of the subtree below that edge.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.graph.network import Adjacency, Network
from millrace.operators.graph.pointers import resolve_pointer_chains
from millrace.operators.graph.simple import symmetrize_edges
from millrace.operators.graph.trees import (
    euler_tours,
    spanning_forest,
    subtree_extremes,
)
from millrace.operators.joins import attach
from millrace.runtime import materialize


@dataclass(frozen=True)
class PeeledComponent:
    """A packed component's ``core``, with each vertex's anchor (an index into the core) and distance sum offset."""

    core: Adjacency
    is_core: np.ndarray
    anchors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, graph: Adjacency) -> PeeledComponent:
        """Repeatedly remove leaves until only the core remains. A tree reduces to a single vertex."""
        n_vertices = len(graph.ids)
        degrees = np.diff(graph.offsets)
        # Track the XOR of each vertex's remaining neighbours; once it becomes a leaf, this is its parent's index.
        parents = np.bitwise_xor.reduceat(graph.neighbors, graph.offsets[:-1]).tolist()
        remaining_degrees = degrees.tolist()
        sizes = [1] * n_vertices
        peeled = []
        for leaf in np.flatnonzero(degrees == 1).tolist():
            while remaining_degrees[leaf] == 1:
                parent, remaining_degrees[leaf] = parents[leaf], 0
                remaining_degrees[parent] -= 1
                parents[parent] ^= leaf
                sizes[parent] += sizes[leaf]
                peeled.append(leaf)
                leaf = parent

        anchors = list(range(n_vertices))
        offsets = [sum(sizes[vertex] for vertex in peeled)] * n_vertices
        for vertex in reversed(peeled):
            anchors[vertex] = anchors[parents[vertex]]
            offsets[vertex] = offsets[parents[vertex]] + n_vertices - 2 * sizes[vertex]
        is_core = np.arange(n_vertices) == anchors
        core_indices = np.cumsum(is_core) - 1
        is_core_edge = np.repeat(is_core, degrees) & is_core[graph.neighbors]
        csr_offsets = np.append(0, np.cumsum(np.array(remaining_degrees)[is_core]))
        core = Adjacency(
            graph.ids.filter(is_core),
            csr_offsets,
            core_indices[graph.neighbors[is_core_edge]],
        )
        return cls(core, is_core, core_indices[anchors], np.array(offsets))


def peel_trees_distributed(network: Network) -> DataFrame:
    """Compute and materialize the ``component``, ``anchor`` and ``offset`` of each ``id`` in the large components.

    A subtree of the spanning tree is pendant if it has no incident non-tree edges. The number of rounds is at most
    logarithmic in the tree depth.
    """
    forest = materialize(spanning_forest(network.large_edges.filter("src < dst")))
    tours = euler_tours(forest, network.large_components.selectExpr("component AS id"))
    non_tree_edges = network.large_edges.join(
        symmetrize_edges(forest), ["src", "dst"], "left_anti"
    )
    non_pendant = subtree_extremes(
        tours,
        non_tree_edges.selectExpr("src AS id", "0 AS low", "0 AS high").distinct(),
    )
    pendant = tours.filter("parent IS NOT NULL").join(non_pendant, "id", "left_anti")
    pendant = pendant.selectExpr(
        "id", "parent AS next", "(end - start + 1) div 2 AS size"
    )
    vertices = materialize(
        network.vertices.join(tours, "id", "left_semi").join(pendant, "id", "left")
    )

    anchor_paths = resolve_pointer_chains(vertices, length="component_size - 2 * size")
    depth_sums = vertices.groupBy("component").agg(
        F.expr("coalesce(sum(size), 0) AS depths")
    )
    joined = attach(vertices.join(anchor_paths, "id"), depth_sums, "component")
    return materialize(
        joined.selectExpr(
            "id", "component", "end AS anchor", "depths + steps AS offset"
        )
    )
