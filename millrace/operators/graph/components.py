"""Connected components by repeated local contraction (after Łącki, Mirrokni and Włodarczyk, 2018).

Each task finds the components within a bounded batch of edges and labels each with a randomly chosen root.
A vertex that appears in several batches links its roots, and these links form the much smaller graph of the
next level. The number of levels is logarithmic in the graph's size and does not depend on its diameter.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import draws
from millrace.functions.arrow import rebatch_by_rows, release_unused_memory, to_numpy
from millrace.operators.graph.simple import symmetrize_edges, drop_incomplete_edges
from millrace.operators.joins import attach
from millrace.runtime import materialize_observed

EDGES_PER_BATCH = 500_000


def connected_components(
    raw_edges: DataFrame, batch_edges: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each vertex ``id`` with its ``component`` (the minimum reachable id) and ``component_size``."""
    edges = _partition_by_vertex(drop_incomplete_edges(raw_edges).select("src", "dst"))
    levels = []
    for level in itertools.count():
        roots, stats = materialize_observed(
            _find_local_roots(edges, level, batch_edges),
            links=F.expr("sum(size(roots) - 1)"),
        )
        levels.append(roots.selectExpr("id", "roots[0] AS root"))
        if not stats["links"]:
            break
        root_edges = roots.selectExpr(
            "roots[0] AS src", "explode(slice(roots, 2, size(roots))) AS dst"
        )
        edges = (
            root_edges.coalesce(1)
            if stats["links"] <= batch_edges
            else _partition_by_vertex(root_edges.distinct())
        )

    labels = levels.pop()
    for level_labels in reversed(levels):
        joined = level_labels.join(
            labels.toDF("root", "final_root").hint("merge"), "root", "left"
        )
        labels = joined.selectExpr("id", "coalesce(final_root, root) AS root")
    components = labels.groupBy("root").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return attach(labels, components.hint("merge"), "root").drop("root")


def _partition_by_vertex(edges: DataFrame) -> DataFrame:
    """Symmetrize edges and partition by ``src`` to co-locate neighbourhoods. Rebalancing splits skewed partitions."""
    return symmetrize_edges(edges).hint("rebalance", "src").sortWithinPartitions("src")


def _find_local_roots(edges: DataFrame, seed: int, batch_edges: int) -> DataFrame:
    """Return each vertex with its distinct ``roots``, at most one per batch that contains it."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(_contract_batch, rebatch_by_rows(batches, batch_edges))
        release_unused_memory()

    id_type = edges.schema["src"].dataType.simpleString()
    priorities = {
        f"{endpoint}_priority": draws.random_key(seed, endpoint)
        for endpoint in ("src", "dst")
    }
    local_roots = edges.withColumns(priorities).mapInArrow(
        contract_partition, f"id {id_type}, root {id_type}"
    )
    return local_roots.groupBy("id").agg(
        F.sort_array(F.collect_set("root")).alias("roots")
    )


def _contract_batch(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each vertex ``id`` to its ``root``, the vertex with the lowest priority value reachable within the batch."""
    encoded = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
    ids = encoded.dictionary
    endpoint_indices = np.split(to_numpy(encoded.indices), 2)
    priority = np.empty(len(ids), np.int64)
    for endpoint, indices in zip(("src", "dst"), endpoint_indices):
        priority[indices] = to_numpy(edges[f"{endpoint}_priority"])
    by_priority = np.argsort(priority)
    ranks = np.argsort(by_priority).astype(np.int32)
    roots = least_reachable(len(ids), *(ranks[indices] for indices in endpoint_indices))
    return pa.record_batch(
        {"id": ids.take(by_priority), "root": ids.take(by_priority[roots])}
    )


def least_reachable(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum index reachable from each vertex, using vectorized union-find.

    Each round links the larger root of every edge to the smaller one, then applies path compression.
    """
    root = np.arange(n_vertices)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root
