"""Approximate nearest neighbours of every vector, found by probing only the nearest k-means cells (IVF search).

The number of probes is calibrated by running an exact search on a sample of the vectors. The smallest number that
reaches the target recall on that sample is then used for all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrow import from_matrix, rebatch_by_rows, to_matrix
from millrace.operators.embeddings import search
from millrace.operators.embeddings.cones import fit_centroids
from millrace.operators.sampling import sample_n
from millrace.runtime import materialize, materialize_counted, sum_over_tasks

_CALIBRATION_SAMPLE_SIZE = 400
_VECTORS_PER_CHUNK = 1024


def nearest_neighbors(
    items: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    min_cell_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``item_id`` by its unit ``vector``, excluding itself.

    Returns ``query_id``, ``item_id``, ``score`` (the exact cosine similarity) and ``place``. The centroids are
    collected to the driver; their number is capped at the square root of the number of vectors.
    """
    items, n_items = materialize_counted(items.select("item_id", "vector"))
    if not n_items:
        return items.selectExpr(
            "item_id AS query_id", "item_id", "0D AS score", "0 AS place"
        )
    n_cells = min(math.ceil(n_items / min_cell_size), math.isqrt(n_items))
    centroids = fit_centroids(items, n_cells, seed)
    with_cells = materialize(
        _with_nearest_cells(
            items, centroids, _estimate_n_probes(items, centroids, k, recall, seed)
        )
    )
    queries = (
        _as_queries(with_cells, k).withColumn("block", F.explode("cells")).drop("cells")
    )
    indexed_items = with_cells.selectExpr("item_id", "vector", "cells[0] AS block")
    return _exclude_self_matches(search.search_blocks(queries, indexed_items), k)


def _as_queries(items: DataFrame, k: int) -> DataFrame:
    return items.withColumnRenamed("item_id", "query_id").withColumn(
        "depth", F.lit(k + 1)
    )


def _exclude_self_matches(candidates: DataFrame, k: int) -> DataFrame:
    return search.ranked(candidates.filter("query_id != item_id"), k)


def _estimate_n_probes(
    items: DataFrame, centroids: np.ndarray, k: int, recall: float, seed: int
) -> int:
    """Estimate how many of its nearest cells a query must probe to reach the target ``recall``."""

    def count_neighbors_by_cell_rank(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(len(centroids))
        for chunk in rebatch_by_rows(batches, _VECTORS_PER_CHUNK):
            similarities = to_matrix(chunk["query_vector"]) @ centroids.T
            neighbor_cells = np.argmax(
                to_matrix(chunk["vector"]) @ centroids.T, axis=1, keepdims=True
            )
            np.add.at(
                counts,
                np.sum(
                    similarities
                    > np.take_along_axis(similarities, neighbor_cells, axis=1),
                    axis=1,
                ),
                1,
            )
        return counts

    sample = materialize(
        _as_queries(sample_n(items, ["item_id"], _CALIBRATION_SAMPLE_SIZE, seed + 1), k)
    )
    ground_truth = _exclude_self_matches(search.search(sample, items), k)
    pairs = ground_truth.join(items, "item_id").join(
        sample.selectExpr("query_id", "vector AS query_vector"), "query_id"
    )
    cumulative_hits = np.cumsum(
        sum_over_tasks(
            pairs.select("query_vector", "vector"),
            count_neighbors_by_cell_rank,
            len(centroids),
        )
    )
    return int(np.searchsorted(cumulative_hits, recall * cumulative_hits[-1])) + 1


def _with_nearest_cells(
    items: DataFrame, centroids: np.ndarray, n_probes: int
) -> DataFrame:
    def assign_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_rows(batches, _VECTORS_PER_CHUNK):
            nearest_cells = np.argsort(
                -(to_matrix(chunk["vector"]) @ centroids.T), axis=1, kind="stable"
            )[:, :n_probes]
            yield chunk.append_column(
                "cells", from_matrix(nearest_cells.astype(np.int32))
            )

    return items.mapInArrow(
        assign_nearest_cells, f"{items.schema.toDDL()}, cells array<int>"
    )
