"""Shared helpers for the two near-duplicate operators: exact deduplication, tiling large groups, and cluster ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import draws
from millrace.functions.arrow import rebatch_by_rows, runs
from millrace.operators.graph.components import connected_components
from millrace.operators.joins import attach
from millrace.runtime import materialize, repartition_for_compute

TILE_KEYS = ["group", "row_chunk", "column_chunk"]

_ROWS_PER_OUTPUT_BATCH = 10_000


def deduplicate_by_digest(df: DataFrame, *payload_cols: str) -> DataFrame:
    """Materialize one row per ``digest`` with ``first_id``, a ``copies`` count, ``payload_cols`` and a ``node`` id.

    ``first_id`` is the digest's minimum id. Node ids increase with it, so a cluster's minimum node has its minimum id.
    """
    payload_aggs = (F.first(column).alias(column) for column in payload_cols)
    deduplicated = df.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), *payload_aggs
    )
    ordered = deduplicated.orderBy(F.asc_nulls_last("first_id"), "digest")
    return materialize(ordered.withColumn("node", F.monotonically_increasing_id()))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``root``, the minimum node of its connected component."""
    return connected_components(edges).selectExpr("id AS node", "component AS root")


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` column. An isolated node is its own root."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_cluster_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root`` and ``class_id``, the root's minimum id, to the output of :func:`deduplicate_by_digest`."""
    cluster_ids = nodes.selectExpr("node AS root", "first_id AS class_id")
    return attach(with_roots(nodes, roots), cluster_ids, "root")


def assign_tiles(members: DataFrame, is_active: Column, load: Column) -> DataFrame:
    """Replicate ``group, node`` rows into bounded tiles that pair each active member with every other member once.

    Active and passive members are hashed into separate chunks whose ``load`` sums to about 1. A tile pairs an active
    ``row_chunk`` with an equal or higher ``column_chunk``. The ``chunk`` column identifies the row's own chunk.
    """
    annotated = members.withColumns({"active": is_active, "load": load})
    group_sizes = annotated.groupBy("group").agg(
        F.expr("ceil(sum(if(active, load, 0))) AS n_active"),
        F.expr("ceil(sum(if(active, 0, load))) AS n_passive"),
        F.expr("count(*) AS n_members"),
    )
    with_sizes = attach(
        annotated, group_sizes.filter("n_active > 0 AND n_members > 1"), "group"
    )
    hash_key = draws.random_key(0, "group", "node")
    chunk = F.when(F.col("active"), F.pmod(hash_key, "n_active")).otherwise(
        F.col("n_active") + F.pmod(hash_key, "n_passive")
    )
    partner_chunks = F.expr(
        "explode(sequence(0L, n_active + if(active, n_passive, 0) - 1))"
    )
    paired = with_sizes.withColumn("chunk", chunk).withColumn("partner", partner_chunks)
    tile_coords = F.least("chunk", "partner").alias("row_chunk"), F.greatest(
        "chunk", "partner"
    ).alias("column_chunk")
    return paired.select(*members.columns, "chunk", *tile_coords)


def map_tiles(
    df: DataFrame, keys: list[str], func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile and return its columns. Most tiles are tiny, so many share one Arrow batch."""

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, parts = None, []
        for batch in batches:
            for key, part in runs(batch, keys):
                if parts and key != current_key:
                    yield pa.record_batch(func(pa.concat_batches(parts)))
                    parts = []
                current_key = key
                parts.append(part)
        if parts:
            yield pa.record_batch(func(pa.concat_batches(parts)))

    ordered = repartition_for_compute(df, *keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(
        lambda batches: rebatch_by_rows(process_tiles(batches), _ROWS_PER_OUTPUT_BATCH),
        schema,
    )
