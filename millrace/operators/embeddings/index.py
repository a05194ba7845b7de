"""An exact nearest-neighbour index over unit vectors, using two levels of bounding cones.

Distributed k-means partitions the vectors into regions, and a task clusters each bounded shard of a region into small
cells. A query first searches its nearest region to establish a score threshold. It is then routed only to the regions
whose upper bounds reach that threshold, and the cells within them are pruned in the same way. Clustering quality
affects how much is pruned, but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrow import to_matrix, to_numpy
from millrace.functions.scalars import TOLERANCE
from millrace.operators.embeddings import search
from millrace.operators.embeddings.cones import (
    BoundingCones,
    assign_cells_locally,
    fit_centroids,
    find_nearest_centroids,
)
from millrace.operators.embeddings.tiles import (
    Leaderboard,
    Measure,
    by_item_cells,
    in_slices,
    rough,
    rough_error,
)
from millrace.operators.joins import attach
from millrace.runtime import (
    materialize,
    materialize_counted,
    release,
    repartition_if_small,
    task_count,
)

ITEMS_PER_REGION = 16_384
ITEMS_PER_CELL = 12
# Region cones are broadcast, so their number is capped. Beyond the cap, regions grow larger instead.
MAX_REGIONS = 16_384
# Approximate limit on the candidates ranked by one task. Each region a query probes may return a full top-k list.
CANDIDATES_PER_TASK = 2_000_000


class CosineScorer:
    """The default scorer: cosine similarity to a query's unit ``vector``."""

    def __init__(self, queries: pa.Table):
        self._units = to_matrix(queries["vector"]).astype(np.float64)

    def scores(self, rows: np.ndarray, units: np.ndarray) -> np.ndarray:
        return self._units[rows] @ units.T

    def bounds(self, rows: np.ndarray, cones: BoundingCones) -> np.ndarray:
        return cones.greatest_cosines(self._units[rows])

    def hopeless(
        self, rows: np.ndarray, thresholds: np.ndarray, blocks: list[np.ndarray]
    ) -> np.ndarray:
        augmented_queries = rough(
            self._units[rows],
            rough_error(self._units.shape[1]) - np.maximum(thresholds, -1)[:, None],
        )
        return np.concatenate(
            [(augmented_queries @ block.T).max(axis=0) < 0 for block in blocks]
        )


@dataclass(frozen=True)
class VectorIndex:
    """A vector index that is built once and reused across searches.

    Attributes:
        items: a materialized DataFrame of ``item_id``, ``vector``, ``block`` (the region id) and ``cell``.
        blocks: the ids of the non-empty regions.
        cones: the bounding cones of those regions, or None if the index is empty.
    """

    items: DataFrame
    blocks: np.ndarray
    cones: BoundingCones | None

    @classmethod
    def build(
        cls,
        items: DataFrame,
        region_items: int = ITEMS_PER_REGION,
        cell_items: int = ITEMS_PER_CELL,
    ) -> VectorIndex:
        """Build an index from ``item_id`` and unit ``vector``, with regions and cells of roughly the given sizes."""
        items, n_items = materialize_counted(items.select("item_id", "vector"))
        if not n_items:
            return cls(
                items.selectExpr("*", "0L AS block", "0L AS cell"),
                np.zeros(0, np.int64),
                None,
            )
        centroids = fit_centroids(
            items, min(math.ceil(n_items / region_items), MAX_REGIONS)
        )
        schema = f"{items.schema.toDDL()}, block long, cosine double"

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                units = to_matrix(batch["vector"])
                blocks = find_nearest_centroids(units, centroids)
                cosines = np.einsum("ij,ij->i", units, centroids[blocks])
                yield batch.append_column("block", pa.array(blocks)).append_column(
                    "cosine", pa.array(cosines)
                )

        def assign_cells(shard: pa.Table) -> pa.Table:
            shard = shard.drop_columns(["part", "task"]).sort_by("item_id")
            return shard.append_column(
                "cell",
                pa.array(assign_cells_locally(to_matrix(shard["vector"]), cell_items)),
            )

        with_regions = materialize(items.mapInArrow(assign_regions, schema))
        regions = materialize(
            with_regions.groupBy("block").agg(
                F.count("*").alias("size"), F.min("cosine").alias("rim")
            )
        )
        sharded = attach(with_regions, regions, "block").selectExpr(
            *with_regions.columns, f"{search.item_part('size')} AS part"
        )
        # Use one task per region so that the load per task does not grow with the number of items.
        with_task_ids = sharded.withColumn(
            "task", F.expr(f"int((block + part) % {len(centroids)})")
        )
        by_shard = with_task_ids.repartitionById(len(centroids), "task").groupBy(
            "task", "block", "part"
        )
        with_cells = by_shard.applyInArrow(assign_cells, f"{schema}, cell long")
        indexed_items = materialize(with_cells.drop("cosine"))
        region_stats = regions.toArrow().sort_by("block")
        release(items, with_regions, regions)
        return cls(
            indexed_items,
            to_numpy(region_stats["block"]),
            BoundingCones(
                centroids[to_numpy(region_stats["block"])],
                to_numpy(region_stats["rim"]),
            ),
        )

    def nearest(
        self,
        queries: DataFrame,
        top: int,
        scorer_factory: Callable[[pa.Table], Measure] = CosineScorer,
        scored_counter: Accumulator | None = None,
    ) -> DataFrame:
        """Return the exact ``top`` items for each query as ``query_id``, ``item_id``, ``score`` and ``place``.

        ``queries`` must have a ``query_id`` and the columns the scorer reads, and may have a list of ``excluded``
        item ids. ``scored_counter`` accumulates the number of items and centroids scored.
        """
        if self.cones is None:
            empty_df = (
                queries.select("query_id")
                .limit(0)
                .unionByName(self.items.select("item_id"), True)
            )
            return empty_df.selectExpr("*", "0D AS score", "0 AS place")

        def search_tile(leaderboard: Leaderboard) -> None:
            by_item_cells(leaderboard, scorer_factory(leaderboard.queries))

        def find_candidates(routed_queries: DataFrame) -> DataFrame:
            probes = routed_queries.withColumn("block", F.explode("blocks")).drop(
                "blocks"
            )
            return search.search_blocks(
                probes, self.items, search.TileSearch(search_tile, scored_counter)
            )

        first_pass_queries = self._routed(
            queries.withColumn("depth", F.lit(top)), scorer_factory
        )
        initial_results = search.ranked(find_candidates(first_pass_queries), top)
        if len(self.blocks) == 1:
            return initial_results
        initial_results = materialize(initial_results)
        thresholds = initial_results.filter(F.col("place") == top).selectExpr(
            "query_id", "score AS bar"
        )
        with_thresholds = (
            first_pass_queries.withColumn("home", F.expr("blocks[0]"))
            .drop("blocks")
            .join(thresholds, "query_id", "left")
        )
        second_pass_queries = self._routed(
            with_thresholds.fillna({"bar": -math.inf}), scorer_factory
        )
        candidates = initial_results.drop("place").union(
            find_candidates(second_pass_queries)
        )
        n_probes = second_pass_queries.agg(F.sum(F.size("blocks") + 1)).first()[0] or 0
        if (n_tasks := math.ceil(n_probes * top / CANDIDATES_PER_TASK)) > 1:
            candidates = candidates.repartition(
                max(n_tasks, task_count(candidates.sparkSession)), "query_id"
            )
        return search.ranked(candidates, top)

    def _routed(
        self, queries: DataFrame, scorer_factory: Callable[[pa.Table], Measure]
    ) -> DataFrame:
        """Add ``blocks``, the regions to probe for each query.

        The first pass selects the nearest region. Once that is recorded in ``home``, the second pass selects every
        other region whose upper bound reaches the score threshold in ``bar``.
        """
        regions_broadcast = queries.sparkSession.sparkContext.broadcast(
            (self.blocks, *vars(self.cones).values())
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = regions_broadcast.value[0]
            cones = BoundingCones(*regions_broadcast.value[1:])
            for batch in batches:
                scorer = scorer_factory(pa.table(batch))
                for rows in in_slices(len(batch), len(blocks)):
                    chunk = batch.slice(rows[0], len(rows))
                    if "home" in chunk.column_names:
                        searched_blocks, thresholds = (
                            to_numpy(chunk[name])[:, None] for name in ("home", "bar")
                        )
                        probe_mask = (
                            scorer.bounds(rows, cones)
                            >= thresholds - np.abs(thresholds) * TOLERANCE
                        ) & (blocks != searched_blocks)
                    else:
                        probe_mask = scorer.scores(rows, cones.centres).argmax(axis=1)[
                            :, None
                        ] == np.arange(len(blocks))
                    offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1))).astype(
                        np.int32
                    )
                    yield chunk.append_column(
                        "blocks",
                        pa.ListArray.from_arrays(
                            offsets, blocks[probe_mask.nonzero()[1]]
                        ),
                    )

        schema = f"{queries.schema.toDDL()}, blocks array<long>"
        return materialize(
            repartition_if_small(queries, "query_id").mapInArrow(route_queries, schema)
        )
