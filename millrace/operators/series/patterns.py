"""Kernel regression of a tick on the pattern of preceding ticks (Shah and Zhang, 2014).

Each estimate uses every example in its series' reference library, so the cost per series is the number of queries
times the number of library examples. To distribute this work, each series is split into time blocks. Each pair of a
query block and a library block is a matrix product within one task, which emits only two partial sums per estimate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrow import to_numpy
from millrace.functions.scalars import holds
from millrace.runtime import materialize, repartition_for_compute

TICKS_PER_BLOCK = 2048


def kernel_estimates(
    ticks: DataFrame,
    in_library: Column,
    is_query: Column,
    horizons: Sequence[int] = (90, 180, 360),
    sharpness: float = 2.0,
    block_ticks: int = TICKS_PER_BLOCK,
) -> DataFrame:
    """Return the query examples in ``ticks`` with one ``estimate_<horizon>`` column per horizon.

    ``ticks`` must have distinct rows of ``series_id``, ``t`` and ``y``. An example is a tick preceded by a gap-free
    lookback window as long as the longest horizon, and its pattern is the last ``horizon`` values of that window.
    An estimate is the mean ``y`` of the series' ``n_library`` library examples, weighted by ``exp(sharpness * r)``,
    where ``r`` is the correlation between the query and library patterns. It is null if the library is empty.
    """
    lookback = max(horizons)
    if block_ticks < lookback:
        raise ValueError("a block must be at least as long as the longest horizon")
    sum_cols = [
        f"{prefix}_{horizon}"
        for horizon in horizons
        for prefix in ("weighted", "weight")
    ]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for series_id, query_block, library_block in zip(
                batch["series_id"].to_pylist(), batch["ticks"], batch["library"]
            ):
                t, _, query_patterns = _extract_examples(query_block, "asks", lookback)
                _, targets, library_patterns = _extract_examples(
                    library_block, "teaches", lookback
                )
                columns = [np.full(len(t), series_id), t, np.full(len(t), len(targets))]
                for horizon in horizons:
                    correlations = (
                        _standardize_patterns(query_patterns[:, -horizon:])
                        @ _standardize_patterns(library_patterns[:, -horizon:]).T
                    )
                    weights = np.exp(sharpness * correlations)
                    columns += [weights @ targets, weights.sum(axis=1)]
                yield pa.record_batch(
                    columns, ["series_id", "t", "n_library", *sum_cols]
                )

    flagged_ticks = ticks.select(
        "series_id",
        "t",
        "y",
        holds(is_query).alias("asks"),
        holds(in_library).alias("teaches"),
    )
    blocks = materialize(_blocks(flagged_ticks, lookback, block_ticks))
    query_blocks = blocks.filter("asks").select("series_id", "block", "ticks")
    library_blocks = blocks.filter("teaches").selectExpr(
        "series_id", "block AS library_block", "ticks AS library"
    )
    # Pair and repartition the block keys before joining the tick arrays, so no task has to copy an entire series.
    key_pairs = repartition_for_compute(
        query_blocks.drop("ticks").join(
            library_blocks.drop("library"), "series_id", "left"
        ),
        "series_id",
        "block",
    )
    block_pairs = key_pairs.join(query_blocks, ["series_id", "block"]).join(
        library_blocks, ["series_id", "library_block"], "left"
    )
    schema = "series_id long, t int, n_library long, " + ", ".join(
        f"{name} double" for name in sum_cols
    )
    empty_ticks = F.slice("ticks", 1, 0)
    partial_sums = block_pairs.withColumn(
        "library", F.coalesce("library", empty_ticks)
    ).mapInArrow(compute_partial_sums, schema)
    estimates = partial_sums.groupBy("series_id", "t").agg(
        F.sum("n_library").alias("n_library"),
        *(
            F.expr(f"try_divide(sum(weighted_{h}), sum(weight_{h})) AS estimate_{h}")
            for h in horizons
        ),
    )
    return ticks.join(estimates, ["series_id", "t"])


def _blocks(ticks: DataFrame, lookback: int, block_ticks: int) -> DataFrame:
    """Group ``ticks`` into time-sorted blocks, each prefixed with the preceding ``lookback`` ticks.

    The overlapping ticks only provide pattern history and are not examples in that block.
    """
    block_ids_expr = (
        f"sequence(floor(t / {block_ticks}), floor((t + {lookback}L) / {block_ticks}))"
    )
    exploded = ticks.selectExpr("*", f"explode({block_ids_expr}) AS block")
    is_primary_block = F.expr(f"block = floor(t / {block_ticks})")
    return (
        exploded.withColumns(
            {
                flag_col: F.col(flag_col) & is_primary_block
                for flag_col in ("asks", "teaches")
            }
        )
        .groupBy("series_id", "block")
        .agg(
            F.expr("sort_array(collect_list(struct(t, y, asks, teaches))) AS ticks"),
            F.expr("any(asks) AS asks"),
            F.expr("any(teaches) AS teaches"),
        )
    )


def _extract_examples(
    block: pa.ListScalar, flag_col: str, lookback: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``t``, ``y`` and the lookback window of each tick that has ``flag_col`` set and a gap-free window."""
    t, y, is_flagged = (
        to_numpy(block.values.field(name)) for name in ("t", "y", flag_col)
    )
    if len(t) <= lookback:
        return t[:0], y[:0], np.empty((0, lookback))
    is_example = is_flagged[lookback:] & (t[lookback:] - t[:-lookback] == lookback)
    return (
        t[lookback:][is_example],
        y[lookback:][is_example],
        sliding_window_view(y[:-1], lookback)[is_example],
    )


def _standardize_patterns(patterns: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise rows so their dot products are Pearson correlations. Constant rows become all zeros."""
    shifted = patterns - patterns[:, :1]
    centred = shifted - shifted.mean(axis=1, keepdims=True)
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    return centred / np.where(norms > 0, norms, 1)
