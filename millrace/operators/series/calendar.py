"""Time series in long format (``series_id``, ``t``, ``y``) and packed format (one row per series).

Revisions and duplicates are removed by partial aggregation before grouping by series. Only one value per
period is then collected, so the size of a series depends on its time span rather than the input volume.
Tick data has no such bound and is split into blocks instead; see :mod:`millrace.operators.series.patterns`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.scalars import is_finite
from millrace.operators.ordering import keep_last

MAX_GAP = 1_000_000

_PERIODS_PER_CHUNK = 65_536


def get_latest_values(df: DataFrame) -> DataFrame:
    """Return the latest record (highest ``line_no``) with a finite ``y`` for each series and ``t``."""
    return keep_last(df.filter(is_finite("y")), ["series_id", "t"], "line_no").drop(
        "line_no"
    )


def fill_gaps(series: DataFrame, max_gap: int | None = MAX_GAP) -> DataFrame:
    """Fill each missing interior ``t`` by linear interpolation, flagging the added rows with ``is_filled``.

    A gap of more than ``max_gap`` periods is assumed to come from an invalid ``t`` and raises an error naming the
    series. With None, gaps of any length are filled in chunks.
    """
    window = Window.partitionBy("series_id").orderBy("t")
    spans = series.select(
        "series_id",
        "t",
        "y",
        F.coalesce(F.lead("t").over(window).cast("long") - F.col("t"), F.lit(1)).alias(
            "span"
        ),
        F.lead("y").over(window).alias("next_y"),
    )
    gap_error = "raise_error('series ' || series_id || ' has a gap of ' || span)"
    checked_span = (
        "span" if max_gap is None else f"IF(span > {max_gap}, {gap_error}, span)"
    )
    chunks = spans.selectExpr(
        "*",
        f"explode(sequence(0L, {checked_span} - 1, {_PERIODS_PER_CHUNK}L)) AS first",
    )
    steps = chunks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_PERIODS_PER_CHUNK}, span) - 1)) AS step",
    )
    return steps.selectExpr(
        "series_id",
        f"cast(t + step AS {dict(series.dtypes)['t']}) AS t",
        "IF(step = 0, y, y + (next_y - y) * step / span) AS y",
        "step > 0 AS is_filled",
    )


def pack_series(series: DataFrame) -> DataFrame:
    """Pack each gap-free series into one row with ``series_id``, ``last_t`` and its ``values`` in time order."""
    return series.groupBy("series_id").agg(
        F.max("t").alias("last_t"),
        F.expr("sort_array(collect_list(struct(t, y))).y AS values"),
    )


def unpack_series(
    packed: DataFrame, *passthrough_cols: str, **arrays: str
) -> DataFrame:
    """Explode equal-length arrays ending at ``last_t`` into one row per ``t``.

    ``arrays`` maps each output column to its source array column.
    """
    zipped = F.arrays_zip(*(F.col(array).alias(name) for name, array in arrays.items()))
    first_t = (F.col("last_t") - F.size(next(iter(arrays.values()))) + 1).alias(
        "first_t"
    )
    exploded = packed.select(
        "series_id", *passthrough_cols, first_t, F.posexplode(zipped)
    )
    return exploded.selectExpr(
        "series_id", "first_t + pos AS t", *passthrough_cols, "col.*"
    )
