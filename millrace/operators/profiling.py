"""Descriptive statistics per group. Null and non-finite values are ignored.

Exact quantiles are computed from cumulative counts over the distinct values, because the built-in
``percentile`` would collect all of a group's values in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.scalars import TOLERANCE, is_finite, quote_identifier
from millrace.operators.joins import attach
from millrace.operators.ordering import with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def column_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], sentinel: str = "-"
) -> DataFrame:
    """Compute ``n_rows``, ``n_null``, ``n_sentinel`` and the exact ``n_distinct`` per group and ``column_name``."""
    dtypes = dict(df.dtypes)

    def cast_to_string(name: str) -> Column:
        column = F.col(quote_identifier(name))
        zero_normalized = (
            column + 0.0 if dtypes[name] in ("float", "double") else column
        )
        return zero_normalized.cast("string").alias(name)

    unpivoted = df.select(*by, *map(cast_to_string, columns)).unpivot(
        list(by), None, "column_name", "value"
    )
    value_counts = unpivoted.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("n")
    )
    return value_counts.groupBy(*by, "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
        F.sum(F.when(F.col("value") == sentinel, F.col("n")).otherwise(0)).alias(
            "n_sentinel"
        ),
        F.count("value").alias("n_distinct"),
    )


def _select_finite_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Select ``_group`` and ``value`` for rows with a finite value.

    The keys are packed into one struct so that null keys and an empty key list join like any other group.
    """
    group_key = F.struct(*by, F.lit(0).alias("_all"))
    return df.filter(is_finite(value)).select(
        group_key.alias("_group"), F.col(value).cast("double").alias("value")
    )


def _flatten_group_keys(df: DataFrame) -> DataFrame:
    return df.select("_group.*", "*").drop("_group", "_all")


def _histogram(values: DataFrame) -> DataFrame:
    """Return each distinct value with its count (``copies``) and cumulative count (``up_to``) within its group."""
    counts = values.groupBy("_group", "value").agg(F.count("*").alias("copies"))
    return with_running_total(counts, "copies", ["value"], "up_to", ["_group"])


def _quantiles(histogram: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    def interpolate_quantile(name: str, p: float) -> Column:
        position = f"({p!r}D * (n - 1))"
        lower = f"min(IF(up_to > floor({position}), value, NULL))"
        upper = f"min(IF(up_to > ceil({position}), value, NULL))"
        return F.expr(f"{lower} + ({upper} - {lower}) * ({position} % 1)").alias(name)

    group_sizes = histogram.groupBy("_group").agg(F.sum("copies").alias("n"))
    near_quantile = " OR ".join(
        f"{p!r}D * (n - 1) BETWEEN up_to - copies - 1 AND up_to"
        for p in probabilities.values()
    )
    quantiles = (interpolate_quantile(name, p) for name, p in probabilities.items())
    return (
        attach(histogram, group_sizes, "_group")
        .filter(near_quantile)
        .groupBy("_group", "n")
        .agg(*quantiles)
    )


def describe(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``sd``, ``min``, ``max`` and exact, linearly interpolated quantiles per group."""
    values = _select_finite_values(df, value, by)
    moments = values.groupBy("_group").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return _flatten_group_keys(
        _quantiles(_histogram(values), quantiles).join(moments, "_group")
    )


def box_stats(
    df: DataFrame, value: str, by: Sequence[str] = (), iqr_factor: float = 1.5
) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers within ``iqr_factor`` IQRs of the box, and outlier counts."""
    histogram = _histogram(_select_finite_values(df, value, by))
    margin = f"({iqr_factor!r}D * (p75 - p25) + {TOLERANCE!r})"
    flagged = attach(histogram, _quantiles(histogram, QUARTILES), "_group").selectExpr(
        "*", f"value < p25 - {margin} AS is_low", f"value > p75 + {margin} AS is_high"
    )
    stats = flagged.groupBy("_group", "n", *QUARTILES).agg(
        F.expr("min(IF(is_low OR is_high, NULL, value)) AS low_whisker"),
        F.expr("max(IF(is_low OR is_high, NULL, value)) AS high_whisker"),
        F.expr("sum(IF(is_low, copies, 0)) AS n_low"),
        F.expr("sum(IF(is_high, copies, 0)) AS n_high"),
    )
    return _flatten_group_keys(stats)


def approximate_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Return the exact ``n`` and a quantile ``estimate`` per group and ``p``, within ``rank_error * n`` ranks."""
    percentiles = F.percentile_approx(
        "value", list(probabilities), round(1 / rank_error)
    )
    estimates = F.arrays_zip(
        F.lit(list(probabilities)).alias("p"), percentiles.alias("estimate")
    )
    groups = (
        _select_finite_values(df, value, by)
        .groupBy("_group")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
    )
    return _flatten_group_keys(groups.select("_group", "n", F.inline("estimates")))


def equal_width_bins(
    df: DataFrame, value: str, by: Sequence[str], bins: int
) -> tuple[DataFrame, DataFrame]:
    """Split each group's value range into equal-width, right-closed bins.

    Returns the rows with their 1-based ``bin``, and each group's bins with ``lower_edge`` and ``upper_edge``.
    The first bin also includes the minimum. If all values are equal, they are assigned to the middle bin.
    """
    finite_df = df.filter(is_finite(value))
    ranges = finite_df.groupBy(*by).agg(
        F.min(value).alias("_low"), F.max(value).alias("_high")
    )
    width = f"((_high - _low) / {bins})"
    raw_bin = (
        f"ceil(try_divide({quote_identifier(value)} - _low - {TOLERANCE!r}, {width}))"
    )
    bin_expr = f"IF(_low = _high, {(bins + 1) // 2}, int(greatest(1, least({bins}, {raw_bin})))) AS bin"
    binned = (
        attach(finite_df, ranges, by).selectExpr("*", bin_expr).drop("_low", "_high")
    )
    edges = ranges.selectExpr("*", f"explode(sequence(1, {bins})) AS bin").selectExpr(
        *map(quote_identifier, by),
        "bin",
        f"_low + (bin - 1) * {width} AS lower_edge",
        f"IF(bin = {bins}, _high, _low + bin * {width}) AS upper_edge",
    )
    return binned, edges
