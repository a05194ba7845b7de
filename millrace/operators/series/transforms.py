"""Stationarity transforms for packed series: seasonal adjustment, variance stabilisation and differencing."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.scalars import TOLERANCE

# The 5% critical value of the KPSS test for level stationarity.
KPSS_CRITICAL_VALUE = 0.463
# Grid search range for the Box-Cox exponent, in hundredths.
_EXPONENT_RANGE = (-100, 200)


def decompose(packed: DataFrame, period: int = 12, n_iterations: int = 2) -> DataFrame:
    """Add ``seasonal``, ``trend`` and ``adjusted`` columns, keeping only series longer than two periods.

    Uses STL (Cleveland et al., 1990) with periodic seasonality and no robustness weights. In this case each
    cycle-subseries smoother reduces to the subseries mean, and the low-pass filter to the mean of those means.
    """
    span = int(np.ceil(1.5 * period)) | 1
    kernels = _loess_kernels(span)
    half_span = span // 2

    def decompose_series(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        phase = np.arange(len(values)) % period
        shifted, trend = values - values[0], 0.0
        for _ in range(n_iterations):
            phase_means = np.bincount(phase, shifted - trend) / np.bincount(phase)
            seasonal = (phase_means - phase_means.mean())[phase]
            adjusted = shifted - seasonal
            interior_trend = np.correlate(adjusted, kernels[half_span], "valid")
            trend = np.concatenate(
                [
                    kernels[:half_span] @ adjusted[:span],
                    interior_trend,
                    kernels[half_span + 1 :] @ adjusted[-span:],
                ]
            )
        return seasonal, trend + values[0]

    @F.pandas_udf("seasonal array<double>, trend array<double>")
    def decompose_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(decompose_series, batch), columns=["seasonal", "trend"])

    decomposed = packed.where(F.size("values") > 2 * period).withColumn(
        "parts", decompose_udf("values")
    )
    adjusted_expr = (
        "zip_with(values, parts.seasonal, (y, season) -> y - season) AS adjusted"
    )
    return decomposed.selectExpr(*packed.columns, "parts.*", adjusted_expr)


def _loess_kernels(span: int) -> np.ndarray:
    """Build the LOESS smoother matrix for ``span`` evenly spaced points.

    Row ``i`` holds the weights of the locally linear, tricube-weighted fit at point ``i``.
    """
    offsets = np.arange(span) - np.arange(span)[:, None]
    weights = (
        1 - (np.abs(offsets) / np.abs(offsets).max(axis=1, keepdims=True)) ** 3
    ) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    offset_mean = np.sum(weights * offsets, axis=1, keepdims=True)
    offset_variance = np.sum(
        weights * (offsets - offset_mean) ** 2, axis=1, keepdims=True
    )
    return weights * (
        1
        - offset_mean
        * (offsets - offset_mean)
        / np.where(offset_variance > 0, offset_variance, 1)
    )


def with_box_cox_exponent(packed: DataFrame, period: int = 12) -> DataFrame:
    """Add the Box-Cox ``exponent``, to the nearest 0.01, that best stabilises the variance across complete periods.

    Uses Guerrero's method (1993). The exponent defaults to 1 if a series spans at most two periods, contains a
    non-positive value, or is constant within every period.
    """
    eligible = packed.where(f"size(values) > {2 * period} AND array_min(values) > 0")
    period_stats = (
        eligible.selectExpr(
            "series_id",
            f"posexplode(slice(values, size(values) % {period} + 1, size(values)))",
        )
        .groupBy("series_id", F.expr(f"pos div {period}"))
        .agg(F.stddev_samp("col").alias("sd"), F.log(F.avg("col")).alias("log_mean"))
    )
    ratios = period_stats.selectExpr(
        "*", f"explode(sequence{_EXPONENT_RANGE}) AS hundredths"
    ).selectExpr(
        "series_id",
        "hundredths / 100 AS exponent",
        "sd * exp((hundredths / 100 - 1) * log_mean) AS ratio",
    )
    cv_by_exponent = ratios.groupBy("series_id", "exponent").agg(
        F.expr("try_divide(stddev_samp(ratio), avg(ratio)) AS cv")
    )
    best_exponents = cv_by_exponent.groupBy("series_id").agg(
        F.min_by("exponent", "cv").alias("exponent")
    )
    return packed.join(best_exponents, "series_id", "left").fillna({"exponent": 1.0})


def box_cox(y: str, exponent: str) -> Column:
    """Apply the Box-Cox transform, returning null for non-positive values."""
    return F.expr(
        f"CASE WHEN {y} > 0 THEN IF({exponent} = 0, ln({y}), (pow({y}, {exponent}) - 1) / {exponent}) END"
    )


def difference_until_stationary(
    packed: DataFrame, max_differences: int = 2
) -> DataFrame:
    """Difference ``values`` until they pass the KPSS level stationarity test (Kwiatkowski et al., 1992).

    Adds the differencing order ``d``, which is capped at ``max_differences``.
    """
    state = packed.selectExpr("*", "0 AS d", "false AS is_stationary")
    passthrough_cols = [name for name in packed.columns if name != "values"]
    diff_expr = "zip_with(slice(values, 2, size(values)), slice(values, 1, size(values) - 1), (a, b) -> a - b)"
    for _ in range(max_differences):
        kpss_results = _with_deviations(state).withColumn(
            "is_stationary", F.expr(f"is_stationary OR {_passes_kpss_expr()}")
        )
        state = kpss_results.selectExpr(
            *passthrough_cols,
            f"IF(is_stationary, values, {diff_expr}) AS values",
            "d + int(NOT is_stationary) AS d",
            "is_stationary",
        )
    return state.selectExpr(
        *passthrough_cols,
        "d",
        f"transform(values, y -> IF(abs(y) <= {TOLERANCE!r}, 0D, y)) AS values",
    )


def _with_deviations(packed: DataFrame) -> DataFrame:
    """Add the ``deviations`` of ``values`` from their mean."""
    mean_expr = (
        "try_divide(aggregate(values, 0D, (total, y) -> total + y), size(values))"
    )
    deviations_expr = f"zip_with(values, array_repeat({mean_expr}, size(values)), (y, mean) -> y - mean)"
    return packed.withColumn("deviations", F.expr(deviations_expr))


def _lagged_product_sum_expr(array_col: str, lag: str) -> str:
    """Build a SQL expression that sums the products of array elements ``lag`` positions apart."""
    slices = f"slice({array_col}, 1, size({array_col}) - {lag}), slice({array_col}, {lag} + 1, size({array_col}))"
    return f"aggregate(zip_with({slices}, (a, b) -> a * b), 0D, (products, product) -> products + product)"


def _passes_kpss_expr() -> str:
    max_lag = "int(3 * sqrt(size(values)) / 13)"
    bartlett_term = f"IF(j = 0, 1, 2 - 2 * j / ({max_lag} + 1)) * {_lagged_product_sum_expr('deviations', 'j')}"
    scaled_long_run_variance = (
        f"aggregate(sequence(0, {max_lag}), 0D, (total, j) -> total + {bartlett_term})"
    )
    sum_squared_cumsums = "aggregate(deviations, array(0D, 0D), (s, e) -> array(s[0] + e, s[1] + (s[0] + e) * (s[0] + e)), s -> s[1])"
    return (
        f"array_max(values) - array_min(values) <= {TOLERANCE!r} "
        f"OR {sum_squared_cumsums} <= {KPSS_CRITICAL_VALUE}D * size(values) * {scaled_long_run_variance}"
    )
