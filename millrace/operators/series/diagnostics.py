"""Autocorrelation function (ACF), unit root test and white noise test."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.distributions import chi_squared_p_value
from millrace.functions.scalars import TOLERANCE
from millrace.operators.models.linear import fit_least_squares, linear_prediction

# Percentiles of the Dickey-Fuller statistic with constant and trend, by sample size (Fuller, 1976).
DICKEY_FULLER_PROBABILITIES = (0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99)
DICKEY_FULLER_PERCENTILES = {
    25: (-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15),
    50: (-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24),
    100: (-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28),
    250: (-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31),
    500: (-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32),
    100_000: (-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33),
}

# Values below this threshold, relative to the scale of the series, are treated as rounding error.
_NUMERICAL_TOLERANCE = 1e-10


def autocorrelations(series: DataFrame, max_lag: int = 24) -> DataFrame:
    """Compute the ``acf`` of each long-format series at every ``lag`` from 1 to ``max_lag``.

    Lags that a series is too short for are omitted. The ``acf`` of a constant series is null.
    """
    over_series = "OVER (PARTITION BY series_id)"
    centred = series.selectExpr(
        "series_id",
        "t",
        f"IF(min(y) {over_series} < max(y) {over_series}, y - avg(y) {over_series}, 0) AS e",
    )
    lags = range(1, max_lag + 1)
    lagged_products = centred.selectExpr(
        "series_id",
        "e",
        *(
            f"e * lag(e, {lag}) OVER (PARTITION BY series_id ORDER BY t) AS at_{lag}"
            for lag in lags
        ),
    )
    acf_exprs = ", ".join(f"try_divide(sum(at_{lag}), sum(e * e))" for lag in lags)
    by_series = lagged_products.groupBy("series_id").agg(
        F.expr(f"slice(array({acf_exprs}), 1, int(count(1) - 1)) AS ratios")
    )
    by_lag = by_series.selectExpr("series_id", "posexplode(ratios) AS (position, acf)")
    return by_lag.selectExpr("series_id", "position + 1 AS lag", "acf")


def unit_root_test(packed: DataFrame) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test, with a constant and a trend, on each packed series.

    Returns ``n``, ``lags``, ``statistic`` and ``p_value``. The statistic and p-value are null if the regression
    is rank deficient or fits perfectly.
    """

    @F.pandas_udf("lags int, statistic double, p_value double")
    def adf_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_dickey_fuller, batch), columns=["lags", "statistic", "p_value"]
        )

    results = packed.select(
        "series_id", F.size("values").alias("n"), adf_udf("values").alias("test")
    )
    return results.select("series_id", "n", "test.*")


def _dickey_fuller(values: np.ndarray) -> tuple[int, float, float]:
    diffs = np.diff(values)
    lags = int(np.cbrt(len(diffs) + 0.5))
    t = np.arange(lags, len(diffs))
    degrees_of_freedom = len(t) - lags - 3
    if degrees_of_freedom < 1 or np.ptp(values) == 0:
        return lags, np.nan, np.nan
    # Put the lagged level and then the target last, so the statistic follows directly from the QR decomposition.
    columns = [
        t * (np.ptp(values) / len(t)),
        *(diffs[t - lag] for lag in range(1, lags + 1)),
        values[t],
        diffs[t],
    ]
    matrix = np.column_stack(columns)
    r_factor = np.linalg.qr(matrix - matrix.mean(axis=0), "r")
    if np.abs(np.diag(r_factor)).min() < _NUMERICAL_TOLERANCE * np.abs(values).max():
        return lags, np.nan, np.nan
    statistic = (
        np.sign(r_factor[-2, -2])
        * r_factor[-2, -1]
        / abs(r_factor[-1, -1])
        * np.sqrt(degrees_of_freedom)
    )
    sample_sizes = list(DICKEY_FULLER_PERCENTILES)
    percentiles = [
        np.interp(len(diffs), sample_sizes, column)
        for column in zip(*DICKEY_FULLER_PERCENTILES.values())
    ]
    return (
        lags,
        statistic,
        np.interp(statistic, percentiles, DICKEY_FULLER_PROBABILITIES),
    )


def autoregression_residuals(series: DataFrame, order: int) -> DataFrame:
    """Fit a least-squares autoregression to each long-format series and return its one-step residuals as ``y``.

    Residuals are null if the fit has no unique solution.
    """
    window = Window.partitionBy("series_id").orderBy("t")
    lag_cols = {
        f"lag_{lag}": F.lag("y", lag).over(window) for lag in range(1, order + 1)
    }
    lagged = (
        series.select("series_id", "t", "y")
        .withColumns(lag_cols)
        .dropna(subset=list(lag_cols))
    )
    fitted = lagged.join(
        fit_least_squares(lagged, list(lag_cols), "y", ["series_id"]), "series_id"
    )
    return fitted.select(
        "series_id", "t", (F.col("y") - linear_prediction(list(lag_cols))).alias("y")
    )


def white_noise_test(residuals: DataFrame) -> DataFrame:
    """Run the Box-Pierce test at lag 1 on long-format residuals ``y``. Results are null for a perfect fit."""
    lagged_residual = F.lag("y").over(Window.partitionBy("series_id").orderBy("t"))
    residual_stats = (
        residuals.withColumn("previous", lagged_residual)
        .groupBy("series_id")
        .agg(
            F.count("*").cast("int").alias("n_residuals"),
            F.expr("sqrt(avg(y * y)) AS spread"),
            F.expr("try_divide(sum(y * previous), sum(y * y)) AS correlation"),
        )
    )
    results = residual_stats.selectExpr(
        "series_id",
        "n_residuals",
        f"IF(spread >= {TOLERANCE!r}, spread, NULL) AS rmse",
        "IF(rmse IS NULL, NULL, correlation) AS r1",
        "n_residuals * r1 * r1 AS q_statistic",
    )
    return results.withColumn("p_value", chi_squared_p_value("q_statistic", F.lit(1)))
