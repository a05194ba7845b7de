"""Linear regression per group. Both solvers use moments, so a group of any size needs one partial aggregation."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.scalars import is_finite

# Gradient term of each penalty for a parameter {0}. 'square' adds the square itself, so it
# always decreases the parameter; 'l2' is the derivative of the standard ridge penalty.
PENALTY_GRADIENTS = {"square": "{0} * {0}", "l2": "2 * {0}", "none": "0"}

# A standard deviation or eigenvalue below this, relative to the scale of the data, is rounding error.
_NUMERICAL_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit ordinary least squares per group, returning ``n`` and ``weights``.

    ``weights`` holds the intercept followed by one slope per feature, or null if the solution is not unique.
    """
    variables = [*features, target]
    n_features = len(features)

    def solve(means: np.ndarray, covariances: np.ndarray) -> np.ndarray | None:
        covariances = covariances.reshape(n_features, n_features + 1)
        stddevs = np.sqrt(np.diag(covariances))
        if not (
            np.isfinite(covariances).all()
            and np.all(stddevs > _NUMERICAL_TOLERANCE * np.abs(means[:n_features]))
        ):
            return None
        correlations = covariances[:, :n_features] / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlations)[0] < _NUMERICAL_TOLERANCE:
            return None
        slopes = (
            np.linalg.solve(correlations, covariances[:, n_features] / stddevs)
            / stddevs
        )
        return np.concatenate(
            [[means[n_features] - slopes @ means[:n_features]], slopes]
        )

    @F.pandas_udf("array<double>")
    def solve_udf(means: pd.Series, covariances: pd.Series) -> pd.Series:
        return pd.Series(map(solve, means, covariances), dtype=object)

    moments = (
        df.dropna(subset=variables)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, variables)).alias("means"),
            F.array(
                *(F.covar_pop(row, column) for row in features for column in variables)
            ).alias("covariances"),
        )
    )
    return moments.select(*by, "n", solve_udf("means", "covariances").alias("weights"))


def linear_prediction(features: Sequence[str], weights: str = "weights") -> Column:
    """Return the fitted value for rows joined to the output of :func:`fit_least_squares`."""
    return F.expr(
        " + ".join(
            [
                f"{weights}[0]",
                *(f"{weights}[{i}] * {name}" for i, name in enumerate(features, 1)),
            ]
        )
    )


def gradient_descent(
    points: DataFrame,
    by: Sequence[str] = (),
    intercept: float = 0.0,
    slope: float = 0.0,
    learning_rate: float = 0.0001,
    steps: int = 2500,
    penalty: str = "square",
    penalty_strength: float = 0.15,
) -> DataFrame:
    """Fit ``y = slope * x + intercept`` per group by full-batch gradient descent on the mean squared error.

    The gradient depends on the points only through their moments, so the data is scanned once regardless
    of the number of steps. A fit that diverges has a null ``intercept``, ``slope`` and ``final_mse``.
    """
    if penalty not in PENALTY_GRADIENTS:
        raise ValueError(
            f"unknown penalty {penalty!r}; choose from {', '.join(PENALTY_GRADIENTS)}"
        )

    def mean_error_sql(model: str) -> str:
        return f"(mean_y - {model}.m * mean_x - {model}.b)"

    def mse_sql(model: str) -> str:
        residual_variance = (
            f"var_y - 2 * {model}.m * covariance + {model}.m * {model}.m * var_x"
        )
        return f"greatest({residual_variance}, 0D) + pow({mean_error_sql(model)}, 2)"

    def update_sql(param: str, error_term: str) -> str:
        return f"{param} - {learning_rate!r}D * (-2 * {error_term} + {penalty_strength!r}D * {PENALTY_GRADIENTS[penalty].format(param)})"

    mean_x_error = f"(covariance - line.m * var_x + mean_x * {mean_error_sql('line')})"
    step = f"named_struct('b', {update_sql('line.b', mean_error_sql('line'))}, 'm', {update_sql('line.m', mean_x_error)})"
    moments = (
        points.where(is_finite("x") & is_finite("y"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.var_pop("x").alias("var_x"),
            F.var_pop("y").alias("var_y"),
            F.covar_pop("x", "y").alias("covariance"),
        )
    )
    models = moments.selectExpr(
        "*", f"named_struct('b', {intercept!r}D, 'm', {slope!r}D) AS start"
    ).selectExpr(
        "*",
        f"aggregate(array_repeat(0, {steps:d}), start, (line, _) -> {step}) AS final",
    )
    fits = models.selectExpr(
        *by,
        "n",
        "final.b AS intercept",
        "final.m AS slope",
        f"{mse_sql('start')} AS start_mse",
        f"{mse_sql('final')} AS final_mse",
    )
    converged = is_finite("intercept") & is_finite("slope") & is_finite("final_mse")
    return fits.withColumns(
        {
            name: F.when(converged, F.col(name))
            for name in ("intercept", "slope", "final_mse")
        }
    )
