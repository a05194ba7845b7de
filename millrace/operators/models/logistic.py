"""Logistic regression on dense features, with the statistics needed for inference.

Each Newton step is one pass over the data, in which every task returns only its partial sums of the deviance,
the gradient and the information matrix. Fitting takes a few passes and terminates even on separable or
collinear data, where no unique maximum exists.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.arrow import to_matrix, to_numpy
from millrace.functions.distributions import (
    chi_squared_p_value,
    chi_squared_tail,
    normal_two_sided_p_value,
)
from millrace.functions.scalars import TOLERANCE
from millrace.runtime import create_local_df, sum_over_tasks

INTERCEPT = "intercept"
MAX_FEATURES = 4096
# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-10
# The fit has converged when the squared norm of the next step, in standard errors, is below this.
_CONVERGENCE_TOLERANCE = 1e-11


def _threshold_p_value(p: float) -> float:
    return 0.0 if p < MIN_P_VALUE else p


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic regression. ``predictors`` maps every term except the intercept to its expression."""

    predictors: Mapping[str, Column]
    estimates: Mapping[str, float]
    std_errors: Mapping[str, float]
    deviance: float

    def z_value(self, term: str) -> float:
        """Return a term's z-statistic, or 0 if the data has no information about it (zero standard error)."""
        return (
            self.estimates[term] / self.std_errors[term]
            if self.std_errors[term]
            else 0.0
        )

    def p_value(self, term: str) -> float:
        """Return the two-sided Wald test p-value for a term."""
        return _threshold_p_value(normal_two_sided_p_value(self.z_value(term)))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table, with one row per term."""
        rows = [
            (
                term,
                estimate,
                self.std_errors[term],
                self.z_value(term),
                self.p_value(term),
            )
            for term, estimate in self.estimates.items()
        ]
        schema = "term string, estimate double, std_error double, z_value double, p_value double"
        return create_local_df(spark, rows, schema)

    def probability(self) -> Column:
        """Return the predicted probability for each row."""
        effects = (
            predictor * self.estimates[term]
            for term, predictor in self.predictors.items()
        )
        return 1 / (1 + F.exp(-sum(effects, F.lit(self.estimates[INTERCEPT]))))

    def strongest(self) -> dict[str, Column]:
        """Return the predictor with the largest absolute estimate, breaking ties by ascending name."""
        ranked = sorted(
            self.predictors, key=lambda term: (-abs(self.estimates[term]), term)
        )
        return {term: self.predictors[term] for term in ranked[:1]}

    def significant(self, alpha: float = 0.05) -> dict[str, Column]:
        """Return the predictors whose p-value is below the significance level ``alpha``."""
        return {
            term: predictor
            for term, predictor in self.predictors.items()
            if self.p_value(term) < alpha
        }


def fit_logistic(
    df: DataFrame, predictors: Mapping[str, Column], label: str
) -> LogisticFit:
    """Fit a 0/1 ``label`` by unpenalised maximum likelihood on an intercept and non-null ``predictors``."""
    features = F.array(*predictors.values()).cast("array<double>")
    design = df.select(F.col(label).alias("label"), features.alias("features"))
    estimates, covariance, deviance = fit_newton_raphson(design, len(predictors))
    terms = [INTERCEPT, *predictors]
    std_errors = np.sqrt(np.abs(np.diag(covariance)))
    return LogisticFit(
        predictors,
        dict(zip(terms, estimates.tolist())),
        dict(zip(terms, std_errors.tolist())),
        deviance,
    )


def fit_newton_raphson(
    design: DataFrame, n_features: int, ridge: float = 0.0, max_iterations: int = 500
) -> tuple[np.ndarray, np.ndarray, float]:
    """Minimise the deviance of a 0/1 ``label`` on an array of ``features``, plus ``ridge`` times the squared weights.

    Returns the estimates (intercept first), their covariance matrix, and the minimum loss.
    """
    if n_features > MAX_FEATURES:
        raise ValueError(f"more than {MAX_FEATURES} features")
    penalty = np.diag([0.0] + [ridge] * n_features)
    estimates = np.zeros(1 + n_features)
    step = np.zeros(1 + n_features)
    best_loss = np.inf
    for _ in range(max_iterations):
        candidate = estimates + step
        deviance, gradient, information = _compute_derivatives(design, candidate)
        if not np.isfinite(information).all():
            raise ValueError("the features must be finite")
        loss = deviance + float(candidate @ penalty @ candidate)
        gradient = gradient - penalty @ candidate
        if loss > best_loss * (1 + TOLERANCE):
            step /= 2
            continue
        estimates = candidate
        best_loss = loss
        covariance = _scaled_pseudo_inverse(information + penalty)
        step = covariance @ gradient
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            return estimates + step, covariance, best_loss
    return estimates, covariance, best_loss


def _compute_derivatives(
    design: DataFrame, estimates: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the deviance, the log-likelihood gradient and the information matrix at ``estimates``."""
    n_params = len(estimates)
    n_totals = 1 + n_params + n_params * n_params

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(n_totals)
        for batch in batches:
            y = to_numpy(batch["label"])
            x = np.column_stack([np.ones(len(y)), to_matrix(batch["features"])]).T
            log_odds = estimates @ x
            log_normalizer = np.logaddexp(0, log_odds)
            p = np.exp(log_odds - log_normalizer)
            information = (x * (p * np.exp(-log_normalizer))) @ x.T
            totals += np.concatenate(
                [
                    [2 * np.sum(log_normalizer - y * log_odds)],
                    x @ (y - p),
                    information.ravel(),
                ]
            )
        return totals

    totals = sum_over_tasks(design, compute_partial_sums, n_totals)
    return (
        float(totals[0]),
        totals[1 : 1 + n_params],
        totals[1 + n_params :].reshape(n_params, n_params),
    )


def _scaled_pseudo_inverse(information: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse, scaling to a unit diagonal first so that predictor scales do not matter."""
    scale = np.sqrt(np.diag(information))
    scale = np.where(scale > 0, scale, 1.0)
    scale_matrix = np.outer(scale, scale)
    return (
        np.linalg.pinv(information / scale_matrix, rcond=1e-13, hermitian=True)
        / scale_matrix
    )


def deviance_test(
    reduced: LogisticFit, full: LogisticFit
) -> tuple[float, int, float | None]:
    """Run a likelihood-ratio test of nested models, returning the deviance increase, degrees of freedom and p-value."""
    n_dropped = len(full.predictors) - len(reduced.predictors)
    if not n_dropped:
        return 0.0, 0, None
    deviance_diff = reduced.deviance - full.deviance
    return (
        deviance_diff,
        n_dropped,
        _threshold_p_value(chi_squared_tail(deviance_diff, n_dropped)),
    )


def overdispersion_test(
    df: DataFrame, successes: str, trials: str | None = None
) -> DataFrame:
    """Test counts for overdispersion relative to a binomial model, returning a single row.

    Without a ``trials`` column, the number of trials for each count defaults to the number of rows.
    """
    n_trials = F.avg(trials) if trials else F.count(successes)
    moments = df.agg(
        F.count(successes).alias("n"),
        F.var_samp(successes).alias("observed_variance"),
        F.avg(successes).alias("mean"),
        n_trials.alias("size"),
    )
    result = moments.selectExpr(
        "n",
        "observed_variance",
        "IF(n > 1, mean * (1 - try_divide(mean, size)), NULL) AS expected_variance",
        "try_divide((n - 1) * observed_variance, expected_variance) AS statistic",
    ).withColumn("p_value", chi_squared_p_value("statistic", F.col("n") - 1))
    return result.withColumn(
        "p_value", F.expr(f"IF(p_value < {MIN_P_VALUE!r}, 0, p_value)")
    )
