"""Tail probabilities for test statistics."""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.scalars import ColumnOrName

_PRECISION = 1e-15


def normal_two_sided_p_value(z: float) -> float:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the probability that a chi-squared variable with ``dof`` degrees of freedom exceeds ``statistic``."""
    return float(_upper_gamma_ratios(np.array([dof / 2]), np.array([statistic / 2]))[0])


def _upper_gamma_ratios(shapes: np.ndarray, xs: np.ndarray) -> np.ndarray:
    valid = (shapes > 0) & ~np.isnan(xs)
    ratios = np.where(valid, xs <= 0, np.nan)
    interior = valid & (xs > 0) & np.isfinite(xs)
    shape, x = shapes[interior], xs[interior]
    unique, inverse = np.unique(shape, return_inverse=True)
    values = np.exp(
        shape * np.log(x) - x - np.array([*map(math.lgamma, unique)])[inverse]
    )
    small_x = x < shape + 1
    values[small_x] = np.maximum(
        1 - values[small_x] * _lower_gamma_series(shape[small_x], x[small_x]), 0
    )
    values[~small_x] *= _upper_gamma_continued_fraction(shape[~small_x], x[~small_x])
    ratios[interior] = values
    return ratios


def _lower_gamma_series(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    total, term = 1 / shape, 1 / shape
    for step in itertools.count(1):
        term *= x / (shape + step)
        total += term
        if np.all(term < total * _PRECISION):
            return total


def _upper_gamma_continued_fraction(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate Legendre's continued fraction using Lentz's method."""
    forward = np.inf
    converged = np.zeros(len(x), bool)
    value = backward = 1 / (x + 1 - shape)
    for step in itertools.count(1):
        numerator = step * (shape - step)
        denominator = x + 1 - shape + 2 * step
        backward = 1 / (denominator + numerator * backward)
        forward = denominator + numerator / forward
        value = np.where(converged, value, value * forward * backward)
        converged |= np.abs(forward * backward - 1) < _PRECISION
        if converged.all():
            return value


def chi_squared_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Compute :func:`chi_squared_tail` as a column expression. A null statistic gives a null result."""

    @F.pandas_udf("double")
    def tail_probability(statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        return pd.Series(
            _upper_gamma_ratios(
                dofs.to_numpy(float) / 2, statistics.to_numpy(float) / 2
            )
        )

    return tail_probability(statistic, dof)
