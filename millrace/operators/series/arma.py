"""ARMA models for packed series: candidate fitting, model selection and forecasting."""

from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.arrow import from_matrix, rebatch_by_rows, to_arrays
from millrace.operators.series.likelihood import (
    coefficients,
    evaluate_likelihood,
    maximize_likelihood,
)
from millrace.runtime import repartition_for_compute

Order = tuple[int, int]

# Coverage of the prediction intervals, in percent.
PREDICTION_INTERVAL_LEVELS = (80, 95)

_SERIES_PER_BATCH = 128
# A model that leaves less than this fraction of the series' variance, or of its own, unexplained is degenerate:
# its likelihood diverges to infinity.
_MIN_UNEXPLAINED_VARIANCE_RATIO = 1e-8
_MAX_NUMERICAL_NOISE = 1e-4
_FIT_SCHEMA = (
    "series_id long, n int, p int, q int, process_mean double, ar array<double>, ma array<double>, sigma2 double, "
    "log_likelihood double"
)


def orders_up_to(max_order: int) -> list[Order]:
    """Return all ``(p, q)`` orders with ``p + q`` at most ``max_order``."""
    return [(p, q) for p in range(max_order + 1) for q in range(max_order + 1 - p)]


def fit_candidates(packed: DataFrame, orders: Sequence[Order]) -> DataFrame:
    """Fit a stationary, invertible model with a mean for every series and order, by exact maximum likelihood.

    Each row has ``n``, ``p``, ``q``, ``process_mean``, ``ar``, ``ma``, ``sigma2``, ``log_likelihood`` and ``aicc``.
    ``is_best`` flags the lowest AICc per series. A candidate without a finite maximum has null results.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(batches, _SERIES_PER_BATCH):
            # Series are padded to the longest in their batch, so very different lengths are fitted separately.
            length_buckets = np.log2([len(values) for values in batch["values"]]) // 3
            for bucket in np.unique(length_buckets):
                with np.errstate(all="ignore"):
                    yield from _fit_batch(
                        batch.filter(length_buckets == bucket), orders
                    )

    fits = repartition_for_compute(
        packed.select("series_id", "values"), "series_id"
    ).mapInArrow(fit_partition, _FIT_SCHEMA)
    fit_cols = ["process_mean", "ar", "ma", "sigma2", "log_likelihood"]
    scored = fits.withColumns(
        {name: F.when(~F.isnan("log_likelihood"), F.col(name)) for name in fit_cols}
    ).withColumn(
        "aicc",
        F.expr(
            "-2 * log_likelihood + 2 * (p + q + 2) * IF(n > p + q + 3, n / (n - p - q - 3), NULL)"
        ),
    )
    rank_window = Window.partitionBy("series_id").orderBy(
        F.asc_nulls_last("aicc"), F.expr("p + q"), "q"
    )
    return scored.withColumn(
        "is_best", (F.row_number().over(rank_window) == 1) & F.col("aicc").isNotNull()
    )


def _pad_series(series: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(values) for values in series], np.int32)
    return (
        np.stack(
            [np.pad(values, (0, lengths.max() - len(values))) for values in series],
            axis=1,
        ),
        lengths,
    )


def _fit_batch(
    batch: pa.RecordBatch, orders: Sequence[Order]
) -> Iterator[pa.RecordBatch]:
    """Fit the orders from lowest to highest, warm-starting each from the better of its two nested models."""
    series = to_arrays(batch["values"])
    means, scales = np.array([(values.mean(), values.std()) for values in series]).T
    values, lengths = _pad_series(
        [(values - mean) / scale for values, mean, scale in zip(series, means, scales)]
    )
    fitted: dict[Order, tuple[np.ndarray, np.ndarray]] = {}
    for p, q in sorted(orders):
        start = np.zeros((len(series), p + q))
        best_ll = np.full(len(series), -np.inf)
        for nested_order, new_term in ((p - 1, q), p - 1), ((p, q - 1), p + q - 1):
            if nested_order in fitted:
                params, log_likelihood = fitted[nested_order]
                start = np.where(
                    (log_likelihood > best_ll)[:, None],
                    np.insert(params, new_term, 0, axis=1),
                    start,
                )
                best_ll = np.fmax(best_ll, log_likelihood)
        params = maximize_likelihood(values, lengths, p, start)
        ar, ma = coefficients(params, p)
        fit = evaluate_likelihood(values, lengths, ar, ma)
        # The likelihood is shift-invariant; if a shift changes it, the optimizer has fitted rounding error.
        is_stable = (
            np.abs(
                fit.log_likelihood
                - evaluate_likelihood(values + 1, lengths, ar, ma).log_likelihood
            )
            < _MAX_NUMERICAL_NOISE
        )
        is_valid = is_stable & (
            np.minimum(fit.variance, fit.unexplained) > _MIN_UNEXPLAINED_VARIANCE_RATIO
        )
        log_likelihood = np.where(
            is_valid, fit.log_likelihood - lengths * np.log(scales), np.nan
        )
        fitted[p, q] = params, log_likelihood
        yield pa.record_batch(
            {
                "series_id": batch["series_id"],
                "n": lengths,
                "p": np.full_like(lengths, p),
                "q": np.full_like(lengths, q),
                "process_mean": means + scales * fit.mean,
                "ar": from_matrix(ar),
                "ma": from_matrix(ma),
                "sigma2": scales**2 * fit.variance,
                "log_likelihood": log_likelihood,
            }
        )


def with_best_model(packed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each series' best fit and its one-step ``residuals``. A series with no fit falls back to a constant model."""

    def compute_residuals(
        values: np.ndarray, mean: float, ar: np.ndarray, ma: np.ndarray
    ) -> np.ndarray:
        return evaluate_likelihood(
            *_pad_series([values - mean]), ar[None], ma[None]
        ).residuals()[0]

    @F.pandas_udf("array<double>")
    def residuals_udf(
        values: pd.Series, means: pd.Series, ar: pd.Series, ma: pd.Series
    ) -> pd.Series:
        return pd.Series(map(compute_residuals, values, means, ar, ma), dtype=object)

    defaults = {
        "p": "0",
        "q": "0",
        "ar": "array()",
        "ma": "array()",
        "sigma2": "0",
        "process_mean": "values[0]",
    }
    fitted = packed.join(
        candidates.where("is_best").drop("is_best"), "series_id", "left"
    ).withColumns(
        {
            name: F.expr(f"coalesce({name}, {default})")
            for name, default in defaults.items()
        }
    )
    return fitted.withColumn(
        "residuals", residuals_udf("values", "process_mean", "ar", "ma")
    )


def with_forecast(fitted: DataFrame, horizon: int) -> DataFrame:
    """Add the point ``forecast`` values and their ``std_errors`` to the output of :func:`with_best_model`."""

    def extrapolate(
        history: np.ndarray, shocks: np.ndarray, ar: np.ndarray, ma: np.ndarray
    ) -> np.ndarray:
        """Run the ARMA recursion ``horizon`` steps ahead with future shocks set to zero."""
        history, shocks = [*history[::-1][: len(ar)]], [*shocks[::-1][: len(ma)]]
        for _ in range(horizon):
            history.insert(
                0,
                sum(a * y for a, y in zip(ar, history))
                + sum(m * e for m, e in zip(ma, shocks)),
            )
            shocks.insert(0, 0.0)
        return np.array(history[:horizon][::-1], np.float64)

    def predict(model) -> tuple[np.ndarray, np.ndarray]:
        expected = extrapolate(
            model.observed - model.process_mean, model.residuals, model.ar, model.ma
        )
        impulse_response = np.concatenate(
            [[1], extrapolate(np.ones(1), np.ones(1), model.ar, model.ma)[:-1]]
        )
        return expected + model.process_mean, np.sqrt(
            model.sigma2 * np.cumsum(impulse_response**2)
        )

    @F.pandas_udf("forecast array<double>, std_errors array<double>")
    def forecast_udf(models: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            map(predict, models.itertuples()), columns=["forecast", "std_errors"]
        )

    model = F.struct(
        F.col("values").alias("observed"),
        "residuals",
        "process_mean",
        "ar",
        "ma",
        "sigma2",
    )
    return fitted.withColumn("ahead", forecast_udf(model)).select(
        *fitted.columns, "ahead.*"
    )


def with_prediction_intervals(forecasts: DataFrame) -> DataFrame:
    """Replace ``std_error`` with normal prediction intervals around ``forecast``, such as ``lo80`` and ``hi80``."""
    bounds = {
        f"{side}{coverage}": F.col("forecast")
        + sign * NormalDist().inv_cdf(0.5 + coverage / 200) * F.col("std_error")
        for coverage in PREDICTION_INTERVAL_LEVELS
        for side, sign in (("lo", -1), ("hi", 1))
    }
    return forecasts.withColumns(bounds).drop("std_error")
