"""Seasonal adjustment, stationarity tests, model selection and forecasting for multiple monthly time series."""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.series import arma, calendar, diagnostics, transforms
from millrace.runtime import materialize
from millrace.sources.tables import load, read_table, write_tables

PERIOD = 12
AR_ORDERS = [(2, 0), (3, 0), (4, 0)]
MAX_ORDER = 5

_IS_NON_CONSTANT = "array_min(values) < array_max(values)"
_CAN_BE_MODELLED = f"size(values) >= {2 * PERIOD} AND {_IS_NON_CONSTANT}"


def build_monthly_series(
    raw_df: DataFrame, max_gap: int | None = calendar.MAX_GAP
) -> DataFrame:
    """Build monthly series from raw observations, keeping the latest revisions and filling gaps."""
    observations = raw_df.filter("kind = 'monthly'").select(
        "series_id", "t", "y", "line_no"
    )
    return calendar.fill_gaps(calendar.get_latest_values(observations), max_gap)


@dataclass(frozen=True)
class ForecastStudy:
    """Forecasting pipeline for monthly time series.

    Attributes:
        series: packed series with their ``seasonal`` and ``adjusted`` values, ``d``, and the differenced ``values``.
        candidates: all candidate models fitted to the differenced values.
    """

    series: DataFrame
    candidates: DataFrame

    @classmethod
    def of(
        cls, raw_df: DataFrame, max_gap: int | None = calendar.MAX_GAP
    ) -> ForecastStudy:
        """Seasonally adjust, difference and fit models to each non-constant series spanning at least three years."""
        eligible = calendar.pack_series(build_monthly_series(raw_df, max_gap)).filter(
            f"size(values) >= {3 * PERIOD} AND {_IS_NON_CONSTANT}"
        )
        adjusted = (
            transforms.decompose(eligible, PERIOD)
            .withColumn("values", F.col("adjusted"))
            .drop("trend")
        )
        series = materialize(transforms.difference_until_stationary(adjusted))
        return cls(
            series,
            materialize(
                arma.fit_candidates(
                    series.filter(_IS_NON_CONSTANT), arma.orders_up_to(MAX_ORDER)
                )
            ),
        )

    def forecasts(self, horizon: int = 2 * PERIOD) -> DataFrame:
        """Return forecasts and prediction intervals on the modelled scale, and ``y_forecast`` on the original scale."""
        forecast_df = arma.with_forecast(
            arma.with_best_model(self.series, self.candidates), horizon
        )
        last_value = "element_at(adjusted, -1)"
        previous_value = "element_at(adjusted, -2)"
        first_diffs_expr = f"IF(d = 2, {_cumulative_sum_expr('forecast', f'{last_value} - {previous_value}')}, forecast)"
        levels_expr = f"IF(d > 0, {_cumulative_sum_expr('slopes', last_value)}, slopes)"
        reseasonalized_expr = f"transform({levels_expr}, (y, i) -> y + element_at(seasonal, i % {PERIOD} - {PERIOD}))"
        restored = forecast_df.withColumn(
            "slopes", F.expr(first_diffs_expr)
        ).withColumns(
            {
                "restored": F.expr(reseasonalized_expr),
                "last_t": F.col("last_t") + horizon,
            }
        )
        unpacked = calendar.unpack_series(
            restored,
            "d",
            "p",
            "q",
            forecast="forecast",
            std_error="std_errors",
            y_forecast="restored",
        )
        with_intervals = arma.with_prediction_intervals(unpacked)
        return with_intervals.select(
            *(name for name in with_intervals.columns if name != "y_forecast"),
            "y_forecast",
        )

    def _stages(self) -> dict[str, DataFrame]:
        return {
            "adjusted": self.series.selectExpr(
                "series_id", "last_t", "adjusted AS values"
            ),
            "differenced": self.series.select("series_id", "last_t", "values"),
        }

    def autocorrelations(self) -> DataFrame:
        """Return autocorrelations of the adjusted, differenced and residual series, labelled by ``stage``."""
        residuals = arma.with_best_model(self.series, self.candidates).withColumn(
            "values", F.col("residuals")
        )
        by_stage = (
            diagnostics.autocorrelations(
                calendar.unpack_series(series, y="values")
            ).withColumn("stage", F.lit(stage))
            for stage, series in (self._stages() | {"residuals": residuals}).items()
        )
        return functools.reduce(DataFrame.union, by_stage)

    def diagnostics(self) -> DataFrame:
        """Return one row of model diagnostics per series.

        Includes the Box-Cox exponent, unit-root tests before and after differencing, the AICc of the selected
        model and the baseline AR models, and a white-noise test of the selected model's residuals.
        """
        modelled = arma.with_best_model(self.series, self.candidates)
        unit_root_results = [
            diagnostics.unit_root_test(series).selectExpr(
                "series_id",
                f"statistic AS {stage}_adf_statistic",
                f"p_value AS {stage}_adf_p",
            )
            for stage, series in self._stages().items()
        ]
        metric_dfs = [
            transforms.with_box_cox_exponent(self._stages()["adjusted"], PERIOD).select(
                "series_id", "exponent"
            ),
            *unit_root_results,
            self.candidates.groupBy("series_id").agg(
                *(
                    F.expr(f"max(IF(p = {p} AND q = {q}, aicc, NULL)) AS ar{p}_aicc")
                    for p, q in AR_ORDERS
                )
            ),
            diagnostics.white_noise_test(
                calendar.unpack_series(modelled, y="residuals")
            ).selectExpr(
                "series_id", "q_statistic AS residual_q", "p_value AS residual_p"
            ),
        ]
        report = modelled.select("series_id", "d", "p", "q", "aicc")
        # Each input has one row per series, so union and aggregate. Joining them all would make each task
        # hold the sort buffers for every input at once.
        for metric_df in metric_dfs:
            report = report.unionByName(
                metric_df.filter("series_id IS NOT NULL"), allowMissingColumns=True
            )
        return report.groupBy("series_id").agg(
            *(F.max(name).alias(name) for name in report.columns[1:])
        )


def _cumulative_sum_expr(array: str, start: str) -> str:
    """Build a cumulative-sum SQL expression that inverts first differencing, given the preceding value ``start``."""
    sums = f"aggregate({array}, array({start}), (sums, step) -> array_append(sums, element_at(sums, -1) + step))"
    return f"slice({sums}, 2, size({array}))"


def _load_packed_series(spark: SparkSession, tables: str) -> DataFrame:
    return calendar.pack_series(monthly_series_filled(spark, tables))


def _load_stationary_series(spark: SparkSession, tables: str) -> DataFrame:
    """Load and difference the series, keeping those that are non-constant and long enough to model."""
    return materialize(
        transforms.difference_until_stationary(_load_packed_series(spark, tables))
    ).filter(_CAN_BE_MODELLED)


def monthly_series_filled(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly observations with gaps filled and late revisions applied."""
    return build_monthly_series(load(spark, tables, "series_values"))


def seasonal_decomposition(spark: SparkSession, tables: str) -> DataFrame:
    """Return seasonal, trend and remainder components and adjusted values for each series longer than two years."""
    decomposed = transforms.decompose(_load_packed_series(spark, tables), PERIOD)
    components = calendar.unpack_series(
        decomposed, y="values", seasonal="seasonal", trend="trend"
    )
    return components.selectExpr(
        "*", "y - seasonal - trend AS remainder", "y - seasonal AS adjusted"
    )


def series_boxcox(spark: SparkSession, tables: str) -> DataFrame:
    """Apply a variance-stabilizing Box-Cox transform to each series."""
    unpacked = calendar.unpack_series(
        transforms.with_box_cox_exponent(_load_packed_series(spark, tables), PERIOD),
        "exponent",
        y="values",
    )
    return unpacked.select(
        "series_id",
        "t",
        "y",
        "exponent",
        transforms.box_cox("y", "exponent").alias("transformed"),
    )


def series_autocorrelation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute autocorrelations for each series at lags of up to 24 months."""
    by_lag = diagnostics.autocorrelations(
        monthly_series_filled(spark, tables), 2 * PERIOD
    )
    return by_lag.withColumnRenamed("lag", "lag_months")


def series_unit_root_test(spark: SparkSession, tables: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series spanning at least two years."""
    return diagnostics.unit_root_test(
        _load_packed_series(spark, tables).filter(F.size("values") >= 2 * PERIOD)
    )


def series_differenced(spark: SparkSession, tables: str) -> DataFrame:
    """Difference each series until it is stationary, at most twice."""
    return calendar.unpack_series(
        transforms.difference_until_stationary(_load_packed_series(spark, tables)),
        "d",
        differenced="values",
    )


def ar_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Fit AR(2), AR(3) and AR(4) models to each differenced series and flag the best by AICc."""
    fits = arma.fit_candidates(_load_stationary_series(spark, tables), AR_ORDERS)
    return fits.selectExpr(
        "series_id",
        "p",
        "n",
        "process_mean",
        "ar AS coefficients",
        "sigma2",
        "log_likelihood",
        "aicc",
        "is_best",
    )


def arima_order_search(spark: SparkSession, tables: str) -> DataFrame:
    """Select the lowest-AICc non-seasonal ARIMA model with ``p + q <= 5`` for each series."""
    series = _load_stationary_series(spark, tables)
    best_models = (
        arma.fit_candidates(series, arma.orders_up_to(MAX_ORDER))
        .filter("is_best")
        .join(series, "series_id")
    )
    return best_models.select(
        "series_id",
        "n",
        "d",
        "p",
        "q",
        "process_mean",
        "ar",
        "ma",
        "sigma2",
        "log_likelihood",
        "aicc",
    )


def residual_white_noise_test(spark: SparkSession, tables: str) -> DataFrame:
    """Run a white-noise test on the AR(2) residuals of each differenced series."""
    series = calendar.unpack_series(_load_stationary_series(spark, tables), y="values")
    return diagnostics.white_noise_test(diagnostics.autoregression_residuals(series, 2))


def seasonal_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast two years ahead with 80% and 95% prediction intervals for each series spanning at least three years."""
    return ForecastStudy.of(load(spark, tables, "series_values")).forecasts()


def forecast_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Return diagnostic test results and model comparisons for each forecasted series."""
    return ForecastStudy.of(load(spark, tables, "series_values")).diagnostics()


def run_forecasts(
    spark: SparkSession,
    source: str,
    output: str,
    horizon: int = 2 * PERIOD,
    max_gap: int = calendar.MAX_GAP,
) -> None:
    """Forecast the monthly series in an observations table and write the forecasts and their diagnostics."""
    study = ForecastStudy.of(read_table(spark, source), max_gap)
    write_tables(
        output,
        forecasts=study.forecasts(horizon),
        diagnostics=study.diagnostics(),
        autocorrelations=study.autocorrelations(),
        candidates=study.candidates,
    )
