"""Predict each asset's next price change from similar historical patterns at three horizons.

Each asset's ticks are split into three stages: ``train1`` provides the reference patterns, ``train2`` is used to
fit a linear ensemble of the three per-horizon estimates, and ``test`` is used to evaluate the ensemble.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import attach
from millrace.operators.models.evaluation import mean_squared_error
from millrace.operators.models.linear import fit_least_squares, linear_prediction
from millrace.operators.series.calendar import get_latest_values
from millrace.operators.series.patterns import kernel_estimates
from millrace.runtime import materialize
from millrace.sources.tables import load, read_table, write_tables

HORIZONS = (90, 180, 360)
ESTIMATE_COLUMNS = [f"estimate_{horizon}" for horizon in HORIZONS]
MIN_EXAMPLES = 10


def compute_price_estimates(raw_df: DataFrame) -> DataFrame:
    """Compute a kernel estimate per horizon for the ``train2`` and ``test`` examples in the raw observations."""
    ticks = get_latest_values(
        raw_df.filter("kind = 'price'").select(
            "series_id", "t", "stage", "y", "line_no"
        )
    )
    return kernel_estimates(
        ticks,
        F.expr("stage = 'train1'"),
        F.expr("stage IN ('train2', 'test')"),
        HORIZONS,
    )


@dataclass(frozen=True)
class PriceModel:
    """Scored test examples and ``weights`` for each asset with enough examples and a unique least-squares solution."""

    tested: DataFrame

    @classmethod
    def fit(cls, raw_df: DataFrame) -> PriceModel:
        """Fit ensemble weights for each asset's three estimates by least squares on its ``train2`` examples."""
        examples = materialize(
            compute_price_estimates(raw_df).filter(F.col("n_library") >= MIN_EXAMPLES)
        )
        test_df = examples.filter("stage = 'test'")
        fits = fit_least_squares(
            examples.filter("stage = 'train2'"), ESTIMATE_COLUMNS, "y", ["series_id"]
        )
        fits_with_counts = fits.join(
            test_df.groupBy("series_id").agg(F.count("*").alias("n_test")), "series_id"
        )
        valid_fits = fits_with_counts.withColumnRenamed("n", "n_fit").filter(
            f"weights IS NOT NULL AND least(n_fit, n_test) >= {MIN_EXAMPLES}"
        )
        return cls(
            attach(test_df, valid_fits, "series_id").withColumn(
                "predicted", linear_prediction(ESTIMATE_COLUMNS)
            )
        )

    def predictions(self) -> DataFrame:
        """Return the ``actual`` and ``predicted`` price change for each test example."""
        return self.tested.selectExpr("series_id", "t", "y AS actual", "predicted")

    def report(self) -> DataFrame:
        """Return the example counts, intercept, per-horizon weights and test MSE for each asset."""
        weights = (
            F.col("weights")[i].alias(f"w{horizon}")
            for i, horizon in enumerate([0, *HORIZONS])
        )
        by_asset = self.tested.groupBy("series_id", "n_fit", "n_test", *weights)
        return by_asset.agg(mean_squared_error("y", "predicted").alias("mse"))


def price_kernel_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each price change as a similarity-weighted mean over the asset's historical patterns."""
    return compute_price_estimates(load(spark, tables, "series_values")).drop(
        "n_library"
    )


def price_change_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ensemble weights and test MSE for each asset."""
    return PriceModel.fit(load(spark, tables, "series_values")).report()


def price_change_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the actual and predicted price change for each test tick."""
    return PriceModel.fit(load(spark, tables, "series_values")).predictions()


def run_price_model(spark: SparkSession, source: str, output: str) -> None:
    """Fit the price model on a table of observations, and write its weights, errors and test predictions."""
    model = PriceModel.fit(read_table(spark, source))
    write_tables(output, report=model.report(), predictions=model.predictions())
