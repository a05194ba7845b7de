import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators.series.calendar import get_latest_values
from millrace.operators.series.patterns import kernel_estimates
from millrace.plans import prices
from millrace.sources.tables import load
from tests.support import NAN, assert_rows, run_sql


@pytest.fixture(scope="module")
def odd(make_tables):
    """Build five price series: partly flat with a gap, missing training data, constant, short and regular."""
    rng = np.random.default_rng(0)
    stages = ["train1"] * 380 + ["train2"] * 20 + [None] + ["test"] * 19
    partly_flat = np.concatenate(
        [rng.normal(size=280), np.full(105, 0.1), rng.normal(size=32), [NAN, 1.0, 2.0]]
    )
    noise = rng.normal(size=420)
    series = [
        zip(stages, partly_flat),
        zip(["test"] * 365, noise),
        zip(stages, [0.3] * 420),
        zip(stages[-9:], partly_flat),
        zip(stages, noise),
    ]
    rows = [
        (i, "price", stage, t - 200, y)
        for i, ticks in enumerate(series)
        for t, (stage, y) in enumerate(ticks)
    ]
    rows += [(0, "price", "train2", 170, 5.0), (0, "price", "test", 171, None)]
    return make_tables(
        series_values=[(line_no, *row) for line_no, row in enumerate(rows)]
    )


def reference_estimates(tables, horizons=prices.HORIZONS):
    """Return the expected kernel estimates as (series_id, t, stage, y, pattern library size, *estimates) rows."""
    series, rows = collections.defaultdict(dict), []
    _, input_rows = run_sql(
        "FROM series_values WHERE kind = 'price' AND isfinite(y) ORDER BY line_no",
        tables,
    )
    for _, series_id, _, stage, t, y in input_rows:
        series[series_id][t] = stage, y
    for series_id, ticks in series.items():
        windows = {
            t: [ticks[s][1] for s in range(t - max(horizons), t) if s in ticks]
            for t in ticks
        }
        patterns = {
            t: np.array(window)
            for t, window in windows.items()
            if len(window) == max(horizons)
        }
        train_times = [t for t in patterns if ticks[t][0] == "train1"]
        train_patterns, outcomes = np.array([patterns[t] for t in train_times]), [
            ticks[t][1] for t in train_times
        ]
        for t, pattern in patterns.items():
            if ticks[t][0] in ("train2", "test"):
                estimates = [
                    (
                        weighted_mean(pattern[-h:], train_patterns[:, -h:], outcomes)
                        if train_times
                        else None
                    )
                    for h in horizons
                ]
                rows.append((series_id, t, *ticks[t], len(train_times), *estimates))
    return rows


def weighted_mean(pattern, train_patterns, outcomes):
    has_variance = (np.ptp(train_patterns, axis=1) > 0) & (np.ptp(pattern) > 0)
    covariances = (
        (train_patterns - train_patterns.mean(axis=1, keepdims=True))
        @ (pattern - pattern.mean())
        / len(pattern)
    )
    correlations = np.divide(
        covariances,
        train_patterns.std(axis=1) * pattern.std(),
        out=np.zeros(len(train_patterns)),
        where=has_variance,
    )
    return float(np.average(outcomes, weights=np.exp(2 * correlations)))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_estimates_weights_and_predictions_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    examples = reference_estimates(folder)
    assert_rows(
        prices.price_kernel_estimates(spark, folder),
        [(*row[:4], *row[5:]) for row in examples],
    )

    report, predictions = [], []
    for series_id in {row[0] for row in examples if row[4] >= 10}:
        train, test = (
            np.array(
                [
                    (row[1], row[3], 1, *row[5:])
                    for row in examples
                    if (row[0], row[2]) == (series_id, stage)
                ]
            )
            for stage in ("train2", "test")
        )
        if (
            min(len(train), len(test)) >= 10
            and np.linalg.matrix_rank(train[:, 2:]) == 4
        ):
            weights = np.linalg.lstsq(train[:, 2:], train[:, 1])[0]
            report.append(
                (
                    series_id,
                    len(train),
                    len(test),
                    *weights,
                    np.mean((test[:, 2:] @ weights - test[:, 1]) ** 2),
                )
            )
            predictions += [(series_id, int(t), y, x @ weights) for t, y, *x in test]
    assert report
    assert_rows(prices.price_change_model(spark, folder), report, 1e-7)
    assert_rows(prices.price_change_predictions(spark, folder), predictions, 1e-7)


def test_kernel_estimates_match_reference_with_small_blocks(
    spark, odd, many_partitions
):
    ticks = get_latest_values(
        load(spark, odd, "series_values").select(
            "series_id", "t", "stage", "y", "line_no"
        )
    )
    stage_filters = F.expr("stage = 'train1'"), F.expr("stage != 'train1'")
    assert_rows(
        kernel_estimates(ticks, *stage_filters, horizons=(4, 11), block_ticks=16),
        reference_estimates(odd, (4, 11)),
    )


def test_job_writes_a_prediction_for_every_test_example(spark, odd, tmp_path):
    prices.run_price_model(spark, f"{odd}/series_values.parquet", str(tmp_path))
    prediction_counts = (
        spark.read.parquet(str(tmp_path / "predictions.parquet"))
        .groupBy("series_id")
        .count()
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "report.parquet")).select(
            "series_id", "n_test"
        ),
        prediction_counts.collect(),
    )
