import math

import numpy as np
import pytest

from millrace.operators.series import arma
from millrace.plans import forecasting, forecasting_sql
from millrace.runtime import create_local_df
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    get_test_id,
    get_executed_plan,
    run_sql,
)

QUERIES = [
    (forecasting.monthly_series_filled, forecasting_sql.FILLED_SERIES_SQL),
    (forecasting.series_autocorrelation, forecasting_sql.AUTOCORRELATION_SQL),
    (forecasting.series_differenced, forecasting_sql.DIFFERENCED_SERIES_SQL),
]
LINEAR = 1
ALTERNATING = 2
SEASONAL = 3
ACCELERATING = 4
SEASONAL_COMPONENT = 10 * np.sin(np.arange(200) * np.pi / 6)


@pytest.fixture(scope="module")
def odd(make_tables):
    noise = np.random.default_rng(0).normal(size=(3, 101))
    series = [
        [0.1] * 40,
        [3 + 0.1 * t for t in range(48)],
        [1.0, -1.0] * 20,
        100 + 0.5 * np.arange(101) + SEASONAL_COMPONENT[:101] + 0.1 * noise[0],
        np.arange(101) ** 2 + np.cumsum(np.cumsum(0.01 * noise[1])),
        noise[2, :24] - 5,
        [1.0, 2.0, 3.0, 4.0, 5.0],
        [None, 1.0, NAN, INF, 7.0, None],
        [2.0],
        [None],
    ]
    rows = [
        (i, "monthly", None, t - 3, y)
        for i, values in enumerate(series)
        for t, y in enumerate(values)
    ]
    rows += [
        (6, "monthly", None, -3, None),
        (7, "monthly", None, 1, 4.0),
        (6, "price", None, 9, 1.0),
    ]
    return make_tables(
        series_values=[(line_no, *row) for line_no, row in enumerate(rows)]
    )


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_series(sql, column, tables):
    rows = run_sql(
        f"SELECT series_id, list({column} ORDER BY t) FROM ({sql}) GROUP BY 1", tables
    )[1]
    return {series_id: np.array(values) for series_id, values in rows}


def load_filled_series(tables):
    return query_series(forecasting_sql.FILLED_SERIES_SQL, "y", tables)


def differenced(tables):
    series = query_series(forecasting_sql.DIFFERENCED_SERIES_SQL, "differenced", tables)
    return {
        series_id: values
        for series_id, values in series.items()
        if len(values) >= 24 and np.ptp(values) > 0
    }


def group_by_series(df):
    return dict(iter(df.toPandas().sort_values("t").groupby("series_id")))


def loess(y, span, degree, points):
    fitted, x = [], np.arange(len(y))
    for point in points:
        distances = np.abs(x - point)
        bandwidth = (
            np.sort(distances)[min(span, len(y)) - 1] + max(span - len(y), 0) // 2
        )
        fitted.append(
            np.polyfit(
                x - point,
                y,
                degree,
                w=np.clip(1 - (distances / bandwidth) ** 3, 0, 1) ** 1.5,
            )[-1]
        )
    return np.array(fitted)


def reference_stl(y):
    n, trend = len(y), 0
    for _ in range(2):
        cycle = np.zeros(n + 24)
        for month in range(12):
            subseries = (y - trend)[month::12]
            cycle[month::12] = loess(
                subseries, 10 * n + 1, 0, range(-1, len(subseries) + 1)
            )
        low_pass = cycle
        for width in 12, 12, 3:
            low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
        seasonal = cycle[12:-12] - loess(low_pass, 13, 1, range(n))
        trend = loess(y - seasonal, 19, 1, range(n))
    return np.array([seasonal[t % 12 :: 12].mean() for t in range(n)]), trend


def covariance_matrix(ar, ma, size):
    """Return the ARMA covariance matrix for unit-variance innovations by solving the autocovariance equations."""
    ma, num_lags = [1, *ma], max(len(ar), len(ma)) + 1
    psi_weights = []
    for k, theta in enumerate(ma):
        psi_weights.append(
            theta + sum(a * psi_weights[k - i] for i, a in enumerate(ar, 1) if i <= k)
        )
    system = np.eye(num_lags)
    for k in range(num_lags):
        for i, a in enumerate(ar, 1):
            system[k, abs(k - i)] -= a
    gamma = list(
        np.linalg.solve(
            system,
            [
                sum(m * psi for m, psi in zip(ma[k:], psi_weights))
                for k in range(num_lags)
            ],
        )
    )
    while len(gamma) < size:
        gamma.append(sum(a * gamma[-i] for i, a in enumerate(ar, 1)))
    return np.array(gamma)[np.abs(np.subtract.outer(range(size), range(size)))]


def log_density(values, mean, sigma2, ar, ma=()):
    covariance = sigma2 * covariance_matrix(ar, ma, len(values))
    centred = values - mean
    return -0.5 * (
        np.linalg.slogdet(2 * np.pi * covariance)[1]
        + centred @ np.linalg.solve(covariance, centred)
    )


@pytest.mark.parametrize("query, sql", QUERIES, ids=get_test_id)
def test_query_matches_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


def test_white_noise_test_matches_sql(spark, folder):
    result = forecasting.residual_white_noise_test(spark, folder)
    assert_matches_sql(
        result.drop("p_value"), forecasting_sql.WHITE_NOISE_STATISTICS_SQL, folder
    )
    for *_, q, p in result.collect():
        assert (
            p is None if q is None else p == pytest.approx(math.erfc(math.sqrt(q / 2)))
        )


def test_decomposition_matches_reference_stl(spark, folder):
    actual = group_by_series(forecasting.seasonal_decomposition(spark, folder))
    assert set(actual) == {
        series_id for series_id, y in load_filled_series(folder).items() if len(y) > 24
    }
    for rows in actual.values():
        y = rows.y.to_numpy()
        assert np.allclose(
            [rows.seasonal, rows.trend],
            reference_stl(y),
            rtol=0,
            atol=1e-4 * y.std() + 1e-9,
        )
        assert np.allclose(rows.seasonal + rows.trend + rows.remainder, y)
        assert np.allclose(rows.adjusted + rows.seasonal, y)


def test_box_cox_exponent_minimises_guerrero_criterion(spark, folder):
    actual = group_by_series(forecasting.series_boxcox(spark, folder))
    grid = np.linspace(-1, 2, 3001)
    for series_id, y in load_filled_series(folder).items():
        [exponent] = actual[series_id].exponent.unique()
        if len(y) <= 24 or y.min() <= 0 or np.ptp(y) == 0:
            assert exponent == 1
        else:
            years = y[len(y) % 12 :].reshape(-1, 12)
            ratios = years.std(axis=1, ddof=1) / years.mean(axis=1) ** (
                1 - grid[:, None]
            )
            assert exponent == pytest.approx(
                grid[np.argmin(ratios.std(axis=1) / ratios.mean(axis=1))], abs=0.01
            )
        positive = np.where(y > 0, y, np.nan)
        expected = (positive**exponent - 1) / exponent if exponent else np.log(positive)
        assert np.allclose(actual[series_id].transformed, expected, equal_nan=True)


def test_unit_root_statistic_matches_ols_regression(spark, folder):
    series = load_filled_series(folder)
    rows = forecasting.series_unit_root_test(spark, folder).collect()
    assert {row.series_id for row in rows} == {
        series_id for series_id, y in series.items() if len(y) >= 24
    }
    for series_id, n, lags, statistic, p_value in rows:
        y = series[series_id]
        assert n == len(y) and lags**3 <= n - 1 < (lags + 1) ** 3
        x = np.array(
            [
                [y[t - 1], 1, t, *(y[t - j] - y[t - j - 1] for j in range(1, lags + 1))]
                for t in range(lags + 1, n)
            ]
        )
        coefficients, rss, rank, _ = np.linalg.lstsq(x, np.diff(y)[lags:])
        if rank < x.shape[1]:
            assert statistic is None and p_value is None
        else:
            std_error = np.sqrt(rss[0] / (len(x) - rank)) * np.linalg.norm(
                np.linalg.pinv(x)[0]
            )
            assert (
                statistic == pytest.approx(coefficients[0] / std_error, rel=1e-6)
                and 0.01 <= p_value <= 0.99
            )
            assert (p_value < 0.05 or statistic > -3.6) and (
                p_value > 0.05 or statistic < -3.41
            )


def test_ar_fits_maximise_exact_likelihood(spark, small):
    series = differenced(small)
    fits = forecasting.ar_model_comparison(spark, small).toPandas()
    assert sorted(zip(fits.series_id, fits.p)) == [
        (series_id, p) for series_id in sorted(series) for p in (2, 3, 4)
    ]
    assert (
        fits.is_best == (fits.aicc == fits.groupby("series_id").aicc.transform("min"))
    ).all()
    for fit in fits.itertuples():
        params, k = (
            np.array([fit.process_mean, fit.sigma2, *fit.coefficients]),
            fit.p + 2,
        )
        assert fit.aicc == pytest.approx(
            -2 * fit.log_likelihood + 2 * k + 2 * k * (k + 1) / (fit.n - k - 1)
        )
        steps = 0.005 * np.diag([math.sqrt(fit.sigma2), fit.sigma2, *[1] * fit.p])
        fitted_loglik, *perturbed_logliks = (
            log_density(series[fit.series_id], m, s, ar)
            for m, s, *ar in [params, *(params + steps), *(params - steps)]
        )
        assert (
            fit.log_likelihood == pytest.approx(fitted_loglik)
            and max(perturbed_logliks) < fitted_loglik + 1e-3
        )


def test_ar_fits_are_null_for_deterministic_series(spark, odd):
    fits = (
        forecasting.ar_model_comparison(spark, odd)
        .where(f"series_id = {ALTERNATING}")
        .collect()
    )
    assert [fit[3:] for fit in fits] == [(None, None, None, None, None, False)] * 3


def test_selected_models_are_valid_and_no_worse_than_ar_baseline(spark, folder):
    series = differenced(folder)
    selected_fits = forecasting.arima_order_search(spark, folder).collect()
    baseline_aicc = (
        forecasting.ar_model_comparison(spark, folder)
        .toPandas()
        .groupby("series_id")
        .aicc.min()
        .fillna(INF)
    )
    assert sorted(fit.series_id for fit in selected_fits) == sorted(series)
    for fit in selected_fits:
        assert (len(fit.ar), len(fit.ma)) == (
            fit.p,
            fit.q,
        ) and fit.aicc <= baseline_aicc[fit.series_id] + 0.01
        assert all(
            abs(root) < 1
            for root in [*np.roots([1, *-np.array(fit.ar)]), *np.roots([1, *fit.ma])]
        )
        expected_loglik = log_density(
            series[fit.series_id], fit.process_mean, fit.sigma2, fit.ar, fit.ma
        )
        # The differenced linear series varies only by rounding error, below the precision of the returned mean.
        assert fit.series_id == LINEAR or fit.log_likelihood == pytest.approx(
            expected_loglik, abs=1e-3
        )


def test_recovers_simulated_arma_model_and_forecasts_conditional_mean(spark):
    innovations = np.random.default_rng(1).normal(size=1001)
    values = [0.0]
    for t in range(1, 1001):
        values.append(0.7 * values[-1] + innovations[t] + 0.4 * innovations[t - 1])
    values = np.array(values) + 50
    df = create_local_df(spark, [(1, values)], "series_id long, values array<double>")
    fit = arma.with_forecast(
        arma.with_best_model(df, arma.fit_candidates(df, arma.orders_up_to(2))), 5
    ).first()
    assert [fit.process_mean, *fit.ar, *fit.ma, fit.sigma2] == pytest.approx(
        [50, 0.7, 0.4, 1], abs=0.08, rel=0.01
    )

    joint_cov = fit.sigma2 * covariance_matrix(fit.ar, fit.ma, len(values) + 5)
    gain = np.linalg.solve(joint_cov[:-5, :-5], joint_cov[:-5, -5:]).T
    assert np.allclose(
        fit.forecast, fit.process_mean + gain @ (values - fit.process_mean)
    )
    assert np.allclose(
        np.square(fit.std_errors),
        np.diag(joint_cov[-5:, -5:] - gain @ joint_cov[:-5, -5:]),
    )


def test_forecasts_have_widening_intervals_and_are_back_transformed(spark, folder):
    series = load_filled_series(folder)
    forecasts = group_by_series(forecasting.seasonal_forecast(spark, folder))
    assert set(forecasts) == {
        series_id for series_id, y in series.items() if len(y) >= 36 and np.ptp(y)
    }
    time_indices = query_series(forecasting_sql.FILLED_SERIES_SQL, "t", folder)
    for series_id, rows in forecasts.items():
        assert (
            list(rows.t) == list(time_indices[series_id][-1] + np.arange(1, 25))
            and np.isfinite(rows.to_numpy(float)).all()
        )
        assert np.allclose(rows.lo80 + rows.hi80, 2 * rows.forecast) and np.all(
            np.diff(rows.hi95 - rows.lo95) > -1e-9
        )
        assert np.allclose(
            rows.hi95 - rows.lo95, 1.529 * (rows.hi80 - rows.lo80), rtol=1e-3
        )
        y = series[series_id]
        seasonal = np.resize(reference_stl(y)[0][:12], len(y) + 24)
        extended_diffs = np.diff(
            np.concatenate([y, rows.y_forecast]) - seasonal, rows.d.iloc[0]
        )
        assert np.allclose(
            extended_diffs[-24:], rows.forecast, rtol=0, atol=1e-3 * y.std()
        )


def test_job_forecasts_synthetic_series_and_writes_diagnostics(spark, odd, tmp_path):
    forecasting.run_forecasts(spark, f"{odd}/series_values.parquet", str(tmp_path))
    forecasts = group_by_series(spark.read.parquet(str(tmp_path / "forecasts.parquet")))
    assert np.allclose(
        forecasts[SEASONAL].y_forecast,
        100 + 0.5 * np.arange(101, 125) + SEASONAL_COMPONENT[101:125],
        atol=0.5,
    )
    assert set(forecasts[ACCELERATING].d) == {2}
    assert np.allclose(
        forecasts[ACCELERATING].y_forecast, np.arange(101, 125) ** 2, rtol=0.01
    )

    report = {
        row.series_id: row
        for row in spark.read.parquet(str(tmp_path / "diagnostics.parquet")).collect()
    }
    assert set(report) == set(forecasts) and report[SEASONAL].residual_p > 0.01
    assert report[SEASONAL].aicc <= min(
        report[SEASONAL][f"ar{p}_aicc"] for p in (2, 3, 4)
    )
    assert report[ACCELERATING].differenced_adf_p == 0.01
    assert spark.read.parquet(
        str(tmp_path / "autocorrelations.parquet")
    ).count() == 3 * 24 * len(forecasts)


def test_diagnostics_are_combined_without_joins(spark, many_partitions):
    values = np.random.default_rng(1).normal(size=40).tolist()
    schema = "series_id long, last_t int, d int, adjusted array<double>, values array<double>"
    series = create_local_df(spark, [(1, 39, 0, values, values)], schema)
    report = forecasting.ForecastStudy(
        series, arma.fit_candidates(series, [(2, 0)])
    ).diagnostics()
    assert "Join" not in get_executed_plan(report).split("Union")[0]
    [row] = report.collect()
    assert (
        row.aicc == row.ar2_aicc and row.ar3_aicc is None and 0 <= row.residual_p <= 1
    )
