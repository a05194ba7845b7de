"""Independent DuckDB SQL reference implementations of the time series queries."""

FILLED_SERIES_SQL = """
WITH known AS (
    SELECT series_id, t, arg_max(y, line_no) AS y
    FROM series_values WHERE kind = 'monthly' AND isfinite(y) GROUP BY ALL),
months AS (SELECT series_id, unnest(generate_series(min(t), max(t)))::INT AS t FROM known GROUP BY series_id)
SELECT m.series_id, m.t, CASE WHEN a.t = m.t THEN a.y ELSE a.y + (b.y - a.y) * (m.t - a.t) / (b.t - a.t) END AS y,
       a.t != m.t AS is_filled
FROM months m ASOF JOIN known a ON m.series_id = a.series_id AND m.t >= a.t
ASOF JOIN known b ON m.series_id = b.series_id AND m.t <= b.t"""

AUTOCORRELATION_SQL = f"""
WITH centred AS (
    SELECT series_id, t, CASE WHEN min(y) OVER whole < max(y) OVER whole THEN y - avg(y) OVER whole END AS e
    FROM ({FILLED_SERIES_SQL}) WINDOW whole AS (PARTITION BY series_id)),
squares AS (SELECT series_id, sum(e * e) AS total FROM centred GROUP BY series_id)
SELECT series_id, b.t - a.t AS lag_months, sum(a.e * b.e) / any_value(total) AS acf
FROM centred a JOIN centred b USING (series_id) JOIN squares USING (series_id)
WHERE b.t - a.t BETWEEN 1 AND 24 GROUP BY 1, 2"""

DIFFERENCED_SERIES_SQL = f"""
WITH once AS (SELECT *, y - lag(y) OVER (PARTITION BY series_id ORDER BY t) AS y1 FROM ({FILLED_SERIES_SQL})),
twice AS (SELECT *, y1 - lag(y1) OVER (PARTITION BY series_id ORDER BY t) AS y2 FROM once),
versions AS (
    SELECT *, v - avg(v) OVER whole AS e, count(*) OVER whole AS m, floor(3 * sqrt(count(*) OVER whole) / 13) AS lags
    FROM (SELECT series_id, t, unnest([0, 1, 2]) AS d, unnest([y, y1, y2]) AS v FROM twice)
    WHERE v IS NOT NULL WINDOW whole AS (PARTITION BY series_id, d)),
variances AS (
    SELECT series_id, d, sum(a.e * b.e * (1 - abs(a.t - b.t) / (a.lags + 1)) / a.m) AS variance
    FROM versions a JOIN versions b USING (series_id, d) WHERE abs(a.t - b.t) <= a.lags GROUP BY ALL),
passing AS (
    SELECT series_id, d
    FROM (SELECT *, sum(e) OVER (PARTITION BY series_id, d ORDER BY t) AS running FROM versions)
    JOIN variances USING (series_id, d) GROUP BY series_id, d, m, variance
    HAVING d = 2 OR max(v) - min(v) <= 1e-9 OR sum(running * running) / (m * m * variance) <= 0.463)
SELECT series_id, t, d, CASE WHEN abs(v) <= 1e-9 THEN 0 ELSE v END AS differenced
FROM versions JOIN (SELECT series_id, min(d) AS d FROM passing GROUP BY series_id) USING (series_id, d)"""

WHITE_NOISE_STATISTICS_SQL = f"""
WITH lagged AS (
    SELECT series_id, t, differenced AS y, lag(differenced) OVER in_time AS a, lag(differenced, 2) OVER in_time AS b
    FROM ({DIFFERENCED_SERIES_SQL})
    WINDOW in_time AS (PARTITION BY series_id ORDER BY t), whole AS (PARTITION BY series_id)
    QUALIFY b IS NOT NULL AND count(*) OVER whole >= 24 AND min(differenced) OVER whole < max(differenced) OVER whole),
fits AS (
    SELECT series_id, avg(y) AS my, avg(a) AS ma, avg(b) AS mb,
           IF(abs(corr(a, b)) < 1 - 1e-12, var_pop(a) * var_pop(b) - pow(covar_pop(a, b), 2), NULL) AS determinant,
           (covar_pop(y, a) * var_pop(b) - covar_pop(y, b) * covar_pop(a, b)) / determinant AS wa,
           (covar_pop(y, b) * var_pop(a) - covar_pop(y, a) * covar_pop(a, b)) / determinant AS wb
    FROM lagged GROUP BY series_id),
errors AS (SELECT series_id, t, y - my - wa * (a - ma) - wb * (b - mb) AS e FROM lagged JOIN fits USING (series_id))
SELECT series_id, count(*)::INT AS n_residuals, CASE WHEN avg(e * e) >= 1e-18 THEN sqrt(avg(e * e)) END AS rmse,
       sum(e * before) / (n_residuals * rmse * rmse) AS r1, n_residuals * r1 * r1 AS q_statistic
FROM (SELECT *, lag(e) OVER (PARTITION BY series_id ORDER BY t) AS before FROM errors) GROUP BY series_id"""
