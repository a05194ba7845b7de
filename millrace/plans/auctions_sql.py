"""Independent DuckDB SQL reference implementations of the auction queries."""

_VALID_AUCTIONS_CTE = """
complete AS (
    SELECT * FROM auctions
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(close_price) AND isfinite(open_price) AND competitive IN (0, 1))"""

BAND_MATCHES_SQL = f"""
WITH {_VALID_AUCTIONS_CTE}
SELECT own.line_no, count(other.line_no) AS n_matches, max(other.line_no) AS last_match,
       avg(other.competitive) AS match_rate
FROM complete own LEFT JOIN complete other
    ON other.category = own.category AND other.currency = own.currency AND other.line_no < own.line_no
    AND abs(other.open_price - own.open_price) < 0.05 - 1e-9
GROUP BY own.line_no"""

_MERGED_LEVELS_CTE = f"""{_VALID_AUCTIONS_CTE},
cells AS (
    SELECT unnest(['category', 'currency', 'end_day', 'duration_days']) AS factor, unnest([1, 2, 3, 4]) AS factor_no,
           unnest([category, currency, end_day, duration_days::VARCHAR]) AS level,
           unnest([0, 0, 0, duration_days]) AS number, competitive
    FROM complete),
levels AS (
    SELECT factor, factor_no, level, count(*) AS n, sum(competitive) AS successes,
           row_number() OVER (PARTITION BY factor ORDER BY number, level) AS place
    FROM cells GROUP BY factor, factor_no, level, number),
parents AS (
    SELECT *, (SELECT max(b.place) FROM levels b WHERE b.factor = a.factor AND b.place < a.place
               AND 20 * abs(a.successes * b.n - b.successes * a.n) < a.n * b.n) AS parent
    FROM levels a),
merged AS (
    SELECT *, level AS merged_level FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.*, m.merged_level FROM parents p JOIN merged m ON p.factor = m.factor AND p.parent = m.place)"""

MERGED_LEVELS_SQL = f"""
WITH RECURSIVE {_MERGED_LEVELS_CTE}
SELECT factor, level, n, successes / n AS rate, merged_level FROM merged"""

DESIGN_MATRIX_SQL = f"""
WITH RECURSIVE {_MERGED_LEVELS_CTE},
recoded AS (
    SELECT line_no, coalesce(a.merged_level, category) AS category, coalesce(b.merged_level, currency) AS currency,
           coalesce(c.merged_level, end_day) AS end_day,
           coalesce(try_cast(d.merged_level AS INT), duration_days) AS duration_days
    FROM auctions
    LEFT JOIN merged a ON a.factor_no = 1 AND a.level = category
    LEFT JOIN merged b ON b.factor_no = 2 AND b.level = currency
    LEFT JOIN merged c ON c.factor_no = 3 AND c.level = end_day
    LEFT JOIN merged d ON d.factor_no = 4 AND d.level = duration_days::VARCHAR)
SELECT line_no, category, currency, end_day, duration_days,
       string_agg(IF([category, currency, end_day, duration_days::VARCHAR][factor_no] = level, '1', '0'),
                  '' ORDER BY factor_no, place) AS indicators
FROM recoded, merged WHERE parent IS NULL GROUP BY ALL"""

GRADIENT_DESCENT_SQL = """
WITH RECURSIVE points AS (
    SELECT category, open_price AS x, close_price AS y FROM auctions
    WHERE category IS NOT NULL AND isfinite(open_price) AND isfinite(close_price)),
descent AS (
    SELECT category, avg(x) AS mx, avg(y) AS my, avg(x * x) AS mxx, avg(x * y) AS mxy,
           0 AS step, 0::DOUBLE AS b, 0::DOUBLE AS m
    FROM points GROUP BY category
    UNION ALL
    SELECT category, mx, my, mxx, mxy, step + 1,
           b - 0.0001 * (-2 * (my - m * mx - b) + 0.15 * b * b),
           m - 0.0001 * (-2 * (mxy - m * mxx - b * mx) + 0.15 * m * m)
    FROM descent WHERE step < 2500),
fits AS (
    SELECT category, count(*) AS n, any_value(b) AS b, any_value(m) AS m, avg(y * y) AS start_mse,
           avg(pow(y - m * x - b, 2)) AS mse
    FROM points JOIN descent USING (category) WHERE step = 2500 GROUP BY category)
SELECT category, n, CASE WHEN isfinite(mse) THEN b END AS intercept, CASE WHEN isfinite(mse) THEN m END AS slope,
       start_mse, CASE WHEN isfinite(mse) THEN mse END AS final_mse
FROM fits"""
