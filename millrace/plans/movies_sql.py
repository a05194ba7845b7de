"""Independent DuckDB SQL reference implementations of the movie queries."""

CATALOG_SQL = """
SELECT item_id AS movie_id,
       arg_max(entry, line_no) FILTER (list_name = 'movies' AND entry IS NOT NULL) AS title,
       arg_max(entry, line_no) FILTER (list_name = 'directors' AND entry IS NOT NULL) AS director,
       coalesce(string_agg(entry, '|' ORDER BY line_no) FILTER (list_name = 'actors'), '') AS actors,
       coalesce(string_agg(entry, '|' ORDER BY line_no) FILTER (list_name = 'genres'), '') AS genres,
       count(entry) FILTER (list_name = 'actors') AS n_actors, count(entry) FILTER (list_name = 'genres') AS n_genres
FROM lookup_lines WHERE item_id IS NOT NULL GROUP BY item_id HAVING bool_or(list_name = 'movies')"""

POPULARITY_PRECISION_SQL = """
WITH train AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE split_name = 'train'),
test AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE split_name = 'test'),
users AS (SELECT user_id, count(*) AS n_heldout FROM test GROUP BY user_id),
scores AS (SELECT movie_id, count(*) AS score FROM train GROUP BY movie_id),
recommended AS (
    SELECT user_id, movie_id FROM (SELECT * FROM users, scores) ANTI JOIN train USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) <= n_heldout),
found AS (SELECT user_id, count(*) AS n FROM recommended JOIN test USING (user_id, movie_id) GROUP BY user_id)
SELECT user_id, n_heldout, coalesce(n, 0) AS hits, hits / n_heldout AS r_precision
FROM users LEFT JOIN found USING (user_id)"""
