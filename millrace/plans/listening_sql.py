"""Independent DuckDB SQL reference implementations of the listening queries."""

CANONICAL_PLAYS_SQL = """
WITH aliases AS (
    SELECT item_id, arg_max(good_id, line_no) AS good_id FROM lookup_lines
    WHERE list_name = 'aliases' AND good_id IS NOT NULL GROUP BY item_id),
artists AS (
    SELECT item_id, arg_max(entry, line_no) AS artist_name FROM lookup_lines
    WHERE list_name = 'artists' AND entry IS NOT NULL GROUP BY item_id),
pairs AS (
    SELECT user_id, coalesce(good_id, artist_id) AS artist_id,
           sum(play_count)::BIGINT AS total_plays, count(*) AS n_lines
    FROM plays LEFT JOIN aliases ON artist_id = item_id WHERE artist_id IS NOT NULL AND play_count > 0 GROUP BY 1, 2)
SELECT pairs.*, artist_name FROM pairs LEFT JOIN artists ON artist_id = item_id"""

TOP_LISTENERS_SQL = f"""
WITH totals AS (
    SELECT user_id, sum(total_plays)::BIGINT AS total_plays, count(*) AS n_artists
    FROM ({CANONICAL_PLAYS_SQL}) GROUP BY user_id)
SELECT (row_number() OVER (ORDER BY total_plays DESC, user_id))::INT AS place, *, total_plays // n_artists AS mean_plays
FROM totals ORDER BY place LIMIT 3"""

MATRIX_EDGES_SQL = """
WITH entries AS (SELECT DISTINCT user_id, artist_id FROM plays WHERE artist_id IS NOT NULL),
numbered AS (
    SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS src_node,
           dense_rank() OVER (ORDER BY artist_id) - 1 + (SELECT count(DISTINCT user_id) FROM entries) AS dst_node, *
    FROM entries)
SELECT * FROM numbered UNION ALL SELECT dst_node, src_node, user_id, artist_id FROM numbered"""
