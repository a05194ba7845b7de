"""Batch reference queries in DuckDB SQL that define the expected final output of the streaming queries."""

from millrace.plans.sentiment_sql import CLASSIFIED_POSTS_SQL, HITS_PER_ROW_SQL

PUBLISHED_MESSAGES_SQL = """
SELECT post_id, sent_at, regexp_replace(body, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS message
FROM posts WHERE body IS NOT NULL"""

INTERVAL_HISTORY_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECONDS, sent_at) AS interval_start, count(*) AS n_posts,
       sum(positive_hits)::BIGINT AS positive_hits, sum(negative_hits)::BIGINT AS negative_hits
FROM ({HITS_PER_ROW_SQL}) WHERE sent_at IS NOT NULL GROUP BY 1"""

PREDICTION_COUNTS_SQL = f"""
SELECT date_trunc('minute', sent_at) AS minute_start,
       count(*) FILTER (predicted = 'pos') AS n_pos, count(*) FILTER (predicted = 'neg') AS n_neg
FROM ({CLASSIFIED_POSTS_SQL}) WHERE sent_at IS NOT NULL GROUP BY 1"""
