"""Independent reference implementations of the sentiment queries in DuckDB SQL."""

from millrace.plans.corpus_sql import TOKENIZED_POSTS_SQL

HITS_PER_ROW_SQL = """
WITH lists AS (
    SELECT list(entry) FILTER (list_name = 'positive') AS positive,
           list(entry) FILTER (list_name = 'negative') AS negative
    FROM lookup_lines WHERE entry != '')
SELECT post_id, sent_at,
       coalesce(len(list_filter(string_split(body, ' '), lambda w: list_contains(positive, w))), 0) AS positive_hits,
       coalesce(len(list_filter(string_split(body, ' '), lambda w: list_contains(negative, w))), 0) AS negative_hits
FROM posts, lists"""

LEXICON_SCORES_SQL = (
    f"SELECT DISTINCT post_id, positive_hits, negative_hits FROM ({HITS_PER_ROW_SQL})"
)

_FEATURES_CTES = f"""
tokenized AS ({TOKENIZED_POSTS_SQL}),
train AS (SELECT * FROM tokenized WHERE split_name = 'train' AND polarity IN ('pos', 'neg')),
sizes AS (SELECT count(*) FILTER (polarity = 'pos') AS n_pos, count(*) FILTER (polarity = 'neg') AS n_neg FROM train),
counts AS (
    SELECT word, count(*) FILTER (polarity = 'pos') AS pos_posts, count(*) FILTER (polarity = 'neg') AS neg_posts
    FROM (SELECT polarity, unnest(list_distinct(tokens)) AS word FROM train) GROUP BY word),
features AS (
    SELECT counts.* FROM counts, sizes
    WHERE NOT EXISTS (FROM lookup_lines WHERE list_name = 'stop' AND entry = word)
      AND ((pos_posts > 0 AND pos_posts >= n_pos // 100) OR (neg_posts > 0 AND neg_posts >= n_neg // 100))
      AND (pos_posts >= 2 * neg_posts OR neg_posts >= 2 * pos_posts))"""

DISCRIMINATIVE_VOCABULARY_SQL = f"WITH {_FEATURES_CTES} SELECT * FROM features"

PRESENCE_FEATURES_SQL = f"""
WITH {_FEATURES_CTES},
numbered AS (SELECT word, row_number() OVER (ORDER BY word) - 1 AS number FROM features)
SELECT post_id, (SELECT count(*) FROM features)::INT AS n_features, count(number)::INT AS n_present,
       coalesce(string_agg(number::VARCHAR, ',' ORDER BY number), '') AS present
FROM tokenized LEFT JOIN numbered ON list_contains(tokens, word) GROUP BY post_id"""

CLASSIFIED_POSTS_SQL = f"""
WITH {_FEATURES_CTES},
scored AS (
    SELECT post_id, sent_at, split_name, polarity, ln(nullif(n_pos, 0)) - ln(nullif(n_neg, 0)) + coalesce(sum(
        CASE WHEN list_contains(tokens, word) THEN ln((pos_posts + 1) / (n_pos + 2)) - ln((neg_posts + 1) / (n_neg + 2))
             ELSE ln(1 - (pos_posts + 1) / (n_pos + 2)) - ln(1 - (neg_posts + 1) / (n_neg + 2)) END), 0) AS log_odds
    FROM tokenized, sizes LEFT JOIN features ON true GROUP BY post_id, sent_at, split_name, polarity, n_pos, n_neg)
SELECT *, CASE WHEN log_odds > 1e-9 THEN 'pos' WHEN log_odds <= 1e-9 THEN 'neg' END AS predicted FROM scored"""

BERNOULLI_SCORES_SQL = f"""
SELECT post_id, polarity, log_odds, predicted FROM ({CLASSIFIED_POSTS_SQL}) WHERE split_name = 'test'"""

GAUSSIAN_SCORES_SQL = """
WITH usable AS (
    SELECT * FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
cells AS (SELECT vec_id, label, generate_subscripts(embedding, 1) AS dim, unnest(embedding)::DOUBLE AS x FROM usable),
smoothing AS (
    SELECT 1e-9 * max(spread) AS epsilon
    FROM (SELECT var_pop(x) AS spread FROM cells WHERE label IS NOT NULL GROUP BY dim)),
classes AS (
    SELECT label AS class, dim, count(*) AS n, avg(x) AS mean, var_pop(x) + epsilon AS variance
    FROM cells, smoothing WHERE label IS NOT NULL AND epsilon > 0 GROUP BY label, dim, epsilon),
scores AS (
    SELECT vec_id, class, ln(n) - sum(ln(variance) + pow(x - mean, 2) / variance) / 2 AS score
    FROM cells JOIN classes USING (dim) GROUP BY vec_id, class, n),
best AS (
    SELECT vec_id, min(class) FILTER (score > top - 1e-9) AS predicted, 1 / sum(exp(score - top)) AS probability
    FROM (SELECT *, max(score) OVER (PARTITION BY vec_id) AS top FROM scores) GROUP BY vec_id)
SELECT vec_id, label, predicted, probability FROM usable LEFT JOIN best USING (vec_id)"""
