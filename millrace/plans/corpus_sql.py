"""Independent DuckDB SQL reference implementations of the corpus queries."""

TOKENIZED_POSTS_SQL = """
SELECT * EXCLUDE (body),
       list_transform(regexp_extract_all(body, '[^[:space:]]{3,}'), lambda piece: lower(piece)) AS tokens
FROM (SELECT DISTINCT * FROM posts) WHERE len(tokens) > 0"""

TAGGED_TOKENS_SQL = r"""
WITH pieces AS (
    SELECT post_id, generate_subscripts(parts, 1) AS position, string_split(unnest(parts), '/') AS halves
    FROM (SELECT DISTINCT post_id, regexp_extract_all(body, '[^[:space:]]+') AS parts FROM posts))
SELECT post_id, count(*)::INT AS n_tokens,
       string_agg(lower(halves[1]) || '/' || left(halves[2], 2), ' ' ORDER BY position) AS tokens
FROM pieces WHERE len(halves) = 2 AND regexp_full_match(left(halves[2], 2), '\pL+') GROUP BY post_id"""

TOKEN_CHUNKS_SQL = """
WITH tokens AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS position, unnest(parts) AS token
    FROM (SELECT doc_id, regexp_extract_all(text, '[^[:space:]]+') AS parts FROM documents))
SELECT doc_id, (position // 1000)::INT AS chunk_no, count(*)::INT AS n_tokens,
       string_agg(token, ' ' ORDER BY position) AS chunk
FROM tokens GROUP BY 1, 2"""

VOCABULARY_SQL = f"""
WITH counts AS (
    SELECT word, count(*) AS n_occurrences, count(DISTINCT post_id) AS n_posts
    FROM (SELECT post_id, unnest(tokens) AS word FROM ({TOKENIZED_POSTS_SQL})) GROUP BY word HAVING count(*) >= 5)
SELECT word, row_number() OVER (ORDER BY n_occurrences DESC, word) - 1 AS word_index, n_occurrences, n_posts
FROM counts"""
