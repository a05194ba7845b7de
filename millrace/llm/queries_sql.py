"""DuckDB SQL for the results, or parts of results, that can be expressed in SQL."""

REMAINING_WORDS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT DISTINCT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS later FROM windows),
covered AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
),
remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM covered WHERE NOT removed GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN remaining USING (doc_id)
"""

UNIGRAM_SCORES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        -- CRC-32 of the id's digits, one bit at a time.
        xor(4294967295, list_reduce(
            flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295
        )) % 7 = 2 AS held_out
    FROM documents
),
tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY row_no, doc_id, held_out
"""

SECRET_COUNTS_SQL = r"""
SELECT doc_id,
    len([value FOR value IN regexp_extract_all(
        text, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
    ) IF len(value) >= 8]) AS n_assign,
    len(regexp_extract_all(text, 'AKIA[A-Z0-9]{12,}')) AS n_access,
    len(regexp_extract_all(text, '[0-9a-f]{32,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), windows AS (
    SELECT lang, unnest([words[first:first + 2] FOR first IN range(1, len(words) + 1)]) AS words FROM worded
), counts AS MATERIALIZED (
    SELECT lang, words[:length] AS words, count(*) AS f
    FROM windows, range(1, 4) AS lengths(length) WHERE length <= len(windows.words) GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), held AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(candidates.words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut FROM candidates c
    WHERE NOT EXISTS (FROM held h WHERE h.lang = c.lang AND h.words = c.words AND 100 * h.a >= 50 * c.a)
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, one.f AS l, other.f AS r,
        (1000000 * a::HUGEINT * a // (one.f::HUGEINT * other.f))::BIGINT AS score
    FROM cuts c
    JOIN counts one ON one.lang = c.lang AND one.words = c.words[:cut]
    JOIN counts other ON other.lang = c.lang AND other.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
