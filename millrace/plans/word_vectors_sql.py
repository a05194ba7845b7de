"""Brute-force DuckDB SQL versions of the word-vector queries, scoring every word for every question."""

_INPUT_CTES = r"""
fields AS (SELECT list_name, line_no, entry, regexp_extract_all(entry, '[^[:space:]]+') AS parts FROM lookup_lines),
parsed AS (
    SELECT line_no, parts[1] AS word, list_transform(parts[2:], lambda x: try_cast(x AS DOUBLE)) AS vector
    FROM fields WHERE list_name = 'vectors' AND len(parts) = 33),
raw AS (
    SELECT word, arg_max(vector, line_no) AS vector FROM parsed
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = 32 AND len(list_filter(vector, lambda x: x != 0)) > 0
    GROUP BY word),
counts AS (
    SELECT parts[1] AS word, arg_max(try_cast(parts[2] AS BIGINT), line_no) AS n_occurrences
    FROM fields WHERE list_name = 'counts' AND len(parts) = 2 AND regexp_full_match(parts[2], '[+-]?\d+') GROUP BY 1),
measured AS (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM raw LEFT JOIN counts USING (word)),
words AS (SELECT *, list_transform(vector, lambda x: x / norm) AS unit FROM measured),
questions AS (
    SELECT line_no, list_transform(parts, lambda part: lower(part)) AS asked
    FROM fields WHERE list_name = 'analogies' AND len(parts) = 4 AND NOT starts_with(entry, ': '))"""

_COSADD_SCORE = "list_cosine_similarity(w.unit, list_transform(range(1, 33), lambda i: b.unit[i] + c.unit[i] - a.unit[i]))"
_COSMUL_SCORE = """(1 + list_dot_product(w.unit, b.unit)) / 2 * (1 + list_dot_product(w.unit, c.unit)) / 2
    / ((1 + list_dot_product(w.unit, a.unit)) / 2 + 0.000001)"""


def _build_completions_sql(vocab_table: str, score_expr: str, top_k: int) -> str:
    return f"""
    SELECT line_no, (row_number() OVER (PARTITION BY line_no ORDER BY round(score, 12) DESC, word))::INT AS place,
           word, score
    FROM (SELECT line_no, w.word, {score_expr} AS score
          FROM questions JOIN {vocab_table} a ON a.word = asked[1] JOIN {vocab_table} b ON b.word = asked[2]
          JOIN {vocab_table} c ON c.word = asked[3] JOIN {vocab_table} w ON w.word NOT IN (a.word, b.word, c.word))
    QUALIFY place <= {top_k}"""


IMPORTED_VECTORS_SQL = f"""
WITH {_INPUT_CTES}
SELECT word, n_occurrences, norm, unit[1] AS unit_first, unit[-1] AS unit_last FROM words"""

EXPORTED_LINES_SQL = f"""
WITH {_INPUT_CTES}
SELECT 0::BIGINT AS line_index, count(*) || ' 32' AS line FROM words
UNION ALL
SELECT row_number() OVER (ORDER BY n_occurrences DESC NULLS LAST, word),
       word || ' ' || array_to_string(list_transform(vector, lambda x: printf('%.6f', round(x, 6) + 0.0)), ' ')
FROM words"""

SIMILARITIES_SQL = f"""
WITH {_INPUT_CTES},
sums AS (
    SELECT line_no, list_count([a.word, b.word, c.word, d.word])::INT AS n_known,
           list_dot_product(a.unit, b.unit) AS pair_cosine,
           list_transform(range(1, 33), lambda i: coalesce(a.vector[i] + b.vector[i], 0)) AS ab,
           list_transform(range(1, 33), lambda i: coalesce(c.vector[i] + d.vector[i], 0)) AS cd
    FROM questions LEFT JOIN words a ON a.word = asked[1] LEFT JOIN words b ON b.word = asked[2]
    LEFT JOIN words c ON c.word = asked[3] LEFT JOIN words d ON d.word = asked[4])
SELECT line_no, n_known, pair_cosine,
       list_dot_product(ab, cd) / nullif(sqrt(list_dot_product(ab, ab) * list_dot_product(cd, cd)), 0) AS set_cosine
FROM sums"""

MOST_SIMILAR_SQL = (
    f"WITH {_INPUT_CTES} {_build_completions_sql('words', _COSADD_SCORE, 10)}"
)

MOST_SIMILAR_COSMUL_SQL = (
    f"WITH {_INPUT_CTES} {_build_completions_sql('words', _COSMUL_SCORE, 10)}"
)

WEIGHTED_SEARCH_SQL = f"""
WITH {_INPUT_CTES},
terms AS (
    SELECT line_no, lower(unnest(parts)) AS word, unnest(range(1, len(parts) + 1)) AS number, len(parts) AS n_terms
    FROM fields WHERE list_name = 'analogies' AND NOT starts_with(entry, ': ')),
components AS (
    SELECT line_no, i, sum(IF(number = 1, -1, 1 / number) * IF(number = n_terms, vector[i], unit[i])) AS total
    FROM terms JOIN words USING (word), range(1, 33) AS dimensions(i)
    GROUP BY line_no, n_terms, i HAVING count(*) = n_terms),
targets AS (
    SELECT line_no, list(total ORDER BY i) AS target FROM components
    GROUP BY line_no HAVING sqrt(sum(total * total)) >= 1e-9),
scores AS (SELECT line_no, word, list_cosine_similarity(unit, target) AS score FROM targets, words)
SELECT line_no, (row_number() OVER (PARTITION BY line_no ORDER BY round(score, 12) DESC, word))::INT AS place,
       word, score
FROM scores ANTI JOIN (FROM terms WHERE number < n_terms) USING (line_no, word)
QUALIFY place <= 10"""

ODD_WORD_SQL = f"""
WITH {_INPUT_CTES},
known AS (
    SELECT line_no, word, unit FROM (SELECT line_no, unnest(asked) AS word FROM questions) JOIN words USING (word)),
centres AS (
    SELECT line_no, list(total ORDER BY i) AS centre
    FROM (SELECT line_no, i, sum(unit[i]) AS total FROM known, range(1, 33) dims(i) GROUP BY ALL) GROUP BY line_no),
scored AS (
    SELECT line_no, word, list_dot_product(unit, centre) / nullif(sqrt(list_dot_product(centre, centre)), 0) AS score
    FROM known JOIN centres USING (line_no)),
tied AS (SELECT *, score <= min(score) OVER (PARTITION BY line_no) + 1e-6 AS lowest FROM scored)
SELECT line_no, count(*)::INT AS n_known, min(word) FILTER (lowest) AS odd_word,
       arg_min(score, word) FILTER (lowest) AS cosine
FROM tied GROUP BY line_no"""

ANALOGY_ACCURACY_SQL = f"""
WITH {_INPUT_CTES},
kept AS (SELECT * FROM words ORDER BY n_occurrences DESC NULLS LAST, word LIMIT 30000),
headings AS (
    SELECT line_no, trim(entry[3:]) AS section FROM fields WHERE list_name = 'analogies' AND starts_with(entry, ': ')),
answers AS (
    SELECT line_no, word = asked[4] AS is_right
    FROM questions LEFT JOIN ({_build_completions_sql('kept', _COSADD_SCORE, 1)}) USING (line_no)
    WHERE list_has_all((SELECT list(word) FROM kept), asked))
SELECT grouping(h.section) = 1 AS is_total, coalesce(h.section, 'total') AS section, count(*) AS n_questions,
       count(*) FILTER (is_right) AS n_correct, n_correct / nullif(n_questions, 0) AS accuracy
FROM answers a ASOF JOIN headings h ON a.line_no > h.line_no GROUP BY ROLLUP (h.section)"""
