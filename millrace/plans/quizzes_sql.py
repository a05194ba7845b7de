"""Independent reference implementations of the quiz queries in DuckDB SQL."""

_QUESTIONS = ["q1", "q2", "q3", "q4", "q5", "q6"]


def _format_per_question(template: str) -> str:
    return ", ".join(template.format(q=question) for question in _QUESTIONS)


_SECONDS = r"""
    CASE WHEN time_taken IS NULL THEN 0
         WHEN regexp_full_match(time_taken, '\d+ mins? \d+ secs?')
             THEN 60 * split_part(time_taken, ' ', 1)::BIGINT + split_part(time_taken, ' ', 3)::BIGINT
         WHEN regexp_full_match(time_taken, '\d+ mins?') THEN 60 * split_part(time_taken, ' ', 1)::BIGINT
         WHEN regexp_full_match(time_taken, '\d+ secs?') THEN split_part(time_taken, ' ', 1)::BIGINT END"""

_SCORE = r"CASE WHEN regexp_full_match({q}, '[+-]?\d+(\.\d+)?') THEN {q}::DOUBLE END"

_CLEAN_ATTEMPTS_CTES = f"""
parsed AS (
    SELECT course, quiz, row_no, student_id, ({_SECONDS})::DOUBLE AS seconds,
           CASE WHEN isfinite(grade) THEN grade END AS grade, {_format_per_question(_SCORE + " AS {q}")}
    FROM quiz_attempts),
filled AS (
    SELECT course, quiz, row_no, student_id, seconds, grade, max(row_no) OVER book AS last_row,
           {_format_per_question("coalesce({q}, round(avg({q}) OVER book, 11)) AS {q}")}
    FROM parsed WINDOW book AS (PARTITION BY course, quiz)),
kept AS (
    SELECT * FROM filled
    QUALIFY row_no = min(row_no) OVER (PARTITION BY course, quiz, student_id, grade, {_format_per_question("{q}")}))"""

GRADEBOOK_CLEAN_SQL = f"""
WITH {_CLEAN_ATTEMPTS_CTES}
SELECT course, quiz, row_no, false AS is_summary, student_id, seconds, grade, {_format_per_question("{q}")} FROM kept
UNION ALL
SELECT course, quiz, max(last_row) + 1, true, count(*), avg(seconds), avg(grade), {_format_per_question("avg({q})")}
FROM kept GROUP BY course, quiz"""

PAIR_TOTALS_SQL = f"""
WITH parsed AS (
    SELECT course, quiz, row_no, student_id, CASE WHEN isfinite(grade) THEN grade END AS grade, {_SECONDS} AS seconds
    FROM quiz_attempts),
pairs AS (
    SELECT course, a.row_no AS sets_row, b.row_no AS files_row, student_id,
           round(a.grade + b.grade, 2) AS total_grade, a.seconds + b.seconds AS total_seconds
    FROM parsed a JOIN parsed b USING (course, student_id) WHERE a.quiz = 'Sets' AND b.quiz = 'Files')
SELECT *, coalesce(total_seconds < 1200, false) AS is_fast,
       coalesce(total_grade = max(total_grade) OVER (PARTITION BY course), false) AS is_top
FROM pairs"""

WORKBOOK_PREVIEW_SQL = """
WITH matching AS (
    SELECT *, quiz || '-grades.xlsx' AS workbook FROM quiz_attempts WHERE regexp_matches(quiz, 'Loops'))
SELECT course, row_no, workbook, count(DISTINCT workbook) OVER (PARTITION BY course) AS n_matches,
       count(*) OVER (PARTITION BY course, workbook) AS n_rows, student_id, time_taken, grade
FROM matching
QUALIFY workbook = min(workbook) OVER (PARTITION BY course)
    AND row_number() OVER (PARTITION BY course, workbook ORDER BY row_no) <= 10"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT quiz, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(*) FILTER ({name}::VARCHAR = '-') AS n_dash, count(DISTINCT {name}) AS n_distinct
        FROM quiz_attempts GROUP BY quiz"""
    for name in [
        "student_id",
        "attempt_state",
        "started_on",
        "completed",
        "time_taken",
        "grade",
        *_QUESTIONS,
    ]
)

GRADE_SUMMARY_SQL = """
SELECT quiz, count(*) AS n, round(avg(grade) + 1e-9, 2) AS mean_grade, round(stddev_samp(grade) + 1e-9, 2) AS sd_grade,
       round(quantile_cont(grade, 0.25) + 1e-9, 2) AS p25, round(quantile_cont(grade, 0.5) + 1e-9, 2) AS p50,
       round(quantile_cont(grade, 0.75) + 1e-9, 2) AS p75,
       round(min(grade) + 1e-9, 2) AS min_grade, round(max(grade) + 1e-9, 2) AS max_grade
FROM quiz_attempts WHERE isfinite(grade) GROUP BY quiz"""

GRADE_BOX_STATS_SQL = """
WITH grades AS (SELECT course, quiz, grade FROM quiz_attempts WHERE isfinite(grade)),
boxes AS (
    SELECT course, quiz, count(*) AS n, quantile_cont(grade, 0.25) AS p25, quantile_cont(grade, 0.5) AS p50,
           quantile_cont(grade, 0.75) AS p75
    FROM grades GROUP BY ALL),
fenced AS (
    SELECT *, p25 - 1.5 * (p75 - p25) - 1e-9 AS low, p75 + 1.5 * (p75 - p25) + 1e-9 AS high
    FROM grades JOIN boxes USING (course, quiz))
SELECT course, quiz, n, p25, p50, p75,
       min(grade) FILTER (grade BETWEEN low AND high) AS low_whisker,
       max(grade) FILTER (grade BETWEEN low AND high) AS high_whisker,
       count(*) FILTER (grade < low) AS n_low, count(*) FILTER (grade > high) AS n_high
FROM fenced GROUP BY ALL"""

SCORE_EXTREMES_SQL = f"""
WITH cells AS (
    SELECT course, quiz, row_no, student_id, unnest([1, 2, 3, 4, 5, 6]) AS question,
           unnest([{_format_per_question("{q}")}]) AS cell
    FROM quiz_attempts),
scores AS (SELECT *, CASE WHEN cell = '-' THEN 0 ELSE {_SCORE.format(q="cell")} END AS score FROM cells),
topped AS (
    SELECT *, max(score) OVER (PARTITION BY course, quiz, question) AS top_score FROM scores WHERE score IS NOT NULL)
SELECT course, quiz, question, count(*) FILTER (score < 1) AS n_low,
       coalesce(string_agg(student_id::VARCHAR, ',' ORDER BY row_no) FILTER (score < 1), '') AS low_students,
       top_score, count(*) FILTER (score = top_score) AS n_top
FROM topped GROUP BY course, quiz, question, top_score"""

GRADE_BINS_SQL = f"""
WITH {_CLEAN_ATTEMPTS_CTES},
ranges AS (
    SELECT course, quiz, min(grade) AS low, max(grade) AS high FROM kept WHERE grade IS NOT NULL GROUP BY ALL),
bands AS (
    SELECT *, low + (bin - 1) * (high - low) / 5 AS lower_edge, low + bin * (high - low) / 5 AS upper_edge
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS bin FROM ranges))
SELECT b.course, b.quiz, bin, lower_edge, upper_edge, count(row_no) AS n,
       coalesce(string_agg(student_id::VARCHAR, ',' ORDER BY row_no), '') AS students
FROM bands b LEFT JOIN kept k ON b.course = k.course AND b.quiz = k.quiz AND grade <= upper_edge + 1e-9
    AND CASE WHEN low = high THEN bin = 3 ELSE bin = 1 OR grade > lower_edge + 1e-9 END
GROUP BY b.course, b.quiz, bin, lower_edge, upper_edge"""
