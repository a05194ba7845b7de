"""Gradebooks and statistics from raw quiz exports. Each workbook contains the attempts for one course and quiz."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.scalars import (
    parse_duration_seconds,
    finite_or_null,
    holds,
    parse_number,
    round_half_up,
)
from millrace.operators import cleaning, profiling
from millrace.operators.joins import attach, join_with_suffixes
from millrace.operators.ordering import concat_ordered, keep_first, top_k_per_group
from millrace.runtime import materialize
from millrace.sources.tables import is_table, load, read_table, write_tables
from millrace.sources.workbooks import read_workbooks

WORKBOOK = ["course", "quiz"]
QUESTIONS = ["q1", "q2", "q3", "q4", "q5", "q6"]
WORKBOOK_SUFFIX = "-grades.xlsx"
NOT_ANSWERED = "-"

# Patterns for export headers with whitespace removed. Grade and question headers may end in '/<maximum>'.
HEADERS = {
    "student_id": "id",
    "attempt_state": "State",
    "started_on": "Startedon",
    "completed": "Completed",
    "time_taken": "Timetaken",
    "grade": "Grade(/.*)?",
    **{name: rf"Q\.{number}(/.*)?" for number, name in enumerate(QUESTIONS, 1)},
}


def read_grade_workbooks(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Read attempts from all ``<course>/<quiz>-grades.xlsx`` files under ``folder``, numbered by ``sheet_row``."""
    sheets = read_workbooks(spark, folder, HEADERS, pattern)
    return sheets.select(
        F.split_part("file_path", F.lit("/"), F.lit(-2)).alias("course"),
        F.regexp_replace(
            F.substring_index("file_path", "/", -1), r"(-grades)?\.xlsx\z", ""
        ).alias("quiz"),
        "sheet_row",
        *HEADERS,
    ).withColumns(
        {
            "student_id": F.col("student_id")
            .try_cast("decimal(38, 0)")
            .try_cast("long"),
            "grade": F.col("grade").try_cast("double"),
        }
    )


def read_attempts(
    spark: SparkSession, source: str, pattern: str | None = None
) -> DataFrame:
    """Read attempts from a folder of workbooks, or from a table with canonical or raw export column names."""
    if not is_table(source):
        return read_grade_workbooks(spark, source, pattern).withColumnRenamed(
            "sheet_row", "row_no"
        )
    table = cleaning.strip_column_names(read_table(spark, source))
    renames = {
        old: new
        for old in table.columns
        for new, header in HEADERS.items()
        if re.fullmatch(header, old)
    }
    return table.withColumnsRenamed(renames)


def clean_attempts(attempts: DataFrame, truncate: bool = False) -> DataFrame:
    """Parse durations and scores, impute missing scores with the question mean, and deduplicate attempts."""
    cleaning.require_columns(
        attempts, [*WORKBOOK, "row_no", "student_id", "time_taken", "grade", *QUESTIONS]
    )
    parsed = attempts.select(
        *WORKBOOK,
        "row_no",
        "student_id",
        parse_duration_seconds("time_taken").cast("double").alias("seconds"),
        finite_or_null("grade").alias("grade"),
        *(parse_number(name).alias(name) for name in QUESTIONS),
    )
    imputed = cleaning.impute_mean(parsed, QUESTIONS, WORKBOOK, truncate)
    return keep_first(imputed, [*WORKBOOK, "student_id", "grade", *QUESTIONS], "row_no")


def build_gradebooks(attempts: DataFrame, truncate: bool = False) -> DataFrame:
    """Clean attempts and append a summary row of means per workbook, with the row count in ``student_id``."""
    metric_cols = ["seconds", "grade", *QUESTIONS]
    cleaned = materialize(clean_attempts(attempts, truncate))
    means = cleaned.groupBy(*WORKBOOK).agg(
        F.count("*").alias("student_id"),
        *(F.avg(name).alias(name) for name in metric_cols),
    )
    summary_row_numbers = attempts.groupBy(*WORKBOOK).agg(
        (F.max("row_no") + 1).alias("row_no")
    )
    gradebooks = cleaning.append_summary_rows(
        cleaned, means.join(summary_row_numbers, WORKBOOK)
    )
    return gradebooks.select(
        *WORKBOOK, "row_no", "is_summary", "student_id", *metric_cols
    )


def combine_quiz_attempts(
    attempts: DataFrame, first_quiz: str, second_quiz: str, fast_seconds: int = 1200
) -> DataFrame:
    """Join each student's attempts at two quizzes, flagging fast total times and each course's top total grades."""
    parsed = attempts.select(
        *WORKBOOK,
        "student_id",
        "row_no",
        "grade",
        parse_duration_seconds("time_taken").alias("seconds"),
    )
    first, second = (
        parsed.filter(F.col("quiz") == quiz) for quiz in (first_quiz, second_quiz)
    )
    pairs = join_with_suffixes(first, second, ["course", "student_id"]).select(
        "course",
        F.col("row_no_x").alias("first_row"),
        F.col("row_no_y").alias("second_row"),
        "student_id",
        F.round(finite_or_null(F.expr("grade_x + grade_y")), 2).alias("total_grade"),
        F.try_add("seconds_x", "seconds_y").alias("total_seconds"),
    )
    max_grades = pairs.groupBy("course").agg(F.max("total_grade").alias("best"))
    flags = {
        "is_fast": holds(F.col("total_seconds") < fast_seconds),
        "is_top": holds(F.col("total_grade") == F.col("best")),
    }
    return attach(pairs, max_grades, "course").withColumns(flags).drop("best")


def preview_workbooks(attempts: DataFrame, pattern: str, rows: int = 10) -> DataFrame:
    """Return the first rows of each course's first workbook whose file name matches the regex ``pattern``."""
    with_filename = attempts.withColumn(
        "workbook", F.concat("quiz", F.lit(WORKBOOK_SUFFIX))
    )
    matching = with_filename.filter(F.col("workbook").rlike(pattern))
    row_counts = matching.groupBy("course", "workbook").agg(
        F.count("*").alias("n_rows")
    )
    first_workbooks = row_counts.groupBy("course").agg(
        F.min("workbook").alias("workbook"),
        F.count("*").alias("n_matches"),
        F.min_by("n_rows", "workbook").alias("n_rows"),
    )
    preview_rows = top_k_per_group(matching, ["course", "workbook"], ["row_no"], rows)
    return preview_rows.join(first_workbooks, ["course", "workbook"]).select(
        "course",
        "row_no",
        "workbook",
        "n_matches",
        "n_rows",
        "student_id",
        "time_taken",
        "grade",
    )


def summarize_score_extremes(attempts: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Per workbook and question, list students scoring below ``threshold`` and count attempts with the top score."""
    keys = [*WORKBOOK, "question"]
    zero_filled = attempts.replace(NOT_ANSWERED, "0", QUESTIONS)
    exploded = zero_filled.select(
        *WORKBOOK, "row_no", "student_id", F.posexplode(F.array(*QUESTIONS))
    )
    scores = exploded.withColumns(
        {"question": F.col("pos") + 1, "score": parse_number("col")}
    ).dropna(subset="score")
    top_scores = (
        scores.groupBy(*keys, "score")
        .count()
        .groupBy(*keys)
        .agg(
            F.max("score").alias("top_score"), F.max_by("count", "score").alias("n_top")
        )
    )
    low_scores = scores.filter(F.col("score") < threshold).selectExpr(
        *keys, "row_no", "student_id AS low_students", "1 AS n_low"
    )
    low_scorers = concat_ordered(
        low_scores, keys, "row_no", "low_students", ",", {"n_low": F.sum}
    )
    extremes = top_scores.join(low_scorers, keys, "left").fillna(
        {"n_low": 0, "low_students": ""}
    )
    return extremes.select(*keys, "n_low", "low_students", "top_score", "n_top")


def bin_grades(clean: DataFrame, num_bins: int = 5) -> DataFrame:
    """Compute equal-width grade bins per workbook, including empty bins, and list their students in sheet order."""
    grades = materialize(
        clean.selectExpr(
            *WORKBOOK, "row_no", "grade", "student_id AS students", "1 AS n"
        )
    )
    binned, edges = profiling.equal_width_bins(grades, "grade", WORKBOOK, num_bins)
    students_per_bin = concat_ordered(
        binned, [*WORKBOOK, "bin"], "row_no", "students", ",", {"n": F.sum}
    )
    all_bins = edges.join(students_per_bin, [*WORKBOOK, "bin"], "left").fillna(
        {"n": 0, "students": ""}
    )
    return all_bins.select(
        *WORKBOOK, "bin", "lower_edge", "upper_edge", "n", "students"
    )


def summarize_grades(attempts: DataFrame) -> DataFrame:
    """Compute grade statistics per quiz across all courses, rounded to two decimal places."""
    aliases = {
        "mean": "mean_grade",
        "sd": "sd_grade",
        **{name: name for name in profiling.QUARTILES},
        "min": "min_grade",
        "max": "max_grade",
    }
    stats = profiling.describe(attempts, "grade", ["quiz"])
    return stats.select(
        "quiz", "n", *(round_half_up(old, 2).alias(new) for old, new in aliases.items())
    )


def quiz_gradebook_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Build deduplicated gradebooks with durations in seconds, imputed scores and a summary row of means."""
    return build_gradebooks(load(spark, tables, "quiz_attempts"))


def quiz_pair_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return each student's combined grade and duration for the 'Sets' and 'Files' quizzes."""
    totals = combine_quiz_attempts(
        load(spark, tables, "quiz_attempts"), "Sets", "Files"
    )
    return totals.withColumnsRenamed(
        {"first_row": "sets_row", "second_row": "files_row"}
    )


def quiz_workbook_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count and first ten rows of each course's first workbook matching 'Loops'."""
    return preview_workbooks(load(spark, tables, "quiz_attempts"), "Loops")


def quiz_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls, dash placeholders and distinct values in each exported column, per quiz."""
    profile = profiling.column_profile(
        load(spark, tables, "quiz_attempts"), list(HEADERS), ["quiz"], NOT_ANSWERED
    )
    return profile.withColumnRenamed("n_sentinel", "n_dash")


def quiz_grade_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean, standard deviation, exact quartiles and range of each quiz's grades."""
    return summarize_grades(load(spark, tables, "quiz_attempts"))


def quiz_grade_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each workbook's grades."""
    return profiling.box_stats(load(spark, tables, "quiz_attempts"), "grade", WORKBOOK)


def quiz_grade_quartiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each quiz's grade quartiles with a single-pass quantile sketch."""
    quartiles = list(profiling.QUARTILES.values())
    estimates = profiling.approximate_quantiles(
        load(spark, tables, "quiz_attempts"), "grade", ["quiz"], quartiles
    )
    return estimates.select("quiz", "p", "n", "estimate")


def quiz_score_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """For each question, list students scoring below one point and count attempts with the top score."""
    return summarize_score_extremes(load(spark, tables, "quiz_attempts"))


def quiz_grade_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Compute five equal-width grade bins for each cleaned gradebook."""
    return bin_grades(clean_attempts(load(spark, tables, "quiz_attempts")))


def run_gradebooks(
    spark: SparkSession,
    source: str,
    output: str,
    pattern: str | None = None,
    truncate: bool = False,
) -> None:
    """Write cleaned gradebooks and grade statistics from a folder of workbooks or a table of attempts."""
    attempts = materialize(read_attempts(spark, source, pattern))
    gradebooks = build_gradebooks(attempts, truncate)
    write_tables(
        output,
        gradebooks=gradebooks,
        grade_bins=bin_grades(gradebooks.filter("NOT is_summary")),
        grade_summary=summarize_grades(attempts),
        box_stats=profiling.box_stats(attempts, "grade", WORKBOOK),
        score_extremes=summarize_score_extremes(attempts),
    )


def run_pair_totals(
    spark: SparkSession,
    source: str,
    first_quiz: str,
    second_quiz: str,
    output: str,
    fast_seconds: int = 1200,
) -> None:
    """Write per-student totals for two quizzes, the top scorers, and the fast students sorted by total time."""
    totals = materialize(
        combine_quiz_attempts(
            read_attempts(spark, source), first_quiz, second_quiz, fast_seconds
        )
    )
    write_tables(
        output,
        totals=totals,
        top_scorers=totals.filter("is_top"),
        fast_students=totals.filter("is_fast").orderBy(
            "course", "total_seconds", "student_id"
        ),
    )
