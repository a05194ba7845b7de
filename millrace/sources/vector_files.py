"""Parsers and writers for the common text formats of word vectors, word counts and analogy questions.

The parsers take ``line_no`` and ``entry`` columns, from a table or from :func:`millrace.sources.files.read_entries`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import vectors
from millrace.functions.text import pieces, strip
from millrace.operators.cleaning import first_failed_check
from millrace.operators.ordering import keep_last, with_row_numbers, with_running_total
from millrace.runtime import materialize, materialize_counted, create_local_df
from millrace.sources.files import write_lines_in_order

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_HEADER = r"^\s*[0-9]+\s+([0-9]+)\s*\z"
_SECTION_PREFIX = ": "


def frequency_sort_order() -> list[Column]:
    """Return the sort keys for a vector file: count descending with nulls last, then word by code point."""
    return [F.desc_nulls_last("n_occurrences"), F.col("word")]


def parse_header_dims(lines: DataFrame) -> int:
    """Parse the vector dimension from the ``<words> <dims>`` header line."""
    header_row = (
        lines.orderBy("line_no").select(F.regexp_extract("entry", _HEADER, 1)).first()
    )
    if not header_row or not header_row[0]:
        raise ValueError(
            "a vector file must start with '<number of words> <vector length>'"
        )
    return int(header_row[0])


def _validate_vector_lines(lines: DataFrame, dims: int) -> DataFrame:
    """Parse each line into ``word`` and ``vector``, with the first failed check, if any, in ``problem``."""
    fields_df = lines.select("line_no", pieces("entry").alias("fields"))
    components = F.transform(
        F.slice("fields", 2, dims),
        lambda text: F.when(text.rlike(_NUMBER), text.try_cast("double")),
    )
    parsed_df = fields_df.select(
        "line_no",
        F.size("fields").alias("width"),
        F.get("fields", 0).alias("word"),
        components.alias("vector"),
    )
    checks = {
        "wrong width": F.col("width") == dims + 1,
        "bad number": vectors.is_valid_vector("vector", dims),
        "zero vector": vectors.is_nonzero("vector"),
    }
    # explode() blocks predicate pushdown; a pushed-down filter on the checks would parse each line again.
    return parsed_df.select(
        "line_no",
        "word",
        "vector",
        F.explode(F.array(first_failed_check(checks))).alias("problem"),
    )


def rejected_lines(lines: DataFrame, dims: int) -> DataFrame:
    """Return ``line_no``, ``word`` and ``problem`` for non-header lines that fail validation."""
    data_lines = lines.filter(F.col("entry").isNull() | ~F.col("entry").rlike(_HEADER))
    return (
        _validate_vector_lines(data_lines, dims)
        .filter("problem IS NOT NULL")
        .drop("vector")
    )


def parse_word_vectors(
    lines: DataFrame, dims: int, count_lines: DataFrame | None = None
) -> DataFrame:
    """Return each ``word`` with its last valid ``vector``, the normalized ``unit`` vector and last ``n_occurrences``.

    Without ``count_lines``, synthetic counts decrease by one per line to preserve file order.
    """
    valid_df = (
        _validate_vector_lines(lines, dims)
        .filter("problem IS NULL")
        .select("word", "line_no", "vector")
    )
    words = keep_last(valid_df, ["word"], "line_no").withColumn(
        "unit", vectors.unit("vector")
    )
    if count_lines is None:
        max_line_no = lines.agg(F.max("line_no")).scalar()
        return words.withColumn(
            "n_occurrences", max_line_no - F.col("line_no") + 1
        ).drop("line_no")
    fields_df = count_lines.select("line_no", pieces("entry").alias("fields"))
    counts = fields_df.filter(
        (F.size("fields") == 2) & F.get("fields", 1).rlike(_WHOLE_NUMBER)
    ).selectExpr(
        "get(fields, 0) AS word",
        "line_no",
        "try_cast(get(fields, 1) AS long) AS n_occurrences",
    )
    return words.join(keep_last(counts, ["word"], "line_no"), "word", "left").drop(
        "line_no"
    )


def write_word_vectors(
    word_vectors: DataFrame, dims: int, vector_path: str, count_path: str | None = None
) -> None:
    """Write a header and vectors to six decimals, most frequent word first, and optionally counts in the same order."""
    ranked_df, n_words = materialize_counted(
        with_row_numbers(
            word_vectors.select("word", "n_occurrences", "vector"),
            frequency_sort_order(),
            "index",
            start=1,
        )
    )
    format_expr = "transform(vector, x -> replace(format_string('%.6f', x), '-0.000000', '0.000000'))"
    header = create_local_df(
        ranked_df.sparkSession, [(0, f"{n_words} {dims}")], "index long, line string"
    )
    lines = header.union(
        ranked_df.selectExpr("index", f"concat_ws(' ', word, {format_expr})")
    )
    write_lines_in_order(lines, "index", "line", vector_path)
    if count_path:
        count_lines = ranked_df.dropna(subset="n_occurrences").selectExpr(
            "index", "concat(word, ' ', n_occurrences) AS line"
        )
        write_lines_in_order(count_lines, "index", "line", count_path)


def parse_questions(lines: DataFrame) -> DataFrame:
    """Parse lines of exactly four words into ``query_id`` (the line number) and lowercased ``words``."""
    data_lines = lines.filter(~F.col("entry").startswith(_SECTION_PREFIX))
    questions = data_lines.withColumn("words", pieces(F.lower("entry"))).filter(
        "size(words) = 4"
    )
    return questions.selectExpr("line_no AS query_id", "words")


def parse_sectioned_questions(lines: DataFrame) -> DataFrame:
    """Parse questions that follow a ``: name`` header, using the nearest preceding header as their ``section``."""
    flagged_lines = lines.dropna(subset="entry").select(
        "line_no",
        "entry",
        F.col("entry").startswith(_SECTION_PREFIX).cast("int").alias("opens"),
    )
    sectioned_lines = materialize(
        with_running_total(flagged_lines, "opens", ["line_no"], "section_no")
    )
    section_name = strip(F.substr("entry", F.lit(len(_SECTION_PREFIX) + 1)))
    sections = sectioned_lines.filter("opens = 1").select(
        "section_no", section_name.alias("section")
    )
    questions = parse_questions(sectioned_lines).join(
        sectioned_lines.selectExpr("line_no AS query_id", "section_no"), "query_id"
    )
    return questions.join(sections, "section_no").drop("section_no")
