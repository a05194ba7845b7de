"""Deduplication of repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of each window of ``min_run`` consecutive line hashes is a fingerprint. It depends only on those lines, so
two occurrences of a run that long are guaranteed to share a fingerprint, and only fingerprints need to be joined.

Each match is then extended to the surrounding lines. Comparing all occurrences of a fingerprint pairwise would be
quadratic for a footer shared by many documents. Instead, each occurrence is expanded into every ``min_run``-line
window containing it, and each window is joined to the earliest identical one. Overlapping windows are merged
into maximal runs.

Winnowing gives no guarantee for shorter duplicates. To find those, the remaining lines are joined to the
pre-aggregated earliest position of each hash. The module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import text_hash, text_of, select_texts
from millrace.llm.words import WHITESPACE
from millrace.operators.joins import attach
from millrace.runtime import materialize, release

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def delete_repeated_runs(
    docs: DataFrame, min_run: int = 3, min_line_chars: int | None = None
) -> DataFrame:
    """Delete every run of at least ``min_run`` lines that has occurred before, in this or an earlier document.

    If ``min_line_chars`` is set, duplicate lines of at least that length are also deleted outside such runs.
    A value of 1 keeps only the first occurrence of each line.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed``, the deleted ``runs`` as zero-based ``start``
    and exclusive ``end`` line numbers, and the remaining ``text``. Of the removed lines, ``n_in_runs`` were
    found by winnowing and ``n_alone`` by single-line matching.

    Lines are trimmed before comparison. Blank lines neither count toward a run nor interrupt it.
    Documents are ordered by id, then by text hash. Duplicate rows are treated as one document and all get the same
    result. Null text stays null. Rows with a null id are excluded from matching.
    Texts are never truncated. Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    deduplicated = _with_runs_deleted(docs, min_run, min_line_chars)
    count_exprs = "n_removed - n_alone AS n_in_runs", "n_alone"
    return deduplicated.selectExpr(
        "row.doc_id", "n_lines", "n_removed", "runs", "text", *count_exprs
    )


def deduplicate_lines(
    docs: DataFrame, min_run: int = 3, min_line_chars: int | None = None
) -> DataFrame:
    """Return ``docs`` with the texts from :func:`delete_repeated_runs`, dropping documents that become blank."""
    deduplicated = _with_runs_deleted(docs, min_run, min_line_chars)
    remaining = deduplicated.filter(
        (F.col("n_removed") == 0) | (_trim_whitespace(F.col("text")) != "")
    )
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def compute_fingerprints(docs: DataFrame, min_run: int) -> DataFrame:
    """Return the ``fingerprint`` of each line selected by winnowing, with the ``hashes`` and ``line_nos`` of its context.

    The context is the line itself plus ``min_run - 1`` lines on either side, padded with nulls at the ends of the text.
    """
    return (
        _explode_lines(docs, min_run)
        .filter("hashes IS NOT NULL")
        .drop("line_no", "n_chars")
    )


def _explode_lines(docs: DataFrame, min_run: int) -> DataFrame:
    """Return each non-blank line with its hash as ``fingerprint``. Only lines selected by winnowing include their context."""
    texts = select_texts(docs, text_hash=text_hash()).filter("doc_id IS NOT NULL")
    lines = texts.select(
        *_DOCUMENT_KEYS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = _trim_whitespace(F.col("line"))
    line_columns = F.xxhash64(trimmed).alias("fingerprint"), F.length(trimmed).alias(
        "n_chars"
    )
    hashed = lines.filter(trimmed != "").select(
        *_DOCUMENT_KEYS, "line_no", *line_columns
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("line_no")

    def get_context(column: str) -> Column:
        return F.array(
            *(
                F.lead(column, offset).over(doc_window)
                for offset in range(1 - min_run, min_run)
            )
        )

    with_context = hashed.distinct().withColumns(
        {"hashes": get_context("fingerprint"), "line_nos": get_context("line_no")}
    )
    windows = F.array(
        *(
            F.array_compact(F.slice("hashes", start, min_run))
            for start in range(1, min_run + 1)
        )
    )
    minima = F.transform(
        F.filter(windows, lambda window: F.size(window) == min_run), F.array_min
    )
    is_selected = F.array_contains(minima, F.col("fingerprint"))
    winnowed = with_context.withColumn("hashes", F.when(is_selected, F.col("hashes")))
    return winnowed.withColumn(
        "line_nos", F.when(F.col("hashes").isNotNull(), F.col("line_nos"))
    )


def _find_repeated_runs(
    docs: DataFrame, min_run: int, min_line_chars: int | None
) -> DataFrame:
    """Return the maximal ``runs`` to delete for each document that has any."""
    lines = materialize(_explode_lines(docs, min_run))
    fingerprints = lines.filter("hashes IS NOT NULL")
    duplicate_keys = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = attach(fingerprints, duplicate_keys, "fingerprint").withColumn(
        "first", F.explode(F.lit(list(range(min_run))))
    )
    extended = matches.select(
        F.struct(*_DOCUMENT_KEYS, F.expr("line_nos[first]").alias("start")).alias(
            "position"
        ),
        F.expr(f"line_nos[first + {min_run - 1}] + 1").alias("end"),
        F.slice("hashes", F.col("first") + 1, min_run).alias("extension"),
    ).filter("position.start IS NOT NULL AND end IS NOT NULL")
    earliest = extended.groupBy("extension").agg(F.min("position").alias("earliest"))
    duplicates = (
        attach(extended, earliest, "extension")
        .filter("position > earliest")
        .select("position.*", "end")
    )
    duplicates = duplicates.withColumn("is_alone", F.lit(0))
    if min_line_chars is not None:
        duplicates = materialize(duplicates)
        deleted = duplicates.selectExpr(
            *_DOCUMENT_KEYS, "explode(sequence(start, end - 1)) AS line_no"
        ).hint("shuffle_hash")
        remaining = lines.filter(F.col("n_chars") >= min_line_chars).join(
            deleted, [*_DOCUMENT_KEYS, "line_no"], "left_anti"
        )
        duplicates = duplicates.unionByName(
            _find_repeated_lines(remaining).withColumn("is_alone", F.lit(1))
        )

    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    with_run_ids = duplicates.withColumn("opens", is_run_start).withColumn(
        "run", F.count_if("opens").over(doc_window)
    )
    single_line_count = F.sum("n_alone").alias("n_alone")
    runs = with_run_ids.withColumnRenamed("is_alone", "n_alone").groupBy(
        *_DOCUMENT_KEYS, "run"
    )
    runs = runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), single_line_count
    ).groupBy(*_DOCUMENT_KEYS)
    result = materialize(
        runs.agg(
            F.expr("sort_array(collect_list(struct(start, end))) AS runs"),
            single_line_count,
        )
    )
    release(lines)
    return result


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` of every line that duplicates an earlier one."""
    positions = lines.select(
        "fingerprint",
        F.struct(*_DOCUMENT_KEYS, F.col("line_no").alias("start")).alias("position"),
    )
    counts = positions.groupBy("fingerprint").agg(
        F.min("position").alias("earliest"), F.count("*").alias("count")
    )
    duplicates = attach(
        positions, counts.filter("count > 1").drop("count"), "fingerprint"
    ).filter("position > earliest")
    return duplicates.select("position.*", (F.col("position.start") + 1).alias("end"))


def _with_runs_deleted(
    docs: DataFrame, min_run: int, min_line_chars: int | None
) -> DataFrame:
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", text_hash().alias("text_hash")
    )
    joined = rows.join(
        _find_repeated_runs(docs, min_run, min_line_chars).hint("shuffle_hash"),
        _DOCUMENT_KEYS,
        "left",
    )
    run_columns = F.coalesce("runs", F.array()).alias("runs"), F.coalesce(
        "n_alone", F.lit(0)
    ).alias("n_alone")
    with_lines = joined.select(
        "row", *run_columns, F.split("row.text", "\n").alias("lines")
    )
    gap_starts = F.array_prepend("runs.end", F.lit(0))
    gap_ends = F.array_append("runs.start", F.array_size("lines"))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    return with_lines.select(
        "row",
        F.when(text_of("row.text") == "", 0)
        .otherwise(F.array_size("lines"))
        .cast("long")
        .alias("n_lines"),
        F.aggregate("runs", F.lit(0), lambda acc, run: acc + run.end - run.start)
        .cast("long")
        .alias("n_removed"),
        "n_alone",
        "runs",
        F.when(F.size("runs") > 0, F.array_join(F.flatten(gaps), "\n"))
        .otherwise(F.col("row.text"))
        .alias("text"),
    )


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))
