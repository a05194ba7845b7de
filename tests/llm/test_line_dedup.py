import math
import random

import pytest

import corpus_pipeline
from millrace.llm import queries
from millrace.llm.line_dedup import (
    delete_repeated_runs,
    compute_fingerprints,
    deduplicate_lines,
)
from tests.llm.support import documents, read_table_rows
from tests.support import assert_rows


def brute_force_line_dedup(rows, min_run, min_line_chars=math.inf):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window in zip(*(non_blank_indices[shift:] for shift in range(min_run))):
            content = tuple(lines[i].strip() for i in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        for i in non_blank_indices:
            line = lines[i].strip()
            if line in seen and len(line) >= min_line_chars:
                removed.add(i)
            seen.add(line)
        yield doc_id, len(removed), "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def test_corpus_matches_brute_force(spark, small):
    expected = list(
        brute_force_line_dedup(
            read_table_rows(small, "documents", "doc_id", "text"), 3, 1
        )
    )
    assert sum(row[1] for row in expected) > 100
    assert_rows(
        queries.line_dedup(spark, small).select("doc_id", "n_removed", "text"), expected
    )


@pytest.mark.parametrize("min_run", [1, 4])
def test_low_cardinality_lines_match_brute_force(spark, many_partitions, min_run):
    rng = random.Random(min_run)
    lines = ["a", "b", " b\r", "c", "d", "e", ""]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for n in range(150)
    ]
    result = delete_repeated_runs(documents(spark, rows), min_run)
    assert_rows(
        result.select("doc_id", "n_removed", "text"),
        brute_force_line_dedup(rows, min_run),
    )


@pytest.mark.parametrize("min_line_chars", [1, 3])
def test_combined_single_line_and_run_dedup_matches_brute_force(
    spark, many_partitions, min_line_chars
):
    rng = random.Random(min_line_chars)
    lines = ["a", "b", " éé\r", ""] * 60 + [f"line {n}" for n in range(150)]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for n in range(150)
    ]
    result = delete_repeated_runs(documents(spark, rows), min_line_chars=min_line_chars)
    assert_rows(
        result.select("doc_id", "n_removed", "text"),
        brute_force_line_dedup(rows, 3, min_line_chars),
    )


def test_pipeline_deduplicates_short_footer(spark, tiny):
    rows = [
        (n, f"body {n}\nHome" + "\nAll rights reserved." * (n % 2 == 0))
        for n in range(30)
    ]
    docs = documents(spark, [*rows, (30, "Home"), (31, "twice\nbetween\ntwice")])
    expected = [
        rows[0],
        *((n, f"body {n}") for n in range(1, 30)),
        (31, "twice\nbetween"),
    ]
    assert_rows(
        corpus_pipeline.delete_repeated_lines(spark, docs, tiny).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_winnowing_removes_runs_and_join_removes_remaining_single_lines(spark):
    docs = documents(spark, [(1, "a\nb\nc\nd\ne"), (2, "x\na\nb\nc\ny\ne")])
    counts = delete_repeated_runs(docs, min_line_chars=1).select(
        "doc_id", "n_in_runs", "n_alone"
    )
    assert_rows(counts, [(1, 0, 0), (2, 3, 1)])
    assert delete_repeated_runs(documents(spark, []), min_line_chars=1).count() == 0


def test_only_window_minima_are_fingerprints(spark):
    docs = documents(spark, [(1, "\n".join(map(str, range(2000))))])
    assert compute_fingerprints(docs, 7).count() == pytest.approx(
        2000 * 2 / 8, rel=0.15
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [(1, "a\nb\nc")] * 2 + [
        (2, "x\na\n\nb\nc\ny"),
        (None, "a\nb\nc"),
        (3, None),
        (4, ""),
        (5, "a\nb\nc"),
    ]
    docs = documents(spark, [*rows, (6, long_text), (7, f"{long_text}\nend")])
    assert_rows(
        delete_repeated_runs(docs).drop("n_in_runs", "n_alone"),
        [
            *[(1, 3, 0, [], "a\nb\nc")] * 2,
            (2, 6, 4, [(1, 5)], "x\ny"),
            (None, 3, 0, [], "a\nb\nc"),
            (3, 0, 0, [], None),
            (4, 0, 0, [], ""),
            (5, 3, 3, [(0, 3)], ""),
            (6, 30_000, 0, [], long_text),
            (7, 30_001, 30_000, [(0, 30_000)], "end"),
        ],
    )
    deduped_docs = deduplicate_lines(documents(spark, rows))
    assert deduped_docs.columns == docs.columns
    assert_rows(
        deduped_docs.select("doc_id", "text"), [*rows[:2], (2, "x\ny"), *rows[3:6]]
    )
