"""Test helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

NAN, INF = math.nan, math.inf


def _sort_key(row):
    exact = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    rounded = [f"{value + 0.0:.5e}" for value in row if isinstance(value, float)]
    return exact, rounded


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 10
        )
    return actual == expected


def assert_rows(df: DataFrame, expected, tolerance: float = 1e-8):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str):
    """Run a DuckDB query over a directory of Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-8):
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, rows, tolerance)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_broadcast_joins(plans) -> set[tuple[str, str]]:
    """Return the first join key and the join type of each broadcast hash join in the given plans."""
    return set(
        re.findall(
            r"BroadcastHashJoin \[(?:\w+\()*(\w+).*?\], (\w+), Build", "\n".join(plans)
        )
    )


def get_test_id(value) -> str:
    """Return a query function's name as its test ID, or an empty string for its SQL."""
    return getattr(value, "__name__", "")


def read_part_lines(directory) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    return [
        line
        for part in sorted(Path(directory).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def lookup_lines(**lookup_lists) -> list[tuple]:
    """Build ``lookup_lines`` rows. Each list element is an entry or an (item ID, good ID, entry) tuple."""
    rows = [
        (name, *(line if isinstance(line, tuple) else (None, None, line)))
        for name, lines in lookup_lists.items()
        for line in lines
    ]
    return [(line_no, *row) for line_no, row in enumerate(rows)]
