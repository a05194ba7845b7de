import random
from fractions import Fraction

import pytest

from millrace.functions.buckets import explode_range_buckets, explode_point_buckets
from millrace.operators import ordering
from millrace.operators.bands import aggregate_band_matches
from millrace.operators.graph.pointers import resolve_pointer_chains
from millrace.operators.models.levels import merge_similar_levels
from millrace.runtime import create_local_df
from tests.support import INF, NAN, assert_rows

ROW_SCHEMA = "kind string, at long, value double, outcome int"


def test_point_shares_exactly_one_bucket_with_each_containing_range(spark):
    ranges = [(start, end) for start in range(20) for end in range(start, 21)]
    range_buckets = explode_range_buckets(
        create_local_df(spark, ranges, "start long, end long"), "start", "end"
    )
    joined = range_buckets.join(
        explode_point_buckets(spark.range(25), "id", "20"), ["scale", "bucket"]
    ).select("start", "end", "id")
    assert_rows(
        joined,
        [(start, end, point) for start, end in ranges for point in range(start, end)],
    )


def test_band_matches_are_not_transitive_and_exclude_boundary(spark):
    values = [
        1.0,
        1.04,
        1.08,
        2.1,
        2.15,
        2.14,
        1e300,
        1e300,
        None,
        NAN,
        INF,
        INF,
        -0.0,
        0.0,
    ]
    df = create_local_df(
        spark,
        [(None, position, value, None) for position, value in enumerate(values)],
        ROW_SCHEMA,
    )
    expected_matches = {1: (1, 0), 2: (1, 1), 5: (2, 4), 7: (1, 6), 13: (1, 12)}
    expected = [
        (position, *expected_matches.get(position, (0, None)))
        for position in range(len(values))
    ]
    assert_rows(aggregate_band_matches(df, [], "at", "value", 0.05), expected)
    assert (
        aggregate_band_matches(
            df.filter("at < 0"), ["kind"], "at", "value", 0.05, "outcome"
        ).count()
        == 0
    )


def test_range_partitioned_band_matches_equal_brute_force_on_skewed_data(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(ordering, "_MAX_WINDOW_ROWS", 0)
    rng = random.Random(0)
    group_sizes = {"hot": 900, "cold": 60, None: 60}
    rows = [
        (
            kind,
            position,
            rng.choice([0.25, rng.uniform(-1, 1)]),
            rng.choice([0, 1, None]),
        )
        for kind, size in group_sizes.items()
        for position in rng.sample(range(-500, 500), size)
    ]
    expected = []
    for kind, position, value, _ in rows:
        matches = [
            row
            for row in rows
            if row[0] == kind and row[1] < position and abs(row[2] - value) < 0.2
        ]
        outcomes = [row[3] for row in matches if row[3] is not None]
        mean = sum(outcomes) / len(outcomes) if outcomes else None
        expected.append(
            (
                kind,
                position,
                len(matches),
                max((row[1] for row in matches), default=None),
                mean,
            )
        )
    assert_rows(
        aggregate_band_matches(
            create_local_df(spark, rows, ROW_SCHEMA),
            ["kind"],
            "at",
            "value",
            0.2,
            "outcome",
        ),
        expected,
    )


def test_pointer_resolution_handles_chains_and_hubs_and_rejects_cycles(spark):
    pointers = [
        (0, None),
        *((n, n - 1) for n in range(1, 300)),
        (-1, None),
        *((n, 299) for n in range(300, 900)),
    ]
    resolved = resolve_pointer_chains(
        create_local_df(spark, pointers, "id long, next long")
    )
    assert_rows(resolved, [(-1, -1, 0), *((n, 0, min(n, 300)) for n in range(900))])
    with pytest.raises(ValueError, match="cycle"):
        resolve_pointer_chains(
            create_local_df(spark, [(0, None), (1, 2), (2, 1)], "id long, next long")
        )


def test_level_merging_matches_sequential_reference_with_exact_fractions(spark):
    """The second factor's rates differ by exactly 0.05, or by 0.05 minus a delta below double precision."""
    rng, large_count = random.Random(1), 2 * 10**16
    counts = [("many", n, rng.randint(0, n)) for n in rng.choices(range(1, 61), k=3000)]
    counts += [
        ("fine", large_count, 18 * 10**15),
        ("fine", large_count, 19 * 10**15),
        ("fine", large_count, large_count - 1),
    ]
    rows = [
        (factor, f"{i:04d}", None, n, successes, successes / n)
        for i, (factor, n, successes) in enumerate(counts)
    ]
    expected = []
    for factor, level, _, n, successes, _ in rows:
        rate = Fraction(successes, n)
        matching_labels = (
            label
            for prev_factor, prev_rate, _, label in reversed(expected)
            if prev_factor == factor and 20 * abs(rate - prev_rate) < 1
        )
        expected.append((factor, rate, level, next(matching_labels, level)))
    rates = create_local_df(
        spark,
        rows,
        "factor string, level string, number double, n long, successes long, rate double",
    )
    assert_rows(
        merge_similar_levels(rates).select("level", "merged_level"),
        [row[2:] for row in expected],
    )
