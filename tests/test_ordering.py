import itertools
import random

import pytest
from pyspark.sql import functions as F

from millrace.operators import ordering, sampling
from millrace.runtime import create_local_df
from tests.support import assert_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "grp string, id long, amount long"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about half share one group key, and some have a null group key."""
    rng = random.Random(1)
    ids = rng.sample(range(-(10**6), 10**6), 600)
    return [
        (rng.choice(["hot"] * 4 + ["a", "b", "z", None]), key, rng.randrange(5))
        for key in ids
    ]


def group_rows(rows):
    ordered = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    return [
        list(group) for _, group in itertools.groupby(ordered, key=lambda row: row[0])
    ]


def test_row_numbers_are_consecutive_without_single_partition_shuffle(spark, rows):
    numbered = ordering.with_row_numbers(
        create_local_df(spark, rows, SCHEMA), [F.desc("amount"), "id"], "n", start=1
    )
    assert "SinglePartition" not in get_executed_plan(numbered)
    expected = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert_rows(numbered, [(*row, n) for n, row in enumerate(expected, 1)])


def test_running_totals_accumulate_across_range_partitions(spark, rows):
    totals = ordering.with_running_total(
        create_local_df(spark, rows, SCHEMA), "amount", ["id"], "total", ["grp"]
    )
    expected = [
        (*row, total)
        for group in group_rows(rows)
        for row, total in zip(group, itertools.accumulate(row[2] for row in group))
    ]
    assert_rows(totals, expected)


def test_row_numbers_handle_empty_input(spark):
    assert (
        ordering.with_row_numbers(
            create_local_df(spark, [], SCHEMA), ["id"], "n"
        ).count()
        == 0
    )


@pytest.mark.parametrize("limit_is_column", [False, True])
def test_top_k_per_group(spark, rows, limit_is_column):
    top = ordering.top_k_per_group(
        create_local_df(spark, rows, SCHEMA),
        ["grp"],
        ["id"],
        F.lit(3) if limit_is_column else 3,
    )
    assert_rows(
        top,
        [
            (*row, rank)
            for group in group_rows(rows)
            for rank, row in enumerate(group[:3], 1)
        ],
    )


def test_top_k_breaks_ties_by_secondary_sort_keys(spark, rows):
    top = ordering.top_k(
        create_local_df(spark, rows, SCHEMA), [-F.col("amount"), "id"], 4
    )
    expected = sorted(rows, key=lambda row: (-row[2], row[1]))[:4]
    assert_rows(top, [(rank, *row) for rank, row in enumerate(expected, 1)])


def test_keep_first_and_last(spark, rows):
    df = create_local_df(spark, rows, SCHEMA)
    assert_rows(
        ordering.keep_first(df, ["grp"], "id"), [group[0] for group in group_rows(rows)]
    )
    assert_rows(
        ordering.keep_last(df, ["grp"], "id"), [group[-1] for group in group_rows(rows)]
    )


def test_concat_ordered_skips_nulls_but_keeps_empty_strings(spark):
    rows = [
        (1, -70000, "a"),
        (1, 5, None),
        (1, 70000, ""),
        (1, 140000, "c"),
        (1, 140001, "d"),
        (2, 1, None),
    ]
    df = create_local_df(spark, rows, "grp int, position long, text string").withColumn(
        "n", F.lit(1)
    )
    assert_rows(
        ordering.concat_ordered(df, ["grp"], "position", "text", "|", {"n": F.sum}),
        [(1, "a||c|d", 5), (2, "", 1)],
    )


def test_concat_ordered_range_partitions_hot_key_with_sparse_positions(spark):
    skewed_df = spark.range(5000).selectExpr(
        "1 AS grp", "xxhash64(id) AS position", "string(xxhash64(id)) AS text", "1 AS n"
    )
    (row,) = ordering.concat_ordered(
        skewed_df, ["grp"], "position", "text", " ", {"n": F.count}
    ).collect()
    assert row.text == " ".join(
        str(position) for _, position, *_ in sorted(skewed_df.collect())
    )
    assert row.n == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_weighted_split_is_independent_of_partitioning(spark):
    subset = sampling.assign_weighted_split(
        {"a": 4, "b": 4, "c": 2}, ["id"], seed=13
    ).alias("subset")
    first, second = (
        spark.range(0, 10_000, numPartitions=n).select("id", subset) for n in (1, 7)
    )
    assert_rows(first, second.collect())
    assert dict(first.groupBy("subset").count().collect()) == pytest.approx(
        {"a": 4000, "b": 4000, "c": 2000}, abs=200
    )


def test_exact_samples_have_requested_size(spark, rows):
    df = create_local_df(spark, rows, SCHEMA)
    marked = sampling.mark_exact_sample(
        df, ["id"], lambda n: F.ceil(n / 7), seed=1, name="drawn"
    )
    assert dict(marked.groupBy("drawn").count().collect()) == {True: 86, False: 514}
    sizes = (
        sampling.sample_n(df, ["id"], 100, seed=1, by=["grp"]).groupBy("grp").count()
    )
    assert_rows(
        sizes, [(group[0][0], min(len(group), 100)) for group in group_rows(rows)]
    )


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_chunks_are_full_and_ordered_regardless_of_partitioning(spark, rows, size):
    input_rows = [
        (group, key if key % 5 else None, amount) for group, key, amount in rows
    ]
    input_rows += [*input_rows[:20], ("void", None, 1)]
    expected = []
    for group in {row[0] for row in input_rows}:
        ordered = sorted(
            (amount, key)
            for row_group, key, amount in input_rows
            if row_group == group and key is not None
        )
        for chunk_index, chunk in enumerate(
            list(itertools.batched(ordered, size)) or [()]
        ):
            expected.append(
                (group, chunk_index, len(chunk), ";".join(str(key) for _, key in chunk))
            )
    df = create_local_df(spark, input_rows, SCHEMA).repartition(5)
    chunks = ordering.concat_ordered_chunks(df, ["grp"], "amount", "id", ";", size)
    assert_rows(chunks, expected)
    assert "SinglePartition" not in get_executed_plan(chunks)


def test_chunking_handles_empty_input_and_rejects_zero_chunk_size(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert (
        ordering.concat_ordered_chunks(
            empty_df, ["grp"], "id", "amount", ",", 3
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="at least one value"):
        ordering.concat_ordered_chunks(empty_df, ["grp"], "id", "amount", ",", 0)
