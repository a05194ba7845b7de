"""Tests for general table operators and file formats."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import cleaning, joins, profiling
from millrace.runtime import create_local_df
from millrace.sources import delimited, tables
from tests.support import INF, NAN, assert_rows, get_executed_plan


def test_imputation_with_and_without_truncation(spark):
    scores = create_local_df(
        spark, [("a", 1.5), ("a", None), ("a", 4.5), ("b", None)], "g string, x double"
    )
    assert_rows(
        cleaning.impute_mean(scores, ["x"], ["g"]),
        [("a", 1.5), ("a", 3.0), ("a", 4.5), ("b", None)],
    )
    assert_rows(
        cleaning.impute_mean(scores, ["x"], ["g"], True),
        [("a", 1.0), ("a", 2.5), ("a", 4.0), ("b", None)],
    )


def test_aggregate_join_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(0, 20_000, numPartitions=4).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    joined_df = joins.attach(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 20_000 and "skew=true" in get_executed_plan(
        joined_df
    )


def test_exact_quantiles_for_group_spanning_many_partitions(spark, many_partitions):
    rng = np.random.default_rng(0)
    groups = {
        "hot": rng.normal(size=900).round(2),
        None: np.array([1.0, 2.0, 3.0, 4.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, NAN, INF, None]
    ]
    summary_df = profiling.describe(
        create_local_df(spark, rows, "g string, x double"), "x", ["g"]
    )
    expected = [
        (
            name,
            len(x),
            *np.quantile(x, [0.25, 0.5, 0.75]),
            x.mean(),
            x.std(ddof=1),
            x.min(),
            x.max(),
        )
        for name, x in groups.items()
    ]
    assert_rows(summary_df, expected)


def test_describe_without_grouping_columns(spark):
    assert_rows(
        profiling.describe(spark.range(1, 5), "id").select("n", *profiling.QUARTILES),
        [(4, 1.75, 2.5, 3.25)],
    )


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        '12" a, b',
        "",
        None,
        " padded ",
        "a\nb",
        "a\r\nb\r",
        "back\\slash\\",
        '""',
        '"',
        "#x",
        "Café 🙂",
        "null",
        "\t",
    ]
    numbers = [0.1, NAN, -INF, None, 1e-300]
    schema = "text string, number double, last string"
    rows = [(value, numbers[i % 5], value) for i, value in enumerate(texts)]
    delimited.write_csv(create_local_df(spark, rows, schema), str(tmp_path / "csv"))
    assert_rows(
        delimited.read_csv(spark, str(tmp_path / "csv"), schema, multiline=True), rows
    )


def test_csv_header_must_match_schema(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_csv(
            spark, str(tmp_path / "swapped.csv"), "a int, b int"
        ).collect()


def test_jobs_can_read_catalog_tables(spark):
    spark.range(3).createOrReplaceTempView("three_rows")
    assert (
        tables.is_table("table:three_rows")
        and tables.read_table(spark, "table:three_rows").count() == 3
    )


def test_write_tables_does_not_overwrite_existing_data(spark, tmp_path):
    tables.write_tables(str(tmp_path), result=spark.range(1))
    with pytest.raises(Exception, match="already exists"):
        tables.write_tables(
            str(tmp_path), result=spark.range(1).withColumn("id", F.lit(2))
        )
