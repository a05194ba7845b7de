import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from millrace.runtime import session, create_local_df
from millrace.sources.tables import SCHEMAS
from tests.support import lookup_lines, get_executed_plan


@pytest.fixture(scope="session")
def spark():
    spark = session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes lists of row tuples as input tables and returns their folder."""

    def write_input_tables(**tables) -> str:
        folder = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            pq.write_table(
                create_local_df(spark, rows, SCHEMAS[name]).toArrow(),
                folder / f"{name}.parquet",
            )
        return str(folder)

    return write_input_tables


@pytest.fixture
def many_partitions(spark):
    """Disable shuffle partition coalescing and automatic broadcast joins so small inputs behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every ``DataFrameWriter.parquet`` call during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def odd_posts(make_tables) -> str:
    """Create posts with whitespace, Unicode and timestamp edge cases, and word lists with duplicate and empty entries."""
    start = datetime(2025, 3, 9, 2, 30)
    samples = [
        ("train", "pos", "good Good good! bad good the the"),
        ("train", "pos", "good\tfine\x0bfine  good\xa0bad ÉTÉ été été été été\r"),
        ("train", "neg", " bad bad both the 雨雲 雨雲山 🙂🙂 "),
        ("train", "neg", "a b"),
        ("train", None, "bad the the"),
        ("test", "pos", "fine good both"),
        ("test", "neg", "unknown"),
        ("test", None, "Mira/nns a/b/c ./. ko/x /NN x/ y/1a z/é-"),
        (None, "pos", None),
        (None, None, ""),
        (None, None, " \t"),
    ]
    posts = [
        (i, start + timedelta(seconds=70 - 10 * i) if i != 4 else None, *sample)
        for i, sample in enumerate(samples)
    ]
    return make_tables(
        posts=[*posts, posts[0], posts[5], posts[0]],
        documents=[
            (1, "w \n" * 2000, *[None] * 3),
            (2, "X\xa0y " * 1001, *[None] * 3),
            (3, " ", *[None] * 3),
            (4, *[None] * 4),
        ],
        lookup_lines=lookup_lines(
            positive=["good", "good", "", None, "both", " fine"],
            negative=["bad", "both"],
            stop=["the", "Bad", None],
        ),
    )
