import pytest

from millrace.llm import queries
from tests.support import get_test_id

QUERIES = [
    queries.line_dedup,
    queries.near_dedup,
    queries.bpe_round_trip,
    queries.quality_scores,
    queries.benchmark_contamination,
]


@pytest.fixture(scope="module")
def empty(spark, tiny, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in "documents", "labels", "benchmark":
        queries.read(spark, tiny, name).limit(0).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES, ids=get_test_id)
def test_empty_input_returns_empty_result(spark, empty, query):
    assert query(spark, empty).collect() == []
