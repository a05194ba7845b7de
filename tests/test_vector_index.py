import numpy as np
import pyarrow as pa
import pytest

from millrace.operators.embeddings import index, similarity
from millrace.operators.embeddings.cones import BoundingCones, assign_cells_locally
from millrace.operators.embeddings.products import CosMulScorer
from millrace.operators.embeddings.similarity import WordSearch
from millrace.plans.word_vectors import run_similar_words
from millrace.runtime import materialize, create_local_df
from tests.support import NAN, assert_rows

TERM_SCHEMA = "query_id long, word string, vector array<double>, weight double, is_negative boolean"


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_clustered_vectors(rng, size, dims=8):
    return unit(
        rng.normal(size=(30, dims))[rng.integers(30, size=size)]
        + 0.15 * rng.normal(size=(size, dims))
    )


def to_word_vectors_df(spark, vectors):
    return create_local_df(
        spark,
        ((f"w{n:04d}", row) for n, row in enumerate(vectors)),
        "word string, unit array<double>",
    )


def test_cone_upper_bound_holds_for_cosine_similarity():
    rng = np.random.default_rng(0)
    vectors = np.concatenate([make_clustered_vectors(rng, 500), np.eye(8), -np.eye(8)])
    cells = assign_cells_locally(vectors, 5)
    vectors = vectors[np.argsort(cells)]
    offsets = np.unique(np.sort(cells), return_index=True)[1]
    max_cosines = np.maximum.reduceat(vectors @ vectors.T, offsets, axis=1)
    assert (
        BoundingCones.around(vectors, offsets).greatest_cosines(vectors) >= max_cosines
    ).all()


@pytest.mark.parametrize("cell_size", [1, 5, 100])
def test_cone_upper_bound_holds_for_cosmul_scores(cell_size):
    """Cover queries of up to 12 terms, including indexed vectors, their negations, duplicates and zero weights."""
    rng = np.random.default_rng(3)
    vectors = np.concatenate([make_clustered_vectors(rng, 500), np.eye(8), -np.eye(8)])
    cells = assign_cells_locally(vectors, cell_size)
    vectors = vectors[np.argsort(cells)]
    offsets = np.unique(np.sort(cells), return_index=True)[1]
    term_counts = rng.integers(1, 13, 2000)
    term_pool = np.concatenate([vectors[::20], -vectors[::20]])
    terms = [rng.choice(term_pool, count).tolist() for count in term_counts]
    weights = [rng.choice([-3, -1, -0.2, 0, 0.5, 1, 4], count) for count in term_counts]
    scorer = CosMulScorer(pa.table({"units": terms, "weights": weights}))
    query_indices = rng.permutation(2000)
    max_scores = np.maximum.reduceat(
        scorer.scores(query_indices, vectors), offsets, axis=1
    )
    assert (
        scorer.bounds(query_indices, BoundingCones.around(vectors, offsets))
        >= max_scores * (1 - 1e-11)
    ).all()


def test_cosmul_bound_is_tight_when_terms_cancel():
    scorer = CosMulScorer(
        pa.table({"units": [[[0.0, 1.0, 0.0]] * 2], "weights": [[1.0, -1.0]]})
    )
    [[bound]] = scorer.bounds(np.arange(1), BoundingCones(np.eye(3)[:1], np.cos([0.5])))
    assert 1 <= bound < 1.5


def test_most_similar_skips_invalid_queries_and_handles_small_vocabularies(spark):
    words_df = to_word_vectors_df(spark, np.eye(2))
    terms = [
        (1, "w0000", None, None, None),
        (2, None, [3.0, 4.0], None, None),
        (3, "unknown", None, 1.0, None),
    ]
    terms += [
        (4, None, [1.0], 1.0, None),
        (5, None, [1.0, NAN], 1.0, None),
        (6, "w0000", None, NAN, None),
    ]
    terms = create_local_df(
        spark,
        [*terms, (7, None, None, 1.0, None), (8, None, [0.0, 0.0], 1.0, None)],
        TERM_SCHEMA,
    )
    result_df = WordSearch.build(words_df, region_items=1).most_similar(terms)
    assert_rows(
        result_df, [(1, 1, "w0001", 0.0), (2, 1, "w0001", 0.8), (2, 2, "w0000", 0.6)]
    )
    assert_rows(
        WordSearch.build(words_df.filter("word IS NULL")).most_similar(terms), []
    )


def test_similar_words_job_reads_and_writes_parquet(spark, tmp_path):
    words_path = str(tmp_path / "words.parquet")
    terms_path = str(tmp_path / "terms.parquet")
    to_word_vectors_df(
        spark, unit(np.array([[1.0, 0.0], [3.0, 4.0], [-1.0, 0.0]]))
    ).write.parquet(words_path)
    create_local_df(spark, [(1, "w0000")], "query_id long, word string").write.parquet(
        terms_path
    )
    run_similar_words(spark, words_path, terms_path, str(tmp_path), top=1)
    assert_rows(
        spark.read.parquet(str(tmp_path / "answers.parquet")), [(1, 1, "w0001", 0.6)]
    )


def make_analogy_tile(vectors, term_ids):
    targets = unit(
        vectors[term_ids[:, 1]] + vectors[term_ids[:, 2]] - vectors[term_ids[:, 0]]
    )
    terms = {
        "units": vectors[term_ids].tolist(),
        "weights": [[-1.0, 1.0, 1.0]] * len(term_ids),
        "vector": targets.tolist(),
    }
    queries = pa.table(
        {
            "query_id": range(len(term_ids)),
            "depth": [5] * len(term_ids),
            "excluded": term_ids.tolist(),
            **terms,
        }
    )
    items = pa.table(
        {
            "item_id": np.arange(len(vectors)),
            "vector": vectors.tolist(),
            "cell": assign_cells_locally(vectors, 12),
        }
    )
    return queries, items


def test_raw_vector_terms_do_not_skew_word_lookup_join(
    spark, many_partitions, monkeypatch
):
    join_stats = []
    original_attach = similarity.attach

    def attach_spy(df, lookup_df, keys, *args):
        if keys == "word":
            join_stats.append(
                (
                    max(count for _, count in df.groupBy("word").count().collect()),
                    "terms" in df.columns,
                )
            )
        return original_attach(df, lookup_df, keys, *args)

    monkeypatch.setattr(similarity, "attach", attach_spy)
    vectors = unit(np.random.default_rng(5).normal(size=(40, 8)))
    terms = [(n, f"w{n:04d}", None, 1.0, None) for n in range(40)]
    terms += [(n, None, (1e9 * vectors[n - 1]).tolist(), 1.0, None) for n in range(40)]
    result_df = WordSearch.build(to_word_vectors_df(spark, vectors)).most_similar(
        create_local_df(spark, terms, TERM_SCHEMA), 1
    )
    assert_rows(result_df, [(n, 1, f"w{(n - 1) % 40:04d}", 1.0) for n in range(40)])
    assert join_stats == [(1, False)]


def test_cell_assignment_processes_at_most_one_region_per_task(spark, monkeypatch):
    region_tasks = []

    def materialize_spy(df):
        if "cell" in df.columns:
            region_tasks.extend(
                df.selectExpr("block", "spark_partition_id() AS task")
                .distinct()
                .collect()
            )
        return materialize(df)

    monkeypatch.setattr(index, "materialize", materialize_spy)
    search = WordSearch.build(
        to_word_vectors_df(
            spark, make_clustered_vectors(np.random.default_rng(6), 600)
        ),
        region_items=30,
    )
    assert search.index.items.count() == 600
    assert len({row.task for row in region_tasks}) == len(region_tasks) > 8


def test_ranking_parallelism_scales_with_probed_regions(spark, monkeypatch):
    monkeypatch.setattr(index, "CANDIDATES_PER_TASK", 200, raising=False)
    item_vectors, query_vectors = np.split(
        unit(np.random.default_rng(7).normal(size=(400, 32))), 2
    )
    items_df = create_local_df(
        spark, enumerate(item_vectors.tolist()), "item_id long, vector array<double>"
    )
    queries_df = create_local_df(
        spark, enumerate(query_vectors.tolist()), "query_id long, vector array<double>"
    )
    neighbors_df = index.VectorIndex.build(items_df, region_items=50).nearest(
        queries_df, 10
    )
    results = sorted(
        neighbors_df.selectExpr(
            "query_id", "place", "item_id", "spark_partition_id() AS task"
        ).collect()
    )
    assert [row.item_id for row in results] == np.argsort(
        -query_vectors @ item_vectors.T
    )[:, :10].ravel().tolist()
    # Four regions yield up to 40 candidates per query, so each task handles five queries on average.
    assert np.bincount([row.task for row in results if row.place == 1]).max() <= 15
