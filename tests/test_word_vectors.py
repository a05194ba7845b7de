import numpy as np
import pytest

from millrace.operators.embeddings import similarity
from millrace.plans import word_vectors, word_vectors_sql
from millrace.runtime import create_local_df
from millrace.sources import vector_files
from millrace.sources.files import read_entries
from millrace.sources.tables import load_list
from tests.support import assert_matches_sql, assert_rows, lookup_lines, get_test_id

QUERIES = [
    (word_vectors.word_vectors_import, word_vectors_sql.IMPORTED_VECTORS_SQL),
    (word_vectors.word_vectors_export, word_vectors_sql.EXPORTED_LINES_SQL),
    (word_vectors.word_similarities, word_vectors_sql.SIMILARITIES_SQL),
    (word_vectors.most_similar_words, word_vectors_sql.MOST_SIMILAR_SQL),
    (word_vectors.most_similar_words_cosmul, word_vectors_sql.MOST_SIMILAR_COSMUL_SQL),
    (word_vectors.weighted_similarity_search, word_vectors_sql.WEIGHTED_SEARCH_SQL),
    (word_vectors.odd_word_out, word_vectors_sql.ODD_WORD_SQL),
    (word_vectors.analogy_accuracy, word_vectors_sql.ANALOGY_ACCURACY_SQL),
]


def make_vector_line(word, *leading_values):
    return " ".join(
        map(
            str,
            [word, *leading_values, *[0] * (word_vectors.DIMS - len(leading_values))],
        )
    )


@pytest.fixture(scope="module")
def odd(make_tables):
    vectors = [
        "9 32",
        make_vector_line("a", 9, 9),
        make_vector_line("a", 1),
        make_vector_line("a", "nan"),
        make_vector_line("b", 0, "2e0", "-0.0000001"),
        make_vector_line("\tc ", 0.5, 0, "+3"),
        make_vector_line("twin", 0, 1, 1),
        make_vector_line("Twin", 0, 2, 2),
        make_vector_line("anti", -1),
        make_vector_line("zero"),
        make_vector_line("typed", "1d"),
        make_vector_line("long", 1) + " 1",
        "short 1 2",
        None,
    ]
    counts = ["a 1", "a 7", "a many", "b 7", "c 1 2", "nobody 3", None]
    analogies = [
        "a b c twin",
        ":  first ",
        "A B C Twin",
        "a b twin c",
        "a b c",
        None,
        ": a b c",
        "a anti b c",
        "a anti x y",
        "a a b unknown",
        "w x y z",
        ": first",
        "b b b c",
    ]
    return make_tables(
        lookup_lines=lookup_lines(vectors=vectors, counts=counts, analogies=analogies)
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=get_test_id)
def test_query_matches_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_most_similar_returns_no_rows_for_zero_query_vector(spark, odd):
    vectors_df = vector_files.parse_word_vectors(
        load_list(spark, odd, "vectors"), word_vectors.DIMS
    )
    schema = "query_id long, positive array<string>, negative array<string>"
    queries_df = create_local_df(
        spark, [(1, ["a", "anti"], []), (2, [], ["a"]), (3, [], [])], schema
    )
    assert_rows(
        similarity.most_similar(queries_df, vectors_df, top=1), [(2, 1, "anti", 1.0)]
    )


def test_weighted_queries_match_numpy(spark, tiny):
    vector_rows = vector_files.parse_word_vectors(
        load_list(spark, tiny, "vectors"), word_vectors.DIMS
    ).collect()
    vectors = {row.word: np.array(row.unit) for row in vector_rows}
    expected = []
    for query in vector_files.parse_questions(
        load_list(spark, tiny, "analogies")
    ).collect():
        a, b, c, _ = query.words
        if {a, b, c} <= vectors.keys():
            target = vectors[c] + (vectors[b] - vectors[a]) / 2
            ranking = sorted(
                (-vector @ target, word)
                for word, vector in vectors.items()
                if word not in (a, b, c)
            )
            for rank, (neg_score, word) in enumerate(ranking[:10], 1):
                expected.append(
                    (
                        query.query_id,
                        rank,
                        word,
                        float(-neg_score / np.linalg.norm(target)),
                    )
                )
    assert expected
    assert_rows(word_vectors.most_similar_words_weighted(spark, tiny), expected)


def test_weighted_search_uses_last_word_as_raw_vector_without_excluding_it(
    spark, make_tables
):
    vectors = [
        make_vector_line("a", 2),
        make_vector_line("b", 8, 8),
        make_vector_line("c", 0, 1),
    ]
    data_dir = make_tables(
        lookup_lines=lookup_lines(
            analogies=["A b", "c", ": a b", "a x", " ", None], vectors=vectors
        )
    )
    expected = [(0, 1, "b", 1.4 / 2**0.5), (0, 2, "c", 0.8)]
    expected += [(1, 1, "a", 0.0), (1, 2, "b", -(0.5**0.5)), (1, 3, "c", -1.0)]
    assert_rows(word_vectors.weighted_similarity_search(spark, data_dir), expected)


def test_weighted_queries_support_mixed_terms_and_cosmul(spark):
    rows = [("east", [1.0, 0.0]), ("north", [0.0, 1.0]), ("between", [0.6, 0.8])]
    vectors_df = create_local_df(spark, rows, "word string, unit array<double>")
    query_rows = [
        (1, ["east"], [3.0], [0.0, 4.0]),
        (2, [], [], [0.0, 2.0]),
        (3, ["east"], [2.0], None),
    ]
    schema = "query_id long, words array<string>, weights array<double>, vector array<double>"
    queries_df = create_local_df(spark, [*query_rows, (4, *query_rows[2][1:])], schema)
    expected = [
        (1, 1, "between", 1.0),
        (2, 1, "north", 1.0),
        (3, 1, "between", 0.6),
        (4, 1, "between", 0.6),
    ]
    assert_rows(
        similarity.most_similar_weighted(queries_df, vectors_df, top=1), expected
    )
    cosmul_query_df = queries_df.drop("vector").where("query_id = 3")
    cosmul_result_df = similarity.most_similar_weighted(
        cosmul_query_df, vectors_df, 5, "multiply"
    )
    assert_rows(
        cosmul_result_df,
        [(3, 1, "between", 0.64), (3, 2, "north", 0.25)],
        tolerance=1e-5,
    )


@pytest.mark.parametrize("tables", ["large", "odd"])
def test_approximate_nearest_neighbors_have_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors_pdf = vector_files.parse_word_vectors(
        load_list(spark, data_dir, "vectors"), word_vectors.DIMS
    ).toPandas()
    word_to_index = {word: i for i, word in enumerate(vectors_pdf.word)}
    vectors = np.stack(vectors_pdf.unit)
    cosines = vectors @ vectors.T - 9 * np.eye(len(vectors))
    k = min(10, len(vectors) - 1)
    result_pdf = (
        word_vectors.nearest_words_approx(spark, data_dir)
        .toPandas()
        .sort_values(["word", "place"])
    )
    rows = result_pdf.word.map(word_to_index)
    columns = result_pdf.neighbor.map(word_to_index)
    assert not result_pdf.duplicated(["word", "neighbor"]).any()
    assert (result_pdf.place == result_pdf.groupby("word").cumcount() + 1).all()
    assert (
        np.allclose(result_pdf.cosine, cosines[rows, columns])
        and result_pdf.place.max() == k
    )
    assert np.sum(
        result_pdf.cosine >= np.sort(cosines)[rows, -k] - 1e-9
    ) > 0.9 * k * len(vectors)


def test_word_vectors_export_import_round_trip(spark, tiny, tmp_path):
    lines_df = load_list(spark, tiny, "vectors")
    counts_df = load_list(spark, tiny, "counts")
    original_df = vector_files.parse_word_vectors(
        lines_df, word_vectors.DIMS, counts_df
    )
    vector_files.write_word_vectors(
        original_df,
        word_vectors.DIMS,
        str(tmp_path / "vectors"),
        str(tmp_path / "counts"),
    )
    word_vectors.run_vector_import(
        spark, str(tmp_path / "vectors"), str(tmp_path), counts=str(tmp_path / "counts")
    )
    imported_df = spark.read.parquet(str(tmp_path / "word_vectors.parquet"))
    assert sorted(imported_df.collect()) == sorted(original_df.collect())
    assert spark.read.parquet(str(tmp_path / "rejected_lines.parquet")).count() == 0


def test_invalid_lines_are_reported(spark, odd):
    rejected_df = word_vectors.word_vectors_rejected(spark, odd).drop("line_no")
    wrong_width = [(word, "wrong width") for word in ("long", "short", None)]
    assert_rows(
        rejected_df,
        [
            ("a", "bad number"),
            ("typed", "bad number"),
            ("zero", "zero vector"),
            *wrong_width,
        ],
    )


def test_frequency_rank_falls_back_to_file_order_without_counts(spark, tmp_path):
    (tmp_path / "vectors.txt").write_text(
        "5 2\nw 1 0\nx 1 1\ny 2 0\nz 1 2\nbetter 1 1\n"
    )
    (tmp_path / "questions.txt").write_text(": only\nw x y z\n")
    vectors_df = vector_files.parse_word_vectors(
        read_entries(spark, str(tmp_path / "vectors.txt")), 2
    )
    scores_df = word_vectors.score_analogies(
        vectors_df, read_entries(spark, str(tmp_path / "questions.txt")), vocabulary=4
    )
    assert_rows(scores_df, [(False, "only", 1, 1, 1.0), (True, "total", 1, 1, 1.0)])


def test_missing_header_raises_value_error(spark, tmp_path):
    (tmp_path / "vectors.txt").write_text("word 1 2\n")
    with pytest.raises(ValueError, match="must start with"):
        vector_files.parse_header_dims(
            read_entries(spark, str(tmp_path / "vectors.txt"))
        )
