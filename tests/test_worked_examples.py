"""Tests against hand-computed results on small synthetic tables, plus metamorphic tests comparing two runs."""

import math

import pytest

from millrace.plans import (
    ads,
    auctions,
    forecasting,
    quizzes,
    sentiment,
    word_vectors,
)
from millrace.runtime import run_concurrently
from tests.support import assert_rows, lookup_lines


def padded(length, *leading_values):
    return [*map(float, leading_values), *[0.0] * (length - len(leading_values))]


def add_row_numbers(rows):
    return [(row_number, *row) for row_number, row in enumerate(rows)]


def test_quiz_reports(spark, make_tables):
    attempts = [
        (7, 1.0, "-"),
        (None, 2.0, "0.5"),
        (7, 3.0, "2.00"),
        (8, 4.0, "2"),
        (9, 20.0, None),
    ]
    rows = [
        ("c", "Loops A", n, student, *[None] * 4, grade, q1, *[None] * 5)
        for n, student, grade, q1 in add_row_numbers(attempts)
    ]
    data_dir = make_tables(
        quiz_attempts=[
            *rows,
            ("c", "Loops B", 0, *[None] * 12),
            ("d", "loops", 0, *[None] * 12),
        ]
    )
    assert_rows(
        quizzes.quiz_workbook_preview(spark, data_dir),
        [
            ("c", n, "Loops A-grades.xlsx", 2, 5, student, None, grade)
            for n, student, grade, _ in add_row_numbers(attempts)
        ],
    )
    profile_df = quizzes.quiz_column_profile(spark, data_dir).filter(
        "n_rows > 1 AND column_name IN ('q1', 'student_id')"
    )
    assert_rows(
        profile_df.drop("quiz"), [("q1", 5, 1, 1, 4), ("student_id", 5, 1, 0, 3)]
    )
    assert_rows(
        quizzes.quiz_grade_box_stats(spark, data_dir),
        [("c", "Loops A", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 0, 1)],
    )
    assert_rows(
        quizzes.quiz_score_extremes(spark, data_dir),
        [("c", "Loops A", 1, 2, "7", 2.0, 2)],
    )


def test_auction_design_matrix(spark, make_tables):
    outcomes = [("a", 1), ("b", 0), ("c", 1), ("new", None), (None, 1)]
    data_dir = make_tables(
        auctions=[
            (n, category, "US", 1, 7, "Mon", 2.0, 1.0, label)
            for n, category, label in add_row_numbers(outcomes)
        ]
    )
    assert_rows(
        auctions.auction_design_matrix(spark, data_dir).select(
            "line_no", "category", "indicators"
        ),
        add_row_numbers(
            [
                ("a", "10111"),
                ("b", "01111"),
                ("a", "10111"),
                ("new", "00111"),
                (None, "00111"),
            ]
        ),
    )


def make_movie_tables(make_tables, test_rating):
    pairs_by_split = {
        "train": [(1, 10), (2, 10), (2, 11), (3, 12)],
        "test": [(1, 12), (3, 10), (4, 10), (4, 12)],
    }
    ratings = [
        (
            split,
            user,
            movie,
            test_rating if split == "test" else user + 1.0,
            *[None] * 6,
        )
        for split, pairs in pairs_by_split.items()
        for user, movie in pairs
    ]
    movie_metadata = lookup_lines(
        movies=[
            (10, None, "Draft"),
            (10, None, "Final"),
            (11, None, None),
            (12, None, "Third"),
        ],
        directors=[(10, None, "Ann"), (10, None, "Bo"), (99, None, "Cy")],
        actors=[(10, None, "Zed"), (10, None, "Ann"), (10, None, "Zed")],
        genres=[(12, None, "Farce")],
    )
    return make_tables(
        movie_ratings=add_row_numbers(ratings), lookup_lines=movie_metadata
    )


@pytest.mark.parametrize(
    "query", [sentiment.sentiment_paragraph_vectors, sentiment.sentiment_frozen_vectors]
)
def test_flipping_test_labels_only_permutes_confusion_matrix(spark, make_tables, query):
    def generate_posts(test_labels):
        for n in range(45):
            split, labels = (
                ("train", ("pos", "neg")) if n < 30 else ("test", test_labels)
            )
            yield n, None, split, labels[
                n % 2
            ], f"{('good nice', 'poor sad')[n % 2]} word{n % 7} " * 5

    data_dirs = [
        make_tables(posts=list(generate_posts(labels)))
        for labels in (("pos", "neg"), ("neg", "pos"))
    ]
    baseline_df, flipped_df = run_concurrently(
        spark, lambda data_dir: query(spark, data_dir), data_dirs
    )
    expected = flipped_df.select("model", "fp", "tn", "tp", "fn").collect()
    assert_rows(baseline_df.select("model", "tp", "fn", "fp", "tn"), expected)


def test_gaussian_naive_bayes_with_two_unit_variance_classes(spark, make_tables):
    points = [(-1, 0), (1, 0), (1, 1), (3, 1), (1.5, None)]
    data_dir = make_tables(
        embeddings=[
            (n, padded(64, x), label) for n, x, label in add_row_numbers(points)
        ]
    )
    scores_df = sentiment.gaussian_nb_scores(spark, data_dir).filter("vec_id IN (0, 4)")
    assert_rows(
        scores_df,
        [(0, 0, 0, 1 / (1 + math.exp(-4))), (4, None, 1, 1 / (1 + math.exp(-1)))],
        tolerance=1e-6,
    )


def test_similarity_queries_on_four_word_vectors(spark, make_tables):
    vectors = {"a": (2, 0), "b": (3, 4), "c": (0, 1), "d": (-4, 3)}
    lines = [
        " ".join(map(str, [word, *padded(32, *vector)]))
        for word, vector in vectors.items()
    ]
    data_dir = make_tables(
        lookup_lines=lookup_lines(analogies=["A b c d"], vectors=lines)
    )
    assert_rows(
        word_vectors.word_similarities(spark, data_dir),
        [(0, 4, 0.6, -4 / math.sqrt(41 * 32))],
    )
    assert_rows(
        word_vectors.most_similar_words_cosmul(spark, data_dir),
        [(0, 1, "d", 0.5 * 0.8 / 0.100001)],
    )
    assert_rows(
        word_vectors.odd_word_out(spark, data_dir), [(0, 4, "a", 1 / math.sqrt(10))]
    )


def test_series_interpolation_autocorrelation_and_max_gap(spark, make_tables):
    values = [(0, 9.0), (0, 1.0), (3, 4.0), (4, 5.0), (4, None)]
    data_dir = make_tables(
        series_values=[
            (n, 1, "monthly", None, t, y) for n, t, y in add_row_numbers(values)
        ]
    )
    assert_rows(
        forecasting.monthly_series_filled(spark, data_dir),
        [(1, t, t + 1.0, t in (1, 2)) for t in range(5)],
    )
    correlations = [(1, 1, 0.4), (1, 2, -0.1), (1, 3, -0.4), (1, 4, -0.4)]
    assert_rows(forecasting.series_autocorrelation(spark, data_dir), correlations)
    large_gap_dir = make_tables(
        series_values=[
            (0, 8, "monthly", None, 0, 1.0),
            (1, 8, "monthly", None, 2_000_000_000, 1.0),
        ]
    )
    with pytest.raises(Exception, match="series 8 has a gap"):
        forecasting.monthly_series_filled(spark, large_gap_dir).collect()
    sparse_df = spark.range(2).selectExpr(
        "id line_no", "1L series_id", "'monthly' kind", "int(3e6 * id) t", "6e6 * id y"
    )
    filled_df = forecasting.build_monthly_series(sparse_df, max_gap=None)
    assert_rows(
        filled_df.selectExpr("count(*)", "max(t)", "max(abs(y - 2 * t))"),
        [(3_000_001, 3_000_000, 0.0)],
    )


def test_bid_book_and_submarkets(spark, make_tables):
    bids = [
        (7, "k", 0.2, 1.0),
        (3, "k", 0.5, 2.0),
        (3, "j", 0.1, None),
        (9, "z", 0.3, 4.0),
        (5, "z", 0.9, None),
    ]
    data_dir = make_tables(
        ad_bids=[(n, 1, *bid) for n, *bid in add_row_numbers(bids)],
        ad_queries=add_row_numbers([(1, "k"), (1, "j"), (2, "z")]),
    )
    expected_book = [
        (1, "k", 2, "7:20:100,3:50:200", 3, 50),
        (1, "j", 1, "3:10:200", 3, 10),
        (1, "z", 1, "9:30:400", 9, 30),
    ]
    assert_rows(ads.ad_bid_book(spark, data_dir), expected_book)
    assert_rows(
        ads.ad_independent_submarkets(spark, data_dir),
        [(1, 3, 2, 2, 300, 2), (1, 9, 1, 1, 400, 0)],
    )
