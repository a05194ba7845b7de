import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.functions.distributions import chi_squared_tail
from millrace.operators.models import levels, linear, logistic
from millrace.plans import auctions, auctions_sql
from millrace.runtime import create_local_df
from millrace.sources.delimited import write_csv
from millrace.sources.tables import load
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    get_test_id,
    run_sql,
)

QUERIES = [
    (auctions.auction_band_matches, auctions_sql.BAND_MATCHES_SQL),
    (auctions.auction_merged_levels, auctions_sql.MERGED_LEVELS_SQL),
    (auctions.auction_design_matrix, auctions_sql.DESIGN_MATRIX_SQL),
    (auctions.gradient_descent_line, auctions_sql.GRADIENT_DESCENT_SQL),
]


@pytest.fixture(scope="module")
def odd(make_tables):
    rows = [
        ("maps", "USD", 1, 10, "Mon", 2.0, 1.0, 1),
        ("Maps", "USD", 2, 3, "Mon", 4.0, 2.0, 0),
        ("Maps", "USD", 2, 3, "Mon", 4.0, 2.0, 0),
        ("Éclairs", "", 3, 7, "Tue", 9e5, 7e5, 1),
        ("only broken", "EUR", 3, 5, "Wed", NAN, 1.0, 1),
        ("Maps", "USD", 3, 5, "Wed", 1.0, INF, 1),
        ("Maps", None, None, None, "Tue", 3.0, 1.0, 9),
        (None, "USD", 1, 3, "Mon", 2.0, 1.0, None),
    ]
    return make_tables(auctions=[(line_no, *row) for line_no, row in enumerate(rows)])


@pytest.fixture(scope="module")
def design(small):
    """Return the full model's design matrix columns and the labels, using the level mapping computed in SQL."""
    columns, rows = run_sql(
        "FROM auctions WHERE COLUMNS(*) IS NOT NULL AND competitive IN (0, 1)", small
    )
    data = dict(zip(columns, zip(*rows)))
    merged_levels = {
        (factor, level): label
        for factor, level, _, _, label in run_sql(
            auctions_sql.MERGED_LEVELS_SQL, small
        )[1]
    }
    terms = {"intercept": np.ones(len(rows))} | {
        name: np.array(data[name], float) for name in auctions.NUMERIC_FEATURES
    }
    for factor in auctions.FACTORS:
        labels = np.array([merged_levels[factor, str(level)] for level in data[factor]])
        for label in sorted(set(labels), key=int if factor == "duration_days" else str)[
            1:
        ]:
            terms[f"{factor}={label}"] = 1.0 * (labels == label)
    return terms, np.array(data["competitive"])


def fit_logistic_irls(terms, y):
    """Fit a logistic regression by iteratively reweighted least squares and return coefficient rows and deviance."""
    x, beta = np.column_stack(list(terms.values())), np.zeros(len(terms))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        sqrt_weights = np.sqrt(np.maximum(p * (1 - p), 1e-300))
        beta = np.linalg.lstsq(
            x * sqrt_weights[:, None],
            sqrt_weights * (x @ beta) + (y - p) / sqrt_weights,
        )[0]
    std_errors = np.sqrt(np.diag(np.linalg.inv((x.T * sqrt_weights**2) @ x)))
    rows = [
        (term, coef, se, coef / se, math.erfc(abs(coef / se) / math.sqrt(2)))
        for term, coef, se in zip(terms, beta, std_errors)
    ]
    return rows, 2 * np.logaddexp(0, (1 - 2 * y) * (x @ beta)).sum()


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=get_test_id)
def test_query_matches_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "percents, labels",
    [((10, 14, 18), "aaa"), ((10, 18, 14), "abb"), ((10, 15, 20), "abc")],
)
def test_merged_levels_use_label_of_last_similar_level(spark, percents, labels):
    rows = [
        (level, int(i < percent))
        for level, percent in zip("abc", percents)
        for i in range(100)
    ]
    rates_df = levels.compute_level_rates(
        create_local_df(spark, rows, "f string, y int"), ["f"], "y"
    )
    assert_rows(
        levels.merge_similar_levels(rates_df).select("level", "merged_level"),
        zip("abc", labels),
    )


def test_full_model(spark, small, design):
    assert_rows(
        auctions.auction_logit_coefficients(spark, small),
        fit_logistic_irls(*design)[0],
        1e-6,
    )


def test_strongest_predictor(spark, small, design):
    terms, y = design
    strongest_term = max(
        fit_logistic_irls(terms, y)[0][1:], key=lambda row: abs(row[1])
    )[0]
    expected, _ = fit_logistic_irls(
        {term: terms[term] for term in ("intercept", strongest_term)}, y
    )
    assert_rows(auctions.auction_strongest_predictor(spark, small), expected, 1e-6)


def test_reduced_model(spark, small, design):
    terms, y = design
    full_rows, full_deviance = fit_logistic_irls(terms, y)
    selected_terms = {
        term: terms[term]
        for term, *_, p_value in full_rows
        if p_value < 0.05 or term == "intercept"
    }
    reduced_rows, reduced_deviance = fit_logistic_irls(selected_terms, y)
    deviance_diff = reduced_deviance - full_deviance
    n_dropped = len(terms) - len(selected_terms)
    expected = [
        (*row, deviance_diff, n_dropped, chi_squared_tail(deviance_diff, n_dropped))
        for row in reduced_rows
    ]
    assert_rows(auctions.auction_reduced_model(spark, small), expected, 1e-6)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_study_uses_exact_train_fraction_and_is_calibrated(spark, request, tables):
    scores = auctions.auction_competition_study(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    train = scores[scores.subset == "train"]
    assert len(train) == round(0.6 * len(scores))
    log_likelihoods = {}
    for model in "p_full", "p_single", "p_reduced":
        assert scores[model].between(0, 1).all()
        assert train[model].mean() == pytest.approx(train.competitive.mean(), abs=1e-6)
        log_likelihoods[model] = np.log(
            np.where(train.competitive, train[model], 1 - train[model])
        ).sum()
    assert log_likelihoods["p_full"] >= max(log_likelihoods.values()) - 1e-9


def test_study_job_reads_csv_and_ignores_test_labels(spark, tiny, tmp_path):
    original_df = auctions.auction_competition_study(spark, tiny)
    flipped_df = load(spark, tiny, "auctions").join(
        original_df.select("line_no", "subset"), "line_no", "left"
    )
    flipped_df = flipped_df.withColumn(
        "competitive", F.expr("IF(subset = 'test', 1 - competitive, competitive)")
    )
    write_csv(flipped_df.drop("subset"), str(tmp_path / "csv"))
    auctions.run_competition_study(spark, str(tmp_path / "csv"), str(tmp_path / "out"))

    results = {
        path.stem: spark.read.parquet(str(path))
        for path in (tmp_path / "out").iterdir()
    }
    assert_rows(
        results["scores"].drop("competitive"),
        original_df.drop("competitive").collect(),
        1e-6,
    )
    assert (
        results["left_out"].agg(F.sum("n_rows")).first()[0]
        == flipped_df.count() - original_df.count()
    )
    assert results["single_coefficients"].count() == 2
    assert results["deviance_test"].count() == results["overdispersion"].count() == 1


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], (0, None, None, None, None)),
        ([1], (1, None, None, None, None)),
        ([0, 0], (2, 0.0, 0.0, None, None)),
        ([1, 0, 0], (3, 1 / 3, 8 / 27, 2.25, math.exp(-2.25 / 2))),
    ],
)
def test_overdispersion(spark, values, expected):
    assert_rows(
        logistic.overdispersion_test(create_local_df(spark, zip(values), "x int"), "x"),
        [expected],
    )


def test_least_squares_returns_null_weights_when_rank_deficient(spark):
    feature_fns = {
        "exact": lambda i: i * i,
        "collinear": lambda i: 0.1 * i + 3,
        "constant": lambda i: 0.1,
    }
    rows = [
        (name, i, b(i), 1 + 2 * i - 3 * b(i))
        for name, b in feature_fns.items()
        for i in range(6)
    ]
    fits_df = linear.fit_least_squares(
        create_local_df(spark, rows, "g string, a double, b double, y double"),
        ["a", "b"],
        "y",
        ["g"],
    )
    weights = {row.g: row.weights for row in fits_df.collect()}
    assert weights == {
        "exact": pytest.approx([1, 2, -3]),
        "collinear": None,
        "constant": None,
    }


@pytest.mark.parametrize(
    "settings, line",
    [
        ({"steps": 1}, (0.6, 1.0)),
        ({"steps": 0, "slope": -1.0}, (0.0, -1.0)),
        ({"steps": 1, "slope": 2.0, "penalty": "l2"}, (0.0, 1.94)),
        ({"steps": 3000, "penalty": "none"}, (0.0, 2.0)),
    ],
)
def test_gradient_descent_job(spark, tmp_path, settings, line):
    (tmp_path / "points.csv").write_text("1,2\n2,4\n")
    auctions.run_gradient_descent(
        spark, str(tmp_path / "points.csv"), str(tmp_path), rate=0.1, **settings
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "line.parquet")).select("intercept", "slope"),
        [line],
    )
