import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.functions import arrow, scalars, text, vectors
from millrace.functions.distributions import chi_squared_tail
from millrace.runtime import create_local_df
from tests.support import INF, NAN


def evaluate_expression(spark, expression, data_type, values):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_parse_duration_seconds(spark):
    cases = {
        "12 mins 5 secs": 725,
        "10 mins": 600,
        "1 min 1 sec": 61,
        "45 secs": 45,
        None: 0,
        **dict.fromkeys(
            [
                "",
                "-",
                "2 hours 3 mins",
                "5 secs 1 min",
                " 1 min",
                "1 min\n",
                "9" * 30 + " mins",
            ]
        ),
    }
    assert evaluate_expression(
        spark, scalars.parse_duration_seconds("x"), "string", cases
    ) == list(cases.values())


def test_parse_number(spark):
    cases = {
        "3.50": 3.5,
        "+2": 2.0,
        "-0.25": -0.25,
        **dict.fromkeys(["-", " 1", "1e3", "NaN", "1,5", "٣", None]),
    }
    assert evaluate_expression(
        spark, scalars.parse_number("x"), "string", cases
    ) == list(cases.values())


def test_rounding(spark):
    assert evaluate_expression(
        spark, scalars.round_half_up("x", 2), "double", [1.005 - 1e-12, 1.0049, -1.005]
    ) == [1.01, 1.0, -1.0]
    assert evaluate_expression(
        spark, scalars.to_cents("x"), "double", [0.29, 0.004, NAN, -INF, 1e300]
    ) == [29, 0, None, None, None]


def test_word_length_is_measured_in_code_points_before_lowercasing(spark):
    assert evaluate_expression(
        spark, text.words("x"), "string", ["İİ 🙂🙂 🙂🙂🙂\x0bAB\xa0C,\r\n"]
    ) == [["🙂🙂🙂", "ab\xa0c,"]]


def test_parse_tagged_words(spark):
    assert evaluate_expression(
        spark,
        text.parse_tagged_words("x"),
        "string",
        ["Mira/NNS a/b/c ./. ko/x y/ z/a1"],
    ) == [["mira/NN", "ko/x"]]


def test_unit_vectors_do_not_overflow(spark):
    huge, tiny, zero = evaluate_expression(
        spark,
        vectors.unit("x"),
        "array<double>",
        [[3e200, 4e200], [3e-200, 4e-200], [0.0, 0.0]],
    )
    assert np.allclose([huge, tiny], [0.6, 0.8])
    assert zero is None


@given(st.floats(1e-6, 400), st.integers(1, 60))
def test_chi_squared_tail_matches_closed_form_for_even_degrees_of_freedom(
    statistic, half_dof
):
    poisson_cdf = sum(
        math.exp(-statistic / 2) * (statistic / 2) ** k / math.factorial(k)
        for k in range(half_dof)
    )
    assert chi_squared_tail(statistic, 2 * half_dof) == pytest.approx(
        poisson_cdf, rel=1e-9
    )


def test_chi_squared_tail_edge_cases():
    assert chi_squared_tail(3.841458820694124, 1) == pytest.approx(0.05)
    assert chi_squared_tail(1e8, 1e8) == pytest.approx(0.5, abs=1e-3)
    assert (chi_squared_tail(0, 3), chi_squared_tail(INF, 3)) == (1, 0)


@given(st.lists(st.integers(0, 9), max_size=8), st.integers(1, 7))
def test_rebatching_preserves_rows_and_order(input_sizes, batch_size):
    arrays = np.split(np.arange(sum(input_sizes)), np.cumsum(input_sizes))
    batches = list(
        arrow.rebatch_by_rows(
            (pa.record_batch({"x": array}) for array in arrays), batch_size
        )
    )
    assert [value for batch in batches for value in batch["x"].to_pylist()] == list(
        range(sum(input_sizes))
    )
    assert all(len(batch) == batch_size for batch in batches[:-1])


def test_matrices_round_trip_through_lists_and_bytes():
    matrix = np.arange(12.0).reshape(4, 3)
    assert np.array_equal(arrow.to_matrix(arrow.from_matrix(matrix)[1:]), matrix[1:])
    assert np.array_equal(arrow.from_bytes(arrow.to_bytes(matrix)[1:], 3), matrix[1:])
