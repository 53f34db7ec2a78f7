import math
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from rookery.functions.numbers import (
    finite,
    log_sigmoid,
    percent,
    rounded_ratio,
    split_at_baseline,
    square_root,
)
from rookery.runtime import create_small_dataframe


def test_finite_returns_null_for_nan_and_infinity(evaluate):
    expected = {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None}
    assert evaluate(finite("x"), expected, "double") == expected


def test_square_root_returns_null_for_negative_values(evaluate):
    expected = {9: 3.0, 0: 0.0, -1: None}
    assert evaluate(square_root("x"), expected, "bigint") == expected


def test_division_by_zero_returns_null(evaluate):
    assert evaluate(percent(lit(1), "x"), [8, 0], "bigint") == {8: 12.5, 0: None}
    assert evaluate(rounded_ratio(lit(1), "x", 2), [8, 0], "bigint") == {
        8: 0.13,
        0: None,
    }


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**13)), min_size=20
    )
)
@example([(201, 200), (-201, 200), (1, 8), (-1, 8), (0, 3), (2, 3)])
def test_rounded_ratio_rounds_exact_quotient_half_away_from_zero(spark, pairs):
    actual = (
        create_small_dataframe(spark, pairs, "a bigint, b bigint")
        .select(rounded_ratio("a", "b", 2))
        .collect()
    )
    expected = [
        math.copysign(math.floor(abs(Fraction(100 * a, b)) + Fraction(1, 2)), a) / 100
        for a, b in pairs
    ]
    assert [value for (value,) in actual] == expected


def test_split_at_baseline_treats_baseline_as_below(evaluate):
    expected = {
        0.1: [0.1, None],
        0.0: [None, 0.0],
        -0.1: [None, -0.1],
        None: [None, None],
    }
    assert evaluate(array(*split_at_baseline("x")), expected, "double") == expected


def test_log_sigmoid_stays_finite(evaluate):
    expected = {-5000.0: -5000.0, 0.0: math.log(0.5), 5000.0: 0.0}
    assert evaluate(log_sigmoid("x"), expected, "double") == pytest.approx(expected)
