import math

import pytest

from rookery.operators.significance import (
    chi_square,
    compare_means,
    mann_whitney,
    sample_moments,
)
from tests.support import textbook
from tests.support.compare import assert_rows

CASES = {
    "ordinary": ([1, 2, 2, 3, 10, 25], [2, 3, 3, 4]),
    "one side flat": ([7, 7], [1, 5, 6]),
    "both flat": ([0.1] * 49, [0.7] * 23),
    "all equal": ([3, 3], [3, 3, 3]),
    "alike": ([1, 2], [1, 2]),
    "single": ([4], [1, 2, 3]),
    "one side empty": ([], [1, 2]),
}


@pytest.fixture
def samples(frame):
    rows = [
        (case, group == 0, value)
        for case, pair in CASES.items()
        for group in (0, 1)
        for value in pair[group]
    ]
    invalid_rows = [
        ("ordinary", None, 5),
        ("ordinary", True, None),
        ("ordinary", False, math.nan),
    ]
    return frame("case string, first boolean, x double", [*rows, *invalid_rows])


def test_welch_statistics_match_reference_and_are_null_when_undefined(samples):
    expected = {case: textbook.welch_t_test(*pair) for case, pair in CASES.items()}
    result_df = compare_means(sample_moments(samples, "x", "first", ["case"])).select(
        "case", *expected["ordinary"]
    )
    assert_rows(
        result_df, [(case, *stats.values()) for case, stats in expected.items()]
    )


def test_welch_statistics_match_worked_example(samples):
    result_df = compare_means(
        sample_moments(samples.filter(samples.case == "ordinary"), "x", "first")
    )
    assert_rows(
        result_df.select("t_stat", "welch_df", "cohens_d"),
        [(1.088191, 5.114521, 0.629461)],
        tolerance=1e-6,
    )


def test_mann_whitney_handles_ties_and_empty_samples(samples, at_any_size):
    expected = [
        (case, *textbook.mann_whitney_u_test(*pair)) for case, pair in CASES.items()
    ]
    assert_rows(mann_whitney(samples, "x", "first", ["case"]), expected)


@pytest.mark.parametrize(
    ("table", "correction", "statistic", "dof"),
    [
        ([(10, 20, 0), (30, 40, 0), (0, 0, 0)], True, 0.446429, 1),
        ([(10, 20, 0), (30, 40, 0)], False, 0.793651, 1),
        ([(5, 5, 0), (5, 6, 0)], True, 0.0, 1),
        ([(4, 0, 2), (0, 4, 2)], True, 8.0, 2),
        ([(1, 2, 3)], True, None, 0),
    ],
)
def test_chi_square_ignores_all_zero_rows_and_columns(
    frame, table, correction, statistic, dof
):
    result_df = chi_square(
        frame("a bigint, b bigint, c bigint", table), ["a", "b", "c"], correction
    )
    assert_rows(
        result_df.select("n", "chi_square", "dof"),
        [(sum(map(sum, table)), statistic, dof)],
        tolerance=1e-6,
    )
