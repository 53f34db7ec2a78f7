import math

import pytest

from rookery.operators.correlation import correlation_matrix, partial_correlations
from rookery.operators.regression import least_squares, logistic_curves
from tests.support.compare import assert_rows


def test_correlation_matrix_uses_pairwise_complete_rows(frame):
    rows = [
        ("a", 1, 2.0, 0.1),
        ("b", 2, math.nan, 0.1),
        ("c", 3, 1.0, 0.1),
        ("d", 4, 9.0, 0.1),
        ("e", None, 3.0, 0.2),
    ]
    matrix_df = correlation_matrix(
        frame("label string, x int, y double, z double", rows)
    )
    assert matrix_df.count() == 9
    expected = [("x", "x", 4, 1.0), ("x", "y", 3, 0.675845), ("x", "z", 4, None)]
    assert_rows(matrix_df.filter("col_a = 'x'"), expected, tolerance=1e-6)


def test_partial_correlation_is_null_when_control_is_collinear(frame):
    df = frame(
        "x double, target double, control double",
        [(0.3 * n, n * n % 7, 0.1 * n) for n in range(20)],
    )
    (row,) = partial_correlations(df, ["x"], "target", "control", "name").collect()
    assert row.n == 20 and row.r is not None and row.partial_r is None


def test_least_squares_recovers_exact_coefficients(frame):
    rows = [(3 + 2 * a - 0.5 * b, a, b) for a in range(4) for b in range(3)] + [
        (1.0, None, 2),
        (math.inf, 1, 1),
    ]
    fit_df = least_squares(
        frame("y double, a bigint, b bigint", rows), "y", ["a", "b"]
    ).drop("std_error")
    assert_rows(
        fit_df, [("intercept", 3.0, 12, 1.0), ("a", 2.0, 12, 1.0), ("b", -0.5, 12, 1.0)]
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(n * n, n, 3 * n + 1) for n in range(30)], id="collinear"),
        pytest.param([(n * n, n, 0.1) for n in range(49)], id="constant"),
        pytest.param([(1, 0, 0), (2, 1, 0), (4, 0, 1)], id="too few rows"),
    ],
)
def test_least_squares_returns_null_coefficients_for_degenerate_input(frame, rows):
    fit_df = least_squares(frame("y double, a double, b double", rows), "y", ["a", "b"])
    assert_rows(
        fit_df,
        [(term, None, None, len(rows), None) for term in ("intercept", "a", "b")],
    )


def test_logistic_coefficients_are_null_unless_classes_overlap(frame):
    outcomes = {
        "two levels": [(0, True)]
        + [(0, False)] * 3
        + [(100, True)] * 3
        + [(100, False)],
        "far outlier": [(0, True)]
        + [(0, False)] * 3
        + [(1, True)] * 3
        + [(1, False), (10**6, True)],
        "separated": [(0, False), (1, True)],
        "touching": [(0, False), (1, False), (1, True), (2, True)],
        "one level": [(5, False), (5, True)],
        "one outcome": [(0, True), (1, True)],
    }
    points = [(case, *row) for case, rows in outcomes.items() for row in rows]
    slopes = {"two levels": math.log(9) / 100, "far outlier": math.log(9)}
    expected = [
        (case, len(rows), -math.log(3) if case in slopes else None, slopes.get(case))
        for case, rows in outcomes.items()
    ]
    assert_rows(
        logistic_curves(
            frame("case string, x bigint, won boolean", points), "x", "won", "case"
        ),
        expected,
    )


def test_logistic_curves_fits_many_groups_in_one_call(frame, at_any_size):
    odds = {curve: 2 + curve % 5 for curve in range(1_000)}
    points = [
        (curve, *point)
        for curve in odds
        for point in [(0, True), (0, False), (1, False), *[(1, True)] * odds[curve]]
    ]
    fit_df = logistic_curves(
        frame("curve bigint, x bigint, won boolean", points), "x", "won", "curve"
    )
    assert_rows(
        fit_df, [(curve, 3 + odds[curve], 0.0, math.log(odds[curve])) for curve in odds]
    )
