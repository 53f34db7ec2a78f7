import math

import pytest
from pyspark.sql.functions import coalesce, col, lit

from rookery.functions.probability import (
    chi_square_tail,
    normal_two_sided,
    student_critical,
    student_two_sided,
)
from tests.support import textbook

SCORES = [0.0, 1e-9, 0.3, 1.0, 2.5, 8.0, 40.0]


def test_normal_p_value_is_capped_at_one(evaluate):
    expected = {-0.5: 1.0, **{z: math.erfc(z / math.sqrt(2)) for z in SCORES}}
    assert evaluate(normal_two_sided("x"), expected, "double") == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize(
    ("dof", "closed_form"),
    [
        (1, lambda t: 1 - 2 * math.atan(t) / math.pi),
        (2, lambda t: 1 - t / math.sqrt(2 + t * t)),
    ],
)
def test_student_t_p_value_matches_closed_forms(evaluate, dof, closed_form):
    p_values = evaluate(student_two_sided(-col("x"), lit(dof)), SCORES, "double")
    assert p_values == pytest.approx({t: closed_form(t) for t in SCORES}, abs=1e-13)


@pytest.mark.parametrize("dof", [5.114521, 80, 4_999, 5_001, 20_000])
def test_student_t_p_value_matches_integrated_density(evaluate, dof):
    p_values = evaluate(student_two_sided("x", lit(dof)), SCORES, "double")
    assert p_values == pytest.approx(
        {t: textbook.student_t_p_value(t, dof) for t in SCORES}, abs=2e-11
    )


def test_student_t_p_value_converges_to_normal(evaluate):
    p_values = evaluate(student_two_sided("x", lit(10**15)), SCORES, "double")
    assert p_values == pytest.approx(
        {t: math.erfc(t / math.sqrt(2)) for t in SCORES}, rel=1e-9
    )


def test_critical_values_match_t_table(evaluate):
    expected = {
        1: 12.7062047362,
        2: 4.30265272975,
        30: 2.04227245630,
        10**12: 1.95996398454,
    }
    assert evaluate(student_critical(0.95, "x"), expected, "bigint") == pytest.approx(
        expected, rel=1e-10
    )


def test_rejects_out_of_range_confidence_level(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        student_critical(95, "x")


def test_chi_square_p_value_matches_closed_forms(evaluate):
    p_values_dof1, p_values_dof2 = (
        evaluate(chi_square_tail("x", lit(dof)), SCORES, "double") for dof in (1, 2)
    )
    assert p_values_dof1 == pytest.approx(
        {x: math.erfc(math.sqrt(x / 2)) for x in SCORES}, rel=1e-11
    )
    assert p_values_dof2 == pytest.approx(
        {x: math.exp(-x / 2) for x in SCORES}, rel=1e-11
    )


def test_zero_or_null_degrees_of_freedom_return_null(evaluate):
    first_non_null = coalesce(
        student_two_sided(lit(1), "x"),
        chi_square_tail(lit(1), "x"),
        student_critical(0.9, "x"),
    )
    assert evaluate(first_non_null, [0, None], "bigint") == {0: None, None: None}
