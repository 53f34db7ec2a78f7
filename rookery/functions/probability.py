"""Tail probabilities for aggregated rows.

Spark SQL has no special functions, but it ships with Apache Commons Math, which ``java_method``
can call without a Python worker.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    java_method,
    lit,
    log1p,
    sequence,
    signum,
    sqrt,
    when,
)

from rookery.functions import ColumnOrName, as_column

# Above this many degrees of freedom the incomplete beta function loses precision, while the
# normalizing transformation of Hill (1970) is exact to double precision.
_LARGE_DOF = 5_000
_BISECTION_STEPS = 58


def normal_two_sided(z: ColumnOrName) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    z_score = as_column(z)
    return when(z_score <= 0, 1.0).when(
        z_score > 0, _call_special_function("Erf", "erfc", z_score / math.sqrt(2))
    )


def student_two_sided(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution."""
    t_squared = F.pow(as_column(t), 2)
    dof_col = as_column(dof).cast("double")
    log_term = (dof_col - 0.5) * log1p(t_squared / dof_col)
    z_score = sqrt(log_term) * (1 + (log_term + 3) / (48 * F.pow(dof_col - 0.5, 2)))
    p_central = _call_special_function(
        "Beta",
        "regularizedBeta",
        t_squared / (dof_col + t_squared),
        lit(0.5),
        dof_col / 2,
    )
    p_tails = _call_special_function(
        "Beta",
        "regularizedBeta",
        dof_col / (dof_col + t_squared),
        dof_col / 2,
        lit(0.5),
    )
    return when(
        t_squared.isNotNull() & (dof_col > 0),
        when(dof_col > _LARGE_DOF, normal_two_sided(z_score))
        .when(t_squared < 1, 1 - p_central)
        .otherwise(p_tails),
    )


def student_critical(confidence: float, dof: ColumnOrName) -> Column:
    """Return the two-sided Student's t critical value for ``confidence``, using bisection on log(t)."""
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")

    def bisect_step(log_t: Column, step: Column) -> Column:
        return log_t + signum(
            student_two_sided(exp(log_t), dof) - (1 - confidence)
        ) * F.pow(2, 4 - step)

    return exp(
        aggregate(sequence(lit(0), lit(_BISECTION_STEPS)), lit(0.0), bisect_step)
    )


def chi_square_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square upper-tail probability at ``statistic``."""
    stat_col = as_column(statistic)
    dof_col = as_column(dof)
    return when(
        stat_col.isNotNull() & (dof_col > 0),
        _call_special_function("Gamma", "regularizedGammaQ", dof_col / 2, stat_col / 2),
    )


def _call_special_function(class_name: str, name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    return java_method(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(name), *double_args
    ).cast("double")
