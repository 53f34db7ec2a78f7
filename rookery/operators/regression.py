"""Unregularized regression. Spark aggregates the rows, so driver-side work scales with the model, not the data."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    when,
)

from rookery.functions import ColumnOrName, as_column
from rookery.functions.numbers import finite, log_sigmoid, sigmoid
from rookery.operators.aggregates import varies
from rookery.operators.joins import lookup_join
from rookery.runtime import Scratch, fits_broadcast, materialize, create_small_dataframe

MAX_NEWTON_STEPS = 200

# Predictors are collinear if their correlation matrix has an eigenvalue this close to zero.
_COLLINEARITY_TOLERANCE = 1e-12

_FIT_SCHEMA = (
    "term string, coefficient double, std_error double, n bigint, r_squared double"
)


def least_squares(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Fit ordinary least squares with an intercept in one pass, using rows where all model columns are finite.

    Returns one row per ``term``, with ``coefficient``, ``std_error``, ``n`` and ``r_squared``. The double
    columns are null if the fit isn't unique or has no residual degrees of freedom.
    """
    n, means, covariance = _compute_moments(df, [*predictors, target])
    terms = ["intercept", *predictors]
    inverse = _invert_covariance(covariance[:-1, :-1]) if n > len(terms) else None
    if inverse is None:
        return create_small_dataframe(
            df.sparkSession,
            [(term, None, None, n, None) for term in terms],
            _FIT_SCHEMA,
        )

    predictor_means = means[:-1]
    slopes = inverse @ covariance[:-1, -1]
    residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
    variance_factors = np.append(
        1 + predictor_means @ inverse @ predictor_means, np.diag(inverse)
    )
    coefficients = [means[-1] - slopes @ predictor_means, *slopes]
    std_errors = np.sqrt(variance_factors * residual_variance / (n - len(terms)))
    r_squared = (
        1 - residual_variance / covariance[-1, -1] if covariance[-1, -1] else None
    )
    fit = [
        (*estimate, n, r_squared) for estimate in zip(terms, coefficients, std_errors)
    ]
    return create_small_dataframe(df.sparkSession, fit, _FIT_SCHEMA)


def _compute_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and covariance matrix over rows where all ``columns`` are finite."""
    complete_cases = df.select([finite(name).alias(name) for name in columns]).dropna()
    covar_exprs = [
        when(varies(a) & varies(b), covar_pop(a, b)).otherwise(0.0)
        for a, b in combinations_with_replacement(columns, 2)
    ]
    n, means, upper = complete_cases.agg(
        count("*"), array(*map(avg, columns)), array(*covar_exprs)
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper
    return n, np.array(means), covariance + np.triu(covariance, 1).T


def _invert_covariance(covariance: np.ndarray) -> np.ndarray | None:
    """Invert via the correlation matrix, so that predictor scale doesn't matter. Return None if singular."""
    std_devs = np.sqrt(np.diag(covariance))
    if not std_devs.all():
        return None
    scale = np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(covariance / scale)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.inv(covariance / scale) / scale


def logistic_curves(
    df: DataFrame, x: ColumnOrName, success: ColumnOrName, by: str
) -> DataFrame:
    """Fit ``P(success) = sigmoid(intercept + slope * x)`` by maximum likelihood per group, for any number of groups.

    Returns ``by``, ``n``, ``intercept`` and ``slope``. The last two are null unless successes and
    failures overlap in ``x``, as there is no unique finite optimum otherwise. The input is scanned once;
    Newton's method runs on the counts per distinct ``x``, with each curve's state stored as one DataFrame row.
    """
    spark = df.sparkSession
    points = df.select(
        col(by).alias("curve"),
        finite(x).alias("x"),
        as_column(success).alias("success"),
    ).dropna()
    outcomes = count_if("success").alias("wins"), count_if(~col("success")).alias(
        "losses"
    )
    with Scratch(spark) as scratch:
        counts = scratch.write(points.groupBy("curve", "x").agg(*outcomes))

        def checkpoint(curves: DataFrame, write=scratch.write) -> DataFrame:
            # `curves` has no more rows than `counts`. When small, it is faster to collect than to write.
            return (
                spark.createDataFrame(curves.toArrow(), curves.schema)
                if fits_broadcast(counts)
                else write(curves)
            )

        curves = checkpoint(_initial_estimates(counts))
        for _ in range(MAX_NEWTON_STEPS):
            if curves.filter("moving").isEmpty():
                level, slope = _trial_point()
                coefficients = (level - slope * col("centre")).alias(
                    "intercept"
                ), slope.alias("slope")
                return checkpoint(
                    curves.select(col("curve").alias(by), "n", *coefficients),
                    materialize,
                )
            curves = checkpoint(_apply_newton_step(curves, counts))
    raise ArithmeticError(
        f"the logistic fit did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _initial_estimates(counts: DataFrame) -> DataFrame:
    """Initialize each curve's state: the best ``level`` and ``slope`` for ``x - centre``, and the next trial step."""
    success_x = when(col("wins") > 0, col("x"))
    failure_x = when(col("losses") > 0, col("x"))
    overlap = coalesce(
        (F.min(success_x) < F.max(failure_x)) & (F.min(failure_x) < F.max(success_x)),
        lit(False),
    )
    return counts.groupBy("curve").agg(
        F.sum(col("wins") + col("losses")).alias("n"),
        (
            (
                greatest(F.min(success_x), F.min(failure_x))
                + least(F.max(success_x), F.max(failure_x))
            )
            / 2
        ).alias("centre"),
        *(
            when(overlap, 0.0).alias(name)
            for name in ("level", "slope", "level_step", "slope_step")
        ),
        lit(-np.inf).alias("likelihood"),
        overlap.alias("moving"),
    )


def _trial_point() -> tuple[Column, Column]:
    return col("level") + col("level_step"), col("slope") + col("slope_step")


def _apply_newton_step(curves: DataFrame, counts: DataFrame) -> DataFrame:
    """Accept each curve's trial point and compute the next step, or halve the step if the likelihood decreased."""
    (level, slope), x, wins, losses = (
        _trial_point(),
        col("x") - col("centre"),
        col("wins"),
        col("losses"),
    )
    logit = level + slope * x
    residual = wins * sigmoid(-logit) - losses * sigmoid(logit)
    weight = (wins + losses) * sigmoid(logit) * sigmoid(-logit)
    terms = {
        "reached": wins * log_sigmoid(logit) + losses * log_sigmoid(-logit),
        "g0": residual,
        "g1": residual * x,
    }
    terms |= {"h00": weight, "h01": weight * x, "h11": weight * x * x}
    joined = lookup_join(
        counts, curves.filter("moving"), "curve", "inner", spread_by=["x"]
    )
    sums = joined.groupBy(*curves.columns).agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )

    log_lik, g0, g1, h00, h01, h11 = map(col, terms)
    determinant = h00 * h11 - h01 * h01
    steps = {
        "level_step": (h11 * g0 - h01 * g1) / determinant,
        "slope_step": (h00 * g1 - h01 * g0) / determinant,
    }
    gain = steps["level_step"] * g0 + steps["slope_step"] * g1
    accepted = {
        "level": level,
        "slope": slope,
        **steps,
        "likelihood": log_lik,
        "moving": gain >= -1e-12 * log_lik,
    }
    halved = {name: col(name) / 2 if name in steps else col(name) for name in accepted}
    is_worse = log_lik < col("likelihood") * (1 + 1e-12)
    updated = sums.withColumns(
        {
            name: when(is_worse, halved[name]).otherwise(accepted[name])
            for name in accepted
        }
    )
    return updated.drop(*terms).unionByName(curves.filter(~col("moving")))
