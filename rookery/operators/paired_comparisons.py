"""Bradley-Terry strength estimation from pairwise comparison results.

The model has one parameter per contestant, too many for one machine, so all vectors are stored as columns
of a checkpointed table. They are optimized with L-BFGS, which collects only a few inner products to the driver
(Chen, Wang and Zhou, 2014). The Hessian diagonal serves as the preconditioner. Where convergence is slow,
as along a chain of frequent opponents, each connected component of them is solved as a block. Contestants with
the most games need far more precision than the rest to converge, and reach it through diagonal Newton steps.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    try_divide,
    when,
)

from rookery.functions import ColumnOrName, as_column
from rookery.functions.numbers import log_sigmoid, sigmoid
from rookery.operators.aggregates import stack
from rookery.operators.graph import (
    connected_components,
    pinned_edges,
    with_endpoint_values,
)
from rookery.runtime import Scratch

log = logging.getLogger(__name__)

# Number of past updates that L-BFGS keeps. Each adds two columns per pass, and more barely reduce the pass count.
LBFGS_HISTORY_SIZE = 3
MAX_PASSES = 2_000

# Passes before switching to block preconditioning, and the largest component of frequent opponents one task solves.
PLAIN_PASSES = 14
MAX_COMPONENT_SIZE = 2_048

# After TYPICAL_PASSES, only unconverged contestants are updated once all of their Newton steps are below NUDGE.
TYPICAL_PASSES = 10
NUDGE = 1e-3


@dataclass(frozen=True)
class _SolverState:
    """Log strengths, with the log-likelihood and its derivatives at that point.

    Besides ``log_strength``, ``gradient`` and ``curvature``, the table holds the latest updates
    ``move_<i>`` and the resulting gradient decreases ``drop_<i>``, newest first. The two matrices
    hold the inner products of the updates, and of the preconditioned decreases, with each decrease
    and, in the last column, with the gradient. The history only affects the search direction, so it
    uses single precision. ``largest_gap`` is the largest absolute Newton step of any unconverged contestant.
    """

    table: DataFrame
    likelihood: float
    unsettled: int
    largest_gap: float
    move_products: np.ndarray
    drop_products: np.ndarray


def bradley_terry(
    results: DataFrame,
    first: str,
    second: str,
    first_points: ColumnOrName,
    prior_draws: float = 10.0,
    tolerance: float = 0.009,
) -> DataFrame:
    """Return ``games``, ``points`` and fitted ``strength`` per ``contestant``, ignoring games against oneself.

    A contestant of strength s is expected to score s / (s + o) points against one of strength o. Each
    also gets ``prior_draws`` virtual draws against an opponent of strength 1, which makes the solution
    finite and unique. The solver stops only once every strength is provably within a relative
    ``tolerance`` of that solution.
    """
    scratch = Scratch(results.sparkSession)
    contestants, pairs = _aggregate_results(
        results, first, second, as_column(first_points), scratch
    )
    odds = (col("points") + prior_draws / 2) / (
        col("games") - col("points") + prior_draws / 2
    )
    initial, components = (
        contestants.select("vertex", F.log(odds).alias("log_strength")),
        None,
    )
    is_converged = _has_converged(prior_draws, tolerance)

    def evaluate(trial: DataFrame) -> _SolverState:
        derivatives = _with_derivatives(
            trial, with_values(trial, "log_strength"), prior_draws
        )
        with Scratch(results.sparkSession) as temp:
            scaled = (
                _apply_block_preconditioner(temp.write(derivatives), *components)
                if components
                else derivatives
            )
            return _checkpoint_state(scaled, is_converged, scratch)

    with pinned_edges(pairs, contestants) as with_values:
        best, step_size, passes, last_unconverged = evaluate(initial), 1.0, 1, math.inf
        while best.unsettled:
            if passes == MAX_PASSES:
                raise ArithmeticError(
                    f"the strengths did not settle in {MAX_PASSES} passes"
                )
            if passes == PLAIN_PASSES:
                components = _find_small_components(
                    pairs.filter(col("games") >= prior_draws), scratch
                )
            # Diagonal Newton steps fail among frequent opponents, so retry only once the unconverged count has halved.
            if (
                passes >= TYPICAL_PASSES
                and best.largest_gap < NUDGE
                and 2 * best.unsettled <= last_unconverged
            ):
                direction, last_unconverged = (
                    _diagonal_newton_step(is_converged),
                    best.unsettled,
                )
            else:
                direction = _lbfgs_direction(best)
            trial, passes = (
                evaluate(_apply_step(best, step_size * direction)),
                passes + 1,
            )
            if _improves_likelihood(trial, best):
                scratch.release(best.table)
                best, step_size = trial, 1.0
            else:
                scratch.release(trial.table)
                step_size /= 2
    log.info("the strengths settled in %d passes", passes)
    scratch.release(pairs)
    strength = exp("log_strength").alias("strength")
    return contestants.join(best.table, "vertex").select(
        "contestant", "games", "points", strength
    )


def _aggregate_results(
    results: DataFrame, first: str, second: str, first_points: Column, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Aggregate ``games`` and ``points`` per contestant, and per pair of opponents for ``a`` against ``b``.

    Each contestant gets a numeric ``vertex`` ID, which is cheaper to shuffle in every pass than a name.
    """
    points_of_a = when(col(first) < col(second), first_points).otherwise(
        1 - first_points
    )
    named_pairs = scratch.write(
        results.filter(col(first) != col(second))
        .groupBy(least(first, second).alias("a"), greatest(first, second).alias("b"))
        .agg(
            count("*").alias("games"), F.sum(points_of_a.cast("double")).alias("points")
        )
    )
    games, points = col("games"), col("points")
    endpoints = stack(
        {"contestant": "a", "points": points},
        {"contestant": "b", "points": games - points},
    )
    contestants = scratch.write(
        named_pairs.select("games", endpoints)
        .groupBy("contestant")
        .agg(F.sum(games).alias("games"), F.sum(points).alias("points"))
        .withColumn("vertex", monotonically_increasing_id())
    )
    indexed = with_endpoint_values(named_pairs, contestants, "vertex", key="contestant")
    pairs = scratch.write(
        indexed.select(
            col("vertex_a").alias("a"), col("vertex_b").alias("b"), games, points
        )
    )
    scratch.release(named_pairs)
    return contestants, pairs


def _with_derivatives(
    trial: DataFrame, pairs: DataFrame, prior_draws: float
) -> DataFrame:
    """Add each contestant's gradient, curvature and log-likelihood term, given the pairs with their log strengths."""
    logit = col("log_strength_a") - col("log_strength_b")
    won = col("points")
    lost = col("games") - col("points")
    residual = won * sigmoid(-logit) - lost * sigmoid(logit)
    terms = pairs.withColumns(
        {
            "surprise": residual,
            "weight": col("games") * sigmoid(logit) * sigmoid(-logit),
            "fit": won * log_sigmoid(logit) + lost * log_sigmoid(-logit),
        }
    )
    endpoints = stack(
        {"vertex": "a", "surprise": "surprise"},
        {"vertex": "b", "surprise": -col("surprise")},
    )
    # Only the total log-likelihood matters, and assigning each pair's term to its home vertex yields the fewest values.
    stacked = terms.select(endpoints, "weight", "fit", "home").withColumn(
        "fit", expr("if(vertex = home, fit, 0)")
    )
    sums = stacked.groupBy("vertex").sum("surprise", "weight", "fit")
    theta = col("log_strength")
    totals = sums.toDF("vertex", "gradient", "curvature", "likelihood")
    derivatives = trial.join(totals.hint("shuffle_hash"), "vertex").withColumns(
        {
            "gradient": col("gradient") + prior_draws * (0.5 - sigmoid(theta)),
            "curvature": col("curvature")
            + prior_draws * sigmoid(theta) * sigmoid(-theta),
            "likelihood": col("likelihood")
            + prior_draws / 2 * (log_sigmoid(theta) + log_sigmoid(-theta)),
        }
    )
    if "gradient_before" not in trial.columns:
        return derivatives
    gradient_decrease = (col("gradient_before") - col("gradient")).cast("float")
    return derivatives.withColumn("drop_0", gradient_decrease).drop("gradient_before")


def _find_small_components(
    frequent_pairs: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the vertices and pairs, labeled by ``component``, of components no larger than ``MAX_COMPONENT_SIZE``."""
    components = connected_components(frequent_pairs, "a", "b")
    members = scratch.write(
        components.filter(col("size") <= MAX_COMPONENT_SIZE).select(
            "vertex", "component"
        )
    )
    return members, scratch.write(
        frequent_pairs.join(members.withColumnRenamed("vertex", "a"), "a")
    )


def _apply_block_preconditioner(
    derivatives: DataFrame, members: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add ``scaled_<name>`` for the gradient and its decreases by solving against each component's curvature matrix."""
    names = [
        name
        for name in derivatives.columns
        if name == "gradient" or name.startswith("drop_")
    ]

    def solve_block(vertices: pa.Table, edges: pa.Table) -> pa.Table:
        vertices = vertices.sort_by("vertex")
        a, b = (
            np.searchsorted(vertices["vertex"], edges[endpoint])
            for endpoint in ("a", "b")
        )
        strengths = np.array(vertices["log_strength"])
        matrix = np.diag(vertices["curvature"])
        matrix[a, b] = matrix[b, a] = -np.array(edges["games"]) / (
            2 + 2 * np.cosh(strengths[a] - strengths[b])
        )
        solution = np.linalg.solve(
            matrix, np.column_stack([vertices[name] for name in names])
        )
        return pa.table(
            [vertices["vertex"], *solution.T],
            ["vertex", *(f"scaled_{name}" for name in names)],
        )

    schema = ", ".join(["vertex bigint", *(f"scaled_{name} double" for name in names)])
    cogrouped = (
        derivatives.join(members, "vertex")
        .groupBy("component")
        .cogroup(pairs.groupBy("component"))
    )
    return derivatives.join(
        cogrouped.applyInArrow(solve_block, schema), "vertex", "left"
    )


def _preconditioned_sql(df: DataFrame, name: str) -> str:
    """Return SQL for a preconditioned column, using the block result if available and the diagonal otherwise."""
    diagonal_sql = f"try_divide({name}, curvature)"
    return (
        f"coalesce(scaled_{name}, {diagonal_sql})"
        if f"scaled_{name}" in df.columns
        else diagonal_sql
    )


def _has_converged(prior_draws: float, tolerance: float) -> Column:
    """Return a condition that holds for all contestants only if the solution is within the tolerance.

    Shifting all log strengths equally changes only the prior term. If no gradient is positive after
    a shift up by the tolerance, and none is negative after a shift down, the solution lies
    between the two.
    """
    theta = col("log_strength")
    shift = math.log1p(tolerance)
    bounds = [
        prior_draws * (sigmoid(theta + offset) - sigmoid(theta))
        for offset in (-shift, shift)
    ]
    return col("gradient").between(*bounds)


def _diagonal_newton_step(is_converged: Column) -> Column:
    """Return the Newton step for each unconverged contestant, holding all others fixed."""
    return when(is_converged, 0.0).otherwise(try_divide("gradient", "curvature"))


def _checkpoint_state(
    derivatives: DataFrame, is_converged: Column, scratch: Scratch
) -> _SolverState:
    """Checkpoint the output of ``_with_derivatives``, collecting solver metrics during the write."""
    history = range(sum(name.startswith("move_") for name in derivatives.columns))
    targets = [*(f"drop_{i}" for i in history), "gradient"]
    sources = [
        *(f"move_{i}" for i in history),
        *(_preconditioned_sql(derivatives, f"drop_{i}") for i in history),
    ]
    products = ", ".join(
        f"sum(double({source}) * {target})" for source in sources for target in targets
    )
    observation = Observation()
    observed = derivatives.observe(
        observation,
        F.sum("likelihood").alias("likelihood"),
        count_if(~is_converged).alias("unsettled"),
        F.max(F.abs(_diagonal_newton_step(is_converged))).alias("largest_gap"),
        expr(f"array({products})").alias("products"),
    )
    table = scratch.write(observed.drop("likelihood"))
    metrics = observation.get
    matrices = np.array(metrics["products"], dtype=float).reshape(
        2, len(history), len(targets)
    )
    return _SolverState(
        table,
        metrics["likelihood"],
        metrics["unsettled"],
        metrics["largest_gap"],
        *matrices,
    )


def _improves_likelihood(trial: _SolverState, best: _SolverState) -> bool:
    """Check whether a step raised the likelihood. Rounding masks this near the optimum, so check the slope too."""
    slope_after = trial.move_products[0, -1]
    slope_decrease = trial.move_products[0, 0]
    overshot = slope_after < -0.9 * (slope_after + slope_decrease)
    return trial.likelihood >= best.likelihood * (1 + 1e-12) and not overshot


def _apply_step(state: _SolverState, step: Column) -> DataFrame:
    """Return the next trial log strengths, with the L-BFGS history shifted by one."""
    retained = range(min(len(state.move_products), LBFGS_HISTORY_SIZE - 1))
    history = [
        col(f"{prefix}_{i}").alias(f"{prefix}_{i + 1}")
        for prefix in ("move", "drop")
        for i in retained
    ]
    update = step.cast("float").alias("move_0")
    shifted = state.table.select(
        "vertex",
        "log_strength",
        col("gradient").alias("gradient_before"),
        update,
        *history,
    )
    return shifted.withColumn("log_strength", col("log_strength") + col("move_0"))


def _lbfgs_direction(state: _SolverState) -> Column:
    """Compute the search direction with the L-BFGS two-loop recursion, using coefficients instead of vectors."""
    s_dots = state.move_products
    y_dots = state.drop_products
    history = range(len(s_dots))
    residual = np.append(np.zeros(len(s_dots)), 1.0)
    for i in history:
        residual[i] = -(s_dots[i] @ residual) / s_dots[i, i]
    scale = s_dots[0, 0] / y_dots[0, 0] if history else 1.0
    momentum = np.zeros(len(s_dots))
    for i in reversed(history):
        momentum[i] = (
            -residual[i]
            - (scale * y_dots[i] @ residual + momentum @ s_dots[:, i]) / s_dots[i, i]
        )
    terms = zip([*(f"drop_{i}" for i in history), "gradient"], scale * residual)
    preconditioned = sum(
        float(factor) * expr(_preconditioned_sql(state.table, name))
        for name, factor in terms
    )
    return sum((float(momentum[i]) * col(f"move_{i}") for i in history), preconditioned)
