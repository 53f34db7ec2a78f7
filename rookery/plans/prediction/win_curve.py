"""Win probability as a function of rating difference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rookery.functions.numbers import sigmoid
from rookery.operators.regression import logistic_curves
from rookery.plans.games.model import BLACK, WHITE, rating_diff, won_by

_RATING_DIFF_BY_COLUMN = {"p_even": 0, "p_plus_200": 200, "p_minus_200": -200}


def win_probability_curves(games: DataFrame) -> DataFrame:
    """Fit a logistic curve of White's win probability in decisive games, separately for rated and unrated games.

    Returns the change in log odds per 100 rating points, and the probability at three rating differences.
    """
    curves = logistic_curves(
        games.filter(col("winner").isin(WHITE, BLACK)),
        rating_diff(),
        won_by(WHITE),
        "rated",
    )
    probabilities = [
        sigmoid(col("intercept") + col("slope") * diff).alias(name)
        for name, diff in _RATING_DIFF_BY_COLUMN.items()
    ]
    return curves.select(
        "rated",
        col("n").alias("games"),
        (col("slope") * 100).alias("slope_per_100"),
        *probabilities
    )
