"""Jobs that fit models to ``games_raw``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rookery.plans.games.model import RATING_COLUMNS, deduplicate_games
from rookery.plans.prediction import outcome, win_curve
from rookery.plans.star.exports import build_features_from_raw
from rookery.runtime import materialize, resolve_output_dir
from rookery.sources.inputs import read_input
from rookery.sources.saved_models import save_model
from rookery.sources.tables import Table

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def outcome_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an outcome classifier, evaluate it on a 20% holdout set, and score all games.

    The model is saved as ``outcome_model``, and its holdout log loss and accuracy as
    ``outcome_model_quality``. Holdout games are excluded from training.
    """
    output_root = resolve_output_dir(spark, output_dir)
    features = materialize(
        build_features_from_raw(read_input(spark, data_dir, "games_raw"))
    )
    features = features.withColumn("held_out", col("game_id") % HOLDOUT_MODULUS == 0)
    model = outcome.train(features.filter(~col("held_out")))
    save_model(spark, model, f"{output_root}/outcome_model")
    metrics = outcome.evaluate(outcome.score(model, features.filter(col("held_out"))))
    log.info(
        "on held-out games: %s",
        Table(spark, f"{output_root}/outcome_model_quality").replace(metrics).first(),
    )
    return outcome.score(model, features).select(
        "game_id",
        "held_out",
        "label",
        *outcome.PROBABILITY_COLUMNS.values(),
        "predicted",
    )


def win_probability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model White's win probability as a function of the rating difference.

    Fits a logistic curve to the decisive games, separately for rated and unrated games.
    """
    games = deduplicate_games(
        read_input(spark, data_dir, "games_raw"), "rated", "winner", *RATING_COLUMNS
    )
    return win_curve.win_probability_curves(games)
