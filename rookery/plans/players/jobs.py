"""Player-level jobs on ``games_raw``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rookery.plans.games import model
from rookery.plans.games.model import PLAYER_ID_COLUMNS, RATING_COLUMNS
from rookery.plans.players import careers, network
from rookery.sources.inputs import read_input


def top_player_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating history of the player with the most games as White.

    The five-game rolling mean shows recent form and the expanding mean the long-term level.
    ``is_peak`` flags the first game at the highest rating. The result is empty if no player has at
    least 15 games as White.
    """
    raw = read_input(spark, data_dir, "games_raw")
    top_player_games = raw.filter(
        col("white_id")
        == careers.find_most_active_white_player(
            model.deduplicate_games(raw, "white_id")
        )
    )
    return careers.white_rating_trends(top_player_games)


def all_player_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating history, across both colours, of every player with at least 15 appearances.

    Each row has the player's game number, the rating change since the previous game, the five-game
    rolling mean and the expanding mean. Appearances with a null username or rating are dropped.
    """
    return careers.rating_trends(read_input(spark, data_dir, "games_raw"))


def rating_form_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranges of the rolling and expanding mean ratings for each regular White player."""
    return careers.form_ranges(read_input(spark, data_dir, "games_raw"))


def stale_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose rating in the players table is stale."""
    return careers.find_stale_ratings(
        model.valid_games(
            read_input(spark, data_dir, "games_raw"),
            *PLAYER_ID_COLUMNS,
            *RATING_COLUMNS
        )
    )


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid games into one row per player.

    Includes both colours. Unlike in the players table, the latest rating comes from the last game in
    either colour.
    """
    raw = read_input(spark, data_dir, "games_raw")
    return careers.career_summaries(
        model.valid_games(
            raw, "winner", "opening_code", *PLAYER_ID_COLUMNS, *RATING_COLUMNS
        )
    )


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into pools: the connected components of the graph of valid games.

    Ratings are only comparable between directly or transitively connected players, so they can't be
    compared across pools.
    """
    return network.find_player_pools(
        model.valid_rows(read_input(spark, data_dir, "games_raw"))
    )


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's Bradley-Terry strength from results and opponents, without using ratings.

    A player of strength s has an expected score of s / (s + o) against one of strength o. A prior of
    ten virtual draws against strength 1 shrinks players with few games towards the average.
    """
    return network.fit_player_strengths(
        model.valid_games(
            read_input(spark, data_dir, "games_raw"), "winner", *PLAYER_ID_COLUMNS
        )
    )
