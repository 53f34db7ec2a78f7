"""Player statistics over time. Trend and range functions ignore duplicate games; the rest expect deduplicated input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    max_by,
    when,
)

from rookery.operators.aggregates import most_frequent, value_counts
from rookery.operators.windows import series_stats
from rookery.plans.games.model import (
    BLACK,
    DRAW,
    PLAYER_ID_COLUMNS,
    WHITE,
    appearances,
    won_by,
)

REGULAR_PLAYER_MIN_GAMES = 15
FORM_WINDOW_SIZE = 5

_TREND_COLUMN_ALIASES = {
    "position": "game_number",
    "rolling_mean": "rolling_5",
    "expanding_mean": "expanding_avg",
}


def find_most_active_white_player(
    games: DataFrame, min_games: int = REGULAR_PLAYER_MIN_GAMES
) -> str | None:
    """Return the player with the most games as White, or None if no player has at least ``min_games``."""
    regular_players = value_counts(games, "white_id").filter(
        col("white_id").isNotNull() & (col("count") >= min_games)
    )
    top_player = regular_players.orderBy(desc("count"), "white_id").first()
    return top_player.white_id if top_player else None


def white_rating_trends(games: DataFrame) -> DataFrame:
    """Compute each White player's rating history, with a five-game rolling mean, expanding mean and peak flag."""
    ratings = games.select("white_id", "game_id", "white_rating")
    trends = series_stats(
        ratings, ["white_id"], ["game_id"], "white_rating", size=FORM_WINDOW_SIZE
    )
    return trends.withColumnsRenamed(_TREND_COLUMN_ALIASES).select(
        "white_id",
        "game_id",
        "game_number",
        "white_rating",
        "rolling_5",
        "expanding_avg",
        "is_peak",
    )


def form_ranges(
    games: DataFrame, min_games: int = REGULAR_PLAYER_MIN_GAMES
) -> DataFrame:
    """Compute each regular White player's rolling and expanding mean ranges, and the game where their rating peaked.

    Both ranges cover the same games: those with a non-null five-game rolling mean.
    """
    trends = white_rating_trends(games.filter(col("white_id").isNotNull()))
    expanding_mean = when(col("rolling_5").isNotNull(), col("expanding_avg"))
    player_stats = trends.groupBy("white_id").agg(
        count("*").alias("games"),
        (F.max("rolling_5") - F.min("rolling_5")).alias("form_range"),
        (F.max(expanding_mean) - F.min(expanding_mean)).alias("career_range"),
        F.max("white_rating").alias("peak_rating"),
        F.max(when(col("is_peak"), col("game_number"))).alias("peak_game_number"),
    )
    return player_stats.filter(col("games") >= min_games)


def rating_trends(
    games: DataFrame, min_games: int = REGULAR_PLAYER_MIN_GAMES
) -> DataFrame:
    """Compute each regular player's per-game rating change, rolling mean and expanding mean across both colours."""
    # If a player has both colours in a game, the White row sorts first.
    player_games = appearances(games).select(
        "username", "game_id", (col("colour") == BLACK).alias("is_black"), "rating"
    )
    trends = series_stats(
        player_games.dropna(),
        ["username"],
        ["game_id", "is_black"],
        "rating",
        size=FORM_WINDOW_SIZE,
    )
    regular_player_trends = trends.filter(
        col("series_length") >= min_games
    ).withColumnsRenamed(_TREND_COLUMN_ALIASES)
    return regular_player_trends.select(
        "username",
        "game_id",
        when(col("is_black"), BLACK).otherwise(WHITE).alias("colour"),
        "game_number",
        "rating",
        (col("rating") - col("previous")).alias("rating_change"),
        "rolling_5",
        "expanding_avg",
    )


def find_stale_ratings(games: DataFrame) -> DataFrame:
    """Find players whose rating changed in games as White after their last game as Black.

    The players table takes ``last_rating`` from the last game as Black, so it is stale for these players.
    """
    black_game_id, white_game_id = (
        when(col("colour") == colour, col("game_id")) for colour in (BLACK, WHITE)
    )
    player_ratings = (
        appearances(games)
        .groupBy("username")
        .agg(
            max_by("rating", black_game_id).alias("last_rating"),
            max_by("rating", white_game_id).alias("latest_rating"),
            (F.max(white_game_id) > F.max(black_game_id)).alias("ended_as_white"),
        )
    )
    ratings_with_drift = player_ratings.withColumn(
        "drift", col("latest_rating") - col("last_rating")
    )
    return ratings_with_drift.filter(col("ended_as_white") & (col("drift") != 0)).drop(
        "ended_as_white"
    )


def career_summaries(games: DataFrame) -> DataFrame:
    """Summarize valid games per player: results, distinct opponents, latest and peak rating, and most played opening."""
    player_games = appearances(games)
    # If a player has both colours in a game, treat the Black rating as the later one.
    is_last_in_game = (col("colour") == BLACK) | (col("opponent") != col("username"))
    opening_stats = player_games.groupBy("username", "opening_code").agg(
        count("*").alias("played"),
        count_if(col("winner") == col("colour")).alias("won"),
        count_if(won_by(DRAW)).alias("drawn"),
        F.max("game_id").alias("last_game"),
        max_by("rating", when(is_last_in_game, col("game_id"))).alias("last_rating"),
        F.max("rating").alias("top_rating"),
    )
    player_stats = opening_stats.groupBy("username").agg(
        F.sum("played").alias("games"),
        F.sum("won").alias("wins"),
        F.sum("drawn").alias("draws"),
        F.sum(col("played") - col("won") - col("drawn")).alias("losses"),
        max_by("last_rating", "last_game").alias("latest_rating"),
        F.max("top_rating").alias("peak_rating"),
        most_frequent("opening_code", "played").alias("favourite_opening"),
    )
    return player_stats.join(_count_distinct_opponents(games), "username").select(
        "username",
        "games",
        "wins",
        "draws",
        "losses",
        "opponents",
        "latest_rating",
        "peak_rating",
        "favourite_opening",
    )


def _count_distinct_opponents(games: DataFrame) -> DataFrame:
    """Count distinct ``opponents`` per player. Each pair of players is shuffled as one row, regardless of colour."""
    player_pairs = games.select(
        least(*PLAYER_ID_COLUMNS).alias("a"), greatest(*PLAYER_ID_COLUMNS).alias("b")
    ).distinct()
    players = player_pairs.select(
        explode(array_distinct(array("a", "b"))).alias("username")
    )
    return value_counts(players, "username", name="opponents")
