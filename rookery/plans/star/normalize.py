"""Transformations from valid raw games to the fact and dimension tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, when

from rookery.operators.aggregates import first_per_key
from rookery.operators.constraints import conform_to_spec
from rookery.plans.games.model import BLACK, appearances
from rookery.plans.star.schema import GAMES, OPENINGS, PLAYERS
from rookery.runtime import materialize, run_concurrently


def build_games(rows: DataFrame) -> DataFrame:
    """Conform rows to the games table schema and deduplicate them."""
    return conform_to_spec(rows, GAMES).distinct()


def build_players(games: DataFrame) -> DataFrame:
    """Return each player's game count and the rating from their latest game as Black, falling back to White."""
    return build_player_aggregates(games).select(*PLAYERS.columns)


def build_player_aggregates(games: DataFrame) -> DataFrame:
    """Aggregate games per player, tracking the source of each last rating so aggregates can be merged later."""
    player_games = appearances(games).select(
        "username",
        col("rating").alias("last_rating"),
        lit(1).alias("total_games"),
        (col("colour") == BLACK).alias("rated_as_black"),
        col("game_id").alias("rating_game_id"),
    )
    return merge_player_aggregates(player_games)


def merge_player_aggregates(
    aggregates: DataFrame, count_columns: Sequence[str] = ("total_games",)
) -> DataFrame:
    """Merge partial aggregates over disjoint sets of games into one row per player. The merge is order-independent."""
    game_id = col("rating_game_id")
    black_game_id = when(col("rated_as_black"), game_id)
    return aggregates.groupBy("username").agg(
        coalesce(
            max_by("last_rating", black_game_id), max_by("last_rating", game_id)
        ).alias("last_rating"),
        bool_or("rated_as_black").alias("rated_as_black"),
        coalesce(F.max(black_game_id), F.max(game_id)).alias("rating_game_id"),
        *(F.sum(column).alias(column) for column in count_columns),
    )


def build_openings(rows: DataFrame) -> DataFrame:
    """Return each opening code with the names from its first game. Duplicate games don't affect the result."""
    opening_names = rows.groupBy(*OPENINGS.columns).agg(
        F.min("game_id").alias("first_use")
    )
    return first_per_key(opening_names, ["opening_code"], "first_use").drop("first_use")


def build_temp_star(rows: DataFrame) -> dict[str, DataFrame]:
    """Build the three tables for one run, without validation. They can be reused without repeating deduplication."""
    tasks = [
        partial(materialize, builder(rows)) for builder in (build_games, build_openings)
    ]
    games, openings = run_concurrently(rows.sparkSession, tasks)
    return {"games": games, "players": build_players(games), "openings": openings}
