"""Standard queries over the star schema's tables, persisted or not. Ties are broken by ascending name or id.

Queries that need only the ``game_tallies`` aggregates accept them in place of the games and return the same result.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    trim,
    when,
    zeroifnull,
)

from rookery.functions.numbers import rounded_percent, rounded_ratio
from rookery.functions.text import prefix_before
from rookery.operators.aggregates import (
    top_k,
    top_per_group,
    union_all,
    value_counts,
    with_percent_of_total,
)
from rookery.operators.windows import rank_within, series_stats
from rookery.plans.games.model import (
    BLACK,
    DRAW,
    PLAYER_ID_COLUMNS,
    WHITE,
    appearances,
    won_by,
)
from rookery.runtime import materialize, run_concurrently
from rookery.sources.database import Database

_GAMES = "_games"
_GAMES_WITH_TURNS = "_games_with_turns"
_MOST_TURNS = "_most_turns"


def game_tallies(games: DataFrame) -> DataFrame:
    """Pre-aggregate game counts and ``turns`` statistics by winner, victory status, opening code and ``rated``."""
    return games.groupBy("winner", "victory_status", "opening_code", "rated").agg(
        count("*").alias(_GAMES),
        F.sum("turns").alias("turns"),
        count("turns").alias(_GAMES_WITH_TURNS),
        F.max("turns").alias(_MOST_TURNS),
    )


def _is_preaggregated(games: DataFrame) -> bool:
    return _GAMES in games.columns


def _count_games(games: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate that counts raw or pre-aggregated games, optionally filtered by ``condition``."""
    if _is_preaggregated(games):
        return zeroifnull(
            F.sum(_GAMES if condition is None else when(condition, col(_GAMES)))
        )
    return count("*") if condition is None else count_if(condition)


def _count_games_by(games: DataFrame, *keys: str, name: str) -> DataFrame:
    """Count games by ``keys``, like ``value_counts`` but also accepting pre-aggregated input."""
    if _is_preaggregated(games):
        return games.groupBy(*keys).agg(_count_games(games).alias(name))
    return value_counts(games, *keys, name=name)


def game_totals(games: DataFrame) -> DataFrame:
    """Count all games and rated games."""
    is_rated = col("rated").cast("boolean")
    return games.agg(
        _count_games(games).alias("total_games"),
        _count_games(games, is_rated).alias("rated_games"),
    )


def winner_shares(games: DataFrame) -> DataFrame:
    """Return the count and percentage of games for each result."""
    return with_percent_of_total(
        _count_games_by(games, "winner", name="games"), "games", "win_rate_pct"
    )


def victory_status_summary(games: DataFrame) -> DataFrame:
    """Return the game count, percentage of games, and average and maximum turns per victory status."""
    turns_count, max_turns_col = (
        (F.sum(_GAMES_WITH_TURNS), _MOST_TURNS)
        if _is_preaggregated(games)
        else (count("turns"), "turns")
    )
    status_stats = games.groupBy("victory_status").agg(
        _count_games(games).alias("games"),
        rounded_ratio(F.sum("turns"), turns_count, 1).alias("avg_turns"),
        F.max(max_turns_col).alias("max_turns"),
    )
    shares = with_percent_of_total(status_stats, "games", "share_pct")
    return shares.select(
        "victory_status", "games", "share_pct", "avg_turns", "max_turns"
    )


def longest_games(games: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` games with the most turns."""
    return top_k(
        games.select("game_id", "winner", "turns"), k, desc("turns"), "game_id"
    )


def most_played_openings(
    games: DataFrame, openings: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most played opening codes with their names, flagging those with over 500 games."""
    opening_counts = _count_games_by(games, "opening_code", name="total").join(
        openings, "opening_code"
    )
    flagged = opening_counts.select(
        "opening_code",
        "opening_fullname",
        "total",
        (col("total") > 500).alias("over_500"),
    )
    return top_k(flagged, k, desc("total"), "opening_code")


def drawish_openings(
    games: DataFrame, k: int = 5, more_games_than: int = 10
) -> DataFrame:
    """Return the ``k`` opening codes with the highest draw rate."""
    opening_stats = games.groupBy("opening_code").agg(
        _count_games(games).alias("total"),
        _count_games(games, won_by(DRAW)).alias("draws"),
    )
    draw_rates = opening_stats.filter(col("total") > more_games_than).withColumn(
        "draw_rate", rounded_percent("draws", "total", 2)
    )
    return top_k(draw_rates, k, desc("draw_rate"), "opening_code")


def top_opening_per_status(games: DataFrame) -> DataFrame:
    """Return the most frequent opening code for each victory status, including ties."""
    counts = _count_games_by(games, "victory_status", "opening_code", name="cnt")
    return top_per_group(counts, ["victory_status"], desc("cnt"))


def longest_opening_families(
    games: DataFrame, openings: DataFrame, k: int = 3, more_games_than: int = 50
) -> DataFrame:
    """Return the top ``k`` opening families by average turns. Families are derived from the names in ``openings``."""
    opening_stats = games.groupBy("opening_code").agg(
        _count_games(games).alias("games"), F.sum("turns").alias("turns")
    )
    family_stats = (
        opening_stats.join(openings, "opening_code")
        .groupBy(trim(prefix_before("opening_fullname", ":")).alias("opening_family"))
        .agg(
            rounded_ratio(F.sum("turns"), F.sum("games"), 2).alias("avg_turns"),
            F.sum("games").alias("total"),
        )
    )
    return top_k(
        family_stats.filter(col("total") > more_games_than),
        k,
        desc("avg_turns"),
        "opening_family",
    )


def players_never_white(
    games: DataFrame, players: DataFrame | None = None
) -> DataFrame:
    """Count all players and those who never played White. ``players`` defaults to the players in ``games``."""
    if players is None:
        player_colours = appearances(games.select(*PLAYER_ID_COLUMNS)).select(
            "username", (col("colour") == WHITE).alias("as_white")
        )
    else:
        player_colours = players.select("username", lit(False).alias("as_white")).union(
            games.select("white_id", lit(True))
        )
    player_flags = player_colours.groupBy("username").agg(
        bool_or("as_white").alias("was_white")
    )
    return player_flags.agg(
        count("*").alias("players"),
        count_if(~col("was_white")).alias("never_played_white"),
    )


def wins_by_colour(games: DataFrame) -> DataFrame:
    """Count ``black_wins`` and ``white_wins`` for each ``player`` with at least one win, in a single aggregation."""
    winner_id = when(won_by(WHITE), col("white_id")).otherwise(col("black_id"))
    games_by_winner = games.filter(col("winner").isin(WHITE, BLACK)).groupBy(
        winner_id.alias("player")
    )
    return games_by_winner.agg(
        count_if(won_by(BLACK)).alias("black_wins"),
        count_if(won_by(WHITE)).alias("white_wins"),
    )


def top_white_winners(
    games: DataFrame, k: int = 5, wins: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` players by wins as White. Pass ``wins`` to reuse a ``wins_by_colour`` result."""
    if wins is None:
        counts = value_counts(games.filter(won_by(WHITE)), "white_id", name="wins")
    else:
        counts = (
            wins.filter(col("white_wins") > 0)
            .select("player", "white_wins")
            .toDF("white_id", "wins")
        )
    return top_k(counts, k, desc("wins"), "white_id")


def top_overall_winners(
    games: DataFrame, k: int = 5, wins: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` players by total wins across both colours."""
    wins = wins_by_colour(games) if wins is None else wins
    totals = wins.select(
        "player", (col("white_wins") + col("black_wins")).alias("total_wins")
    )
    return top_k(totals, k, desc("total_wins"), "player")


def stronger_as_black(
    games: DataFrame, k: int = 10, wins: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` players by wins as Black, among those with more wins as Black than as White."""
    wins = wins_by_colour(games) if wins is None else wins
    players = wins.filter(col("black_wins") > col("white_wins"))
    return top_k(players, k, desc("black_wins"), "player")


def rating_rank_per_player(
    games: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Rank each White player's games by ``white_rating``, highest first."""
    ratings = games.select("white_id", "game_id", "white_rating")
    return rank_within(
        ratings,
        ["white_id"],
        "white_rating",
        "rating_rank",
        descending=True,
        profile=profile,
    )


def previous_white_rating(
    games: DataFrame, min_games: int = 5, profile: DataFrame | None = None
) -> DataFrame:
    """Return each game's current and previous ``white_rating``, for players with at least ``min_games`` as White."""
    ratings = games.select("white_id", "game_id", "white_rating")
    rating_history = series_stats(
        ratings, ["white_id"], ["game_id"], "white_rating", profile=profile
    )
    eligible_games = rating_history.filter(col("series_length") >= min_games)
    return eligible_games.select(*ratings.columns, col("previous").alias("prev_rating"))


def get_standard_queries(
    star: Database, together: bool = False
) -> dict[str, Callable[[], DataFrame]]:
    """Map each standard query's name to a callable bound to the current table snapshots.

    Set ``together`` when running the queries as a batch: it materializes two shared aggregates first,
    which saves a scan in each of ten queries.
    """
    games, players, openings = (
        star.snapshot(name) for name in ("games", "players", "openings")
    )
    game_stats, wins = games, None
    if together:
        materialize_actions = [
            partial(materialize, summarize(games))
            for summarize in (game_tallies, wins_by_colour)
        ]
        game_stats, wins = run_concurrently(star.spark, materialize_actions)
    stats_queries = (
        game_totals,
        winner_shares,
        victory_status_summary,
        drawish_openings,
        top_opening_per_status,
    )
    win_queries = (top_white_winners, top_overall_winners, stronger_as_black)
    game_queries = (longest_games, rating_rank_per_player, previous_white_rating)
    opening_queries = (most_played_openings, longest_opening_families)
    return {
        **{query.__name__: partial(query, game_stats) for query in stats_queries},
        **{query.__name__: partial(query, games, wins=wins) for query in win_queries},
        **{query.__name__: partial(query, games) for query in game_queries},
        **{
            query.__name__: partial(query, game_stats, openings)
            for query in opening_queries
        },
        players_never_white.__name__: partial(players_never_white, games, players),
    }


def run_standard_queries(star: Database) -> DataFrame:
    """Run all standard queries and format each result row as ``|``-delimited text, with doubles to two decimals."""

    def format_result(name: str, query: Callable[[], DataFrame]) -> DataFrame:
        result = query()
        values = [
            col(column).cast("decimal(38, 2)" if dtype == "double" else dtype)
            for column, dtype in result.dtypes
        ]
        row_text = array_join(
            array(*(value.cast("string") for value in values)), "|", null_replacement=""
        )
        return result.select(lit(name).alias("question"), row_text.alias("answer"))

    queries = get_standard_queries(star, together=True)
    return union_all(
        run_concurrently(
            star.spark, [partial(format_result, *item) for item in queries.items()]
        )
    )
