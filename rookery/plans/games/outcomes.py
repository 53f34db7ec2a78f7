"""Aggregations of game outcomes, openings and lengths. All functions expect deduplicated games unless noted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    try_divide,
    when,
)

from rookery.functions.numbers import percent, rounded_percent, rounded_ratio
from rookery.operators.aggregates import (
    most_frequent,
    value_counts,
    with_percent_of_total,
    with_total,
)
from rookery.operators.reshape import (
    collect_pivot_column_names,
    pivot,
    add_missing_combinations,
)
from rookery.plans.games import model
from rookery.plans.games.model import BLACK, DRAW, WHITE, won_by
from rookery.runtime import materialize


def favourite_win_rate(games: DataFrame) -> DataFrame:
    """Compute the higher-rated player's win rate, excluding draws. Equal ratings count only in the denominator."""
    decisive_games = games.dropna(subset=["white_rating", "black_rating"]).filter(
        ~col("winner").eqNullSafe(DRAW)
    )
    white_rating = col("white_rating")
    black_rating = col("black_rating")
    favourite = when(white_rating > black_rating, WHITE).when(
        black_rating > white_rating, BLACK
    )
    totals = decisive_games.agg(
        count("*").alias("non_draw_games"),
        count_if(col("winner") == favourite).alias("favourite_wins"),
    )
    return totals.withColumn(
        "favourite_win_pct", rounded_percent("favourite_wins", "non_draw_games", 1)
    )


def white_win_rate_by_rated(games: DataFrame) -> DataFrame:
    """Compute White's win rate separately for rated and unrated games."""
    totals = games.dropna(subset="rated").groupBy("rated")
    totals = totals.agg(
        count("*").alias("games"), count_if(won_by(WHITE)).alias("white_wins")
    )
    return totals.withColumn("white_win_pct", rounded_percent("white_wins", "games", 2))


def length_shares(games: DataFrame) -> DataFrame:
    """Compute the percentage of short, medium and long games, and count suspiciously short games in each bucket."""
    length_counts = games.groupBy(model.game_length().alias("game_length")).agg(
        count("*").alias("games"),
        count_if(model.is_suspicious()).alias("suspicious_games"),
    )
    return with_percent_of_total(length_counts, "games", "share_pct").select(
        "game_length", "games", "share_pct", "suspicious_games"
    )


def family_counts(games: DataFrame) -> DataFrame:
    """Count games and distinct full names per opening family, and add the total number of families."""
    opening_counts = value_counts(
        games.dropna(subset="opening_fullname"), "opening_fullname"
    )
    family_totals = opening_counts.groupBy(
        model.opening_family().alias("opening_family")
    ).agg(F.sum("count").alias("games"), count("*").alias("full_names"))
    return with_total(family_totals, "family_count", count("*"))


def top_family_per_winner(games: DataFrame) -> DataFrame:
    """Return the opening family with the most wins for each colour."""
    decisive_games = games.filter(col("winner").isin(WHITE, BLACK)).dropna(
        subset="opening_fullname"
    )
    opening_wins = value_counts(decisive_games, "winner", "opening_fullname")
    family_wins = opening_wins.groupBy(
        "winner", model.opening_family().alias("family")
    ).agg(F.sum("count").alias("wins"))
    return family_wins.groupBy("winner").agg(
        most_frequent("family", "wins").alias("opening_family"),
        F.max("wins").alias("games"),
    )


def approx_players_per_opening(df: DataFrame, relative_error: float) -> DataFrame:
    """Count rows and approximate distinct players per opening code. Duplicate games don't affect the player count."""
    player_games = model.appearances(
        df.select("opening_code", *model.PLAYER_ID_COLUMNS).filter(
            col("opening_code").isNotNull()
        )
    )
    return player_games.groupBy("opening_code").agg(
        count_if(col("colour") == WHITE).alias("game_rows"),
        approx_count_distinct("username", relative_error).alias("approx_players"),
    )


def summarize_time_controls(games: DataFrame) -> DataFrame:
    """Compute the game count, average turns, timeout rate and draw rate per time control."""
    timed_games = games.filter(model.has_valid_time_control())
    totals_by_raw_value = timed_games.groupBy("time_increment").agg(
        count("*").alias("played"),
        F.sum("turns").alias("turns"),
        count("turns").alias("measured"),
        count_if(col("victory_status") == "Out of Time").alias("out_of_time"),
        count_if(won_by(DRAW)).alias("draws"),
    )
    by_time_control = totals_by_raw_value.withColumns(
        model.parse_time_control()
    ).groupBy("time_base", "time_inc")
    return by_time_control.agg(
        F.sum("played").alias("games"),
        try_divide(F.sum("turns"), F.sum("measured")).alias("avg_turns"),
        percent(F.sum("out_of_time"), F.sum("played")).alias("out_of_time_pct"),
        percent(F.sum("draws"), F.sum("played")).alias("draw_pct"),
    )


def turns_by_outcome(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return average turns per victory status and winner, in wide and long format.

    The wide format is pivoted on winner. The long format includes combinations with no games.
    """
    index_columns = ["victory_status"]
    by_outcome = games.dropna(subset=[*index_columns, "winner", "turns"]).groupBy(
        *index_columns, "winner"
    )
    avg_turns = materialize(
        by_outcome.agg(rounded_ratio(F.sum("turns"), count("*"), 1).alias("avg_turns"))
    )
    pivot_columns = collect_pivot_column_names(avg_turns, "winner", index_columns)
    wide = pivot(avg_turns, index_columns, "winner", "avg_turns", pivot_columns)
    return wide, add_missing_combinations(
        avg_turns, index_columns, "winner", pivot_columns
    )
