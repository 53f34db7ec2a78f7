"""The game data model: validation rules and derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rookery.functions.labels import classify, cut, flag
from rookery.functions.text import is_number_list, prefix_before, split_numbers, strip
from rookery.operators.aggregates import stack
from rookery.operators.constraints import (
    RowRules,
    check_rules,
    filter_valid_rows,
    not_null_rules,
)
from rookery.sources.inputs import GAMES_RAW

WHITE, BLACK, DRAW = "White", "Black", "Draw"
WINNERS = (WHITE, BLACK, DRAW)

PLAYER_ID_COLUMNS = ("white_id", "black_id")
RATING_COLUMNS = ("white_rating", "black_rating")
OPTIONAL_COLUMNS = ("moves", "opening_moves", "opening_response", "opening_variation")
REQUIRED_COLUMNS = tuple(
    name for name in GAMES_RAW.names if name not in OPTIONAL_COLUMNS
)
RESULT_CHECKS = {
    "winner_allowed": "winner IN ('White', 'Black', 'Draw')",
    "turns_positive": "turns >= 1",
}

# Upper bounds in half-moves: exclusive for suspicious and short games, inclusive for medium games.
SUSPICIOUS_TURNS = 5
SHORT_TURNS = 20
MEDIUM_TURNS = 40

# Each rating bin excludes its lower edge and includes its upper edge.
RATING_BIN_EDGES = (0, 1400, 1800, 3000)
RATING_GROUPS = ("low", "medium", "high")


def validity_rules() -> RowRules:
    """Return the rules that a raw row must satisfy to be stored as a game."""
    return {**not_null_rules(REQUIRED_COLUMNS), **check_rules(RESULT_CHECKS)}


def valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that satisfy all ``validity_rules``, including duplicates."""
    return filter_valid_rows(raw_df, REQUIRED_COLUMNS, RESULT_CHECKS)


def deduplicate_games(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per game, with ``game_id`` and the given columns, or all columns if none are given.

    Rows with the same id must be exact duplicates. In both cases only the columns in use are shuffled,
    but listing them lets Spark use hash aggregation instead of sort aggregation.
    """
    return (
        df.select("game_id", *columns).distinct()
        if columns
        else df.dropDuplicates(["game_id"])
    )


def valid_games(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Apply ``deduplicate_games`` to the valid rows."""
    return deduplicate_games(valid_rows(raw_df), *columns)


def appearances(games: DataFrame) -> DataFrame:
    """Unpivot each game into one row per side, with ``colour``, ``username``, ``opponent`` and, if present, ``rating``."""
    white_cols = {"colour": lit(WHITE), "username": "white_id", "opponent": "black_id"}
    black_cols = {"colour": lit(BLACK), "username": "black_id", "opponent": "white_id"}
    if set(RATING_COLUMNS) <= set(games.columns):
        white_cols["rating"], black_cols["rating"] = RATING_COLUMNS
    return games.select("*", stack(white_cols, black_cols))


def won_by(winner: str) -> Column:
    """Check whether the ``winner`` column exactly matches the given value."""
    return col("winner") == winner


def has_valid_time_control() -> Column:
    """Check whether the time control is formatted like ``15+2``; null if it is missing."""
    return is_number_list("time_increment", "+", 2)


def parse_time_control() -> dict[str, Column]:
    """Parse the time control into base minutes and the increment in seconds per move."""
    return dict(zip(("time_base", "time_inc"), split_numbers("time_increment", "+", 2)))


def rating_diff() -> Column:
    """Return White's rating minus Black's."""
    return col("white_rating") - col("black_rating")


def rating_group() -> Column:
    """Return White's rating group, or null for an out-of-range rating."""
    return cut("white_rating", RATING_BIN_EDGES, RATING_GROUPS)


def opening_family() -> Column:
    """Return the opening's name without its variation."""
    return strip(prefix_before("opening_fullname", ":"))


def is_suspicious() -> Column:
    """Check whether the game is so short that it was probably forfeited or misrecorded."""
    return flag(col("turns") < SUSPICIOUS_TURNS)


def game_length() -> Column:
    """Classify the game as Short, Medium or Long. A game with null ``turns`` counts as Long."""
    return classify(
        {"Short": col("turns") < SHORT_TURNS, "Medium": col("turns") <= MEDIUM_TURNS},
        "Long",
    )
