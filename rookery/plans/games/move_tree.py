"""Build a prefix tree of opening moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count_if,
    expr,
    least,
    length,
    posexplode,
    split,
    when,
)

from rookery.plans.games.model import (
    BLACK,
    DRAW,
    WHITE,
    WINNERS,
    deduplicate_games,
    won_by,
)

_WINNER_BY_COLUMN = {"white_wins": WHITE, "black_wins": BLACK, "draws": DRAW}


def opening_move_tree(raw_df: DataFrame) -> DataFrame:
    """Return one row per opening line, with its parent, depth and outcome counts.

    Games are pre-aggregated by full opening, so only distinct openings are exploded into their prefixes.
    """
    moves = array_remove(split("moves", " "), "")
    opening = array_join(
        F.slice(moves, 1, least("opening_moves", length("moves")).cast("int")), " "
    )
    eligible_df = raw_df.filter(
        col("winner").isin(*WINNERS)
        & col("moves").isNotNull()
        & (col("opening_moves") >= 1)
    )
    games_df = deduplicate_games(
        eligible_df.withColumn("opening", opening), "opening", "winner"
    )
    outcome_counts = [
        count_if(won_by(winner)).alias(name)
        for name, winner in _WINNER_BY_COLUMN.items()
    ]
    opening_counts_df = games_df.groupBy("opening").agg(*outcome_counts)

    exploded_df = opening_counts_df.select(
        "*", posexplode(array_remove(split("opening", " "), "")).alias("before", "move")
    )
    line = expr("substring_index(opening, ' ', before + 1)")
    parent_line = expr("substring_index(line, ' ', before)")
    line_counts_df = exploded_df.groupBy(line.alias("line"), "before").agg(
        *(F.sum(name).alias(name) for name in _WINNER_BY_COLUMN)
    )
    return line_counts_df.select(
        "line",
        when(col("before") > 0, parent_line).alias("parent_line"),
        (col("before") + 1).cast("bigint").alias("depth"),
        sum(map(col, _WINNER_BY_COLUMN)).alias("games"),
        *_WINNER_BY_COLUMN,
    )
