"""Analysis of the player graph, where players are vertices and games are edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from rookery.operators.graph import connected_components
from rookery.operators.paired_comparisons import bradley_terry
from rookery.plans.games.model import DRAW, WHITE, won_by


def find_player_pools(games: DataFrame) -> DataFrame:
    """Assign each player a ``pool``: their connected component, labelled with its minimum username.

    Pools are disconnected, so their ratings can't be compared. Duplicate games don't affect the result.
    """
    return connected_components(games, "white_id", "black_id").toDF(
        "username", "pool", "pool_size"
    )


def fit_player_strengths(games: DataFrame) -> DataFrame:
    """Fit each player's Bradley-Terry ``strength`` from valid, deduplicated games. A draw scores half a point."""
    white_points = when(won_by(WHITE), 1.0).when(won_by(DRAW), 0.5).otherwise(0.0)
    return bradley_terry(games, "white_id", "black_id", white_points).withColumnRenamed(
        "contestant", "username"
    )
