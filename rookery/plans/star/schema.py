"""Definitions, constraints and storage layout for the three tables of the star schema."""

import math

from pyspark.sql import DataFrame, SparkSession

from rookery.operators.constraints import ForeignKey, TableSpec
from rookery.plans.games.model import RESULT_CHECKS
from rookery.sources.database import Database
from rookery.sources.partitions import (
    PartitionSpec,
    count_and_spacing,
    get_rows_per_partition,
    plan_range_partition,
)
from rookery.sources.tables import TableLayout, Table

PLAYERS = TableSpec(
    name="players",
    columns={"username": "string", "last_rating": "bigint", "total_games": "bigint"},
    key="username",
    defaults={"total_games": 0},
)

OPENINGS = TableSpec(
    name="openings",
    columns={
        "opening_code": "string",
        "opening_shortname": "string",
        "opening_fullname": "string",
    },
    key="opening_code",
)

GAMES = TableSpec(
    name="games",
    columns={
        "game_id": "bigint",
        "white_id": "string",
        "black_id": "string",
        "winner": "string",
        "victory_status": "string",
        "turns": "bigint",
        "time_increment": "string",
        "rated": "bigint",
        "opening_code": "string",
        "white_rating": "bigint",
        "black_rating": "bigint",
    },
    key="game_id",
    checks={**RESULT_CHECKS, "rated_allowed": "rated IN (0, 1)"},
    foreign_keys=(
        ForeignKey("white_id", "players", "username"),
        ForeignKey("black_id", "players", "username"),
        ForeignKey("opening_code", "openings", "opening_code"),
    ),
)

MIN_WHITE_BUCKETS = 8
_GAME_PARTITION_COLUMNS = ("game_id_range", "white_bucket")


def _plan_game_partitions(games: DataFrame) -> list[PartitionSpec]:
    """Plan about as many id ranges as player buckets, so a lookup on either key reads about sqrt(N) of N partitions."""
    row_count, id_spacing = count_and_spacing(games, "game_id")
    rows_per_partition = get_rows_per_partition(games.sparkSession)
    num_buckets = max(math.isqrt(row_count // rows_per_partition), MIN_WHITE_BUCKETS)
    player_partition = PartitionSpec(
        "white_bucket", "white_id", num_buckets, hashed=True
    )
    return [
        plan_range_partition("game_id", num_buckets * rows_per_partition, id_spacing),
        player_partition,
    ]


def _repartition_games(games: DataFrame) -> DataFrame:
    # The trailing game_id lets range partitioning split a skewed player's games across partitions.
    return games.repartitionByRange(*_GAME_PARTITION_COLUMNS, "white_id", "game_id")


# Each lookup pattern can skip most of the table. A game_id filter prunes to one id range. A white_id filter
# prunes to one bucket per range, where each file covers a narrow range of names. Files are sorted by winner
# and opening_code, so Parquet page statistics allow data skipping. A black_id filter uses a Bloom filter.
GAMES_LAYOUT = TableLayout(
    plan_partitions=_plan_game_partitions,
    arrange=_repartition_games,
    sort_by=(*_GAME_PARTITION_COLUMNS, "winner", "opening_code"),
    write_options={
        "parquet.bloom.filter.enabled#black_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
)


def open_star(spark: SparkSession, path: str) -> Database:
    """Open the star schema at ``path``, whether or not it has been loaded yet."""
    return Database(spark, path, [PLAYERS, OPENINGS, GAMES], {"games": GAMES_LAYOUT})


def open_existing_star(spark: SparkSession, path: str) -> Database:
    """Open the star schema at ``path``, raising ``FileNotFoundError`` if it has not been loaded."""
    star = open_star(spark, path)
    if not star.exists():
        raise FileNotFoundError(f"no star has been loaded at {path}")
    return star


def find_games(games: Table, **filters: str) -> DataFrame:
    """Return the stored games matching the equality filters, such as ``white_id="ladder_bot"``."""
    return games.find(**filters).select(*GAMES.columns)
