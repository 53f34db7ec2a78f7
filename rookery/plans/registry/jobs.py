"""Jobs on ``player_registry``, alone or joined with ``games_raw``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rookery.plans.games import model
from rookery.plans.registry import accounts
from rookery.runtime import resolve_output_dir
from rookery.sources.cache import cached_load
from rookery.sources.inputs import read_input


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "player_registry")


def registry_cached_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate the registry cache, then return the result of a second load.

    The snapshot in ``cache/player_registry`` never expires, so analyses stay reproducible after the
    source is changed or deleted. ``from_cache`` indicates a cache hit.
    """
    read_source = partial(_read_registry, spark, data_dir)
    cache_path = f"{resolve_output_dir(spark, output_dir)}/cache/player_registry"
    cached_load(spark, read_source, cache_path)
    registry, from_cache = cached_load(spark, read_source, cache_path)
    return registry.withColumn("from_cache", lit(from_cache))


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registry's country values before and after standardization.

    Only exact matches of known aliases are replaced, so use this output to find spellings missing
    from the alias mapping.
    """
    return accounts.country_spellings(_read_registry(spark, data_dir))


def games_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every game, valid or not, with the White player's country.

    The join never drops or duplicates games: unregistered players get a null country, and players
    with multiple registry rows get the minimum of their standardized countries.
    """
    raw = read_input(spark, data_dir, "games_raw")
    games = model.deduplicate_games(raw, *accounts.MAIN_GAME_COLUMNS)
    return accounts.games_with_country(
        games, _read_registry(spark, data_dir), profile=raw
    )


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count White players who are unregistered or have no known country.

    This indicates how reliable per-country metrics are. The ``no_country`` count includes
    unregistered players.
    """
    return accounts.coverage(
        read_input(spark, data_dir, "games_raw"), _read_registry(spark, data_dir)
    )


def country_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize player results in valid games by country.

    Includes both colours. Players with no known country are grouped in a separate row, so totals reconcile.
    """
    games = model.valid_games(
        read_input(spark, data_dir, "games_raw"),
        "winner",
        *model.PLAYER_ID_COLUMNS,
        *model.RATING_COLUMNS,
    )
    return accounts.summarize_results_by_country(games, _read_registry(spark, data_dir))


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry's game counts against the export.

    Returns one row per username in either source. ``missing_games`` is negative when the export has
    more games than the registry reports.
    """
    games = model.deduplicate_games(
        read_input(spark, data_dir, "games_raw"), *model.PLAYER_ID_COLUMNS
    )
    return accounts.reconcile_game_counts(games, _read_registry(spark, data_dir))
