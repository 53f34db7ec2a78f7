"""Account and country lookups. Usernames can repeat in the registry, so it is deduplicated before joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, zeroifnull

from rookery.functions.labels import classify, flag, standardize
from rookery.functions.numbers import percent
from rookery.operators.aggregates import value_counts
from rookery.operators.joins import lookup_join
from rookery.plans.games.model import BLACK, DRAW, WHITE, appearances, won_by

# Canonical country names mapped to their aliases in the registry.
COUNTRY_ALIASES = {
    "Russia": ("RUS", "russian federation"),
    "United States": ("US", "USA", "united states"),
    "Ukraine": ("UA",),
    "Brazil": ("BRA", "brazil"),
    "United Kingdom": ("GB", "UK", "united kingdom"),
    "Germany": ("DE", "Deutschland"),
    "France": ("FR", "france"),
    "Poland": ("PL", "poland"),
    "India": ("IN",),
    "Spain": ("ES",),
}

MAIN_GAME_COLUMNS = ("white_id", "white_rating", "winner", "turns", "rated")


def country_spellings(registry: DataFrame) -> DataFrame:
    """Return each raw country value with its standardized name and row count."""
    spelling_counts = value_counts(
        registry, col("country").alias("raw_country"), name="row_count"
    )
    country = standardize("raw_country", COUNTRY_ALIASES)
    is_alias = flag(country != col("raw_country"))
    return spelling_counts.select(
        "raw_country", country.alias("country"), is_alias.alias("is_alias"), "row_count"
    )


def account_countries(registry: DataFrame) -> DataFrame:
    """Return one row per ``username`` with its standardized ``country``, taking the minimum if values conflict."""
    return registry.groupBy("username").agg(
        F.min(standardize("country", COUNTRY_ALIASES)).alias("country")
    )


def with_white_country(
    df: DataFrame,
    countries: DataFrame,
    spread_by: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add the White player's ``country`` from ``account_countries``, and a ``registered`` flag."""
    country_lookup = countries.select(
        col("username").alias("white_id"), "country", lit(True).alias("registered")
    )
    return lookup_join(
        df, country_lookup, "white_id", spread_by=spread_by, profile=profile
    ).fillna(False, "registered")


def games_with_country(
    games: DataFrame, registry: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Return each game's main columns, enriched with the White player's country."""
    enriched = with_white_country(
        games, account_countries(registry), ["game_id"], profile
    )
    return enriched.select("game_id", *MAIN_GAME_COLUMNS, "country")


def coverage(games: DataFrame, registry: DataFrame) -> DataFrame:
    """Count White players who are unregistered, and those with no country (including unregistered players)."""
    players = (
        games.select(col("white_id").alias("username"))
        .filter(col("username").isNotNull())
        .distinct()
    )
    accounts = registry.groupBy("username").agg(count("country").alias("countries"))
    return players.join(accounts, "username", "left").agg(
        count("*").alias("white_players"),
        count_if(isnull("countries")).alias("unregistered"),
        count_if(zeroifnull("countries") == 0).alias("no_country"),
    )


def summarize_results_by_country(games: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize players and results per country across both colours. Games are aggregated per player before the join."""
    player_stats = (
        appearances(games)
        .groupBy("username")
        .agg(
            count("*").alias("played"),
            count_if(col("winner") == col("colour")).alias("won"),
            count_if(won_by(DRAW)).alias("drawn"),
            F.sum(col("rating").cast("double")).alias("ratings"),
        )
    )
    by_country = player_stats.join(
        account_countries(registry), "username", "left"
    ).groupBy("country")
    return by_country.agg(
        count("*").alias("players"),
        F.sum("played").alias("appearances"),
        F.sum("won").alias("wins"),
        F.sum("drawn").alias("draws"),
        percent(F.sum("won"), F.sum("played")).alias("win_pct"),
        (F.sum("ratings") / F.sum("played")).alias("avg_rating"),
    )


def reconcile_game_counts(games: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare observed game counts with the registry's reported counts for every username in either source."""
    player_games = appearances(games).filter(col("username").isNotNull())
    observed_counts = player_games.groupBy("username").agg(
        count_if(col("colour") == WHITE).alias("white_games"),
        count_if(col("colour") == BLACK).alias("black_games"),
    )
    registry_counts = registry.groupBy("username").agg(
        F.max("total_games_registry").alias("claimed_games"),
        lit(True).alias("registered"),
    )
    presence = classify(
        {"games_only": isnull("registered"), "registry_only": isnull("white_games")},
        "both",
    )
    white_count = zeroifnull("white_games")
    black_count = zeroifnull("black_games")
    return observed_counts.join(registry_counts, "username", "full").select(
        "username",
        presence.alias("presence"),
        white_count.alias("white_games"),
        black_count.alias("black_games"),
        "claimed_games",
        (zeroifnull("claimed_games") - white_count - black_count).alias(
            "missing_games"
        ),
    )
