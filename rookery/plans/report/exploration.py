"""Exploration report that builds all profiles, summaries, chart tables and statistical tests in one run."""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rookery.operators.aggregates import value_counts
from rookery.operators.correlation import correlation_matrix
from rookery.plans.catalogue import titles
from rookery.plans.climate import anomalies
from rookery.plans.games import charts, cleaning, hypotheses, model, outcomes, quality
from rookery.plans.players import careers
from rookery.plans.registry import accounts
from rookery.plans.report.profiles import null_profiles
from rookery.plans.star import questions
from rookery.runtime import run_concurrently, create_small_dataframe
from rookery.sources.cache import cached_load
from rookery.sources.csv_files import (
    export_csv,
    get_export_row_count,
    is_exported,
    read_export,
)
from rookery.sources.inputs import read_input
from rookery.sources.tables import Table

INPUTS = (
    "games_raw",
    "player_registry",
    "temp_annual",
    "temp_monthly",
    "titles",
    "health_indicators",
)
CSV_TABLES = ("games_clean",)


def get_report_table_builders(
    inputs: Mapping[str, DataFrame], games: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report table, slowest first. ``games`` must be deduplicated."""
    raw, registry, annual, monthly, catalogue, health = (
        inputs[name] for name in INPUTS
    )
    get_turns_by_outcome = cache(partial(outcomes.turns_by_outcome, games))

    def build_top_player_trend() -> DataFrame:
        return careers.white_rating_trends(
            games.filter(
                col("white_id") == careers.find_most_active_white_player(games)
            )
        )

    return {
        "games_clean": partial(cleaning.checked_clean_games, raw),
        "game_distribution_histograms": partial(charts.distribution_histograms, games),
        "game_distribution_profile": partial(charts.distribution_profile, games),
        "turns_box_by_status": partial(charts.turns_box_by_status, games),
        "top_player_rating_trend": build_top_player_trend,
        "rated_turns_bootstrap": partial(hypotheses.rated_turns_bootstrap, games),
        "input_null_profile": partial(null_profiles, inputs),
        "games_quality_profile": partial(quality.quality_profile, raw),
        "shortest_game": partial(quality.shortest_game, raw),
        "games_clean_quarantine": partial(cleaning.uncleanable_games, raw),
        "rated_vs_unrated_turns": partial(hypotheses.rated_turns_test, games),
        "rated_turns_rank_test": partial(hypotheses.rated_turns_rank_test, games),
        "rating_group_crosstab": partial(hypotheses.rating_group_crosstab, games),
        "rating_group_outcome_test": partial(hypotheses.rating_group_test, games),
        "rating_turns_density": partial(charts.rating_turns_density, games),
        "turns_by_outcome_wide": lambda: get_turns_by_outcome()[0],
        "annual_anomaly_trend": partial(anomalies.annual_trends, annual),
        "month_by_decade_wide": lambda: anomalies.month_by_decade_wide(
            anomalies.month_by_decade(monthly)
        ),
        "month_by_decade_anomaly": partial(anomalies.month_by_decade, monthly),
        "temp_monthly_quarantine": partial(anomalies.unreadable_months, monthly),
        "movie_duration_histogram": partial(titles.movie_durations, catalogue),
        "top_title_countries": partial(titles.top_countries, catalogue),
        "titles_added_per_year": partial(titles.added_per_year, catalogue),
        "indicator_correlations": partial(correlation_matrix, health),
        "games_with_country": partial(accounts.games_with_country, games, registry),
        "registry_coverage": partial(accounts.coverage, games, registry),
        "country_spellings": partial(accounts.country_spellings, registry),
        "winner_counts": partial(value_counts, games, "winner", name="games"),
        "winner_shares": lambda: questions.winner_shares(model.valid_rows(games)),
        "victory_status_summary": lambda: questions.victory_status_summary(
            model.valid_rows(games)
        ),
        "favourite_win_rate": partial(outcomes.favourite_win_rate, games),
        "white_win_rate_by_rated": partial(outcomes.white_win_rate_by_rated, games),
        "game_length_shares": partial(outcomes.length_shares, games),
        "opening_family_counts": partial(outcomes.family_counts, games),
        "top_family_per_winner": partial(outcomes.top_family_per_winner, games),
        "turns_by_outcome": lambda: get_turns_by_outcome()[1],
    }


def run_report(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the report under ``output_dir`` and return each table's row and column counts.

    Inputs are cached first and completed tables are skipped, so an interrupted run resumes on the
    same data. Use a new output directory to rebuild the report from scratch.
    """

    def load_input(name: str, read_source: Callable[[], DataFrame]) -> DataFrame:
        return cached_load(spark, read_source, f"{output_dir}/cache/{name}").rows

    def write_table(
        name: str, builder: Callable[[], DataFrame]
    ) -> tuple[str, int, int]:
        table = Table(spark, f"{output_dir}/report/{name}")
        if name in CSV_TABLES:
            df = (
                read_export(spark, table.path)
                if is_exported(spark, table.path)
                else export_csv(builder(), table.path)
            )
            return name, get_export_row_count(spark, table.path), len(df.columns)
        df = table.read() if table.exists() else table.replace(builder())
        return name, df.count(), len(df.columns)

    load_tasks = [
        partial(load_input, name, partial(read_input, spark, data_dir, name))
        for name in INPUTS
    ]
    inputs = dict(zip(INPUTS, run_concurrently(spark, load_tasks)))
    games = load_input(
        "games_distinct",
        lambda: inputs["games_raw"].select(*model.REQUIRED_COLUMNS).distinct(),
    )
    table_stats = run_concurrently(
        spark,
        [
            partial(write_table, name, builder)
            for name, builder in get_report_table_builders(inputs, games).items()
        ],
    )
    return create_small_dataframe(
        spark,
        sorted(table_stats),
        "table_name string, row_count bigint, column_count bigint",
    )
