"""Streaming jobs that process all available data and stop. Rerun with the same ``output_dir`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from rookery.runtime import resolve_output_dir
from rookery.sources.inputs import read_input, stream_input, stream_lines
from rookery.streaming.csv_loads import CsvIngestStream
from rookery.streaming.game_tables import (
    CurrentGamesStream,
    CountryEnrichmentStream,
    VersionLogStream,
)
from rookery.streaming.live_figures import (
    DailyOutcomesStream,
    FeedMonitorStream,
    RatingFormStream,
)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "game_feed")


def stream_csv_file_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each line of ``games_csv`` exactly once, and return a load report per file."""
    stream = CsvIngestStream(
        spark, f"{resolve_output_dir(spark, output_dir)}/csv_loads"
    )
    return stream.catch_up(stream_lines(spark, data_dir, "games_csv"))


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each valid version of a game once, and quarantine invalid deliveries.

    Duplicates are dropped no matter how late they arrive, while a correction adds a new version.
    """
    return VersionLogStream(
        spark, f"{resolve_output_dir(spark, output_dir)}/version_log"
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_games_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each game, and quarantine invalid deliveries.

    The valid delivery with the highest ``delivery_id`` is kept, regardless of arrival order.
    """
    return CurrentGamesStream(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_games"
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_games_with_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every delivery, enriched with the White player's country."""
    registry = read_input(spark, data_dir, "player_registry")
    stream = CountryEnrichmentStream(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/deliveries_with_country",
        registry,
    )
    return stream.catch_up(_read_feed_stream(spark, data_dir))


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly volume and data quality counts for the feed.

    Deliveries are grouped by UTC arrival hour. A delivery is late if it arrives more than an hour after
    its game ended.
    """
    return FeedMonitorStream(
        spark, f"{resolve_output_dir(spark, output_dir)}/feed_monitor"
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_daily_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily game outcomes and mean game length.

    Games are grouped by UTC end date, even if they arrive months late. A correction retracts the game's
    previous contribution.
    """
    return DailyOutcomesStream(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_outcomes"
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_rating_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each White player's latest rating and five-game moving average.

    Late games are ordered by game ID rather than arrival time, and a correction replaces the earlier version.
    """
    return RatingFormStream(
        spark, f"{resolve_output_dir(spark, output_dir)}/rating_form"
    ).catch_up(_read_feed_stream(spark, data_dir))
