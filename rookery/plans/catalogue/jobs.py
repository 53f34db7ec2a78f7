"""Jobs that read the ``titles`` table."""

from pyspark.sql import DataFrame, SparkSession

from rookery.plans.catalogue import titles
from rookery.runtime import resolve_output_dir
from rookery.sources.csv_files import export_csv, read_csv
from rookery.sources.inputs import TITLES, read_input


def movie_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of movie durations.

    The first number in ``duration`` is read as minutes, so ``1 h 40 min`` is treated as a one-minute
    movie.
    """
    return titles.movie_durations(read_input(spark, data_dir, "titles"))


def top_title_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most titles.

    A co-production counts towards each country in its list. Country names are used as written,
    without normalization.
    """
    return titles.top_countries(read_input(spark, data_dir, "titles"))


def titles_added_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added per year and type, from 2013 to 2021.

    Titles whose date isn't formatted like ``April 9, 2016`` are skipped. Types other than movies and
    TV shows are grouped into one column.
    """
    return titles.added_per_year(read_input(spark, data_dir, "titles"))


def titles_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue as CSV and read it back. A title of ``NA`` is read back as null."""
    path = f"{resolve_output_dir(spark, output_dir)}/titles"
    export_csv(read_input(spark, data_dir, "titles").select(TITLES.names), path)
    return read_csv(spark, path, TITLES, multi_line=True)
