"""Aggregations of the catalogue's contents and growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from rookery.functions.dates import parse_long_date
from rookery.functions.text import extract_number, split_items
from rookery.operators.aggregates import top_k, value_counts
from rookery.operators.binning import histogram
from rookery.operators.distribution import frequencies
from rookery.operators.reshape import crosstab
from rookery.runtime import materialize

_COLUMN_BY_TITLE_TYPE = {"Movie": "movies", "TV Show": "tv_shows"}


def movie_durations(titles: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a histogram of movie durations, reading the first number in ``duration`` as minutes."""
    frequency_df = frequencies(
        titles.filter(col("type") == "Movie"), "type", extract_number("duration")
    )
    return histogram(frequency_df, "type", bins, "movies").drop("type")


def top_countries(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent entries in the country lists, without normalizing them."""
    countries_df = titles.select(explode(split_items("country")).alias("country"))
    return top_k(
        value_counts(countries_df, "country", name="title_count"),
        k,
        desc("title_count"),
        "country",
    )


def added_per_year(
    titles: DataFrame, first_year: int = 2013, last_year: int = 2021
) -> DataFrame:
    """Count the movies, TV shows and other titles added each year. Titles without a parseable date are skipped."""
    # Aggregate by date string first, so each date is parsed once rather than once per title.
    daily_counts_df = materialize(
        crosstab(
            titles, "date_added", "type", _COLUMN_BY_TITLE_TYPE, others="other_types"
        )
    )
    year = F.year(parse_long_date("date_added")).cast("bigint").alias("year_added")
    yearly_counts_df = daily_counts_df.groupBy(year).agg(
        *(
            F.sum(name).alias(name)
            for name in daily_counts_df.drop("date_added").columns
        )
    )
    return yearly_counts_df.filter(col("year_added").between(first_year, last_year))
