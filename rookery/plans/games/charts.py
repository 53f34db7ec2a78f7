"""Game distributions, aggregated into tables small enough to plot. All functions expect deduplicated games."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log1p,
    regexp_replace,
    regexp_substr,
)

from rookery.functions.numbers import round_down, square_root
from rookery.operators.aggregates import fill_missing_labels
from rookery.operators.binning import density_grid, histogram
from rookery.operators.distribution import (
    box_stats,
    describe,
    unpivot_finite_values,
    frequencies,
    with_transformed,
)
from rookery.plans.games import model

MEASURES = ("turns", "rating_gap", "sqrt_turns", "sqrt_rating_gap")


def measure_frequencies(
    games: DataFrame, **extra_transforms: Callable[[str], Column]
) -> DataFrame:
    """Build a frequency table of game length, rating gap and their less skewed square roots."""
    with_gap_df = games.withColumn("rating_gap", F.abs(model.rating_diff()))
    frequency_df = frequencies(
        unpivot_finite_values(with_gap_df, ["turns", "rating_gap"], "measure"),
        "measure",
    )
    return with_transformed(
        frequency_df, "measure", sqrt=square_root, **extra_transforms
    )


def distribution_profile(games: DataFrame) -> DataFrame:
    """Compute the central tendency, dispersion, quartiles and skewness of each measure."""
    return fill_missing_labels(
        describe(measure_frequencies(games), "measure"),
        "measure",
        MEASURES,
        zeros=["n"],
    )


def distribution_histograms(games: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram of each measure, with its mean and median as plot markers."""
    frequency_df = measure_frequencies(games)
    markers_df = describe(frequency_df, "measure").select("measure", "mean", "median")
    return histogram(frequency_df, "measure", bins, "games").join(markers_df, "measure")


def skew_by_transform(games: DataFrame) -> DataFrame:
    """Compute the skewness of each measure's raw, square-root and log1p values, and flag the least skewed."""
    summary_df = describe(measure_frequencies(games, log=log1p), "measure")
    prefix = regexp_substr("measure", lit("^(sqrt|log)"))
    skewness_df = summary_df.select(
        regexp_replace("measure", "^(sqrt|log)_", "").alias("measure"),
        coalesce(prefix, lit("none")).alias("transform"),
        "n",
        "skewness",
    )
    min_abs_skewness = F.min(F.abs("skewness")).over(Window.partitionBy("measure"))
    return skewness_df.withColumn("least_skewed", F.abs("skewness") == min_abs_skewness)


def turns_by_rating_band(games: DataFrame, width: int = 200) -> DataFrame:
    """Summarize the length of rated games per band of White's rating. ``band_start`` is the band's lower bound."""
    banded_df = games.filter(col("rated")).withColumn(
        "band_start", round_down("white_rating", width)
    )
    summary_df = describe(frequencies(banded_df, "band_start", "turns"), "band_start")
    return summary_df.select(
        "band_start", col("n").alias("games"), "mean", "std", "q1", "median", "q3"
    )


def turns_box_by_status(games: DataFrame) -> DataFrame:
    """Compute box plot statistics of game length for each victory status."""
    return box_stats(
        frequencies(games, "victory_status", "turns"), "victory_status"
    ).withColumnRenamed("n", "games")


def rating_turns_density(games: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a 2D histogram of White's rating against game length for rated games."""
    points_df = games.filter(col("rated")).select(
        col("white_rating").alias("rating"), "turns"
    )
    return density_grid(points_df, "rating", "turns", bins, "games")
