"""Hypothesis tests on game length and on outcome by White's rating. All functions expect deduplicated games."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, when

from rookery.operators.reshape import crosstab
from rookery.operators.sampling import bootstrap_mean_difference
from rookery.operators.significance import (
    chi_square,
    compare_means,
    mann_whitney,
    rate_moments,
    sample_moments,
    with_expected_counts,
)
from rookery.plans.games import model
from rookery.runtime import materialize

_RATED_COLUMN_ALIASES = {
    "n1": "n_rated",
    "n2": "n_unrated",
    "mean1": "mean_rated",
    "mean2": "mean_unrated",
}
_DRAWN_COLUMN_ALIASES = {
    "n1": "n_drawn",
    "n2": "n_won",
    "mean1": "mean_drawn",
    "mean2": "mean_won",
}
_WELCH_COLUMNS = ("mean_diff", "t_stat", "welch_df", "p_value", "cohens_d")
_COLUMN_BY_WINNER = {
    model.WHITE: "white_wins",
    model.BLACK: "black_wins",
    model.DRAW: "draws",
}


def rated_turns_test(games: DataFrame) -> DataFrame:
    """Run Welch's t-test on rated minus unrated game length, with effect size and a 95% confidence interval."""
    result_df = compare_means(sample_moments(games, "turns", "rated"))
    return result_df.select(
        *_RATED_COLUMN_ALIASES, *_WELCH_COLUMNS, "ci_low", "ci_high"
    ).withColumnsRenamed(_RATED_COLUMN_ALIASES)


def rated_turns_test_per_opening(games: DataFrame) -> DataFrame:
    """Run Welch's t-test for each opening code with at least two rated and two unrated games.

    The p-values are not adjusted for multiple comparisons.
    """
    moments_df = sample_moments(
        games.dropna(subset="opening_code"), "turns", "rated", ["opening_code"]
    )
    result_df = compare_means(moments_df.filter(least("n1", "n2") >= 2))
    return result_df.select(
        "opening_code", "n1", "n2", *_WELCH_COLUMNS
    ).withColumnsRenamed(_RATED_COLUMN_ALIASES)


def rated_turns_rank_test(games: DataFrame) -> DataFrame:
    """Run the Mann-Whitney U test on rated versus unrated game length."""
    return mann_whitney(games, "turns", "rated").withColumnsRenamed(
        _RATED_COLUMN_ALIASES
    )


def rated_turns_bootstrap(
    games: DataFrame, replicates: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for rated minus unrated mean game length."""
    interval_df = bootstrap_mean_difference(
        games, "turns", "rated", replicates, seed=seed
    )
    return interval_df.select(
        "n1",
        "n2",
        lit(replicates).cast("bigint").alias("n_boot"),
        "mean_diff",
        "ci_low",
        "ci_high",
        "boot_se",
    ).withColumnsRenamed(_RATED_COLUMN_ALIASES)


def drawn_turns_tests(games: DataFrame) -> DataFrame:
    """Run Welch's t-test on game length for draws versus White's wins, and for draws versus Black's wins."""
    compared_with = explode(lit([model.WHITE, model.BLACK]))
    comparisons_df = games.withColumn("compared_with", compared_with)
    is_draw = when(
        col("winner").isin(model.DRAW, col("compared_with")), model.won_by(model.DRAW)
    )
    result_df = compare_means(
        sample_moments(comparisons_df, "turns", is_draw, ["compared_with"])
    )
    return result_df.select(
        "compared_with", *_DRAWN_COLUMN_ALIASES, *_WELCH_COLUMNS, "ci_low", "ci_high"
    ).withColumnsRenamed(_DRAWN_COLUMN_ALIASES)


def rating_group_crosstab(games: DataFrame) -> DataFrame:
    """Return observed outcome counts per rating group, with the counts expected under independence."""
    contingency_df = with_expected_counts(
        _count_outcomes_by_rating_group(games), list(_COLUMN_BY_WINNER.values())
    )
    column_aliases = {
        "expected_white_wins": "expected_white",
        "expected_black_wins": "expected_black",
    }
    return contingency_df.withColumnsRenamed(column_aliases)


def rating_group_test(games: DataFrame) -> DataFrame:
    """Run a chi-square test of outcome by rating group, with Cohen's d for White's win rate (high versus low group)."""
    contingency_df = materialize(_count_outcomes_by_rating_group(games))
    group = col("rating_group")
    total_games = sum(col(name) for name in _COLUMN_BY_WINNER.values())
    effect_size_df = compare_means(
        rate_moments(
            contingency_df,
            "white_wins",
            total_games,
            when(group != "medium", group == "high"),
        )
    )
    result_df = chi_square(
        contingency_df, list(_COLUMN_BY_WINNER.values())
    ).withColumnRenamed("n", "games")
    return result_df.withColumn("cohens_d", effect_size_df.select("cohens_d").scalar())


def _count_outcomes_by_rating_group(games: DataFrame) -> DataFrame:
    return crosstab(
        games.withColumn("rating_group", model.rating_group()),
        "rating_group",
        "winner",
        _COLUMN_BY_WINNER,
    )
