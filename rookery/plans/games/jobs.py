"""Jobs that read the ``games_raw`` table. Games are deduplicated unless a job states otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rookery.operators.constraints import enforce
from rookery.operators.sampling import sample_distinct
from rookery.operators.sketches import frequent_items
from rookery.plans.games import (
    charts,
    cleaning,
    hypotheses,
    model,
    move_tree,
    outcomes,
    quality,
)
from rookery.plans.games.model import RATING_COLUMNS
from rookery.runtime import resolve_output_dir
from rookery.sources.inputs import read_input
from rookery.sources.tables import Table


def _read_raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "games_raw")


def _games(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return model.deduplicate_games(_read_raw_games(spark, data_dir), *columns)


def games_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw export: size, duplicates, missing opening details and the shortest game.

    Run this first on a new export. All rows are counted, including duplicates.
    """
    return quality.quality_profile(_read_raw_games(spark, data_dir))


def shortest_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the game with the fewest turns, to show why it ended so early."""
    return quality.shortest_game(_read_raw_games(spark, data_dir))


def games_constraint_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the rows that violate each rule, including duplicates. With ``strict``, raise on any violation.

    The report shows what cleaning and loading would reject. A row is counted under every rule it
    violates, and a null violates only its not-null rule.
    """
    report_df = quality.constraint_report(_read_raw_games(spark, data_dir))
    if strict:
        enforce(report_df)
    return report_df


def repeated_move_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find move sequences shared by different games.

    These games are reported rather than removed: short games repeat by chance, while long ones suggest
    prearranged games. The full move text must match exactly.
    """
    return quality.find_duplicate_move_sequences(_read_raw_games(spark, data_dir))


def opening_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opening codes with conflicting opening names among valid games.

    The star schema keeps one name per code, so this shows how many games a load would rename.
    """
    return quality.opening_name_conflicts(
        model.valid_games(
            _read_raw_games(spark, data_dir), "opening_code", "opening_fullname"
        )
    )


def opening_move_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and outcomes for each opening line.

    A game counts towards every prefix of its moves, up to ``opening_moves`` long. Each line references
    its parent, so the rows form a tree. Moves are compared as strings and not checked for legality.
    """
    return move_tree.opening_move_tree(_read_raw_games(spark, data_dir))


def games_clean_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the derived columns and export the games as CSV; quarantine those that can't be cleaned.

    A game needs both ratings and a time control like ``15+2``. Adds ``time_base``, ``time_inc``, the
    signed ``rating_diff``, the absolute ``rating_gap``, ``opening_family``, ``is_suspicious`` and
    ``game_length``. The outputs are ``games_clean`` and ``games_clean_quarantine``. Fails if two
    different games share an id.
    """
    return cleaning.export_clean_games(
        _read_raw_games(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def favourite_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the higher-rated player's win rate, excluding draws.

    This is a sanity check on the ratings: near 50% they have no predictive value. Games missing a rating
    are skipped, while equal ratings and invalid winners count as games that no favourite won.
    """
    return outcomes.favourite_win_rate(
        _games(spark, data_dir, "winner", *RATING_COLUMNS)
    )


def white_win_rate_by_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare White's win rate in rated and unrated games."""
    return outcomes.white_win_rate_by_rated(_games(spark, data_dir, "rated", "winner"))


def game_length_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of short, medium and long games.

    Short is under 20 turns and medium up to 40; a game with null turns counts as long. Games under five
    turns, probably forfeits, are also counted as suspicious.
    """
    return outcomes.length_shares(_games(spark, data_dir, "turns"))


def opening_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per opening family.

    A family is the part of an opening's name before the first colon, which groups its variations together.
    """
    return outcomes.family_counts(_games(spark, data_dir, "opening_fullname"))


def top_family_per_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening family with the most wins for each colour."""
    return outcomes.top_family_per_winner(
        _games(spark, data_dir, "winner", "opening_fullname")
    )


def time_control_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize game length, draws and losses on time for each time control.

    Time controls are grouped by their parsed values, so ``5 + 3`` equals ``5+3``. Malformed ones are skipped.
    """
    return outcomes.summarize_time_controls(
        _games(spark, data_dir, "time_increment", "turns", "victory_status", "winner")
    )


def turns_by_outcome(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean game length per status and winner. Write the wide format and return the long format.

    The long format suits a grouped bar chart. Misspelt statuses and winners form separate groups, and a
    combination without games is null.
    """
    wide_df, long_df = outcomes.turns_by_outcome(
        _games(spark, data_dir, "victory_status", "winner", "turns")
    )
    Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/turns_by_outcome_wide"
    ).replace(wide_df)
    return long_df


def game_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of game length, rating gap and their square roots.

    Both measures are right-skewed, and the skewness shows how much the square root corrects this.
    Quartiles are exact.
    """
    return charts.distribution_profile(
        _games(spark, data_dir, "turns", *RATING_COLUMNS)
    )


def game_distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of game length, rating gap and their square roots.

    Each has 50 equal-width bins between its minimum and maximum, including empty bins, with the mean
    and median as plot markers.
    """
    return charts.distribution_histograms(
        _games(spark, data_dir, "turns", *RATING_COLUMNS)
    )


def skew_by_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how square-root and log transforms affect the skewness of game length and rating gap."""
    return charts.skew_by_transform(_games(spark, data_dir, "turns", *RATING_COLUMNS))


def turns_by_rating_band(
    spark: SparkSession, data_dir: str, width: int = 200
) -> DataFrame:
    """Compute summary statistics of the length of rated games for each rating band."""
    return charts.turns_by_rating_band(
        _games(spark, data_dir, "rated", "white_rating", "turns"), width
    )


def turns_box_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outliers of game length for each victory status.

    Whiskers extend to the most extreme values within 1.5 times the IQR of the quartiles, and games
    beyond them are outliers.
    """
    return charts.turns_box_by_status(
        _games(spark, data_dir, "victory_status", "turns")
    )


def rating_turns_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated games on a 50 by 50 grid of White's rating and game length.

    Use this instead of a scatter plot when there are too many games to draw. Empty cells are
    omitted.
    """
    return charts.rating_turns_density(
        _games(spark, data_dir, "rated", "white_rating", "turns")
    )


def rated_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of rated games, for a scatter plot of White's rating and game length."""
    eligible_df = (
        _read_raw_games(spark, data_dir)
        .filter(col("rated"))
        .select("game_id", "white_rating", "turns")
        .dropna()
    )
    return sample_distinct(eligible_df, "game_id", size, seed)


def rated_vs_unrated_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rated and unrated game length using Welch's t-test, with effect size and confidence interval.

    The 95% interval is conservative: it uses the degrees of freedom of the smaller group.
    """
    return hypotheses.rated_turns_test(_games(spark, data_dir, "rated", "turns"))


def opening_rated_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a difference between rated and unrated game length within each opening code.

    This shows whether the overall difference comes from the choice of openings. A code needs at least
    two games in each group, and the p-values are not adjusted for multiple comparisons.
    """
    return hypotheses.rated_turns_test_per_opening(
        _games(spark, data_dir, "opening_code", "rated", "turns")
    )


def rated_turns_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rated and unrated game length using the Mann-Whitney U test.

    Game lengths are far from normally distributed, so this is a nonparametric check on ``rated_vs_unrated_turns``.
    """
    return hypotheses.rated_turns_rank_test(_games(spark, data_dir, "rated", "turns"))


def rated_turns_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for rated minus unrated mean game length from 1,000 resamples.

    The interval makes no distributional assumptions and is deterministic for a given input.
    """
    return hypotheses.rated_turns_bootstrap(_games(spark, data_dir, "rated", "turns"))


def drawn_vs_decisive_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a difference in game length between draws and each colour's wins."""
    return hypotheses.drawn_turns_tests(_games(spark, data_dir, "winner", "turns"))


def rating_group_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected outcome counts for White's low, medium and high rating groups."""
    return hypotheses.rating_group_crosstab(
        _games(spark, data_dir, "white_rating", "winner")
    )


def rating_group_outcome_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for an association between White's rating group and the outcome, and measure the effect size.

    In a large sample even a trivial association is significant, so Cohen's d is reported alongside the
    chi-square test.
    """
    return hypotheses.rating_group_test(
        _games(spark, data_dir, "white_rating", "winner")
    )


def approx_players_per_opening(
    spark: SparkSession, data_dir: str, relative_error: float = 0.015
) -> DataFrame:
    """Per opening code, count rows, including duplicates, and estimate distinct players with HyperLogLog.

    Player names are not shuffled. ``relative_error`` is the relative standard error of an estimate.
    """
    return outcomes.approx_players_per_opening(
        _read_raw_games(spark, data_dir), relative_error
    )


def approx_common_move_sequences(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find move sequences in more than ``min_share`` of the rows, including duplicates, using a fixed-size sketch.

    This is a cheaper, approximate counterpart to ``repeated_move_sequences``. The result may include
    false positives down to half that share.
    """
    return frequent_items(_read_raw_games(spark, data_dir), "moves", min_share)
