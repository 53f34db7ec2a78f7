"""Clean and validate raw games for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.constraints import (
    RowRules,
    violates_any,
    enforce,
    not_null_rules,
    report,
    row_violations,
    violating_rows,
)
from rookery.operators.profiling import (
    deduplicate_wide_rows,
    count_duplicates_and_conflicts,
)
from rookery.plans.games import model
from rookery.runtime import run_concurrently
from rookery.sources.csv_files import export_csv
from rookery.sources.tables import Table


def cleaning_rules() -> RowRules:
    """Return the rules the derived columns depend on: both ratings are present and the time control is valid."""
    return {
        **not_null_rules(["white_rating", "black_rating", "time_increment"]),
        "clock_format": ~model.has_valid_time_control(),
    }


def clean_games(raw: DataFrame) -> DataFrame:
    """Deduplicate games, drop those that fail ``cleaning_rules`` and add derived columns.

    The derived columns cover time control, ratings, opening family and length. All input columns
    are preserved, and the transformation is idempotent.
    """
    valid_df = deduplicate_wide_rows(raw, "game_id").filter(
        ~violates_any(cleaning_rules())
    )
    return valid_df.withColumns(
        {
            **model.parse_time_control(),
            "rating_diff": model.rating_diff(),
            "rating_gap": F.abs(model.rating_diff()),
            "opening_family": model.opening_family(),
            "is_suspicious": model.is_suspicious(),
            "game_length": model.game_length(),
        }
    )


def check_cleaned_games(cleaned_df: DataFrame) -> DataFrame:
    """Report null rating differences, duplicate rows, and different games that share an id."""
    uniqueness_rules = {
        "unique_rows": F.sum("copies"),
        "key_conflicts": F.sum("conflicts"),
    }
    uniqueness_report_df = report(
        count_duplicates_and_conflicts(cleaned_df, "game_id"), uniqueness_rules
    )
    return report(
        cleaned_df, row_violations(not_null_rules(["rating_diff"]))
    ).unionByName(uniqueness_report_df)


def checked_clean_games(raw: DataFrame) -> DataFrame:
    """Run ``clean_games`` and fail fast unless the result passes ``check_cleaned_games``."""
    cleaned_df = clean_games(raw)
    enforce(check_cleaned_games(cleaned_df))
    return cleaned_df


def uncleanable_games(raw: DataFrame) -> DataFrame:
    """Return the games that ``clean_games`` rejects, deduplicated, with the rejection reason."""
    return model.deduplicate_games(violating_rows(raw, cleaning_rules()))


def export_clean_games(raw: DataFrame, output_dir: str) -> DataFrame:
    """Validate and export the cleaned games as CSV, quarantine rejected games, and return the export as read back."""
    cleaned_df = checked_clean_games(raw)
    quarantine_table = Table(raw.sparkSession, f"{output_dir}/games_clean_quarantine")
    exported_df, _ = run_concurrently(
        raw.sparkSession,
        [
            lambda: export_csv(cleaned_df, f"{output_dir}/games_clean"),
            lambda: quarantine_table.replace(uncleanable_games(raw)),
        ],
    )
    return exported_df
