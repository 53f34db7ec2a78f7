"""Data quality checks for the raw games export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from rookery.functions.numbers import percent
from rookery.operators.constraints import report, row_violations
from rookery.operators.profiling import (
    digest,
    duplicate_count,
    count_duplicates_and_conflicts,
    row_fingerprint,
)
from rookery.plans.games import model
from rookery.runtime import fits_broadcast, materialize


def quality_profile(raw: DataFrame) -> DataFrame:
    """Return a single-row profile: size, duplicate counts, null rates of opening details and the shortest game."""
    row_count = count("*")
    shortest = F.min(when(col("turns").isNotNull(), struct("turns", "game_id")))
    totals = raw.agg(
        row_count.alias("row_count"),
        percent(count_if(isnull("opening_response")), row_count).alias(
            "response_null_pct"
        ),
        percent(count_if(isnull("opening_variation")), row_count).alias(
            "variation_null_pct"
        ),
        shortest.alias("shortest"),
    )
    return totals.select(
        "row_count",
        lit(len(raw.columns)).cast("bigint").alias("column_count"),
        duplicate_count(raw, "game_id", row_fingerprint(raw))
        .scalar()
        .alias("duplicate_rows"),
        duplicate_count(raw, digest("moves")).scalar().alias("duplicate_moves"),
        "response_null_pct",
        "variation_null_pct",
        col("shortest.turns").alias("min_turns"),
        col("shortest.game_id").alias("shortest_game_id"),
    )


def shortest_game(raw: DataFrame) -> DataFrame:
    """Return the full record of the game with the fewest turns, breaking ties by lowest ``game_id``.

    The result is empty if ``turns`` is always null. The first scan reads only two columns, and the
    ``game_id`` filter then lets the second scan skip most files.
    """
    shortest = (
        raw.select("turns", "game_id").dropna().orderBy("turns", "game_id").first()
    )
    return model.deduplicate_games(
        raw.filter(col("game_id") == (shortest.game_id if shortest else None))
    )


def constraint_report(raw: DataFrame) -> DataFrame:
    """Count the rows violating each validation rule and table constraint. Only IDs and fingerprints are shuffled."""
    rules = {**model.validity_rules(), "clock_format": ~model.has_valid_time_control()}
    uniqueness_checks = {
        "unique_rows": F.sum("copies"),
        "primary_key": F.sum(col("copies") + col("conflicts")),
    }
    return report(raw, row_violations(rules)).unionByName(
        report(count_duplicates_and_conflicts(raw, "game_id"), uniqueness_checks)
    )


def find_duplicate_move_sequences(raw: DataFrame) -> DataFrame:
    """Find move sequences shared by multiple games, with the game count and the first and last game IDs.

    Games are deduplicated and grouped by a hash of their moves; the move text is joined back at the end.
    """
    game_moves = raw.select("game_id", "moves").filter(col("moves").isNotNull())
    duplicates = materialize(
        model.deduplicate_games(
            game_moves.withColumn("digest", digest("moves")), "digest"
        )
        .groupBy("digest")
        .agg(
            F.min("game_id").alias("game_id"),
            F.max("game_id").alias("last_game_id"),
            count("*").alias("games"),
        )
        .filter(col("games") > 1)
        .drop("digest")
    )
    if fits_broadcast(duplicates):
        game_moves = game_moves.join(broadcast(duplicates), "game_id", "left_semi")
    duplicates_with_moves = duplicates.join(
        model.deduplicate_games(game_moves), "game_id"
    )
    return duplicates_with_moves.select(
        col("game_id").alias("first_game_id"), "last_game_id", "games", "moves"
    )


def opening_name_conflicts(games: DataFrame) -> DataFrame:
    """Find opening codes with multiple names, and count the games renamed if each code keeps only its first name."""
    name_stats = games.groupBy("opening_code", "opening_fullname").agg(
        count("*").alias("uses"), F.min("game_id").alias("first_use")
    )
    code_stats = name_stats.groupBy("opening_code").agg(
        count("*").alias("name_count"),
        F.sum("uses").alias("games"),
        min_by("opening_fullname", "first_use").alias("kept_name"),
        (F.sum("uses") - min_by("uses", "first_use")).alias("renamed_games"),
    )
    return code_stats.filter(col("name_count") > 1)
