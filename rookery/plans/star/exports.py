"""CSV exports of game ranks and features from the star schema."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rookery.operators.joins import lookup_join
from rookery.operators.skew import find_hot_keys
from rookery.operators.windows import count_within, rank_within
from rookery.plans.games import model
from rookery.plans.star.normalize import build_openings
from rookery.runtime import materialize, run_concurrently
from rookery.sources.csv_files import export_csv, preview_export
from rookery.sources.database import Database

log = logging.getLogger(__name__)

EXPORTS = ("game_ranks", "features")
PREVIEW_ROWS = 10


def build_feature_table(
    games: DataFrame, openings: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Build per-game features with the winner as the ``label``. Duplicate games are counted once.

    ``white_experience`` counts all of the player's games as White, including later ones.
    """
    profile = games if profile is None else profile
    base_df = games.select(
        "game_id",
        "white_id",
        "opening_code",
        model.rating_diff().alias("rating_diff"),
        "turns",
        col("rated").cast("bigint"),
        col("winner").alias("label"),
    )
    with_experience = count_within(
        base_df,
        ["white_id"],
        "game_id",
        "white_experience",
        profile=profile,
        sample_order="turns",
    )
    opening_names = openings.select("opening_code", "opening_shortname")
    features = lookup_join(
        with_experience,
        opening_names,
        "opening_code",
        "inner",
        spread_by=["game_id"],
        profile=profile,
    )
    return features.select(
        "game_id",
        "rating_diff",
        "turns",
        "rated",
        "opening_shortname",
        "white_experience",
        "label",
    )


def build_features_from_raw(raw: DataFrame) -> DataFrame:
    """Build the feature table directly from raw games, without persisting the star schema."""
    valid = model.valid_rows(raw)
    # Materialize the openings so that Spark knows their actual size and can use a broadcast join.
    return build_feature_table(valid, materialize(build_openings(valid)), profile=raw)


def export_game_ranks(
    games: DataFrame, path: str, profile: DataFrame | None = None
) -> DataFrame:
    """Rank each White player's games by length, export them globally sorted, and log a preview."""
    game_lengths = games.select("white_id", "game_id", "turns")
    ranks = rank_within(
        game_lengths,
        ["white_id"],
        "turns",
        "turn_rank",
        descending=True,
        sort=True,
        profile=profile,
    )
    exported = export_csv(ranks, path)
    preview = preview_export(exported, PREVIEW_ROWS)
    log.info(
        "%s begins:\n%s",
        path,
        "\n".join(",".join(map(str, row)) for row in [exported.columns, *preview]),
    )
    return exported


def export_star(star: Database, names: Sequence[str] = EXPORTS) -> dict[str, DataFrame]:
    """Write the named exports from the stored tables to the star schema's directory, and read them back."""
    games = star.snapshot("games")
    openings = star.snapshot("openings")
    if names:
        # Sample the hot keys up front for both exports. Otherwise each concurrent export would sample separately.
        find_hot_keys(games, ["white_id"], "turns")
    exporters = {
        "game_ranks": lambda: export_game_ranks(
            games, f"{star.path}/game_ranks", profile=games
        ),
        "features": lambda: export_csv(
            build_feature_table(games, openings), f"{star.path}/features"
        ),
    }
    return dict(
        zip(names, run_concurrently(star.spark, [exporters[name] for name in names]))
    )
