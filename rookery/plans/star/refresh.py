"""Refresh a stored star schema and its exports from a feed, leaving them consistent with each other."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from rookery.functions.labels import flag
from rookery.operators.aggregates import union_all
from rookery.plans.star.exports import EXPORTS, export_star
from rookery.plans.star.feed import detect_game_changes
from rookery.plans.star.load import audit_star
from rookery.plans.star.normalize import build_players
from rookery.plans.star.schema import GAMES, PLAYERS
from rookery.runtime import Scratch, materialize, run_concurrently
from rookery.sources.csv_files import is_exported, read_export, list_superseded_exports
from rookery.sources.database import Database

# Output name -> (primary key, column summed for the control total).
_OUTPUTS = {
    "players": ("username", "last_rating"),
    "games": ("game_id", "white_rating"),
    "game_ranks": ("game_id", "turn_rank"),
    "features": ("game_id", "white_experience"),
}


def refresh_star(star: Database, feed: DataFrame) -> DataFrame:
    """Merge the feed into the games table, update the players and both exports, and return a change summary.

    Feed records may introduce new players but not new openings; invalid records go to ``feed_quarantine``.
    The merged tables are audited before they are exported. Every step derives its rows from stored data, so
    the refresh is idempotent and an interrupted run can safely be retried.
    """
    spark = star.spark
    export_paths = {name: f"{star.path}/{name}" for name in EXPORTS}
    export_star(
        star,
        [name for name, path in export_paths.items() if not is_exported(spark, path)],
    )
    before = {"players": star.snapshot("players")}

    changes = _merge_games_and_players(star, feed)
    audit_star(star, star.checked_sizes(), strict=True)
    after = {"players": star.snapshot("players")} | export_star(star)
    before |= {
        name: read_export(spark, list_superseded_exports(spark, path)[-1])
        for name, path in export_paths.items()
    }
    reports = {
        name: _summarize_output_changes(name, before[name], after[name])
        for name in before
    }
    reports["games"] = _summarize_game_changes(star.snapshot("games"), changes)
    return union_all([reports[name] for name in _OUTPUTS])


def _merge_games_and_players(star: Database, feed: DataFrame) -> DataFrame:
    """Upsert the games and players tables, and return the upserted games with their ``change`` type.

    To preserve referential integrity, new players are committed before their games, and players
    with no remaining games are deleted last.
    """
    with Scratch(star.spark) as scratch:
        changes = materialize(
            detect_game_changes(star, feed, scratch, parents=["openings"])
        )
        # Inserts replace no rows. Leaving their ids out of the anti join usually avoids shuffling the stored games.
        updated_ids = materialize(
            changes.filter(col("change") == "updated")
            .select("game_id")
            .hint("rebalance")
        )
        existing_games = star.snapshot("games")
        changed_games = changes.select(*GAMES.columns)
        merged_games = existing_games.join(
            updated_ids, "game_id", "left_anti"
        ).unionByName(changed_games)
        rebuilt_players = scratch.write(build_players(merged_games))
        existing_players = star.snapshot("players")
        upserts = {
            "players": rebuilt_players.join(
                existing_players, list(PLAYERS.columns), "left_anti"
            ),
            "games": changed_games,
        }
        staged_writes = run_concurrently(
            star.spark,
            [partial(star.stage, *item, "upsert") for item in upserts.items()],
        )
        staged_by_table = dict(zip(upserts, staged_writes))
        star.commit(staged_by_table)
        star.advance_snapshot("games", staged_by_table["games"], updated_ids)
        if star.checked_sizes()["players"] != rebuilt_players.count():
            star.write("players", rebuilt_players)
    for name in upserts:
        star.tables[name].compact_if_due()
    return changes


def _control_total_exprs(name: str, condition: Column) -> list[Column]:
    """Build expressions for an output's name, row count and control total over the rows matching ``condition``."""
    _, control_col = _OUTPUTS[name]
    return [
        lit(name).alias("output_name"),
        count_if(condition).alias("row_count"),
        zeroifnull(F.sum(when(condition, col(control_col)))).alias("control_total"),
    ]


def _summarize_game_changes(games: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the games table's totals and change counts, reusing the merge's diff. The merge never deletes games."""
    count_exprs = [
        count_if(col("change") == change_type).alias(change_type)
        for change_type in ("inserted", "updated")
    ]
    change_counts = changes.agg(*count_exprs, lit(0).cast("bigint").alias("deleted"))
    return games.agg(*_control_total_exprs("games", lit(True))).crossJoin(change_counts)


def _summarize_output_changes(
    name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return an output's totals and its insert, update and delete counts, scanning each version once."""
    key, _ = _OUTPUTS[name]
    old_cols = {column: f"old_{column}" for column in after.columns}
    # Only the new rows were audited. Flag duplicate keys in the old rows so each new row counts once in the totals.
    flagged = before.withColumn(
        "repeat", row_number().over(Window.partitionBy(key).orderBy(lit(0))) > 1
    )
    joined = flagged.withColumnsRenamed(old_cols).join(
        after, col(old_cols[key]) == col(key), "full"
    )
    is_inserted = isnull(old_cols[key]) & isnotnull(key)
    is_deleted = isnull(key)
    return joined.agg(
        *_control_total_exprs(name, ~is_deleted & ~flag(col("repeat"))),
        count_if(is_inserted).alias("inserted"),
        count_if(
            ~is_inserted
            & ~is_deleted
            & (struct(*old_cols.values()) != struct(*old_cols))
        ).alias("updated"),
        count_if(is_deleted).alias("deleted"),
    )
