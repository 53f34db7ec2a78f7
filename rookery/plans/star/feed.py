"""Incremental loads from the game feed into a stored star schema. Each step is safe to retry after a failure."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    shiftright,
    struct,
)

from rookery.functions.labels import classify
from rookery.operators import constraints
from rookery.operators.aggregates import first_per_key, last_per_key, value_counts
from rookery.operators.claims import find_rejected_claimants
from rookery.operators.joins import lookup_join
from rookery.plans.games.model import PLAYER_ID_COLUMNS, RATING_COLUMNS
from rookery.plans.star.normalize import (
    merge_player_aggregates,
    build_player_aggregates,
)
from rookery.plans.star.schema import GAMES, PLAYERS
from rookery.runtime import Scratch, materialize
from rookery.sources.database import Database
from rookery.sources.tables import Table

# The players table plus the state needed to update it incrementally, without rescanning historical games.
PLAYER_AGGREGATES = replace(
    PLAYERS,
    columns={
        **PLAYERS.columns,
        "new_games": "bigint",
        "rated_as_black": "boolean",
        "rating_game_id": "bigint",
    },
    defaults={**PLAYERS.defaults, "new_games": 0},
)

# Log2 of the number of consecutive ids per block. Known games are pruned to the feed's blocks before the shuffle.
_IDS_PER_BLOCK_BITS = 12


def filter_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries that satisfy the games table's row-level constraints."""
    return constraints.filter_valid_rows(feed, GAMES.required, GAMES.checks)


def filter_invalid_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries that violate row-level constraints, with the violations in ``reason``."""
    return constraints.violating_rows(feed, GAMES.row_rules())


def classify_batches(star: Database, feed: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each batch's ``outcome`` as if appended sequentially: invalid, orphan, duplicate or appended."""
    flagged, orphan_rules = constraints.mark_orphans(
        feed, GAMES, star.parents("games"), ["delivery_id"]
    )
    batch_games = scratch.write(
        flagged.groupBy("batch_id", "game_id").agg(
            count("*").alias("sent"),
            bool_or(constraints.violates_any(GAMES.row_rules())).alias("invalid"),
            bool_or(constraints.violates_any(orphan_rules)).alias("orphan"),
        )
    )
    stored_ids = (
        star.tables["games"]
        .read_keys(batch_games)
        .select("game_id", lit(True).alias("stored"))
        .distinct()
    )
    rejection_reason = classify(
        {
            "invalid": bool_or("invalid"),
            "orphan": bool_or("orphan"),
            "duplicate": (F.max("sent") > 1) | bool_or("stored"),
        }
    )
    batches = lookup_join(
        batch_games, stored_ids, "game_id", spread_by=["batch_id"]
    ).groupBy("batch_id")
    batches = scratch.write(
        batches.agg(F.sum("sent").alias("deliveries"), rejection_reason.alias("fault"))
    )

    # The remaining batches are individually valid, but may conflict with each other on a new game_id.
    valid_batches = batches.filter(isnull("fault")).select("batch_id")
    claims = lookup_join(
        batch_games, valid_batches, "batch_id", "left_semi", spread_by=["game_id"]
    )
    conflicts = find_rejected_claimants(claims, "batch_id", "game_id").withColumn(
        "outrun", lit("duplicate")
    )
    outcome = coalesce("fault", "outrun", lit("appended"))
    return batches.join(conflicts, "batch_id", "left").select(
        "batch_id", "deliveries", outcome.alias("outcome")
    )


def append_batches(star: Database, feed: DataFrame) -> DataFrame:
    """Append the batches that pass validation, and return every batch's outcome and ``stored_rows``.

    Outcomes are logged to ``batch_outcomes`` before any game is written. A logged batch is never revalidated,
    so each must arrive complete. Accepted games left unwritten by an interrupted run are appended first.
    """
    outcome_log = Table(star.spark, f"{star.path}/batch_outcomes")
    pending = feed
    if outcome_log.exists():
        already_accepted = _filter_accepted_deliveries(feed, outcome_log.read())
        star.write(
            "games",
            already_accepted.join(
                star.tables["games"].read_keys(already_accepted), "game_id", "left_anti"
            ),
            "append",
        )
        pending = lookup_join(
            feed,
            outcome_log.read().select("batch_id"),
            "batch_id",
            "left_anti",
            spread_by=["delivery_id"],
        )
    with Scratch(star.spark) as scratch:
        staged_outcomes = outcome_log.stage(
            classify_batches(star, pending, scratch), "append"
        )
    staged_outcomes.publish()
    star.write(
        "games", _filter_accepted_deliveries(feed, staged_outcomes.rows), "append"
    )

    outcomes = outcome_log.read()
    accepted = _filter_accepted_deliveries(feed, outcomes).select("batch_id", "game_id")
    stored_ids = star.tables["games"].read_keys(accepted).select("game_id")
    stored_counts = value_counts(
        accepted.join(stored_ids, "game_id"), "batch_id", name="stored_rows"
    )
    return outcomes.join(stored_counts, "batch_id", "left").fillna(0, "stored_rows")


def _filter_accepted_deliveries(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the deliveries from batches whose outcome is ``appended``."""
    accepted_batches = outcomes.filter(col("outcome") == "appended").select("batch_id")
    return lookup_join(
        feed, accepted_batches, "batch_id", "left_semi", spread_by=["delivery_id"]
    )


def detect_game_changes(
    star: Database, feed: DataFrame, scratch: Scratch, parents: Sequence[str]
) -> DataFrame:
    """Return the latest valid delivery for each new or modified game, with its ``change`` type.

    Deliveries that are invalid, or violate a foreign key to one of the ``parents``, go to ``feed_quarantine``.
    """
    spec = replace(
        GAMES, foreign_keys=[key for key in GAMES.foreign_keys if key.parent in parents]
    )
    flagged, orphan_rules = constraints.mark_orphans(
        feed, spec, star.parents("games"), ["delivery_id"]
    )
    reason = constraints.violated_rule_names({**GAMES.row_rules(), **orphan_rules})
    checked = scratch.write(flagged.select(*feed.columns, reason.alias("reason")))
    Table(star.spark, f"{star.path}/feed_quarantine").replace(
        checked.filter(col("reason") != "")
    )

    valid = checked.filter(col("reason") == "").select("delivery_id", *GAMES.columns)
    game_struct = struct(*GAMES.columns)
    existing = (
        star.tables["games"]
        .read_keys(valid, scratch)
        .select("game_id", game_struct.alias("before"))
    )
    joined = last_per_key(valid, ["game_id"], "delivery_id").join(
        existing, "game_id", "left"
    )
    change_type = classify(
        {"inserted": isnull("before"), "updated": game_struct != col("before")}
    )
    return joined.select(*GAMES.columns, change_type.alias("change")).filter(
        col("change").isNotNull()
    )


def upsert_games(star: Database, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid delivery for each game, and return all games with their ``change`` type.

    Invalid and orphan deliveries go to ``feed_quarantine``. Only new or modified games are written.
    """
    with Scratch(star.spark) as scratch:
        changes = materialize(
            detect_game_changes(star, feed, scratch, GAMES.parent_names)
        )

    # Label changed and unchanged rows separately to avoid joining the full merged table to the change types.
    change_types = changes.select("game_id", "change")
    unchanged = (
        star.read("games")
        .join(change_types, "game_id", "left_anti")
        .withColumn("change", lit("unchanged"))
    )
    return unchanged.unionByName(
        star.write("games", changes, "upsert").join(change_types, "game_id")
    )


def merge_players(
    database: Database, aggregates_db: Database, known_games: DataFrame, feed: DataFrame
) -> None:
    """Incrementally update ``players``, counting each new game in the feed exactly once.

    New games are first appended to the ``merged_games`` log. ``aggregates_db`` checkpoints the log offset
    it has processed, and changed aggregates are then upserted into ``players``. The next run therefore
    completes any work left by an interrupted one.
    """
    aggregates_table = aggregates_db.tables["players"]
    game_log = Table(aggregates_db.spark, f"{aggregates_db.path}/merged_games")
    seen_ids = known_games.select("game_id")
    if game_log.exists():
        seen_ids = seen_ids.union(game_log.read().select("game_id"))
    deliveries = filter_valid_deliveries(feed).select(
        "delivery_id", "game_id", *PLAYER_ID_COLUMNS, *RATING_COLUMNS
    )

    with Scratch(aggregates_db.spark) as scratch:
        block = shiftright("game_id", _IDS_PER_BLOCK_BITS).alias("block")
        feed_blocks = scratch.write(deliveries.select(block).distinct())
        candidate_ids = lookup_join(
            seen_ids.select("game_id", block),
            feed_blocks,
            "block",
            "left_semi",
            spread_by=["game_id"],
        )
        deduped = first_per_key(deliveries, ["game_id"], "delivery_id")
        game_log.append(
            deduped.join(
                candidate_ids.select("game_id").distinct(), "game_id", "left_anti"
            )
        )

        log_manifest = game_log.manifest()
        pending = game_log.read_folders(
            log_manifest,
            log_manifest.folders[aggregates_table.manifest().progress + 1 :],
        )
        deltas = scratch.write(
            build_player_aggregates(pending).withColumn("new_games", col("total_games"))
        )
        updated = merge_player_aggregates(
            aggregates_table.read_keys(deltas).unionByName(deltas),
            ["total_games", "new_games"],
        )
        aggregates_db.stage(
            "players", updated, "upsert", progress=len(log_manifest.folders) - 1
        ).publish()
    aggregates_table.compact_if_due()

    merged = aggregates_db.read("players").filter(col("new_games") > 0)
    database.write(
        "players",
        merged.join(database.read("players"), list(PLAYERS.columns), "left_anti"),
        "upsert",
    )


def append_accounts(database: Database, registry: DataFrame) -> DataFrame:
    """Append the registry accounts missing from ``players``, and return the inserted rows.

    ``total_games`` takes its default value. Accounts with no rating go to ``accounts_quarantine``.
    """
    accounts = registry.groupBy("username").agg(
        F.max("rating_registry").alias("last_rating")
    )
    rules = constraints.not_null_rules(accounts.columns)
    quarantine = Table(database.spark, f"{database.path}/accounts_quarantine")
    with Scratch(database.spark) as scratch:
        new_accounts = scratch.write(
            accounts.join(database.read("players"), "username", "left_anti")
        )
        quarantine.replace(constraints.violating_rows(new_accounts, rules))
        return database.write(
            "players", new_accounts.filter(~constraints.violates_any(rules)), "append"
        )
