"""Loading and auditing the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from rookery.operators import constraints
from rookery.operators.aggregates import stack, union_all
from rookery.plans.games import model
from rookery.plans.star.normalize import build_openings, build_players
from rookery.plans.star.schema import GAMES, open_star
from rookery.runtime import run_concurrently
from rookery.sources.database import Database
from rookery.sources.tables import StagedWrite, Table


def compute_expected_row_counts(valid: DataFrame) -> dict[str, int]:
    """Compute each table's expected row count from the valid rows, independently of the load."""
    keys = valid.select(
        stack(
            {"games": "game_id"},
            {"players": "white_id"},
            {"players": "black_id"},
            {"openings": "opening_code"},
        )
    )
    return (
        keys.distinct()
        .agg(*(count(table).alias(table) for table in keys.columns))
        .first()
        .asDict()
    )


def store_star(
    star: Database, valid: DataFrame, *, has_copies: bool = True
) -> dict[str, int]:
    """Overwrite all three tables from valid rows, and return their row counts.

    Nothing is overwritten unless all three have the expected row count and satisfy every constraint.
    ``has_copies=False`` skips deduplication; the primary key check still verifies uniqueness.
    """

    def stage_games_and_players() -> dict[str, StagedWrite]:
        staged_games = star.stage("games", valid, profile=valid, has_copies=has_copies)
        return {
            "games": staged_games,
            "players": star.stage("players", build_players(staged_games.rows)),
        }

    staged_writes, staged_openings, row_counts = run_concurrently(
        star.spark,
        [
            stage_games_and_players,
            lambda: star.stage("openings", build_openings(valid)),
            lambda: compute_expected_row_counts(valid),
        ],
    )
    star.commit(
        {**staged_writes, "openings": staged_openings}, expected_rows=row_counts
    )
    star.verify_definitions()
    return row_counts


def load_star(raw: DataFrame, path: str) -> Database:
    """Load valid raw games into a star schema, and write invalid ones to ``games_quarantine``."""
    star = open_star(raw.sparkSession, path)
    invalid = model.deduplicate_games(
        constraints.violating_rows(raw, model.validity_rules())
    )
    quarantine = Table(star.spark, f"{path}/games_quarantine")
    run_concurrently(
        star.spark,
        [
            lambda: store_star(star, model.valid_rows(raw)),
            lambda: quarantine.replace(invalid),
        ],
    )
    return star


def audit_star(
    star: Database, expected_rows: dict[str, int], strict: bool = False
) -> DataFrame:
    """Audit the row count and primary key of each stored table, and all constraints on the games table.

    Raises an error if a table's columns or constraints differ from its spec, or on any violation with ``strict``.
    """
    star.verify_definitions()
    table_reports = [
        constraints.report(
            star.snapshot(name),
            {
                f"{name}_size": constraints.size_violations(expected_rows[name]),
                f"{name}_key": constraints.key_violations(spec.key),
            },
        )
        for name, spec in star.specs.items()
    ]
    parent_keys = {
        name: star.snapshot(name).select(star.specs[name].key).distinct()
        for name in GAMES.parent_names
    }
    # Unvalidated rows may all be identical, leaving only the partition id to distinguish them.
    salt_columns = ["game_id", spark_partition_id()]
    games, orphan_rules = constraints.mark_orphans(
        star.snapshot("games"), GAMES, parent_keys, spread_by=salt_columns
    )
    rules = {
        "games_not_null": constraints.violates_any(
            constraints.not_null_rules(GAMES.required)
        ),
        **orphan_rules,
        "games_checks": constraints.violates_any(constraints.check_rules(GAMES.checks)),
    }
    violations = constraints.row_violations(
        {**rules, "games_any": constraints.violates_any(rules)}
    )
    audit_report = union_all([*table_reports, constraints.report(games, violations)])
    if strict:
        constraints.enforce(audit_report)
    return audit_report
