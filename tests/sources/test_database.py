from dataclasses import replace

import pytest

from rookery.operators.constraints import ForeignKey, RuleViolation, TableSpec
from rookery.sources.database import Database
from tests.support.compare import assert_rows

CLUBS = TableSpec(
    "clubs", {"club": "string", "members": "bigint"}, "club", defaults={"members": 0}
)
MATCHES = TableSpec(
    "matches",
    {"id": "bigint", "host": "string", "boards": "bigint"},
    "id",
    checks={"boards_positive": "boards >= 1"},
    foreign_keys=[ForeignKey("host", "clubs", "club")],
)
MATCH_SCHEMA = "id bigint, host string, boards bigint"


@pytest.fixture(scope="module")
def league(spark, frame, tmp_path_factory) -> Database:
    """Create a database shared across tests. Their attempts to modify it must all fail."""
    database = Database(spark, str(tmp_path_factory.mktemp("league")), [CLUBS, MATCHES])
    database.write("clubs", frame("club string", [("rooks",)]))
    database.write("matches", frame(MATCH_SCHEMA, [(1, "rooks", 4)]))
    return database


def test_omitted_column_uses_default(league):
    assert_rows(league.read("clubs"), [("rooks", 0)])


def test_explicit_null_is_rejected_instead_of_using_default(league, frame):
    with pytest.raises(RuleViolation, match="clubs.not_null_members"):
        league.write(
            "clubs", frame("club string, members bigint", [("pawns", None)]), "append"
        )


def test_invalid_batch_is_rejected_with_violation_counts_per_rule(league, frame):
    rows = [
        (2, "rooks", 4),
        (1, "rooks", 4),
        (3, "Rooks", 4),
        (3, "Rooks", 0),
        (4, None, None),
        (None, "rooks", 1),
    ]
    with pytest.raises(RuleViolation) as exc_info:
        league.write("matches", frame(MATCH_SCHEMA, rows), "append")
    assert exc_info.value.violations == {
        "matches.key_already_stored": 1,
        "matches.primary_key": 2,
        "matches.host_parent": 2,
        "matches.boards_positive": 1,
        "matches.not_null_id": 1,
        "matches.not_null_host": 1,
        "matches.not_null_boards": 1,
    }
    assert_rows(league.read("matches"), [(1, "rooks", 4)])


def test_commit_replaces_no_tables_on_row_count_mismatch(league, frame):
    staged_writes = {
        "clubs": league.stage("clubs", frame("club string", [("pawns",)])),
        "matches": league.stage("matches", frame(MATCH_SCHEMA, [(9, "pawns", 2)])),
    }
    with pytest.raises(RuleViolation) as exc_info:
        league.commit(staged_writes, expected_rows={"clubs": 1, "matches": 3})
    assert exc_info.value.violations == {"matches.row_count": 2}
    assert_rows(league.read("clubs"), [("rooks", 0)])


def test_verify_definitions_detects_schema_and_constraint_mismatches(league):
    league.verify_definitions()
    specs = [
        replace(CLUBS, columns={"club": "string", "members": "int"}),
        replace(MATCHES, checks={}),
    ]
    with pytest.raises(RuleViolation) as exc_info:
        Database(league.spark, league.path, specs).verify_definitions()
    assert exc_info.value.violations == {
        "clubs_columns": 1,
        "matches_rules_recorded": 1,
    }
