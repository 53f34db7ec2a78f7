"""Check load and profiling jobs against expected results computed row by row."""

import math
from collections import defaultdict

import pytest

from rookery.catalog import discover_jobs, get_reference_sql
from rookery.plans.report import jobs as report
from rookery.plans.star import jobs as star
from tests.support.compare import assert_rows
from tests.support.datasets import is_valid, to_records


def count_missing_by_column(dataset, table: str) -> list[tuple]:
    """Return each column's name, row count, missing (null or NaN) count and missing percentage."""
    profile = []
    for name, values in dataset.query(f"FROM {table}").to_pydict().items():
        missing_count = sum(
            value is None or (isinstance(value, float) and math.isnan(value))
            for value in values
        )
        profile.append(
            (
                name,
                len(values),
                missing_count,
                100 * missing_count / len(values) if values else None,
            )
        )
    return profile


@pytest.mark.parametrize("job", [star.feed_batch_append])
def test_batch_outcomes_match_sequential_appends(dataset, result):
    stored_games = dataset.valid_games()
    game_ids = {game.game_id for game in stored_games}
    opening_codes = {game.opening_code for game in stored_games}
    usernames = {
        name for game in stored_games for name in (game.white_id, game.black_id)
    }
    batches = defaultdict(list)
    for delivery in dataset.rows("game_feed"):
        batches[delivery.batch_id].append(delivery)

    expected = []
    for batch_id, batch in sorted(batches.items()):
        new_ids = {delivery.game_id for delivery in batch} - game_ids
        if not all(is_valid(delivery, {"ended_at"}) for delivery in batch):
            outcome = "invalid"
        elif not all(
            {game.white_id, game.black_id} <= usernames
            and game.opening_code in opening_codes
            for game in batch
        ):
            outcome = "orphan"
        elif len(new_ids) < len(batch):
            outcome = "duplicate"
        else:
            outcome = "appended"
            game_ids |= new_ids
        expected.append(
            (batch_id, len(batch), outcome, len(batch) if outcome == "appended" else 0)
        )
    assert result.column_names == ["batch_id", "deliveries", "outcome", "stored_rows"]
    assert_rows(result, expected)


@pytest.mark.parametrize("job", [star.star_schema_audit])
def test_freshly_loaded_star_schema_passes_audit(result):
    assert [(row.violations, row.passed) for row in to_records(result)] == [
        (0, True)
    ] * 12


@pytest.mark.parametrize("job", [report.input_null_profile])
def test_null_profile_covers_every_column(dataset, result):
    tables = [
        "games_raw",
        "player_registry",
        "temp_annual",
        "temp_monthly",
        "titles",
        "health_indicators",
    ]
    assert_rows(
        result,
        [
            (table, *column)
            for table in tables
            for column in count_missing_by_column(dataset, table)
        ],
    )


@pytest.mark.parametrize("job", [report.drop_sparse_columns])
def test_drops_columns_with_over_half_of_values_missing(dataset, result):
    expected = [
        (table, name, missing_pct, 2 * missing_count > row_count, row_count)
        for table in ("games_raw", "health_indicators")
        for name, row_count, missing_count, missing_pct in count_missing_by_column(
            dataset, table
        )
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("job", [report.exploration_report_run])
def test_report_table_shapes_match_reference_sql(dataset, result):
    sql_by_job = {name: get_reference_sql(job) for name, job in discover_jobs().items()}
    tables_with_sql = [
        table for table in to_records(result) if sql_by_job.get(table.table_name)
    ]
    assert len(tables_with_sql) >= 20
    for table in tables_with_sql:
        assert (table.row_count, table.column_count) == dataset.query(
            sql_by_job[table.table_name]
        ).shape, table
