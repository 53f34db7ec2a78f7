"""Check that queries on the stored star schema match their reference SQL run on the games after the upsert."""

import duckdb
import pytest

from rookery.catalog import get_reference_sql
from rookery.plans.star import jobs
from tests.support.compare import assert_rows

QUERY_JOBS = (
    jobs.game_totals,
    jobs.victory_status_summary,
    jobs.winner_shares,
    jobs.longest_games,
    jobs.most_played_openings,
    jobs.drawish_openings,
    jobs.top_opening_per_status,
    jobs.longest_opening_families,
    jobs.top_white_winners,
    jobs.top_overall_winners,
    jobs.stronger_as_black,
    jobs.rating_rank_per_player,
    jobs.previous_white_rating,
)

MERGED_GAMES_RAW_VIEW_SQL = """
CREATE VIEW games_raw AS
SELECT * EXCLUDE (change) REPLACE (rated = 1 AS rated),
       NULL AS moves, NULL AS opening_moves, NULL AS opening_response, NULL AS opening_variation
FROM games_upsert JOIN openings_dimension USING (opening_code)
"""

BLACK_ONLY_PLAYERS_SQL = """
SELECT count(*), count(*) FILTER (username NOT IN (SELECT white_id FROM games_upsert)) FROM players_dimension
"""


def as_text(value: object) -> str:
    if isinstance(value, bool):
        return str(value).lower()
    return (
        ""
        if value is None
        else f"{value:.2f}" if isinstance(value, float) else str(value)
    )


@pytest.mark.parametrize("job", [jobs.stored_star_answers])
def test_query_results_reflect_upserted_games(dataset, result):
    sql_by_job = {
        query_job.__name__: get_reference_sql(query_job) for query_job in QUERY_JOBS
    }
    sql_by_job["players_never_white"] = BLACK_ONLY_PLAYERS_SQL
    with duckdb.connect() as conn:
        for table_job in (
            jobs.games_upsert,
            jobs.openings_dimension,
            jobs.players_dimension,
        ):
            conn.register(
                table_job.__name__, dataset.query(get_reference_sql(table_job))
            )
        conn.execute(MERGED_GAMES_RAW_VIEW_SQL)
        expected = {name: conn.sql(sql).fetchall() for name, sql in sql_by_job.items()}
    assert_rows(
        result,
        [
            (name, "|".join(map(as_text, row)))
            for name, rows in expected.items()
            for row in rows
        ],
    )
