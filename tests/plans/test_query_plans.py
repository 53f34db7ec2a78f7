"""Test physical plan properties that affect performance on large tables but are not visible in query results."""

import re

import pytest

from rookery.plans.climate import jobs as climate
from rookery.plans.games import jobs as games
from rookery.plans.players import jobs as players
from rookery.plans.registry import jobs as registry
from rookery.plans.star import jobs as star
from tests.support.compare import get_physical_plan


@pytest.fixture
def plan(spark, data_root):
    return lambda job: get_physical_plan(job(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "job",
    [
        games.rated_vs_unrated_turns,
        games.rating_group_crosstab,
        players.all_player_rating_trends,
        players.player_career_summary,
        registry.games_with_country,
        star.longest_opening_families,
        star.rating_rank_per_player,
        star.star_sql_query,
    ],
)
def test_plan_prunes_moves_and_avoids_cross_joins_and_python_udfs(
    plan, as_if_large, job
):
    assert not re.search(
        r"\bmoves\b|CartesianProduct|NestedLoop|EvalPython|InPandas", plan(job)
    )


def test_player_count_prunes_rating_columns(plan):
    assert "_rating" not in plan(games.approx_players_per_opening)


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(source,GISTEMP)" in plan(climate.annual_anomaly_trend)
    assert "GreaterThanOrEqual(turns,1)" in plan(star.game_totals)
    assert "EqualTo(winner,White)" in plan(star.top_white_winners)
    assert "EqualTo(white_id," in plan(players.top_player_rating_trend)


@pytest.mark.parametrize(
    "job", [star.rating_rank_per_player, players.all_player_rating_trends]
)
def test_window_and_deduplication_share_one_shuffle_and_sort(plan, job):
    operators = re.findall(r"^\(\d+\) (\w+)", plan(job), re.MULTILINE)
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


def test_top_n_query_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan(star.longest_games)
