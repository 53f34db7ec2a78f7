"""Tests against hand-calculated results, using games that hit each query's thresholds, ties and rounding midpoints."""

import math
from itertools import count

import pytest

from rookery.operators.constraints import RuleViolation
from rookery.plans.catalogue import jobs as catalogue
from rookery.plans.climate import jobs as climate
from rookery.plans.games import jobs as games
from rookery.plans.players import jobs as players
from rookery.plans.registry import jobs as registry
from rookery.plans.star import jobs as star
from rookery.sources.tables import Table
from tests.support.compare import assert_rows
from tests.support.tables import append_rows, make_delivery, game


def repeat_overrides(num_games: int, **overrides: object) -> list[dict]:
    return [overrides] * num_games


@pytest.fixture
def ask(spark, data_dir):
    """Return a function that runs a job on valid games with field overrides, numbered from 1 and each written twice."""

    def run_job(job, *groups: list[dict]):
        ids = count(1)
        append_rows(
            data_dir,
            "games_raw",
            [game(next(ids), **overrides) for group in groups for overrides in group]
            * 2,
        )
        return job(spark, str(data_dir))

    return run_job


def test_winner_shares_round_half_away_from_zero(ask):
    assert_rows(
        ask(
            star.winner_shares, repeat_overrides(31), repeat_overrides(1, winner="Draw")
        ),
        [("White", 31, 96.88), ("Draw", 1, 3.13)],
    )


def test_mean_turns_round_half_away_from_zero(ask):
    assert_rows(
        ask(
            star.victory_status_summary,
            repeat_overrides(3, turns=10),
            repeat_overrides(1, turns=11),
        ),
        [("Mate", 4, 100.0, 10.3, 11)],
    )


def test_longest_games_breaks_ties_by_game_id(ask):
    longest_df = ask(
        star.longest_games, repeat_overrides(11), repeat_overrides(1, turns=41)
    ).select("place", "game_id")
    assert_rows(longest_df, enumerate([12, *range(1, 10)], 1))


def test_popular_opening_requires_more_than_500_games(ask):
    game_counts = {"C": 501, "B": 500, "G": 1, "F": 1, "E": 1, "D": 1}
    openings_df = ask(
        star.most_played_openings,
        *(repeat_overrides(n, opening_code=code) for code, n in game_counts.items()),
    )
    expected = [
        (1, "C", 501, True),
        (2, "B", 500, False),
        (3, "D", 1, False),
        (4, "E", 1, False),
        (5, "F", 1, False),
    ]
    assert_rows(openings_df.drop("opening_fullname"), expected)


def test_drawish_opening_requires_more_than_10_games(ask):
    draws = [
        repeat_overrides(n, opening_code=code, winner="Draw")
        for code, n in (("A", 10), ("C", 1), ("B", 2))
    ]
    openings_df = ask(
        star.drawish_openings,
        *draws,
        repeat_overrides(10, opening_code="C"),
        repeat_overrides(20, opening_code="B"),
    )
    assert_rows(openings_df, [(1, "B", 22, 2, 9.09), (2, "C", 11, 1, 9.09)])


def test_opening_family_requires_more_than_50_games_and_uses_first_name_per_code(ask):
    groups = repeat_overrides(50, opening_code="A", turns=99), repeat_overrides(
        1, opening_code="B", opening_fullname="Birch : Old", turns=91
    )
    assert_rows(
        ask(
            star.longest_opening_families,
            *groups,
            repeat_overrides(50, opening_code="B"),
        ),
        [(1, "Birch", 41.0, 51)],
    )


def test_top_opening_per_status_keeps_ties(ask):
    openings_df = ask(
        star.top_opening_per_status,
        *(
            repeat_overrides(n, opening_code=code)
            for code, n in (("A", 2), ("B", 2), ("C", 1))
        ),
    )
    assert_rows(openings_df, [("Mate", "A", 2), ("Mate", "B", 2)])


@pytest.mark.parametrize("job", [star.top_white_winners, star.top_overall_winners])
def test_top_winners_break_ties_by_code_point(ask, job):
    winners_df = ask(
        job,
        *(repeat_overrides(1, white_id=name) for name in "edcbaZ"),
        repeat_overrides(2, white_id="z"),
    )
    assert_rows(
        winners_df, [(1, "z", 2), (2, "Z", 1), (3, "a", 1), (4, "b", 1), (5, "c", 1)]
    )


def test_stronger_as_black_excludes_equal_win_counts(ask):
    wins = (
        repeat_overrides(2, white_id="even"),
        repeat_overrides(2, black_id="even", winner="Black"),
        repeat_overrides(1, winner="Black"),
    )
    assert_rows(ask(star.stronger_as_black, *wins), [(1, "bob", 1, 0)])


def test_equal_ratings_share_a_rank_and_leave_a_gap(ask):
    ranks_df = ask(
        star.rating_rank_per_player,
        repeat_overrides(1, white_rating=1),
        repeat_overrides(2, white_rating=2),
    )
    assert_rows(ranks_df, [("ann", 1, 1, 3), ("ann", 2, 2, 1), ("ann", 3, 2, 1)])


def test_previous_white_rating_requires_at_least_5_games_as_white(ask):
    ratings_df = ask(
        star.previous_white_rating,
        [{"white_rating": 10 * n} for n in range(5)],
        repeat_overrides(4, white_id="four"),
    )
    assert_rows(
        ratings_df,
        [
            ("ann", 1, 0, None),
            *(("ann", n + 1, 10 * n, 10 * n - 10) for n in range(1, 5)),
        ],
    )


def test_shortest_game_returns_first_game_on_tie(ask):
    shortest_df = ask(
        games.shortest_game,
        repeat_overrides(1, turns=None),
        repeat_overrides(1),
        repeat_overrides(2, turns=-1),
    )
    assert_rows(shortest_df, [tuple(game(3, turns=-1).values())])


def test_favourite_win_rate_counts_equal_ratings_and_invalid_winners_as_non_wins(ask):
    other_groups = (
        repeat_overrides(1, black_rating=1500),
        repeat_overrides(1, winner=None),
        repeat_overrides(13, winner="Black"),
        repeat_overrides(3, winner="Draw"),
    )
    assert_rows(
        ask(
            games.favourite_win_rate,
            repeat_overrides(1),
            *other_groups,
            repeat_overrides(1, white_rating=None),
        ),
        [(16, 1, 6.3)],
    )


def test_white_win_rate_counts_all_other_results_as_non_wins(ask):
    rates_df = ask(
        games.white_win_rate_by_rated,
        repeat_overrides(1),
        repeat_overrides(31, winner="white"),
        repeat_overrides(1, rated=None),
    )
    assert_rows(rates_df, [(True, 32, 1, 3.13)])


def test_game_length_category_boundaries(ask):
    shares_df = ask(
        games.game_length_shares,
        [{"turns": turns} for turns in (4, 5, 19, 20, 40, 41, None, 300)],
    )
    assert_rows(
        shares_df, [("Short", 3, 37.5, 1), ("Medium", 2, 25.0, 0), ("Long", 3, 37.5, 0)]
    )


def test_rating_group_upper_bound_is_inclusive(ask):
    ratings = [{"white_rating": rating} for rating in (0, 1400, 1401, 1800, 3001)]
    crosstab_df = ask(
        games.rating_group_crosstab,
        ratings,
        repeat_overrides(1, white_rating=3000, winner="Draw"),
    )
    expected = [("low", 1, 0, 0, 0.75, 0.0, 0.25), ("medium", 2, 0, 0, 1.5, 0.0, 0.5)]
    assert_rows(crosstab_df, [*expected, ("high", 0, 0, 1, 0.75, 0.0, 0.25)])


def test_value_on_iqr_fence_is_not_an_outlier(ask):
    box_stats_df = ask(
        games.turns_box_by_status, [{"turns": turns} for turns in (6, 10, 11, 12, 15)]
    )
    assert_rows(box_stats_df, [("Mate", 5, 10.0, 11.0, 12.0, 10.0, 15.0, 1)])


def test_top_family_breaks_ties_by_ascending_name(ask):
    names = [
        {"opening_fullname": name}
        for name in ("amber", "amber: X", "Birch\t: X", " Birch")
    ]
    assert_rows(ask(games.top_family_per_winner, names), [("White", "Birch", 2)])


def test_time_controls_are_grouped_by_parsed_values(ask):
    lost_on_time = repeat_overrides(
        1, time_increment="05+3", turns=None, victory_status="Out of Time"
    )
    summary_df = ask(
        games.time_control_summary,
        repeat_overrides(1, time_increment="5 + 3"),
        lost_on_time,
        repeat_overrides(1, time_increment="5"),
    )
    assert_rows(summary_df, [(5, 3, 2, 40.0, 50.0, 0.0)])


def test_repeated_move_sequences_require_exact_match_across_distinct_games(ask):
    repeated_df = ask(
        games.repeated_move_sequences,
        [{"moves": moves} for moves in ("e4", "e4 ", "e4", "e4 e5", None, None)],
    )
    assert_rows(repeated_df, [(1, 3, 2, "e4")])


def test_opening_code_keeps_first_name_regardless_of_frequency(ask):
    assert_rows(
        ask(
            games.opening_name_conflicts,
            repeat_overrides(1, opening_fullname="Z"),
            repeat_overrides(3),
        ),
        [("A00", 2, 4, "Z", 3)],
    )


def test_self_play_counts_as_both_win_and_loss(ask):
    self_play_games = [{"black_id": "ann", "opening_code": code} for code in ("B", "A")]
    assert_rows(
        ask(players.player_career_summary, self_play_games),
        [("ann", 4, 2, 0, 2, 1, 1400, 1500, "A")],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (registry.registry_coverage, [(3, 1, 2)]),
        (
            registry.country_scoreboard,
            [("Germany", 1, 1, 1, 0, 100.0, 1500.0), (None, 3, 5, 2, 0, 40.0, 1440.0)],
        ),
        (
            registry.country_spellings,
            [
                ("DE", "Germany", True, 1),
                ("de", "de", False, 1),
                (None, None, False, 1),
            ],
        ),
    ],
)
def test_usernames_and_countries_require_exact_match(ask, data_dir, job, expected):
    accounts = [("ann", "DE"), ("ann", "de"), ("cy", None)]
    append_rows(
        data_dir,
        "player_registry",
        [{"username": name, "country": country} for name, country in accounts],
    )
    assert_rows(
        ask(job, [{"white_id": name} for name in ("ann", "Ann", "cy")]), expected
    )


def test_countries_split_only_on_comma_space_delimiter(spark, data_dir):
    append_rows(
        data_dir, "titles", [{"title_id": 1, "country": "B, B, A,C, "}, {"title_id": 2}]
    )
    assert_rows(
        catalogue.top_title_countries(spark, str(data_dir)),
        [(1, "B", 2), (2, "", 1), (3, "A,C", 1)],
    )


def test_titles_added_per_year_counts_only_valid_dates_from_2013_to_2021(
    spark, data_dir
):
    dates = [
        "December 31, 2012",
        " JANUARY 1, 2013",
        "December 31, 2021",
        "January 1, 2022",
        "February 29, 2021",
    ]
    append_rows(
        data_dir,
        "titles",
        [
            {"title_id": n, "type": "Movie", "date_added": date}
            for n, date in enumerate(dates)
        ],
    )
    assert_rows(
        catalogue.titles_added_per_year(spark, str(data_dir)),
        [(2013, 1, 0, 0), (2021, 1, 0, 0)],
    )


def test_zero_anomaly_counts_as_below_baseline_and_earliest_maximum_is_hottest(
    spark, data_dir
):
    means = {1900: 0.0, 1901: math.nan, 1950: 3.0, 2000: 3.0}
    rows = [
        {"station_id": 1, "source": "GISTEMP", "year": year, "mean": mean}
        for year, mean in means.items()
    ]
    append_rows(data_dir, "temp_annual", rows)
    expected_early = [
        (1, 1900, 0.0, 0.0, None, 0.0, False),
        (1, 1901, None, 0.0, None, None, False),
    ]
    expected_late = [
        (1, 1950, 3.0, 1.5, 3.0, None, True),
        (1, 2000, 3.0, 2.0, 3.0, None, False),
    ]
    assert_rows(
        climate.annual_anomaly_trend(spark, str(data_dir)),
        expected_early + expected_late,
    )


def test_sqrt_transform_removes_skewness_of_squared_values(ask):
    skewness_df = ask(
        games.skew_by_transform, [{"turns": root**2} for root in (1, 2, 3)]
    ).filter("measure = 'turns'")
    # The values 1, 4 and 9 deviate from their mean by -11/3, -2/3 and 13/3, and their sample variance is 49/3.
    raw_skewness = 3 / 2 * (858 / 27) / (49 / 3) ** 1.5
    assert_rows(
        skewness_df.filter("transform != 'log'"),
        [("turns", "none", 3, raw_skewness, False), ("turns", "sqrt", 3, 0.0, True)],
    )


def test_rating_band_lower_bound_is_inclusive(ask):
    overrides = [{"white_rating": 1400, "turns": turns} for turns in (10, 20, 60)]
    bands_df = ask(
        games.turns_by_rating_band,
        overrides,
        repeat_overrides(1, white_rating=1399),
        repeat_overrides(1, rated=False),
    )
    assert_rows(
        bands_df,
        [
            (1200, 1, 40.0, None, 40.0, 40.0, 40.0),
            (1400, 3, 30.0, math.sqrt(700), 15.0, 20.0, 40.0),
        ],
    )


def test_drawn_vs_decisive_turns_computes_t_test(ask):
    overrides = [
        {"winner": winner, "turns": turns}
        for winner, turns in (("Draw", 5), ("Draw", 7), ("White", 1), ("White", 3))
    ]
    stats_df = (
        ask(games.drawn_vs_decisive_turns, overrides)
        .filter("compared_with = 'White'")
        .drop("ci_low", "ci_high")
    )
    # Both variances are 2, so t is 4 / sqrt(2). With 2 degrees of freedom, p is 1 - t / sqrt(t**2 + 2).
    assert_rows(
        stats_df,
        [
            (
                "White",
                2,
                2,
                6.0,
                2.0,
                4.0,
                math.sqrt(8),
                2.0,
                1 - math.sqrt(0.8),
                math.sqrt(8),
            )
        ],
    )


def test_outlier_affects_rolling_average_more_than_career_average(ask):
    career_games = (
        repeat_overrides(9, white_rating=1000),
        repeat_overrides(1, white_rating=1100),
        repeat_overrides(5, white_rating=1000),
    )
    assert_rows(
        ask(
            players.rating_form_ranges,
            *career_games,
            repeat_overrides(14, white_id="rare"),
        ),
        [("ann", 15, 20.0, 10.0, 1100, 9)],
    )


def test_rating_is_stale_when_later_game_was_played_as_white(ask):
    stale_df = ask(
        players.stale_player_ratings,
        repeat_overrides(1, white_id="bob", black_id="ann", black_rating=1450),
        repeat_overrides(1),
    )
    assert_rows(stale_df, [("ann", 1450, 1500, 50)])


def test_warming_trend_is_slope_of_yearly_means_since_1950(spark, data_dir):
    readings = [
        (1, "1949-01", 9.0),
        (1, "1950-01", 0.0),
        (1, "1970-01", 0.5),
        (2, "1970-01", 1.5),
        (1, "2000-02", 1.0),
    ]
    rows = [
        {"station_id": station, "source": "GISTEMP", "year": month, "mean": mean}
        for station, month, mean in readings
    ]
    append_rows(data_dir, "temp_monthly", rows)
    assert_rows(
        climate.monthly_warming_trends(spark, str(data_dir)),
        [(1, "Jan", 2, 3, 0.5), (2, "Feb", 1, 1, None)],
    )


def test_duplicates_are_stored_once_and_key_conflicts_are_quarantined(
    spark, run, data_dir, output_dir
):
    append_rows(
        data_dir, "games_raw", [game(1), game(2, winner=None), game(3), game(3)]
    )
    append_rows(
        data_dir,
        "game_feed",
        [
            make_delivery(1, 2, winner=None),
            make_delivery(2, 3, winner=None, rated=0),
            make_delivery(3, None),
        ],
    )
    games_table, quarantine_table = (
        Table(spark, f"{output_dir}/{name}")
        for name in ("screened_games", "screen_quarantine")
    )
    with pytest.raises(RuleViolation) as exc_info:
        run(star.game_id_conflict_screen, strict=True)
    assert exc_info.value.violations == {
        "unique_rows": 2,
        "key_conflicts": 1,
        "not_null_game_id": 1,
    }
    assert not games_table.exists()

    expected_report = [
        (1, 1, 1, 0, "single", None, 1),
        (2, 2, 1, 1, "copy", None, 1),
        (3, 3, 2, 1, "conflict", "winner,rated", 0),
    ]
    assert_rows(run(star.game_id_conflict_screen), expected_report)
    assert_rows(games_table.read().select("game_id"), [(1,), (2,)])
    conflicts = [
        (3, source, "key_conflicts: winner,rated")
        for source in ("games_raw", "games_raw", "game_feed")
    ]
    assert_rows(
        quarantine_table.read().select("game_id", "source", "reason"),
        [*conflicts, (None, "game_feed", "not_null_game_id")],
    )
