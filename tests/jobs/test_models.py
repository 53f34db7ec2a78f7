"""Validate fitted models against single-machine reference implementations or held-out games."""

import math
from collections import Counter

import numpy as np
import pytest

from rookery.plans.health import jobs as health
from rookery.plans.players import jobs as players
from rookery.plans.prediction import jobs as prediction
from tests.support import textbook
from tests.support.compare import assert_rows
from tests.support.datasets import to_records


@pytest.mark.parametrize("job", [players.player_pools])
def test_pools_match_connected_components(dataset, result):
    assert result.column_names == ["username", "pool", "pool_size"]
    assert_rows(
        result,
        textbook.components(
            [(game.white_id, game.black_id) for game in dataset.valid_games()]
        ),
    )


@pytest.mark.parametrize("job", [players.player_strengths])
def test_strengths_match_bradley_terry_within_one_percent(dataset, result):
    white_scores = {"White": 1.0, "Draw": 0.5, "Black": 0.0}
    matches = [
        (g.white_id, g.black_id, white_scores[g.winner])
        for g in dataset.valid_games()
        if g.white_id != g.black_id
    ]
    game_counts, points = Counter(), Counter()
    for white, black, score in matches:
        game_counts.update([white, black])
        points.update({white: score, black: 1 - score})
    assert_rows(
        result.drop_columns("strength"),
        [(name, game_counts[name], points[name]) for name in game_counts],
    )
    assert_rows(
        result.select(["username", "strength"]),
        textbook.fit_bradley_terry(matches).items(),
        tolerance=0.01,
    )


@pytest.mark.parametrize("job", [health.life_expectancy_model])
def test_regression_matches_least_squares(dataset, result):
    predictors = [
        "schooling",
        "income_composition",
        "gdp",
        "adult_mortality",
        "hiv_aids",
    ]
    rows = [
        [row.life_expectancy, 1.0, *(getattr(row, name) for name in predictors)]
        for row in dataset.rows("health_indicators")
    ]
    complete_rows = np.array([row for row in rows if all(map(textbook.is_finite, row))])
    terms = ["intercept", *predictors]
    n = len(complete_rows)
    if not n:
        assert_rows(result, [(term, None, None, 0, None) for term in terms])
        return
    target = complete_rows[:, 0]
    design = complete_rows[:, 1:]
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(design, target)
    std_errors = np.linalg.norm(np.linalg.pinv(design), axis=1) * math.sqrt(
        residual_ss / (n - 6)
    )
    r_squared = 1 - residual_ss / (n * target.var())
    assert_rows(
        result,
        [
            (*term_stats, n, r_squared)
            for term_stats in zip(terms, coefficients, std_errors)
        ],
        tolerance=1e-8,
    )


@pytest.mark.parametrize("job", [prediction.win_probability_curve])
def test_win_curve_matches_maximum_likelihood_fit(dataset, result):
    decisive_games = [
        game
        for game in dataset.games()
        if game.winner in ("White", "Black")
        and None not in (game.rated, game.white_rating, game.black_rating)
    ]
    expected = []
    for rated in {game.rated for game in decisive_games}:
        group_games = [game for game in decisive_games if game.rated == rated]
        design = np.array(
            [[1.0, game.white_rating - game.black_rating] for game in group_games]
        )
        white_won, coefficients = np.array(
            [game.winner == "White" for game in group_games]
        ), np.zeros(2)
        for _ in range(30):
            probs = 1 / (1 + np.exp(-design @ coefficients))
            coefficients += np.linalg.solve(
                design.T * (probs * (1 - probs)) @ design,
                design.T @ (white_won - probs),
            )
        win_probs = [
            1 / (1 + math.exp(-coefficients[0] - coefficients[1] * rating_diff))
            for rating_diff in (0, 200, -200)
        ]
        expected.append((rated, len(group_games), 100 * coefficients[1], *win_probs))
    assert_rows(result, expected)


@pytest.mark.parametrize("job", [prediction.outcome_classifier])
class TestOutcomeClassifier:
    def test_scores_every_valid_game(self, dataset, result):
        labels = [
            (game.game_id, game.game_id % 5 == 0, game.winner)
            for game in dataset.valid_games()
        ]
        assert_rows(result.select(["game_id", "held_out", "label"]), labels)
        for row in to_records(result):
            probs = {"White": row.p_white, "Black": row.p_black, "Draw": row.p_draw}
            assert min(probs.values()) > 0 and sum(probs.values()) == pytest.approx(1)
            assert row.predicted == max(probs, key=probs.get)

    def test_meets_baseline_thresholds_on_held_out_games(self, dataset, result):
        held_out = [row for row in to_records(result) if row.held_out]
        class_counts = Counter(
            row.label for row in to_records(result) if not row.held_out
        )
        log_loss = sum(
            -math.log(getattr(row, f"p_{row.label.lower()}")) for row in held_out
        )
        assert log_loss <= 0.97 * sum(
            -math.log(class_counts[row.label] / class_counts.total())
            for row in held_out
        )

        test_games = [game for game in dataset.valid_games() if game.game_id % 5 == 0]
        baseline_correct = sum(
            g.winner == ("White" if g.white_rating >= g.black_rating else "Black")
            for g in test_games
        )
        assert sum(
            row.predicted == row.label for row in held_out
        ) >= baseline_correct - 0.03 * len(held_out)
