import math
from random import Random

import pytest

from rookery.plans.prediction import jobs, outcome
from rookery.sources.saved_models import load_model
from rookery.sources.tables import Table
from tests.support.compare import assert_rows
from tests.support.tables import append_rows, game

FEATURE_SCHEMA = "rating_diff bigint, turns bigint, rated bigint, opening_shortname string, white_experience bigint"
PREDICTION_COLUMNS = ("game_id", "p_white", "p_black", "p_draw")


def make_games_won_by_favourite(held_out_winner: str | None = None) -> list[dict]:
    def get_winner(game_id: int) -> str:
        return (
            held_out_winner
            if held_out_winner and game_id % 5 == 0
            else "White" if game_id > 50 else "Black"
        )

    return [
        game(game_id, white_rating=900 + 10 * game_id, winner=get_winner(game_id))
        for game_id in range(100)
    ]


def test_model_is_saved_and_evaluated_without_holdout_leakage(
    spark, frame, run, data_dir, output_dir, tmp_path
):
    append_rows(data_dir, "games_raw", make_games_won_by_favourite())
    scored_df = run(jobs.outcome_classifier)

    held_out_rows = scored_df.filter("held_out").collect()
    log_loss = (
        sum(-math.log(row[f"p_{row.label.lower()}"]) for row in held_out_rows) / 20
    )
    accuracy = sum(row.label == row.predicted for row in held_out_rows) / 20
    assert_rows(
        Table(spark, f"{output_dir}/outcome_model_quality").read(),
        [(20, log_loss, accuracy)],
    )
    assert accuracy >= 0.9

    new_game_df = frame(FEATURE_SCHEMA, [(-(10**6), 40, 1, "Never Seen", 100)])
    (row,) = outcome.score(
        load_model(spark, f"{output_dir}/outcome_model"), new_game_df
    ).collect()
    assert row.predicted == "Black" and row.p_draw > 0
    assert row.p_white + row.p_black + row.p_draw == pytest.approx(1)

    append_rows(
        tmp_path / "relabelled",
        "games_raw",
        make_games_won_by_favourite(held_out_winner="Draw"),
    )
    relabelled_df = jobs.outcome_classifier(spark, str(tmp_path / "relabelled"))
    assert_rows(
        relabelled_df.select(*PREDICTION_COLUMNS),
        scored_df.select(*PREDICTION_COLUMNS).collect(),
    )


def test_training_converges_on_unbinned_features_or_raises(frame, monkeypatch):
    schema = f"{FEATURE_SCHEMA}, label string"
    rng = Random(1)
    rows = [(diff, 40, 1, f"Opening {diff % 600}", 1) for diff in range(-600, 600)]
    features_df = frame(
        schema,
        [(*row, "White" if rng.gauss(row[0], 300) > 0 else "Black") for row in rows],
    )
    model = outcome.train(features_df)
    assert model.stages[-1].numFeatures >= 606

    scored_rows = outcome.score(model, features_df).collect()
    assert sum(row.p_white for row in scored_rows) == pytest.approx(
        sum(row.label == "White" for row in scored_rows), abs=2
    )
    adjacent_scores = outcome.score(
        model, frame(schema, [(diff, 40, 1, "Opening 0", 1, None) for diff in (0, 1)])
    ).collect()
    assert adjacent_scores[0].p_white < adjacent_scores[1].p_white

    monkeypatch.setattr(outcome, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        outcome.train(features_df)
