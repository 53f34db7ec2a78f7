import pytest
from pyspark.sql.functions import lit

from rookery.operators.constraints import RuleViolation, enforce
from rookery.plans.catalogue import jobs as catalogue
from rookery.plans.games import cleaning, jobs
from rookery.plans.players import jobs as players
from rookery.plans.star import jobs as star
from rookery.sources.inputs import read_input
from rookery.sources.tables import Table
from tests.support.compare import assert_rows
from tests.support.tables import append_rows, game


def test_cleaning_preserves_unknown_columns_and_is_idempotent(spark, data_dir):
    append_rows(data_dir, "games_raw", [game(1, black_rating=1550, turns=None)] * 2)
    cleaned_df = cleaning.clean_games(
        read_input(spark, str(data_dir), "games_raw").withColumn(
            "site.name", lit("web")
        )
    )
    assert cleaned_df.first()[17:] == (
        "web",
        10,
        5,
        -50,
        50,
        "Amber Game",
        False,
        "Long",
    )
    recleaned_df = cleaning.clean_games(cleaned_df)
    assert recleaned_df.columns == cleaned_df.columns
    assert_rows(recleaned_df, cleaned_df.collect())


def test_pre_export_validation_reports_violated_rules(frame):
    with pytest.raises(RuleViolation) as exc_info:
        enforce(
            cleaning.check_cleaned_games(
                frame("game_id bigint, rating_diff bigint", [(1, 0), (1, 0), (2, None)])
            )
        )
    assert exc_info.value.violations == {"not_null_rating_diff": 1, "unique_rows": 1}


def test_rerun_overwrites_export_and_quarantine(spark, run, data_dir, output_dir):
    append_rows(data_dir, "games_raw", [game(1), game(2, time_increment="15")])
    run(jobs.games_clean_export)
    append_rows(data_dir, "games_raw", [game(3), game(4, white_rating=None)])
    run(jobs.games_clean_export)
    assert_rows(
        spark.read.csv(f"{output_dir}/games_clean", header=True).select("game_id"),
        [("1",), ("3",)],
    )
    quarantine_df = Table(spark, f"{output_dir}/games_clean_quarantine").read()
    assert_rows(
        quarantine_df.select("game_id", "reason"),
        [(2, "clock_format"), (4, "not_null_white_rating")],
    )


@pytest.mark.parametrize(
    ("job", "export", "key"),
    [
        (star.feature_table_export, "features", "game_id"),
        (star.game_ranks_export, "game_ranks", "game_id"),
        (catalogue.titles_csv_round_trip, "titles", "title_id"),
    ],
)
def test_csv_export_contains_only_latest_run(
    spark, tmp_path, output_dir, job, export, key
):
    for run_number in (1, 2):
        append_rows(tmp_path / str(run_number), "games_raw", [game(run_number)])
        append_rows(tmp_path / str(run_number), "titles", [{"title_id": run_number}])
        job(spark, str(tmp_path / str(run_number)), output_dir)
    assert_rows(
        spark.read.csv(f"{output_dir}/{export}", header=True).select(key), [("2",)]
    )


def test_game_id_conflicts_are_reported_and_fail_export(spark, run, data_dir):
    append_rows(data_dir, "games_raw", [game(1), game(1), game(2), game(2, moves="d4")])
    violations_df = jobs.games_constraint_report(spark, str(data_dir)).filter(
        "NOT passed"
    )
    assert_rows(violations_df, [("unique_rows", 1, False), ("primary_key", 2, False)])
    assert jobs.games_quality_profile(spark, str(data_dir)).first().duplicate_rows == 1
    with pytest.raises(RuleViolation, match=r"key_conflicts \(1\)"):
        run(jobs.games_clean_export)


def test_turns_by_outcome_supports_high_cardinality_winners(run, data_dir):
    append_rows(
        data_dir,
        "games_raw",
        [game(n, winner=f"w{n}", victory_status=f"s{n % 2}") for n in range(1_001)],
    )
    assert_rows(
        run(jobs.turns_by_outcome).groupBy("avg_turns").count(),
        [(40.0, 1_001), (None, 1_001)],
    )


def test_opening_move_tree_counts_distinct_valid_games_per_prefix(spark, data_dir):
    valid_games = [
        game(1, moves=" e4  e5 Nf3"),
        game(2, moves="e4 c5", opening_moves=2**40, winner="Draw"),
        game(3, moves="E4"),
    ]
    invalid_games = [
        game(4, moves=" "),
        game(5, opening_moves=0),
        game(6, winner="white"),
        game(7, moves=None),
    ]
    append_rows(data_dir, "games_raw", valid_games * 2 + invalid_games)
    expected = [
        ("e4", None, 1, 2, 1, 0, 1),
        ("e4 e5", "e4", 2, 1, 1, 0, 0),
        ("e4 c5", "e4", 2, 1, 0, 0, 1),
    ]
    assert_rows(
        jobs.opening_move_tree(spark, str(data_dir)),
        [*expected, ("E4", None, 1, 1, 1, 0, 0)],
    )


def test_turns_by_outcome_writes_wide_table(spark, run, data_dir, output_dir):
    append_rows(
        data_dir,
        "games_raw",
        [
            game(1, turns=1),
            game(2, turns=2),
            game(3, victory_status="Draw", winner="Draw"),
        ],
    )
    run(jobs.turns_by_outcome)
    wide_df = Table(spark, f"{output_dir}/turns_by_outcome_wide").read()
    assert wide_df.columns == ["victory_status", "Draw", "White"]
    assert_rows(wide_df, [("Mate", None, 1.5), ("Draw", 40.0, None)])


def test_duplicates_do_not_count_toward_minimum_games(spark, data_dir):
    append_rows(data_dir, "games_raw", [game(game_id) for game_id in range(14)] * 2)
    assert_rows(players.top_player_rating_trend(spark, str(data_dir)), [])
