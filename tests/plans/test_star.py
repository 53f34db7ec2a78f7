"""Tests for the persisted output of the star schema jobs, including interrupted and repeated runs."""

import csv
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from rookery.operators.constraints import RuleViolation
from rookery.operators.skew import MIN_SPLIT_ROWS_SETTING
from rookery.plans.star import jobs
from rookery.plans.star.questions import get_standard_queries
from rookery.plans.star.schema import find_games, open_star
from rookery.plans.star.user_sql import run_query
from rookery.sources.csv_files import export_csv
from rookery.sources.inputs import GAMES_RAW
from rookery.sources.partitions import ROWS_PER_PARTITION_SETTING
from rookery.sources.tables import Table
from tests.support.compare import assert_rows, get_physical_plan, collect_sorted_rows
from tests.support.shuffles import shuffles_of
from tests.support.stops import stopped_after_publishing, stopped_before_publishing
from tests.support.tables import append_rows, make_delivery, game

GAMES = [
    game(1, white_id="bob", black_id="ann", white_rating=1390, black_rating=1510),
    game(2, white_rating=1600, opening_fullname="Amber Game: Later Name"),
    game(3, white_id="cy", white_rating=900, winner="Draw", opening_code="B01"),
]


@pytest.fixture(autouse=True)
def export(data_dir):
    invalid_game = game(4, winner="white", turns=0, black_id=None)
    append_rows(data_dir, "games_raw", [*GAMES, GAMES[0], invalid_game, invalid_game])


@pytest.fixture
def stored(spark, output_dir):
    return lambda name: Table(spark, f"{output_dir}/{name}").read()


@pytest.fixture
def many_games(configure, data_dir) -> int:
    """Append skewed games (a fifth share one hot player key) and return the expected table row count."""
    configure({MIN_SPLIT_ROWS_SETTING: "500"})
    white_ids = {n: f"p{n % 100}" if n % 5 else "bot" for n in range(5, 5_005)}
    append_rows(
        data_dir,
        "games_raw",
        [game(n, white_id=name, turns=1 + n % 70) for n, name in white_ids.items()],
    )
    return len(GAMES) + len(white_ids)


def test_load_interrupted_between_tables_can_be_rerun(run, stored):
    with stopped_before_publishing("games"):
        run(jobs.star_schema_load)
    assert_rows(
        run(jobs.star_schema_load).select("game_id", "rated"), [(1, 1), (2, 1), (3, 1)]
    )
    assert_rows(stored("players"), [("ann", 1510, 2), ("bob", 1400, 3), ("cy", 900, 1)])
    assert_rows(
        stored("openings"),
        [(code, "Amber Game", "Amber Game: Main Line") for code in ("A00", "B01")],
    )
    reasons_df = stored("games_quarantine").select("game_id", "reason")
    assert_rows(reasons_df, [(4, "not_null_black_id, winner_allowed, turns_positive")])


def test_audit_detects_rows_appended_without_validation(spark, run, output_dir):
    with pytest.raises(FileNotFoundError):
        run(jobs.star_schema_audit)
    run(jobs.star_schema_load)
    assert run(jobs.star_schema_audit, strict=True).count() == 12
    star = open_star(spark, output_dir)
    df = star.read("games").filter("game_id = 1")
    star.tables["games"].append(
        df.replace({"ann": "stranger", "White": "WIN"}).union(
            df.replace({"Mate": None})
        )
    )
    star.tables["players"].append(star.read("players").filter("username = 'bob'"))
    with pytest.raises(RuleViolation) as exc_info:
        run(jobs.star_schema_audit, strict=True)
    single_violations = dict.fromkeys(
        [
            "players_size",
            "players_key",
            "games_not_null",
            "black_id_parent",
            "games_checks",
        ],
        1,
    )
    assert exc_info.value.violations == {
        **single_violations,
        "games_size": 2,
        "games_key": 2,
        "games_any": 2,
    }


def test_lookups_use_partition_pruning_and_predicate_pushdown(spark, run, output_dir):
    white_games_df = run(jobs.player_games_lookup, player="bob")
    assert_rows(white_games_df.select("game_id"), [(1,)])
    assert (
        "(white_bucket"
        in get_physical_plan(white_games_df)
        .partition("PartitionFilters")[2]
        .partition("\n")[0]
    )

    games_table = open_star(spark, output_dir).tables["games"]
    assert_rows(find_games(games_table, white_id="Bob"), [])
    assert_rows(
        find_games(games_table, black_id="bob", winner="Draw").select("game_id"), [(3,)]
    )
    assert "EqualTo(opening_code,B01)" in get_physical_plan(
        find_games(games_table, opening_code="B01")
    )


def test_game_ranks_export_is_sorted_across_files(
    spark, run, data_dir, output_dir, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    append_rows(
        data_dir,
        "games_raw",
        [game(n, white_id="bot" * (n % 3), turns=1 + n % 7) for n in range(10, 310)],
    )
    run(jobs.game_ranks_export)
    files = sorted(Path(output_dir, "game_ranks").glob("*.csv"))
    exported_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    sort_keys = [
        (row["white_id"], int(row["turn_rank"]), int(row["game_id"]))
        for row in exported_rows
    ]
    assert len(files) > 1 and len(sort_keys) == 303
    assert sort_keys == sorted(sort_keys)


def test_batches_are_appended_exactly_once_across_interruptions_and_reruns(
    spark, run, data_dir, output_dir
):
    batch_game_ids = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 12), (4, 1)]
    feed = [
        make_delivery(n, game_id, batch_id=batch_id)
        for n, (batch_id, game_id) in enumerate(batch_game_ids, -1)
    ]
    append_rows(data_dir, "game_feed", feed)
    with stopped_before_publishing("batch_outcomes"):
        run(jobs.feed_batch_append)
    with stopped_before_publishing("games"):
        run(jobs.feed_batch_append)
    append_rows(
        data_dir,
        "game_feed",
        [
            make_delivery(5, 12),
            make_delivery(6, 13, white_id="stranger"),
            make_delivery(7, 13),
        ],
    )
    expected = [
        (1, 2, "appended", 2),
        (2, 2, "duplicate", 0),
        (3, 1, "appended", 1),
        (4, 1, "duplicate", 0),
    ]
    expected += [(5, 1, "duplicate", 0), (6, 1, "orphan", 0), (7, 1, "appended", 1)]
    assert_rows(run(jobs.feed_batch_append), expected)
    game_ids_df = open_star(spark, output_dir).read("games").select("game_id")
    assert_rows(game_ids_df, [(game_id,) for game_id in (1, 2, 3, 10, 11, 12, 13)])


def test_upsert_is_atomic_and_idempotent(spark, run, stored, data_dir, output_dir):
    corrections = [
        make_delivery(1, 1, turns=7),
        make_delivery(2, 1, turns=8),
        make_delivery(3, 1, turns=0),
    ]
    other_deliveries = [
        make_delivery(4, **GAMES[1]),
        make_delivery(5, 9),
        make_delivery(6, 10, opening_code="Z99"),
    ]
    append_rows(data_dir, "game_feed", [*corrections, *other_deliveries])
    run(jobs.star_schema_load)
    with stopped_before_publishing("games"):
        run(jobs.games_upsert)
    assert open_star(spark, output_dir).tables["games"].superseded_folders()
    assert_rows(
        open_star(spark, output_dir).read("games").select("game_id", "turns"),
        [(1, 40), (2, 40), (3, 40)],
    )

    expected = [
        (1, 8, "updated"),
        (2, 40, "unchanged"),
        (3, 40, "unchanged"),
        (9, 40, "inserted"),
    ]
    assert_rows(run(jobs.games_upsert).select("game_id", "turns", "change"), expected)
    rerun_df = run(jobs.games_upsert).select("game_id", "turns", "change")
    assert_rows(
        rerun_df, [(game_id, turns, "unchanged") for game_id, turns, _ in expected]
    )
    reasons_df = stored("feed_quarantine").select("delivery_id", "reason")
    assert_rows(reasons_df, [(3, "turns_positive"), (6, "opening_code_parent")])
    assert_rows(
        run(jobs.star_sql_query, sql="SELECT count(*), min(turns) FROM games"), [(4, 8)]
    )


def test_incremental_player_merge_does_not_double_count_games(run, data_dir):
    append_rows(
        data_dir,
        "game_feed",
        [
            make_delivery(1, 9, white_id="dee", black_rating=1450),
            make_delivery(2, 9),
            make_delivery(3, 1),
        ],
    )
    first_run_rows = collect_sorted_rows(run(jobs.players_incremental_merge))
    assert first_run_rows[1::2] == [
        ("bob", 1450, 4, 1, False),
        ("dee", 1500, 1, 1, True),
    ]

    append_rows(
        data_dir,
        "game_feed",
        [make_delivery(4, 9), make_delivery(5, 8, black_id="dee", black_rating=1111)],
    )
    for inject_failure in (stopped_before_publishing, stopped_after_publishing):
        with inject_failure("tallies/players"):
            run(jobs.players_incremental_merge)
    expected = [
        ("ann", 1510, 3, 1, False),
        first_run_rows[1],
        ("cy", 900, 1, 0, False),
        ("dee", 1111, 2, 2, True),
    ]
    assert_rows(run(jobs.players_incremental_merge), expected)


def test_load_merge_upsert_audit_and_queries_share_one_output_dir(
    run, stored, data_dir
):
    append_rows(
        data_dir,
        "game_feed",
        [
            make_delivery(1, 9, white_id="dee", rated=0),
            make_delivery(2, 3, white_id="cy", turns=77),
        ],
    )
    run(jobs.star_schema_load)
    run(jobs.players_incremental_merge)
    run(jobs.games_upsert)
    assert_rows(stored("feed_quarantine"), [])
    assert_rows(stored("players").filter("username = 'dee'"), [("dee", 1500, 1)])
    run(jobs.star_schema_audit, strict=True)
    assert_rows(run(jobs.game_totals), [(4, 3)])

    results = collect_sorted_rows(run(jobs.stored_star_answers, merge=False))
    # With so few games, four of the fourteen queries return no rows.
    assert len({query_name for query_name, _ in results}) == 10
    expected = {
        ("winner_shares", "White|4|100.00"),
        ("victory_status_summary", "Mate|4|100.00|49.30|77"),
        ("longest_games", "1|3|White|77"),
        ("most_played_openings", "1|A00|Amber Game: Main Line|4|false"),
        ("players_never_white", "4|0"),
    }
    assert expected <= set(results)


def test_standard_queries_share_games_table_scans(spark, run, many_games):
    run(jobs.star_schema_load)
    with shuffles_of(spark) as metrics:
        results = collect_sorted_rows(run(jobs.stored_star_answers, merge=False))
    assert {
        ("game_totals", f"{many_games}|{many_games}"),
        ("top_white_winners", "1|bot|1000"),
    } <= set(results)
    assert metrics["rows_read"] < 14 * many_games


def test_combined_queries_match_standalone_queries_with_nulls_and_duplicates(
    spark, run, output_dir
):
    games_df = run(jobs.star_schema_load)
    star = open_star(spark, output_dir)
    duplicates_df = games_df.crossJoin(spark.range(60))
    duplicates_df = duplicates_df.withColumn(
        "winner", when(col("id") % 7 < 4, "Black").otherwise(col("winner"))
    )
    nulled_cols = [
        when(col("id") % 12 != i, col(name)).alias(name)
        for i, name in enumerate(games_df.columns)
    ]
    star.tables["games"].append(duplicates_df.select(nulled_cols))

    standalone_queries = get_standard_queries(star)
    for name, query in get_standard_queries(star, together=True).items():
        actual_df = query()
        expected_df = standalone_queries[name]()
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows(actual_df, collect_sorted_rows(expected_df))


def test_interrupted_refresh_preserves_player_referential_integrity_and_can_be_rerun(
    spark, run, tmp_path, output_dir
):
    def run_refresh():
        return jobs.star_refresh_run(spark, str(tmp_path / "feed only"), output_dir)

    feed = [
        make_delivery(1, 3, white_id="dee", opening_code="B01"),
        make_delivery(2, 9, turns=50),
        make_delivery(3, 10, opening_code="Z99"),
    ]
    append_rows(tmp_path / "feed only", "game_feed", feed)
    run(jobs.star_schema_load)
    star = open_star(spark, output_dir)
    for injected_failure in (
        stopped_before_publishing("games"),
        stopped_after_publishing("games"),
        stopped_before_publishing("features"),
    ):
        with injected_failure:
            run_refresh()
        referenced_players = {
            name
            for pair in collect_sorted_rows(
                star.read("games").select("white_id", "black_id")
            )
            for name in pair
        }
        assert referenced_players <= {
            name for name, *_ in collect_sorted_rows(star.read("players"))
        }
    expected_totals = {
        "players": (3, 4410),
        "games": (4, 5990),
        "game_ranks": (4, 5),
        "features": (4, 6),
    }
    assert_rows(
        run_refresh(),
        [(name, *totals, 0, 0, 0) for name, totals in expected_totals.items()],
    )
    assert_rows(
        star.read("players"), [("ann", 1510, 3), ("bob", 1400, 4), ("dee", 1500, 1)]
    )
    assert spark.read.csv(f"{output_dir}/features", header=True).count() == 4
    assert_rows(
        Table(spark, f"{output_dir}/feed_quarantine").read().select("reason"),
        [("opening_code_parent",)],
    )


def test_load_and_refresh_shuffle_full_game_rows_only_once(
    spark, run, configure, data_dir
):
    # These long random statuses are synthetic. They dominate the size of any shuffle of full game rows.
    statuses = {n: Random(n).randbytes(1_000).hex() for n in range(5, 2_005)}
    append_rows(
        data_dir,
        "games_raw",
        [
            game(n, white_id=f"p{n}", victory_status=text)
            for n, text in statuses.items()
        ],
    )
    append_rows(
        data_dir,
        "game_feed",
        [
            make_delivery(0, 2, turns=9),
            *(make_delivery(n, 9_000 + n) for n in range(1, 2_001)),
        ],
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    with shuffles_of(spark) as metrics:
        report = {
            name: stats
            for name, *stats in collect_sorted_rows(
                run(jobs.star_refresh_run).drop("control_total")
            )
        }
    assert report["games"] == [4_003, 2_000, 1, 0]
    assert metrics["bytes"] < 2 * sum(map(len, statuses.values()))


def test_refresh_avoids_redundant_scans(spark, run, data_dir, many_games):
    append_rows(
        data_dir,
        "game_feed",
        [make_delivery(1, 2, turns=9), make_delivery(2, 9_000, white_id="bot")],
    )
    run(jobs.star_schema_load)
    with shuffles_of(spark) as metrics:
        report = {
            name: stats
            for name, *stats in collect_sorted_rows(
                run(jobs.star_refresh_run).drop("control_total")
            )
        }
    assert report["games"] == [many_games + 1, 1, 1, 0]
    assert report["features"] == [many_games + 1, 1, 1_001, 0]
    assert metrics["rows_read"] < 28 * many_games


def test_refresh_counts_rows_once_when_previous_export_has_duplicate_and_null_ids(
    run, frame, data_dir, output_dir
):
    append_rows(
        data_dir,
        "game_feed",
        [make_delivery(1, None), make_delivery(2, 9, white_id=None)],
    )
    previous_rows = [
        ("bob", 1, 40, 1),
        ("bob", 1, 41, 1),
        ("bob", 1, None, 1),
        *[("x", None, 1, 1), ("x", 7, 1, 1)] * 2,
    ]
    ranks_df = frame(
        "white_id string, game_id bigint, turns bigint, turn_rank bigint", previous_rows
    )
    export_csv(ranks_df, f"{output_dir}/game_ranks")
    report = {
        name: stats for name, *stats in collect_sorted_rows(run(jobs.star_refresh_run))
    }
    assert report["game_ranks"] == [3, 3, 2, 2, 4]
    assert report["games"] == [3, 3890, 0, 0, 0]


def test_feed_jobs_and_lookups_read_only_relevant_partitions(
    spark, run, configure, data_dir, output_dir
):
    configure({ROWS_PER_PARTITION_SETTING: "10"})
    append_rows(data_dir, "games_raw", [game(n) for n in range(5, 400)] * 2)
    append_rows(
        data_dir,
        "game_feed",
        [make_delivery(1, 400), make_delivery(2, 401), make_delivery(3, 2, turns=9)],
    )
    run(jobs.star_schema_load)
    games_table = open_star(spark, output_dir).tables["games"]
    assert [partition.size for partition in games_table.manifest().partitions] == [
        80,
        8,
    ]

    # Deliberately corrupt these files so that any job that reads them fails.
    pruned_files = list(
        Path(games_table.folders()[0]).glob("game_id_range=[123]/*/*.parquet")
    )
    for file in pruned_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert len(pruned_files) >= 3
    assert_rows(
        run(jobs.feed_batch_append),
        [(1, 1, "appended", 1), (2, 1, "appended", 1), (3, 1, "duplicate", 0)],
    )
    assert_rows(
        run(jobs.games_upsert).filter("change = 'updated'").select("game_id", "turns"),
        [(2, 9)],
    )
    assert_rows(run(jobs.player_games_lookup, player="cy").select("game_id"), [(3,)])


def test_accounts_are_appended_once_without_a_default_rating(run, stored, data_dir):
    ratings = [
        ("ann", 1),
        ("new", 1200),
        ("new", 1300),
        ("new", None),
        ("unrated", None),
    ]
    append_rows(
        data_dir,
        "player_registry",
        [{"username": name, "rating_registry": rating} for name, rating in ratings],
    )
    assert_rows(run(jobs.players_append_defaults), [("new", 1300, 0)])
    assert_rows(run(jobs.players_append_defaults), [])
    assert_rows(
        stored("players"),
        [("ann", 1510, 2), ("bob", 1400, 3), ("cy", 900, 1), ("new", 1300, 0)],
    )
    assert_rows(
        stored("accounts_quarantine"), [("unrated", None, "not_null_last_rating")]
    )


def test_interrupted_build_from_csv_can_be_rerun(run, stored, data_dir, output_dir):
    def to_csv_line(row: dict) -> str:
        return ",".join("NA" if value is None else str(value) for value in row.values())

    lines = [
        ",".join(GAMES_RAW.names),
        *map(to_csv_line, GAMES),
        to_csv_line(game(1, turns=99)),
        to_csv_line(game(5, turns=0)),
        "6,true",
    ]
    (data_dir / "games_csv.csv").write_text("\n".join(lines))
    with stopped_before_publishing("features"):
        run(jobs.star_build_from_csv)
    expected_totals = {
        "players": (3, 3810),
        "openings": (2, 42),
        "games": (3, 120),
        "quarantine": (3, 18),
    }
    expected_totals |= {"game_ranks": (3, 3), "features": (3, 3)}
    assert_rows(
        run(jobs.star_build_from_csv),
        [(name, *totals) for name, totals in expected_totals.items()],
    )
    expected_reasons = [
        (5, "repeated game_id"),
        (6, "turns_positive"),
        (7, "not 17 fields"),
    ]
    assert_rows(stored("quarantine").select("line_no", "reason"), expected_reasons)
    assert_rows(
        stored("answers/winner_shares"), [("White", 2, 66.67), ("Draw", 1, 33.33)]
    )
    assert all(
        len(list(Path(output_dir, name).rglob("*.csv"))) == 1
        for name in ("game_ranks", "features")
    )
    assert len(list(Path(output_dir, "answers").iterdir())) == 14


def test_run_query_resolves_named_tables_and_leaves_no_temp_views(spark, frame):
    games_df = frame("turns bigint", [(1,), (5,)])
    sql = "WITH long AS (SELECT * FROM games WHERE turns > (SELECT avg(turns) FROM games)) SELECT '{x}', * FROM long; "
    assert_rows(run_query(spark, sql, games=games_df), [("{x}", 5)])
    assert not spark.catalog.tableExists("games")
    with pytest.raises(AnalysisException):
        run_query(spark, "DROP TABLE games", games=games_df)


@pytest.mark.parametrize(
    "ending",
    ["", ";", "; -- all; that's it", " /* a; */ ; /* b */ ;\n-- c\n", " -- no ;"],
)
def test_run_query_accepts_trailing_semicolons_and_comments(spark, frame, ending):
    sql = f"SELECT count(*), '; -- kept' FROM games{ending}"
    assert_rows(
        run_query(spark, sql, games=frame("turns bigint", [(1,)])), [(1, "; -- kept")]
    )
