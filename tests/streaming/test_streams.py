"""Tests that streaming results match batch results regardless of arrival order or failure point."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rookery.catalog import get_reference_sql
from rookery.plans.ingest.lines import select_loaded_games, select_quarantined_lines
from rookery.sources.inputs import stream_input
from rookery.sources.partitions import ROWS_PER_PARTITION_SETTING
from rookery.streaming import jobs
from rookery.streaming.game_tables import CurrentGamesStream
from rookery.streaming.live_figures import RatingFormStream
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.datasets import connect
from tests.support.odd_tables import write_edge_case_tables
from tests.support.stops import stopped_after_publishing, stopped_before_publishing
from tests.support.tables import FEED_START, append_rows, make_delivery, game


@pytest.fixture(scope="module")
def parts_of(tmp_path_factory):
    """Return a function that reads an edge-case table as three randomly split lists of rows."""
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return lambda name: [
        pq.read_table(file).to_pylist()
        for file in sorted((tables_dir / f"{name}.parquet").iterdir())
    ]


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        (jobs.stream_csv_file_loads, "games_csv", "game_lines"),
        (jobs.stream_games_upsert, "game_feed", "games"),
        (jobs.stream_games_with_country, "game_feed", "deliveries"),
        (jobs.stream_feed_monitor, "game_feed", "hours"),
        (jobs.stream_daily_outcomes, "game_feed", "counted_games"),
        (jobs.stream_rating_form, "game_feed", "form"),
    ],
)
def test_matches_batch_result_after_out_of_order_rows_and_two_crashes(
    run, data_dir, parts_of, job, source, last_table
):
    append_rows(data_dir, "player_registry", parts_of("player_registry")[0])
    first, second, third = parts_of(source)
    append_rows(data_dir, source, first)
    run(job)
    append_rows(data_dir, source, second)
    with stopped_before_publishing(last_table):
        run(job)
    with stopped_after_publishing(last_table):
        run(job)
    append_rows(data_dir, source, third)
    with connect(data_dir) as conn:
        assert_rows(
            run(job),
            collect_sorted_rows(conn.sql(get_reference_sql(job)).to_arrow_table()),
        )


def test_batch_replay_does_not_log_duplicate_versions(
    run, data_dir, output_dir, parts_of
):
    first, second, third = parts_of("game_feed")
    for part in (first, second):
        append_rows(data_dir, "game_feed", part)
        run(jobs.stream_feed_ingest)
    # Delete the second batch's checkpoint commit to simulate a crash right after the batch was written.
    for commit_file in Path(
        output_dir, "version_log/checkpoints/versions/commits"
    ).glob("*1*"):
        commit_file.unlink()
    append_rows(data_dir, "game_feed", third + first)
    with connect(data_dir) as conn:
        expected = collect_sorted_rows(
            conn.sql(get_reference_sql(jobs.stream_feed_ingest)).to_arrow_table()
        )
    assert_rows(run(jobs.stream_feed_ingest), expected)


def test_batch_with_new_game_and_correction_skips_unaffected_partitions(
    run, configure, data_dir, output_dir
):
    configure({ROWS_PER_PARTITION_SETTING: "10"})
    append_rows(data_dir, "game_feed", [make_delivery(n, n) for n in range(45)])
    run(jobs.stream_daily_outcomes)
    # Corrupt the unaffected partitions so that the batch fails if it reads them.
    unaffected_files = list(
        Path(output_dir).glob("*/counted_games/*/game_id_range=[123]/*.parquet")
    )
    for file in unaffected_files:
        file.write_bytes(bytes(file.stat().st_size))
    append_rows(
        data_dir,
        "game_feed",
        [make_delivery(45, 45), make_delivery(46, 1, winner="Draw")],
    )
    assert len(unaffected_files) == 3
    assert_rows(
        run(jobs.stream_daily_outcomes), [(FEED_START.date(), 46, 45, 0, 1, 40.0)]
    )


def test_correction_retracts_game_from_daily_outcomes(run, data_dir):
    earlier = FEED_START - timedelta(days=200)
    append_rows(data_dir, "game_feed", [make_delivery(2, 1), make_delivery(3, 2)])
    assert_rows(
        run(jobs.stream_daily_outcomes), [(FEED_START.date(), 2, 2, 0, 0, 40.0)]
    )
    corrections = [
        make_delivery(4, 1, ended_at=earlier, winner="Draw"),
        make_delivery(5, 2, ended_at=None),
    ]
    append_rows(
        data_dir,
        "game_feed",
        [*corrections, make_delivery(1, 2), make_delivery(6, 1, turns=0)],
    )
    assert_rows(run(jobs.stream_daily_outcomes), [(earlier.date(), 1, 0, 0, 1, 40.0)])


def test_rating_form_avoids_grouped_python_udfs(spark, data_dir, output_dir):
    append_rows(
        data_dir,
        "game_feed",
        [make_delivery(n, min(n, 1_000), white_rating=n) for n in range(2_000)],
    )
    stream = RatingFormStream(spark, output_dir)
    (query,) = stream.start(
        stream_input(spark, str(data_dir), "game_feed"), availableNow=True
    )
    query.awaitTermination()
    assert "FlatMapGroups" not in query._jsq.explainInternal(False)
    assert_rows(
        stream.result(), [("ann", 1_000, 1_999, 5, (996 + 997 + 998 + 999 + 1_999) / 5)]
    )


def test_rating_form_handles_nulls_duplicates_and_late_data_across_restarts(
    run, data_dir
):
    append_rows(
        data_dir,
        "game_feed",
        [make_delivery(1, None), make_delivery(2, 1, white_id=None)],
    )
    assert_rows(run(jobs.stream_rating_form), [])

    initial_rows = [
        make_delivery(10 + n, n, white_rating=n) for n in (1, 2, 4, 5, 6, 7)
    ]
    large_rating_rows = [
        make_delivery(20 + n, n, white_id="", white_rating=2**62) for n in range(5)
    ]
    append_rows(
        data_dir, "game_feed", [*initial_rows, *initial_rows, *large_rating_rows]
    )
    empty_id_result = ("", 4, 2**62, 5, 2.0**62)
    assert_rows(run(jobs.stream_rating_form), [empty_id_result, ("ann", 7, 7, 5, 4.8)])

    late_rows = [
        make_delivery(30, 3, white_rating=3),
        make_delivery(31, 1),
        make_delivery(3, 7),
        make_delivery(32, 6, white_rating=16),
    ]
    edge_case_rows = [
        make_delivery(33, 7, white_id="Ann"),
        make_delivery(34, 8, white_rating=None),
    ]
    append_rows(data_dir, "game_feed", [*late_rows, *edge_case_rows, initial_rows[3]])
    assert_rows(
        run(jobs.stream_rating_form),
        [empty_id_result, ("ann", 7, 7, 5, 7.0), ("Ann", 7, 1500, 1, None)],
    )


def test_stream_does_not_modify_session_config(spark, run, data_dir):
    append_rows(data_dir, "game_feed", [make_delivery(1, 1)])
    original_conf = spark.conf.getAll
    run(jobs.stream_feed_monitor)
    assert spark.conf.getAll == original_conf


def test_running_stream_ingests_new_files_and_quarantines_invalid_rows(
    spark, data_dir, output_dir
):
    append_rows(data_dir, "game_feed", [make_delivery(2, 1, turns=7)])
    stream = CurrentGamesStream(spark, output_dir)
    queries = stream.start(
        stream_input(spark, str(data_dir), "game_feed"),
        processingTime="100 milliseconds",
    )
    try:
        append_rows(
            data_dir,
            "game_feed",
            [
                make_delivery(1, 1, turns=5),
                make_delivery(3, 1, rated=2),
                make_delivery(4, None),
            ],
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows(stream.result().select("game_id", "turns", "delivery_id"), [(1, 7, 2)])
    assert_rows(
        stream.quarantine().select("delivery_id", "reason"),
        [(3, "rated_allowed"), (4, "not_null_game_id")],
    )


def test_load_report_totals_match_stored_line_counts(
    spark, run, data_dir, output_dir, parts_of
):
    append_rows(data_dir, "games_csv", parts_of("games_csv")[0])
    run(jobs.stream_csv_file_loads)
    totals_df = run(jobs.stream_csv_file_loads).groupBy().sum("loaded", "malformed")
    lines_df = spark.read.parquet(f"{output_dir}/csv_loads/game_lines")
    assert_rows(
        totals_df,
        [
            (
                select_loaded_games(lines_df).count(),
                select_quarantined_lines(lines_df).dropna().count(),
            )
        ],
    )


def test_plain_csv_files_are_loaded_incrementally(spark, run, data_dir, output_dir):
    csv_dir = data_dir / "games_csv.csv"
    line = ",".join(map(str, game(1).values()))
    csv_dir.mkdir(parents=True)
    (csv_dir / "monday.csv").write_text(f"header\n{line}\n\n{line}\n")
    run(jobs.stream_csv_file_loads)
    (csv_dir / "tuesday.csv").write_text(
        f"header\r\n{line}\r\n1,true\r\n{',' * 30_000}\r\n"
    )
    assert_rows(
        run(jobs.stream_csv_file_loads),
        [("monday.csv", 4, 2, 0, 2, 80), ("tuesday.csv", 4, 1, 2, 1, 40)],
    )
    malformed_df = select_quarantined_lines(
        spark.read.parquet(f"{output_dir}/csv_loads/game_lines")
    )
    expected = [
        ("tuesday.csv", line_no, "not 17 fields", text)
        for line_no, text in ((3, "1,true"), (4, "," * 30_000))
    ]
    assert_rows(malformed_df.drop("line_id"), expected)
