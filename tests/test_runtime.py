import pytest

from rookery.plans.star import jobs as star
from rookery.runtime import (
    SHARED_DIR_SETTING,
    Scratch,
    run_concurrently,
    get_shared_dir,
)
from tests.support.compare import assert_rows
from tests.support.tables import append_rows, make_delivery, game


@pytest.fixture
def name_shared_folder(configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    return lambda shared_dir: configure({SHARED_DIR_SETTING: shared_dir})


def test_scratch_writes_to_shared_dir_and_cleans_up_only_its_own_tables(
    spark, name_shared_folder, tmp_path
):
    name_shared_folder(str(tmp_path))
    (tmp_path / "not ours").mkdir()
    with Scratch(spark) as scratch:
        assert_rows(scratch.write(spark.range(2)), [(0,), (1,)])
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_shared_dir_must_be_configured_on_cluster(
    spark, name_shared_folder, monkeypatch
):
    name_shared_folder("")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match=SHARED_DIR_SETTING):
        get_shared_dir(spark)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_append_and_query_leave_no_scratch_tables(
    run, name_shared_folder, data_dir, tmp_path
):
    name_shared_folder(str(tmp_path / "shared"))
    append_rows(data_dir, "games_raw", [game(1)])
    append_rows(data_dir, "game_feed", [make_delivery(1, 2)])
    run(star.feed_batch_append)
    assert run(star.winner_shares).collect() == [("White", 2, 100.0)]
    assert not list((tmp_path / "shared").iterdir())
