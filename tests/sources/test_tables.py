from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from rookery.sources import tables
from rookery.sources.batch_logs import BatchLog
from rookery.sources.cache import cached_load
from rookery.sources.csv_files import CSV_LAYOUT
from rookery.sources.tables import Table
from tests.support.compare import assert_rows, get_physical_plan

SCHEMA = "id bigint, name string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "names"), key="id")


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that raises an error on its last row, so a write fails partway through."""
    return spark.range(100).select(
        "id", when(col("id") == 99, raise_error("stop")).otherwise("x").alias("name")
    )


def test_replace_supersedes_previous_rows_without_deleting_files(table, frame):
    previous_df = table.replace(frame(SCHEMA, [(1, "old")]))
    (folder,) = table.folders()
    table.replace(frame(SCHEMA, [(2, "new")]))
    assert_rows(table.read(), [(2, "new")])
    assert_rows(previous_df, [(1, "old")])
    assert table.superseded_folders() == [folder]


def test_failed_write_leaves_table_unchanged(table, frame, failing_rows):
    table.replace(frame(SCHEMA, [(1, "kept")]))
    for write in (table.replace, table.append, table.upsert):
        with pytest.raises(PySparkException):
            write(failing_rows)
    assert_rows(table.read(), [(1, "kept")])


def test_append_matches_columns_by_name_and_is_idempotent_per_progress_value(
    table, frame
):
    table.append(frame(SCHEMA, [(1, "a")]), progress=0)
    for _ in range(2):
        table.append(frame("name string, id bigint", [("b", 2)]), progress=1)
    assert_rows(table.read(), [(1, "a"), (2, "b")])
    with pytest.raises(ValueError, match="name:string"):
        table.append(frame("id bigint", [(3,)]))


@pytest.mark.parametrize(("size", "rewritten"), [(1, True), (5_000, False)])
def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
    table, frame, monkeypatch, size, rewritten
):
    monkeypatch.setattr(tables, "MAX_UPSERT_FOLDERS", 3)
    expected = {key: str(key) for key in range(size)}
    table.replace(frame(SCHEMA, expected.items()).coalesce(1))
    (base_folder,) = table.folders()
    for step in range(5):
        updates = {0: f"step {step}", step + 1: None}
        table.upsert(frame(SCHEMA, updates.items()))
        expected |= updates
        assert_rows(table.read(), expected.items())
        assert len(table.folders()) <= 3
    assert (base_folder not in table.folders()) == rewritten


def test_second_concurrent_writer_fails_to_publish(table, frame):
    first_write, second_write = (
        table.stage(frame(SCHEMA, [(1, name)])) for name in ("first", "second")
    )
    assert not table.exists()
    first_write.publish()
    with pytest.raises(FileExistsError):
        second_write.publish()
    assert_rows(table.read(), [(1, "first")])


def test_read_keys_returns_latest_rows_for_matching_keys(table, frame):
    keys_df = frame("id bigint", [(2,), (2,), (7,), (50,), (None,)])
    table.replace(frame(SCHEMA, [(n, "x") for n in range(9)]))
    assert_rows(table.read_keys(keys_df), [(2, "x"), (7, "x")])
    table.upsert(frame(SCHEMA, [(7, "y"), (8, "y"), (50, "y")]))
    table.upsert(frame(SCHEMA, [(50, "z")]))
    assert_rows(table.read_keys(keys_df), [(2, "x"), (7, "y"), (50, "z")])


def test_read_requires_only_table_path(spark, frame, tmp_path):
    csv_table = Table(spark, str(tmp_path), CSV_LAYOUT, key="id")
    csv_table.upsert(frame(SCHEMA, [(1, "old"), (2, "")]))
    csv_table.upsert(frame(SCHEMA, [(1, "new")]))
    assert_rows(Table(spark, str(tmp_path)).read(), [(1, "new"), (2, "")])
    with pytest.raises(ValueError, match="stored as csv"):
        Table(spark, str(tmp_path)).append(frame(SCHEMA, [(3, "parquet")]))


def test_batch_log_appends_each_batch_once_without_a_manifest(
    spark, frame, failing_rows, tmp_path
):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        log.append(failing_rows, 0)
    for batch_id in (0, 1, 1, 2):
        assert_rows(
            log.append(frame(SCHEMA, [(batch_id, "x")]), batch_id), [(batch_id, "x")]
        )
    assert_rows(log.read(), [(0, "x"), (1, "x"), (2, "x")])
    assert sorted(file.name for file in tmp_path.glob("[!.]*")) == [
        "_schema.json",
        "batch=0",
        "batch=1",
        "batch=2",
    ]


def test_cache_hit_does_not_read_source(spark, frame, tmp_path):
    rows = [(1, ""), (1, ""), (None, ' "é" ')]
    path = str(tmp_path / "new" / "cache")
    first_load = cached_load(spark, lambda: frame(SCHEMA, rows), path)
    second_load = cached_load(
        spark, lambda: pytest.fail("the source was read again"), path
    )
    assert (first_load.from_cache, second_load.from_cache) == (False, True)
    assert_rows(second_load.rows, rows)


def test_partially_written_cache_is_rebuilt(spark, frame, tmp_path):
    Table(spark, str(tmp_path)).stage(frame(SCHEMA, [(1, "half")]))
    assert list(Path(tmp_path).glob("*/*.parquet"))
    result = cached_load(spark, lambda: frame(SCHEMA, [(1, "whole")]), str(tmp_path))
    assert not result.from_cache
    assert_rows(result.rows, [(1, "whole")])


def test_snapshot_returns_current_rows_without_a_shuffle(
    spark, frame, output_dir, at_any_size
):
    table = Table(spark, output_dir, key="id")
    schema = "name string, id bigint"
    table.stage(
        frame(schema, [("old", 1), ("old", 2), *[("copied", 3)] * 40]), has_copies=True
    ).publish()
    table.upsert(frame(schema, [("first", 2), ("first", 4)]))
    table.upsert(frame(schema, [("second", 4), ("second", 5)]))
    snapshot_df = table.snapshot()
    assert_rows(
        snapshot_df,
        [("old", 1), ("first", 2), ("copied", 3), ("second", 4), ("second", 5)],
    )
    assert "hashpartitioning" not in get_physical_plan(snapshot_df)
