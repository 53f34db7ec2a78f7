from collections import defaultdict
from random import Random

import pandas as pd
import pytest

from rookery.operators.windows import (
    count_within,
    rank_within,
    running_totals,
    series_stats,
)
from tests.support.compare import assert_rows

SCHEMA = "key string, step bigint, value bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows with two hot keys (one null), many ties and null values. A third are duplicates of one row."""
    rng = Random(1)
    keys = ["hot"] * 5 + [None] * 2 + list("abc")
    distinct_rows = [
        (rng.choice(keys), step, rng.choice([None, 7, 7, 7, *range(9)]))
        for step in range(200)
    ]
    distinct_rows += [("single", 0, 1), ("empty", 1, None), ("empty", 2, None)]
    return rng.sample(
        [*distinct_rows, *distinct_rows[::9], *[("hot", 500, 3)] * 110], 336
    )


def group_by_key(rows) -> dict:
    rows_by_key = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: row[1]):
        rows_by_key[row[0]].append(row)
    return rows_by_key


@pytest.mark.parametrize("descending", [False, True])
def test_rank_within_counts_distinct_preceding_rows(
    frame, rows, at_any_size, descending
):
    def sort_key(row) -> int:
        return (-1 if descending else 1) * (-1 if row[2] is None else row[2])

    expected = [
        (*row, 1 + sum(sort_key(other) < sort_key(row) for other in series))
        for series in group_by_key(rows).values()
        for row in series
    ]
    assert_rows(
        rank_within(frame(SCHEMA, rows), ["key"], "value", descending=descending),
        expected,
    )


def test_rank_within_sorts_globally_when_requested(frame, rows, at_any_size, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = rank_within(frame(SCHEMA, rows), ["key"], "value", descending=True)
    sorted_df = rank_within(
        frame(SCHEMA, rows), ["key"], "value", descending=True, sort=True
    )
    assert sorted_df.collect() == ranked_df.orderBy("key", "rank", "step").collect()


def test_count_within_adds_distinct_row_count_per_key(frame, rows, at_any_size):
    expected = [
        (*row, len(series)) for series in group_by_key(rows).values() for row in series
    ]
    assert_rows(count_within(frame(SCHEMA, rows), ["key"], "step"), expected)


@pytest.mark.parametrize(("size", "min_values"), [(2, None), (25, 1)])
def test_series_stats_matches_pandas(frame, rows, at_any_size, size, min_values):
    expected = []
    for series in group_by_key(rows).values():
        values = pd.Series([row[2] for row in series], dtype=float)
        window_stats = zip(
            values.shift(),
            values.rolling(size, min_periods=min_values).mean(),
            values.expanding().mean(),
        )
        peak_position = values.idxmax() if values.count() else None
        for position, (row, row_stats) in enumerate(zip(series, window_stats)):
            nullable_stats = [None if pd.isna(stat) else stat for stat in row_stats]
            expected.append(
                (
                    *row,
                    position,
                    len(series),
                    *nullable_stats,
                    position == peak_position,
                )
            )
    result_df = series_stats(
        frame(SCHEMA, rows),
        ["key"],
        ["step"],
        "value",
        size=size,
        min_values=min_values,
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_with_and_without_partition_key(frame, at_any_size, by):
    rows = [("only", step, step % 5) for step in range(150)]
    expected = [(*row, sum(other[2] for other in rows[: row[1]]), 300) for row in rows]
    assert_rows(
        running_totals(frame(SCHEMA, reversed(rows)), by, "step", ["value"]), expected
    )


def test_inaccurate_skew_profile_does_not_change_results(frame, rows, as_if_large):
    unrelated_df = frame(
        SCHEMA,
        [
            (key, step * 7 - 50, 0)
            for key in ("a", "absent", None)
            for step in range(60)
        ],
    )
    expected_df = series_stats(frame(SCHEMA, rows), ["key"], ["step"], "value", size=3)
    result_df = series_stats(
        frame(SCHEMA, rows), ["key"], ["step"], "value", size=3, profile=unrelated_df
    )
    assert_rows(result_df, expected_df.collect())
