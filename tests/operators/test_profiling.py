import math

from rookery.operators import profiling
from tests.support.compare import assert_rows


def test_null_profile_counts_nulls_and_nans_but_not_empty_strings(frame):
    df = frame(
        "`a.text` string, number double",
        [("", math.nan), ("NA", None), (None, math.inf), (None, None)],
    )
    profile_df = profiling.null_profile(df)
    assert_rows(profile_df, [("a.text", 4, 2, 50.0), ("number", 4, 3, 75.0)])
    assert profiling.sparse_columns(profile_df) == ["number"]


def test_duplicate_count_treats_nulls_as_equal(frame):
    df = frame(
        "key string, step bigint",
        [("a", 1), ("a", 1), ("a", 2), (None, None), (None, None)],
    )
    assert_rows(profiling.duplicate_count(df, "key"), [(3,)])
    assert_rows(profiling.duplicate_count(df), [(2,)])


def test_deduplicate_wide_rows_removes_duplicates_and_preserves_columns(
    frame, at_any_size
):
    distinct_rows = [("text", 1), (None, 2), ("text", 3)]
    deduped_df = profiling.deduplicate_wide_rows(
        frame("payload string, id bigint", distinct_rows + distinct_rows[1:] * 20), "id"
    )
    assert deduped_df.columns == ["payload", "id"]
    assert_rows(deduped_df, distinct_rows)


def test_digest_hashes_entire_string(frame):
    df = frame(
        "text string", [("e4 " * 50_000 + suffix,) for suffix in ("e5", "e6", "e6")]
    )
    assert_rows(profiling.duplicate_count(df, profiling.digest("text")), [(1,)])


def test_distinguishes_exact_duplicates_from_key_conflicts(frame, at_any_size):
    distinct_rows = [(1, "a", None), (1, None, "a"), (2, "b", "b"), (3, None, None)]
    df = frame("id bigint, x string, y string", distinct_rows + distinct_rows[1:3] * 2)
    assert_rows(profiling.count_duplicates_and_conflicts(df, "id"), [(4, 1)])
    assert_rows(
        profiling.deduplicate_wide_rows(
            df.selectExpr("*", "map('k', x) AS tags"), "id"
        ).drop("tags"),
        distinct_rows,
    )
