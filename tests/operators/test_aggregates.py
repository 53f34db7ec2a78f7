from pyspark.sql.functions import desc

from rookery.operators import aggregates
from tests.support.compare import assert_rows

SCHEMA = "key string, step bigint, value string"
ROWS = [("a", 3, None), ("a", 1, "x"), ("a", 2, "y"), (None, 5, "z"), (None, 4, None)]


def test_counts_and_percentages_include_nulls(frame):
    counts = aggregates.value_counts(frame(SCHEMA, ROWS[:4]), "key")
    assert_rows(
        aggregates.with_percent_of_total(counts, "count", "share"),
        [("a", 3, 75.0), (None, 1, 25.0)],
    )


def test_top_k_assigns_ranks_and_breaks_ties(frame):
    scores = frame("name string, wins bigint", [("b", 2), ("a", 2), ("c", 9), ("d", 1)])
    assert_rows(
        aggregates.top_k(scores, 2, desc("wins"), "name"), [(1, "c", 9), (2, "a", 2)]
    )


def test_top_per_group_keeps_ties(frame):
    df = frame(SCHEMA, [*ROWS, ("a", 3, "tied")])
    expected = [("a", 3, None), ("a", 3, "tied"), (None, 5, "z")]
    assert_rows(aggregates.top_per_group(df, ["key"], desc("step")), expected)


def test_most_frequent_breaks_ties_by_smallest_value(frame):
    counts = frame("value string, n bigint", [("b", 4), ("B", 4), ("A", 3)])
    assert_rows(counts.agg(aggregates.most_frequent("value", "n")), [("B",)])


def test_first_and_last_per_key_return_entire_rows(frame):
    assert_rows(
        aggregates.first_per_key(frame(SCHEMA, ROWS), ["key"], "step"),
        [("a", 1, "x"), (None, 4, None)],
    )
    assert_rows(
        aggregates.last_per_key(frame(SCHEMA, ROWS), ["key"], "step"),
        [("a", 3, None), (None, 5, "z")],
    )


def test_stack_fills_missing_columns_with_null(frame):
    stacked = frame(SCHEMA, ROWS[1:2]).select(
        aggregates.stack({"text": "key"}, {"number": "step", "text": "value"})
    )
    assert stacked.columns == ["text", "number"]
    assert_rows(stacked, [("a", None), ("x", 1)])


def test_fill_missing_labels_adds_default_rows(frame):
    summary = frame("label string, n bigint, mean double", [("seen", 2, 0.5)])
    result = aggregates.fill_missing_labels(
        summary, "label", ["seen", "unseen"], zeros=["n"]
    )
    assert_rows(result, [("seen", 2, 0.5), ("unseen", 0, None)])
