from rookery.operators import reshape
from tests.support.compare import assert_rows

SCHEMA = "status string, winner string, turns double"


def test_pivot_resolves_case_insensitive_column_name_collisions(frame):
    df = frame(
        SCHEMA,
        [
            ("Mate", "White", 1.0),
            ("Mate", "white", 2.0),
            ("Draw", "Status", 3.0),
            ("Draw", "", 4.0),
        ],
    )
    wide_df = reshape.pivot(df, ["status"], "winner", "turns")
    assert wide_df.columns == ["status", " (2)", "Status (2)", "White", "white (2)"]
    assert_rows(
        wide_df, [("Mate", None, None, 1.0, 2.0), ("Draw", 4.0, 3.0, None, None)]
    )


def test_melt_restores_labels_and_preserves_nulls(frame):
    rows = [("Mate", "a.b", 1.0), ("Draw", "A.`B", 2.0)]
    column_names = reshape.collect_pivot_column_names(frame(SCHEMA, rows), "winner")
    wide_df = reshape.pivot(
        frame(SCHEMA, rows), ["status"], "winner", "turns", column_names
    )
    long_df = reshape.melt(wide_df, ["status"], "winner", "turns", column_names)
    assert_rows(long_df, [*rows, ("Mate", "A.`B", None), ("Draw", "a.b", None)])


def test_pivot_supports_high_cardinality_labels(frame):
    df = frame(SCHEMA, [("Mate", f"w{n:04d}", float(n)) for n in range(1_001)])
    assert_rows(
        reshape.pivot(df, ["status"], "winner", "turns"),
        [("Mate", *map(float, range(1_001)))],
    )


def test_crosstab_fills_with_zeros_and_skips_nulls(frame):
    df = frame(
        "year bigint, type string",
        [(1, "Movie"), (1, "Movie"), (2, "Short"), (3, None), (None, "Movie")],
    )
    assert_rows(
        reshape.crosstab(df, "year", "type", {"Movie": "movies", "Show": "shows"}),
        [(1, 2, 0)],
    )
    assert_rows(
        reshape.crosstab(df, "year", "type", {"Movie": "movies"}, others="rest"),
        [(1, 2, 0), (2, 0, 1)],
    )
