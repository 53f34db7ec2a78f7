"""Helpers for comparing results and inspecting query plans. Comparisons ignore row order."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Doubles may differ by the relative tolerance, or by 1e-12 near zero."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:20],
        expected_rows[:20],
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point rounding can't reorder the rows."""
    rows = [tuple(row) for row in rows]
    float_positions = {
        position
        for row in rows
        for position, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        positions = sorted(range(len(row)), key=float_positions.__contains__)
        return [(row[position] is None, row[position]) for position in positions]

    return sorted(rows, key=sort_key)


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
