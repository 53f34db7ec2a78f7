"""Check that every job with reference SQL returns the same columns, types and rows as DuckDB."""

import pyarrow as pa
import pytest

from rookery.catalog import discover_jobs, get_reference_sql
from tests.support.compare import assert_rows, collect_sorted_rows


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition(", tz=")[0]) for column in table.schema
    ]


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_reference_sql(job)]
)
def test_result_matches_reference_sql(dataset, job, result):
    expected = dataset.query(get_reference_sql(job))
    assert get_column_types(result) == get_column_types(expected)
    assert_rows(result, collect_sorted_rows(expected))
