"""Fixtures that run every job on three datasets: sample, edge-case and empty tables.

Tests select a job by parametrizing ``job`` and receive its ``result`` for each ``dataset``.
"""

import pytest

from rookery.sources.inputs import SCHEMAS
from tests.support.datasets import Dataset
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import append_rows


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def dataset(
    request, spark, data_root, tmp_path_factory, large_table_settings
) -> Dataset:
    test_params = [
        test.callspec.params
        for test in request.session.items
        if hasattr(test, "callspec")
    ]
    jobs = dict.fromkeys(
        params["job"]
        for params in test_params
        if params.get("dataset") == request.param
    )
    if request.param == "sample":
        return Dataset(spark, data_root / "sf0.01", jobs, {})
    dataset_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "odd":
        write_edge_case_tables(dataset_dir)
        return Dataset(
            spark,
            dataset_dir,
            jobs,
            {**large_table_settings, "spark.sql.session.timeZone": "Asia/Kathmandu"},
        )
    for table_name in SCHEMAS:
        append_rows(dataset_dir, table_name, [])
    return Dataset(spark, dataset_dir, jobs, {})


@pytest.fixture
def result(dataset, job):
    return dataset.result(job)
