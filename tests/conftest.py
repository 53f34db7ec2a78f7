import os
from pathlib import Path

import pytest

from rookery.operators.skew import MIN_SPLIT_ROWS_SETTING
from rookery.runtime import create_small_dataframe
from rookery.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def large_table_settings() -> dict[str, str]:
    """Return settings that simulate large tables by disabling auto-broadcast and lowering the hot key threshold."""
    return {MIN_SPLIT_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, large_table_settings):
    configure(large_table_settings)


@pytest.fixture(params=["small", "large"])
def at_any_size(request, configure, large_table_settings):
    """Run a test with the query plans for both small tables and large, skewed tables."""
    if request.param == "large":
        configure(large_table_settings)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and a list of tuples."""
    return lambda schema, rows: create_small_dataframe(spark, list(rows), schema)


@pytest.fixture
def data_dir(tmp_path) -> Path:
    return tmp_path / "input tables"


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output tables")


@pytest.fixture
def run(spark, data_dir, output_dir):
    """Return a function that runs a write job with the test's input and output directories."""
    return lambda job, **options: job(spark, str(data_dir), output_dir, **options)
