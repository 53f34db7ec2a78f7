"""Jobs that process multiple input datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rookery.plans.report import exploration, profiles
from rookery.runtime import resolve_output_dir, run_concurrently
from rookery.sources.inputs import read_input

_SPARSE_INPUTS = ("games_raw", "health_indicators")


def exploration_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploration report tables, skipping any that a previous run completed.

    The six inputs are first copied to ``cache``. Profiles, cleaned games, chart tables and test
    results are written to ``report``. Returns these outputs with their sizes. Use a new output
    directory to rebuild the report from scratch.
    """
    return exploration.run_report(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )


def input_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column null statistics for all six inputs."""
    return profiles.null_profiles(
        {name: read_input(spark, data_dir, name) for name in exploration.INPUTS}
    )


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop columns that are more than 50% null from the games and health indicators.

    Writes ``games_raw_dense`` and ``health_indicators_dense``, and returns whether each column was
    dropped.
    """
    root = resolve_output_dir(spark, output_dir)

    def write_dense_table(name: str) -> DataFrame:
        return profiles.write_without_sparse_columns(
            read_input(spark, data_dir, name), f"{root}/{name}_dense"
        )

    column_reports = run_concurrently(
        spark, [partial(write_dense_table, name) for name in _SPARSE_INPUTS]
    )
    return profiles.union_with_table_name(dict(zip(_SPARSE_INPUTS, column_reports)))
