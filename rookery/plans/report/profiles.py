"""Null profiling across multiple tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from rookery.operators.aggregates import union_all
from rookery.operators.profiling import null_profile, sparse_columns
from rookery.runtime import materialize
from rookery.sources.tables import Table


def union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding ``table_name`` as the first column."""
    return union_all(
        [df.select(lit(name).alias("table_name"), "*") for name, df in results.items()]
    )


def null_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and null statistics for every column of every table."""
    return union_with_table_name(
        {name: null_profile(df) for name, df in tables.items()}
    )


def write_without_sparse_columns(
    df: DataFrame, path: str, max_null_pct: float = 50.0
) -> DataFrame:
    """Write a table without the columns above ``max_null_pct``, and return whether each column was dropped."""
    profile = materialize(null_profile(df))
    stored_df = Table(df.sparkSession, path).replace(
        df.drop(*sparse_columns(profile, max_null_pct))
    )
    return profile.select(
        "column_name",
        "null_pct",
        (~col("column_name").isin(stored_df.columns)).alias("dropped"),
        stored_df.agg(count("*")).scalar().alias("stored_rows"),
    )
