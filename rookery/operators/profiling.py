"""Profiling of missing values and duplicates, and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnan,
    lit,
    map_from_arrays,
    sha2,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from rookery.functions import ColumnOrName, as_column
from rookery.functions.numbers import percent
from rookery.operators.aggregates import value_counts
from rookery.runtime import fits_broadcast, materialize


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def is_null_or_nan(field: StructField) -> Column:
    """Check whether the column is null or, for floating-point columns, NaN."""
    value = as_column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``row_count``, ``null_count`` and ``null_pct`` for every column, in one scan."""
    null_counts = map_from_arrays(
        lit(df.columns), array(*(count_if(is_null_or_nan(f)) for f in df.schema))
    )
    return (
        df.agg(count("*").alias("row_count"), null_counts.alias("gaps"))
        .select("row_count", explode("gaps").alias("column_name", "null_count"))
        .select(
            "column_name",
            "row_count",
            "null_count",
            percent("null_count", "row_count").alias("null_pct"),
        )
    )


def sparse_columns(profile: DataFrame, max_null_pct: float = 50.0) -> list[str]:
    """Return the columns in a ``null_profile`` whose percentage of missing values exceeds ``max_null_pct``."""
    return [
        row.column_name
        for row in profile.filter(col("null_pct") > max_null_pct).collect()
    ]


def duplicate_count(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return a single-row count of rows duplicating an earlier one on ``columns`` (default: all). Nulls are equal."""
    counts = df.groupBy(*map(as_column, columns or df.columns)).agg(
        count("*").alias("_copies")
    )
    return counts.agg(zeroifnull(F.sum(col("_copies") - 1)).alias("duplicates"))


def row_fingerprint(df: DataFrame) -> Column:
    """Return a 64-bit hash that distinguishes rows sharing a key, so their other columns need not be shuffled."""
    # xxhash64 skips nulls and rejects maps, so add null flags and serialize maps to JSON.
    values = [
        to_json(as_column(name)) if "map<" in dtype else as_column(name)
        for name, dtype in df.dtypes
    ]
    return xxhash64(*values, *(value.isNull() for value in values))


def count_duplicates_and_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return one row counting exact duplicates (``copies``) and extra distinct rows per key (``conflicts``)."""
    versions = value_counts(
        df, key, row_fingerprint(df).alias("_version"), name="_copies"
    )
    keys = versions.groupBy(key).agg(
        F.sum(col("_copies") - 1).alias("copies"), (count("*") - 1).alias("conflicts")
    )
    return keys.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("copies", "conflicts"))
    )


def deduplicate_wide_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows that are much wider than their non-null key. Distinct rows sharing a key are all kept.

    Duplicate keys are found first. If they are small enough to broadcast, only their rows are shuffled.
    """

    def deduplicate(subset: DataFrame) -> DataFrame:
        return (
            subset.withColumn("_version", row_fingerprint(df))
            .dropDuplicates([key, "_version"])
            .drop("_version")
        )

    duplicate_keys = materialize(
        value_counts(df, key).filter(col("count") > 1).select(key)
    )
    if not fits_broadcast(duplicate_keys):
        return deduplicate(df)
    unique, duplicates = (
        df.join(broadcast(duplicate_keys), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(deduplicate(duplicates)).select(*map(as_column, df.columns))


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest, to shuffle instead of the full text when only equality matters."""
    return unhex(sha2(as_column(text), 256))
