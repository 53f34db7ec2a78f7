"""Aggregation, top-k and reshaping helpers. Data is always reduced map-side before it is shuffled."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from rookery.functions import ColumnOrName, as_column
from rookery.functions.numbers import rounded_percent


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def value_counts(
    rows: DataFrame, *keys: ColumnOrName, name: str = "count"
) -> DataFrame:
    """Count the rows for each combination of keys, including null keys."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def with_total(summary_df: DataFrame, name: str, total: Column) -> DataFrame:
    """Add a column holding the ``total`` aggregate computed over the whole DataFrame."""
    return summary_df.withColumn(name, summary_df.agg(total).scalar())


def with_percent_of_total(
    counts_df: DataFrame, count_col: str, name: str, digits: int = 2
) -> DataFrame:
    """Add each row's percentage of the column's total."""
    return with_total(counts_df, name, F.sum(count_col)).withColumn(
        name, rounded_percent(count_col, name, digits)
    )


def varies(value: ColumnOrName) -> Column:
    """Return an aggregate that is true if any two values differ.

    Compares min and max because rounding error can give a constant column a tiny nonzero variance.
    """
    return F.min(as_column(value)) < F.max(as_column(value))


def top_k(rows: DataFrame, k: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``k`` rows in sort order, numbered from 1 in a leading ``place`` column.

    Each task emits only its local top ``k``, and the unpartitioned window sees at most ``k`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return rows.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], *order_by: ColumnOrName, k: int = 1
) -> DataFrame:
    """Return the rows with rank at most ``k`` in each group, including ties.

    Spark drops the other rows before the shuffle, so a large group doesn't cause a skewed task.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter(col("_rank") <= k).drop("_rank")


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return an aggregate for the mode of pre-counted values, breaking ties by the smallest value."""
    return min_by(as_column(value), struct(-as_column(count), as_column(value)))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` value."""
    return (
        rows.groupBy(*keys)
        .agg(min_by(struct("*"), order_by).alias("_row"))
        .transform(_unpack_row, keys)
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` value."""
    return (
        rows.groupBy(*keys)
        .agg(max_by(struct("*"), order_by).alias("_row"))
        .transform(_unpack_row, keys)
    )


def _unpack_row(picked: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Select the keys from the grouping columns, not the struct, so Spark preserves the output partitioning.
    field_names = picked.schema["_row"].dataType.names
    return picked.select(
        [
            name if name in keys else col("_row")[name].alias(name)
            for name in field_names
        ]
    )


def stack(*projections: Mapping[str, ColumnOrName]) -> Column:
    """Return a generator expression that emits one row per projection.

    Each projection maps output columns to values; omitted columns are null.
    Unlike a union of projections, this scans the input only once.
    """
    nulls = {name: lit(None) for name in dict.fromkeys(chain(*projections))}
    padded_rows = ({**nulls, **projection} for projection in projections)
    structs = [
        struct(*(as_column(value).alias(name) for name, value in row.items()))
        for row in padded_rows
    ]
    return inline(array(*structs))


def fill_missing_labels(
    summary_df: DataFrame,
    label_col: str,
    labels: Sequence[str],
    zeros: Sequence[str] = (),
) -> DataFrame:
    """Return one row per label. Missing labels get 0 in the ``zeros`` columns and null elsewhere."""
    label_expr = explode(lit(list(labels)).cast("array<string>")).alias(label_col)
    all_labels_df = (
        summary_df.sparkSession.range(1, numPartitions=1)
        .select(label_expr)
        .join(summary_df, label_col, "left")
    )
    return all_labels_df.fillna(0, list(zeros))
