"""Exact descriptive statistics.

All statistics are computed from a frequency table: one row per group and distinct ``value``, with its
``frequency``. Counting collapses repeated values before the shuffle, and ``running_totals`` sorts the
result in parallel. Unlike with Spark's exact ``percentile``, no task has to hold all of a group's values.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from rookery.functions import ColumnOrName
from rookery.functions.numbers import finite
from rookery.operators.aggregates import stack, value_counts, varies
from rookery.operators.joins import lookup_join
from rookery.operators.windows import running_totals
from rookery.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def unpivot_finite_values(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Unpivot the columns to one row per finite ``value``, with the source column name in ``label_col``."""
    unpivoted_df = df.select(
        *keep,
        stack(*({label_col: lit(name), "value": finite(name)} for name in columns)),
    )
    return unpivoted_df.filter(col("value").isNotNull())


def frequencies(
    df: DataFrame, group_col: str, value: ColumnOrName = "value"
) -> DataFrame:
    """Build and materialize the frequency table of the finite values in each non-null group."""
    values_df = df.select(group_col, finite(value).alias("value")).dropna()
    return materialize(value_counts(values_df, group_col, "value", name="frequency"))


def with_transformed(
    freq_df: DataFrame, group_col: str, **transforms: Callable[[str], Column]
) -> DataFrame:
    """Add a ``<transform>_<group>`` group to a frequency table for each transform, dropping null results."""
    projections = [
        {group_col: concat(lit(f"{name}_"), group_col), "value": transform("value")}
        for name, transform in transforms.items()
    ]
    stacked_df = freq_df.select(
        stack({group_col: group_col, "value": "value"}, *projections), "frequency"
    ).dropna()
    return stacked_df.groupBy(group_col, "value").agg(
        F.sum("frequency").alias("frequency")
    )


def quantiles(
    freq_df: DataFrame, group_col: str, probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute ``n`` and the named quantiles per group of a frequency table, using linear interpolation."""
    cumulative_df = running_totals(freq_df, [group_col], "value", ["frequency"])
    return cumulative_df.groupBy(group_col).agg(
        F.sum("frequency").alias("n"), *_quantile_aggregates(probabilities)
    )


def describe(freq_df: DataFrame, group_col: str) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, quartiles, IQR and skewness per group of a frequency table.

    Skewness is adjusted for sample size. It is null for fewer than three values, and 0 if all values are equal.
    """
    value = col("value")
    frequency = col("frequency")
    cumulative_df = running_totals(
        freq_df.withColumn("mass", value * frequency),
        [group_col],
        "value",
        ["frequency", "mass"],
    )
    deviation = value - col("mass_total") / col("frequency_total")
    n = F.sum(frequency).cast("double")
    variance = when(
        varies(value), F.sum(frequency * F.pow(deviation, 2)) / (n - 1)
    ).otherwise(0.0)
    third_moment = F.sum(frequency * F.pow(deviation, 3)) * n / ((n - 1) * (n - 2))
    skewness = when(
        varies(value), try_divide(third_moment, F.pow(variance, 1.5))
    ).otherwise(0.0)
    summary_df = cumulative_df.groupBy(group_col).agg(
        F.sum(frequency).alias("n"),
        (F.sum("mass") / n).alias("mean"),
        when(n > 1, sqrt(variance)).alias("std"),
        F.min(value).alias("min_value"),
        *_quantile_aggregates(QUARTILES),
        F.max(value).alias("max_value"),
        when(n > 2, skewness).alias("skewness"),
    )
    return summary_df.select(
        *summary_df.columns[:-1], (col("q3") - col("q1")).alias("iqr"), "skewness"
    )


def box_stats(freq_df: DataFrame, group_col: str) -> DataFrame:
    """Compute box plot statistics per group of a frequency table: ``n``, quartiles, whiskers and ``outliers`` count.

    Whiskers extend to the most extreme values within 1.5 interquartile ranges of the box.
    """
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_inlier = value.between(
        q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
    )
    with_quartiles_df = lookup_join(
        freq_df,
        materialize(quantiles(freq_df, group_col)),
        group_col,
        "inner",
        spread_by=["value"],
    )
    return with_quartiles_df.groupBy(group_col, "n", *QUARTILES).agg(
        least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
        greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
        F.sum(when(is_inlier, 0).otherwise(col("frequency"))).alias("outliers"),
    )


def _quantile_aggregates(probabilities: Mapping[str, float]) -> list[Column]:
    """Build the quantile aggregate expressions for a frequency table with running totals."""

    def value_at(index: Column) -> Column:
        return F.max(when(col("frequency_before") <= index, col("value")))

    def quantile(probability: float) -> Column:
        position = (col("frequency_total") - 1) * float(probability)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
