"""Equal-width binning for histograms and density plots."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from rookery.functions.numbers import finite
from rookery.operators.aggregates import value_counts
from rookery.operators.joins import lookup_join
from rookery.runtime import materialize


@dataclass(frozen=True, eq=False)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``. Each is ``[start, end)``; the last also includes ``high``."""

    low: Column
    high: Column
    count: int

    @classmethod
    def spanning(cls, min_value: Column, max_value: Column, count: int) -> "Bins":
        """Create bins between two bounds, widening the range by 0.5 on each side if they are equal."""
        margin = when(min_value == max_value, 0.5).otherwise(0.0)
        return cls(min_value - margin, max_value + margin, count)

    def start(self, index: Column) -> Column:
        """Return the lower edge of the bin at a zero-based index."""
        return self.low + index * ((self.high - self.low) / self.count)

    def end(self, index: Column) -> Column:
        """Return the upper edge of a bin. The last bin ends exactly at ``high``, regardless of rounding error."""
        return when(index == self.count - 1, self.high).otherwise(self.start(index + 1))

    def index(self, value: Column) -> Column:
        """Return a value's bin index, corrected against the bin edges because division can be off by one there."""
        estimate = floor(
            try_divide(value - self.low, self.high - self.low) * self.count
        )
        correction = (
            when(value < self.start(estimate), -1)
            .when(value >= self.start(estimate + 1), 1)
            .otherwise(0)
        )
        return least(estimate + correction, lit(self.count - 1))


def histogram(
    freq_df: DataFrame, group_col: str, num_bins: int, name: str = "count"
) -> DataFrame:
    """Return each zero-based ``bin`` with its edges and count per group of a frequency table, including empty bins."""
    bounds_df = materialize(
        freq_df.groupBy(group_col).agg(
            F.min("value").alias("lowest"), F.max("value").alias("highest")
        )
    )
    bins = Bins.spanning(col("lowest"), col("highest"), num_bins)
    index = col("bin")
    binned_df = lookup_join(
        freq_df, bounds_df, group_col, "inner", spread_by=["value"]
    ).withColumn("bin", bins.index(col("value")))
    all_bins_df = bounds_df.withColumn(
        "bin", explode(sequence(lit(0), lit(num_bins - 1)))
    )
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(*bounds_df.columns, "bin")
        .agg(zeroifnull(F.sum("frequency")).alias(name))
        .select(
            group_col,
            "bin",
            bins.start(index).alias("bin_start"),
            bins.end(index).alias("bin_end"),
            name,
        )
    )


def density_grid(
    df: DataFrame, x: str, y: str, num_bins: int, name: str = "count"
) -> DataFrame:
    """Compute a 2D histogram with ``<axis>_bin``, ``<axis>_start`` and a count for each non-empty cell."""
    points_df = df.select(finite(x).alias(x), finite(y).alias(y)).dropna()
    freq_df = materialize(value_counts(points_df, x, y, name="frequency"))
    bounds = [
        lit(bound).cast("double")
        for bound in freq_df.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    ]
    bins_by_axis = {
        x: Bins.spanning(*bounds[:2], num_bins),
        y: Bins.spanning(*bounds[2:], num_bins),
    }
    bin_cols = [
        bins.index(col(axis)).alias(f"{axis}_bin")
        for axis, bins in bins_by_axis.items()
    ]
    start_cols = [
        bins.start(col(f"{axis}_bin")).alias(f"{axis}_start")
        for axis, bins in bins_by_axis.items()
    ]
    return (
        freq_df.groupBy(*bin_cols)
        .agg(F.sum("frequency").alias(name))
        .select(f"{x}_bin", f"{y}_bin", *start_cols, name)
    )
