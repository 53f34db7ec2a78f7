"""Fixed-memory approximate aggregations, for when an exact result isn't worth the shuffle."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from rookery.functions import as_column
from rookery.functions.numbers import finite
from rookery.operators.aggregates import stack
from rookery.operators.distribution import QUARTILES

# Each scan task builds its own sketches. They are merged into this many intermediate sketches, and then
# into one, so that no single task has to merge all of them.
_MERGE_FAN_IN = 512


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    label: str,
    probabilities: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact count ``n`` and KLL sketch quantiles of the finite values, per column and group that has any.

    The sketch is randomized, and is sized so that ``rank_error`` times ``n`` is several times
    its rank error bound at 99% confidence.
    """
    sketch_size = math.ceil(12 / rank_error)
    sketches = _tree_aggregate_sketches(
        df,
        by,
        {name: kll_sketch_agg_double(finite(name), sketch_size) for name in columns},
        lambda name: kll_merge_agg_double(as_column(name), sketch_size),
    )
    unpivoted = sketches.select(
        *by, stack(*({label: lit(name), "sketch": name} for name in columns))
    )
    non_empty = unpivoted.withColumn("n", kll_sketch_get_n_double("sketch")).filter(
        col("n") > 0
    )
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(float(p)))
        for name, p in probabilities.items()
    }
    return non_empty.withColumns(estimates).select(label, *by, "n", *estimates)


def frequent_items(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the most frequent non-null values, with ``approx_rows`` for each and the exact ``total_rows``.

    Every value with a relative frequency above ``min_support`` is reported, and none below half of
    that. Each estimate is off by at most a quarter of ``min_support`` times the row count.
    """
    # The sketch's error is at most 3.5 / slots of the row count, and it has 4 / 3 slots per tracked item.
    max_tracked = math.ceil(3.5 * 0.75 / (min_support / 4))
    merge_exprs = {
        "sketch": expr(f"approx_top_k_combine(sketch, {max_tracked})"),
        "total_rows": F.sum("total_rows"),
    }
    merged = _tree_aggregate_sketches(
        # Group by a constant key so that empty input yields no sketch, unlike a global aggregation.
        df.select(lit(True).alias("all"), as_column(column).alias("item")).dropna(),
        ["all"],
        {
            "sketch": expr(f"approx_top_k_accumulate(item, {max_tracked})"),
            "total_rows": count("*"),
        },
        merge_exprs.get,
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
    estimates = merged.select(inline(top_items), "total_rows")
    frequent = estimates.filter(
        col("count") >= col("total_rows") * (0.75 * min_support)
    )
    return frequent.select(
        col("item").alias(column), col("count").alias("approx_rows"), "total_rows"
    )


def _tree_aggregate_sketches(
    df: DataFrame,
    by: Sequence[str],
    sketches: Mapping[str, Column],
    merge: Callable[[str], Column],
) -> DataFrame:
    """Compute the named aggregates per group in two levels. ``merge`` maps each name to its merge expression."""
    bucketed = df.withColumn("_branch", spark_partition_id() % _MERGE_FAN_IN).groupBy(
        *by, "_branch"
    )
    partials = bucketed.agg(*(sketch.alias(name) for name, sketch in sketches.items()))
    return partials.groupBy(*by).agg(*(merge(name).alias(name) for name in sketches))
