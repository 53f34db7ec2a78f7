"""Pearson correlations with pairwise deletion: each coefficient uses all rows where its inputs are present."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    min_by,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    when,
)

from rookery.functions import ColumnOrName, as_column
from rookery.functions.numbers import finite
from rookery.operators.aggregates import stack, varies, fill_missing_labels
from rookery.operators.distribution import unpivot_finite_values
from rookery.operators.profiling import numeric_columns

# Correlations within this tolerance of 1 or -1 are snapped to that value to remove rounding error.
_ROUNDING_TOLERANCE = 1e-13


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return an aggregate for the correlation over non-null pairs, or null if either column is constant across them."""
    both_present = as_column(x).isNotNull() & as_column(y).isNotNull()
    x = when(both_present, as_column(x))
    y = when(both_present, as_column(y))
    r = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))
    return when(
        varies(x) & varies(y),
        when(F.abs(r) > 1 - _ROUNDING_TOLERANCE, signum(r)).otherwise(r),
    )


def correlation_matrix(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``col_a``, ``col_b``, ``pair_count`` and ``r`` for each pair of columns (default: all numeric columns).

    The matrix is symmetric, so only its upper triangle is aggregated map-side and shuffled.
    """
    col_names = list(columns or numeric_columns(rows))
    upper_triangle = combinations_with_replacement(range(len(col_names)), 2)
    index_pairs = expr(
        "array({})".format(
            ", ".join(f"struct({a} AS a, {b} AS b)" for a, b in upper_triangle)
        )
    )
    values_df = _shift_toward_zero(rows, col_names).select(
        array(*map(as_column, col_names)).alias("values")
    )
    # Add a null row so that every column pair appears in the output, even if the input is empty.
    values_df = values_df.unionByName(
        rows.sparkSession.range(1, numPartitions=1).select(lit(None).alias("values"))
    )
    points_df = values_df.select("*", inline(index_pairs)).withColumns(
        {"x": get("values", "a"), "y": get("values", "b")}
    )
    triangle_df = points_df.groupBy("a", "b").agg(
        regr_count("y", "x").alias("pair_count"), pearson("x", "y").alias("r")
    )
    name_a = get(lit(col_names), "a")
    name_b = get(lit(col_names), "b")
    symmetric_pairs = stack(
        {"col_a": name_a, "col_b": name_b}, {"col_a": name_b, "col_b": name_a}
    )
    return triangle_df.select(symmetric_pairs, "pair_count", "r").distinct()


def partial_correlations(
    rows: DataFrame, columns: Sequence[str], target: str, control: str, label_col: str
) -> DataFrame:
    """Return each column's ``n``, correlation ``r`` with ``target``, and ``partial_r`` controlling for ``control``."""
    passthrough_cols = [
        as_column(target).alias("_target"),
        as_column(control).alias("_control"),
    ]
    unpivoted_df = unpivot_finite_values(
        _shift_toward_zero(rows, [*columns, target, control]),
        columns,
        label_col,
        keep=passthrough_cols,
    ).dropna()
    correlations_df = unpivoted_df.groupBy(label_col).agg(
        count("*").alias("n"),
        pearson("value", "_target").alias("r"),
        pearson("value", "_control").alias("own_link"),
        pearson("_target", "_control").alias("target_link"),
    )
    r_value_control = col("own_link")
    r_target_control = col("target_link")
    partial_r = try_divide(
        col("r") - r_value_control * r_target_control,
        sqrt(
            (1 - r_value_control * r_value_control)
            * (1 - r_target_control * r_target_control)
        ),
    )
    return fill_missing_labels(
        correlations_df.select(label_col, "n", "r", partial_r.alias("partial_r")),
        label_col,
        columns,
        zeros=["n"],
    )


def _shift_toward_zero(rows: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Subtract each column's value closest to zero from its finite values.

    This leaves correlations unchanged and avoids precision loss when a column's spread is small relative to its magnitude.
    """
    offsets = [min_by(finite(name), F.abs(finite(name))) for name in col_names]
    with_offsets_df = rows.withColumn("_nearest", rows.agg(array(*offsets)).scalar())
    return with_offsets_df.select(
        [
            (finite(name) - col("_nearest")[index]).alias(name)
            for index, name in enumerate(col_names)
        ]
    )
