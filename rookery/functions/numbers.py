"""Safe arithmetic that returns null for undefined results instead of NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    exp,
    lit,
    log1p,
    nullif,
    pmod,
    sqrt,
    try_divide,
    when,
)

from rookery.functions import ColumnOrName, as_column


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value_col = as_column(value).cast("double")
    return when(F.abs(value_col) < math.inf, value_col)


def square_root(value: ColumnOrName) -> Column:
    """Return the square root, or null for a negative value."""
    value_col = as_column(value)
    return when(value_col >= 0, sqrt(value_col))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return try_divide(as_column(part) * 100.0, as_column(total))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int, scale: int = 1
) -> Column:
    """Return ``scale`` times the ratio of an integer to a count, rounded half away from zero.

    Rounding uses integer arithmetic because floating-point error can round ties in the wrong direction.
    """
    dividend = as_column(numerator).cast("decimal(28, 0)") * (scale * 10**digits)
    divisor = nullif(as_column(denominator), lit(0)).cast("decimal(28, 0)")
    rounded = call_function(
        "div",
        dividend * 2 + when(dividend < 0, -divisor).otherwise(divisor),
        divisor * 2,
    )
    return rounded / float(10**digits)


def rounded_percent(part: ColumnOrName, total: ColumnOrName, digits: int) -> Column:
    """Return one count as a percentage of another, rounded as in ``rounded_ratio``."""
    return rounded_ratio(part, total, digits, scale=100)


def round_down(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    value_col = as_column(value).cast("bigint")
    return value_col - pmod(value_col, lit(step))


def split_at_baseline(
    value: ColumnOrName, baseline: float = 0.0
) -> tuple[Column, Column]:
    """Split a series into two columns: values above the baseline, and values at or below it."""
    value_col = as_column(value)
    return when(value_col > baseline, value_col), when(value_col <= baseline, value_col)


def sigmoid(logit: ColumnOrName) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-as_column(logit)))


def log_sigmoid(logit: ColumnOrName) -> Column:
    """Compute a numerically stable log of ``sigmoid`` that stays finite for extreme logits."""
    logit_col = as_column(logit)
    return (logit_col - F.abs(logit_col)) / 2 - log1p(exp(-F.abs(logit_col)))
