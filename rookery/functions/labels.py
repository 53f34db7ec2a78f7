"""Expressions that map values to boolean flags and categories."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from rookery.functions import ColumnOrName, as_column


def flag(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def classify(cases: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching condition, or ``default`` if none match."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def cut(value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Bin a value into labeled, right-inclusive intervals. Return null if it is out of range."""
    value_col = as_column(value)
    bins = zip(labels, pairwise(edges), strict=True)
    return classify(
        {label: (value_col > low) & (value_col <= high) for label, (low, high) in bins}
    )


def standardize(text: ColumnOrName, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Map exact alias matches to their canonical name, leaving other values and nulls unchanged."""
    text_col = as_column(text)
    return coalesce(
        classify(
            {name: text_col.isin(*variants) for name, variants in aliases.items()}
        ),
        text_col,
    )
