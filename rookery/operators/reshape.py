"""Reshaping between long and wide formats."""

from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit
from pyspark.sql.types import ArrayType

from rookery.functions import ColumnOrName, as_column
from rookery.operators.aggregates import stack


def build_pivot_column_names(
    labels: Iterable[Hashable], reserved: Iterable[str] = ()
) -> dict[Hashable, str]:
    """Map labels to unique column names. Spark ignores case, so ``white`` after ``White`` becomes ``white (2)``."""
    used = {name.lower() for name in reserved}
    column_names = {}
    for label in labels:
        candidate, suffix = str(label), 1
        while not candidate or candidate.lower() in used:
            suffix += 1
            candidate = f"{label} ({suffix})"
        used.add(candidate.lower())
        column_names[label] = candidate
    return column_names


def collect_pivot_column_names(
    df: DataFrame, column: str, reserved: Iterable[str] = ()
) -> dict[Hashable, str]:
    """Map a column's sorted, distinct non-null values to column names. They must fit in the wide schema anyway."""
    labels = df.select(column).dropna().distinct().orderBy(column).collect()
    return build_pivot_column_names((label for (label,) in labels), reserved)


def pivot(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    column_names: Mapping[Hashable, str] | None = None,
) -> DataFrame:
    """Pivot one row per index and label into one column per label. Missing combinations are null."""
    if column_names is None:
        column_names = collect_pivot_column_names(df, column, index)
    if not column_names:
        return df.select(*index).distinct()
    return (
        df.groupBy(*index)
        .pivot(column, list(column_names))
        .agg(F.max(value))
        .toDF(*index, *column_names.values())
    )


def add_missing_combinations(
    df: DataFrame, index: Sequence[str], column: str, labels: Iterable[Hashable]
) -> DataFrame:
    """Return a row for every index and label, with nulls where missing, like ``pivot`` followed by ``melt``."""
    label_array = lit(list(labels)).cast(ArrayType(df.schema[column].dataType))
    return (
        df.select(*index)
        .distinct()
        .withColumn(column, explode(label_array))
        .join(df, [*index, column], "left")
    )


def melt(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    column_names: Mapping[Hashable, str],
) -> DataFrame:
    """Unpivot to one row per index and label, including null values. The inverse of ``pivot``."""
    return df.select(
        *index,
        stack(
            *({column: lit(label), value: name} for label, name in column_names.items())
        ),
    )


def crosstab(
    df: DataFrame,
    index: str,
    column: ColumnOrName,
    column_names: Mapping[Hashable, str],
    others: str | None = None,
) -> DataFrame:
    """Count rows per index and label, with 0 for an empty cell. Null indexes and labels are ignored.

    Labels missing from ``column_names`` are counted under ``others`` if it is given, and ignored otherwise.
    """
    label = as_column(column)
    counts = [
        count_if(label == known_label).alias(name)
        for known_label, name in column_names.items()
    ]
    if others:
        counts.append(count_if(~label.isin(*column_names)).alias(others))
    is_included = label.isNotNull() if others else label.isin(*column_names)
    return df.filter(col(index).isNotNull() & is_included).groupBy(index).agg(*counts)
