"""What the text of a CSV field means: missing, boolean, whole number, decimal or plain text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    lit,
    posexplode,
    split,
    when,
)
from pyspark.sql.types import BooleanType, DataType, IntegralType, LongType

from rookery.functions import ColumnOrName, as_column
from rookery.functions.labels import classify

# The spellings of a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

FIELD_KINDS = ("null", "boolean", "whole", "decimal", "text")

_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def null_if_missing(field: ColumnOrName) -> Column:
    """The field's text, or null if it spells a missing value."""
    # Unlike ``isin`` this compiles to a loop, which keeps a wide row's code small enough for the JIT compiler.
    is_missing = array_contains(
        split(lit(",".join(MISSING_TOKENS)), ","), as_column(field)
    )
    return when(~is_missing, as_column(field))


def try_strict_cast(text: ColumnOrName, data_type: DataType) -> Column:
    """The text as a value of the type, or null if it isn't one.

    This is stricter than a cast, which would take `` 7`` for a whole number and ``yes`` for a boolean.
    """
    value = as_column(text).try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return when(as_column(text).rlike(_BOOLEAN_PATTERN), value)
    if isinstance(data_type, IntegralType):
        return when(as_column(text).rlike(_INTEGER_PATTERN), value)
    return value


def classify_field(field: Column) -> Column:
    """The first of ``KINDS`` that fits the field."""
    return classify(
        {
            "null": null_if_missing(field).isNull(),
            "boolean": field.rlike(_BOOLEAN_PATTERN),
            "whole": try_strict_cast(field, LongType()).isNotNull(),
            "decimal": field.rlike(_DECIMAL_PATTERN),
        },
        default="text",
    )


def infer_types(fields: DataFrame) -> DataFrame:
    """For each text column, count its values by kind and name the narrowest type that holds them all.

    Every value is looked at, so one stray word deep in a file is enough to make a column ``string``.
    """
    cells = fields.select(
        posexplode(array(*map(as_column, fields.columns))).alias("position", "field")
    )
    counts = cells.groupBy(
        "position", classify_field(col("field")).alias("kind")
    ).count()
    columns = fields.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(fields.columns)).alias("position", "column_name")
    )
    tallies = [
        F.sum(when(col("kind") == kind, col("count")).otherwise(0)).alias(
            f"{kind}_values"
        )
        for kind in FIELD_KINDS
    ]
    _, boolean, whole, decimal, text = (
        col(f"{kind}_values") > 0 for kind in FIELD_KINDS
    )
    inferred = classify(
        {
            "string": text | (boolean & (whole | decimal)),
            "boolean": boolean,
            "bigint": whole & ~decimal,
        },
        default="double",
    )
    return (
        columns.join(counts, "position", "left")
        .groupBy((col("position") + 1).cast("bigint").alias("field_no"), "column_name")
        .agg(*tallies)
        .withColumn("inferred_type", inferred)
    )
