"""Parse CSV line by line, so a malformed line can be quarantined without affecting adjacent lines.

These functions take a batch or streaming DataFrame with the columns ``line_no`` and ``line``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rookery.functions import as_column
from rookery.functions.labels import classify
from rookery.sources.csv_fields import try_strict_cast, null_if_missing

SKIPPED = "skipped"
MALFORMED = "malformed"
LOADED = "loaded"

# Matches any complete fields followed by a quoted field that is still open at the end of the line.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'
)

# Matches a comma and the field after it. A regex carries no state between lines and has no limit on field count.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_FIELDS_COL = "_fields"


def split_lines(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Apply ``parse_lines``, treating every field as a string."""
    return parse_lines(lines, _build_string_schema(column_names))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add one typed column per field, the line's ``outcome`` and, if it is malformed, the ``reason``.

    Headers and empty lines are skipped. A line is malformed if it has an unclosed quote, the wrong number
    of fields, or a type mismatch. The parsed values are valid only when ``outcome`` is ``loaded``.
    """
    line = col("line")
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    # The explode blocks predicate pushdown, which would otherwise re-parse the line in each downstream filter.
    split_df = lines.withColumn(
        _FIELDS_COL, explode(array(transform(raw_fields, _unquote_field)))
    )
    string_df = split_df.withColumns(
        {
            name: null_if_missing(get(_FIELDS_COL, index))
            for index, name in enumerate(schema.names)
        }
    )

    typed_fields = {
        f"_typed_{field.name}": field
        for field in schema
        if field.dataType != StringType()
    }
    typed_df = string_df.withColumns(
        {
            typed_col: try_strict_cast(field.name, field.dataType)
            for typed_col, field in typed_fields.items()
        }
    )
    error_conditions = {
        "unclosed quote": line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN),
        f"not {len(schema)} fields": size(_FIELDS_COL) != len(schema),
    }
    for typed_col, field in typed_fields.items():
        cast_failed = as_column(field.name).isNotNull() & as_column(typed_col).isNull()
        error_conditions[f"{field.name} is not a {field.dataType.simpleString()}"] = (
            cast_failed
        )
    validated_df = typed_df.withColumns(
        {
            "reason": when(~_is_header_or_empty(), classify(error_conditions)),
            **{
                field.name: as_column(typed_col)
                for typed_col, field in typed_fields.items()
            },
        }
    )
    outcome = classify(
        {SKIPPED: _is_header_or_empty(), MALFORMED: col("reason").isNotNull()},
        default=LOADED,
    )
    return validated_df.withColumn("outcome", outcome).drop(_FIELDS_COL, *typed_fields)


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Fields not enclosed in quotes are unchanged."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _is_header_or_empty() -> Column:
    return (col("line_no") == 1) | (col("line") == "")


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])
