"""String parsing expressions."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    regexp_substr,
    split,
    split_part,
    substring_index,
    when,
)

from rookery.functions import ColumnOrName, as_column

_OUTER_WHITE_SPACE = r"(?U)\A\s+|(?<!\s)\s++\z"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(as_column(text), _OUTER_WHITE_SPACE, "")


def prefix_before(text: ColumnOrName, separator: str = ":") -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return substring_index(as_column(text), separator, 1)


def extract_number(text: ColumnOrName) -> Column:
    """Extract the first sequence of ASCII digits as a double, or null if there is none."""
    return regexp_substr(as_column(text), lit("[0-9]+")).cast("double")


def split_items(text: ColumnOrName, separator: str = ", ") -> Column:
    """Split a string on a literal separator, preserving empty and duplicate items."""
    return split(as_column(text), re.escape(separator), -1)


def is_number_list(text: ColumnOrName, separator: str, length: int) -> Column:
    """Check whether the string is ``length`` delimited integers of 1 to 9 digits, optionally space-padded."""
    return as_column(text).rlike(
        r"\A" + re.escape(separator).join([" *[0-9]{1,9} *"] * length) + r"\z"
    )


def split_numbers(text: ColumnOrName, separator: str, length: int) -> list[Column]:
    """Split a string like ``15+2`` into bigint columns. All are null if it fails ``is_number_list``."""
    parts = (
        split_part(as_column(text), lit(separator), lit(index + 1))
        for index in range(length)
    )
    return [
        when(is_number_list(text, separator, length), part.cast("bigint"))
        for part in parts
    ]
