"""Date expressions that are independent of the session time zone and time parser policy.

Strings are validated before parsing. Spark's lenient conversions throw and catch an exception for
each invalid value, which is a hundred times slower than converting a valid one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    get,
    last_day,
    lit,
    lower,
    make_date,
    map_from_arrays,
    regexp_extract_all,
    try_element_at,
    unix_seconds,
    when,
)

from rookery.functions import ColumnOrName, as_column
from rookery.functions.numbers import round_down

MONTH_NAMES = "January February March April May June July August September October November December".split()
SECONDS_PER_DAY = 86_400

_LONG_DATE = r"(?U)\A\s*+([A-Za-z]++) ([0-9]{1,2}), ([0-9]{4})\s*+\z"
_YEAR_MONTH = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def parse_long_date(text: ColumnOrName) -> Column:
    """Parse a date like ``April 9, 2016``, ignoring padding. Return null for other formats and invalid dates."""
    name, day, year = (
        get(regexp_extract_all(as_column(text), lit(_LONG_DATE), group), 0)
        for group in (1, 2, 3)
    )
    month_numbers = map_from_arrays(
        lit([month.lower() for month in MONTH_NAMES]), lit(list(range(1, 13)))
    )
    month_start = make_date(
        year.cast("int"), try_element_at(month_numbers, lower(name)), lit(1)
    )
    is_valid_day = day.cast("int").between(1, F.day(last_day(month_start)))
    return when(is_valid_day, date_add(month_start, day.cast("int") - 1))


def is_year_month(text: ColumnOrName) -> Column:
    """Check whether the string exactly matches the ``yyyy-MM`` format, e.g. ``1986-01``."""
    return as_column(text).rlike(_YEAR_MONTH)


def parse_year_month(text: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the string fails ``is_year_month``."""
    return when(is_year_month(text), as_column(text).try_cast("date"))


def decade(year: ColumnOrName) -> Column:
    """Round the year down to a multiple of ten."""
    return round_down(year, 10)


def month_label(month: ColumnOrName) -> Column:
    """Map months 1 to 12 to ``Jan`` to ``Dec``, and any other value to null."""
    return get(
        lit([name[:3] for name in MONTH_NAMES]), as_column(month).try_cast("int") - 1
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(as_column(timestamp)) / SECONDS_PER_DAY).cast("int")
    )
