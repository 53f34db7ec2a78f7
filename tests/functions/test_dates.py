from datetime import date

import pytest
from pyspark.sql.functions import timestamp_micros

from rookery.functions.dates import (
    decade,
    month_label,
    parse_long_date,
    parse_year_month,
    utc_date,
)


def test_parse_long_date_ignores_case_and_padding(evaluate):
    expected = {
        "April 9, 2016": date(2016, 4, 9),
        "\xa0 MAY 07, 2021\t": date(2021, 5, 7),
        "february 29, 2016": date(2016, 2, 29),
        "December 31, 2013": date(2013, 12, 31),
    }
    assert evaluate(parse_long_date("x"), expected) == expected


def test_parse_long_date_returns_null_for_invalid_dates_and_formats(evaluate):
    invalid_dates = [
        "February 29, 2015",
        "April 31, 2016",
        "May 0, 2016",
        "Apr 9, 2016",
        "April  9, 2016",
        "April 9, 16",
    ]
    invalid_dates += ["Smarch 1, 2016", "2016-04-09", "", None]
    assert evaluate(parse_long_date("x"), invalid_dates) == dict.fromkeys(invalid_dates)


def test_parse_year_month_requires_exact_format(evaluate):
    invalid_dates = ["1986-13", "1986-1", "1986M01", "1986-01\n", "1986", None]
    expected = {"1986-01": date(1986, 1, 1), **dict.fromkeys(invalid_dates)}
    assert evaluate(parse_year_month("x"), expected) == expected


def test_decades_round_down(evaluate):
    expected = {1950: 1950, 1959: 1950, 2024: 2020, -1: -10, None: None}
    assert evaluate(decade("x"), expected, "bigint") == expected


def test_month_labels(evaluate):
    expected = {1: "Jan", 9: "Sep", 12: "Dec", 0: None, 13: None, None: None}
    assert evaluate(month_label("x"), expected, "bigint") == expected


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_utc_date_ignores_session_time_zone(evaluate, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399_999_999: date(1970, 1, 1),
        None: None,
    }
    assert evaluate(utc_date(timestamp_micros("x")), expected, "bigint") == expected
