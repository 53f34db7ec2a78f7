from pyspark.sql.functions import array, coalesce, col

from rookery.functions.text import (
    extract_number,
    is_number_list,
    prefix_before,
    split_items,
    split_numbers,
    strip,
)


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    expected = {
        " \t\xa0a  b\u2003\n": "a  b",
        "   ": "",
        "": "",
        "\u200ba": "\u200ba",
        None: None,
    }
    assert evaluate(strip("x"), expected) == expected


def test_strip_handles_long_internal_whitespace(evaluate):
    text = "a" + " " * 500_000 + "b"
    assert evaluate(strip("x") == col("x"), [text]) == {text: True}


def test_prefix_ends_at_first_separator(evaluate):
    expected = {"A: B: C": "A", "A": "A", ":B": "", None: None}
    assert evaluate(prefix_before("x"), expected) == expected


def test_extract_number_parses_first_ascii_digit_sequence(evaluate):
    expected = {
        "90 min": 90.0,
        "1 h 40 min": 1.0,
        "-2.5": 2.0,
        "9" * 30: 1e30,
        "٣ min": None,
        "n/a": None,
        None: None,
    }
    assert evaluate(extract_number("x"), expected) == expected


def test_split_items_keeps_empty_and_duplicate_entries(evaluate):
    expected = {
        "a, a": ["a", "a"],
        "a,b": ["a,b"],
        ", a, ": ["", "a", ""],
        "a,  b": ["a", " b"],
        None: None,
    }
    assert evaluate(split_items("x"), expected) == expected


def test_split_items_treats_separator_as_literal(evaluate):
    assert evaluate(split_items("x", "|"), ["ab|c"]) == {"ab|c": ["ab", "c"]}


def test_split_numbers_parses_well_formed_lists(evaluate):
    expected = {"15+2": [15, 2], " 05 + 3 ": [5, 3], "999999999+0": [999_999_999, 0]}
    assert evaluate(array(*split_numbers("x", "+", 2)), expected) == expected


def test_malformed_number_lists_fail_validation_and_parse_to_null(evaluate):
    malformed = [
        "15",
        "a+b",
        "10+5+1",
        "5+3\n",
        "5\t+3",
        "-5+3",
        "1234567890+0",
        "+",
        "",
    ]
    assert evaluate(is_number_list("x", "+", 2), malformed) == dict.fromkeys(
        malformed, False
    )
    assert evaluate(coalesce(*split_numbers("x", "+", 2)), malformed) == dict.fromkeys(
        malformed
    )
