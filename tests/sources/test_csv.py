"""Tests for CSV reading, parsing and export. All malformed lines and edge-case values are synthetic."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException, SparkRuntimeException
from pyspark.sql.types import StructType

from rookery.runtime import Scratch
from rookery.sources.csv_files import (
    export_csv,
    get_export_row_count,
    preview_export,
    read_csv,
    read_export,
    list_superseded_exports,
)
from rookery.sources.csv_lines import parse_lines, split_lines
from rookery.sources.inputs import read_input
from rookery.sources.text_files import with_line_locations, number_lines
from tests.support.compare import assert_rows

SPECIAL_CHARS = " ,\"\\#\t'aé\U0001f600"


def text_strategy(alphabet: str):
    return st.text(alphabet, max_size=6)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            text_strategy(SPECIAL_CHARS + "\r\n"),
            st.none() | text_strategy(SPECIAL_CHARS + "\r\n"),
        ),
        min_size=60,
    )
)
@example([("", None), (None, ""), (None, None), ("NA", "null"), ("a\r\nb", "ends\r")])
@example([('"', '""'), ("x" * 70_000, "\\")])
def test_export_round_trips_all_values(spark, frame, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("export")
    assert_rows(export_csv(frame("a string, b string", rows), str(path)), rows)
    contents = [file.read_bytes().decode() for file in path.glob("*.csv")]
    stdlib_rows = [
        tuple(row)
        for text in contents
        for row in list(csv.reader(io.StringIO(text, newline="")))[1:]
    ]
    assert sorted(stdlib_rows) == sorted((a or "", b or "") for a, b in rows)


def test_export_preserves_sort_order_across_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": "false"})
    path = str(tmp_path / "with space")
    exported_df = export_csv(spark.range(40).repartition(3).orderBy("id"), path)
    files = sorted(Path(path).glob("*.csv"))
    assert len(files) > 1
    assert [
        int(line) for file in files for line in file.read_text().split()[1:]
    ] == list(range(40))
    assert preview_export(exported_df, 12) == [(n,) for n in range(12)]


def test_export_replaces_previous_export_only_on_success(spark, tmp_path):
    path = str(tmp_path / "numbers")
    export_csv(spark.range(3), path)
    with pytest.raises(PySparkException):
        export_csv(
            spark.range(99).selectExpr("if(id = 98, raise_error('stop'), id) AS id"),
            path,
        )
    assert (
        spark.read.csv(path, header=True).count()
        == get_export_row_count(spark, path)
        == 3
    )
    export_csv(spark.range(7, 9), path)
    assert_rows(spark.read.csv(path, header=True), [("7",), ("8",)])
    (superseded_path,) = list_superseded_exports(spark, path)
    assert_rows(read_export(spark, superseded_path), [(0,), (1,), (2,)])


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(3), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_read_csv_applies_declared_types_by_name_and_infers_the_rest(spark, tmp_path):
    lines = [
        "flag,code,whole,mixed,word,blank",
        'TRUE,007,+1,1,"a, ""b""",NA',
        "false,n/a,,2.5,3,",
    ]
    (tmp_path / "rows.csv").write_text("\n".join(lines))
    df = read_csv(spark, str(tmp_path), StructType.fromDDL("code string"))
    assert [dtype for _, dtype in df.dtypes] == [
        "boolean",
        "string",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert_rows(
        df, [(True, "007", 1, 1.0, 'a, "b"', None), (False, None, None, 2.5, "3", None)]
    )


def test_read_csv_fails_on_invalid_value_or_missing_column(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("turns\n12\n7.0\n")
    with pytest.raises(SparkRuntimeException, match="turns is not a bigint: 7.0"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("turns bigint")).collect()
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("winner string"))


def test_parse_lines_reports_reason_for_each_malformed_line(frame):
    reasons = {
        '"-5","TRUE","a,""b"""': None,
        "NA,,None": None,
        "9223372036854775807,false, padded ": None,
        "9223372036854775808,false,x": "id is not a bigint",
        " 7,false,x": "id is not a bigint",
        "7,yes,x": "rated is not a boolean",
        "7,true": "not 3 fields",
        "7,true,x,": "not 3 fields",
        " ": "not 3 fields",
        '7,true,"cut': "unclosed quote",
        '7,true,"cut""': "unclosed quote",
    }
    lines_df = frame(
        "line_no bigint, line string", enumerate(['id,rated,"header', "", *reasons], 1)
    )
    parsed_df = parse_lines(
        lines_df, StructType.fromDDL("id bigint, rated boolean, name string")
    )
    expected_outcomes = [
        (line, "malformed" if reason else "loaded", reason)
        for line, reason in reasons.items()
    ]
    expected_skipped = [('id,rated,"header', "skipped", None), ("", "skipped", None)]
    assert_rows(
        parsed_df.select("line", "outcome", "reason"),
        expected_skipped + expected_outcomes,
    )
    expected_values = [
        (-5, True, 'a,"b"'),
        (None, None, None),
        (2**63 - 1, False, " padded "),
    ]
    assert_rows(
        parsed_df.filter("outcome = 'loaded'").select("id", "rated", "name"),
        expected_values,
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.tuples(text_strategy(SPECIAL_CHARS + "\r"), st.booleans()),
            min_size=2,
            max_size=4,
        ),
        min_size=60,
    )
)
def test_split_lines_recovers_original_fields(frame, records):
    def encode_field(text: str, force_quotes: bool) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if force_quotes or set(text) & set('",')
            else text
        )

    lines = [",".join(encode_field(*field) for field in record) for record in records]
    split_df = split_lines(
        frame("line_no bigint, line string", enumerate(lines, 2)), ["a", "b", "c"]
    )
    expected = [
        (n, *(text or None for text, _ in record))
        for n, record in enumerate(records, 2)
        if len(record) == 3
    ]
    assert_rows(
        split_df.filter("outcome = 'loaded'").select("line_no", "a", "b", "c"), expected
    )


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.lists(st.text(max_size=12), min_size=40))
@example(["1,\uffff,2", "," * 30_000, '"' * 30_001, '"a""' * 20_000 + '"'])
def test_split_lines_parses_each_line_independently(frame, fuzzed_lines):
    lines = [
        line
        for fuzzed_line in fuzzed_lines
        for line in (fuzzed_line, '7,"a,\uffff",\x00')
    ]
    rows = split_lines(
        frame("line_no bigint, line string", enumerate(lines, 2)).coalesce(1),
        ["a", "b", "c"],
    ).collect()
    assert [row.line for row in rows] == lines
    assert {(row.a, row.b, row.c, row.outcome) for row in rows[1::2]} == {
        ("7", "a,\uffff", "\x00", "loaded")
    }


def test_lines_are_numbered_across_input_splits_and_files(
    spark, configure, at_any_size, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "a.csv": [f"line {n}" * (n % 4) for n in range(1, 60)],
        "b.csv": ["header", "", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    numbered_df = number_lines(
        with_line_locations(spark.read.text(str(tmp_path))), Scratch(spark)
    )
    assert_rows(
        numbered_df, [(line_id, *line) for line_id, line in enumerate(expected, 1)]
    )


def test_csv_input_allows_missing_and_extra_columns(spark, tmp_path):
    (tmp_path / "titles.csv").write_text(
        'show_id,title,votes\ns1,1917,3\ns2,"two\nlines",NA\n'
    )
    assert_rows(
        read_input(spark, str(tmp_path), "titles"),
        [("s1", "1917", 3), ("s2", "two\nlines", None)],
    )
