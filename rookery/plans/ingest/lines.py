"""Parsing, storage and load reporting for CSV export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from rookery.sources.csv_lines import LOADED, MALFORMED, SKIPPED, parse_lines
from rookery.sources.inputs import GAMES_RAW
from rookery.sources.tables import TableLayout, Table

LINE_COLUMNS = ("line_id", "file_name", "line_no")


def open_lines_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of typed games (``outcome=loaded``) and quarantined lines (``outcome=malformed``).

    As partitions of one table, both are written from a single parse and published together.
    """
    return Table(
        spark, f"{output_dir}/game_lines", TableLayout(partition_by=["outcome"])
    )


def parse_games(lines: DataFrame) -> DataFrame:
    """Parse each line and tag its outcome. Loaded lines get typed values; malformed lines get raw text and a reason."""
    malformed_line = when(col("outcome") == MALFORMED, col("line")).alias("line")
    return parse_lines(lines, GAMES_RAW).select(
        *LINE_COLUMNS, *GAMES_RAW.names, malformed_line, "reason", "outcome"
    )


def select_loaded_games(parsed: DataFrame) -> DataFrame:
    """Return the well-formed lines as typed game records."""
    return parsed.filter(col("outcome") == LOADED).select(
        *LINE_COLUMNS, *GAMES_RAW.names
    )


def select_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their source location, rejection reason and raw text."""
    return parsed.filter(col("outcome") == MALFORMED).select(
        *LINE_COLUMNS, "reason", "line"
    )


def build_load_report(parsed: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, and sum the loaded turns as a control total."""
    return parsed.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in (SKIPPED, MALFORMED, LOADED)
        ),
        zeroifnull(F.sum(when(col("outcome") == LOADED, col("turns")))).alias(
            "loaded_turns"
        ),
    )
