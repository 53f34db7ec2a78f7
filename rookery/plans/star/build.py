"""End-to-end pipeline from CSV lines to a validated star schema, query results and exports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, zeroifnull

from rookery.operators.aggregates import first_per_key, union_all
from rookery.operators.constraints import violating_rows
from rookery.plans.games import model
from rookery.plans.ingest.lines import (
    LINE_COLUMNS,
    open_lines_table,
    select_loaded_games,
    parse_games,
    select_quarantined_lines,
)
from rookery.plans.star.exports import export_star
from rookery.plans.star.load import store_star
from rookery.plans.star.questions import get_standard_queries
from rookery.plans.star.schema import open_star
from rookery.runtime import Scratch, run_concurrently
from rookery.sources.tables import Table


def build_from_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Build all outputs under ``output_dir``, and return row counts and control totals for the main ones.

    Games are deduplicated by keeping the first valid line per ``game_id``. Each step fully
    overwrites its output, so an interrupted run is safe to retry.
    """
    spark = lines.sparkSession
    parsed = open_lines_table(spark, output_dir).replace(parse_games(lines))
    valid = model.valid_rows(select_loaded_games(parsed))
    star = open_star(spark, output_dir)

    def write_table(name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        return Table(spark, f"{output_dir}/{name}").replace(build_df())

    with Scratch(spark) as scratch:
        deduped = scratch.write(
            first_per_key(
                valid.select("line_id", *model.REQUIRED_COLUMNS), ["game_id"], "line_id"
            )
        )
        write_quarantine = partial(
            write_table, "quarantine", partial(_select_rejected_lines, parsed, deduped)
        )
        _, quarantine = run_concurrently(
            spark,
            [partial(store_star, star, deduped, has_copies=False), write_quarantine],
        )

    games = star.read("games")
    openings = star.read("openings")
    query_tasks = [
        partial(write_table, f"answers/{name}", query)
        for name, query in get_standard_queries(star).items()
    ]
    exported, *_ = run_concurrently(spark, [partial(export_star, star), *query_tasks])
    return _control_totals(
        players=star.read("players").select("last_rating"),
        openings=openings.select(length("opening_fullname")),
        games=games.select("turns"),
        game_ranks=exported["game_ranks"].select("turn_rank"),
        features=exported["features"].select("white_experience"),
        quarantine=quarantine.select("line_no"),
    )


def _control_totals(**outputs: DataFrame) -> DataFrame:
    """Return the name, row count and column sum of each single-column DataFrame."""
    totals = [
        count("*").alias("row_count"),
        zeroifnull(F.sum("figure")).alias("control_total"),
    ]
    return union_all(
        [
            df.toDF("figure").agg(lit(name).alias("output_name"), *totals)
            for name, df in outputs.items()
        ]
    )


def _select_rejected_lines(parsed: DataFrame, kept: DataFrame) -> DataFrame:
    """Return malformed, invalid and duplicate lines with their rejection reason."""
    loaded = select_loaded_games(parsed)
    duplicates = model.valid_rows(loaded).join(kept, "line_id", "left_anti")
    flagged_duplicates = duplicates.withColumn("reason", lit("repeated game_id"))
    rejected = (
        select_quarantined_lines(parsed),
        violating_rows(loaded, model.validity_rules()),
        flagged_duplicates,
    )
    return union_all([df.select(*LINE_COLUMNS, "reason") for df in rejected])
