"""Deduplicate games from multiple sources, quarantining key conflicts instead of guessing which record is correct."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from rookery.functions.labels import classify
from rookery.operators.aggregates import union_all, value_counts, varies
from rookery.operators.constraints import conform_to_spec, enforce, report
from rookery.operators.joins import lookup_join
from rookery.plans.star.schema import GAMES
from rookery.runtime import Scratch, materialize, run_concurrently
from rookery.sources.tables import Table


def validate_and_store_games(
    sources: Mapping[str, DataFrame], output_dir: str, strict: bool = False
) -> DataFrame:
    """Write deduplicated games, quarantine conflicting or null-key records, and return a status per ``game_id``.

    With ``strict``, fail before writing any output if there are duplicate rows (``unique_rows``), conflicting
    records for an id (``key_conflicts``) or null ids.
    """
    records = union_all(
        [
            conform_to_spec(df, GAMES).withColumn("source", lit(name))
            for name, df in sources.items()
        ]
    )
    spark = records.sparkSession
    with Scratch(spark) as scratch:
        versions = scratch.write(value_counts(records, *GAMES.columns, name="copies"))
        if strict:
            enforce(_build_violation_report(versions))
        keyed_versions = versions.dropna(subset="game_id")
        classified = materialize(_classify_game_versions(keyed_versions))
        conflicts = scratch.write(
            classified.filter(col("versions") > 1).select(
                "game_id", "differing_columns"
            )
        )

        valid_games = lookup_join(
            keyed_versions,
            conflicts,
            "game_id",
            "left_anti",
            spread_by=list(GAMES.columns),
        ).drop("copies")
        # Exact duplicates match on every column, so only the input partition id can salt them.
        flagged = lookup_join(
            records,
            conflicts,
            "game_id",
            spread_by=[*GAMES.columns, spark_partition_id()],
        )
        conflict_reason = concat(lit("key_conflicts: "), "differing_columns")
        reason = when(isnull("game_id"), "not_null_game_id").otherwise(conflict_reason)
        rejected = (
            flagged.withColumn("reason", reason)
            .dropna(subset="reason")
            .drop("differing_columns")
        )
        outputs = {"screened_games": valid_games, "screen_quarantine": rejected}
        writes = [
            partial(Table(spark, f"{output_dir}/{name}").replace, df)
            for name, df in outputs.items()
        ]
        stored_games, _ = run_concurrently(spark, writes)
    stored_counts = value_counts(stored_games, "game_id", name="stored_rows")
    return classified.join(stored_counts, "game_id", "left").fillna(0, "stored_rows")


def _build_violation_report(versions: DataFrame) -> DataFrame:
    violations = {
        "unique_rows": F.sum(col("copies") - 1),
        "key_conflicts": count("game_id") - count_distinct("game_id"),
        "not_null_game_id": F.sum(when(isnull("game_id"), col("copies"))),
    }
    return report(versions, violations)


def _classify_game_versions(versions: DataFrame) -> DataFrame:
    row_count = F.sum("copies")
    version_count = count("*")

    def has_conflict(column: str) -> Column:
        return varies(column) | count(column).between(1, version_count - 1)

    differing_columns = concat_ws(
        ",",
        *(
            when(has_conflict(column), column)
            for column in GAMES.columns
            if column != GAMES.key
        ),
    )
    return versions.groupBy("game_id").agg(
        row_count.alias("row_count"),
        version_count.alias("versions"),
        (row_count - version_count).alias("duplicate_rows"),
        classify(
            {"single": row_count == 1, "copy": version_count == 1}, "conflict"
        ).alias("verdict"),
        when(version_count > 1, differing_columns).alias("differing_columns"),
    )
