"""Ordered, all-or-nothing conflict resolution: each claimant acquires either all of its items or none.

This models appending batches sequentially under a primary key constraint, where each batch is a
claimant and the keys of its rows are the items.
"""

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from rookery.operators.aggregates import union_all
from rookery.operators.joins import lookup_join
from rookery.operators.skew import BLOCK_COL, with_range_blocks
from rookery.runtime import Scratch

# Conflicts still unresolved after this many passes form long dependency chains.
_PLAIN_PASSES = 2


def find_rejected_claimants(
    claims_df: DataFrame, claimant_col: str, item_col: str
) -> DataFrame:
    """Return a single-column DataFrame of the claimants rejected when claims are processed in order.

    A claimant is rejected if an earlier accepted claimant holds one of its items. Rejected claimants
    acquire nothing, so they don't block others. Each pass accepts the claimants that are earliest on
    all their items and rejects those that conflict with them; only unresolved conflicts carry over.
    Once a pass fails to halve them, the rest is treated as one long chain and resolved range by range.
    """
    scratch = Scratch(claims_df.sparkSession)
    renamed_df = claims_df.select(
        col(claimant_col).alias("claimant"), col(item_col).alias("item")
    )
    conflicts_df = scratch.write(_find_conflicting_claims(renamed_df))
    rejected_dfs = []
    conflict_count = conflicts_df.count()
    while conflict_count:
        accepted_df = _find_unblocked_claimants(conflicts_df)
        if len(rejected_dfs) >= _PLAIN_PASSES:
            accepted_df = accepted_df.union(
                _resolve_conflict_chains(conflicts_df)
            ).distinct()
        rejected_dfs.append(
            scratch.write(_find_conflicting_claimants(conflicts_df, accepted_df))
        )
        remaining_df = lookup_join(
            conflicts_df.drop("first"),
            rejected_dfs[-1],
            "claimant",
            "left_anti",
            spread_by=["item"],
        )
        unresolved_df = scratch.write(_find_conflicting_claims(remaining_df))
        scratch.release(conflicts_df)
        conflicts_df, conflict_count, previous_count = (
            unresolved_df,
            unresolved_df.count(),
            conflict_count,
        )
        if len(rejected_dfs) > _PLAIN_PASSES and 2 * conflict_count > previous_count:
            rejected_dfs.append(_find_rejected_sequentially(conflicts_df, scratch))
            break
    scratch.release(conflicts_df)
    empty_df = renamed_df.select("claimant").where(lit(False))
    return union_all([empty_df, *rejected_dfs]).toDF(claimant_col)


def _find_conflicting_claims(claims_df: DataFrame) -> DataFrame:
    """Return the claims on items with multiple claimants, with the item's earliest claimant in ``first``."""
    bounds_df = claims_df.groupBy("item").agg(
        F.min("claimant").alias("first"), F.max("claimant").alias("last")
    )
    contested_items_df = bounds_df.where(col("first") != col("last")).drop("last")
    return lookup_join(
        claims_df, contested_items_df, "item", "inner", spread_by=["claimant"]
    )


def _find_unblocked_claimants(conflicts_df: DataFrame) -> DataFrame:
    earliest_df = conflicts_df.groupBy("claimant").agg(F.min("first").alias("first"))
    return earliest_df.where(col("claimant") == col("first")).select("claimant")


def _find_conflicting_claimants(
    conflicts_df: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    """Return the claimants that claim an item acquired by a different, accepted claimant."""
    accepted_claims_df = lookup_join(
        conflicts_df, accepted_df, "claimant", "left_semi", spread_by=["item"]
    )
    owners_df = accepted_claims_df.select("item", col("claimant").alias("owner"))
    with_owner_df = lookup_join(
        conflicts_df, owners_df, "item", "inner", spread_by=["claimant"]
    )
    return (
        with_owner_df.where(col("claimant") != col("owner"))
        .select("claimant")
        .distinct()
    )


def _resolve_conflict_chains(conflicts_df: DataFrame) -> DataFrame:
    """Find accepted claimants by scanning each range in order, resolving a chain in one pass instead of one per link.

    Claimants that depend on one before their range stay unresolved. Claimants too large for a range
    get their own odd-numbered block and are left to the regular passes.
    """
    blocks_df = with_range_blocks(conflicts_df, [], "claimant")
    # Use explode to drop rows: unlike a filter, it isn't pushed down into the block lookup.
    range_array = when(coalesce(col(BLOCK_COL), lit(0)) % 2 == 0, array(BLOCK_COL))
    ranges_df = blocks_df.select(
        "claimant", "item", "first", explode(range_array).alias("range")
    )
    return _resolve_ranges(ranges_df.groupBy("range"), conflicts_df)


def _resolve_ranges(claims_by_range: GroupedData, conflicts_df: DataFrame) -> DataFrame:
    def find_accepted_claimants(claims_pdf: pd.DataFrame) -> pd.DataFrame:
        unresolved_items = set(
            claims_pdf.loc[claims_pdf["first"] < claims_pdf["claimant"].min(), "item"]
        )
        acquired_items, accepted = set(), []
        for claimant, items in claims_pdf.groupby("claimant")["item"].agg(list).items():
            if not acquired_items.isdisjoint(items):
                continue
            if unresolved_items.isdisjoint(items):
                acquired_items.update(items)
                accepted.append(claimant)
            else:
                unresolved_items.update(items)
        return pd.DataFrame(
            {"claimant": pd.Series(accepted, dtype=claims_pdf["claimant"].dtype)}
        )

    return claims_by_range.applyInPandas(
        find_accepted_claimants, conflicts_df.select("claimant").schema
    )


def _find_rejected_sequentially(conflicts_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Find rejected claimants one range at a time, carrying forward only the acquired items that later ranges claim."""
    last_claimants_df = conflicts_df.groupBy("item").agg(
        F.max("claimant").alias("last")
    )
    blocks_df = with_range_blocks(
        lookup_join(conflicts_df, last_claimants_df, "item", spread_by=["claimant"]),
        [],
        "claimant",
        profile=conflicts_df,
    )
    with Scratch(conflicts_df.sparkSession) as loop_scratch:
        sorted_df = loop_scratch.write(
            blocks_df.fillna(0, BLOCK_COL).orderBy(BLOCK_COL, "item")
        )
        acquired_df, rejected_dfs = sorted_df.select("item", "last").limit(0), []
        for block, max_claimant in (
            sorted_df.groupBy(BLOCK_COL)
            .agg(F.max("claimant"))
            .orderBy(BLOCK_COL)
            .collect()
        ):
            claims_df = sorted_df.where(col(BLOCK_COL) == block)
            ineligible_df = (
                claims_df.join(acquired_df, "item", "left_semi")
                .select("claimant")
                .distinct()
            )
            accepted_df = claims_df.join(ineligible_df, "claimant", "left_anti")
            if block % 2 == 0:
                # All earlier claimants are already resolved, so this range can be resolved completely.
                grouped_claims = accepted_df.withColumn(
                    "first", col("claimant")
                ).groupBy(BLOCK_COL)
                accepted_df = claims_df.join(
                    _resolve_ranges(grouped_claims, claims_df), "claimant"
                )
            rejected_dfs.append(
                loop_scratch.write(
                    claims_df.select("claimant").subtract(
                        accepted_df.select("claimant")
                    )
                )
            )
            newly_acquired_df = claims_df.join(
                rejected_dfs[-1], "claimant", "left_anti"
            ).select("item", "last")
            acquired_df = loop_scratch.write(
                acquired_df.union(newly_acquired_df).where(col("last") > max_claimant)
            )
        return scratch.write(union_all(rejected_dfs))
