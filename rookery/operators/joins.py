"""Skew-aware many-to-one joins."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, explode, lit, pmod, sequence

from rookery.functions import ColumnOrName
from rookery.operators.skew import NUM_SPLITS_COL, broadcast_left_join, find_hot_keys
from rookery.runtime import fits_broadcast

_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    *,
    spread_by: Sequence[ColumnOrName],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per value of the join key ``on``, handling key skew.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise hot keys, including null,
    are salted with a hash of the ``spread_by`` columns to spread them over several tasks, and only the
    lookup rows for those keys are replicated. See ``rookery.operators.skew`` for ``profile``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    hot_keys_df, _ = find_hot_keys(df if profile is None else profile, [on])
    if hot_keys_df is None:
        return df.join(lookup_df, on, how)
    num_splits = coalesce(NUM_SPLITS_COL, lit(1))
    salted_df = broadcast_left_join(df, hot_keys_df, [on]).withColumn(
        _SALT, pmod(F.hash(*spread_by), num_splits)
    )
    replicated_df = broadcast_left_join(lookup_df, hot_keys_df, [on]).withColumn(
        _SALT, explode(sequence(lit(0), num_splits - 1))
    )
    return (
        salted_df.drop(NUM_SPLITS_COL)
        .join(replicated_df.drop(NUM_SPLITS_COL), [on, _SALT], how)
        .drop(_SALT)
    )
