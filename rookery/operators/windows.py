"""Exact window functions that handle skewed keys.

A standard window sends all rows of a key to one task. Here a hot key is split into blocks, which are
ranges of its order column. Each block is its own window partition, and its results are corrected with
a small summary of the other blocks. Other keys use a standard window in the same shuffle.
``profile`` is explained in ``rookery.operators.skew``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    lag,
    lit,
    rank,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rookery.functions.labels import flag
from rookery.operators.aggregates import top_per_group, value_counts
from rookery.operators.skew import (
    BLOCK_COL,
    NUM_SPLITS_COL,
    broadcast_left_join,
    find_hot_keys,
    with_range_blocks,
)
from rookery.runtime import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Row roles within a block, in sort order: carry-in row, lookback rows, then the block's own rows.
_ROLE_COL = "_role"
_BALANCE, _BORROWED, _OWN = range(3)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """For each count column, add ``<col>_before``, its sum over the key's preceding rows, and ``<col>_total``.

    ``order_col`` must be unique within a key.
    """
    blocked_df = with_range_blocks(df, keys, order_col, profile)
    block_window = Window.partitionBy(*keys, BLOCK_COL).orderBy(order_col)
    frames = {
        "before": block_window.rowsBetween(*_PRECEDING_FRAME),
        "total": block_window.rowsBetween(*_UNBOUNDED_FRAME),
    }
    block_sums = {
        f"{column}_{scope}": F.sum(column).over(frame)
        for column in count_cols
        for scope, frame in frames.items()
    }
    offsets_df = _compute_block_offsets(
        blocked_df.filter(col(NUM_SPLITS_COL).isNotNull()), keys, count_cols
    )
    joined_df = broadcast_left_join(
        blocked_df.withColumns(block_sums), offsets_df, [*keys, BLOCK_COL]
    )
    adjusted_sums = {
        name: zeroifnull(name) + zeroifnull(f"_outside_{name}") for name in block_sums
    }
    return joined_df.withColumns(adjusted_sums).select(*df.columns, *block_sums)


def count_within(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    name: str = "count",
    *,
    profile: DataFrame | None = None,
    sample_order: str | None = None,
) -> DataFrame:
    """Deduplicate rows and add each key's distinct row count. Rows with the same id must be exact duplicates.

    Counting needs no ordering. To reuse the sample of another window over ``profile``, pass its order
    column as ``sample_order``.
    """
    profile = df if profile is None else profile
    order_col = sample_order or id_col
    hot_df, non_hot_df = _split_off_hot_keys(df, keys, order_col, profile)
    if find_hot_keys(profile, keys, order_col)[0] is not None:
        # These rows are both counted and returned. With any downstream filter, Spark would compute and shuffle them twice.
        hot_df = materialize(hot_df)
    key_window = Window.partitionBy(*keys)
    counted_df = _deduplicate_in_window(
        non_hot_df, key_window.orderBy(id_col)
    ).withColumn(name, count("*").over(key_window))
    return counted_df.union(
        broadcast_left_join(hot_df, value_counts(hot_df, *keys, name=name), keys)
    ).select(*df.columns, name)


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    name: str = "rank",
    *,
    descending: bool = False,
    sort: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate rows and rank them within each key. Ties share a rank and leave a gap, and null is the lowest value.

    With ``sort``, the same shuffle also sorts the result globally by key, rank and the remaining columns.
    """
    hot_df, non_hot_df = _split_off_hot_keys(df, keys, order_col, profile)
    other_cols = [column for column in df.columns if column not in (*keys, order_col)]
    # All rows in an odd-numbered block tie, so each can be ranked independently in any task.
    partition_exprs = {
        "_block_place": -col(BLOCK_COL) if descending else col(BLOCK_COL),
        **{
            f"_tied_{column}": when(col(BLOCK_COL) % 2 != 0, col(column))
            for column in other_cols
        },
    }
    combined_df = hot_df.union(non_hot_df).withColumns(partition_exprs)
    if sort:
        combined_df = combined_df.repartitionByRange(*keys, *partition_exprs)

    block_window = Window.partitionBy(*keys, *partition_exprs)
    sort_order = desc(order_col) if descending else asc(order_col)
    deduped_df = _deduplicate_in_window(
        combined_df, block_window.orderBy(sort_order, *other_cols)
    )
    offsets_df = _compute_block_offsets(
        hot_df.withColumn(name, lit(1)), keys, [name], descending
    )
    ranked_df = broadcast_left_join(
        deduped_df.withColumn(name, rank().over(block_window.orderBy(sort_order))),
        offsets_df,
        [*keys, BLOCK_COL],
    )
    ranked_df = ranked_df.select(
        *df.columns, (col(name) + zeroifnull(f"_outside_{name}_before")).alias(name)
    )
    return (
        ranked_df.sortWithinPartitions(*keys, name, *other_cols) if sort else ranked_df
    )


def series_stats(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    *,
    size: int = 1,
    min_values: int | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Compute window statistics of ``value_col`` over each key's ordered rows.

    Rows with the same key and order values must be exact duplicates, and are deduplicated.
    Adds the following columns; Spark prunes those that aren't selected downstream.

    * ``position``: the row's zero-based index in its series; ``series_length``: the series' row count.
    * ``previous``: the previous row's value.
    * ``rolling_mean``: the mean over this row and the preceding ``size - 1``, null unless they
      contain at least ``min_values`` non-null values (by default ``size``).
    * ``expanding_mean``: the mean of all values up to and including this row.
    * ``is_peak``: true for the first row with the series' maximum value.
    """
    value = col(value_col)
    agg_inputs = {
        _ROLE_COL: lit(_OWN),
        "_rows": lit(1),
        "_values": value.isNotNull().cast("int"),
        "_sum": value.cast("double"),
        "_highest": value,
        "_series_rows": lit(1),
        "_series_highest": value,
    }
    hot_df, non_hot_df = (
        split_df.withColumns(agg_inputs)
        for split_df in _split_off_hot_keys(df, keys, order_cols[0], profile)
    )
    combined_df = (
        hot_df.union(non_hot_df)
        .unionByName(_build_carry_in_rows(hot_df, keys), allowMissingColumns=True)
        .unionByName(
            _build_lookback_rows(hot_df, keys, order_cols, value_col, max(size - 1, 1)),
            allowMissingColumns=True,
        )
    )

    block_window = Window.partitionBy(*keys, BLOCK_COL).orderBy(_ROLE_COL, *order_cols)
    rolling, preceding, cumulative, unbounded = (
        block_window.rowsBetween(*frame)
        for frame in (
            (1 - size, 0),
            _PRECEDING_FRAME,
            _CUMULATIVE_FRAME,
            _UNBOUNDED_FRAME,
        )
    )
    has_min_values = count(value).over(rolling) >= (
        size if min_values is None else min_values
    )
    is_max = flag(value == F.max("_series_highest").over(unbounded))
    stat_exprs = {
        "position": F.sum("_rows").over(cumulative) - 1,
        "series_length": F.sum("_series_rows").over(unbounded),
        "previous": lag(value).over(block_window),
        "rolling_mean": when(has_min_values, avg(value).over(rolling)),
        "expanding_mean": try_divide(
            F.sum("_sum").over(cumulative), F.sum("_values").over(cumulative)
        ),
        "is_peak": is_max & ~value.eqNullSafe(F.max("_highest").over(preceding)),
    }
    stats_df = _deduplicate_in_window(combined_df, block_window).withColumns(stat_exprs)
    return stats_df.filter(col(_ROLE_COL) == _OWN).select(*df.columns, *stat_exprs)


def _split_off_hot_keys(
    df: DataFrame, keys: Sequence[str], order_col: str, profile: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split the input into deduplicated hot-key rows, assigned to blocks, and all other rows.

    The other rows aren't deduplicated yet. Their keys are too small to overload a task, so the
    window's own sort can find their duplicates, which saves a shuffle.
    """
    blocked_df = with_range_blocks(df, keys, order_col, profile)
    is_hot = col(NUM_SPLITS_COL).isNotNull()
    return blocked_df.filter(is_hot).distinct(), blocked_df.filter(~is_hot).withColumn(
        BLOCK_COL, lit(None).cast("int")
    )


def _deduplicate_in_window(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep one row from each group of ties in the window's ordering."""
    is_duplicate = row_number().over(window) > rank().over(window)
    return (
        df.withColumn("_is_copy", is_duplicate)
        .filter(~col("_is_copy"))
        .drop("_is_copy")
    )


def _compute_block_offsets(
    hot_df: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """For each block, sum each count column over the key's preceding blocks and over all its other blocks."""
    block_sums_df = hot_df.groupBy(*keys, BLOCK_COL).agg(
        *(F.sum(column).alias(column) for column in count_cols)
    )
    key_window = Window.partitionBy(*keys).orderBy(
        desc(BLOCK_COL) if descending else asc(BLOCK_COL)
    )
    preceding = key_window.rowsBetween(*_PRECEDING_FRAME)
    unbounded = key_window.rowsBetween(*_UNBOUNDED_FRAME)
    return block_sums_df.select(
        *keys,
        BLOCK_COL,
        *(
            F.sum(column).over(preceding).alias(f"_outside_{column}_before")
            for column in count_cols
        ),
        *(
            (F.sum(column).over(unbounded) - col(column)).alias(
                f"_outside_{column}_total"
            )
            for column in count_cols
        ),
    )


def _build_carry_in_rows(hot_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one row per block that summarizes the key's other blocks for the running aggregates."""
    sum_cols = ("_rows", "_values", "_sum")
    block_stats_df = hot_df.groupBy(*keys, BLOCK_COL).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("_highest").alias("_highest"),
    )
    key_window = Window.partitionBy(*keys).orderBy(BLOCK_COL)
    preceding = key_window.rowsBetween(*_PRECEDING_FRAME)
    unbounded = key_window.rowsBetween(*_UNBOUNDED_FRAME)
    return block_stats_df.select(
        *keys,
        BLOCK_COL,
        lit(_BALANCE).alias(_ROLE_COL),
        (F.sum("_rows").over(unbounded) - col("_rows")).alias("_series_rows"),
        F.max("_highest").over(unbounded).alias("_series_highest"),
        F.max("_highest").over(preceding).alias("_highest"),
        *(F.sum(name).over(preceding).alias(name) for name in sum_cols),
    )


def _build_lookback_rows(
    hot_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    num_rows: int,
) -> DataFrame:
    """Return the ``num_rows`` rows immediately preceding each block, even if they span several blocks."""
    block_tails_df = top_per_group(
        hot_df, [*keys, BLOCK_COL], *map(desc, order_cols), k=num_rows
    )
    key_window = Window.partitionBy(*keys).orderBy(*order_cols)
    preceding_rows = collect_list(
        struct(*dict.fromkeys([*order_cols, value_col]))
    ).over(key_window.rowsBetween(-num_rows, -1))
    lookback_df = block_tails_df.select(
        *keys,
        BLOCK_COL,
        preceding_rows.alias("_before"),
        lag(BLOCK_COL).over(key_window).alias("_block_before"),
    )
    block_starts_df = lookback_df.filter(col("_block_before") != col(BLOCK_COL))
    return block_starts_df.select(
        *keys, BLOCK_COL, lit(_BORROWED).alias(_ROLE_COL), inline("_before")
    )
