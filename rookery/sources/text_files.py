"""Line numbering for text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from rookery.operators.joins import lookup_join
from rookery.operators.windows import running_totals
from rookery.runtime import Scratch


def with_line_locations(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a batch or streaming text source with its ``file_name`` and input ``split``."""
    return text_df.select(
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        "_metadata.file_name",
        col("value").alias("line"),
    )


def number_lines(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Number the output of ``with_line_locations``, returning ``line_id``, ``file_name``, ``line_no`` and ``line``.

    Numbering starts at 1, and ``line_id`` continues across files in path order. Large files are still read
    in parallel: each split numbers its own lines, offset by the line count of the preceding splits.
    """
    lines = scratch.write(df.withColumn("counter", monotonically_increasing_id()))
    splits = lines.groupBy("split").agg(
        F.min("counter").alias("first"), count("*").alias("lines")
    )
    splits = scratch.write(
        splits.withColumns({"file": col("split.file_path"), "file_lines": col("lines")})
    )
    global_offsets = running_totals(splits, [], "split", ["lines"])
    offsets = scratch.write(
        running_totals(
            global_offsets, ["file"], "split", ["file_lines"], profile=splits
        )
    )
    split_line_no = col("counter") - col("first") + 1
    return lookup_join(lines, offsets, "split", "inner", spread_by=["counter"]).select(
        (col("lines_before") + split_line_no).alias("line_id"),
        "file_name",
        (col("file_lines_before") + split_line_no).alias("line_no"),
        "line",
    )
