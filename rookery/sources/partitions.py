"""Range and hash partitions derived from a column, enabling partition pruning for lookups on that column."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, xxhash64

ROWS_PER_PARTITION_SETTING = "spark.rookery.tables.rowsPerFolder"
DEFAULT_ROWS_PER_PARTITION = 4_000_000


@dataclass(frozen=True)
class PartitionSpec:
    """One partition level: ranges of ``size`` consecutive integers, or ``size`` hash buckets if ``hashed`` is set."""

    name: str
    column: str
    size: int
    hashed: bool = False

    def of(self, value: Column) -> Column:
        """Return the partition value for a source column value."""
        if self.hashed:
            return pmod(xxhash64(value), lit(self.size))
        return call_function("div", value, lit(self.size))


def get_rows_per_partition(spark: SparkSession) -> int:
    """Return the target row count per partition directory."""
    return int(
        spark.conf.get(ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION))
    )


def count_and_spacing(df: DataFrame, column: str) -> tuple[int, int]:
    """Return the non-null count of an integer column and the average gap between its values."""
    count, min_value, max_value = df.agg(
        F.count(column), F.min(column), F.max(column)
    ).first()
    return count, math.ceil((max_value - min_value + 1) / count) if count else 1


def plan_range_partition(
    column: str, rows_per_range: int, spacing: int
) -> PartitionSpec:
    """Build a partition spec with about ``rows_per_range`` rows per range, scaled by ``spacing`` for sparse values."""
    return PartitionSpec(
        f"{column}_range", column, min(rows_per_range * spacing, 2**63 - 1)
    )
