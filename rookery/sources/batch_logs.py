"""Append-only tables for streaming, with one directory per micro-batch and no separate commit log."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rookery import filesystem


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table stored in Hive-style ``batch=<number>`` partition directories.

    Each batch is written to a hidden staging path and renamed once complete. The cost of an append is therefore
    independent of the number of earlier batches, and replaying a batch after a restart is idempotent.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it already exists, and return its stored rows."""
        if not filesystem.exists(self.spark, self._schema_path):
            filesystem.create_text(self.spark, self._schema_path, df.schema.json())
        batch_path = f"{self.path}/batch={batch_id}"
        if not filesystem.exists(self.spark, batch_path):
            staging_path = filesystem.make_staging_path(batch_path)
            df.write.partitionBy(*self.partition_by).parquet(staging_path)
            filesystem.rename(self.spark, staging_path, batch_path)
        return self._scan(batch_path)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._scan(self.path).drop("batch")

    @property
    def _schema_path(self) -> str:
        return f"{self.path}/_schema.json"

    def _scan(self, path: str) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(filesystem.read_text(self.spark, self._schema_path))
        )
        return self.spark.read.schema(schema).parquet(path)
