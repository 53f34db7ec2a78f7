"""Streaming query runner. Each stream stores its tables and checkpoints in one folder and resumes from it."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rookery.runtime import configured
from rookery.sources.batch_logs import BatchLog
from rookery.sources.tables import PARQUET_LAYOUT, TableLayout, Table

# These streams never drop late rows, so state never expires. RocksDB keeps state off-heap, and changelog
# checkpointing makes checkpoint size scale with the batch rather than the state. Tracking row counts
# for progress reports would add a read before every write. Session config can override all three settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Stream(ABC):
    """Base class for streams that incrementally maintain a result in ``folder``, regardless of arrival order."""

    # Each state partition has its own state store. Defaults to the number of shuffle partitions.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream's writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from storage."""

    def table(self, name: str, key: str, layout: TableLayout = PARQUET_LAYOUT) -> Table:
        """Return one of the stream's tables that supports upserts by key."""
        return Table(self.spark, f"{self.folder}/{name}", layout, key)

    def log(self, name: str, partition_by: Sequence[str] = ()) -> BatchLog:
        """Return one of the stream's append-only tables."""
        return BatchLog(self.spark, f"{self.folder}/{name}", partition_by)

    def start(
        self, stream_df: DataFrame, **trigger: bool | str
    ) -> list[StreamingQuery]:
        """Start or resume the queries with the given trigger, such as ``processingTime="1 minute"``."""
        settings = {
            name: self.spark.conf.get(name, None) or value
            for name, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config on start, so the original settings can be restored immediately.
        with configured(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self.writers(stream_df).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()
