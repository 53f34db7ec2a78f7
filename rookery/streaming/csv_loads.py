"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rookery.plans.ingest.lines import build_load_report, parse_games
from rookery.runtime import Scratch
from rookery.sources.text_files import number_lines
from rookery.streaming.runner import Stream


class CsvIngestStream(Stream):
    """Appends parsed games and quarantined lines to ``game_lines``. The result is a load report per file.

    Lines from text files are numbered during ingestion, so their ``line_id`` restarts in each micro-batch.
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"game_lines": stream_df.writeStream.foreachBatch(self._load)}

    def result(self) -> DataFrame:
        loads = self.log("file_loads").read()
        return loads.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in loads.drop("file_name").columns)
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            numbered_df = (
                batch_df
                if "line_no" in batch_df.columns
                else number_lines(batch_df, scratch)
            )
            stored_df = self.log("game_lines", partition_by=["outcome"]).append(
                parse_games(numbered_df), batch_id
            )
        self.log("file_loads").append(build_load_report(stored_df), batch_id)
