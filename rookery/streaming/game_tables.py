"""Game tables updated incrementally from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rookery.operators.aggregates import last_per_key
from rookery.plans.registry.accounts import account_countries, with_white_country
from rookery.plans.star.feed import filter_invalid_deliveries, filter_valid_deliveries
from rookery.plans.star.schema import GAMES
from rookery.runtime import materialize
from rookery.sources.inputs import GAME_FEED
from rookery.streaming.runner import Stream


class ValidatedFeedStream(Stream):
    """Base stream that routes invalid deliveries to ``quarantine``, along with the rules they violate."""

    def quarantine_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each invalid delivery exactly once."""
        return (
            filter_invalid_deliveries(stream_df)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/quarantine")
        )

    def quarantine(self) -> DataFrame:
        """Read the deliveries quarantined so far."""
        schema = StructType([*GAME_FEED]).add("reason", "string")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/quarantine")


class VersionLogStream(ValidatedFeedStream):
    """Logs each distinct version of every game, dropping duplicates no matter how late they arrive.

    Deduplication runs in two stages to limit skew: first per salt, then globally. A frequently
    redelivered version therefore reaches its final task at most once per salt.
    """

    _SALTS = 1024
    _COLUMNS = (*GAMES.columns, "ended_at")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        salt = pmod("delivery_id", lit(self._SALTS)).alias("salt")
        salted_df = filter_valid_deliveries(stream_df).select(*self._COLUMNS, salt)
        versions = salted_df.dropDuplicates().drop("salt").dropDuplicates()
        return {
            "versions": versions.writeStream.format("parquet").option(
                "path", f"{self.folder}/versions"
            ),
            "quarantine": self.quarantine_writer(stream_df),
        }

    def result(self) -> DataFrame:
        schema = StructType([GAME_FEED[name] for name in self._COLUMNS])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/versions")


class CurrentGamesStream(ValidatedFeedStream):
    """Upserts the latest valid delivery of each game.

    The state store tracks each game's latest delivery, so a micro-batch writes only its own games
    without reading the rest of the table.
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        deliveries = filter_valid_deliveries(stream_df).select(
            *GAMES.columns, "delivery_id"
        )
        update_writer = last_per_key(
            deliveries, ["game_id"], "delivery_id"
        ).writeStream.outputMode("update")
        return {
            "games": update_writer.foreachBatch(
                lambda batch_df, _: self.table("games", "game_id").upsert(batch_df)
            ),
            "quarantine": self.quarantine_writer(stream_df),
        }

    def result(self) -> DataFrame:
        return self.table("games", "game_id").read()


class CountryEnrichmentStream(Stream):
    """Enriches every delivery, valid or not, with the White player's country and registration status."""

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame) -> None:
        super().__init__(spark, folder)
        self.registry = registry

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        countries = materialize(account_countries(self.registry))
        columns = ("delivery_id", "game_id", "white_id", "winner")

        # Unlike a stream-static join, a join inside foreachBatch can mitigate skew from very active players.
        def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
            enriched_df = with_white_country(batch_df, countries, ["delivery_id"])
            self.log("deliveries").append(
                enriched_df.select(*columns, "country", "registered"), batch_id
            )

        return {
            "deliveries": stream_df.select(*columns).writeStream.foreachBatch(
                enrich_batch
            )
        }

    def result(self) -> DataFrame:
        return self.log("deliveries").read()
