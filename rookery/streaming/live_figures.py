"""Streaming metrics over the live game feed, updated as late games and corrections arrive."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    inline,
    lag,
    row_number,
    size,
    struct,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from rookery.functions.dates import utc_date
from rookery.operators.aggregates import last_per_key, top_per_group
from rookery.operators.constraints import violates_any
from rookery.plans.games.model import BLACK, DRAW, WHITE, is_suspicious, won_by
from rookery.plans.players.careers import FORM_WINDOW_SIZE
from rookery.plans.star.feed import filter_valid_deliveries
from rookery.plans.star.schema import GAMES
from rookery.runtime import Scratch
from rookery.sources.partitions import (
    PartitionSpec,
    count_and_spacing,
    get_rows_per_partition,
    plan_range_partition,
)
from rookery.sources.tables import TableLayout
from rookery.streaming.runner import Stream


class FeedMonitorStream(Stream):
    """Count total, invalid, suspicious (very short) and late (over an hour) deliveries per UTC arrival hour."""

    # The state holds one row per hour regardless of feed volume.
    state_partitions = 4

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = unix_micros("received_at") - unix_micros("ended_at") > 3_600_000_000
        hourly_df = stream_df.groupBy(
            window("received_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            count("*").alias("deliveries"),
            count_if(violates_any(GAMES.row_rules())).alias("invalid"),
            count_if(is_suspicious()).alias("suspicious"),
            count_if(is_late).alias("late"),
        )
        writer = hourly_df.writeStream.outputMode("update")
        return {
            "hours": writer.foreachBatch(
                lambda batch_df, _: self.table("hours", "hour_start").upsert(batch_df)
            )
        }

    def result(self) -> DataFrame:
        return self.table("hours", "hour_start").read()


class DailyOutcomesStream(Stream):
    """Aggregate outcomes and average game length by UTC end date, using each game's latest valid delivery.

    ``counted_games`` stores each game's contribution so that a correction can retract it. The table is
    range-partitioned by game ID, and each micro-batch reads only the partitions that contain its games.
    """

    _COUNTS = {"white_wins": WHITE, "black_wins": BLACK, "draws": DRAW}

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        deliveries_df = filter_valid_deliveries(stream_df).select(
            "game_id",
            "delivery_id",
            utc_date("ended_at").alias("game_day"),
            "winner",
            "turns",
        )
        return {"days": deliveries_df.writeStream.foreachBatch(self._revise)}

    def result(self) -> DataFrame:
        game_count = sum(col(name) for name in self._COUNTS)
        daily_df = self.table("days", "game_day").read().where(game_count > 0)
        return daily_df.select(
            "game_day",
            game_count.alias("games"),
            *self._COUNTS,
            (col("turns") / game_count).alias("avg_turns"),
        )

    def _revise(self, deliveries_df: DataFrame, batch_id: int) -> None:
        counted_table = self.table(
            "counted_games",
            "game_id",
            TableLayout(plan_partitions=self._id_ranges, arrange=self._by_id),
        )
        daily_table = self.table("days", "game_day")
        if counted_table.has_applied(batch_id):
            return
        with Scratch(self.spark) as scratch:
            latest_df = scratch.write(
                last_per_key(deliveries_df, ["game_id"], "delivery_id")
            )
            entries_df = self._entries(latest_df, 1)
            if counted_table.exists():
                previous_df = scratch.write(counted_table.read_keys(latest_df))
                latest_df = last_per_key(
                    latest_df.unionByName(previous_df), ["game_id"], "delivery_id"
                )
                entries_df = self._entries(latest_df, 1).unionByName(
                    self._entries(previous_df, -1)
                )
            if daily_table.exists():
                entries_df = entries_df.unionByName(daily_table.read_keys(entries_df))
            # Upsert daily totals first: until the games are committed, a replay computes the same entries and skips them.
            daily_table.upsert(
                entries_df.groupBy("game_day").sum().toDF(*entries_df.columns), batch_id
            )
            counted_table.upsert(latest_df, batch_id)

    def _id_ranges(self, games_df: DataFrame) -> list[PartitionSpec]:
        return [
            plan_range_partition(
                "game_id",
                get_rows_per_partition(self.spark),
                count_and_spacing(games_df, "game_id")[1],
            )
        ]

    def _by_id(self, games_df: DataFrame) -> DataFrame:
        return games_df.hint("rebalance", "game_id_range")

    def _entries(self, games_df: DataFrame, sign: int) -> DataFrame:
        counts = [
            (won_by(winner).cast("bigint") * sign).alias(name)
            for name, winner in self._COUNTS.items()
        ]
        return games_df.dropna(subset="game_day").select(
            "game_day", *counts, (col("turns") * sign).alias("turns")
        )


class RatingFormStream(Stream):
    """Track each White player's latest rating and five-game rolling average, ordered by game ID.

    ``recent_games`` retains only five games per player, since an older game can never re-enter the window.
    Each micro-batch upserts only its own players and is trimmed to five games per player before the shuffle.
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        def keep_latest_games(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                sorted_pdf = batch.sort_values(["game_id", "delivery_id"])
                yield sorted_pdf.drop_duplicates(
                    ["white_id", "game_id"], keep="last"
                ).groupby("white_id").tail(FORM_WINDOW_SIZE)

        games_df = filter_valid_deliveries(stream_df).select(
            "white_id", "game_id", "delivery_id", "white_rating"
        )
        return {
            "recent_games": games_df.mapInPandas(
                keep_latest_games, games_df.schema
            ).writeStream.foreachBatch(self._revise)
        }

    def result(self) -> DataFrame:
        return self.table("form", "white_id").read()

    def _revise(self, deliveries_df: DataFrame, _: int) -> None:
        """Merge a micro-batch. The merge is idempotent, so a batch that failed at any point can be replayed."""
        recent_table = self.table("recent_games", "white_id")
        with Scratch(self.spark) as scratch:
            if recent_table.exists():
                deliveries_df = scratch.write(deliveries_df)
                deliveries_df = deliveries_df.unionByName(
                    recent_table.read_keys(deliveries_df).select(
                        "white_id", inline("games")
                    )
                )
            staged_write = recent_table.stage(
                self._recent_games(deliveries_df), "upsert"
            )
        staged_write.publish()
        self.table("form", "white_id").upsert(self._form(staged_write.rows))
        recent_table.compact_if_due()

    def _recent_games(self, deliveries_df: DataFrame) -> DataFrame:
        """Collect each player's last five ``games``, newest first. All windows share one shuffle and one sort."""
        # An explicit partition count stops Spark from coalescing partitions into fewer, larger sorts.
        partitioned_df = deliveries_df.repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), "white_id"
        )
        player_window = Window.partitionBy("white_id").orderBy(
            desc("game_id"), desc("delivery_id")
        )
        is_replaced = lag("game_id").over(player_window).eqNullSafe(col("game_id"))
        deduplicated_df = partitioned_df.withColumn("is_replaced", is_replaced).where(
            ~col("is_replaced")
        )
        latest_df = top_per_group(
            deduplicated_df, ["white_id"], desc("game_id"), k=FORM_WINDOW_SIZE
        )

        unbounded_window = player_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        games = collect_list(struct("game_id", "delivery_id", "white_rating")).over(
            unbounded_window
        )
        ranked_df = latest_df.select(
            "white_id",
            games.alias("games"),
            row_number().over(player_window).alias("place"),
        )
        return ranked_df.where(col("place") == 1).drop("place")

    def _form(self, recent_df: DataFrame) -> DataFrame:
        ratings = [
            get("games.white_rating", index) for index in range(FORM_WINDOW_SIZE)
        ]
        # Sum as decimals to avoid overflow. A missing game makes the sum null.
        total = sum(rating.cast("decimal(20, 0)") for rating in ratings)
        return recent_df.select(
            "white_id",
            get("games.game_id", 0).alias("last_game_id"),
            ratings[0].alias("last_rating"),
            size("games").cast("bigint").alias("recent_games"),
            (total.cast("double") / FORM_WINDOW_SIZE).alias("rolling_5"),
        )
