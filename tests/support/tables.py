"""Helpers for building and writing small input tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rookery.sources.inputs import GAME_FEED, SCHEMAS

FEED_START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def game(game_id: int | None, **overrides: object) -> dict:
    """Build a game record from valid defaults and the given overrides."""
    return {
        "game_id": game_id,
        "rated": True,
        "turns": 40,
        "victory_status": "Mate",
        "winner": "White",
        "time_increment": "10+5",
        "white_id": "ann",
        "white_rating": 1500,
        "black_id": "bob",
        "black_rating": 1400,
        "moves": "e4 e5",
        "opening_code": "A00",
        "opening_moves": 2,
        "opening_fullname": "Amber Game: Main Line",
        "opening_shortname": "Amber Game",
        "opening_response": None,
        "opening_variation": "Main Line",
        **overrides,
    }


def make_delivery(delivery_id: int, game_id: int | None, **overrides: object) -> dict:
    """Build a valid feed delivery in its own batch, then apply the given overrides."""
    received_at = FEED_START + timedelta(minutes=delivery_id)
    envelope = {
        "delivery_id": delivery_id,
        "batch_id": delivery_id,
        "received_at": received_at,
        "ended_at": FEED_START,
    }
    row = {**envelope, **game(game_id), **overrides}
    row["rated"] = int(row["rated"])
    return {name: row[name] for name in GAME_FEED.names}


def append_rows(data_dir: Path, name: str, rows: Sequence[dict]) -> None:
    """Append rows to the named input table as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
    # Write to a temporary file and rename it, so that a running stream never reads a partial file.
    pq.write_table(table, table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
