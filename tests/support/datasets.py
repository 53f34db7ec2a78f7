"""Access to the input tables in a data directory and the job results computed from them."""

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from rookery.catalog import Job


class Dataset:
    """Runs the given jobs concurrently, since each uses only one core on small tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Path,
        jobs: Iterable[Job],
        settings: Mapping[str, str],
    ) -> None:
        def run_job(job: Job) -> pa.Table:
            session = spark.newSession()
            for name, value in settings.items():
                session.conf.set(name, value)
            return job(session, str(data_dir)).toArrow()

        with ThreadPoolExecutor(6) as pool:
            self._runs = {job: pool.submit(run_job, job) for job in jobs}
        self._folder = data_dir

    def result(self, job: Job) -> pa.Table:
        """Return the job's result, or re-raise its exception if it failed."""
        return self._runs[job].result()

    def query(self, sql: str) -> pa.Table:
        """Run a DuckDB query against the input tables."""
        with connect(self._folder) as conn:
            return conn.sql(sql).to_arrow_table()

    def rows(self, table_name: str) -> list[SimpleNamespace]:
        """Return all rows of an input table."""
        return to_records(self.query(f"FROM {table_name}"))

    def games(self) -> list[SimpleNamespace]:
        """Return the deduplicated games."""
        return to_records(self.query("SELECT DISTINCT * FROM games_raw"))

    def valid_games(self) -> list[SimpleNamespace]:
        """Return the deduplicated games that pass validation."""
        nullable_columns = {
            "moves",
            "opening_moves",
            "opening_response",
            "opening_variation",
        }
        return [game for game in self.games() if is_valid(game, nullable_columns)]


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the data directory."""
    conn = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return conn


def to_records(table: pa.Table) -> list[SimpleNamespace]:
    """Convert an Arrow table to records with one attribute per column."""
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def is_valid(game: SimpleNamespace, nullable_columns: set[str]) -> bool:
    """Return whether a game or delivery satisfies the not-null and value constraints."""
    is_complete = all(
        value is not None
        for name, value in vars(game).items()
        if name not in nullable_columns
    )
    return (
        is_complete
        and game.winner in ("White", "Black", "Draw")
        and game.turns >= 1
        and game.rated in (0, 1)
    )
