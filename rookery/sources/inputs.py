"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rookery import filesystem
from rookery.runtime import Scratch
from rookery.sources.csv_files import read_csv
from rookery.sources.text_files import with_line_locations, number_lines

# Limit the files per micro-batch so that a stream interrupted during a backlog has little to reprocess.
FILES_PER_BATCH = 10_000

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


GAMES_RAW = _schema(
    game_id=BIGINT,
    rated=BOOLEAN,
    turns=BIGINT,
    victory_status=STRING,
    winner=STRING,
    time_increment=STRING,
    white_id=STRING,
    white_rating=BIGINT,
    black_id=STRING,
    black_rating=BIGINT,
    moves=STRING,
    opening_code=STRING,
    opening_moves=BIGINT,
    opening_fullname=STRING,
    opening_shortname=STRING,
    opening_response=STRING,
    opening_variation=STRING,
)

CSV_LINES = _schema(line_id=BIGINT, file_name=STRING, line_no=BIGINT, line=STRING)

GAME_FEED = _schema(
    delivery_id=BIGINT,
    batch_id=BIGINT,
    received_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    game_id=BIGINT,
    white_id=STRING,
    black_id=STRING,
    winner=STRING,
    victory_status=STRING,
    turns=BIGINT,
    time_increment=STRING,
    rated=BIGINT,
    opening_code=STRING,
    white_rating=BIGINT,
    black_rating=BIGINT,
)

PLAYER_REGISTRY = _schema(
    username=STRING,
    display_name=STRING,
    country=STRING,
    registered_year=BIGINT,
    rating_registry=BIGINT,
    total_games_registry=BIGINT,
    account_status=STRING,
    email_verified=BOOLEAN,
    join_platform=STRING,
)

TEMP_ANNUAL = _schema(station_id=BIGINT, source=STRING, year=BIGINT, mean=DOUBLE)

# In this table ``year`` also includes the month, e.g. ``1986-01``.
TEMP_MONTHLY = _schema(station_id=BIGINT, source=STRING, year=STRING, mean=DOUBLE)

TITLES = _schema(
    title_id=BIGINT,
    type=STRING,
    title=STRING,
    country=STRING,
    date_added=STRING,
    release_year=BIGINT,
    duration=STRING,
    listed_in=STRING,
    description=STRING,
)

HEALTH_INDICATORS = _schema(
    area=STRING,
    country=STRING,
    year=BIGINT,
    status=STRING,
    life_expectancy=DOUBLE,
    adult_mortality=DOUBLE,
    infant_deaths=BIGINT,
    alcohol=DOUBLE,
    bmi=DOUBLE,
    immunization=DOUBLE,
    hiv_aids=DOUBLE,
    gdp=DOUBLE,
    population=BIGINT,
    income_composition=DOUBLE,
    schooling=DOUBLE,
    clinic_density=DOUBLE,
    survey_round=BIGINT,
)

SCHEMAS = {
    "games_raw": GAMES_RAW,
    "games_csv": CSV_LINES,
    "game_feed": GAME_FEED,
    "player_registry": PLAYER_REGISTRY,
    "temp_annual": TEMP_ANNUAL,
    "temp_monthly": TEMP_MONTHLY,
    "titles": TITLES,
    "health_indicators": HEALTH_INDICATORS,
}

# Only these tables have values with embedded newlines. CSV files for the other tables stay splittable.
_MULTILINE_TABLES = ("titles", "player_registry")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, falling back to ``<name>.csv``. Either may be a file or a directory.

    Undeclared columns pass through, and only the columns that a job uses need to be present.
    """
    if _is_csv_input(spark, data_dir, name):
        return read_csv(
            spark,
            f"{data_dir}/{name}.csv",
            SCHEMAS[name],
            multi_line=name in _MULTILINE_TABLES,
            complete=False,
        )
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read numbered lines from ``<name>.parquet``, falling back to numbering the lines of ``<name>.csv``."""
    if _is_csv_input(spark, data_dir, name):
        return number_lines(
            with_line_locations(spark.read.text(f"{data_dir}/{name}.csv")),
            Scratch(spark),
        )
    return spark.read.schema(CSV_LINES).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream ``<name>.parquet`` with its declared schema, picking up new files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob so the source can be a single file; a plain path must be a directory.
    return reader.parquet(f"{data_dir}/{name}.{{parquet}}")


def stream_lines(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream numbered lines from ``<name>.parquet``, falling back to unnumbered text lines from ``<name>.csv``."""
    if _is_csv_input(spark, data_dir, name):
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return with_line_locations(reader.text(f"{data_dir}/{name}.{{csv}}"))
    return stream_input(spark, data_dir, name, files_per_batch)


def _is_csv_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    stem = f"{data_dir}/{name}"
    return not filesystem.exists(spark, f"{stem}.parquet") and filesystem.exists(
        spark, f"{stem}.csv"
    )
