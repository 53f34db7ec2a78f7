"""Read and write CSV files with a header row. Quotes are escaped by doubling, and backslashes are literal."""

import json
import posixpath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import coalesce, concat, count, lit, raise_error, when
from pyspark.sql.types import DataType, StringType, StructType

from rookery import filesystem
from rookery.functions import as_column
from rookery.sources.csv_fields import try_strict_cast, infer_types, null_if_missing
from rookery.sources.tables import TableLayout

DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an empty field and the empty string as "". Spark's reader distinguishes the two
# only if nullValue is set to something else, so use a sentinel of Unicode noncharacters.
CSV_LAYOUT = TableLayout(
    format="csv",
    write_options={**DIALECT, "header": "true", "lineSep": "\n"},
    read_options={
        **DIALECT,
        "header": "true",
        "lineSep": "\n",
        "multiLine": "true",
        "nullValue": "\ufdd0\ufdef\ufdd0",
    },
)

# Sidecar file with an export's schema and row count. The leading underscore makes Spark's CSV reader skip it.
_METADATA_FILE = "_export.json"


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` losslessly to the directory ``path``, replacing any previous export, and read it back.

    Part files are numbered in row order, so a sorted DataFrame produces a sorted export. The previous
    export stays in place until the new one is complete, and is then archived (see ``list_superseded_exports``).
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if filesystem.names(spark, path) and not is_exported(spark, path):
        raise FileExistsError(f"{path} holds something other than an export")
    staging_path = filesystem.make_staging_path(path)
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.options(
        **CSV_LAYOUT.write_options
    ).csv(staging_path)
    filesystem.create_text(
        spark,
        f"{staging_path}/{_METADATA_FILE}",
        json.dumps({"schema": df.schema.jsonValue(), **observation.get}),
    )
    if filesystem.exists(spark, path):
        archive_version = (
            max(map(int, filesystem.names(spark, _get_archive_dir(path))), default=0)
            + 1
        )
        filesystem.rename(
            spark, path, f"{_get_archive_dir(path)}/{archive_version:09d}"
        )
    filesystem.rename(spark, staging_path, path)
    return read_export(spark, path)


def is_exported(spark: SparkSession, path: str) -> bool:
    """Return whether ``export_csv`` has completed an export at ``path``."""
    return filesystem.exists(spark, f"{path}/{_METADATA_FILE}")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export using the schema it was written with."""
    return (
        spark.read.options(**CSV_LAYOUT.read_options)
        .schema(StructType.fromJson(_read_export_metadata(spark, path)["schema"]))
        .csv(path)
    )


def get_export_row_count(spark: SparkSession, path: str) -> int:
    """Return the row count recorded when the export was written."""
    return _read_export_metadata(spark, path)["rows"]


def list_superseded_exports(spark: SparkSession, path: str) -> list[str]:
    """List the archived exports for ``path``, oldest first. They are never deleted automatically."""
    return [
        f"{_get_archive_dir(path)}/{name}"
        for name in filesystem.names(spark, _get_archive_dir(path))
    ]


def preview_export(export_df: DataFrame, num_rows: int) -> list[Row]:
    """Return the first ``num_rows`` rows of an ``export_csv`` result, reading only as many files as needed."""
    reader = export_df.sparkSession.read.options(**CSV_LAYOUT.read_options).schema(
        export_df.schema
    )
    rows = []
    for uri in sorted(export_df.inputFiles()):
        rows += reader.csv(unquote(uri)).take(num_rows - len(rows))
        if len(rows) == num_rows:
            break
    return rows


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    *,
    multi_line: bool = False,
    complete: bool = True,
) -> DataFrame:
    """Read CSV files, treating ``NA`` and similar tokens as null and failing on type mismatches.

    Schema columns are matched by name and are all required unless ``complete`` is false. The
    types of any other columns are inferred from all their values, in an extra pass. ``multi_line``
    allows line breaks inside quoted fields, but limits parallelism to one task per file.
    """
    options = {
        **DIALECT,
        "header": True,
        "multiLine": multi_line,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    raw_df = spark.read.options(**options).csv(path)
    column_types = {field.name: field.dataType for field in schema or ()}
    if complete and (
        missing_cols := [name for name in column_types if name not in raw_df.columns]
    ):
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    if undeclared_cols := [
        as_column(name) for name in raw_df.columns if name not in column_types
    ]:
        inferred_types = (
            infer_types(raw_df.select(undeclared_cols))
            .select("column_name", "inferred_type")
            .collect()
        )
        column_types |= {
            name: DataType.fromDDL(sql_type) for name, sql_type in inferred_types
        }
    return raw_df.select(
        [_cast_or_fail(name, column_types[name]) for name in raw_df.columns]
    )


def _read_export_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(filesystem.read_text(spark, f"{path}/{_METADATA_FILE}"))


def _get_archive_dir(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "_superseded", name)


def _cast_or_fail(name: str, data_type: DataType) -> Column:
    text = null_if_missing(name)
    if data_type == StringType():
        return text.alias(name)
    cast_error = raise_error(
        concat(lit(f"{name} is not a {data_type.simpleString()}: "), as_column(name))
    )
    return when(
        text.isNotNull(), coalesce(try_strict_cast(name, data_type), cast_error)
    ).alias(name)
