"""Runtime utilities for multi-step jobs: shared scratch space, size estimates and concurrent actions."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rookery import filesystem

log = logging.getLogger(__name__)

T = TypeVar("T")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, defaulting to a temporary one in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rookery-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/rookery-{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared directory."""
    path = output_dir or new_temp_path(spark, "output")
    log.info("writing under %s", path)
    return path.rstrip("/")


class Scratch:
    """Manage intermediate tables in the shared directory, deleting them on application exit at the latest.

    Writing a table truncates its lineage and survives executor loss. Unlike a checkpoint, it also gives
    the optimizer accurate size statistics, which keeps join planning reliable across iterations.
    When used as a context manager, this deletes all of its tables on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads from it."""
        path = new_temp_path(self._spark, "scratch")
        rows.write.parquet(path)
        fs, hadoop_path = filesystem.resolve_hadoop_path(self._spark, path)
        fs.deleteOnExit(hadoop_path)
        materialized = self._spark.read.schema(rows.schema).parquet(path)
        self._folders[materialized] = path
        return materialized

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``write``. They must not be read afterwards."""
        for df in tables:
            fs, hadoop_path = filesystem.resolve_hadoop_path(
                self._spark, self._folders.pop(df)
            )
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage so downstream steps can reuse the result without recomputing it."""
    return Scratch(rows.sparkSession).write(rows)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on its input file sizes, without evaluating it."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``estimated_bytes`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
