"""Versioned output tables with atomic commits.

Every write goes to a new directory and is committed by a small versioned manifest that lists the
table's directories. A job that fails midway therefore leaves the previous version readable, a write
can be validated before it becomes visible, and data from earlier runs is never deleted.
Each table supports only one writer at a time.
"""

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import StructType

from rookery import filesystem
from rookery.operators.aggregates import last_per_key
from rookery.operators.skew import deduplicate_hot_keys
from rookery.runtime import Scratch, estimate_size_bytes, fits_broadcast, materialize
from rookery.sources.partitions import PartitionSpec

WriteMode = Literal["replace", "append", "upsert"]

# Upserts are merged on read; compaction runs once this many upsert directories accumulate.
MAX_UPSERT_FOLDERS = 16

# Maximum number of partitions in a key lookup's filter. Lookups that span more fall back to a full scan.
MAX_LISTED_PARTITIONS = 10_000

# Write directories are named as Hive-style partitions of this column, so readers can trace each row to its write.
_WRITE_ID_COL = "table_write"


@dataclass(frozen=True)
class TableLayout:
    """The physical file layout of a table.

    ``plan_partitions`` plans additional partition levels whenever the table is replaced. They are stored
    in the manifest for appends and lookups to reuse, and their columns are hidden from readers.
    ``arrange`` distributes rows across tasks, and ``sort_by`` sets the sort order within each task.
    """

    format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    plan_partitions: Callable[[DataFrame], Sequence[PartitionSpec]] | None = None
    arrange: Callable[[DataFrame], DataFrame] | None = None
    sort_by: Sequence[str] = ()


PARQUET_LAYOUT = TableLayout()


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    ``progress`` identifies the last input batch applied by the writer, and ``checked_rows`` is the
    expected row count based on validated writes.
    """

    version: int = 0
    schema: dict = field(default_factory=dict)
    format: str = PARQUET_LAYOUT.format
    read_options: Mapping[str, str] = field(default_factory=dict)
    key: str | None = None
    folders: Sequence[str] = ()
    upserts: Sequence[str] = ()
    rules: dict = field(default_factory=dict)
    progress: int = -1
    partitions: Sequence[PartitionSpec] = ()
    checked_rows: int = 0


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written to storage but are not yet visible to readers."""

    table: "Table"
    mode: WriteMode
    rows: DataFrame
    manifest: Manifest

    def publish(self) -> None:
        """Commit the write by creating its manifest. Fails if the table has changed since staging."""
        path = self.table.manifest_path(self.manifest.version)
        filesystem.create_text(
            self.table.spark,
            path,
            json.dumps(dataclasses.asdict(self.manifest), indent=1),
        )


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. Only writers need ``layout``; upserts also require a non-null ``key`` column."""

    spark: SparkSession
    path: str
    layout: TableLayout = PARQUET_LAYOUT
    key: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been published. Incomplete writes are ignored."""
        return filesystem.exists(self.spark, self.manifest_path(1))

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self.find()

    def snapshot(self) -> DataFrame:
        """Read the table for repeated scans, resolving upserts once so that later scans need no shuffle.

        Only keys are shuffled to find the updated rows. If there are too many to broadcast, the unchanged
        rows are materialized.
        """
        manifest = self._published()
        base_df = self.read_folders(manifest, manifest.folders)
        if not manifest.upserts:
            return base_df
        key = manifest.key
        upserts_df = self._scan(manifest, manifest.upserts)
        if len(manifest.upserts) > 1:
            upserts_df = materialize(last_per_key(upserts_df, [key], _WRITE_ID_COL))
        updated_keys = materialize(_find_common_keys(base_df, upserts_df, key))
        unchanged_df = base_df.join(updated_keys, key, "left_anti").select(
            base_df.columns
        )
        resolved_base_df = (
            unchanged_df if fits_broadcast(updated_keys) else materialize(unchanged_df)
        )
        return resolved_base_df.unionByName(
            _drop_internal_columns(upserts_df, manifest)
        )

    def find(self, **filters: str | int) -> DataFrame:
        """Return the current rows matching the equality filters, pruning partitions where possible."""
        manifest = self._published()
        df = self._current(manifest, lambda df: df)
        for partition in manifest.partitions:
            if partition.column in filters:
                value = lit(filters[partition.column]).cast(
                    df.schema[partition.column].dataType
                )
                df = df.filter(col(partition.name) == partition.of(value))
        for column, value in filters.items():
            df = df.filter(col(column) == value)
        return _drop_internal_columns(df, manifest)

    def read_keys(
        self, lookup_df: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """Return the current rows whose key is in ``lookup_df``, skipping partitions and files that cannot match.

        With ``scratch``, a key-only join runs first, so full rows are shuffled only if many keys match.
        """
        manifest = self._published()
        key_col = col(self.key)
        partition = next(
            (
                partition
                for partition in manifest.partitions
                if partition.column == self.key
            ),
            None,
        )
        partition_expr = partition.of(key_col) if partition else lit("all")
        key_ranges_df = (
            lookup_df.filter(key_col.isNotNull())
            .groupBy(partition_expr)
            .agg(F.min(key_col), F.max(key_col))
        )
        key_ranges = key_ranges_df.limit(MAX_LISTED_PARTITIONS + 1).collect()
        pruning_filter = lit(bool(key_ranges))
        if 0 < len(key_ranges) <= MAX_LISTED_PARTITIONS:
            partition_values, min_keys, max_keys = zip(*key_ranges)
            pruning_filter = key_col.between(min(min_keys), max(max_keys))
            if partition:
                pruning_filter &= col(partition.name).isin(*partition_values)
        keys = lookup_df.select(self.key).distinct()
        if scratch:
            stored_df = self._scan(manifest, [*manifest.folders, *manifest.upserts])
            keys = scratch.write(
                _find_common_keys(keys, stored_df.filter(pruning_filter), self.key)
            )
        matched_df = self._current(
            manifest,
            lambda df: df.filter(pruning_filter).join(keys, self.key, "left_semi"),
        )
        return _drop_internal_columns(matched_df, manifest)

    def read_folders(
        self, manifest: Manifest, folder_names: Sequence[str]
    ) -> DataFrame:
        """Read the given write directories of a manifest, excluding internal columns."""
        return _drop_internal_columns(self._scan(manifest, folder_names), manifest)

    def stage(
        self,
        rows: DataFrame,
        mode: WriteMode = "replace",
        *,
        rules: dict | None = None,
        progress: int | None = None,
        profile: DataFrame | None = None,
        has_copies: bool = False,
    ) -> StagedWrite:
        """Write rows to a new directory without publishing them.

        If given, ``profile`` is a representative DataFrame that is cheaper to scan, used to plan partitions.
        With ``has_copies``, exact duplicates are removed, reusing the shuffle from the layout's ``arrange`` step.
        """
        if mode == "upsert" and self.key is None:
            raise ValueError(f"{self.path} has no key to upsert on")
        current, layout = self.manifest(), self.layout
        partitions = current.partitions
        if mode == "replace" or not current.version:
            planner = layout.plan_partitions
            mode, partitions = "replace", (
                planner(rows if profile is None else profile) if planner else ()
            )
        if has_copies:
            rows = deduplicate_hot_keys(
                rows, [self.key] if self.key else rows.columns, profile
            )
        rows = rows.withColumns(
            {
                partition.name: partition.of(col(partition.column))
                for partition in partitions
            }
        )
        if layout.arrange:
            rows = layout.arrange(rows)
        if has_copies:
            rows = _sorted_distinct(rows, layout.sort_by)
        if layout.sort_by:
            rows = rows.sortWithinPartitions(*layout.sort_by)
        folder_name = (
            f"{_WRITE_ID_COL}=v{current.version + 1:09d}-{uuid.uuid4().hex[:8]}"
        )
        if mode == "replace":
            changes = {
                "schema": rows.schema.jsonValue(),
                "folders": [folder_name],
                "upserts": [],
                "partitions": partitions,
            }
        else:
            _require_matching_schema(rows.schema, layout, current)
            manifest_field = "folders" if mode == "append" else "upserts"
            changes = {manifest_field: [*getattr(current, manifest_field), folder_name]}
        manifest = dataclasses.replace(
            current,
            version=current.version + 1,
            format=layout.format,
            read_options=layout.read_options,
            key=self.key or current.key,
            rules=current.rules if rules is None else rules,
            progress=current.progress if progress is None else progress,
            **changes,
        )
        writer = rows.write.format(layout.format).options(**layout.write_options)
        writer.partitionBy(
            *layout.partition_by, *(part.name for part in partitions)
        ).save(f"{self.path}/{folder_name}")
        return StagedWrite(
            self, mode, self.read_folders(manifest, [folder_name]), manifest
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, and return them read back from storage."""
        staged = self.stage(rows)
        staged.publish()
        return staged.rows

    def append(self, rows: DataFrame, progress: int | None = None) -> None:
        """Append rows, matching columns by name. No-op if batch ``progress`` has already been applied."""
        if not self.has_applied(progress):
            self.stage(rows, "append", progress=progress).publish()

    def upsert(self, rows: DataFrame, progress: int | None = None) -> None:
        """Update or insert one row per key. No-op if batch ``progress`` has already been applied."""
        if not self.has_applied(progress):
            self.stage(rows, "upsert", progress=progress).publish()
            self.compact_if_due()

    def has_applied(self, progress: int | None) -> bool:
        """Return whether the input batch numbered ``progress`` has already been applied."""
        return progress is not None and progress <= self.manifest().progress

    def compact_if_due(self) -> None:
        """Compact the upsert directories once their count reaches ``MAX_UPSERT_FOLDERS``.

        The base data is rewritten only if the upserts are at least as large.
        """
        manifest = self.manifest()
        if len(manifest.upserts) < MAX_UPSERT_FOLDERS:
            return
        base_df, upserts_df = (
            self._scan(manifest, folder_names)
            for folder_names in (manifest.folders, manifest.upserts)
        )
        if estimate_size_bytes(upserts_df) >= estimate_size_bytes(base_df):
            self.replace(self.read())
            return
        staged = self.stage(
            last_per_key(upserts_df, [self.key], _WRITE_ID_COL).drop(_WRITE_ID_COL),
            "upsert",
        )
        compacted_manifest = dataclasses.replace(
            staged.manifest, upserts=staged.manifest.upserts[-1:]
        )
        dataclasses.replace(staged, manifest=compacted_manifest).publish()

    def folders(self) -> list[str]:
        """Return the directory paths referenced by the current manifest."""
        manifest = self.manifest()
        return [
            f"{self.path}/{name}" for name in (*manifest.folders, *manifest.upserts)
        ]

    def superseded_folders(self) -> list[str]:
        """Return paths of superseded or uncommitted writes, which a retention policy may delete while no job is running."""
        all_paths = [
            f"{self.path}/{name}"
            for name in filesystem.names(self.spark, self.path)
            if name.startswith(_WRITE_ID_COL)
        ]
        return sorted(set(all_paths) - set(self.folders()))

    def manifest(self) -> Manifest:
        """Return the current manifest, or an empty one at version 0 if nothing has been published."""
        version = self._latest_version()
        if not version:
            return Manifest()
        metadata = json.loads(
            filesystem.read_text(self.spark, self.manifest_path(version))
        )
        return Manifest(
            **metadata
            | {
                "partitions": [
                    PartitionSpec(**entry) for entry in metadata.get("partitions", ())
                ]
            }
        )

    def manifest_path(self, version: int) -> str:
        """Return the manifest path for a version, whether or not it exists yet."""
        return f"{self.path}/_manifests/{version:09d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so this takes few probes even after a stream has written thousands.
        """

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self.manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _published(self) -> Manifest:
        manifest = self.manifest()
        if not manifest.version:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return manifest

    def _current(
        self, manifest: Manifest, filter_keys: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge upserts into the base data. ``filter_keys`` runs first so that only matching rows can be shuffled."""
        base_df = filter_keys(
            self._scan(manifest, manifest.folders).drop(_WRITE_ID_COL)
        )
        if not manifest.upserts:
            return base_df
        upserts_df = filter_keys(self._scan(manifest, manifest.upserts))
        unchanged_df = base_df.join(
            upserts_df.select(manifest.key), manifest.key, "left_anti"
        ).select(base_df.columns)
        latest_df = (
            last_per_key(upserts_df, [manifest.key], _WRITE_ID_COL)
            if len(manifest.upserts) > 1
            else upserts_df
        )
        return unchanged_df.unionByName(latest_df.drop(_WRITE_ID_COL))

    def _scan(self, manifest: Manifest, folder_names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(manifest.format).options(
            basePath=self.path, **manifest.read_options
        )
        return reader.schema(StructType.fromJson(manifest.schema)).load(
            [f"{self.path}/{name}" for name in folder_names]
        )


def _find_common_keys(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the keys of ``rows`` that also occur in ``others``, rebalanced to avoid small files."""
    return rows.select(key).join(others.select(key), key, "left_semi").hint("rebalance")


def _sorted_distinct(rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Deduplicate with a sort that starts with ``sort_columns``, so Spark does not sort again for the write."""
    dedup_window = Window.partitionBy(
        *dict.fromkeys([*sort_columns, *rows.columns])
    ).orderBy(lit(0))
    return (
        rows.withColumn("_copy", row_number().over(dedup_window))
        .filter(col("_copy") == 1)
        .drop("_copy")
    )


def _drop_internal_columns(rows: DataFrame, manifest: Manifest) -> DataFrame:
    return rows.drop(
        _WRITE_ID_COL, *(partition.name for partition in manifest.partitions)
    )


def _require_matching_schema(
    schema: StructType, layout: TableLayout, manifest: Manifest
) -> None:
    if layout.format != manifest.format:
        raise ValueError(
            f"the table is stored as {manifest.format}, not as {layout.format}"
        )
    actual = {column.simpleString() for column in schema}
    expected = {
        column.simpleString() for column in StructType.fromJson(manifest.schema)
    }
    if actual != expected:
        raise ValueError(
            f"the rows and the table differ in these columns: {sorted(actual ^ expected)}"
        )
