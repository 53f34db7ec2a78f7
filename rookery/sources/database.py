"""A collection of tables with constraints enforced on write."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from rookery.operators.aggregates import union_all
from rookery.operators.constraints import (
    RuleViolation,
    TableSpec,
    check_table,
    conform_to_spec,
    get_violation_counts,
)
from rookery.runtime import fits_broadcast, run_concurrently
from rookery.sources.tables import (
    PARQUET_LAYOUT,
    StagedWrite,
    TableLayout,
    WriteMode,
    Table,
)


class Database:
    """Tables stored under one root directory. ``specs`` must list parent tables before their children.

    Writes follow write-audit-publish: rows are staged, validated as stored, and published only if all constraints hold.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        specs: Sequence[TableSpec],
        layouts: Mapping[str, TableLayout] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.specs = {spec.name: spec for spec in specs}
        self.tables = {
            spec.name: Table(
                spark,
                f"{path}/{spec.name}",
                (layouts or {}).get(spec.name, PARQUET_LAYOUT),
                spec.key,
            )
            for spec in specs
        }
        self._snapshots: dict[tuple[str, int], DataFrame] = {}

    def exists(self) -> bool:
        """Return whether every table has been published."""
        return all(table.exists() for table in self.tables.values())

    def read(self, name: str) -> DataFrame:
        """Read the declared columns of a table."""
        return self.tables[name].read().select(*self.specs[name].columns)

    def snapshot(self, name: str) -> DataFrame:
        """Read a table for repeated scans, reusing one ``Table.snapshot`` per table version."""
        cache_key = name, self.tables[name].manifest().version
        if cache_key not in self._snapshots:
            self._snapshots[cache_key] = (
                self.tables[name].snapshot().select(*self.specs[name].columns)
            )
        return self._snapshots[cache_key]

    def advance_snapshot(
        self, name: str, upsert: StagedWrite, updated_keys: DataFrame
    ) -> None:
        """Apply a published upsert to the cached snapshot, using the known ``updated_keys`` to avoid recomputing them."""
        spec = self.specs[name]
        version = upsert.manifest.version
        previous_df = self._snapshots.get((name, version - 1))
        if previous_df is not None and fits_broadcast(updated_keys):
            merged_df = previous_df.join(
                updated_keys, spec.key, "left_anti"
            ).unionByName(upsert.rows)
            self._snapshots[name, version] = merged_df.select(*spec.columns)

    def parents(self, name: str) -> dict[str, DataFrame]:
        """Return the tables referenced by a table's foreign keys."""
        return {parent: self.read(parent) for parent in self.specs[name].parent_names}

    def checked_sizes(self) -> dict[str, int]:
        """Return each table's expected row count, based on its committed writes."""
        return {
            name: table.manifest().checked_rows for name, table in self.tables.items()
        }

    def stage(
        self,
        name: str,
        df: DataFrame,
        mode: WriteMode = "replace",
        progress: int | None = None,
        profile: DataFrame | None = None,
        has_copies: bool = False,
    ) -> StagedWrite:
        """Stage rows with the table's declared columns, types and defaults, and record its constraints."""
        spec, table = self.specs[name], self.tables[name]
        return table.stage(
            conform_to_spec(df, spec),
            mode,
            rules=spec.describe(),
            progress=progress,
            profile=profile,
            has_copies=has_copies,
        )

    def commit(
        self,
        staged_writes: Mapping[str, StagedWrite],
        expected_rows: Mapping[str, int] | None = None,
    ) -> None:
        """Validate staged writes and publish them with new row counts, parents first. Any violation aborts the commit."""
        names, expected_rows = [
            name for name in self.specs if name in staged_writes
        ], expected_rows or {}
        validation_task = partial(
            self._enforce,
            partial(self._violations, staged_writes, expected_rows),
            names,
        )
        count_tasks = [
            partial(
                _row_count_after_commit, staged_writes[name], expected_rows.get(name)
            )
            for name in names
        ]
        _, *row_counts = run_concurrently(self.spark, [validation_task, *count_tasks])
        for name, row_count in zip(names, row_counts):
            replace(
                staged_writes[name],
                manifest=replace(staged_writes[name].manifest, checked_rows=row_count),
            ).publish()

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: WriteMode = "replace",
        progress: int | None = None,
    ) -> DataFrame:
        """Stage and commit a write to one table, and return the written rows read back from storage."""
        staged = self.stage(name, df, mode, progress)
        self.commit({name: staged})
        self.tables[name].compact_if_due()
        return staged.rows.select(*self.specs[name].columns)

    def verify_definitions(self) -> None:
        """Raise unless every table's file schemas and recorded constraints match its spec."""
        self._enforce(self._definition_faults, self.specs)

    def _enforce(
        self, check: Callable[[str], Mapping[str, int]], names: Iterable[str]
    ) -> None:
        """Validate the named tables concurrently, and raise a single error listing all violations."""
        results = run_concurrently(self.spark, [partial(check, name) for name in names])
        if violations := {
            rule: count for result in results for rule, count in result.items() if count
        }:
            raise RuleViolation(violations)

    def _definition_faults(self, name: str) -> dict[str, int]:
        spec, table = self.specs[name], self.tables[name]
        manifest = table.manifest()
        folder_dfs = [
            table.read_folders(manifest, [folder])
            for folder in (*manifest.folders, *manifest.upserts)
        ]
        # All files from one write share a schema, so checking the first is enough.
        first_files = [unquote(uri) for df in folder_dfs for uri in df.inputFiles()[:1]]
        file_schemas = [
            dict(self.spark.read.parquet(path).dtypes) for path in first_files
        ]
        return {
            f"{name}_rules_recorded": int(manifest.rules != spec.describe()),
            f"{name}_columns": sum(
                schema != dict(spec.columns) for schema in file_schemas
            ),
        }

    def _violations(
        self,
        staged_writes: Mapping[str, StagedWrite],
        expected_rows: Mapping[str, int],
        name: str,
    ) -> dict[str, int]:
        spec = self.specs[name]
        staged = staged_writes[name]
        parent_keys = {
            parent: self._keys_after(parent, staged_writes.get(parent))
            for parent in spec.parent_names
        }
        conflicts_df = (
            self.tables[name].read_keys(staged.rows)
            if staged.mode == "append"
            else None
        )
        results = check_table(
            staged.rows,
            spec,
            parent_keys,
            clashing=conflicts_df,
            expected_rows=expected_rows.get(name),
        )
        return get_violation_counts(results)

    def _keys_after(self, name: str, draft: StagedWrite | None) -> DataFrame:
        dfs = [] if draft is None else [draft.rows]
        if draft is None or draft.mode != "replace":
            dfs.append(self.read(name))
        return union_all([df.select(self.specs[name].key) for df in dfs])


def _row_count_after_commit(draft: StagedWrite, expected_rows: int | None) -> int:
    # expected_rows can be trusted: the write is published only if validation confirms that count.
    written_count = draft.rows.count() if expected_rows is None else expected_rows
    if draft.mode == "replace":
        return written_count
    updated_count = (
        draft.table.read_keys(draft.rows).count() if draft.mode == "upsert" else 0
    )
    return draft.manifest.checked_rows + written_count - updated_count
