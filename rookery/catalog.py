"""Job discovery and reference SQL lookup."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "rookery.plans.ingest",
    "rookery.plans.games",
    "rookery.plans.star",
    "rookery.plans.players",
    "rookery.plans.registry",
    "rookery.plans.prediction",
    "rookery.plans.climate",
    "rookery.plans.catalogue",
    "rookery.plans.health",
    "rookery.plans.report",
    "rookery.streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of every package's ``jobs`` module. Each takes a session and a data directory."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_module_jobs(import_module(f"{package}.jobs")).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it can't be expressed in SQL.

    If the query starts with ``-- uses: <names>``, those views from ``rookery/plans/sql`` are prepended as CTEs.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        _with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def _with_shared_views(sql: str) -> str:
    header, _, body = sql.partition("\n")
    if not header.startswith("-- uses: "):
        return sql
    views_dir = files("rookery.plans") / "sql"
    ctes = [
        f"{name} AS (\n{_with_shared_views((views_dir / f'{name}.sql').read_text('utf-8'))})"
        for name in header.removeprefix("-- uses: ").split(", ")
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})\n"
