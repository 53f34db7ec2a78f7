"""Fault injection helpers that crash a job partway through publishing its tables."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from rookery import filesystem


def stopped_before_publishing(table_name: str) -> AbstractContextManager[None]:
    """Inject a crash between writing and publishing the table, and expect the enclosed job to fail."""
    return _simulate_crash(table_name, published=False)


def stopped_after_publishing(table_name: str) -> AbstractContextManager[None]:
    """Inject a crash right after the table is published, and expect the enclosed job to fail."""
    return _simulate_crash(table_name, published=True)


@contextmanager
def _simulate_crash(table_name: str, published: bool) -> Iterator[None]:
    original_rename = filesystem.rename

    # Every publish renames a table manifest, log batch or export directory to its final path.
    def rename_with_crash(spark: SparkSession, source: str, target: str) -> None:
        is_crash_point = re.search(
            rf"/{table_name}(/_manifests/.*|/batch=\d+)?$", target
        )
        if published or not is_crash_point:
            original_rename(spark, source, target)
        if is_crash_point:
            raise RuntimeError("simulated stop")

    with patch.object(filesystem, "rename", rename_with_crash), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
