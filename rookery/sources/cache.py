"""Cache a slow or ephemeral source in storage so it is loaded only once."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rookery.sources.tables import Table


class CacheResult(NamedTuple):
    """A source's rows, and whether the load was a cache hit."""

    rows: DataFrame
    from_cache: bool


def cached_load(
    spark: SparkSession, load_source: Callable[[], DataFrame], cache_path: str
) -> CacheResult:
    """Read the cache at ``cache_path``, first populating it from ``load_source`` if it is missing or incomplete.

    The cache never expires, and ``load_source`` is not called on a cache hit.
    """
    cache_table = Table(spark, cache_path)
    if cache_table.exists():
        return CacheResult(cache_table.read(), from_cache=True)
    return CacheResult(cache_table.replace(load_source()), from_cache=False)
