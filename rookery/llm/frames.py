"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    min_by,
    to_json,
    transform,
)

from rookery.runtime import Scratch, configured, estimate_size_bytes

WORD = r"[^\x20\x09-\x0D]+"

_MIN_SPLIT_BYTES = 4 * 2**20
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Workspace(Scratch):
    """Scratch storage for intermediate tables that cleans up shuffle files as soon as each table is written.

    An operator that shuffles the text several times therefore only needs disk space for its largest step.
    Arrow batches are kept small to match the chunks that the tasks process.
    """

    def write(self, df: DataFrame) -> DataFrame:
        with configured(df.sparkSession, _STEP_SETTINGS):
            return super().write(df)


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the minimum ``content`` for each id.

    If the ids are already unique, only the id column is shuffled.
    """
    valid_df = df.filter(col(id_column).isNotNull()).withColumn(
        id_column, col(id_column).cast("long")
    )
    ids = valid_df.select(col(id_column).alias("id"))
    if ids.agg(F.count("id") == count_distinct("id")).first()[0]:
        return valid_df
    row = F.struct("*")
    sort_key = F.struct(col(content), to_json(row))
    return (
        valid_df.groupBy(id_column)
        .agg(min_by(row, sort_key).alias("row"))
        .select("row.*")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has too few splits to use them, as text processing is CPU-heavy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
        and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if has_few_splits else df


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare_{suffix}") not in existing_names
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow, one-row-per-document table that is joined to the text.

    The table grows with the corpus, so it is not broadcast. Each task hashes its partition, avoiding a sort of the text.
    """
    return df.hint("shuffle_hash")


def left_join_as_struct(
    df: DataFrame, right_df: DataFrame, id_column: str = "doc_id"
) -> tuple[DataFrame, str]:
    """Left join ``right_df`` (one row per id) as a single struct column. Return the result and that column's name."""
    name = unused_column_name(df)
    fields = [column for column in right_df.columns if column != id_column]
    joined = df.join(
        hint_shuffle_hash(right_df.select(id_column, F.struct(*fields).alias(name))),
        id_column,
        "left",
    )
    return joined.select(*map(_quoted_col, df.columns), name), name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row regardless of later filters."""
    name = unused_column_name(df)
    # The optimizer inlines projections into downstream filters, but does not inline generators.
    with_struct = df.withColumn(name, explode(array(struct)))
    return with_struct.withColumns(
        {field: col(name)[field] for field in with_struct.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def utf8(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def array_indices(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(values, lambda _, i: i)


def remove_lines_at(lines: Column, indices: Column) -> Column:
    """Remove the lines at the given zero-based indices and join the rest with newlines."""
    return array_join(
        transform(array_except(array_indices(lines), indices), lambda i: lines[i]), "\n"
    )


def exact_ratio(threshold: float) -> Fraction:
    """Convert a similarity threshold to the fraction its decimal form denotes, so that ties compare exactly."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a similarity threshold lies in (0, 1], not at {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
