"""Jobs on ``games_csv``, which has one row per line of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rookery.plans.ingest import lines
from rookery.runtime import resolve_output_dir
from rookery.sources.csv_fields import infer_types
from rookery.sources.csv_lines import LOADED, split_lines
from rookery.sources.inputs import GAMES_RAW, read_lines


def games_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load well-formed lines as typed game records and quarantine malformed lines.

    Both are written to the ``game_lines`` table, in the partitions ``outcome=loaded`` and
    ``outcome=malformed``. Malformed lines retain their file name, line number, raw text and rejection
    reason. No trimming or deduplication is applied at this stage.
    """
    parsed = lines.parse_games(read_lines(spark, data_dir, "games_csv"))
    stored = lines.open_lines_table(
        spark, resolve_output_dir(spark, output_dir)
    ).replace(parsed)
    return lines.select_loaded_games(stored).drop("file_name", "line_no")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's data type from the CSV values, and report the supporting counts.

    For lines with the expected field count, each value is counted as null, boolean, integer, decimal
    or text, so the result also shows how many non-conforming values prevent a column from having a
    narrower type.
    """
    fields = split_lines(read_lines(spark, data_dir, "games_csv"), GAMES_RAW.names)
    return infer_types(fields.filter(col("outcome") == LOADED).select(GAMES_RAW.names))
