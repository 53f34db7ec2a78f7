"""Corpus pipeline: filter raw documents, deduplicate lines, documents and substrings, and pack training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the
last preserve the input schema and update ``text`` and ``n_chars``. A document is dropped if a stage removes
all of its words. See ``rookery.llm`` for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from rookery.llm.frames import WORD, Workspace, repartition_if_small
from rookery.llm.jaccard_join import drop_near_duplicates
from rookery.llm.line_dedup import remove_similar_lines
from rookery.llm.packing import pack_texts
from rookery.llm.pieces import TOKENIZER_FILE, resolve_tokenizer_path
from rookery.llm.quality import apply_quality_rules
from rookery.llm.substring_dedup import remove_repeated_substrings


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that fail the quality rules or have null text."""
    return _unwrap_rows(apply_quality_rules(_wrap_rows(docs, "source")).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line."""
    return _unwrap_rows(
        remove_similar_lines(_wrap_rows(docs)).filter(col("text").rlike(WORD))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words form singleton clusters."""
    return drop_near_duplicates(repartition_if_small(docs))


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that appear in an earlier document, respecting character boundaries."""
    deduped_df = remove_repeated_substrings(_wrap_rows(docs), whole_characters=True)
    return _unwrap_rows(
        deduped_df.withColumn("text", col("kept_bytes").cast("string")).filter(
            col("text").rlike(WORD)
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences. See ``pack_documents`` for the output format."""
    return pack_texts(
        repartition_if_small(docs), resolve_tokenizer_path(TOKENIZER_FILE)
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_substrings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    workspace = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = workspace.write(stage(spark, docs, sf_dir))
        workspace.release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def _wrap_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns and nest the rest in a ``row`` struct so they cannot be overwritten."""
    row_struct = struct("*").withField("text", lit(""))
    return repartition_if_small(docs).select(
        "doc_id", "text", *extra_cols, row_struct.alias("row")
    )


def _unwrap_rows(wrapped_df: DataFrame) -> DataFrame:
    row_schema = wrapped_df.schema["row"].dataType
    row = col("row").withField("text", col("text"))
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", length("text").cast(row_schema["n_chars"].dataType)
        )
    return wrapped_df.select(row.alias("row")).select("row.*")
