"""Jobs that run each corpus operator on a full table in a data directory and return compact per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, shiftright

from rookery.llm.bpe import load_vocabulary, round_trip
from rookery.llm.embedding_dedup import embedding_components
from rookery.llm.frames import repartition_if_small, utf8
from rookery.llm.jaccard_join import jaccard_components
from rookery.llm.line_dedup import remove_similar_lines
from rookery.llm.packing import SEQUENCE_TOKENS, pack_raw_texts
from rookery.llm.pieces import RANKS_FILE, TOKENIZER_FILE, resolve_tokenizer_path
from rookery.llm.quality import apply_quality_rules
from rookery.llm.sharding import assign_shards, shard_for_key
from rookery.llm.substring_dedup import remove_repeated_substrings
from rookery.llm.token_counts import count_tokens
from rookery.llm.warc import read_warc, write_warc
from rookery.runtime import new_temp_path

# Each stored record has a 64-bit length field in addition to its text.
_RECORD_OVERHEAD_BYTES = 8


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to a new directory as dictionary-compressed WARC files and read back the record metadata."""
    archive_path = output_dir or new_temp_path(spark, "archive")
    write_warc(_read_table(spark, data_dir, "pages"), archive_path)
    output_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    return read_warc(spark, archive_path).select(*output_columns)


def jump_hash_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard if the shard count grew by one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size = octet_length(utf8()).cast("long") + _RECORD_OVERHEAD_BYTES
    records = docs.select(
        "doc_id",
        size.alias("size"),
        crc32(utf8()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, shards).withColumn(
        "grown_shard", shard_for_key("doc_id", shards + 1)
    )


def substring_dedup(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """Remove substrings that occur in an earlier document, returning removal stats and a digest of the kept bytes."""
    deduped = remove_repeated_substrings(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), length
    )
    n_bytes = octet_length(utf8()).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its text statistics and its share of per-source boilerplate."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source")


def token_counts(
    spark: SparkSession, data_dir: str, limit: int = 512, tokenizer_dir: str = ""
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context limit."""
    counts = count_tokens(
        _read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    n_bytes = octet_length(utf8()).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Pack documents into training sequences, each with no near-duplicates and at most two documents per source."""
    return pack_raw_texts(
        _read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        capacity,
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return jaccard_components(_read_table(spark, data_dir, "documents"), threshold)


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Cluster ``embeddings`` by cosine similarity within each label and flag the one to keep per cluster."""
    return embedding_components(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded text."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return round_trip(_read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        shiftright(octet_length("packed_ids"), 2).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus, by word-set similarity."""
    deduped = remove_similar_lines(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), threshold
    )
    return deduped.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{table}.parquet"))
