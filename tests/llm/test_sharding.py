import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from rookery.llm import jobs
from rookery.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    shard_for_key,
    write_shards,
)
from tests.support.compare import assert_rows, get_physical_plan, collect_sorted_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_jump_hash_matches_reference_implementation(frame):
    rng = random.Random(6)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    result = frame("key long", zip(keys)).select(
        "key", *(jump_hash(col("key"), n).alias(str(n)) for n in shard_counts)
    )
    assert_rows(
        result,
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys],
    )


def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard(spark):
    assignments = collect_sorted_rows(
        spark.range(25_000).select(
            shard_for_key("id", 24).alias("old"), shard_for_key("id", 25).alias("new")
        )
    )
    assert all(new in (old, 24) for old, new in assignments)
    assert all(
        880 < size < 1120 for size in Counter(new for _, new in assignments).values()
    )


@pytest.mark.parametrize("shards", [1, 7, 300_000])
def test_slots_are_contiguous_with_hot_key_and_independent_of_partitioning(
    frame, configure, shards
):
    rows = [(n, ["hot", None, str(n)][n % 3]) for n in range(600)]
    docs = frame("doc_id long, host string", rows)
    sharded_df = assign_shards(docs, shards, key="host")
    assert_contiguous_slots(sharded_df)
    assert sharded_df.select("host", "shard").distinct().count() == 202
    baseline = collect_sorted_rows(sharded_df)
    configure({"spark.sql.shuffle.partitions": "2"})
    assert_rows(assign_shards(docs.repartition(5), shards, key="host"), baseline)


def test_write_shards_writes_all_documents_in_slot_order(
    spark, documents, corpus, tmp_path
):
    docs = documents(corpus).withColumn("slot", lit("clash"))
    shard_dir = tmp_path / "shards"
    write_shards(docs, str(shard_dir), 5)
    written_df = spark.read.parquet(str(shard_dir))
    assert_rows(written_df.select("doc_id", "text"), list(corpus.items()))
    assert_contiguous_slots(written_df)
    assert written_df.where(col("shard") != shard_for_key("doc_id", 5)).isEmpty()
    file_slots = [
        pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        for file in shard_dir.glob("shard=*/part-*")
    ]
    assert len(file_slots) >= 5 and all(slots == sorted(slots) for slots in file_slots)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, str(shard_dir), 5)


def test_find_rows_to_reshard_returns_exactly_the_moved_rows(frame):
    docs = frame(
        "doc_id long, shard string",
        [(n, "clash") for n in [None, None, *range(3000), *range(100)]],
    )
    assignments = collect_sorted_rows(
        docs.select(
            "doc_id",
            shard_for_key("doc_id", 20).alias("old"),
            shard_for_key("doc_id", 25).alias("new"),
        )
    )
    moved_rows = [(doc_id, old, new) for doc_id, old, new in assignments if old != new]
    assert 0.17 < len(moved_rows) / len(assignments) < 0.23
    assert_rows(find_rows_to_reshard(docs, 20, 25), moved_rows)
    assert find_rows_to_reshard(docs, 20, 20).isEmpty()


def test_job_shards_sample_without_python_udfs(spark, sample_dir, sample_texts):
    sharded_df = jobs.jump_hash_shards(spark, sample_dir)
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for n, text in sample_texts.items()
    ]
    assert_rows(sharded_df.select("doc_id", "size", "text_crc32", "law"), expected)
    assert_contiguous_slots(sharded_df)
    assert sharded_df.where(
        "shard NOT BETWEEN 0 AND 23 OR grown_shard NOT IN (shard, 24)"
    ).isEmpty()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded_df))
