import base64
import hashlib
import random
import struct
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from rookery.llm import jobs
from rookery.llm.warc import (
    ArchiveOptions,
    read_warc,
    with_revisited_payloads,
    write_warc,
)
from tests.llm.corpora import generate_text
from tests.support.compare import assert_rows, collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages: dict) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    latest = {payloads[page_id]: page_id for page_id in sorted(pages)}
    headers = {
        n: ("response", None) if latest[data] == n else ("revisit", latest[data])
        for n, data in payloads.items()
    }
    return [
        (
            n,
            len(data),
            base64.b32encode(hashlib.sha1(data).digest()).decode(),
            *headers[n],
        )
        for n, data in payloads.items()
    ]


def test_edge_cases_and_long_pages_round_trip_across_multiple_files(
    spark, frame, corpus, output_dir, at_any_size
):
    # Page 9001 is synthetic and mimics the start of another WARC record.
    pages = {
        **corpus,
        9000: generate_text(random.Random(9), 100_000),
        9001: "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    }
    pages |= dict.fromkeys(range(9100, 9160), "<p>a hot page</p>")
    rows = [(n, f"https://example.org/{n}", html) for n, html in pages.items()]
    write_warc(
        frame(SCHEMA, rows), output_dir, options=ArchiveOptions(file_bytes=20_000)
    )
    assert len(list(Path(output_dir).glob("*.warc.zst"))) > 2
    records = read_warc(spark, output_dir)
    assert_rows(records.select(*RECORD_COLUMNS), expected_records(pages))
    restored = with_revisited_payloads(records).select("page_id", "url", "payload")
    assert_rows(restored, [(n, url, (html or "").encode()) for n, url, html in rows])


def test_file_starts_with_dictionary_and_records_decompress_independently(
    spark, sample_dir, output_dir
):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    write_warc(pages, output_dir, datetime(2025, 3, 1, tzinfo=timezone.utc))
    (file,) = Path(output_dir).glob("*.warc.zst")
    data = file.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    decompressor = zstandard.ZstdDecompressor(dictionary)

    frames = [
        data[offset : offset + length]
        for offset, length in collect_sorted_rows(
            read_warc(spark, output_dir).select("offset", "stored_bytes")
        )
    ]
    records = [decompressor.decompress(frame) for frame in frames]
    assert (
        {zstandard.get_frame_parameters(frame).dict_id for frame in frames}
        == {dictionary.dict_id()}
        != {0}
    )
    assert decompressor.stream_reader(data, read_across_frames=True).read() == b"".join(
        records
    )
    assert sum(map(len, frames)) < 0.9 * sum(
        len(zstandard.compress(record)) for record in records
    )
    for header, _, body in (record.partition(b"\r\n\r\n") for record in records):
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2025-03-01T00:00:00Z" in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        ) and body.endswith(b"\r\n\r\n")


def test_sanitizes_urls_and_skips_revisit_records_for_small_payloads(
    spark, frame, output_dir
):
    # The second URL is a synthetic header injection attempt.
    rows = [
        (1, None, "ab"),
        (2, "http://example.org/a b\r\nWARC-Type: é", "ab"),
        (3, "", "abc"),
        (4, "x", "abc"),
    ]
    write_warc(
        frame(SCHEMA, rows).repartition(4),
        output_dir,
        options=ArchiveOptions(min_revisit_bytes=3),
    )
    escaped = "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    expected = [
        (1, "about:blank", None),
        (2, escaped, None),
        (3, "about:blank", 4),
        (4, "x", None),
    ]
    assert_rows(
        read_warc(spark, output_dir).select("page_id", "url", "refers_to"), expected
    )


def test_truncated_archive_raises(spark, frame, output_dir, tmp_path):
    write_warc(frame(SCHEMA, [(1, "x", "text")]), output_dir)
    (file,) = Path(output_dir).glob("*.warc.zst")
    (corrupt_dir := tmp_path / "damaged").mkdir()
    (corrupt_dir / file.name).write_bytes(file.read_bytes()[:-10])
    with pytest.raises(PythonException, match="ends inside"):
        read_warc(spark, str(corrupt_dir)).collect()


def test_job_returns_expected_records_on_sample(spark, sample_dir):
    pages = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/pages.parquet").select("page_id", "html")
        )
    )
    assert_rows(
        jobs.warc_round_trip(spark, sample_dir).select(*RECORD_COLUMNS),
        expected_records(pages),
    )
