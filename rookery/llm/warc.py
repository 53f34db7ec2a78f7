"""Read and write WARC 1.1 archives, compressed per record with a Zstandard dictionary embedded in each file.

A ``.warc.zst`` file begins with a skippable frame containing the dictionary. Each record is a separate frame,
which allows random access by offset, while the dictionary compresses content shared across records.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, octet_length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from rookery import filesystem
from rookery.llm.arrays import slice_by_bytes
from rookery.llm.frames import Workspace, deduplicate_by_id, utf8
from rookery.operators.joins import lookup_join

# Magic numbers for skippable frames: one for the dictionary, and one for frames that readers ignore.
DICTIONARY_MAGIC = 0x184D2A5D
_EXTENSION_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER = "<II"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SUFFIX = ".warc.zst"

_DOUBLE_CRLF = b"\r\n\r\n"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 8 * 2**20
_READ_BYTES = 2**13
_MIN_TRAINING_SAMPLES = 16

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing archives.

    A file rolls over once it reaches ``file_bytes``. Its dictionary, of at most ``dictionary_bytes``, is trained
    on its first ``training_bytes`` of records. Payloads smaller than ``min_revisit_bytes`` are never deduplicated.
    """

    file_bytes: int = 64 * 2**20
    dictionary_bytes: int = 64 * 2**10
    training_bytes: int = 2 * 2**20
    level: int = 3
    min_revisit_bytes: int = 0


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    options: ArchiveOptions = ArchiveOptions(),
) -> None:
    """Archive ``page_id``, ``url`` and ``html`` in the new directory ``path``, dated ``captured_at`` (default: now).

    Among pages with identical payloads, the one with the largest id is written as a response record and the rest
    as revisit records. Null HTML is treated as empty, a null URL becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Rows with a null id are dropped, the rest are deduplicated by id, and other
    columns are ignored. Empty input produces a directory with no records. Spark commits the files, so task
    retries do not leave duplicates.
    """
    spark = pages.sparkSession
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    payloads = pages.select("page_id", "url", utf8("html").alias("payload"))
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    with Workspace(spark) as workspace:
        records = payloads.join(
            _find_revisits(payloads, options.min_revisit_bytes, workspace),
            "page_id",
            "left",
        )
        files = records.mapInArrow(
            partial(_build_archives, date=date, options=options), "file binary"
        )
        # The text sink writes bytes unchanged. Use an empty skippable frame as the line separator so decoders ignore it.
        line_separator = struct.pack(_SKIPPABLE_HEADER, _EXTENSION_MAGIC, 0).decode(
            "ascii"
        )
        files.select(col("file").cast("string")).write.options(
            lineSep=line_separator, maxRecordsPerFile=1
        ).text(path)

    for name in filesystem.names(spark, path):
        if name.endswith(".txt"):
            filesystem.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}{SUFFIX}"
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.zst`` files in a directory as one row per record, with the columns of ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, but a revisit's
    ``payload`` is null; see ``with_revisited_payloads``. A corrupt frame or digest mismatch raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def with_revisited_payloads(records: DataFrame) -> DataFrame:
    """Populate the ``payload`` of each revisit record returned by ``read_warc`` from the response it refers to."""
    is_revisit = col("record_type") == "revisit"
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.select(col("page_id").alias("refers_to"), "payload")
    resolved_revisits = lookup_join(
        records.where(is_revisit).drop("payload"),
        responses,
        "refers_to",
        spread_by=["page_id"],
    )
    return non_revisits.unionByName(resolved_revisits)


def _find_revisits(
    payloads: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return pages with a duplicate payload, plus the id and URL of their response record. Payloads are not shuffled."""
    candidates = payloads.where(octet_length("payload") >= min_bytes)
    digests = workspace.write(
        candidates.select("page_id", "url", unhex(sha2("payload", 256)).alias("digest"))
    )
    latest_page_aggs = F.max("page_id").alias("refers_to"), max_by(
        "url", "page_id"
    ).alias("refers_to_url")
    groups = digests.groupBy("digest").agg(*latest_page_aggs, count("*").alias("pages"))
    duplicate_groups = workspace.write(groups.where(col("pages") > 1))
    duplicate_pages = lookup_join(
        digests, duplicate_groups, "digest", "inner", spread_by=["page_id"]
    )
    revisits = duplicate_pages.where(col("page_id") != col("refers_to"))
    return workspace.write(revisits.select("page_id", "refers_to", "refers_to_url"))


def _build_archives(
    batches: Iterator[pa.RecordBatch], date: str, options: ArchiveOptions
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["payload"], _BATCH_BYTES)
    )
    records = (
        _serialize_record(date, **page)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    while samples := list(
        _take_until_bytes(records, min(options.training_bytes, options.file_bytes))
    ):
        dictionary = _train_dictionary(samples, options)
        compressor = zstandard.ZstdCompressor(
            options.level, dict_data=dictionary, write_checksum=True
        )
        compressed_dictionary = zstandard.compress(dictionary.as_bytes())
        dictionary_frame = (
            struct.pack(_SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed_dictionary))
            + compressed_dictionary
        )
        initial_frames = [dictionary_frame, *map(compressor.compress, samples)]
        remaining_frames = _take_until_bytes(
            map(compressor.compress, records),
            options.file_bytes - sum(map(len, initial_frames)),
        )
        yield pa.record_batch(
            {"file": [b"".join(chain(initial_frames, remaining_frames))]}
        )


def _take_until_bytes(items: Iterator[bytes], byte_budget: int) -> Iterator[bytes]:
    """Yield items until their total size reaches ``byte_budget``, including the item that reaches it."""
    while byte_budget > 0 and (item := next(items, None)) is not None:
        byte_budget -= len(item)
        yield item


def _train_dictionary(
    records: list[bytes], options: ArchiveOptions
) -> zstandard.ZstdCompressionDict:
    size = min(options.dictionary_bytes, max(sum(map(len, records)) // 16, 1024))
    # Training fails with too few samples, so split the records and repeat the samples as needed.
    samples = [
        record[offset : offset + size]
        for record in records
        for offset in range(0, len(record), size)
    ]
    samples *= -(-_MIN_TRAINING_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, f=18, level=options.level
    )


def _serialize_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    refers_to_url: str | None,
) -> bytes:
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header + payload if refers_to is None else http_header
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(date, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, refers_to, refers_to_url),
            "WARC-Refers-To-Target-URI": _encode_uri(refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _DOUBLE_CRLF


def _serialize_header(first_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _DOUBLE_CRLF
    )


def _make_record_id(date: str, page_id: int, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {url}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARACTERS) if url else "about:blank"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, stored_bytes, record in _iter_frames(
                memoryview(content.as_buffer())
            ):
                rows.append(
                    {
                        **_parse_record(record),
                        "file": path,
                        "offset": offset,
                        "stored_bytes": stored_bytes,
                    }
                )
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_frames(content: memoryview) -> Iterable[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed bytes of each record in a file."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(content):
        start, (magic, size) = offset, struct.unpack_from(
            _SKIPPABLE_HEADER, content, offset
        )
        if magic & ~0xF == _EXTENSION_MAGIC:
            offset += struct.calcsize(_SKIPPABLE_HEADER) + size
            if magic == DICTIONARY_MAGIC:
                frame_data = bytes(content[offset - size : offset])
                dict_data = (
                    zstandard.decompress(frame_data)
                    if frame_data.startswith(zstandard.FRAME_HEADER)
                    else frame_data
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dict_data)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not (chunk := content[offset : offset + _READ_BYTES]):
                raise ValueError(
                    f"the archive ends inside the record at offset {start}"
                )
            parts.append(frame_decoder.decompress(chunk))
            offset += len(chunk)
        offset -= len(frame_decoder.unused_data)
        yield start, offset - start, b"".join(parts)


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    payload = body[: int(fields["content-length"])]
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = _split_header(payload)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_fields.get("content-length"))
    else:
        expected_digest = digest
        digest = _payload_digest(payload)
        size = len(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_DOUBLE_CRLF)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
